"""Column expressions shared by the operators: parsing, money and segment rules."""

from basketlens.functions.money import money_mean, money_sum, percent, round_half_up
from basketlens.functions.parsing import (
    number_text,
    parse_double,
    parse_int,
    serial_to_timestamp,
)
from basketlens.functions.segments import SEGMENT_LABELS, segment_code, segment_label

__all__ = [
    "SEGMENT_LABELS",
    "money_mean",
    "money_sum",
    "number_text",
    "parse_double",
    "parse_int",
    "percent",
    "round_half_up",
    "segment_code",
    "segment_label",
    "serial_to_timestamp",
]
