"""Intermediate tables that several later steps read."""

from basketlens.session import stored

__all__ = ["stored"]
