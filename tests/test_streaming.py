import pyarrow.parquet as pq
import pytest

from basketlens.operators import cleaning, reports, rfm
from basketlens.streaming import lines

from helpers import data_root, rows_of


def _land(raw_path, landing, parts, upto):
    """Split a stored raw table into arrival files and land the first ``upto`` of them."""
    table = pq.read_table(raw_path)
    size = -(-table.num_rows // parts)
    for i in range(upto):
        pq.write_table(table.slice(i * size, size), f"{landing}/part-{i:03d}.parquet")


def test_streams_survive_restart_and_equal_batch(spark, scratch):
    raw_path = f"{data_root()}/sf0.001/invoice_lines.parquet"
    landing = f"{scratch}/landing"
    import os

    os.makedirs(landing)
    _land(raw_path, landing, 3, 2)
    stream = lines.raw_line_stream(spark, landing, max_files_per_trigger=1)
    starts = [
        (lines.start_clean_lines, f"{scratch}/clean"),
        (lines.start_rfm_state, f"{scratch}/rfm"),
        (lines.start_monthly_state, f"{scratch}/monthly"),
        (lines.start_quality_counts, f"{scratch}/quality"),
    ]
    for attempt in range(3):
        if attempt == 1:
            _land(raw_path, landing, 3, 3)
        for start, sink in starts:
            q = start(stream, sink, f"{sink}-checkpoint")
            q.awaitTermination()
            assert q.exception() is None
    raw = spark.read.parquet(raw_path)
    tx = cleaning.clean_transactions(raw)
    assert rows_of(lines.read_clean_lines(spark, f"{scratch}/clean").drop("source_file", "loaded_at")) == rows_of(tx)
    assert rows_of(lines.read_rfm_base(spark, f"{scratch}/rfm")) == rows_of(rfm.rfm_base(tx))
    assert rows_of(lines.read_monthly_revenue(spark, f"{scratch}/monthly")) == rows_of(reports.monthly_revenue(tx))
    counts = lines.read_quality_counts(spark, f"{scratch}/quality").first()
    assert counts["raw_lines"] == raw.count() and counts["clean_lines"] == tx.count()


def test_replayed_changelog_batch_counts_once(spark, scratch):
    sink = lines.ChangelogSink(f"{scratch}/log")
    first = spark.createDataFrame([(1, 10), (2, 20)], "k int, v int")
    sink(first, 0)
    # A replay of batch 1 after a made-up crash: both attempts are committed, one is read.
    sink(spark.createDataFrame([(1, 11)], "k int, v int"), 1)
    sink(spark.createDataFrame([(1, 11)], "k int, v int"), 1)
    got = sorted(tuple(r) for r in lines.latest_rows(spark, f"{scratch}/log", ["k"], ["v"]).collect())
    assert got == [(1, 11), (2, 20)]
    assert lines.committed_rows(spark, f"{scratch}/log").count() == 3


def test_compaction_keeps_the_latest_row_of_each_key(spark, scratch):
    path = f"{scratch}/log"
    sink, rows = lines.ChangelogSink(path), lambda *r: spark.createDataFrame(r, "k int, v int")
    read = lambda: sorted((tuple(r) for r in lines.latest_rows(spark, path, ["k"], ["v"]).collect()), key=repr)
    sink(rows((1, 10), (2, 20), (None, 5)), 0)
    sink(rows((1, 11)), 1)
    before = read()
    assert lines.superseded_updates(spark, path, ["k"]) == 1
    assert lines.compact_changelog(spark, path, ["k"]) == 2
    assert read() == before and lines.superseded_updates(spark, path, ["k"]) == 0
    assert lines.compact_changelog(spark, path, ["k"]) == 0
    # The stream replays its last batch after a made-up crash, then goes on.
    sink(rows((1, 11)), 1)
    assert read() == before
    sink(rows((2, 21)), 2)
    assert read() == [(1, 11), (2, 21), (None, 5)]
    lines.compact_changelog(spark, path, ["k"])
    assert read() == [(1, 11), (2, 21), (None, 5)] and lines.superseded_updates(spark, path, ["k"]) == 0


def test_stop_during_compaction_changes_no_result(spark, scratch, monkeypatch):
    path = f"{scratch}/log"
    sink = lines.ChangelogSink(path)
    for batch in range(3):
        sink(spark.createDataFrame([(1, batch), (batch + 2, batch)], "k int, v int"), batch)
    read = lambda: sorted(tuple(r) for r in lines.latest_rows(spark, path, ["k"], ["v"]).collect())
    before, real, calls = read(), lines.file_system, []

    def stop_midway(*args):
        calls.append(args)
        if len(calls) == 3:
            raise RuntimeError("made-up stop between deletions")
        return real(*args)

    monkeypatch.setattr(lines, "file_system", stop_midway)
    with pytest.raises(RuntimeError):
        lines.compact_changelog(spark, path, ["k"])
    monkeypatch.setattr(lines, "file_system", real)
    assert read() == before
    lines.compact_changelog(spark, path, ["k"])
    assert read() == before and lines.superseded_updates(spark, path, ["k"]) == 0
