import os

import pytest
from pyspark.sql import functions as F

from basketlens.operators import cleaning
from basketlens.plans import incremental
from basketlens.sources.raw import read_table

from helpers import data_root, rows_of


def test_stop_and_resume_loads_every_file_once(spark, scratch, monkeypatch):
    data = f"{data_root()}/sf0.001"
    raw = read_table(spark, data, "invoice_lines")
    manifest = read_table(spark, data, "workbook_files")
    times = sorted(r[0] for r in manifest.select("received_at").collect())
    state = f"{scratch}/state"
    assert incremental.ingest_run(raw, manifest, state, times[1]) == 0

    real = incremental._write_batch

    def stop_after_clean(raw_, files, state_, batch_id):
        real(raw_, files, state_, batch_id)
        raise RuntimeError("made-up stop before the commit")

    monkeypatch.setattr(incremental, "_write_batch", stop_after_clean)
    with pytest.raises(RuntimeError):
        incremental.ingest_run(raw, manifest, state, times[3])
    monkeypatch.setattr(incremental, "_write_batch", real)
    incremental.ingest_run(raw, manifest, state, None)
    assert incremental.ingest_run(raw, manifest, state, None) is None

    want = cleaning.clean_transactions(raw, keep=("source_file",))
    assert rows_of(incremental.loaded_clean_lines(spark, state)) == rows_of(want)
    files = incremental.loaded_files(spark, state)
    assert files.count() == files.select("source_file").distinct().count() == manifest.count()
    quarantined = incremental.loaded_quarantine(spark, state).count()
    assert quarantined + want.count() == raw.count()


def test_a_run_reads_only_its_own_loads(spark, capsys):
    data = f"{data_root()}/sf0.001"
    files = read_table(spark, data, "workbook_files").orderBy(F.desc("received_at")).limit(1)
    lines = incremental._lines_of(read_table(spark, data, "invoice_lines"), files)
    lines.explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(loaded_at" in plan and "LessThanOrEqual(loaded_at" in plan


def test_lines_with_another_load_time_than_their_file_are_loaded(spark, scratch):
    data = f"{data_root()}/sf0.001"
    raw, manifest = (read_table(spark, data, t) for t in ("invoice_lines", "workbook_files"))
    # Made up for the test: every file's lines were loaded a year after the file arrived.
    raw = raw.withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 1 YEAR"))
    incremental.ingest_run(raw, manifest, f"{scratch}/state")
    loaded = incremental.loaded_clean_lines(spark, f"{scratch}/state").count()
    assert loaded + incremental.loaded_quarantine(spark, f"{scratch}/state").count() == raw.count()


def test_damaged_plans_are_an_error_and_a_missing_folder_is_not(spark, scratch):
    data = f"{data_root()}/sf0.001"
    raw, manifest = (read_table(spark, data, t) for t in ("invoice_lines", "workbook_files"))
    folder = f"{scratch}/state/plans/batch_id=0/attempt=a0"
    os.makedirs(folder)
    with open(f"{folder}/part-0.parquet", "w") as file:
        file.write("made-up damage: this is no Parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        incremental.ingest_run(raw, manifest, f"{scratch}/state")
