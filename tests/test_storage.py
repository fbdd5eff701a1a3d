import datetime
import glob
import gzip

import pytest
from pyspark.sql import functions as F

from basketlens.operators import cleaning
from basketlens.plans import refresh
from basketlens.schemas import CLEAN_SCHEMA, MASTER_SCHEMA
from basketlens.sources.tables import (
    TableExistsError,
    export_csv,
    read_csv_export,
    remove_old_versions,
    save_table,
    stored_copies,
    unused_versions,
)

from golden import RAW, raw_frame


def test_overwrite_replaces_and_error_mode_keeps(spark, scratch):
    df = spark.range(5).withColumnRenamed("id", "x")
    assert save_table(df, "t_store", root=scratch) == 5
    assert save_table(spark.range(3).withColumnRenamed("id", "x"), "t_store", root=scratch) == 3
    assert spark.table("t_store").count() == 3
    with pytest.raises(TableExistsError):
        save_table(df, "t_store", mode="errorifexists", root=scratch)
    assert spark.table("t_store").count() == 3


def test_failed_write_leaves_previous_version(spark, scratch):
    save_table(spark.range(4).withColumnRenamed("id", "x"), "t_safe", root=scratch)
    broken = spark.range(10).select(F.raise_error(F.lit("made-up failure")).cast("long").alias("x"))
    with pytest.raises(Exception):
        save_table(broken, "t_safe", root=scratch)
    assert spark.table("t_safe").count() == 4


def test_old_versions_are_removed_and_the_current_one_kept(spark, scratch):
    for n in (4, 5, 6):
        save_table(spark.range(n).withColumnRenamed("id", "x"), "t_old", root=scratch)
    broken = spark.range(10).select(F.raise_error(F.lit("made-up failure")).cast("long").alias("x"))
    with pytest.raises(Exception):
        save_table(broken, "t_old", root=scratch)
    save_table(spark.range(2), "t_old", root=f"{scratch}/elsewhere")
    save_table(spark.range(7).withColumnRenamed("id", "x"), "t_old", root=scratch)
    remove_old_versions(spark, "t_old", root=scratch)
    assert stored_copies(spark, "t_old", root=scratch) == 1
    assert stored_copies(spark, "t_old", root=f"{scratch}/elsewhere") == 1
    assert spark.table("t_old").count() == 7
    assert remove_old_versions(spark, "t_old", root=scratch) == 0


def test_other_column_types_replace_a_table_in_one_step(spark, scratch, monkeypatch):
    save_table(spark.range(4), "t_types", root=scratch)
    commands, run = [], spark.sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, **k: (commands.append(text), run(text, *a, **k))[1])
    save_table(spark.range(3).select(F.col("id").cast("string"), F.lit(1.5).alias("more")), "t_types", root=scratch)
    assert [c.split("VIEW")[0] for c in commands] == ["CREATE OR REPLACE "]
    assert spark.table("t_types").dtypes == [("id", "string"), ("more", "double")] and spark.table("t_types").count() == 3


def test_copies_of_earlier_programs_are_listed_and_kept(spark, scratch, monkeypatch):
    save_table(spark.range(4), "t_earlier", root=scratch)
    save_table(spark.range(5), "t_earlier", root=scratch)
    monkeypatch.setattr("basketlens.sources.tables._written", {})  # as if another program had written them
    save_table(spark.range(6), "t_earlier", root=scratch)
    assert remove_old_versions(spark, "t_earlier", root=scratch) == 0
    assert len(unused_versions(spark, "t_earlier", root=scratch)) == 2 and spark.table("t_earlier").count() == 6


def test_csv_round_trip_keeps_commas_quotes_spaces_and_nulls(spark, scratch):
    # Made-up descriptions with the characters a CSV writer must protect.
    rows = RAW[:3] + [
        ("9001", "A", '  MUG, "BLUE"  ', "1", "40586.5", "5.0", "1", "UK"),
        ("9002", "A", "LINE ONE\nLINE TWO", "1", "40586.5", "5.0", "1", "UK"),
        ("9003", "A", "", "1", "40586.5", "5.0", "1", "UK"),
        ("9004", "A", None, "1", None, "5.0", "1", "UK"),
    ]
    tx = cleaning.clean_transactions(raw_frame(spark, rows))
    assert export_csv(tx, f"{scratch}/clean") == 7
    back = read_csv_export(spark, f"{scratch}/clean", CLEAN_SCHEMA)
    assert sorted(back.collect(), key=repr) == sorted(tx.collect(), key=repr)
    text = "".join(open(p).read() for p in __import__("glob").glob(f"{scratch}/clean/*.csv"))
    assert '"  MUG, ""BLUE""  "' in text
    assert text.startswith("InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country,TotalPrice")
    assert "2011-02-12 12:00:00" in text


def test_stage_tables_and_error_mode(spark, scratch):
    raw = raw_frame(spark)
    counts = {r[0]: r[1] for r in refresh.save_stage_tables(raw, root=scratch, prefix="g_").collect()}
    assert counts["raw_transactions"] == 18 and counts["clean_transactions"] == 13
    assert counts["master_customer_analytics"] == 7 and counts["rfm_base"] == 7
    with pytest.raises(TableExistsError):
        refresh.save_stage_tables(raw, mode="errorifexists", root=scratch, prefix="g_")
    assert spark.table("g_master_customer_analytics").count() == 7
    # One table in the way is enough: nothing else is written.
    save_table(spark.range(1), "h_master_customer_analytics", root=scratch)
    with pytest.raises(TableExistsError):
        refresh.save_stage_tables(raw, mode="errorifexists", root=scratch, prefix="h_")
    assert not spark.catalog.tableExists("h_raw_transactions")


def test_full_refresh_twice_gives_same_rows(spark, scratch):
    raw = raw_frame(spark)
    first = sorted(refresh.run_full_refresh(raw, f"{scratch}/out1", root=scratch, prefix="r_").collect(), key=repr)
    second = sorted(refresh.run_full_refresh(raw, f"{scratch}/out2", root=scratch, prefix="r_").collect(), key=repr)
    assert first == second and len(first) == 7


def test_full_refresh_exports_compressed_text_with_a_header(spark, scratch):
    refresh.run_full_refresh(raw_frame(spark), f"{scratch}/out", root=scratch, prefix="z_")
    for name, columns in (("clean_transactions", CLEAN_SCHEMA), ("master_customer_analytics", MASTER_SCHEMA)):
        files = glob.glob(f"{scratch}/out/{name}/part-*")
        assert files and all(gzip.open(f, "rt").readline().strip() == ",".join(columns.names) for f in files)
        back = read_csv_export(spark, f"{scratch}/out/{name}", columns)
        assert sorted(back.collect(), key=repr) == sorted(spark.table(f"z_{name}").collect(), key=repr)


def test_upsert_is_idempotent(spark, scratch):
    from basketlens.operators import customers

    tx = cleaning.clean_transactions(raw_frame(spark))
    fresh = customers.customer_master(customers.customer_profile(tx))
    old = fresh.where("CustomerID <= 3").withColumn("CustomerID", F.col("CustomerID") + 100)
    stored = old.select("*", F.lit(datetime.datetime(2011, 1, 1)).cast("timestamp_ntz").alias("snapshot_at"))
    save_table(stored, "u_master", root=scratch)
    when = datetime.datetime(2011, 12, 9, 6)
    once = sorted(refresh.upsert_customer_master("u_master", fresh, when, root=scratch).collect(), key=repr)
    twice = sorted(refresh.upsert_customer_master("u_master", fresh, when, root=scratch).collect(), key=repr)
    assert once == twice and len(once) == 10
