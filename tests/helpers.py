"""Reading the test tables and comparing results with equivalent SQL."""

import os

import duckdb


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the project's tables registered as views under their names."""
    con = duckdb.connect()
    for t in ("invoice_lines", "workbook_files", "customer_snapshot"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def assert_matches_sql(df, con, sql):
    got = rows_of(df)
    want = sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
    assert len(got) == len(want)
    assert got == want
