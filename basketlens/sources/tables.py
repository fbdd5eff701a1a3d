"""Named tables and CSV exports.

A stored table is replaced without ever showing a half-written version: each
write goes to a fresh folder, and only after it has finished does the table's
name refer to that folder. The name is a view, which the catalog replaces in one
step even where columns or their types have changed. A failed write leaves an
orphan folder that no table refers to, and the previous version stays visible
and complete. :func:`remove_old_versions` frees the space of copies that this
program replaced; :func:`unused_versions` lists those of earlier programs too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketlens.session import PACKAGE_FOLDER, shared_folder

WRITE_MODES = ("overwrite", "errorifexists", "error", "ignore")

# CSV writing options: quote with '"' and double quotes inside a field, keep
# outer spaces, write NULL as an empty unquoted field and timestamps without
# the ISO 'T'.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}


# Folders that this program has written since it started, for each table name.
_written: dict[str, list[str]] = {}


class TableExistsError(RuntimeError):
    """Raised by :func:`save_table` in ``errorifexists`` mode when the table exists."""


def tables_root(spark: SparkSession) -> str:
    """Default folder for stored tables, below the shared folder."""
    return f"{shared_folder(spark)}/{PACKAGE_FOLDER}/tables"


def save_table(df: DataFrame, name: str, mode: str = "overwrite", root: str | None = None) -> int:
    """Store ``df`` as the named table and return the number of rows written.

    ``overwrite`` replaces the table; ``errorifexists`` raises
    :class:`TableExistsError` and leaves an existing table untouched;
    ``ignore`` keeps an existing table. The rows are counted while writing,
    without a second pass over the data.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
    spark = df.sparkSession
    exists = spark.catalog.tableExists(name)
    if exists and mode in ("errorifexists", "error"):
        raise TableExistsError(f"table {name} already exists")
    if exists and mode == "ignore":
        return spark.table(name).count()
    path = f"{_table_folder(spark, name, root)}/v-{uuid.uuid4().hex}"
    counted = Observation(f"rows_{uuid.uuid4().hex}")
    try:
        df.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        rows = int(counted.get["rows"])
        _point_table_at(spark, name, path)
    finally:
        _written.setdefault(name, []).append(path)
    return rows


def append_to_table(df: DataFrame, name: str, root: str | None = None) -> None:
    """Add the rows of ``df`` to the named table, which is stored first if it does not exist.

    Files written before stay as they are. A write that fails adds nothing.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        df.write.mode("append").parquet(_current_folder(spark, name))
        spark.catalog.refreshTable(name)
    else:
        save_table(df, name, root=root)


def _table_folder(spark: SparkSession, name: str, root: str | None) -> str:
    return f"{(root or tables_root(spark)).rstrip('/')}/{name.replace('.', '/')}"


def file_system(spark: SparkSession, folder: str):
    """Hadoop's file system and path for ``folder``, which may be in any store Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def stored_copies(spark: SparkSession, name: str, root: str | None = None) -> int:
    """How many copies of the named table are in storage, partly written ones included."""
    files, path = file_system(spark, _table_folder(spark, name, root))
    return len(files.listStatus(path)) if files.exists(path) else 0


def remove_old_versions(spark: SparkSession, name: str, root: str | None = None) -> int:
    """Delete the copies of the named table that a later save replaced; returns how many.

    Only copies that this program wrote itself since it started are deleted,
    and never the one the table refers to, so a stop midway leaves the table
    readable. Queries that still read an old copy must have ended.
    """
    current = _current_folder(spark, name)
    folder = _table_folder(spark, name, root)
    old = [path for path in _written.get(name, []) if path.startswith(f"{folder}/") and path != current]
    for path in old:
        files, target = file_system(spark, path)
        files.delete(target, True)
        _written[name].remove(path)
    return len(old)


def unused_versions(spark: SparkSession, name: str, root: str | None = None) -> list[str]:
    """Folders in storage that hold copies of the named table other than the current one.

    They may come from earlier programs, and a save that is still running has one as
    well, so nothing here deletes them: that is for whoever knows that no program uses them.
    """
    files, path = file_system(spark, _table_folder(spark, name, root))
    current = _current_folder(spark, name).rsplit("/", 1)[-1]
    found = files.listStatus(path) if files.exists(path) else []
    return sorted(str(f.getPath()) for f in found if f.getPath().getName() != current)


_FOLDER = "basketlens.folder"


def _current_folder(spark: SparkSession, name: str) -> str:
    return spark.sql(f"SHOW TBLPROPERTIES {name} ('{_FOLDER}')").first()["value"]


def _point_table_at(spark: SparkSession, name: str, path: str) -> None:
    """Make the table ``name`` refer to the finished folder ``path``, in one step of the catalog."""
    kind = spark.catalog.getTable(name).tableType if spark.catalog.tableExists(name) else None
    if kind == "MANAGED":
        raise ValueError(f"{name} is a table with files of its own, which replacing it would delete")
    if kind == "EXTERNAL":
        spark.sql(f"DROP TABLE {name}")  # its files stay
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{_FOLDER}' = '{path}') AS SELECT * FROM parquet.`{path}`")


def export_csv(df: DataFrame, path: str, mode: str = "errorifexists", compression: str = "none") -> int:
    """Write ``df`` as comma-separated text with a header to the folder ``path``.

    Fields holding a comma, quote or line break are quoted, with quotes
    doubled inside. Rows are unordered, one part file per partition. Returns
    the number of data rows written, counted while writing. The folder must
    not exist unless ``mode='overwrite'`` is asked for. ``compression='gzip'``
    gives part files ``.csv.gz``, about a fifth as large.
    """
    counted = Observation(f"rows_{uuid.uuid4().hex}")
    df.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode(mode).options(**CSV_OPTIONS).csv(
        path, compression=compression
    )
    return int(counted.get["rows"])


# Stands in for a quoted empty field while reading, so it stays apart from NULL.
_EMPTY_MARK = "\u0000"


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a folder written by :func:`export_csv` with its declared schema.

    An unquoted empty field is NULL and a quoted one (``""``) is the empty string.
    """
    options = {k: v for k, v in CSV_OPTIONS.items() if k != "emptyValue"}
    raw = spark.read.schema(schema).options(**options).option("multiLine", "true").option("emptyValue", _EMPTY_MARK)
    df = raw.csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if f.dataType.simpleString() == "string"
            else F.col(f.name)
            for f in schema.fields
        ]
    )
