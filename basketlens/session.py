"""Session settings and the shared working folder.

Jobs that store tables, cut lineage or keep streaming progress write below
the shared folder the cluster names in ``spark.checkpoint.dir``. That folder
must be reachable from every executor (HDFS, object store or a shared mount),
so work there survives the loss of any executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

PACKAGE_FOLDER = "basketlens"

# Settings a session for these jobs should have. Adaptive execution coalesces
# small shuffle partitions, splits skewed join partitions (one customer can
# hold a large share of all lines) and turns joins into broadcasts only when
# the measured side is small.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "basketlens", master: str | None = None, **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`, overridden by ``conf``.

    On a cluster leave ``master`` unset so the launcher decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, read from ``spark.checkpoint.dir``.

    Falls back to the checkpoint folder of the running context. Raises when
    neither is set: a machine-local temporary folder would not survive the
    loss of the executor that wrote it.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if not spark.sparkContext.getCheckpointDir():
        # DataFrame.checkpoint() needs the context's folder set as well.
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_folder(spark)}/{PACKAGE_FOLDER}/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared folder and read it back.

    This cuts the lineage at a copy that survives lost executors, and gives the
    optimizer the table's real size.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
