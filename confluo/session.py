"""Session helpers: building a session, finding shared work folders, reading tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, runtime re-planning, skew splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "confluo", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def too_large_to_broadcast(df: DataFrame) -> DataFrame:
    """Have joins with ``df`` shuffle both sides.

    Spark sizes a table by its compressed files, so it would broadcast some
    that take many times as much memory in the driver. For tables that grow
    with the data, like the bank dimension.
    """
    return df.hint("merge")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``.

    On a cluster it must be set (it is where lineage is cut and where jobs keep
    their intermediate tables). In local mode an unset value is replaced by a
    fresh folder of this run, and registered as the session's checkpoint dir.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return str(current).rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="confluo-ckpt-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique path below the checkpoint root for one job's own tables.

    Nothing is created here; Spark's writers and stream checkpoints create
    the folders on the shared file system themselves.
    """
    root = spark.conf.get("confluo.lake.dir", None) or f"{checkpoint_root(spark)}/confluo"
    return f"{root.rstrip('/')}/{purpose}/{uuid.uuid4().hex}"
