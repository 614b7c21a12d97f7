"""File sinks: Parquet layers, partitioned stores, delimited text, JSON blocks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Rows that a bucket should have at least.
BUCKET_ROWS = 10_000


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace a layer's dataset with ``df``."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write Parquet partitioned by ``partition_cols``, replacing only the partitions present.

    Null partition values go to Hive's default null partition. The rows are
    clustered by partition first so each task writes few files; Spark splits
    a large partition over several tasks.
    """
    (df.hint("rebalance", *partition_cols)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols)
       .parquet(path))


def write_delimited(df: DataFrame, path: str, sep: str = ";", header: bool = True,
                    mode: str = "overwrite", header_names: list[str] | None = None) -> None:
    """Write delimited UTF-8 text; nulls are empty fields and blanks around values stay.

    ``header_names`` renames the columns in the written header, so a fixed
    header (accents and spaces included) can be produced.
    """
    out = df if header_names is None else df.toDF(*header_names)
    (out.write.mode(mode)
        .option("sep", sep).option("header", header).option("encoding", "UTF-8")
        .option("nullValue", "").option("emptyValue", "").option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path))


# Stands for an unquoted empty field while reading; a Unicode non-character, so no text equals it.
_UNQUOTED = "\uffff"


def write_exact_csv(df: DataFrame, path: str) -> None:
    """Write comma-separated UTF-8 text that ``read_exact_csv`` reads back value for value.

    Every file has a header. Null is an empty field and empty text a quoted
    one; timestamps keep their microseconds.
    """
    texts = [F.col(name).cast("string").alias(name) if kind.startswith("timestamp") else F.col(name) for name, kind in df.dtypes]
    (df.select(*texts).write.mode("overwrite").option("header", True).option("encoding", "UTF-8")
       .option("nullValue", "").option("emptyValue", '""').option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_exact_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows that ``write_exact_csv`` wrote below ``path``, line breaks in values included."""
    texts = StructType([StructField(f.name, StringType()) for f in schema])
    rows = (spark.read.schema(texts).option("header", True).option("encoding", "UTF-8").option("multiLine", True)
            .option("nullValue", _UNQUOTED).option("emptyValue", "").option("escape", '"').option("lineSep", "\n")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def fan_out(df: DataFrame, writers: list) -> None:
    """Send one intermediate result to several sinks, computing it once.

    Every writer gets every row (no round-robin split).
    """
    cached = df.persist()
    try:
        for write in writers:
            write(cached)
    finally:
        cached.unpersist()


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per line; nulls are written as JSON null."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def finished_at(spark: SparkSession, path: str) -> int | None:
    """When the last complete write to ``path`` or one of its ``key=value`` folders ended; None without one."""
    fs, hpath = _fs_path(spark, path)
    done = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath, "{_SUCCESS,*=*/_SUCCESS}"))
    return max((f.getModificationTime() for f in done or []), default=None)


def committed_versions(spark: SparkSession, table_path: str) -> list[int]:
    """The ``version=N`` folders holding a committed (_SUCCESS) write, ascending."""
    fs, hpath = _fs_path(spark, table_path)
    if not fs.exists(hpath):
        return []
    versions = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            versions.append(int(name.split("=", 1)[1]))
    return sorted(versions)


def newest_partitions(spark: SparkSession, table_path: str, depth: int) -> list[str]:
    """The partition folders, ``depth`` levels below the committed versions, each from the newest version that has it."""
    newest: dict[str, str] = {}
    for version in committed_versions(spark, table_path):
        root = f"{table_path}/version={version}"
        fs, pattern = _fs_path(spark, root + "/*=*" * depth)
        for status in fs.globStatus(pattern) or []:
            folder = status.getPath().toString()
            newest[folder.split(f"/version={version}/", 1)[1]] = folder
    return sorted(newest.values())


def latest_version(spark: SparkSession, table_path: str) -> int | None:
    """The newest committed version, or None."""
    return max(committed_versions(spark, table_path), default=None)


def write_version(spark: SparkSession, table_path: str, df: DataFrame, version: int) -> DataFrame:
    """Write ``df`` as version ``version`` of a table and return it read back."""
    target = f"{table_path}/version={version}"
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def write_bucketed(df: DataFrame, path: str, keys: list[str], partition_by: list[str], buckets: int | None = None) -> DataFrame:
    """Store ``df`` at ``path`` in hash buckets of its ``keys``; returns it as a table read back.

    Joins and groupings on the keys then need no shuffle, however often they
    run, if both sides have the same number of ``buckets``. By default there
    are as many as shuffle partitions, but fewer for few rows. The buckets are
    known to the session's catalog only, where the table gets a name of its own.
    """
    spark = df.sparkSession
    buckets = buckets or min(int(spark.conf.get("spark.sql.shuffle.partitions")), df.count() // BUCKET_ROWS + 1)
    name = f"bucketed_{uuid.uuid4().hex}"
    # Dealt as the buckets are, so that each task writes one bucket.
    df.repartition(buckets, *keys).write.partitionBy(*partition_by).bucketBy(buckets, *keys).sortBy(*keys) \
        .option("path", path).saveAsTable(name)
    return spark.table(name)
