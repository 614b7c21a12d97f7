"""Row-level record operators: null-key drops, latest version per key, first row per key,
duplicate counting, quarantine splitting and keyed upserts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def derive_column(df: DataFrame, name: str, sql_expression: str, data_type: str | None = None,
                  replace: bool = True) -> DataFrame:
    """Add (or replace) a column computed from a user's Spark SQL expression.

    The expression is parsed by Spark into a Catalyst expression, so it runs
    in generated code like any built-in; ``data_type`` casts the result.
    With ``replace`` false an existing column of that name is an error.
    """
    if not replace and name in df.columns:
        raise ValueError(f"column {name} exists")
    value = F.expr(sql_expression)
    return df.withColumn(name, value.cast(data_type) if data_type else value)


def define_function(spark: SparkSession, signature: str, returns: str, body: str) -> None:
    """Define a function in SQL for this session, such as ``("twice(n INT)", "INT", "2 * n")``.

    Spark puts the body in place of each call, so it is optimized and compiled
    with the query around it. A function of the same name is replaced.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS {returns} RETURN {body}")


def drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop rows with a null in any key column; blank or space-only keys stay.

    Written as ``IS NOT NULL`` tests (not ``dropna``) so the filter reaches
    the Parquet scan as a pushed filter.
    """
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def latest_per_key(df: DataFrame, key: list[str], order: list[str | Column]) -> DataFrame:
    """One row per key (nulls equal): the row greatest by ``order``, nulls lowest.

    ``max_by`` combines map-side, so a hot key costs one partial row per task.
    """
    cols = df.columns
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    picked = df.groupBy(*[F.col(k) for k in key]).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order_cols)).alias("_row"))
    return picked.select(*[F.col("_row")[c].alias(c) for c in cols])


def first_per_key(df: DataFrame, key: list[str], order: list[str | Column]) -> DataFrame:
    """One row per key: the row smallest by ``order`` (lookup without multiplying rows)."""
    cols = df.columns
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    picked = df.groupBy(*[F.col(k) for k in key]).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order_cols)).alias("_row"))
    return picked.select(*[F.col("_row")[c].alias(c) for c in cols])


def split_quarantine(df: DataFrame, issues_col: str = "_issues") -> tuple[DataFrame, DataFrame]:
    """Split a frame carrying an array of issues into (clean rows, issue rows).

    Clean rows keep every row (unparseable values already null) without the
    issues column; the second frame has one row per issue, with the row's
    other columns kept for identification.
    """
    keep = [c for c in df.columns if c != issues_col]
    rows = df.select(*keep)
    issues = df.where(F.size(issues_col) > 0).select(*keep, F.explode(issues_col).alias("_issue"))
    issues = issues.select(*keep, F.col("_issue.column").alias("column_name"), F.col("_issue.text").alias("raw_value"))
    return rows, issues


def issue(column: str, raw: Column, parsed: Column) -> Column:
    """An issue struct when ``raw`` is present but ``parsed`` came out null."""
    return F.when(raw.isNotNull() & parsed.isNull(),
                  F.struct(F.lit(column).alias("column"), raw.alias("text")))


def collect_issues(checks: list[Column]) -> Column:
    """Array of the non-null issue structs."""
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def upsert_latest(spark: SparkSession, table_path: str, updates: DataFrame,
                  key: list[str], order: list[str | Column]) -> DataFrame:
    """Merge ``updates`` into the keyed Parquet table at ``table_path``.

    Keys already present are replaced when the update wins the ``order``;
    new keys are inserted. The table is kept as numbered versions
    (``version=N``); each merge writes the next version and the result is
    read back from storage. Merging the same rows again gives the same table.
    """
    from confluo.sinks.files import latest_version, write_version

    current_version = latest_version(spark, table_path)
    merged = updates
    if current_version is not None:
        current = spark.read.parquet(f"{table_path}/version={current_version}")
        merged = current.unionByName(updates.select(*current.columns))
    merged = latest_per_key(merged, key, order)
    return write_version(spark, table_path, merged, 0 if current_version is None else current_version + 1)


def read_merged(spark: SparkSession, table_path: str, schema: StructType, partitions: list[str]) -> DataFrame:
    """The table ``merge_partitions`` keeps at ``table_path``: each partition's folder of its newest version, no other."""
    from confluo.sinks.files import newest_partitions

    folders = newest_partitions(spark, table_path, len(partitions))
    if not folders:
        return spark.createDataFrame([], schema)
    versioned = StructType([*schema.fields, StructField("version", LongType())])
    return spark.read.schema(versioned).option("basePath", table_path).parquet(*folders).select(*schema.names)


def merge_partitions(spark: SparkSession, table_path: str, updates: DataFrame, key: list[str],
                     order: list[str | Column], partitions: list[str]) -> None:
    """Merge ``updates`` into the keyed, partitioned Parquet table at ``table_path``.

    As ``upsert_latest``, but a merge reads and writes only the partitions
    that the updates touch. ``partitions`` belong to the key, so no record
    changes its partition. A merge that stops half way leaves the table as it was.
    """
    from confluo.session import checkpoint_root
    from confluo.sinks.files import latest_version

    newest = latest_version(spark, table_path)
    if newest is not None:
        # Stored, as they are read twice: for the partitions they touch and for the merge.
        checkpoint_root(spark)
        updates = updates.checkpoint()
        touched = updates.select(*[F.col(c).alias(f"_{c}") for c in partitions]).distinct()
        same = F.lit(True)
        for c in partitions:
            same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
        current = read_merged(spark, table_path, updates.schema, partitions).join(touched, same, "left_semi")
        updates = current.unionByName(updates)
    merged = latest_per_key(updates, key, order)
    merged.hint("rebalance", *partitions).write.mode("overwrite").partitionBy(*partitions).parquet(
        f"{table_path}/version={0 if newest is None else newest + 1}")
