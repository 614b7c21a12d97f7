"""Database tables through Spark's JDBC writer."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 1000, max_connections: int | None = None) -> None:
    """Append all columns to a table in batches of ``batch_size`` rows; no truncate.

    Each task inserts its partition and commits it; ``max_connections``
    caps the number of concurrent writers by coalescing first.
    """
    out = df if max_connections is None else df.coalesce(max_connections)
    writer = out.write.format("jdbc").mode("append").option("url", url).option("dbtable", table) \
        .option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
