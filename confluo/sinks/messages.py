"""Message sinks: rows sent as messages to a topic, or to a folder standing in for one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_kafka(df: DataFrame, value_col: str, bootstrap_servers: str, topic: str, **options: str) -> None:
    """Send each row's ``value_col`` as one keyless message (needs the Kafka connector)."""
    writer = (df.select(F.col(value_col).cast("string").alias("value")).write.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic))
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()


def to_folder(df: DataFrame, path: str, batch_id: int | None = None) -> None:
    """Write rows as Parquet messages under ``path`` (one folder per batch when given)."""
    target = path if batch_id is None else f"{path.rstrip('/')}/batch_id={batch_id}"
    df.write.mode("overwrite").parquet(target)
