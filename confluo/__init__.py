"""confluo: Spark-native integration of messy banking data.

Operators are plain functions from DataFrames to DataFrames, so Catalyst plans
every step and the same logic serves batch jobs and Structured Streaming.

Subpackages:

- ``functions``: column expressions (text clean-up, number parsing, name
  similarity, tax ids, periods).
- ``sources``: readers for delimited files, landed raw files and JDBC tables.
- ``sinks``: Parquet, CSV, JSON-block and JDBC writers.
- ``operators``: joins, keyed diff, fuzzy best match, upsert, widening,
  connected components.
- ``plans``: the named jobs over the bank registry, bank dimension, employer
  snapshots, complaint reports, queue lines, topic messages and landed files.
- ``streaming``: the same jobs run incrementally with checkpoints.
"""

__version__ = "0.1.0"
