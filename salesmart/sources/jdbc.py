"""Exchange of warehouse tables with a relational database over JDBC.

Connection settings come from the environment: ``SALESMART_JDBC_URL``,
``SALESMART_JDBC_USER``, ``SALESMART_JDBC_PASSWORD`` and optionally
``SALESMART_JDBC_DRIVER``.  Writes go in batches of 1,000 rows per round trip
from every partition in parallel; reads can be split on a numeric column.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

PAGE_ROWS = 1000


def connection_options(env=os.environ) -> dict[str, str]:
    """JDBC options from the environment; the URL is required."""
    url = env.get("SALESMART_JDBC_URL")
    if not url:
        raise RuntimeError("SALESMART_JDBC_URL is not set")
    opts = {"url": url}
    for key, name in (("user", "SALESMART_JDBC_USER"), ("password", "SALESMART_JDBC_PASSWORD"),
                      ("driver", "SALESMART_JDBC_DRIVER")):
        if env.get(name):
            opts[key] = env[name]
    return opts


def jdbc_read(spark: SparkSession, table: str, options: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """Read a table, fetching 1,000 rows per round trip, optionally in parallel
    ranges of ``partition_column``."""
    opts = dict(options or connection_options())
    reader = spark.read.format("jdbc").options(**opts).option("dbtable", table).option("fetchsize", PAGE_ROWS)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions or 8))
    return reader.load()


def jdbc_write(df: DataFrame, table: str, mode: str = "overwrite", options: dict[str, str] | None = None) -> None:
    """Write a table in batches of 1,000 rows; ``overwrite`` truncates rather
    than drops, so the database's own constraints and grants stay."""
    opts = dict(options or connection_options())
    (df.write.format("jdbc").options(**opts).option("dbtable", table).option("batchsize", PAGE_ROWS)
     .option("truncate", "true").mode(mode).save())
