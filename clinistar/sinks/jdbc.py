"""Exporting star tables to a relational database over JDBC.

The write replaces the database table's contents (overwrite with
``truncate``, so the table definition, grants and indexes stay) and uses
``numPartitions`` parallel connections with batched inserts. Text columns
travel as text, so leading zeros, line breaks and non-ASCII letters survive.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    mode: str = "overwrite",
    partitions: int = 8,
    batch_size: int = 10_000,
) -> None:
    """Write ``df`` into ``table`` at ``url``, replacing its rows by default."""
    writer = (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .option("numPartitions", str(partitions))
        .option("batchsize", str(batch_size))
        .mode(mode)
    )
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` back from ``url``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
