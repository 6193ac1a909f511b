"""Reading the source tables from a folder of Parquet tables.

Each table lives at ``<root>/<name>.parquet``. Source tables are read with
their declared all-text schema, so the Parquet scan reads exactly the
declared columns and any later projection narrows the scan further (column
pruning reaches ``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinistar.schemas import SOURCE_COLUMNS, SOURCE_TABLES, source_schema
from clinistar.session import run_concurrently


def table_path(root: str, name: str) -> str:
    """Location of one Parquet table under a source folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; source tables are read with their declared text schema.

    A missing or renamed column is an error, not a column of nulls.
    """
    path = table_path(root, name)
    found = spark.read.parquet(path)
    if name not in SOURCE_COLUMNS:
        return found
    present = set(found.columns)
    missing = [c for c in SOURCE_COLUMNS[name] if c not in present]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}")
    return spark.read.schema(source_schema(name)).parquet(path)


def read_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The six source tables as DataFrames, keyed by table name.

    Each table's columns are read from its files once, side by side.
    """
    return run_concurrently({name: (lambda n=name: read_table(spark, root, n)) for name in SOURCE_TABLES}, len(SOURCE_TABLES))
