"""Landing source tables in the raw zone as CSV, with a status per table.

Each table is written under its landed name, ``<raw>/<name>.csv``, with a
header and the values as unchanged text (no type inference, so leading
zeros, 'NA' and blanks survive). The landed name is a folder of part files
written in parallel by Spark; Spark readers read it as one CSV source. A
failure on one table is reported in its row and the other tables still land.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinistar.schemas import LANDED_NAMES
from clinistar.session import run_concurrently
from clinistar.sinks.files import CSV_WRITE_OPTIONS
from clinistar.sources.csv import read_csv

STATUS_SCHEMA = "table_name string, status string, error string, row_count bigint"


def landed_path(raw_root: str, landed_name: str) -> str:
    """Where a table lands: ``<raw>/<name>.csv``."""
    return f"{raw_root.rstrip('/')}/{landed_name}.csv"


def land_tables(
    tables: Mapping[str, DataFrame],
    raw_root: str,
    names: Mapping[str, str] = LANDED_NAMES,
    workers: int = 4,
) -> DataFrame:
    """Write each table to the raw zone; one status row per table.

    Columns: table_name (landed name), status ('ok' or 'failed'), error
    (null when ok) and row_count (records read back from the landed CSV,
    quoted multi-line fields whole; null when failed). The writes happen
    when this is called, a few tables at a time; the read-back counts run
    with the returned frame.
    """
    if not tables:
        raise ValueError("nothing to land")
    spark = next(iter(tables.values())).sparkSession

    def land(table: str) -> DataFrame:
        name = names.get(table, table)
        path = landed_path(raw_root, name)
        df = tables[table]
        try:
            df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).option("compression", "none").csv(path)
        except Exception as exc:  # report the failure and land the other tables
            return spark.createDataFrame([(name, "failed", str(exc), None)], STATUS_SCHEMA)
        counted = read_csv(spark, path, df.columns).agg(F.count(F.lit(1)).alias("row_count"))
        return counted.select(
            F.lit(name).alias("table_name"), F.lit("ok").alias("status"),
            F.lit(None).cast("string").alias("error"), F.col("row_count").cast("bigint"),
        )

    results = run_concurrently({table: (lambda t=table: land(t)) for table in tables}, workers)
    out = None
    for table in tables:
        out = results[table] if out is None else out.unionByName(results[table])
    return out
