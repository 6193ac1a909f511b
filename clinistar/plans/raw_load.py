"""Loading the current raw zone with an account of every record.

Files are split once. Records that fit their file's header go to the clean table of
their source, all others to a quarantine with the reason; nothing is trimmed or padded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinistar.schemas import SOURCE_TABLES
from clinistar.session import run_concurrently
from clinistar.sources.raw_zone import current_files
from clinistar.sources.records import file_records, named_cells


_RECORDS = "table_name string, file_path string, place long, cells array<string>, reason string, record string"


def split_current(deliveries: DataFrame, folder: str) -> DataFrame:
    """The records of all current files, split once and kept in ``folder``."""
    file_records(current_files(deliveries)).write.partitionBy("table_name").parquet(folder)
    return deliveries.sparkSession.read.schema(_RECORDS).parquet(folder)


def current_tables(deliveries: DataFrame, folder: str) -> dict[str, DataFrame]:
    """The source tables as the current raw files hold them; malformed records are left out."""
    records = split_current(deliveries, folder)
    return {table: named_cells(records, table) for table in SOURCE_TABLES}


def load_raw_zone(deliveries: DataFrame, folder: str) -> DataFrame:
    """Write the clean tables and the quarantine under ``folder``; return the records per current file.

    ``<folder>/clean/<table>`` holds a source table's declared columns as text,
    ``<folder>/quarantine`` file_path, table_name, place, reason and record. Result: file_path,
    table_name, loaded and quarantined, with a row for every current file, also without records.
    """
    records = split_current(deliveries, f"{folder}/records")
    bad = records.where(F.col("reason").isNotNull()).select("file_path", "table_name", "place", "reason", "record")
    writes = {t: (lambda t=t: named_cells(records, t).write.parquet(f"{folder}/clean/{t}")) for t in SOURCE_TABLES}
    run_concurrently({**writes, "quarantine": lambda: bad.write.parquet(f"{folder}/quarantine")})
    counts = records.groupBy("file_path").agg(
        F.count_if(F.col("reason").isNull()).alias("loaded"), F.count("reason").alias("quarantined")
    )
    number = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
    return current_files(deliveries).select("file_path", "table_name").join(counts, "file_path", "left").select(
        "file_path", "table_name", number("loaded"), number("quarantined")
    )
