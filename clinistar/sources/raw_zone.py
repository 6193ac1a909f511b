"""The raw zone's delivery log: which files arrived, which are current, and their headers.

Deliveries are rows of (delivery_seq, file_path, table_name, arrived_at,
content). A later delivery to the same file_path rewrites the file; the
current raw zone holds, per path, the content of its latest delivery. Per-path
aggregates are partial aggregates (a path rewritten a million times still
collapses map-side), and only one row per path is joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinistar.functions.csvtext import csv_record_count, header_columns
from clinistar.schemas import SOURCE_COLUMNS


def current_files(deliveries: DataFrame) -> DataFrame:
    """Per file_path, its latest delivery: file_path, table_name, delivery_seq, arrived_at, content.

    Only paths and numbers are grouped; file contents stay where they are read
    unless the list of current deliveries is too long to broadcast.
    """
    latest = deliveries.groupBy("file_path").agg(F.max("delivery_seq").alias("delivery_seq"))
    columns = ["file_path", "table_name", "delivery_seq", "arrived_at", "content"]
    return deliveries.select(*columns).join(latest, ["file_path", "delivery_seq"], "left_semi").select(*columns)


def delivery_manifest(deliveries: DataFrame) -> DataFrame:
    """One row per delivery with its record count and version flags.

    records: CSV records after the header (quoted line breaks stay inside
    their record). replaces_earlier: an earlier delivery wrote the same path.
    current: no later delivery wrote the same path.
    """
    counted = deliveries.select(
        "delivery_seq", "file_path", "table_name", "arrived_at", csv_record_count("content").alias("records")
    )
    span = deliveries.groupBy("file_path").agg(
        F.min("delivery_seq").alias("_first"), F.max("delivery_seq").alias("_last")
    )
    return counted.join(span, "file_path").select(
        "delivery_seq", "file_path", "table_name", "arrived_at", "records",
        (F.col("delivery_seq") > F.col("_first")).alias("replaces_earlier"),
        (F.col("delivery_seq") == F.col("_last")).alias("current"),
    )


def _declared_map() -> F.Column:
    pairs = []
    for table, columns in SOURCE_COLUMNS.items():
        pairs += [F.lit(table), F.array(*[F.lit(c) for c in columns])]
    return F.create_map(*pairs)


def _with_problem(files: DataFrame) -> DataFrame:
    """Add a file's header names and how they differ from its table's declared columns (null: not at all)."""
    declared = F.element_at(_declared_map(), F.col("table_name"))
    names = F.col("header_columns")
    problem = (
        F.when(declared.isNull(), F.lit(None))
        .when(F.size(F.array_except(declared, names)) > 0, F.lit("missing"))
        .when(F.size(F.array_except(names, declared)) > 0, F.lit("extra"))
        .when(names != declared, F.lit("reordered"))
    )
    return files.withColumn("header_columns", header_columns("content")).withColumn("problem", problem)


def header_check(deliveries: DataFrame) -> DataFrame:
    """Current files whose header is not exactly their table's declared column list.

    problem: 'missing' when a declared column is absent, else 'extra' when an
    undeclared name appears, else 'reordered'. Matching files give no row.
    """
    checked = _with_problem(current_files(deliveries)).where(F.col("problem").isNotNull())
    return checked.select("file_path", "table_name", "header_columns", "problem")


def position_bound_files(deliveries: DataFrame) -> DataFrame:
    """Current files safe to load by column position: their header is exactly the declared list.

    ``read_csv_by_header`` and ``records.file_records`` read the others by name.
    Columns: file_path, table_name, delivery_seq, arrived_at, content.
    """
    return _with_problem(current_files(deliveries)).where(F.col("problem").isNull()).drop("header_columns", "problem")


def separate_by_header(deliveries: DataFrame, folder: str) -> DataFrame:
    """Write the current files in two sets, and return the report on those set aside.

    ``<folder>/by_position`` holds the files that loads by column position may read,
    ``<folder>/by_name`` the others, each with its header names and problem.
    """
    spark = deliveries.sparkSession
    position_bound_files(deliveries).write.parquet(f"{folder}/by_position")
    _with_problem(current_files(deliveries)).where(F.col("problem").isNotNull()).write.parquet(f"{folder}/by_name")
    return spark.read.parquet(f"{folder}/by_name").select("file_path", "table_name", "header_columns", "problem")
