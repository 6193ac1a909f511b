"""Table profiles: one row per column with counts, computed in one pass per table.

Each profile is a single global aggregate per table (partial aggregates per
task, one tiny final merge), then turned into one row per column.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
# At 1% a 5% error is five standard deviations away; each sketch holds
# about 16 KB per column and task.
DISTINCT_RSD = 0.01


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per column of each table: position, name, type, non-null values and row count."""
    out = []
    for table, df in tables.items():
        fields = df.schema.fields
        agg = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)],
        )
        entries = F.array(
            *[
                F.struct(
                    F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"_nn{i}").alias("non_null"),
                )
                for i, f in enumerate(fields)
            ]
        )
        out.append(
            agg.select("_rows", F.inline(entries)).select(
                F.lit(table).alias("table_name"), F.col("position").cast("int"), "column_name",
                "data_type", F.col("non_null").cast("bigint"), F.col("_rows").cast("bigint").alias("row_count"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), out)


def approx_table_profile(tables: Mapping[str, DataFrame], rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per column: exact non-null count and a sketch estimate of its distinct non-null values.

    Distinct values compare exactly as text. Each table is unpivoted to
    (column, value) inside the scan's tasks and aggregated per column, so
    every aggregation group holds one sketch; each task sends one partial
    sketch per column to the final merge.
    """
    out = []
    for table, df in tables.items():
        cells = F.array(
            *[
                F.struct(F.lit(i).alias("_pos"), F.col(c).cast("string").alias("_value"))
                for i, c in enumerate(df.columns)
            ]
        )
        names = F.array(*[F.lit(c) for c in df.columns])
        per_column = df.select(F.inline(cells)).groupBy("_pos").agg(
            F.count("_value").alias("non_null"),
            F.approx_count_distinct("_value", rsd).alias("distinct_estimate"),
        )
        out.append(
            per_column.select(
                F.lit(table).alias("table_name"),
                F.element_at(names, F.col("_pos") + 1).alias("column_name"),
                F.col("non_null").cast("bigint"),
                F.col("distinct_estimate").cast("double"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), out)
