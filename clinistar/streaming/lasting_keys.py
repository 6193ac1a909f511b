"""Generated keys that a dimension's rows keep while raw files keep arriving.

A register stores every attribute combination ever delivered with its key. A run looks up
the combinations of its deliveries and numbers only the unknown ones, from the highest key on,
in order of first appearance. Numbers are given per file and shifted by the files before it, so
no step orders all rows in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinistar.schemas import KEYED_DIMENSIONS
from clinistar.sources.records import file_records, named_cells
from clinistar.streaming.runs import RunStore


def _register_schema(dimension: str) -> str:
    _, columns, key = KEYED_DIMENSIONS[dimension]
    return f"{key} long, " + ", ".join(f"{c} string" for c in columns) + ", first_delivery long"


def extend_keys(deliveries: DataFrame, root: str, dimension: str, until: int | None = None) -> bool:
    """Give keys to the rows that waiting deliveries (up to ``until``) add to ``dimension``; False without any.

    Text compares exactly, a null equals a null. Malformed records are left out.
    """
    source, columns, key = KEYED_DIMENSIONS[dimension]
    spark = deliveries.sparkSession
    store = RunStore(spark, root)
    waiting = store.waiting(deliveries.where(F.col("table_name") == source), until)
    if not waiting:
        return False
    new, _, upto = waiting
    seen = named_cells(file_records(new), source, "delivery_seq", "place").groupBy(*columns).agg(
        F.min(F.struct("delivery_seq", "place")).alias("at")
    )
    known = read_keys(spark, root, dimension)
    same = reduce(lambda a, b: a & b, [seen[c].eqNullSafe(known[c]) for c in columns])
    fresh = store.write("unknown", upto, seen.join(known, same, "left_anti").select(*columns, "at.*"))
    highest = known.agg(F.max(key)).first()[0]
    first = 0 if highest is None else highest + 1
    # One row per delivery with new rows: what the deliveries before it take up.
    sizes = fresh.groupBy("delivery_seq").agg(F.count(F.lit(1)).alias("size"))
    sizes = sizes.select("delivery_seq", (F.sum("size").over(Window.orderBy("delivery_seq")) - F.col("size")).alias("before"))
    place = F.row_number().over(Window.partitionBy("delivery_seq").orderBy("place"))
    numbered = fresh.withColumn("rank", place).join(sizes, "delivery_seq")
    number = F.lit(first) + F.col("before") + F.col("rank") - 1
    store.write("keys", upto, numbered.select(number.cast("long").alias(key), *columns, F.col("delivery_seq").alias("first_delivery")))
    store.commit(upto)
    return True


def read_keys(spark: SparkSession, root: str, dimension: str) -> DataFrame:
    """The dimension so far: generated key, attributes and the delivery that brought them first."""
    return RunStore(spark, root).read("keys", _register_schema(dimension))
