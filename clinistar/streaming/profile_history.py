"""How the source columns develop over the raw deliveries.

Every run summarises only its own files. Exact counts and a sketch of the distinct values
are added to the totals after the run before, so earlier files are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinistar.schemas import SOURCE_COLUMNS
from clinistar.sources.records import file_records
from clinistar.streaming.runs import RunStore

# 2**14 registers give a standard error of 0.8%.
SKETCH_SIZE = 14

_COUNTS = "delivery_seq long, table_name string, column_name string, records long, non_null long"


def _file_summaries(deliveries: DataFrame) -> DataFrame:
    """Per delivery and declared column: records, filled values and a sketch of the distinct ones."""
    width = max(map(len, SOURCE_COLUMNS.values()))
    cell = lambda i: F.get("cells", F.lit(i))
    good = file_records(deliveries).where("reason is null")
    # All columns of a file are summarised side by side, without a row per value.
    sums = good.groupBy("delivery_seq").agg(
        F.count(F.lit(1)).alias("records"),
        F.array(*[F.struct(F.count(cell(i)).alias("non_null"), F.hll_sketch_agg(cell(i), F.lit(SKETCH_SIZE)).alias("sketch")) for i in range(width)]).alias("columns"),
    )
    names = F.create_map(*[x for t, cols in SOURCE_COLUMNS.items() for x in (F.lit(t), F.array(*map(F.lit, cols)))])
    files = deliveries.select("delivery_seq", "table_name", F.posexplode(F.element_at(names, F.col("table_name"))).alias("at", "column_name"))
    summary = F.get("columns", F.col("at"))
    return files.join(sums, "delivery_seq", "left").select(
        "delivery_seq", "table_name", "column_name", F.coalesce("records", F.lit(0)).alias("records"),
        F.coalesce(summary["non_null"], F.lit(0)).alias("non_null"), summary["sketch"].alias("sketch"),
    )


def extend_profiles(deliveries: DataFrame, root: str, until: int | None = None) -> bool:
    """Add the waiting deliveries (up to ``until``) to the profiles; False if there are none.

    Deliveries of unknown tables give no rows. Malformed records are left out.
    """
    store = RunStore(deliveries.sparkSession, root)
    waiting = store.waiting(deliveries.where(F.col("table_name").isin(list(SOURCE_COLUMNS))), until)
    if not waiting:
        return False
    new, done, upto = waiting
    before = store.read("totals", _COUNTS + ", sketch binary", only_last=True)
    by_column = Window.partitionBy("table_name", "column_name")
    so_far = by_column.orderBy("delivery_seq")
    steps = _file_summaries(new).unionByName(before).withColumns({
        "records": F.sum("records").over(so_far), "non_null": F.sum("non_null").over(so_far),
        "sketch": F.when(F.count("sketch").over(so_far) > 0, F.hll_union_agg("sketch").over(so_far)),
    })
    steps = store.write("steps", upto, steps.withColumn("last", F.lead("delivery_seq").over(so_far).isNull()))
    estimate = F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("double")
    store.write("profiles", upto, steps.where(F.col("delivery_seq") > done).select(*_names(), estimate.alias("distinct_estimate")))
    store.write("totals", upto, steps.where("last").select(*_names(), "sketch"))
    store.commit(upto)
    return True


def _names() -> list[str]:
    return ["delivery_seq", "table_name", "column_name", "records", "non_null"]


def profile_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivery and column of its table, counted over everything delivered up to it."""
    return RunStore(spark, root).read("profiles", _COUNTS + ", distinct_estimate double")
