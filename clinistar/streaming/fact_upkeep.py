"""The fact table kept equal to the current raw zone without rebuilding it.

A delivery's records hold from its number until the same file is delivered again. A fact
row combines one record of each side and so holds while all of them do: from the latest
of their starts to the earliest of their ends. One join of the sides per run therefore tells
at which delivery each row comes and goes, also over many deliveries at once. Only patients
whose records change in the run are joined, and sides carry each distinct row once with its
number of copies.

What a run adds and takes away is appended to a log of changes; the fact table is
the sum of the log. Files are parsed once, when they arrive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinistar.operators.skew_join import balanced_key_join, expand_weighted
from clinistar.schemas import FACT_COLUMNS, SOURCE_COLUMNS, SOURCE_TABLES
from clinistar.session import new_work_folder, run_concurrently
from clinistar.sources.records import file_records, named_cells
from clinistar.streaming.runs import RunStore

# What the fact keeps of each source that is joined on the patient.
_KEPT = {
    "patients_data": [],
    "imaging_results": ["imaging_type"],
    "medical_records": ["record_id", "treatment_description", "admission_date", "discharge_date"],
    "lab_results": ["test_name"],
}
_FILES = "delivery_seq long, file_path string"
_CHANGES = ", ".join([*[f"{c} string" for c in FACT_COLUMNS], "delivery_seq long, change long"])
_LOG = "delivery_seq long, added long, removed long, fact_rows long"

# The end of records whose file has not been delivered again.
OPEN = 2**62


def _record_schema(table: str) -> str:
    return "delivery_seq long, " + ", ".join(f"{c} string" for c in SOURCE_COLUMNS[table])


def _counted(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.groupBy(*columns, "start", "stop").agg(F.sum("copies").alias("copies"))


def _overlap(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Pairs with an equal key that hold at the same time, with the time they share."""
    renamed = right.withColumnsRenamed({c: f"_{c}" for c in ("start", "stop", "copies")})
    pairs = left.join(renamed, key).withColumns({
        "start": F.greatest("start", "_start"), "stop": F.least("stop", "_stop"), "copies": F.col("copies") * F.col("_copies"),
    })
    return pairs.where("start < stop").drop("_start", "_stop", "_copies")


def _sides(records: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The sides of the fact, each distinct row with its time and number of copies."""
    enrolments = _counted(records["trial_participants"].where("patient_id is not null"), ["trial_id", "patient_id", "enrollment_date"])
    trials = _counted(records["clinical_trials"], ["trial_id", "trial_name", "start_date", "end_date"])
    links = _overlap(enrolments, trials, "trial_id")
    sides = {"links": _counted(links, ["patient_id", "trial_name", "start_date", "end_date", "enrollment_date"])}
    for table, columns in _KEPT.items():
        sides[table] = _counted(records[table].where("patient_id is not null"), ["patient_id", *columns])
    return sides


def update_fact(deliveries: DataFrame, root: str, until: int | None = None) -> bool:
    """Apply the deliveries that wait (up to ``until``), rewritten files included; False without any.

    Malformed records are left out.
    """
    spark = deliveries.sparkSession
    store = RunStore(spark, root)
    waiting = store.waiting(deliveries, until)
    if not waiting:
        return False
    new, done, upto = waiting
    split = f"{new_work_folder(spark, 'fact_upkeep')}/records"
    file_records(new).where("reason is null").select("delivery_seq", "table_name", "cells").write.partitionBy("table_name").parquet(split)
    split_rows = spark.read.schema("delivery_seq long, cells array<string>, table_name string").parquet(split).withColumn("reason", F.lit(None))
    arrived = run_concurrently(
        {t: (lambda t=t: store.write(f"records/{t}", upto, named_cells(split_rows, t, "delivery_seq"))) for t in SOURCE_TABLES}
    )
    files = store.read("files", _FILES).unionByName(store.write("files", upto, new.select("delivery_seq", "file_path")))
    replaced = F.lead("delivery_seq").over(Window.partitionBy("file_path").orderBy("delivery_seq"))
    held = files.withColumn("stop", F.coalesce(replaced, F.lit(OPEN))).where(F.col("stop") > done).drop("file_path")

    # Everything that held before this run starts alike, so that copies from many files become one row.
    start = F.greatest(F.col("delivery_seq"), F.lit(done)).alias("start")
    records = {
        t: store.read(f"records/{t}", _record_schema(t)).unionByName(arrived[t]).join(held, "delivery_seq").select(
            *SOURCE_COLUMNS[t], start, "stop", F.lit(1).alias("copies")
        )
        for t in SOURCE_TABLES
    }
    changes_now = (F.col("start") > done) | (F.col("stop") < OPEN)
    folder = new_work_folder(spark, "fact_sides")
    sides = _sides(records)
    run_concurrently({name: (lambda n=name: sides[n].write.parquet(f"{folder}/{n}")) for name in sides})
    sides = {name: spark.read.schema(side.schema).parquet(f"{folder}/{name}") for name, side in sides.items()}
    touched = reduce(DataFrame.unionAll, [s.where(changes_now).select("patient_id") for s in sides.values()]).distinct()
    parts = []
    for name, side in sides.items():
        of_touched = side.join(touched, "patient_id", "left_semi") if done >= 0 else side
        parts.append(of_touched.withColumnsRenamed({c: f"{c}_{name}" for c in ("start", "stop", "copies")}))

    rows = balanced_key_join(parts, "patient_id", [f"copies_{n}" for n in sides], pin_tasks=False)
    rows = rows.withColumns({"start": F.greatest(*[f"start_{n}" for n in sides]), "stop": F.least(*[f"stop_{n}" for n in sides])})
    steps = F.array(
        F.struct(F.col("start").alias("delivery_seq"), F.col("weight").alias("change")),
        F.struct(F.col("stop").alias("delivery_seq"), (-F.col("weight")).alias("change")),
    )
    steps = rows.where("start < stop").where(changes_now).select(*FACT_COLUMNS, F.inline(steps))
    steps = steps.where((F.col("delivery_seq") > done) & (F.col("delivery_seq") < OPEN))
    net = steps.groupBy(*FACT_COLUMNS, "delivery_seq").agg(F.sum("change").alias("change")).where("change <> 0")
    changes = store.write("changes", upto, net)

    before = store.read("log", _LOG, only_last=True).agg(F.max_by("fact_rows", "delivery_seq")).first()[0] or 0
    sums = changes.groupBy("delivery_seq").agg(
        F.sum(F.greatest("change", F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("removed")
    )
    log = new.select("delivery_seq").join(sums, "delivery_seq", "left").fillna(0)
    # One row per delivery.
    rows_after = F.lit(before) + F.sum(F.col("added") - F.col("removed")).over(Window.orderBy("delivery_seq"))
    store.write("log", upto, log.withColumn("fact_rows", rows_after.cast("long")))
    store.commit(upto)
    return True


def change_log(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery: the fact rows it added and removed, and how many there were afterwards."""
    return RunStore(spark, root).read("log", _LOG)


def current_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact table after the last run, repeated rows included."""
    changes = RunStore(spark, root).read("changes", _CHANGES)
    return expand_weighted(changes.groupBy(*FACT_COLUMNS).agg(F.sum("change").alias("weight")))
