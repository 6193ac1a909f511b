"""History of every patient's registration over the raw deliveries.

Each run compares the patients of its deliveries with their latest known version only,
and writes the versions that start. When a version ends follows from the next one's start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinistar.schemas import PATIENT_DIM_COLUMNS
from clinistar.sources.records import file_records, named_cells
from clinistar.streaming.runs import RunStore

DETAILS = PATIENT_DIM_COLUMNS[1:]

_VERSIONS = ", ".join(["patient_id string, version int", *[f"{c} string" for c in DETAILS], "valid_from timestamp, delivery_seq long"])


def extend_history(deliveries: DataFrame, root: str, until: int | None = None) -> bool:
    """Take the patient deliveries that wait (up to ``until``); False if there are none.

    A delivery's last record of a patient counts. It starts a version if any detail differs
    from the patient's version before (exact text, a null equal to a null). Records without a
    patient_id, and malformed ones, are left out.
    """
    store = RunStore(deliveries.sparkSession, root)
    waiting = store.waiting(deliveries.where("table_name = 'patients_data'"), until)
    if not waiting:
        return False
    new, _, upto = waiting
    records = named_cells(file_records(new), "patients_data", "delivery_seq", "arrived_at", "place")
    states = records.where("patient_id is not null").groupBy("patient_id", "delivery_seq").agg(
        F.max_by(F.struct(*DETAILS), "place").alias("details"), F.first("arrived_at").alias("valid_from")
    )
    known = store.read("versions", _VERSIONS).join(states.select("patient_id").distinct(), "patient_id", "left_semi")
    latest = known.groupBy("patient_id").agg(F.max_by(F.struct("version", F.struct(*DETAILS).alias("details")), "version").alias("last"))
    before = latest.select(
        "patient_id", F.lit(-1).cast("long").alias("delivery_seq"), "last.details", F.lit(None).cast("timestamp").alias("valid_from"), "last.version"
    )
    by_patient = Window.partitionBy("patient_id").orderBy("delivery_seq")
    steps = states.withColumn("version", F.lit(None).cast("int")).unionByName(before)
    steps = steps.withColumn("starts", F.col("version").isNull() & ~F.col("details").eqNullSafe(F.lag("details").over(by_patient)))
    number = F.coalesce(F.first("version").over(by_patient), F.lit(0)) + F.sum(F.col("starts").cast("int")).over(by_patient)
    versions = steps.withColumn("version", number.cast("int")).where("starts")
    store.write("versions", upto, versions.select("patient_id", "version", "details.*", "valid_from", "delivery_seq"))
    store.commit(upto)
    return True


def patient_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions so far, each with the time from and to which it held; the current one has no end."""
    following = F.lead("valid_from").over(Window.partitionBy("patient_id").orderBy("version"))
    rows = RunStore(spark, root).read("versions", _VERSIONS).withColumn("valid_to", following)
    last = F.lead("version").over(Window.partitionBy("patient_id").orderBy("version")).isNull()
    return rows.withColumn("is_current", last).select(
        "patient_id", "version", *DETAILS, "valid_from", "valid_to", "is_current"
    )
