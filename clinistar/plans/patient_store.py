"""The source tables stored by patient.

All five tables that hold a patient_id are bucketed by it alike. One patient's rows are
then read from one bucket per table, and joins on the patient need no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinistar.schemas import SOURCE_COLUMNS
from clinistar.session import run_concurrently

PATIENT_TABLES = [t for t, columns in SOURCE_COLUMNS.items() if "patient_id" in columns]

# Columns of a patient file: those of all tables, each once.
FILE_COLUMNS = list(dict.fromkeys(
    c for t in ["patients_data", "medical_records", "imaging_results", "lab_results", "trial_participants", "clinical_trials"] for c in SOURCE_COLUMNS[t]
))


def store_by_patient(tables: Mapping[str, DataFrame], root: str, prefix: str, buckets: int = 64) -> dict[str, str]:
    """Write the five patient tables bucketed by patient under ``root``; returns table -> catalog name.

    Rows are gathered by patient before the write, with busy patients split over several
    tasks, so a bucket has few files. ``buckets`` should give buckets of some 100 MB.
    """

    def write(table: str) -> str:
        name = f"{prefix}_{table}"
        rows = tables[table].hint("rebalance", "patient_id")
        writer = rows.write.mode("overwrite").format("parquet").option("path", f"{root.rstrip('/')}/{table}")
        writer.bucketBy(buckets, "patient_id").sortBy("patient_id").saveAsTable(name)
        return name

    return run_concurrently({t: (lambda t=t: write(t)) for t in PATIENT_TABLES})


def busiest_patient(spark: SparkSession, names: Mapping[str, str]) -> str | None:
    """The patient with the most rows over the five tables; the first by code point among equals."""
    counts = None
    for name in names.values():
        part = spark.table(name).where("patient_id is not null").groupBy("patient_id").count()
        counts = part if counts is None else counts.unionAll(part)
    top = counts.groupBy("patient_id").agg(F.sum("count").alias("n")).orderBy(F.desc("n"), "patient_id").first()
    return top.patient_id if top else None


def patient_file(spark: SparkSession, names: Mapping[str, str], trials: DataFrame, patient_id: str | None) -> DataFrame:
    """Every stored row of one patient, and the trials that the patient is enrolled in.

    table_name says where a row comes from; columns that its table lacks are null.
    """
    wanted = F.lit(patient_id).cast("string")
    parts = {t: spark.table(names[t]).where(F.col("patient_id") == wanted) for t in PATIENT_TABLES}
    enrolled = parts["trial_participants"].select("trial_id").distinct()
    parts["clinical_trials"] = trials.join(enrolled, "trial_id", "left_semi")
    out = None
    for table, rows in parts.items():
        columns = [F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in FILE_COLUMNS]
        part = rows.select(F.lit(table).alias("table_name"), *columns)
        out = part if out is None else out.unionAll(part)
    return out
