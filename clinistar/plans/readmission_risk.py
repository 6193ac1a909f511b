"""How likely a discharged patient is to come back within 30 days."""

from __future__ import annotations

import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinistar.plans.stays import admissions
from clinistar.session import stored

SIGNS = ["diagnosis", "stay", "year_before", "quarter_before", "since_last"]


def _step(number: Column) -> Column:
    """A count as one of a few steps, each twice as wide as the one before."""
    return F.floor(F.log2(number + 1) * 2).cast("string")


def discharges(records: DataFrame, days: int = 30) -> DataFrame:
    """Every discharge with what was known on its day, and whether the patient came back within ``days`` days.

    The signs are the diagnosis, the length of the stay, the patient's admission dates in
    the year and the quarter up to the discharge, and the days since the last earlier one.
    Nothing after the day of discharge enters them. A patient's admission dates form one
    array, no longer than the calendar.
    """
    known = stored(admissions(records).where("patient_id is not null and admitted is not null"), "admissions")
    dates = known.groupBy("patient_id").agg(F.collect_set("admitted").alias("dates"))
    ago = lambda d: F.datediff("discharged", d)
    before = lambda n: F.size(F.filter("dates", lambda d: ago(d).between(0, n)))
    last = F.array_max(F.filter("dates", lambda d: d < F.col("admitted")))
    return known.where("discharged >= admitted").join(dates, "patient_id").select(
        "record_id", "patient_id", F.col("discharged").alias("discharge_date"),
        F.exists("dates", lambda d: ago(d).between(-days, -1)).alias("readmitted"),
        "diagnosis",
        _step(F.datediff("discharged", "admitted")).alias("stay"),
        before(365).cast("string").alias("year_before"),
        before(90).cast("string").alias("quarter_before"),
        F.coalesce(_step(F.datediff("admitted", last)), F.lit("never")).alias("since_last"),
    )


def fit_risk(known: DataFrame, path: str) -> None:
    """Learn from discharges whose outcome is known, and store the model under ``path``.

    Discharges with the same signs are summed up to one weighted row, so the training
    table grows with the number of different cases. One discharge of each outcome without
    any sign is added: it keeps every risk between 0 and 1, also where nothing is known yet.
    """
    cases = known.groupBy(F.col("readmitted").cast("double").alias("label"), *SIGNS).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    blank = known.sparkSession.range(2).select(
        F.col("id").cast("double").alias("label"), *[F.lit(None).cast("string").alias(s) for s in SIGNS], F.lit(1.0).alias("weight")
    )
    hasher = FeatureHasher(inputCols=SIGNS, outputCol="signs", numFeatures=1 << 12)
    classifier = LogisticRegression(featuresCol="signs", labelCol="label", weightCol="weight", regParam=0.001, standardization=False, maxIter=100)
    Pipeline(stages=[hasher, classifier]).fit(stored(cases.unionByName(blank), "readmission_cases")).save(path)


def readmission_risk(records: DataFrame, path: str, split: datetime.date = datetime.date(2024, 1, 1), days: int = 30) -> DataFrame:
    """The risk of every discharge on or after ``split``, by a model learned from the time before.

    Only discharges more than ``days`` days before ``split`` are learned from, so that their
    outcome was known by then. The model is stored under ``path`` and read from there.
    """
    ended = stored(discharges(records, days), "discharges")
    fit_risk(ended.where(F.col("discharge_date") < F.lit(split - datetime.timedelta(days=days))), path)
    scored = PipelineModel.load(path).transform(ended.where(F.col("discharge_date") >= F.lit(split)))
    risk = vector_to_array("probability")[1].alias("risk")
    return scored.select("record_id", "patient_id", "discharge_date", "readmitted", risk)
