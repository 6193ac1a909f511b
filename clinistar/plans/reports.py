"""Operational reports over the conformed sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinistar.functions.dates import parse_calendar_date, parse_iso_date
from clinistar.functions.labels import plain_label

# Accuracy of the approximate median (rank error about 1 / accuracy); the
# sketch per group stays bounded however many admissions a diagnosis has.
MEDIAN_ACCURACY = 10_000


def length_of_stay(records: DataFrame) -> DataFrame:
    """Per diagnosis (as stored): admissions with a usable stay and their length in days.

    A stay is usable when both dates are exact ISO dates and discharge is not
    before admission; still-open admissions (no discharge date) and
    inverted or malformed dates are left out and counted in ``excluded``.
    Columns: diagnosis, admissions, excluded, min_days, avg_days,
    median_days (approximate), max_days.
    """
    admitted = parse_iso_date("admission_date")
    discharged = parse_iso_date("discharge_date")
    days = F.datediff(discharged, admitted)
    usable = admitted.isNotNull() & discharged.isNotNull() & (days >= 0)
    stays = records.select("diagnosis", F.when(usable, days).alias("_days"))
    return stays.groupBy("diagnosis").agg(
        F.count("_days").cast("bigint").alias("admissions"),
        F.count_if(F.col("_days").isNull()).cast("bigint").alias("excluded"),
        F.min("_days").cast("int").alias("min_days"),
        F.avg("_days").alias("avg_days"),
        F.percentile_approx("_days", 0.5, MEDIAN_ACCURACY).cast("int").alias("median_days"),
        F.max("_days").cast("int").alias("max_days"),
    )


def readmission_rate(records: DataFrame, days: int = 30) -> DataFrame:
    """Per diagnosis: discharges, and those followed by an admission of the patient within ``days`` days.

    Repeated rows count once. A discharge has a patient and valid dates, the
    discharge not before the admission. Any admission of the same patient 1 to
    ``days`` days later makes it a readmission. Each patient's admission dates
    form one array, no longer than the calendar, so a patient with very many
    admissions does not multiply rows.
    """
    admitted, discharged = parse_calendar_date("admission_date"), parse_calendar_date("discharge_date")
    stays = records.where("patient_id is not null").withColumns({"_in": admitted, "_out": discharged})
    dates = stays.where("_in is not null").groupBy("patient_id").agg(F.collect_set("_in").alias("_dates"))
    ended = stays.where(F.col("_out") >= F.col("_in")).distinct()
    ended = ended.groupBy("patient_id", plain_label("diagnosis").alias("diagnosis"), "_out").agg(F.count(F.lit(1)).alias("_n"))
    back = F.exists("_dates", lambda d: F.datediff(d, F.col("_out")).between(1, days))
    counts = ended.join(dates, "patient_id").groupBy("diagnosis").agg(
        F.sum("_n").alias("discharges"), F.sum(F.when(back, F.col("_n")).otherwise(0)).alias("readmitted")
    )
    return counts.withColumn("rate", F.col("readmitted") / F.col("discharges"))


def trial_lab_change(participants: DataFrame, trials: DataFrame, labs: DataFrame) -> DataFrame:
    """Per enrolment in a known trial and lab test: the last value up to enrolment and the latest after it.

    Only plain numbers count as values; several on one day give their mean.
    Repeated rows count once. A patient's results of one test form one array with
    an entry per day, so enrolments are joined to tests and not to single results.
    """
    value = F.when(F.col("test_result").rlike(r"\A[0-9]+([.][0-9]+)?\z"), F.col("test_result").cast("double"))
    results = labs.withColumns({"_day": parse_calendar_date("test_date"), "_value": value})
    results = results.where("patient_id is not null and _day is not null and _value is not null").distinct()
    daily = results.groupBy("patient_id", plain_label("test_name").alias("test"), "_day").agg(F.avg("_value").alias("_value"))
    series = daily.groupBy("patient_id", "test").agg(F.collect_list(F.struct("_day", "_value")).alias("_series"))
    enrolments = participants.join(trials.select("trial_id").distinct(), "trial_id", "left_semi").select(
        "participant_id", "trial_id", "patient_id", parse_calendar_date("enrollment_date").alias("enrollment_date")
    )
    pairs = enrolments.where("enrollment_date is not null").distinct().join(series, "patient_id")
    before = F.array_max(F.filter("_series", lambda s: s["_day"] <= F.col("enrollment_date")))
    after = F.array_max(F.filter("_series", lambda s: s["_day"] > F.col("enrollment_date")))
    return pairs.withColumns({"_before": before, "_after": after}).select(
        "participant_id", "trial_id", "patient_id", "enrollment_date", "test",
        F.col("_before._day").alias("baseline_date"), F.col("_before._value").alias("baseline_value"),
        F.col("_after._day").alias("latest_date"), F.col("_after._value").alias("latest_value"),
    )


_NUMBER = r"[0-9]+(?:[.][0-9]+)?"


def lab_range_flags(labs: DataFrame) -> DataFrame:
    """Every lab result with ``flag``: 'low', 'normal' or 'high' against its own reference range.

    A range is ``a-b`` with both ends inside, or ``<b`` without b. A result ``<c`` stands for any
    value from 0 to below c and gets a flag only if all of them would get the same. Anything else
    that is not a plain number, or a range of another form, gives null. Spaces around a text don't count.
    """

    def part(text: str, pattern: str, group: int = 1) -> Column:
        trimmed = F.trim(F.col(text))
        return F.when(trimmed.rlike(rf"\A{pattern}\z"), F.regexp_extract(trimmed, rf"\A{pattern}\z", group).cast("double"))

    span = f"({_NUMBER})-({_NUMBER})"
    value, below = part("test_result", f"({_NUMBER})"), part("test_result", f"<({_NUMBER})")
    low, high, limit = part("reference_range", span), part("reference_range", span, 2), part("reference_range", f"<({_NUMBER})")
    found = labs.withColumns({"_value": value, "_below": below, "_low": low, "_high": high, "_limit": limit})
    in_span = (
        F.when((F.col("_value") < F.col("_low")) | (F.col("_below") <= F.col("_low")), "low")
        .when(F.col("_value") > F.col("_high"), "high")
        .when(F.col("_value").isNotNull() | ((F.col("_low") == 0) & (F.col("_below") <= F.col("_high"))), "normal")
    )
    under = F.when((F.col("_value") < F.col("_limit")) | (F.col("_below") <= F.col("_limit")), "normal").when(
        (F.col("_value") >= F.col("_limit")) | (F.col("_limit") == 0), "high"
    )
    usable = F.col("_value").isNotNull() | (F.col("_below") > 0)
    flag = F.when(usable & (F.col("_low") <= F.col("_high")), in_span).when(usable & F.col("_limit").isNotNull(), under)
    return found.select(*labs.columns, flag.alias("flag"))
