"""Hospital stays: what happened during them, and how full the hospital was.

A stay covers the days from admission through discharge, both included. It needs a valid
admission date. Without a discharge date it goes on; an invalid or earlier one makes it
no stay. Repeated admissions count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinistar.functions.dates import parse_calendar_date
from clinistar.functions.labels import plain_label

# Days per period by which stays and events meet.
PERIOD_DAYS = 32


def admissions(records: DataFrame) -> DataFrame:
    """Distinct admissions with parsed dates (null if invalid) and plain diagnosis. Whole rows are compared, by digest."""
    return records.select(
        "record_id", "patient_id", plain_label("diagnosis").alias("diagnosis"), parse_calendar_date("admission_date").alias("admitted"),
        parse_calendar_date("discharge_date").alias("discharged"), F.sha2(F.to_json(F.struct(*records.columns)), 256).alias("_row"),
    ).distinct().drop("_row")


def stays(records: DataFrame) -> DataFrame:
    """Distinct stays: record_id, patient_id, admitted and discharged (null while it goes on)."""
    rows = records.select(
        "record_id", "patient_id", parse_calendar_date("admission_date").alias("admitted"),
        parse_calendar_date("discharge_date").alias("discharged"), F.col("discharge_date").isNull().alias("open"),
    )
    return rows.where("admitted is not null and (open or discharged >= admitted)").drop("open").distinct()


def _events(labs: DataFrame, images: DataFrame) -> DataFrame:
    """Distinct lab results and images in one form. Long findings are compared by digest."""
    rest = lambda *columns: F.sha2(F.to_json(F.struct(*columns)), 256).alias("_rest")
    results = labs.select(
        F.lit("lab").alias("event_type"), "result_id", "patient_id", F.col("test_name").alias("event_name"),
        F.col("test_date").alias("_day"), rest("test_result", "reference_range"),
    )
    pictures = images.select(
        F.lit("image").alias("event_type"), "result_id", "patient_id", F.col("imaging_type").alias("event_name"),
        F.col("imaging_date").alias("_day"), rest("image_url", "findings"),
    )
    rows = results.unionByName(pictures).distinct()
    return rows.withColumn("event_date", parse_calendar_date("_day")).drop("_day", "_rest")


def events_by_admission(records: DataFrame, labs: DataFrame, images: DataFrame) -> DataFrame:
    """Every lab result and image with each stay of the patient that covers its date.

    Events in no stay have a null record_id and admission_date. Stays are dealt to
    the periods they touch, so an event meets only the stays around its date, and a
    patient with very many events or a very long stay is spread over all periods.
    """
    events = _events(labs, images)
    period = lambda day: F.floor(F.unix_date(day) / PERIOD_DAYS).cast("int")
    placed = F.col("patient_id").isNotNull() & F.col("event_date").isNotNull()
    dates = labs.select(parse_calendar_date("test_date").alias("day")).unionAll(images.select(parse_calendar_date("imaging_date")))
    last = dates.agg(F.max("day")).first()[0]
    last_day = F.lit(last).cast("date")
    until = F.least(F.coalesce("discharged", last_day), last_day)
    known = stays(records).where("patient_id is not null").withColumn("until", until).where("until >= admitted")
    known = known.withColumn("period", F.explode(F.sequence(period(F.col("admitted")), period(F.col("until")))))
    known = known.select(F.col("patient_id").alias("_patient"), "period", "record_id", F.col("admitted").alias("admission_date"), "until")
    dated = events.where(placed).withColumn("_period", period(F.col("event_date")))
    during = (F.col("patient_id") == F.col("_patient")) & (F.col("_period") == F.col("period"))
    during &= F.col("event_date").between(F.col("admission_date"), F.col("until"))
    columns = ["event_type", "result_id", "patient_id", "event_name", "event_date", "record_id", "admission_date"]
    found = dated.join(known, during, "left").select(*columns)
    no_stay = {"record_id": F.lit(None).cast("string"), "admission_date": F.lit(None).cast("date")}
    return found.unionByName(events.where(~placed).withColumns(no_stay).select(*columns))


def daily_census(records: DataFrame) -> DataFrame:
    """Per calendar day: patients in hospital, admissions and discharges.

    Stays of one patient that overlap or touch are joined first, so a patient counts once
    a day. The days then follow from the arrivals and departures by a running total.
    """
    known = stays(records).where("patient_id is not null")
    in_out = known.groupBy("admitted", "discharged").agg(F.count(F.lit(1)).alias("n"))
    moves = in_out.select(F.inline(F.array(
        F.struct(F.col("admitted").alias("day"), F.col("n").alias("admissions"), F.lit(0).alias("discharges")),
        F.struct(F.col("discharged").alias("day"), F.lit(0).cast("long").alias("admissions"), F.col("n").alias("discharges")),
    ))).where("day is not null").groupBy("day").agg(F.sum("admissions").alias("admissions"), F.sum("discharges").alias("discharges"))

    # At most one row per patient and admission day; an open stay ends after any other.
    far = F.lit("9999-12-31").cast("date")
    spells = known.groupBy("patient_id", "admitted").agg(F.max(F.coalesce("discharged", far)).alias("until"))
    by_patient = Window.partitionBy("patient_id").orderBy("admitted")
    earlier = F.max("until").over(by_patient.rowsBetween(Window.unboundedPreceding, -1))
    # What the patient's earlier stays have not covered yet.
    spells = spells.withColumn("begin", F.greatest(F.col("admitted"), F.date_add(F.when(earlier < far, earlier), 1)))
    spells = spells.withColumn("begin", F.when(earlier == far, None).otherwise(F.col("begin"))).where("begin <= until")
    changes = spells.select(F.inline(F.array(
        F.struct(F.col("begin").alias("day"), F.lit(1).alias("change")),
        F.struct(F.when(F.col("until") < far, F.date_add("until", 1)).alias("day"), F.lit(-1).alias("change")),
    ))).where("day is not null").groupBy("day").agg(F.sum("change").alias("change"))

    bounds = moves.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    days = bounds.select(F.explode(F.sequence("first", "last")).alias("day"))
    present = F.sum(F.coalesce("change", F.lit(0))).over(Window.orderBy("day"))
    number = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
    return days.join(changes, "day", "left").join(moves, "day", "left").select(
        "day", present.cast("bigint").alias("patients"), number("admissions"), number("discharges")
    )
