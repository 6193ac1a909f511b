"""Hospital stays for research, without names and without patients who stand out."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinistar.functions.dates import parse_calendar_date
from clinistar.functions.labels import plain_label
from clinistar.plans.stays import admissions

TRAITS = ["birth_decade", "gender", "ethnicity"]


def pseudonym(patient_id: Column | str, secret: str) -> Column:
    """A keyed hash (HMAC-SHA256) of the patient number.

    Worked out in Python, because a built-in function would show the secret in query
    plans and event logs.
    """
    key = secret.encode()

    @F.pandas_udf("string")
    def keyed_hash(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.new(key, i.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    return keyed_hash(patient_id)


def research_extract(patients: DataFrame, records: DataFrame, secret: str, k: int = 5) -> DataFrame:
    """Distinct stays of patients who share decade of birth, gender and ethnicity with at least ``k - 1`` others.

    Only registered patients with admissions count. Those whose registrations disagree in a
    trait are left out first. Missing traits are equal to each other. ``stay_days`` is null
    where a date is invalid or the discharge comes before the admission.
    """
    if not secret:
        raise ValueError("a secret is needed; without one, anybody can work out the pseudonyms")
    decade = (F.floor(F.year(parse_calendar_date("date_of_birth")) / 10) * 10).cast("int")
    traits = F.struct(decade.alias("birth_decade"), plain_label("gender").alias("gender"), plain_label("ethnicity").alias("ethnicity"))
    registered = patients.where("patient_id is not null").select("patient_id", traits.alias("traits"))
    agreed = registered.groupBy("patient_id").agg(F.min("traits").alias("traits"), F.max("traits").alias("other")).where("traits = other")
    known = agreed.join(records.select("patient_id"), "patient_id", "left_semi").select("patient_id", "traits")
    common = known.groupBy("traits").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k).select("traits")
    shown = known.join(common, "traits", "left_semi").select("patient_id", pseudonym("patient_id", secret).alias("pseudonym"), "traits.*")

    days = F.datediff("discharged", "admitted")
    return admissions(records).join(shown, "patient_id").select(
        "pseudonym", *TRAITS, "diagnosis", F.year("admitted").alias("admission_year"), F.when(days >= 0, days).alias("stay_days")
    )
