"""People registered under several patient numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinistar.functions.dates import parse_calendar_date
from clinistar.functions.labels import plain_label
from clinistar.operators.components import connected_components
from clinistar.session import stored


def _filled(value: Column) -> Column:
    """The value, or null if it holds nothing but blanks."""
    return F.when(value.rlike(r"\S"), value)


def patient_linkage(patients: DataFrame) -> DataFrame:
    """Per patient number: the person's smallest number, and how many numbers the person has.

    Two registrations are one person's if they share the number, or the date of birth, the
    first name and either the last name or the contact number; so are all that such links
    connect. Missing, blank and invalid values link nothing. Rows without a number are left out.

    Numbers that share a trait are linked to the smallest of them, not to each other, so a
    trait that very many share costs one link per number.
    """
    born, first = parse_calendar_date("date_of_birth"), _filled(plain_label("first_name"))
    trait = lambda kind, value: F.when(
        born.isNotNull() & first.isNotNull() & value.isNotNull(), F.struct(F.lit(kind).alias("kind"), born.alias("born"), first.alias("first"), value.alias("value"))
    )
    traits = F.array(trait("name", _filled(plain_label("last_name"))), trait("contact", _filled(F.col("contact_number"))))
    known = patients.where("patient_id is not null")
    held = known.select("patient_id", F.explode(traits).alias("trait")).where("trait is not null").select("patient_id", "trait.*").distinct()
    held = stored(held, "patient_traits")
    key = ["kind", "born", "first", "value"]
    shared = held.groupBy(*key).agg(F.min("patient_id").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = held.join(shared, key).select(F.col("patient_id").alias("a"), F.col("least").alias("b"))

    people = connected_components(links)
    sizes = people.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    linked = people.join(sizes, "component").withColumnRenamed("node", "patient_id")
    return known.select("patient_id").distinct().join(linked, "patient_id", "left").select(
        "patient_id", F.coalesce("component", "patient_id").alias("person_id"), F.coalesce("size", F.lit(1)).cast("bigint").alias("patient_ids")
    )
