"""Date-form recognition on text columns, before any date is parsed.

Extracts carry dates as text. A value is an ISO date only when it is exactly
``yyyy-MM-dd`` (two-digit month and day, four-digit year) and names a real
calendar day; a US date is exactly ``MM/dd/yyyy``. Nothing is trimmed, so a
padded value is neither. All checks are built-in expressions and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
US_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def parse_iso_date(col: Column | str) -> Column:
    """The date of a text that is exactly a valid ``yyyy-MM-dd`` date, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ISO_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_us_date(col: Column | str) -> Column:
    """The date of a text that is exactly a valid ``MM/dd/yyyy`` date, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(US_PATTERN), F.try_to_date(c, "MM/dd/yyyy"))


def date_form(col: Column | str) -> Column:
    """'null', 'iso', 'us' or 'invalid' for a date text."""
    c = F.col(col) if isinstance(col, str) else col
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(parse_iso_date(c).isNotNull(), F.lit("iso"))
        .when(parse_us_date(c).isNotNull(), F.lit("us"))
        .otherwise(F.lit("invalid"))
    )


def parse_calendar_date(col: Column | str) -> Column:
    """The date of a text that is exactly a valid ISO or US date, else null."""
    return F.coalesce(parse_iso_date(col), parse_us_date(col))
