"""Column expressions over the text of a whole CSV file.

A delivered file's text is one string: a header line, then records separated
by LF or CRLF. A line break inside a double-quoted field does not end a
record. Quoted fields pair their quotes (an inner quote is doubled), so
removing every ``"..."`` segment leaves only the text outside quotes, where
every line break ends a record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTED_SEGMENT = r'"[^"]*"'
LINE_BREAK = r"\r?\n"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def csv_record_count(content: Column | str) -> Column:
    """Number of records after the header line (0 for a header-only text)."""
    outside = F.regexp_replace(_col(content), QUOTED_SEGMENT, "")
    lines = F.filter(F.split(outside, LINE_BREAK), lambda line: line != F.lit(""))
    return F.greatest(F.size(lines) - F.lit(1), F.lit(0)).cast("bigint")


def header_line(content: Column | str) -> Column:
    """The first line of the text, without its line end."""
    first = F.substring_index(_col(content), "\n", 1)
    return F.regexp_replace(first, r"\r$", "")


def header_columns(content: Column | str) -> Column:
    """The header's names, split at commas, in file order."""
    return F.split(header_line(content), ",")
