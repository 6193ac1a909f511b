"""Reading CSV extracts with Spark's CSV reader.

Extracts are comma-separated with a header; fields holding commas, quotes or
line breaks are double-quoted with inner quotes doubled. Spark's defaults
split quoted line breaks into separate records and misread doubled quotes,
so every read here uses one shared option set:

- ``multiLine``: a record may span lines inside quotes (each file is then
  read by one task, as the format requires);
- ``escape='"'``: a doubled quote is one quote;
- no whitespace trimming, so blanks around values survive;
- an unquoted empty field is null, a quoted empty field ``""`` is an empty
  string (the reader marks it with a sentinel that is mapped back to '').

Files whose header lists the declared columns in another order are read by
``read_csv_by_header``, which binds every value to its column by the header
name of its own file, never by position.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinistar.schemas import text_schema

# Stand-in the reader gives a quoted empty field; mapped back to ''.
EMPTY_MARK = "\u0000"

CSV_READ_OPTIONS: dict[str, str] = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": EMPTY_MARK,
    "mode": "FAILFAST",
}

# Records read by position have fewer cells than the widest one allowed.
POSITIONAL_READ_OPTIONS: dict[str, str] = {**CSV_READ_OPTIONS, "header": "false", "mode": "PERMISSIVE"}

# Cells read beyond twice the declared columns when a file's width is unknown.
EXTRA_CELLS = 32


def restore_empty(col: Column | str) -> Column:
    """Map the quoted-empty marker back to an empty string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == F.lit(EMPTY_MARK), F.lit("")).otherwise(c)


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: Sequence[str],
    recursive: bool = False,
    check_header: bool = True,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files whose header lists ``columns`` in order, as all-text columns.

    With ``check_header`` the reader compares each file's header with the
    declared names and fails on a difference instead of silently binding
    values to the wrong columns. A multi-line file is read whole by one
    task; when a producer guarantees that no value holds a line break,
    ``multi_line=False`` lets Spark split large files across tasks.
    """
    reader = spark.read.schema(text_schema(list(columns))).options(**CSV_READ_OPTIONS)
    reader = reader.option("multiLine", "true" if multi_line else "false")
    reader = reader.option("enforceSchema", "false" if check_header else "true")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.csv(_as_list(paths))
    return df.select(*[restore_empty(c).alias(c) for c in columns])


def read_csv_inferred(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read CSV files inferring each column's type from all of its values.

    For exploring a new source: whole numbers become int or bigint, other
    numbers double, exact ISO dates date, anything else string. Leading
    zeros of numeric-looking codes are lost, so production loads use
    ``read_csv`` with declared text columns instead.
    """
    options = {k: v for k, v in CSV_READ_OPTIONS.items() if k != "emptyValue"}
    reader = spark.read.options(**options).option("dateFormat", "yyyy-MM-dd")
    found = reader.option("inferSchema", "true").option("preferDate", "true").csv(_as_list(paths)).schema
    kinds = (T.IntegerType, T.LongType, T.DoubleType, T.DateType)
    schema = T.StructType(
        [
            T.StructField(f.name, T.DoubleType() if isinstance(f.dataType, T.DecimalType) else f.dataType if isinstance(f.dataType, kinds) else T.StringType())
            for f in found
        ]
    )
    return reader.schema(schema).csv(_as_list(paths))


def default_width(columns: Sequence[str]) -> int:
    """Cells read per record when the caller names no width."""
    return 2 * len(columns) + EXTRA_CELLS


def read_positional(
    spark: SparkSession, paths: str | Sequence[str], width: int, recursive: bool = True
) -> DataFrame:
    """Read CSV records, header lines included, as text cells ``_c0`` .. ``_c{width-1}``.

    Adds ``_file``, the file each record came from.
    """
    reader = spark.read.schema(text_schema([f"_c{i}" for i in range(width)])).options(**POSITIONAL_READ_OPTIONS)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.option("pathGlobFilter", "*.csv").csv(_as_list(paths))
    return df.select("*", F.col("_metadata.file_path").alias("_file"))


def bind_by_header(records: DataFrame, columns: Sequence[str], width: int) -> DataFrame:
    """Bind positional cells to ``columns`` by each file's own header line.

    ``records`` comes from ``read_positional``. One task reads a multi-line file from its
    start, so a file's header passes by just before its records: files are parsed once
    and nothing is shuffled. A declared column missing from a file's header reads
    as null; undeclared header names are ignored; header-only files add nothing.

    The job fails, and names the file, when a file has ``width`` columns or
    more, or a record has more cells than its header.
    """
    names = list(columns)

    def bind(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, header = None, []
        for batch in batches:
            # Where the next file begins in this batch.
            files = pc.run_end_encode(batch.column(width))
            start = 0
            for file, stop in zip(files.values.to_pylist(), files.run_ends.to_pylist()):
                rows = batch.slice(start, stop - start)
                start = stop
                if file != current:
                    current, header = file, [c[0].as_py() for c in rows.columns[:width]]
                    while header and header[-1] is None:
                        header.pop()
                    if len(header) >= width:
                        raise ValueError(f"{file} has more columns than are read")
                    rows = rows.slice(1)
                if any(c.null_count < len(c) for c in rows.columns[len(header) : width]):
                    raise ValueError(f"{file} has a record with more cells than its header")
                nothing = pa.nulls(len(rows), pa.string())
                yield pa.RecordBatch.from_arrays([rows.column(header.index(n)) if n in header else nothing for n in names], names)

    cells = records.select(*[f"_c{i}" for i in range(width)], "_file")
    return cells.mapInArrow(bind, text_schema(names)).select(*[restore_empty(c).alias(c) for c in names])


def read_csv_by_header(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: Sequence[str],
    recursive: bool = True,
    width: int | None = None,
) -> DataFrame:
    """Read every CSV file under ``paths`` (at any depth), binding columns by header name.

    ``width`` is the number of cells read per record; wider files fail
    (default: room for as many undeclared columns as declared ones, and more).
    """
    width = width or default_width(columns)
    return bind_by_header(read_positional(spark, paths, width, recursive), columns, width)
