"""File sinks: gzip CSV, gzip Parquet and JSON lines, one folder per table.

Writes replace earlier output (overwrite), so a rerun gives the same files.
Tables land under ``<root>/<format>/<table>/``. Every task writes its own
part files in parallel; nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinistar.session import run_concurrently
from clinistar.sources.csv import CSV_READ_OPTIONS, restore_empty

FORMATS: tuple[str, ...] = ("csv", "parquet", "json")

# CSV as written: header, comma, double quotes doubled inside quoted fields,
# no trimming; null is an empty unquoted field and '' is written as "".
CSV_WRITE_OPTIONS: dict[str, str] = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

DEFAULT_COMPRESSION: dict[str, str] = {"csv": "gzip", "parquet": "gzip", "json": "none"}


def csv_line(df: DataFrame) -> Column:
    """A row as one CSV record.

    A text is quoted if it is empty, holds a comma, quote or line break, or starts or ends
    with a blank; quotes inside are doubled. Null is an unquoted empty field.
    """

    def field(name: str) -> Column:
        text = F.col(f"`{name}`").cast("string")
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(text.rlike(r'[,"\r\n]|\A\s|\s\z|\A\z'), quoted).otherwise(F.coalesce(text, F.lit("")))

    return F.array_join(F.array(*map(field, df.columns)), ",")


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", compression: str = "gzip") -> None:
    """Write CSV files that all start with the header line.

    Spark's own CSV writer leaves blanks at the ends of a value unquoted, and other
    readers trim them. Every task writes one file, so it puts the header before its first record.
    """
    header = ",".join(df.columns)

    def with_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([header])], ["value"])
        for batch in batches:
            yield pa.RecordBatch.from_arrays(batch.columns, ["value"])

    lines = df.select(csv_line(df).alias("value")).mapInArrow(with_header, "value string")
    lines.write.mode(mode).option("compression", compression).option("maxRecordsPerFile", 0).text(path)


def table_folder(root: str, fmt: str, table: str) -> str:
    """``<root>/<format>/<table>``: where a published table's files live."""
    return f"{root.rstrip('/')}/{fmt}/{table}"


def write_table(
    df: DataFrame,
    path: str,
    fmt: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Write ``df`` to ``path`` in ``fmt`` ('csv', 'parquet' or 'json')."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}")
    if fmt == "csv" and not partition_by:
        return write_csv(df, path, mode, compression or DEFAULT_COMPRESSION[fmt])
    writer = df.write.mode(mode).option("compression", compression or DEFAULT_COMPRESSION[fmt])
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        writer.option("ignoreNullFields", "false").json(path)


def read_back(spark: SparkSession, path: str, fmt: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a folder written by ``write_table`` with the same conventions.

    CSV and JSON are read with ``schema`` when given (text columns otherwise
    come back as text; CSV without a schema reads every column as text).
    """
    if fmt == "parquet":
        df = spark.read.parquet(path)
        return df.select(*[f.name for f in schema.fields]) if schema else df
    if fmt == "csv":
        reader = spark.read.options(**CSV_READ_OPTIONS)
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.csv(path)
        return df.select(
            *[
                restore_empty(c).alias(c) if isinstance(t, T.StringType) else F.col(c)
                for c, t in [(f.name, f.dataType) for f in df.schema.fields]
            ]
        )
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_formats(
    df: DataFrame,
    root: str,
    table: str,
    formats: Sequence[str] = FORMATS,
) -> dict[str, str]:
    """Publish one table in several formats; returns format -> folder.

    When Parquet is among the formats it is written first and the other
    formats are written, concurrently, from the Parquet copy: the table is
    computed once, and the later writes survive lost executors by rereading
    files instead of recomputing the table. JSON is compressed here, since its
    lines repeat every column name and would be most of what is written.
    """
    spark = df.sparkSession
    folders = {fmt: table_folder(root, fmt, table) for fmt in formats}
    source = df
    rest = list(formats)
    if "parquet" in folders:
        write_table(df, folders["parquet"], "parquet")
        source = spark.read.parquet(folders["parquet"])
        rest.remove("parquet")
    run_concurrently({fmt: (lambda f=fmt: write_table(source, folders[f], f, compression="gzip")) for fmt in rest})
    return folders


def write_partitioned(
    df: DataFrame, path: str, column: str, fmt: str = "parquet", max_records_per_file: int = 5_000_000
) -> DataFrame:
    """Write ``df`` with one folder per value of ``column``; return the folder read back.

    Values differing in case or blanks get separate folders. Reading back
    with the written schema keeps the partition column as text exactly as
    written (no type inference from folder names). Rows are gathered by value
    before the write, so a value has few files, and one that holds a third of all
    rows is split over several tasks; ``max_records_per_file`` bounds file size.
    """
    if column not in df.columns:
        raise ValueError(f"unknown partition column {column!r}")
    writer = (
        df.hint("rebalance", column).write.mode("overwrite")
        .option("compression", DEFAULT_COMPRESSION[fmt])
        .option("maxRecordsPerFile", str(max_records_per_file))
        .partitionBy(column)
    )
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "json":
        writer.option("ignoreNullFields", "false").json(path)
    else:
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    spark = df.sparkSession
    reader = spark.read.schema(df.schema)
    back = reader.parquet(path) if fmt == "parquet" else reader.json(path) if fmt == "json" else read_back(
        spark, path, fmt, df.schema
    )
    return back.select(*df.columns)
