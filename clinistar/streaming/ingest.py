"""Incremental ingestion of raw CSV files as they are delivered.

A Structured Streaming file source watches one table's raw folder (dated
sub-folders at any depth). Its checkpoint keeps the log of files already
taken, so each file path is loaded once: a restart resumes where the last run
stopped, an idle run adds nothing, and a file rewritten later under a path
already taken is ignored.

Files may list the declared columns in any order, so each micro-batch binds
values by its files' own header lines (a file is never split across
micro-batches). Every micro-batch is written to its own folder under the
target, ``batch_id=<n>``, with overwrite: a micro-batch re-run after a
failure replaces its own output instead of appending twice, which makes the
append exactly-once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clinistar.schemas import text_schema
from clinistar.session import path_exists
from clinistar.sources.csv import POSITIONAL_READ_OPTIONS, bind_by_header, default_width


# By default Spark forgets files after a week: older ones that arrive late would
# be skipped, and rewritten ones loaded again. A feed lives longer than that.
MAX_FILE_AGE = "36500d"


def file_stream(
    spark: SparkSession, source_dir: str, width: int, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of CSV records (headers included) as positional text cells, with their file.

    ``max_files_per_trigger`` bounds a micro-batch, so a large backlog is
    taken in several bounded batches instead of one.
    """
    reader = (
        spark.readStream.schema(text_schema([f"_c{i}" for i in range(width)]))
        .options(**POSITIONAL_READ_OPTIONS)
        .option("maxFileAge", MAX_FILE_AGE)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.csv(source_dir)
    return stream.select("*", F.col("_metadata.file_path").alias("_file"))


def _writer(columns: Sequence[str], width: int, target: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = bind_by_header(batch, columns, width)
        rows.write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch_id={batch_id}")

    return write_batch


def start_ingest(
    spark: SparkSession,
    source_dir: str,
    columns: Sequence[str],
    target: str,
    checkpoint: str,
    width: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start ingesting new CSV files under ``source_dir`` into ``target``.

    With ``available_now`` the query takes every file not yet taken and
    stops; otherwise it keeps running on ``processing_time`` triggers.
    """
    width = width or default_width(columns)
    writer = (
        file_stream(spark, source_dir, width, max_files_per_trigger)
        .writeStream.foreachBatch(_writer(list(columns), width, target))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_available(
    spark: SparkSession,
    source_dir: str,
    columns: Sequence[str],
    target: str,
    checkpoint: str,
    width: int | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Take every file delivered so far and stop (one scheduled run)."""
    query = start_ingest(
        spark, source_dir, columns, target, checkpoint, width, available_now=True,
        max_files_per_trigger=max_files_per_trigger,
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_ingested(spark: SparkSession, target: str, columns: Sequence[str]) -> DataFrame:
    """Everything ingested so far into ``target``, as the declared text columns."""
    schema = text_schema(list(columns))
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(target).select(*columns)
