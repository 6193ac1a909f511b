"""Records of delivered CSV files, taken from the files' whole text.

Spark's CSV reader trims or pads a record that has the wrong number of fields, and
turns a CRLF inside quotes into LF. Loads that must account for every record use this
splitter: values keep every character, and a record that doesn't fit its file's header is
set apart with the reason. A multi-line CSV file can only be split from its start, so
one task reads one file, as with Spark's reader; files are spread over all tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinistar.schemas import SOURCE_COLUMNS

# A quoted field with what follows its closing quote, or an unquoted one.
FIELD = re.compile(r'"((?:[^"]++|"")*+)"([^,\n]*)|([^,\n]*)')

WRONG_HEADER = "the header is not the declared columns"
WRONG_WIDTH = "another number of fields than the header"
OPEN_QUOTE = "a quoted field never closes"

_BATCH_CHARS = 1 << 23

RECORD_COLUMNS = (
    "delivery_seq long, file_path string, table_name string, arrived_at timestamp, "
    "place long, cells array<string>, reason string, record string"
)


def split_records(text: str) -> Iterator[tuple[str, list[str | None] | None]]:
    """Every record of a CSV text, as it stands and as its fields.

    Unquoted empty fields are None. The fields are None as a whole when a quoted field
    never closes; such a record reaches to the end of the text. Empty lines are no records.
    """
    at, size = 0, len(text)
    while at < size:
        stop = text.find("\n", at)
        stop = size if stop < 0 else stop
        if text.find('"', at, stop) < 0:
            line = text[at : stop - 1] if stop < size and text[stop - 1] == "\r" and stop > at else text[at:stop]
            if line:
                yield line, [value or None for value in line.split(",")]
            at = stop + 1
            continue
        start, fields, ended = at, [], False
        while not ended:
            found = FIELD.match(text, at)
            quoted, after, plain = found.groups()
            if quoted is None and text.startswith('"', at):
                yield text[start:], None
                return
            at = found.end()
            ended = at == size or text[at] == "\n"
            rest = plain if quoted is None else after
            if ended and at < size and rest.endswith("\r"):
                rest = rest[:-1]
            fields.append((rest or None) if quoted is None else quoted.replace('""', '"') + rest)
            at += 1
        yield text[start : at - 1].removesuffix("\r") if at <= size else text[start:], fields


def bound_records(text: str, columns: list[str]) -> Iterator[tuple[list[str | None] | None, str | None, str | None]]:
    """Every record after the header line: its cells in the order of ``columns``, or why not and its text."""
    first, _, body = text.partition("\n")
    _, header = next(split_records(first.removesuffix("\r")), ("", None))
    fits = header is not None and None not in header and sorted(header) == sorted(columns)
    order = [header.index(c) for c in columns] if fits else []
    for record, fields in split_records(body):
        if not fits:
            yield None, WRONG_HEADER, record
        elif fields is None:
            yield None, OPEN_QUOTE, record
        elif len(fields) != len(columns):
            yield None, WRONG_WIDTH, record
        else:
            yield [fields[i] for i in order], None, None


def file_records(deliveries: DataFrame) -> DataFrame:
    """Every record of the delivered files, whole texts in, one row per record out.

    ``deliveries`` holds delivery_seq, file_path, table_name, arrived_at and content.
    Columns: the first four of these, ``place`` (from 0 in the file), ``cells`` (values in the
    declared order of the file's table; null if malformed), ``reason`` and ``record`` (both null if
    well formed). Files of unknown tables have no declared header, so all their records are malformed.
    """
    declared = dict(SOURCE_COLUMNS)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["delivery_seq", "file_path", "table_name", "arrived_at", "place", "cells", "reason", "record"]
        for batch in batches:
            for i in range(batch.num_rows):
                about = [batch.column(c).slice(i, 1) for c in range(4)]
                columns = declared.get(about[2][0].as_py(), [])
                rows, held, place = [], 0, 0

                def flush() -> pa.RecordBatch:
                    repeated = [pa.concat_arrays([a]).take(pa.array([0] * len(rows), pa.int32())) for a in about]
                    places = pa.array(range(place - len(rows), place), pa.int64())
                    cells, reasons, records = zip(*rows)
                    values = [pa.array(cells, pa.list_(pa.string())), pa.array(reasons, pa.string()), pa.array(records, pa.string())]
                    return pa.RecordBatch.from_arrays([*repeated, places, *values], names)

                for row in bound_records(batch.column(4)[i].as_py() or "", columns):
                    rows.append(row)
                    place += 1
                    held += len(row[2] or "") + sum(len(v) for v in row[0] or () if v)
                    if held > _BATCH_CHARS:
                        yield flush()
                        rows, held = [], 0
                if rows:
                    yield flush()

    whole = deliveries.select("delivery_seq", "file_path", "table_name", "arrived_at", "content")
    return whole.mapInArrow(split, RECORD_COLUMNS)


def named_cells(records: DataFrame, table: str, *others: str) -> DataFrame:
    """Well-formed records of one table with ``others`` and each value under its column's name."""
    rows = records.where((F.col("table_name") == table) & F.col("reason").isNull())
    return rows.select(*others, *[F.col("cells")[i].alias(c) for i, c in enumerate(SOURCE_COLUMNS[table])])
