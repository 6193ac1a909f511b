"""Fill-in-the-middle training texts: a text's middle part moved to its end.

A text is cut after two of its units into prefix, middle and suffix, which are
written in another order with a marker before each. A unit is a run of blanks
with the word after it; blanks at the end of a text are a unit of their own.

Texts travel as pieces of bounded size, keyed by text and by place in the new
text. ``moved_pieces`` shuffles each text's pieces to one partition and sorts them,
so a new text passes by in order and is never held whole: ``assemble`` joins the
pieces to texts, ``digests`` works out the digest of each new text piece by piece,
sorts the pieces back by what their markers say, and takes the digest of the
restored text, without a second shuffle.

Defined results: a null text counts as empty. Empty texts, and texts that hold a
marker themselves, stay as they are (form ``plain``). Every input row gives one
result row, also when ids repeat or are null; a null id draws like an empty one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# Order in which each form writes a text's parts.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
# Where each part stands in the original text.
RESTORED = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}

PIECE_BYTES = 1 << 18
_BATCH_BYTES = 1 << 23

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True

_FACTS = ["doc_id", "n", "form", "prefix_chars", "middle_chars"]
_FACT_TYPES = "doc_id {id}, n long, form string, prefix_chars long, middle_chars long"


def unit_ends(text: bytes) -> np.ndarray:
    """Byte position at which each unit of a UTF-8 text ends."""
    if not text:
        return np.zeros(0, np.int64)
    blank = _BLANK[np.frombuffer(text, np.uint8)]
    return np.append(np.flatnonzero(~blank[:-1] & blank[1:]) + 1, len(text))


def _characters(text: bytes) -> int:
    """Code points of a UTF-8 text: its bytes that don't continue a character."""
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def _draws(doc_id: Column, seed: int) -> Column:
    """Four numbers below 2**32 that depend only on the seed and the document."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


class _Rows:
    """Rows collected for output batches of bounded size."""

    def __init__(self, schema: pa.Schema):
        self.schema, self.rows, self.bytes = schema, [], 0

    def add(self, row: tuple, size: int) -> Iterator[pa.RecordBatch]:
        self.rows.append(row)
        self.bytes += size + 64
        if self.bytes > _BATCH_BYTES:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.rows:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*self.rows), self.schema)]
            yield pa.RecordBatch.from_arrays(columns, schema=self.schema)
        self.rows, self.bytes = [], 0


def _arrow_schema(docs: DataFrame, columns: str) -> tuple[str, pa.Schema]:
    """A column list as Spark and as Arrow schema; ``{id}`` is the type of the ids."""
    ddl = columns.replace("{id}", docs.schema["doc_id"].dataType.simpleString())
    return ddl, to_arrow_schema(docs.sparkSession.createDataFrame([], ddl).schema)


def _row_values(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _cutter(schema: pa.Schema, moved: int, suffix_first: int) -> Callable:
    """Cut texts into the pieces of their new form; both shares are in percent."""

    def parts(text: bytes, draws: list[int]):
        ends = np.append(0, unit_ends(text))
        n = len(ends) - 1
        if not text or draws[2] % 100 >= moved or any(mark in text for mark in RESTORED):
            return n, "plain", [(b"", text)], None, None
        low, high = sorted(int(ends[d % (n + 1)]) for d in draws[:2])
        form = "spm" if draws[3] % 100 < suffix_first else "psm"
        cut = {PREFIX: text[:low], MIDDLE: text[low:high], SUFFIX: text[high:]}
        return n, form, [(mark, cut[mark]) for mark in FORMS[form]], _characters(cut[PREFIX]), _characters(cut[MIDDLE])

    def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = _Rows(schema)
        for batch in batches:
            texts = batch.column("text")
            rest = zip(*[batch.column(c).to_pylist() for c in ("row_id", "doc_id", "draws")])
            for i, (row_id, doc_id, draws) in enumerate(rest):
                n, form, ordered, prefix_chars, middle_chars = parts(texts[i].as_py() or b"", draws)
                facts, place = (doc_id, n, form, prefix_chars, middle_chars), 0
                for mark, part in ordered:
                    for at in range(0, max(len(part), 1), PIECE_BYTES):
                        piece = (b"" if at else mark) + part[at : at + PIECE_BYTES]
                        yield from out.add((row_id, place, piece, *facts), len(piece))
                        place += 1
        yield from out.flush()

    return cut_texts


def moved_pieces(
    docs: DataFrame, seed: int = 42, moved: int = 50, suffix_first: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The new texts as pieces; a partition holds whole texts, each in its new order.

    Of 100 texts about ``moved`` have their middle moved, ``suffix_first`` of 100 of
    them with the suffix before the prefix. Columns: row_id (one per input row), place,
    piece, doc_id, n (units of the text), form, prefix_chars and middle_chars (code
    points, null for plain texts).
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row_id"), F.col(id_col).alias("doc_id"),
        F.col(text_col).cast("string").cast("binary").alias("text"), _draws(F.col(id_col), seed).alias("draws"),
    )
    ddl, schema = _arrow_schema(rows, "row_id long, place long, piece binary, " + _FACT_TYPES)
    pieces = rows.mapInArrow(_cutter(schema, moved, suffix_first), ddl)
    return pieces.repartition("row_id").sortWithinPartitions("row_id", "place")


def assemble(pieces: DataFrame) -> DataFrame:
    """The new texts themselves (``output``) with their facts."""
    ddl, schema = _arrow_schema(pieces, _FACT_TYPES + ", output string")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, current, facts, parts = _Rows(schema), None, (), []
        for row_id, _, piece, *values in _row_values(batches):
            if row_id != current and parts:
                yield from out.add((*facts, b"".join(parts).decode()), sum(map(len, parts)))
                parts = []
            current, facts = row_id, values
            parts.append(piece)
        if parts:
            yield from out.add((*facts, b"".join(parts).decode()), 0)
        yield from out.flush()

    return pieces.mapInArrow(join, ddl)


def digests(pieces: DataFrame) -> DataFrame:
    """SHA-256 of each new text and of the text restored from it, with its facts.

    The restored text is rebuilt from the new text's pieces and form alone: a marker
    names the part that follows it, and the parts are sorted back to their places.
    """
    moved_ddl, moved_schema = _arrow_schema(
        pieces, "row_id long, part int, place long, piece binary, output_sha256 string, " + _FACT_TYPES
    )
    ddl, schema = _arrow_schema(pieces, _FACT_TYPES + ", output_sha256 string, restored_sha256 string")
    no_facts = (None,) * len(_FACTS)

    def read_new(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, current, facts, digest, part = _Rows(moved_schema), None, (), None, 0
        for row_id, place, piece, *values in _row_values(batches):
            if row_id != current:
                if digest:
                    yield from out.add((current, len(RESTORED), 0, None, digest.hexdigest(), *facts), 0)
                current, facts, digest, part = row_id, values, hashlib.sha256(), 0
            digest.update(piece)
            if values[2] != "plain" and piece[:3] in RESTORED:
                part, piece = RESTORED[piece[:3]], piece[3:]
            yield from out.add((row_id, part, place, piece, None, *no_facts), len(piece))
        if digest:
            yield from out.add((current, len(RESTORED), 0, None, digest.hexdigest(), *facts), 0)
        yield from out.flush()

    def read_restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, digest = _Rows(schema), hashlib.sha256()
        for _, part, _, piece, output_sha256, *facts in _row_values(batches):
            if part < len(RESTORED):
                digest.update(piece)
            else:
                yield from out.add((*facts, output_sha256, digest.hexdigest()), 0)
                digest = hashlib.sha256()
        yield from out.flush()

    back = pieces.mapInArrow(read_new, moved_ddl).sortWithinPartitions("row_id", "part", "place")
    return back.mapInArrow(read_restored, ddl)
