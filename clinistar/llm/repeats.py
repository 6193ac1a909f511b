"""Passages that repeat across a corpus, found with prefix-partitioned suffix trees.

Every word position starts a suffix. Only the first ``window`` words of a
suffix matter, because a repeat counts from that depth on. Suffixes are split
by prefix into groups that fit one task's memory: a common first word is
lengthened to two words, then four, until the group is small enough. Each group
is one subtree. An internal node ``window`` words deep stands for a word
sequence that starts in several places; the earliest start stays, the others
are marked.

Texts are read in blocks. A block sends each distinct sequence once, so a
passage in a third of all documents reaches its group once per block, and it
gets back the list of those that start earlier elsewhere. Words travel as
64-bit fingerprints (see :mod:`clinistar.llm.wordhash`).
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinistar.llm.tables import block_of, one_array
from clinistar.llm.wordhash import plain_bytes, split_words, text_slices

PREFIX_WORDS = (1, 2, 4)
_CELLS = 1 << 14
_LAST = np.iinfo(np.int64).max

RESULT = "n_words long, n_removed long, kept_text string, removed array<struct<first:long,last:long>>"


@dataclass
class Groups:
    """Which group a suffix belongs to: by the cell of its shortest sufficient prefix."""

    by_prefix: list[np.ndarray]
    whole: int
    parts: int

    def of(self, cells: list[np.ndarray], sequence: np.ndarray) -> np.ndarray:
        """Group of each suffix; -1 in a table sends a suffix on to the next longer prefix."""
        group = np.full(len(sequence), -1, np.int64)
        for table, cell in zip(self.by_prefix, cells, strict=True):
            open_ = np.flatnonzero(group < 0)
            group[open_] = table[cell[open_]]
        open_ = np.flatnonzero(group < 0)
        group[open_] = self.whole + (sequence[open_] % np.uint64(self.parts)).astype(np.int64)
        return group


def _windows(texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
    """Fingerprint, first word and prefix cells of every window, and the word bounds of the texts."""
    sequence, at, cells, bounds, total = [], [], [[] for _ in PREFIX_WORDS], [np.zeros(1, np.int64)], 0
    for _, piece in text_slices(texts):
        words = split_words(piece)
        value, start = words.ngrams(window)
        sequence.append(value)
        at.append(start + total)
        for kept, n in zip(cells, PREFIX_WORDS, strict=True):
            prefix = np.zeros(len(words.value), np.uint64)
            value, first = words.ngrams(min(n, window))
            prefix[first] = value
            kept.append((prefix[start] >> np.uint64(50)).astype(np.int32))
        bounds.append(words.first[1:] + total)
        total += len(words.value)
    if not sequence:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), [np.zeros(0, np.int32)] * len(cells), bounds[0]
    return np.concatenate(sequence), np.concatenate(at), [np.concatenate(c) for c in cells], np.concatenate(bounds)


def _count_prefixes(texts: DataFrame, window: int) -> tuple[int, list[np.ndarray]]:
    """Words of the corpus and the number of suffixes per prefix cell, for each prefix length."""

    def count(batches):
        counts, words = np.zeros((len(PREFIX_WORDS), _CELLS), np.int64), 0
        for batch in batches:
            _, _, cells, bounds = _windows(batch.column(0), window)
            words += int(bounds[-1])
            for row, cell in zip(counts, cells, strict=True):
                row += np.bincount(cell, minlength=_CELLS)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(at, -1)), pa.array(np.append(counts.ravel()[at], words))], ["cell", "n"]
        )

    found = texts.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(PREFIX_WORDS) * _CELLS, np.int64)
    known = found[found.cell >= 0]
    counts[known.cell.to_numpy()] = known.n.to_numpy()
    return int(found.n[found.cell < 0].sum()), list(counts.reshape(len(PREFIX_WORDS), _CELLS))


def _plan_groups(counts: list[np.ndarray], size: int) -> Groups:
    """Pack prefix cells into groups of about ``size`` suffixes; larger cells get longer prefixes."""
    tables, groups, total = [], 0, max(1, int(counts[0].sum()))
    share = 1.0
    for cells in counts:
        small = cells <= size
        expected = np.where(small, cells * share, 0)
        table = np.where(small, groups + (np.cumsum(expected) // size).astype(np.int64), -1)
        groups = int(table.max()) + 1 if small.any() else groups
        share *= float(cells[~small].sum()) / total
        tables.append(table)
    return Groups(tables, groups, max(1, int(total * share // size) + 1))


def _in_order(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Rows by id, null ids last; rows that share an id by their text."""
    ids = table.column("_id").fill_null(_LAST).to_numpy()
    if len(np.unique(ids)) < len(ids):
        text = [hashlib.md5(x or b"").digest() for x in table.column("_text").cast(pa.binary()).to_pylist()]
        order = np.array(sorted(range(len(ids)), key=lambda i: (ids[i], text[i])), np.int64)
    else:
        order = np.argsort(ids)
    return table.take(pa.array(order)), ids[order]


def _sent(texts: pa.Array, window: int, groups: Groups):
    """What a block sends: its distinct sequences by group, each at its earliest start."""
    sequence, at, cells, bounds = _windows(texts, window)
    _, first = np.unique(sequence, return_index=True)
    first.sort()
    group = groups.of([c[first] for c in cells], sequence[first])
    order = np.argsort(group, kind="stable")
    return sequence, at, bounds, first[order], group[order]


def cut_repeats(
    docs: DataFrame,
    window: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_words: int = 1_500_000,
    group_suffixes: int = 3_000_000,
) -> DataFrame:
    """Remove the words of every ``window``-word sequence that also starts earlier.

    Earlier means in a document with a smaller id, or further up in the same
    document. Sequences are judged on the input texts. Returns the id column and

    * ``n_words`` and ``n_removed``,
    * ``kept_text``: the kept words joined by one blank,
    * ``removed``: the removed stretches as first and last word number.

    Other columns are dropped. A null or empty text has no words. A null id
    sorts after all others; rows that share an id are separate documents in
    the order of their texts' digests, so of two equal rows one stays whole.
    The id must be an integer. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    words, counts = _count_prefixes(rows.select("_text"), window)
    groups = _plan_groups(counts, group_suffixes)
    blocks = max(1, -(-words // block_words))
    rows = rows.withColumn("_block", block_of("_id", "_text", blocks))

    def send(table: pa.Table) -> pa.Table:
        block = table.column("_block")[0].as_py()
        table, ids = _in_order(table)
        sequence, at, bounds, first, group = _sent(one_array(table.column("_text")), window, groups)
        doc = np.searchsorted(bounds, at[first], side="right") - 1
        out = {"block": [], "group": [], "sequences": [], "ids": [], "counts": []}
        edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
        for lo, hi in zip(edges[:-1], edges[1:], strict=True):
            change = np.flatnonzero(np.diff(doc[lo:hi], prepend=-1))
            out["block"].append(block)
            out["group"].append(int(group[lo]))
            out["sequences"].append(sequence[first[lo:hi]].tobytes())
            out["ids"].append(ids[doc[lo:hi][change]].tobytes())
            out["counts"].append(np.diff(change, append=hi - lo).astype(np.int32).tobytes())
        return pa.table(out, schema=sent_schema)

    sent_schema = pa.schema(
        [("block", pa.int32()), ("group", pa.int64()), *((c, pa.binary()) for c in ("sequences", "ids", "counts"))]
    )
    sent = rows.groupBy("_block").applyInArrow(
        send, "block int, group long, sequences binary, ids binary, counts binary"
    )

    def match(table: pa.Table) -> pa.Table:
        """One subtree: its nodes at full depth with several leaves keep the earliest leaf."""
        table = table.sort_by("block")
        read = lambda name, kind: [np.frombuffer(x, kind) for x in table.column(name).to_pylist()]
        parts = read("sequences", np.uint64)
        owner = np.concatenate(
            [np.repeat(i, n) for i, n in zip(read("ids", np.int64), read("counts", np.int32), strict=True)]
        )
        leaf = np.concatenate(parts)
        order = np.argsort(leaf, kind="stable")
        node = np.cumsum(np.diff(leaf[order], prepend=leaf[order[:1]]) != 0)
        shared = np.bincount(node)[node] > 1
        order, node = order[shared], node[shared]
        best = np.lexsort((order, owner[order], node))
        order, node = order[best], node[best]
        later = np.sort(order[np.flatnonzero(np.diff(node, prepend=-1) == 0)])
        bounds = np.cumsum([0, *map(len, parts)])
        cut = np.searchsorted(later, bounds)
        found = [(later[a:b] - s).astype(np.int32).tobytes() for a, b, s in zip(cut, cut[1:], bounds, strict=False)]
        out = pa.table({"block": table.column("block"), "group": table.column("group"), "later": pa.array(found, pa.binary())})
        return out.filter(pa.array(np.diff(cut) > 0))

    answers = sent.groupBy("group").applyInArrow(match, "block int, group long, later binary")

    def cut(table: pa.Table, answer: pa.Table) -> pa.Table:
        if not len(table):
            return result_schema.empty_table()
        table, _ = _in_order(table)
        texts = one_array(table.column("_text"))
        sequence, at, bounds, first, group = _sent(texts, window, groups)
        repeated = np.ones(len(sequence), bool)
        repeated[first] = False
        for g, later in zip(answer.column("group").to_pylist(), answer.column("later").to_pylist(), strict=True):
            repeated[first[np.searchsorted(group, g) + np.frombuffer(later, np.int32)]] = True
        depth = np.zeros(int(bounds[-1]) + window + 1, np.int32)
        np.add.at(depth, at[repeated], 1)
        np.add.at(depth, at[repeated] + window, -1)
        gone = np.cumsum(depth)[: int(bounds[-1])] > 0
        sums = np.concatenate([[0], np.cumsum(gone)])
        removed = sums[bounds[1:]] - sums[bounds[:-1]]
        offsets, data = plain_bytes(texts)
        kept, spans = [], []
        for i, n in enumerate(removed):
            words = data[offsets[i] : offsets[i + 1]].tobytes().split()
            span = []
            if n:
                mask = gone[bounds[i] : bounds[i + 1]]
                words = [w for w, drop in zip(words, mask.tolist(), strict=True) if not drop]
                edge = np.flatnonzero(np.diff(mask.astype(np.int8), prepend=0, append=0))
                span = [{"first": int(a), "last": int(b) - 1} for a, b in zip(edge[::2], edge[1::2], strict=True)]
            kept.append(b" ".join(words))
            spans.append(span)
        return pa.table(
            [table.column("_id"), np.diff(bounds), removed, pa.array(kept, pa.binary()).cast(pa.string()), pa.array(spans, result_schema.field("removed").type)],
            schema=result_schema,
        )

    span_type = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
    result_schema = pa.schema(
        [("_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string()), ("removed", span_type)]
    )
    return (
        rows.groupBy("_block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(cut, "_id long, " + RESULT)
        .withColumnRenamed("_id", id_col)
    )
