"""Near-duplicate texts by a chosen-path similarity join.

A text is the set of its five-word shingles. Sets are split by shingles that
similar sets are likely to share: each split samples a token by min-hashing, and
two sets stay together with a probability equal to their Jaccard similarity. A
bucket that is still large is split again by another token. Small buckets are
compared by brute force on short signatures. Independent runs repeat this until
a pair at the threshold meets with the wanted probability.

The rough classes found so are then compared exactly, on the full shingle sets,
which settles classes and counts links. Equal texts are one set throughout. A
group too large for one task is dealt into blocks, and every two blocks meet in
a task of their own.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinistar.llm.tables import numbered, one_array
from clinistar.llm.wordhash import byte_stretches, mix, plain_bytes, split_words, text_slices
from clinistar.operators.components import connected_components
from clinistar.session import stored

SHINGLE_WORDS = 5
_TOKENS = 128
_SLACK = 0.13
_FACTORS = mix(np.arange(1, _TOKENS + 1, dtype=np.uint64)) | np.uint64(1)


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shingle fingerprints of a piece of a column and their bounds per text.

    A text with fewer words than a shingle has one, the whole text; one without
    words has none.
    """
    words = split_words(texts)
    value, at = words.ngrams(SHINGLE_WORDS)
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
    first, last = words.start[words.first[short]], words.end[words.first[short + 1] - 1]
    whole = byte_stretches(plain_bytes(texts)[1], first, last)
    owner = np.concatenate([np.searchsorted(words.first, at, side="right") - 1, short])
    order = np.argsort(owner, kind="stable")
    return np.concatenate([value, whole])[order], np.searchsorted(owner[order], np.arange(len(texts) + 1))


def _sketch(runs: int):
    """Per text that has words: key, its first bucket in every run, and a signature of one byte per min-hash."""

    def run(batches):
        for batch in batches:
            for at, piece in text_slices(batch.column(1)):
                value, bounds = _shingles(piece)
                full = np.flatnonzero(np.diff(bounds) > 0)
                if not len(full):
                    continue
                tokens = np.empty((len(full), _TOKENS), np.uint32)
                for i, factor in enumerate(_FACTORS):
                    tokens[:, i] = np.minimum.reduceat(value * factor, bounds[full]) >> np.uint64(32)
                number = np.arange(runs, dtype=np.uint64)
                paths = mix(tokens[:, :runs].astype(np.uint64) * np.uint64(runs) + number + np.uint64(1)).view(np.int64)
                keys = batch.column(0).slice(at, len(piece)).take(pa.array(full))
                marks = pa.array([t.tobytes() for t in (tokens & 255).astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays([keys, pa.array(list(paths), pa.list_(pa.int64())), marks], ["key", "paths", "marks"])

    return run


def _clusters(size: int, linked) -> np.ndarray:
    """The first member of each item's cluster; ``linked(i, others)`` tells which others i links to."""
    leader, free = np.arange(size), np.arange(size)
    while len(free):
        seed, free, queue = free[0], free[1:], [free[0]]
        while queue and len(free):
            hit = linked(queue.pop(), free)
            found, free = free[hit], free[~hit]
            leader[found] = seed
            queue.extend(found.tolist())
    return leader


def _deal(rows: DataFrame, group: str, limit: int, chunk_rows: int, total: int) -> DataFrame:
    """Send rows to tasks: whole small groups together, large ones as pairs of blocks.

    ``rows`` has ``group`` and its ``size``, which may be null for groups up to
    ``limit``. Replaces ``size`` by ``task``, ``bucket`` (which rows of a task belong
    together) and ``side``: -1 when all rows of a bucket are compared, else the
    row's block of the pair.
    """
    chunks = max(1, -(-total // chunk_rows))
    blocks = F.when(F.col("size") > limit, F.ceil(F.col("size") / (limit // 2)).cast("int"))
    dealt = rows.withColumn("_blocks", blocks).drop("size")
    own = F.pmod(F.xxhash64("key", F.lit(5)), F.col("_blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("_blocks") - 1),
        lambda other: F.struct(
            F.xxhash64(F.col(group), F.least(own, other), F.greatest(own, other)).alias("task"),
            F.xxhash64(F.col(group), F.least(own, other), F.greatest(own, other)).alias("bucket"),
            F.when(own == other, -1).otherwise((own > other).cast("int")).alias("side"),
        ),
    )
    whole = F.array(F.struct(F.pmod(F.col(group), F.lit(chunks)).alias("task"), F.col(group).alias("bucket"), F.lit(-1).alias("side")))
    return dealt.select(*[c for c in rows.columns if c != "size"], F.inline(F.when(F.col("_blocks").isNull(), whole).otherwise(pairs)))


def _buckets(table: pa.Table):
    """Row numbers of each bucket with two rows or more."""
    bucket = table.column("bucket").to_numpy()
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order], prepend=bucket[order[0]] - 1, append=bucket[order[-1]] + 1))
    return [order[a:b] for a, b in zip(edges, edges[1:], strict=False) if b - a > 1]


def _compare_signatures(threshold: float):
    least = (threshold - _SLACK) * _TOKENS

    def run(table: pa.Table) -> pa.Table:
        key, side = table.column("key").to_numpy(), table.column("side").to_numpy()
        marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), np.uint8).reshape(-1, _TOKENS)
        a, b = [], []
        for rows in _buckets(table):
            mine, sides = marks[rows], side[rows]
            apart = sides[0] >= 0
            linked = lambda i, others, m=mine, s=sides, x=apart: (
                ((m[others] == m[i]).sum(axis=1) >= least) & (~x | (s[others] != s[i]))
            )
            leader = _clusters(len(rows), linked)
            found = np.flatnonzero(leader != np.arange(len(rows)))
            a.append(key[rows[found]])
            b.append(key[rows[leader[found]]])
        join = lambda x: np.concatenate(x) if x else np.zeros(0, np.int64)
        return pa.table({"a": join(a), "b": join(b)})

    return run


def _compare_sets(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        key, side = table.column("key").to_numpy(), table.column("side").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        out = [], [], []
        for rows in _buckets(table):
            size = np.array([len(sets[r]) for r in rows])
            distinct, place = np.unique(np.concatenate([sets[r] for r in rows]), return_inverse=True)
            start = np.cumsum(size) - size
            links, mark, sides = np.zeros((len(rows), len(rows)), bool), np.zeros(len(distinct), bool), side[rows]
            for i in range(len(rows)):
                own = place[start[i] : start[i] + size[i]]
                mark[own] = True
                common = np.add.reduceat(mark[place], start, dtype=np.int64)
                mark[own] = False
                links[i] = common * (1 + threshold) >= threshold * (size + size[i]) - 1e-9
                links[i, i] = False
                if sides[0] >= 0:
                    links[i] &= sides != sides[i]
            leader = _clusters(len(rows), lambda i, others, m=links: m[i, others])
            out[0].append(key[rows])
            out[1].append(key[rows[leader]])
            out[2].append(links.sum(axis=1))
        join = lambda x: np.concatenate(x) if x else np.zeros(0, np.int64)
        return pa.table({"key": join(out[0]), "leader": join(out[1]), "links": join(out[2])})

    return run


def _set_rows(batches):
    """Key, class and distinct shingles of every text."""
    for batch in batches:
        for at, piece in text_slices(batch.column(2)):
            value, bounds = _shingles(piece)
            sets = [np.unique(value[a:b]).tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
            rows = batch.slice(at, len(piece))
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(sets, pa.binary())], ["key", "class", "shingles"])


def _rough_links(texts: DataFrame, threshold: float, leaf: int, depth: int) -> DataFrame:
    """Links between texts whose signatures agree, from all runs of the chosen-path recursion.

    Only keys and bucket numbers travel while buckets are found. Signatures
    follow for the texts that share a bucket.
    """
    marks = texts.select("key", "marks")

    def shared(paths: DataFrame) -> DataFrame:
        """Rows of buckets with two texts or more, with the bucket's size."""
        sizes = paths.groupBy("path").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
        return stored(paths.join(sizes, "path"), "shared_buckets")

    crowded = F.col("size") > leaf
    met = shared(texts.select("key", F.explode("paths").alias("path")))
    done = []
    for level in range(depth):
        if met.where(crowded).isEmpty():
            break
        done.append(met.where(~crowded))
        token = lambda n, at=level: F.pmod(F.xxhash64("path", F.lit(n + 10 * at)), F.lit(_TOKENS)).cast("int")
        child = lambda n: F.xxhash64("path", token(n), F.substring("marks", token(n) + 1, F.lit(1)))
        split = met.where(crowded).join(marks, "key").select("key", F.explode(F.array(child(0), child(1))).alias("path"))
        met = shared(stored(split, "split_buckets"))
    rows = reduce(DataFrame.unionByName, done, met)
    dealt = _deal(rows.join(marks, "key"), "path", leaf, 50_000, rows.count())
    return dealt.groupBy("task").applyInArrow(_compare_signatures(threshold), "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.8,
    recall: float = 0.9999,
    leaf: int = 4_000,
    depth: int = 1,
) -> DataFrame:
    """The class of near-duplicates of every row, and its number of links.

    Returns one row per input row: the id, ``class_id`` (the smallest id of the
    class), ``n_links`` (other distinct texts with a Jaccard similarity of
    ``threshold`` or more), ``n_copies`` (rows with the same text, itself
    included), ``text_key``, a hash of the text, and ``class_key``, that of the
    text with the class's smallest id. ``recall`` is the probability that a pair
    just at the threshold is found.

    Null texts count as empty; all empty texts are copies of each other. Texts
    without words have no links. Rows may repeat and ids may be null; a class
    whose ids are all null has a null ``class_id``. Other columns are dropped.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text).alias("key"), text.alias("_text"))
    slim = rows.select("_id", "key")
    firsts = stored(slim.groupBy("key").agg(F.min("_id").alias("first"), F.count(F.lit(1)).alias("copies")), "distinct_texts")
    runs = math.ceil(math.log(1 - recall) / math.log(1 - threshold)) + 1
    sketches = rows.select("key", "_text").mapInArrow(_sketch(runs), "key long, paths array<long>, marks binary")
    texts = stored(sketches.groupBy("key").agg(F.first("paths").alias("paths"), F.first("marks").alias("marks")), "text_sketches")
    rough = connected_components(_rough_links(texts, threshold, leaf, depth))

    # One row stands for all copies. Its id is part of the join key, so that copies spread over the tasks.
    chosen = firsts.join(rough.withColumnRenamed("node", "key"), "key")
    chosen = chosen.select("key", F.xxhash64("first").alias("spot"), F.col("component").alias("class"))
    members = rows.withColumn("spot", F.xxhash64("_id")).join(chosen, ["key", "spot"]).dropDuplicates(["key", "spot"])
    sets = members.select("key", "class", "_text").mapInArrow(_set_rows, "key long, class long, shingles binary")
    sets = stored(sets, "shingle_sets")
    sizes = stored(
        sets.groupBy("class").agg(F.greatest(F.count(F.lit(1)), F.sum(F.octet_length("shingles")) / 8_000).alias("size")).where(F.col("size") > leaf),
        "large_classes",
    )
    dealt = _deal(sets.join(sizes, "class", "left"), "class", leaf, 4_000, sets.count())
    exact = stored(dealt.groupBy("task").applyInArrow(_compare_sets(threshold), "key long, leader long, links long"), "exact_links")
    if sizes.count():
        final = connected_components(exact.select(F.col("key").alias("a"), F.col("leader").alias("b")))
    else:
        final = exact.select(F.col("key").alias("node"), F.col("leader").alias("component"))
    counts = exact.groupBy("key").agg(F.sum("links").alias("n_links"))
    known = firsts.join(final.withColumnRenamed("node", "key"), "key", "left").join(counts, "key", "left")
    known = known.withColumn("component", F.coalesce("component", "key"))
    head = F.min(F.struct(F.col("first").isNull(), "first", "key"))
    heads = known.groupBy("component").agg(head.alias("head")).select("component", F.col("head.first").alias("class_id"), F.col("head.key").alias("class_key"))
    found = stored(known.join(heads, "component").select("key", "class_id", "class_key", F.coalesce("n_links", F.lit(0)).alias("n_links"), "copies"), "text_classes")
    return slim.join(found, "key").select(
        F.col("_id").alias(id_col), "class_id", "n_links", F.col("copies").alias("n_copies"), F.col("key").alias("text_key"), "class_key"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """Keep one row of each class of near-duplicates, that with the smallest id.

    All columns stay. A row without an id is kept only if its whole class has none.
    """
    found = near_duplicates(docs, id_col, text_col, threshold)
    heads = found.where(F.col(id_col).eqNullSafe(F.col("class_id")) & (F.col("text_key") == F.col("class_key")))
    heads = heads.select(F.col(id_col).alias("head"), F.col("text_key").alias("head_key")).distinct()
    rows, name, restored = numbered(docs)
    rows = rows.withColumns({"id": F.col(name[id_col]), "key": F.xxhash64(F.coalesce(F.col(name[text_col]), F.lit("")))})
    kept = rows.join(heads, (F.col("key") == F.col("head_key")) & F.col("id").eqNullSafe(F.col("head")))
    return kept.dropDuplicates(["key", "id"]).select(*restored)
