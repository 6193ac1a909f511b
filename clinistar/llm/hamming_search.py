"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into segments, and each segment has an index of its own. If two
codes differ in at most d bits, they differ in at most d divided by the number of
segments in one segment. So the search looks up each query's segments, then all
segments one bit away, then two, and checks every code it meets. It stops when
the k-th best distance is provably covered: no unseen code can be as near.

Codes are indexed in blocks, and all queries visit every block; each block
returns its k best, which are merged.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT_BITS = 16


def sign_code(vector: Column) -> Column:
    """A vector's binary code: one bit per component, set where it is above 0.

    Null vectors and those with a null component have no code.
    """
    bits = F.array_join(F.transform(vector, lambda x: F.when(x > 0, "1").otherwise("0")), "")
    return F.when(~F.exists(vector, lambda x: x.isNull()), bits)


def _pack(codes: pa.ChunkedArray, width: int) -> np.ndarray:
    """Text codes of 0 and 1 as rows of 16-bit segments, filled up with zeros."""
    bits = np.frombuffer("".join(codes.to_pylist()).encode(), np.uint8).reshape(-1, width) - 48
    room = -width % SEGMENT_BITS
    return np.packbits(np.pad(bits, ((0, 0), (0, room))), axis=1).view(">u2").astype(np.uint16)


class SegmentIndex:
    """One block of codes, indexed by each of its segments."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray):
        self.codes, self.ids = codes, ids
        self.orders = [np.argsort(codes[:, s], kind="stable") for s in range(codes.shape[1])]
        values = np.arange(2**SEGMENT_BITS + 1)
        self.starts = [np.searchsorted(codes[o, s], values) for s, o in enumerate(self.orders)]

    def nearest(self, code: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and distances of the k nearest codes, ties by smaller id; ``own`` is left out."""
        segments = len(self.orders)
        seen = self.ids == own
        rows, distances = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius in range(SEGMENT_BITS + 1):
            flips = _flips(radius)
            for s, (order, starts) in enumerate(zip(self.orders, self.starts, strict=True)):
                probes = flips ^ int(code[s])
                low, size = starts[probes], starts[probes + 1] - starts[probes]
                ends = np.cumsum(size)
                met = order[np.repeat(low - ends + size, size) + np.arange(ends[-1])]
                met = met[~seen[met]]
                seen[met] = True
                rows = np.concatenate([rows, met])
                distances = np.concatenate([distances, np.bitwise_count(self.codes[met] ^ code).sum(axis=1)])
            best = np.lexsort((self.ids[rows], distances))[:k]
            rows, distances = rows[best], distances[best]
            if len(rows) == k and distances[-1] < segments * (radius + 1):
                break
        return rows, distances


_masks: dict[int, np.ndarray] = {}


def _flips(bits: int) -> np.ndarray:
    """All 16-bit patterns with so many bits set."""
    if bits not in _masks:
        _masks[bits] = np.array([sum(1 << b for b in c) for c in combinations(range(SEGMENT_BITS), bits)], np.int64)
    return _masks[bits]


def nearest_codes(
    codes: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", code_col: str = "code", block_rows: int = 32_768
) -> DataFrame:
    """The ``k`` nearest codes of every query by Hamming distance, itself left out.

    Both tables have a long id and a code of 0s and 1s, all of one length. Returns
    ``query_id``, ``rank`` from 1, ``neighbour_id`` and ``distance``; equal
    distances rank by id. Rows without an id or code are left out, and a table
    with fewer codes than ``k`` gives shorter lists. Repeated ids count once.
    """
    clean = lambda t: t.select(F.col(id_col).cast("long").alias("id"), F.col(code_col).alias("code")).dropna().dropDuplicates(["id"])
    rows = clean(codes)
    blocks = max(1, -(-rows.count() // block_rows))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    asked = clean(queries).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        out = [], [], []
        if len(block) and len(asked):
            width = len(block.column("code")[0].as_py())
            index = SegmentIndex(_pack(block.column("code"), width), block.column("id").to_numpy())
            for own, code in zip(asked.column("id").to_pylist(), _pack(asked.column("code"), width), strict=True):
                found, distance = index.nearest(code, own, k)
                out[0].append(np.full(len(found), own))
                out[1].append(index.ids[found])
                out[2].append(distance)
        join = lambda x: np.concatenate(x).astype(np.int64) if x else np.zeros(0, np.int64)
        return pa.table({"query_id": join(out[0]), "neighbour_id": join(out[1]), "distance": join(out[2])})

    found = rows.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(search, "query_id long, neighbour_id long, distance long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "neighbour_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "neighbour_id", "distance")
