"""Search for the smallest column sets that identify a table's rows.

One pair of different rows that agree in a set's columns rules the set out, and with it
every smaller set inside it. A bounded sample finds such pairs for most sets in one
pass. The smallest sets that are left are then looked at on a small share of their
values, which holds every row of each value and so rules out nearly all that fail. Only
sets that pass are tested on all rows, and each of them at most once.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows that rule most column sets out before the whole table is read.
SAMPLE_ROWS = 10_000

# One value in this many is looked at before a set is tested on all rows.
VALUE_PARTS = 64

ColumnSet = frozenset[str]


def _row_number(df: DataFrame) -> Column:
    """A number that equal rows share and different ones do not; nulls count as values."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    return F.xxhash64(*columns, *[c.isNull() for c in columns])


def _agreeing(df: DataFrame, sets: list[ColumnSet], parts: int = 1) -> set[ColumnSet]:
    """The sets in whose columns two different rows agree; nulls are equal.

    Looks at one in ``parts`` of each set's values. Repeated rows need no removal first: a
    value has different rows if their least and greatest row numbers differ.
    """
    if not sets:
        return set()

    def tagged(number: int, columns: list[str]) -> Column:
        # JSON leaves nulls out and quotes all else, so equal texts mean equal values.
        value = F.unhex(F.md5(F.to_json(F.struct(*columns))))
        entry = F.struct(F.lit(number).alias("set"), value.alias("value"))
        return entry if parts == 1 else F.when(F.pmod(F.xxhash64(*columns), F.lit(parts)) == 0, entry)

    entries = F.array(*[tagged(i, sorted(s)) for i, s in enumerate(sets)])
    rows = df.select(_row_number(df).alias("_row"), F.inline(entries)).where("set is not null")
    values = rows.groupBy("set", "value").agg(F.min("_row").alias("least"), F.max("_row").alias("greatest"))
    return {sets[r.set] for r in values.where("least < greatest").select("set").distinct().collect()}


def minimal_keys(df: DataFrame, sample_rows: int = SAMPLE_ROWS, parts: int = VALUE_PARTS) -> list[ColumnSet]:
    """Every smallest set of columns without two different rows that agree in all of them.

    Repeated rows count once. A table with fewer than two different rows has none. Samples
    only rule sets out; every set returned has been tested on all rows.
    """
    ends = df.select(_row_number(df).alias("_row")).agg(F.min("_row").alias("least"), F.max("_row").alias("greatest")).first()
    if ends.least == ends.greatest:
        return []
    left = {frozenset(s) for n in range(1, len(df.columns) + 1) for s in combinations(df.columns, n)}
    keys: set[ColumnSet] = set()
    ruled_out = _agreeing(df.limit(sample_rows), sorted(left, key=sorted))
    while True:
        left = {s for s in left if not any(s <= other for other in ruled_out)}
        smallest = {s for s in left if not any(other < s for other in left)}
        if smallest <= keys:
            return sorted(smallest, key=lambda s: (len(s), sorted(s)))
        untested = sorted(smallest - keys, key=sorted)
        ruled_out = _agreeing(df, untested, parts)
        if not ruled_out:
            ruled_out = _agreeing(df, untested)
            keys |= set(untested) - ruled_out
