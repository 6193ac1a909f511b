"""Skew-balanced many-to-many joins on one key.

The star's fact table pairs, per patient, every admission with every image,
lab result and trial enrolment. The output of one key is the product of its
row counts on each side, so a single patient with many lab results can
produce most of the output. Spark's size-based skew handling looks at input
partition sizes and does not see this fan-out, so the join balances it
explicitly.

Sides are pre-aggregated to distinct rows carrying a weight (the number of
source rows each stands for), so exact copies collapse map-side before any
shuffle; a joined row's weight is the product of its side weights.

1. Per key, the rows it will produce are counted: the product over sides of
   the key's rows (partial aggregates over narrow key scans; one row per
   key). Counts only steer the balance, so an estimate for a side is enough:
   a key counted too high is split more than needed, too low less.
2. The join runs on max(cluster cores, total rows / ``rows_per_task``)
   tasks. Keys producing more than a task's fair share are hot. There are
   fewer of them than tasks, so the hot-key table has a proven size bound; it
   is computed once and broadcast.
3. A hot key gets ``slices`` = rows / share slices. Its heaviest
   side is dealt out over the slices: each weighted row goes to one slice,
   or, when its weight is large, is cut into parts whose weights add up to
   the row's weight, each part in its own slice. Every other side's rows of
   the key are copied once per slice. All sides are then joined on (key,
   slice), so each (key, slice) group produces about one task's share.
4. ``expand_weighted`` writes each joined row out ``weight`` times where it
   is, in bounded pieces; no further shuffle is needed because no group
   produces more than about one task's share.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_TASK = 2_000_000
DEFAULT_ROWS_PER_PIECE = 10_000


def weigh(df: DataFrame, columns: Sequence[str], weight: str) -> DataFrame:
    """Distinct rows over ``columns`` with ``weight`` = how many rows each stands for."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(weight))


def cluster_cores(spark) -> int:
    """Task slots of the cluster: the least number of tasks worth splitting work into."""
    try:
        return max(1, int(spark.sparkContext.defaultParallelism))
    except Exception:  # sessions without a local context (Spark Connect)
        return int(spark.conf.get("spark.sql.shuffle.partitions"))


def key_loads(key_weights: Sequence[DataFrame], key: str) -> DataFrame:
    """Rows each key will produce, with the heaviest side to split.

    ``key_weights`` holds, per side, the ``key`` column and, optionally, a
    ``_weight`` column (rows each entry stands for; 1 without it). All sides
    are summed in one shuffle with map-side partial sums.

    Columns: key, ``_rows`` (rows the key produces), ``_split`` (index of the
    heaviest side), ``_largest`` (that side's rows for the key).
    """
    tagged = reduce(
        lambda left, right: left.unionAll(right),
        [
            df.select(
                key,
                F.lit(i).alias("_side"),
                (F.col("_weight") if "_weight" in df.columns else F.lit(1)).cast("bigint").alias("_weight"),
            )
            for i, df in enumerate(key_weights)
        ],
    )
    n = len(key_weights)
    stats = tagged.where(F.col(key).isNotNull()).groupBy(key).agg(
        *[F.sum(F.when(F.col("_side") == F.lit(i), F.col("_weight"))).alias(f"_n{i}") for i in range(n)]
    )
    n_cols = [F.coalesce(F.col(f"_n{i}"), F.lit(0)) for i in range(n)]
    rows = reduce(lambda a, b: a * b, [c.cast("double") for c in n_cols])
    largest = F.greatest(*n_cols)
    split: Column = F.lit(n - 1)
    for i in reversed(range(n)):
        split = F.when(n_cols[i] == largest, F.lit(i)).otherwise(split)
    return stats.select(key, rows.alias("_rows"), split.alias("_split"), largest.cast("double").alias("_largest"))


def balance_plan(
    key_weights: Sequence[DataFrame],
    key: str,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    min_tasks: int = 1,
) -> tuple[list, int]:
    """Decide the join's task count and its hot keys, in one pass over the key loads.

    The task count is the larger of ``min_tasks`` and total rows /
    ``rows_per_task``. A key producing more than a task's fair share (total
    rows / tasks) is hot and gets about rows / share slices. There are always
    fewer such keys than tasks, and only they and one total reach the driver.

    Returns (hot rows of (key, _split, _slices), task count).
    """
    loads = key_loads(key_weights, key)
    tasks = F.greatest(F.lit(float(min_tasks)), F.ceil(F.col("_total") / F.lit(rows_per_task)).cast("double"))
    total = loads.agg(F.coalesce(F.sum("_rows"), F.lit(0.0)).alias("_total")).withColumn("_tasks", tasks)
    share = F.greatest(F.lit(1.0), F.col("_total") / F.col("_tasks"))
    collected = F.broadcast(total.withColumn("_share", share)).join(loads, F.col("_rows") > F.col("_share"), "right")
    hot = collected.where(F.col("_share").isNotNull()).select(
        key, "_split", F.least(F.col("_largest"), F.ceil(F.col("_rows") / F.col("_share")).cast("double")).cast("int").alias("_slices")
    )
    sums = total.select(F.lit(None).cast(loads.schema[key].dataType).alias(key), F.lit(-1).alias("_split"), F.col("_tasks").cast("int").alias("_slices"))
    rows = [tuple(r) for r in hot.unionByName(sums).collect()]
    return [r for r in rows if r[1] >= 0], next(r[2] for r in rows if r[1] < 0)


def _salted(side: DataFrame, index: int, key: str, weight: str | None, hot: DataFrame) -> DataFrame:
    """Tag a side's rows with slices: dealt out on the split side, copied elsewhere."""
    columns = side.columns
    tagged = side.join(F.broadcast(hot), key, "left")
    slices = F.col("_slices")
    copies = F.sequence(F.lit(0), slices - F.lit(1))
    if weight is None:
        dealt = F.array(F.pmod(F.xxhash64(*[F.col(c) for c in columns]), slices).cast("int"))
        salts = (
            F.when(F.col("_split").isNull(), F.array(F.lit(0)))
            .when(F.col("_split") == F.lit(index), dealt)
            .otherwise(copies)
        )
        return tagged.select(*columns, F.explode(salts).alias("_salt"))
    # A weighted row of the split side is cut into k = min(weight, slices)
    # parts with weights adding up to its own, each part in its own slice.
    w = F.col(weight).cast("bigint")
    k = F.least(w, slices.cast("bigint"))
    start = F.xxhash64(*[F.col(c) for c in columns if c != weight])
    dealt = F.transform(
        F.sequence(F.lit(0).cast("bigint"), k - F.lit(1)),
        lambda j: F.struct(
            F.pmod(start + j, slices).cast("int").alias("s"),
            (F.floor(w / k) + F.when(j < w % k, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("w"),
        ),
    )
    kept = F.transform(copies, lambda c: F.struct(c.cast("int").alias("s"), w.alias("w")))
    parts = tagged.select(
        *[c for c in columns if c != weight],
        F.when(F.col("_split").isNull(), F.array(F.struct(F.lit(0).alias("s"), w.alias("w"))))
        .when(F.col("_split") == F.lit(index), dealt)
        .otherwise(kept)
        .alias("_parts"),
    )
    exploded = parts.select(*[c for c in columns if c != weight], F.explode("_parts").alias("_part"))
    return exploded.select(
        *[c for c in columns if c != weight], F.col("_part.s").alias("_salt"), F.col("_part.w").alias(weight)
    ).select(*columns, "_salt")


def balanced_key_join(
    sides: Sequence[DataFrame],
    key: str,
    weights: Sequence[str | None] | None = None,
    weight: str = "weight",
    key_weights: Sequence[DataFrame] | None = None,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    pin_tasks: bool = True,
) -> DataFrame:
    """Inner-join ``sides`` on ``key`` (non-null, exact equality), balancing hot keys.

    Every side must hold ``key``; other column names must not repeat across
    sides. ``weights`` names each side's weight column (or None for weight 1);
    the result holds ``key``, every other side column in side order, and
    ``weight``, the product of the side weights. Rows with a null key match
    nothing, as in SQL.

    ``key_weights`` (one DataFrame per side with ``key`` and, optionally, a
    ``_weight`` column; rows without it count 1) is what the rows per key are
    counted from. Pass the raw key column of the table behind a side to count
    from a narrow scan instead of computing the side twice; an estimate is
    enough, since the counts only steer the balance. The balance plan
    (task count and hot keys) is computed once, before the join is planned
    (fewer rows than tasks reach the driver), so the join plan reads
    the hot keys as a small local table. When no key is hot the sides are
    joined on ``key``.

    With ``pin_tasks`` (for results that are expanded into their rows) the
    join runs on the planned task count. Without it, Spark plans the join
    from input sizes as usual, which suits results that stay weighted.
    """
    if len(sides) < 2:
        raise ValueError("a join needs at least two sides")
    weights = list(weights) if weights is not None else [None] * len(sides)
    seen: set[str] = set()
    for side in sides:
        clash = (set(side.columns) - {key}) & seen
        if clash:
            raise ValueError(f"column names repeat across join sides: {sorted(clash)}")
        seen |= set(side.columns) - {key}

    sides = [side.where(F.col(key).isNotNull()) for side in sides]
    if key_weights is None:
        key_weights = [
            s.select(key, (F.col(w) if w else F.lit(1)).alias("_weight")) for s, w in zip(sides, weights)
        ]
    if len(key_weights) != len(sides):
        raise ValueError("key_weights needs one DataFrame per side")
    spark = sides[0].sparkSession
    hot_rows, tasks = balance_plan(key_weights, key, rows_per_task, cluster_cores(spark))

    # An explicit task count pins the join's partitioning: adaptive execution
    # would otherwise merge partitions by input size, blind to the fan-out.
    if hot_rows:
        hot = spark.createDataFrame(hot_rows, f"`{key}` {sides[0].schema[key].dataType.simpleString()}, "
                                              "_split int, _slices int")
        salted = [_salted(side, i, key, w, hot) for i, (side, w) in enumerate(zip(sides, weights))]
        if pin_tasks:
            salted = [s.repartition(tasks, key, "_salt") for s in salted]
        joined = reduce(lambda left, right: left.join(right, [key, "_salt"]), salted)
    else:
        plain = [s.repartition(tasks, key) for s in sides] if pin_tasks else list(sides)
        joined = reduce(lambda left, right: left.join(right, key), plain)

    weight_cols = [F.col(w).cast("bigint") for w in weights if w is not None]
    total = reduce(lambda a, b: a * b, weight_cols) if weight_cols else F.lit(1).cast("bigint")
    others = [c for side in sides for c in side.columns if c != key and c not in weights]
    return joined.select(key, *others, total.alias(weight))


def expand_weighted(df: DataFrame, weight: str = "weight", rows_per_piece: int = DEFAULT_ROWS_PER_PIECE) -> DataFrame:
    """The bag of rows a weighted table stands for: each row ``weight`` times.

    Copies are generated where the row is, in pieces of at most
    ``rows_per_piece`` (bounded arrays), with no shuffle: after
    ``balanced_key_join`` no (key, slice) group stands for more than about
    its task budget. Rows with weight 0 or less vanish.
    """
    columns = [c for c in df.columns if c != weight]
    w = F.col(weight).cast("bigint")
    last_piece = F.floor((w - F.lit(1)) / F.lit(rows_per_piece)).cast("bigint")
    pieces = df.where(w > 0).select(
        *columns, w.alias("_w"), F.explode(F.sequence(F.lit(0).cast("bigint"), last_piece)).alias("_piece")
    )
    in_piece = F.least(F.lit(rows_per_piece).cast("bigint"), F.col("_w") - F.col("_piece") * F.lit(rows_per_piece))
    copies = pieces.select(*columns, F.explode(F.sequence(F.lit(1).cast("bigint"), in_piece)).alias("_copy"))
    return copies.drop("_copy")
