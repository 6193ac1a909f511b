"""Distinct rows and dense generated keys.

A generated key numbers the rows of a table 0 to n-1 without gaps. A global
``row_number()`` window would pull every row into one task, and
``monotonically_increasing_id`` leaves gaps. Instead rows are spread over a
fixed number of hash buckets of their own values; each bucket is numbered by
a window partitioned on the bucket, and the bucket's offset is the running
total of the sizes of the buckets before it. The bucket-size table has one row
per bucket (a bound fixed by the caller), so it is safe to broadcast.

Bucket, order within a bucket and offsets are all pure functions of the row
values, so a recomputation after a lost executor gives every row the same key
without materialising anything first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Enough for buckets of some ten million rows at a hundred billion distinct rows.
DEFAULT_BUCKETS = 8192


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct rows over ``columns`` (all columns by default).

    Nulls compare equal to each other and text compares exactly. Spark plans
    this as a partial (map-side) aggregate before the shuffle, so a value
    repeated on a third of all rows collapses before it is exchanged.
    """
    cols = list(columns) if columns is not None else df.columns
    return df.select(*cols).distinct()


def _order_columns(columns: Sequence[str], order_by: Sequence[str] | None) -> list[Column]:
    names = list(order_by or [])
    names += [c for c in columns if c not in names]
    return [F.col(c).asc_nulls_last() for c in names]


def with_surrogate_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Prepend a bigint column ``key`` numbering the rows 0 to n-1.

    Within a bucket rows are ordered by ``order_by`` and then by every column
    (ascending, nulls last), which is a total order on distinct rows, so the
    numbering is repeatable. ``buckets`` is the number of rows of the broadcast
    offset table. A task numbers as many buckets as Spark gives it, so the default
    suits small tables as well as very large ones.
    """
    if key in df.columns:
        raise ValueError(f"generated key {key!r} collides with an existing column")
    columns = df.columns
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(buckets or DEFAULT_BUCKETS))
    tagged = df.withColumn("_bucket", bucket)

    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # One row per bucket: a single-partition running total over the buckets.
    offsets = sizes.select(
        "_bucket",
        (F.sum("_size").over(Window.orderBy("_bucket")) - F.col("_size")).alias("_offset"),
    )
    within = Window.partitionBy("_bucket").orderBy(*_order_columns(columns, order_by))
    numbered = tagged.withColumn("_rank", F.row_number().over(within))
    return numbered.join(F.broadcast(offsets), "_bucket", "left").select(
        (F.col("_offset") + F.col("_rank") - F.lit(1)).cast("bigint").alias(key),
        *columns,
    )


def build_dimension(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    order_by: Sequence[str] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Distinct ``columns`` of ``df``, each row numbered by a generated ``key``."""
    return with_surrogate_key(distinct_rows(df, columns), key, order_by=order_by, buckets=buckets)
