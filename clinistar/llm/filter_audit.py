"""What each order of a corpus's quality filters removes, and at which step.

A document's failed filters form a mask. Orders of the filters are numbered
lexicographically, so all orders that begin alike have neighbouring numbers. A
document goes at step k if the order's first k-1 filters pass it and the k-th does
not; each such beginning is one interval of numbers. Documents are counted per mask
once, each mask's counts are added at the start of its intervals and taken off after
their ends, and a running total over the order numbers gives every order's removals.
The work after the one pass over the texts doesn't depend on their number.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinistar.llm.tables import let

FILTERS = "ABCDE"
_COUNTS = ["docs", "good", "toxic"]
_BLANKS = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> Column:
    """Bits of the filters A to D that a text fails.

    A: under 200 words. B: under half of the words distinct. C: more than 3 of 100
    characters are A-Z. D: holds one of ``#$%&*|``.
    """

    def short_or_repetitive(words: Column) -> Column:
        n = F.size(words)
        repetitive = F.lit(100) * F.size(F.array_distinct(words)) < F.lit(50) * n
        return F.when(n < 200, 1).otherwise(0) + F.when(repetitive, 2).otherwise(0)

    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    return (
        let(F.array_remove(F.split(text, _BLANKS), ""), short_or_repetitive)
        + F.when(F.lit(100) * capitals > F.lit(3) * F.length(text), 4).otherwise(0)
        + F.when(text.rlike("[#$%&*|]"), 8).otherwise(0)
    )


def mask_counts(docs: DataFrame, labels: DataFrame, part_col: str = "lang") -> DataFrame:
    """Documents, good and toxic ones per part and mask of failed filters.

    Filter E fails a document whose whole text also occurs under a smaller id. Texts
    are compared by SHA-256, and copies are counted together before they meet, so a
    text with very many copies is one row. Defined results: a null text is empty, a null part
    is ``''``. A document without an id neither fails E nor makes others fail it. Of rows
    that repeat both text and id, one counts as the original. Labels that repeat an id
    count once; any of them marks the document.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").alias("doc_id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        text_failures(text).alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    marks = labels.where("doc_id is not null and (quality = 1 or toxic = 1)").groupBy("doc_id").agg(
        F.max((F.coalesce(F.col("quality"), F.lit(0)) == 1).cast("long")).alias("good"),
        F.max((F.coalesce(F.col("toxic"), F.lit(0)) == 1).cast("long")).alias("toxic"),
    )
    rows = rows.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    # Per text and part: its totals and its document with the smallest id.
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "part", "good", "toxic")))
    copies = rows.groupBy("digest", "part", F.col("doc_id").isNull().alias("no_id")).agg(
        F.first("mask").alias("mask"), F.count(F.lit(1)).alias("docs"), F.sum("good").alias("good"),
        F.sum("toxic").alias("toxic"), first.alias("first"),
    )
    original = F.min("first").over(Window.partitionBy("digest"))
    copies = copies.withColumn("passes_e", F.coalesce(F.col("first") == original, F.lit(False)))
    one = F.when(F.col("passes_e"), F.struct(F.lit(1).cast("long").alias("docs"), "first.good", "first.toxic")).otherwise(
        F.struct(*[F.lit(0).cast("long").alias(c) for c in _COUNTS])
    )
    all_pass = F.col("no_id")
    groups = F.array(
        F.struct(F.col("mask"), *[F.when(all_pass, F.col(c)).otherwise(F.col("one")[c]).alias(c) for c in _COUNTS]),
        F.struct(
            (F.col("mask") + 16).alias("mask"),
            *[F.when(all_pass, F.lit(0)).otherwise(F.col(c) - F.col("one")[c]).alias(c) for c in _COUNTS],
        ),
    )
    split = copies.withColumn("one", one).select("part", F.inline(groups))
    return split.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in _COUNTS])


def removal_intervals(filters: str = FILTERS) -> list[tuple[int, int, int, int]]:
    """(mask, step, first order, order after the last) for every removal, orders numbered from 0."""
    names = sorted(filters)
    bit = {f: 1 << i for i, f in enumerate(names)}
    rows = []
    for step in range(1, len(names) + 1):
        width = factorial(len(names) - step)
        # permutations() yields the beginnings in lexicographic order.
        for number, begin in enumerate(permutations(names, step)):
            passed = sum(bit[f] for f in begin[:-1])
            for mask in range(1 << len(names)):
                if mask & bit[begin[-1]] and not mask & passed:
                    rows.append((mask, step, number * width, (number + 1) * width))
    return rows


def audit_filters(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, from the counts per mask.

    kept and removed: documents after and at this step. redundant: they fail its filter
    but went earlier. unique_fails: they fail no other filter. good_lost, toxic_lost:
    removed documents with that label. shapley: the filter's removals over all orders.
    """
    spark = counts.sparkSession
    names = sorted(filters)
    intervals = spark.createDataFrame(removal_intervals(filters), "mask int, step int, start int, stop int")
    orders = spark.createDataFrame(
        [(number, "".join(o)) for number, o in enumerate(permutations(names))], "number int, filter_order string"
    )
    ends = F.array(F.struct(F.col("start").alias("number"), F.lit(1).alias("sign")), F.struct(F.col("stop").alias("number"), F.lit(-1).alias("sign")))
    changes = counts.join(F.broadcast(intervals), "mask").select("part", "step", *_COUNTS, F.inline(ends))
    changes = changes.groupBy("part", "step", "number").agg(*[F.sum(F.col(c) * F.col("sign")).alias(c) for c in _COUNTS])

    totals = counts.groupBy("part").agg(
        F.sum("docs").alias("total"),
        F.array(*[F.sum(F.when(F.col("mask").bitwiseAND(1 << i) != 0, F.col("docs")).otherwise(0)) for i in range(len(names))]).alias("fails"),
        F.array(*[F.sum(F.when(F.col("mask") == 1 << i, F.col("docs")).otherwise(0)) for i in range(len(names))]).alias("only"),
    )
    last = F.lit(factorial(len(names)) - 1)
    grid = totals.withColumn("number", F.explode(F.sequence(F.lit(0), last))).join(F.broadcast(orders), "number")
    grid = grid.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(names)))))
    grid = grid.withColumn("filter", F.substr("filter_order", F.col("step"), F.lit(1)))
    grid = grid.join(changes, ["part", "step", "number"], "left")
    running = Window.partitionBy("part", "step").orderBy("number")
    grid = grid.withColumns({c: F.sum(F.coalesce(F.col(c), F.lit(0))).over(running) for c in _COUNTS})
    so_far = Window.partitionBy("part", "number").orderBy("step")
    of_filter = lambda values: F.element_at(values, F.ascii("filter") - F.lit(ord(names[0])) + 1)
    return grid.select(
        "part", "filter_order", "step", (F.col("total") - F.sum("docs").over(so_far)).alias("kept"),
        F.col("docs").alias("removed"), (of_filter(F.col("fails")) - F.col("docs")).alias("redundant"),
        of_filter(F.col("only")).alias("unique_fails"), F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"),
        F.sum("docs").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )
