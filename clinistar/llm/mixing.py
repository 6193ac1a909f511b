"""Sampling a corpus so that its sources, languages and topics get target weights.

The corpus is summed up to one row per source, language and topic. Iterative
proportional fitting then scales those cells: each sweep corrects the token sums
of the sources, of the languages and of the topics in turn, until all three
agree with their targets. The outcome is a sampling rate per cell, at most 1,
and each document is kept with its cell's rate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinistar.llm.tables import numbered
from clinistar.session import stored

MARGINS = ("source", "lang", "topic")
_SWEEPS_PER_STEP = 3


def count_words(text: Column) -> Column:
    """Number of words; 0 for null and blank texts."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), "^[ \\t-\\r]+|[ \\t-\\r]+$", "")
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, "[ \\t-\\r]+")))


def text_topic(text: Column) -> Column:
    """A coarse topic for tables without one, by the form of the text."""
    return (
        F.when(text.isNull() | (text == ""), "empty")
        .when(text.contains(" | "), "tables")
        .when(text.rlike("[%&*$#]{3}"), "markup")
        .when(F.upper(text) == text, "capitals")
        .when(text.rlike("[0-9]{9}|@"), "records")
        .otherwise("prose")
    )


def _goals(cells: DataFrame, targets: DataFrame | None, keep: float, power: float) -> DataFrame:
    """``margin``, ``value`` and ``goal``, the tokens wanted of each value; the goals of every margin add up to the same.

    No goal exceeds the tokens there are. What a value lacks goes to the others of its
    margin, in proportion to their weights.
    """
    sides = F.explode(F.array(*[F.struct(F.lit(m).alias("margin"), F.col(m).alias("value")) for m in MARGINS])).alias("side")
    values = cells.select(sides, "tokens").groupBy("side.margin", "side.value").agg(F.sum("tokens").alias("tokens"))
    # A share to a power below 1 lifts small values.
    values = values.withColumn("weight", F.pow(F.col("tokens").cast("double"), F.lit(power)))
    if targets is not None:
        wanted = targets.select(F.col("margin").alias("m"), F.col("value").alias("v"), F.col("weight").cast("double").alias("w"))
        given = targets.select(F.col("margin").alias("given")).distinct()
        values = values.join(wanted, (F.col("margin") == F.col("m")) & F.col("value").eqNullSafe(F.col("v")), "left")
        values = values.join(given, F.col("margin") == F.col("given"), "left")
        values = values.withColumn("weight", F.when(F.col("given").isNull(), F.col("weight")).otherwise(F.coalesce("w", F.lit(0.0))))
    values = stored(values.select("margin", "value", "tokens", "weight"), "mixing_goals")
    usable = values.groupBy("margin").agg(F.sum("tokens").alias("all"), F.sum(F.when(F.col("weight") > 0, F.col("tokens"))).alias("usable")).collect()
    total = min([r["all"] * keep for r in usable] + [float(r.usable or 0) for r in usable], default=0.0)

    # The tokens per weight rise until every margin adds up; values that run out stay at what they have.
    scale = dict.fromkeys(MARGINS, 0.0)
    while True:
        now = reduce(lambda other, m: F.when(F.col("margin") == m, F.lit(scale[m])).otherwise(other), MARGINS, F.lit(0.0))
        full = F.col("weight") * now >= F.col("tokens")
        sums = values.where("weight > 0").groupBy("margin").agg(
            F.sum(F.when(full, F.col("tokens")).otherwise(0)).alias("full"), F.sum(F.when(~full, F.col("weight")).otherwise(0.0)).alias("open")
        ).collect()
        raised = scale | {r.margin: (total - r.full) / r.open for r in sums if r.open > 0}
        if all(raised[m] <= scale[m] * (1 + 1e-9) for m in MARGINS):
            return values.select("margin", "value", F.least(F.col("weight") * now, F.col("tokens").cast("double")).alias("goal"))
        scale = {m: max(scale[m], raised[m]) for m in MARGINS}


def sampling_rates(
    docs: DataFrame, keep: float, power: float, targets: DataFrame | None = None, tolerance: float = 0.001, max_steps: int = 30
) -> DataFrame:
    """Rate per source, language and topic that brings the kept tokens to the targets.

    ``docs`` has the margin columns and ``n_tokens``. ``keep`` is the share of all
    tokens to keep. ``targets`` has ``margin`` (source, lang or topic), ``value`` and
    ``weight``, each value's share of the kept tokens; the weights of a margin need not
    add up to 1, and values that it doesn't name are left out. A margin without
    targets gets its own token shares to the power of ``power``.

    Also returns ``tokens`` and the goals of the cell's source, language and topic.
    Steps end once all goals are met within ``tolerance`` or the rates stand still:
    some goals can't be met together. :func:`mix_report` shows what is left.
    """
    cells = docs.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")).where(F.col("tokens") > 0)
    cells = stored(cells, "mixing_cells")
    goals = _goals(cells, targets, keep, power)
    for m in MARGINS:
        mine = goals.where(F.col("margin") == m).select(F.col("value").alias("_value"), F.col("goal").alias(f"goal_{m}"))
        cells = cells.join(mine, F.col(m).eqNullSafe(F.col("_value"))).drop("_value")
    cells = stored(cells.withColumn("rate", F.lit(float(keep))), "mixing_rates")
    got = lambda m: F.sum(F.col("tokens") * F.col("rate")).over(Window.partitionBy(m))
    for _ in range(max_steps):
        cells = cells.withColumn("_before", F.col("rate"))
        for m in MARGINS * _SWEEPS_PER_STEP:
            cells = cells.withColumn("_got", got(m))
            factor = F.when(F.col("_got") > 0, F.col(f"goal_{m}") / F.col("_got")).otherwise(0.0)
            cells = cells.withColumn("rate", F.least(F.lit(1.0), F.col("rate") * factor))
        missed = F.greatest(*[F.abs(got(m) - F.col(f"goal_{m}")) / F.greatest(F.col(f"goal_{m}"), F.lit(1.0)) for m in MARGINS])
        cells = stored(cells.withColumn("_missed", missed).drop("_got"), "mixing_rates")
        left = cells.agg(F.max("_missed").alias("missed"), F.max(F.abs(F.col("rate") - F.col("_before"))).alias("change")).first()
        if left.missed is None or left.missed < tolerance or left.change < tolerance / 100:
            break
    return cells.drop("_before", "_missed")


def mix_report(rates: DataFrame) -> DataFrame:
    """Per margin and value: its tokens, the goal, and the tokens that the rates are expected to keep."""
    sides = [F.struct(F.lit(m).alias("margin"), F.col(m).alias("value"), F.col(f"goal_{m}").alias("goal")) for m in MARGINS]
    rows = rates.select(F.explode(F.array(*sides)).alias("side"), "tokens", "rate").select("side.*", "tokens", "rate")
    return rows.groupBy("margin", "value").agg(
        F.sum("tokens").alias("tokens"), F.first("goal").alias("goal"), F.sum(F.col("tokens") * F.col("rate")).alias("expected")
    )


def mix_documents(
    docs: DataFrame,
    keep: float = 0.7,
    power: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    lang_col: str = "lang",
    topic: Column | None = None,
    seed: int = 3,
    targets: DataFrame | None = None,
) -> DataFrame:
    """Append to every row its sampling rate and whether the sample has it.

    New columns: ``topic`` (from ``topic``, an expression over the input; else the input's
    own column of that name; else by :func:`text_topic`), ``n_tokens`` (words),
    ``sampling_rate``, ``selected``, and ``missed``: by how much the row's source,
    language or topic is expected to miss its goal, as a share of it, whichever is
    furthest off. Input columns of these names are replaced. ``targets`` is that of
    :func:`sampling_rates`.

    The choice depends on a hash of id and text, so it is the same in
    every run, and equal rows are kept or left together. Null sources, languages
    and topics are values of their own. Texts without words are not selected.
    """
    added = ("topic", "n_tokens", "sampling_rate", "selected", "missed")
    if topic is None:
        topic = F.col("topic").cast("string") if "topic" in docs.columns else text_topic(F.col(text_col))
    rows, name, restored = numbered(docs.withColumn("topic", topic))
    rows = rows.withColumn("n_tokens", count_words(F.col(name[text_col])).cast("long"))
    mine = dict(zip(MARGINS, (name[source_col], name[lang_col], name["topic"]), strict=True))
    rates = sampling_rates(rows.select(*[F.col(c).cast("string").alias(m) for m, c in mine.items()], "n_tokens"), keep, power, targets)
    off = [
        F.abs(F.sum(F.col("tokens") * F.col("rate")).over(Window.partitionBy(m)) - F.col(f"goal_{m}")) / F.greatest(F.col(f"goal_{m}"), F.lit(1.0))
        for m in MARGINS
    ]
    rates = rates.select(*MARGINS, "rate", F.greatest(*off).alias("missed"))
    same = reduce(lambda a, b: a & b, [F.col(c).cast("string").eqNullSafe(F.col(m)) for m, c in mine.items()])
    draw = F.pmod(F.xxhash64(name[id_col], name[text_col], F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    rate = F.coalesce(F.col("rate"), F.lit(0.0))
    kept = [column for old, column in zip(name, restored, strict=True) if old not in added]
    return rows.join(rates, same, "left").select(
        *kept, F.col(name["topic"]).alias("topic"), "n_tokens", rate.alias("sampling_rate"), (draw < rate).alias("selected"), "missed"
    )
