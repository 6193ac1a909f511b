"""Toxicity scores from gradient-boosted trees over dense text features.

A lexicon of toxic words is learned from labelled texts: word beginnings that
toxic texts use and clean ones hardly do. A list of known insults can be added.
Each text then gives a short vector: how dense lexicon words are and how strongly
they point to toxicity, how near they stand to words that address the reader,
and the rates of capitals, punctuation and disguised spellings. Boosted trees
turn the vector into a raw score, and isotonic regression on labelled rows kept
apart turns that into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinistar.llm.wordhash import plain_bytes, text_slices
from clinistar.llm.tables import numbered
from clinistar.session import stored

# Common insults of English, German, French and Spanish.
INSULTS = (
    "arschloch", "bastard", "bitch", "connard", "crétin", "cretin", "dumbass", "dummkopf", "estúpido", "filth",
    "idiot", "idiota", "imbécil", "imbécile", "jerk", "loser", "moron", "pathetic", "pendejo", "salaud",
    "scum", "stupid", "trottel", "worthless",
)
# Words that address the reader in the same languages.
SECOND_PERSON = (
    "you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "euch", "tu", "toi", "te", "ton", "vous",
    "votre", "tú", "ti", "usted", "ustedes", "vosotros",
)
FEATURES = (
    "lexicon_words", "lexicon_density", "lexicon_strength", "strongest_word", "second_person_near", "capitals",
    "punctuation", "exclamations", "disguised_words", "log_words",
)

_WORD = re.compile(r"[^\W\d_]+")
_ADDRESS = re.compile(r"\b(?:" + "|".join(SECOND_PERSON) + r")\b")
_DISGUISED = re.compile(r"[^\W\d_][*@$!013457]+[^\W\d_]")
_CLASSES = np.zeros((4, 256), np.int64)
_CLASSES[0, 65:91] = 1
_CLASSES[1, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 1
_CLASSES[2, 33] = 1
_CLASSES[3, [9, 10, 11, 12, 13, 32]] = 1
_NEAR = 60


@dataclass
class Lexicon:
    """Word beginnings with their weight: the log odds that a text holding one is toxic."""

    stems: dict[str, float]

    def automaton(self):
        from ahocorasick import Automaton

        found = Automaton()
        for stem, weight in self.stems.items():
            found.add_word(stem, (len(stem), weight))
        found.make_automaton()
        return found


def _stems(text: str) -> set[str]:
    words = set(_WORD.findall(text.lower()))
    return {w[:n] for w in words for n in (4, 5, 6, 7) if len(w) >= n}


def learn_lexicon(sample: DataFrame, least: int = 8, odds: float = 20.0, insults: tuple[str, ...] = INSULTS) -> Lexicon:
    """Word beginnings found in ``least`` toxic texts and ``odds`` times likelier there than in clean ones.

    ``sample`` has the columns ``_text`` and ``_toxic``. The result holds a few
    thousand entries at most: each toxic text can support only its own words.
    """

    def count(keep):
        def run(batches):
            counts = Counter()
            for batch in batches:
                for text in batch.column(0).to_pylist():
                    found = _stems(text or "")
                    counts.update(found if keep is None else found & keep)
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["stem", "n"])

        return run

    def counted(rows: DataFrame, keep: set[str] | None, floor: int) -> dict[str, int]:
        sums = rows.select("_text").mapInArrow(count(keep), "stem string, n long").groupBy("stem").agg(F.sum("n").alias("n"))
        return {r.stem: r.n for r in sums.where(F.col("n") >= floor).collect()}

    sizes = {bool(r._toxic): r["count"] for r in sample.groupBy("_toxic").count().collect()}
    stems = dict.fromkeys(insults, math.log(odds))
    if len(sizes) == 2:
        toxic = counted(sample.where("_toxic"), None, max(least, sizes[True] // 200))
        clean = counted(sample.where("not _toxic"), set(toxic), 1)
        for stem in sorted(toxic, key=lambda s: (len(s), s)):
            ratio = (toxic[stem] / sizes[True]) / ((clean.get(stem, 0) + 0.5) / sizes[False])
            if ratio >= odds and not any(stem[:n] in stems for n in range(4, len(stem))):
                stems[stem] = math.log(ratio)
    return Lexicon(stems)


def text_features(docs: DataFrame, lexicon: Lexicon, text_col: str) -> DataFrame:
    """Append ``_features``, an array in the order of :data:`FEATURES`; a null text counts as empty."""
    at = docs.columns.index(text_col)
    schema = T.StructType([*docs.schema.fields, T.StructField("_features", T.ArrayType(T.DoubleType()))])
    names = schema.names

    def one(text: str, automaton, rates: np.ndarray) -> list[float]:
        low = text.lower()
        capitals, punctuation, exclamations, blanks = rates.tolist()
        hits, seen = [], -1
        for end, (size, weight) in automaton.iter(low):
            start = end - size + 1
            if start != seen and (start == 0 or not low[start - 1].isalpha()):
                hits.append((start, weight))
                seen = start
        near = sum(bool(_ADDRESS.search(low, max(0, p - _NEAR), p + _NEAR)) for p, _ in hits)
        words, size = blanks + 1.0, max(1, len(text))
        strength = sum(w for _, w in hits)
        disguised = len(_DISGUISED.findall(text)) if punctuation else 0
        return [
            float(len(hits)), len(hits) / words, strength / words, max((w for _, w in hits), default=0.0), near / words,
            capitals / size, punctuation / size, exclamations / size, disguised / words, math.log(words),
        ]

    def run(batches):
        automaton = lexicon.automaton()
        for batch in batches:
            for start, piece in text_slices(batch.column(at)):
                offsets, data = plain_bytes(piece)
                sums = np.zeros((len(_CLASSES), len(data) + 1), np.int64)
                np.cumsum(_CLASSES[:, data], axis=1, out=sums[:, 1:])
                rates = (sums[:, offsets[1:]] - sums[:, offsets[:-1]]).T
                found = [one(t or "", automaton, r) for t, r in zip(piece.to_pylist(), rates, strict=True)]
                rows = batch.slice(start, len(piece))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found, pa.list_(pa.float64()))], names)

    return docs.mapInArrow(run, schema)


@dataclass
class ToxicityModel:
    """A fitted scorer: lexicon, trees and the steps of the calibration curve."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None
    curve: list[tuple[float, float]]

    def score(self, docs: DataFrame, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
        """Append the probability that a text is toxic; 0 for all without a trained model."""
        if self.trees is None:
            return docs.withColumn(score_col, F.lit(0.0))
        docs, name, restored = numbered(docs)
        rows = text_features(docs, self.lexicon, name[text_col]).withColumn("_features", array_to_vector("_features"))
        raw = vector_to_array(F.col("_raw"))[1]
        steps = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in self.curve])
        scored = self.trees.transform(rows).withColumn("_margin", raw)
        below = F.filter(steps, lambda s: s.x <= F.col("_margin"))
        above = F.filter(steps, lambda s: s.x > F.col("_margin"))
        scored = scored.withColumn("_lo", F.try_element_at(below, F.lit(-1))).withColumn("_hi", F.get(above, F.lit(0)))
        part = (F.col("_margin") - F.col("_lo.x")) / (F.col("_hi.x") - F.col("_lo.x"))
        value = F.coalesce(F.col("_lo.y") + part * (F.col("_hi.y") - F.col("_lo.y")), F.col("_lo.y"), F.col("_hi.y"))
        kept = [column for old, column in zip(name, restored, strict=True) if old != score_col]
        return scored.select(*kept, value.alias(score_col))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows: int = 12_000,
    trees: int = 15,
) -> ToxicityModel:
    """Train on labelled documents, about ``max_rows`` of them, chosen by a hash of the id.

    If one label is so rare that fewer than ``max_rows / 8`` of its rows would be chosen,
    more of them are, and each weighs less. Labels other than 0 and 1, null ids and null texts are left out. A quarter of
    the rows is kept for the calibration. Without rows of both labels the model
    gives every text the score 0.
    """
    label = F.col(label_col)
    known = labels.where(label.isin(0, 1) & F.col(id_col).isNotNull())
    known = known.select(F.col(id_col).alias("_id"), (label == 1).alias("_toxic")).dropDuplicates(["_id"])
    sizes = {r._toxic: r["count"] for r in known.groupBy("_toxic").count().collect()}
    common = min(1.0, max_rows / max(1, sum(sizes.values())))
    shares = {t: max(common, min(1.0, max_rows / 8 / n)) for t, n in sizes.items()}
    share = F.when(F.col("_toxic"), shares.get(True, 1.0)).otherwise(shares.get(False, 1.0))
    chosen = known.withColumn("_weight", common / share).where(F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) < share * (1 << 30))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).where(F.col("_text").isNotNull())
    sample = stored(texts.join(F.broadcast(chosen), "_id"), "toxicity_sample")
    if sample.select("_toxic").distinct().count() < 2:
        return ToxicityModel(Lexicon({}), None, [])
    lexicon = learn_lexicon(sample)
    rows = text_features(sample, lexicon, "_text").select(
        array_to_vector("_features").alias("_features"),
        F.col("_toxic").cast("double").alias("label"),
        "_weight",
        (F.pmod(F.xxhash64("_id", F.lit(1)), F.lit(4)) == 0).alias("_kept"),
    )
    rows = stored(rows, "toxicity_features").coalesce(4)
    classifier = GBTClassifier(
        featuresCol="_features", labelCol="label", weightCol="_weight", predictionCol="_prediction", maxIter=trees, maxDepth=3, stepSize=0.3, seed=5
    )
    classifier = classifier.setRawPredictionCol("_raw").setProbabilityCol("_probability")
    model = classifier.fit(rows.where("not _kept"))
    margins = model.transform(rows.where("_kept")).select("label", "_weight", vector_to_array(F.col("_raw"))[1].alias("margin"))
    curve = IsotonicRegression(featuresCol="margin", labelCol="label", weightCol="_weight").fit(margins)
    steps = sorted(dict(zip(curve.boundaries.toArray().tolist(), curve.predictions.toArray().tolist(), strict=True)).items())
    return ToxicityModel(lexicon, model, steps)
