"""Language identification with hyperdimensional profiles.

Each letter has a fixed random vector of +1 and -1. A group of three letters is
bound into one vector: the letters' vectors are rotated by their position and
multiplied. The vectors of all letter groups of a text, added up, are its
profile; those of all training texts of a language are that language's
prototype. A text gets the language whose prototype has the largest cosine with
its profile.

A prototype is a sum, so training adds up letter-group counts per language and
needs one small table, however large the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinistar.llm.wordhash import text_slices

UNKNOWN = "und"
_LETTERS = 64
_GROUPS = _LETTERS**3


def _letter_table() -> np.ndarray:
    """Code of every character: 0 for others than letters, 1-26 for a-z, the rest shared out."""
    table = np.zeros(0x110000, np.uint8)
    letters = np.array([c for c in range(len(table)) if chr(c).isalpha()])
    table[letters] = 27 + letters % (_LETTERS - 27)
    table[97:123] = np.arange(1, 27)
    return table


class Profiles:
    """Letter vectors and the profiles made from them."""

    def __init__(self, size: int, seed: int):
        signs = np.random.default_rng(seed).integers(0, 2, (_LETTERS, size), np.int8) * 2 - 1
        self.places = [np.roll(signs, turn, axis=1) for turn in (2, 1, 0)]
        self.table = _letter_table()

    def vectors(self, groups: np.ndarray) -> np.ndarray:
        """The bound vector of each letter group."""
        first, second, third = self.places
        return (first[groups >> 12] * second[(groups >> 6) & 63] * third[groups & 63]).astype(np.float32)

    def groups(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Every group of three letters inside a word or at its edge, with the number of its text."""
        texts = [t.lower() + " " for t in texts]
        code = self.table[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)].astype(np.int32)
        text = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])
        padded = np.concatenate([[0], code, [0]])
        inside = np.flatnonzero(code)
        return (padded[inside] << 12) | (code[inside] << 6) | padded[inside + 2], text[inside]


def _pieces(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for batch in batches:
        for at, piece in text_slices(batch.column(column)):
            yield batch.slice(at, len(piece)), [t or "" for t in piece.to_pylist()]


def identify_languages(
    docs: DataFrame,
    train: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    size: int = 1024,
    seed: int = 11,
) -> DataFrame:
    """Predict the language of every text.

    Prototypes come from the rows where ``train`` holds and text and language
    are not null. Returns the id column, ``lang_pred`` and ``score``: the
    cosine with the chosen prototype, from 0 to 1. Texts without a letter, null
    texts, and all texts when there is nothing to learn from, get ``und`` and
    score 0. Equal cosines go to the language first in the alphabet. Every input
    row gives one row; other columns are dropped.
    """
    profiles: list[Profiles] = []

    def shared() -> Profiles:
        if not profiles:
            profiles.append(Profiles(size, seed))
        return profiles[0]

    def count(batches):
        counts: dict[str, np.ndarray] = {}
        for rows, texts in _pieces(batches, 0):
            groups, text = shared().groups(texts)
            langs = rows.column(1).to_pylist()
            for lang in sorted(set(langs)):
                mine = np.array([x == lang for x in langs])[text]
                counts[lang] = counts.get(lang, 0) + np.bincount(groups[mine], minlength=_GROUPS)
        for lang, found in counts.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(found[at])],
                ["lang", "letters", "n"],
            )

    known = docs.where(train & F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    counts = (
        known.select(F.col(text_col), F.col(lang_col))
        .mapInArrow(count, "lang string, letters int, n long")
        .groupBy("lang", "letters")
        .agg(F.sum("n").alias("n"))
    )

    def add_up(table: pa.Table) -> pa.Table:
        groups, n = table.column("letters").to_numpy(), table.column("n").to_numpy().astype(np.float64)
        total = np.zeros(size)
        for at in range(0, len(groups), 10_000):
            total += n[at : at + 10_000] @ shared().vectors(groups[at : at + 10_000])
        return pa.table({"lang": [table.column("lang")[0].as_py()], "prototype": [total / np.linalg.norm(total)]})

    found = sorted(counts.groupBy("lang").applyInArrow(add_up, "lang string, prototype array<double>").collect())
    langs = np.array([row.lang for row in found] + [UNKNOWN])
    prototypes = np.array([row.prototype for row in found], np.float32).reshape(len(found), size)

    def predict(batches):
        for rows, texts in _pieces(batches, 1):
            groups, text = shared().groups(texts)
            distinct, place = np.unique(groups, return_inverse=True)
            best, score = np.full(len(texts), len(found)), np.zeros(len(texts))
            if len(found) and len(distinct):
                counts = np.bincount(text * np.int64(len(distinct)) + place, minlength=len(texts) * len(distinct))
                profile = counts.reshape(len(texts), -1).astype(np.float32) @ shared().vectors(distinct)
                length = np.linalg.norm(profile, axis=1)
                cosine = profile @ prototypes.T / np.maximum(length, 1e-9)[:, None]
                lettered = np.bincount(text, minlength=len(texts)) > 0
                best[lettered] = cosine.argmax(axis=1)[lettered]
                score[lettered] = np.clip(cosine.max(axis=1), 0, 1)[lettered]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(langs[best].tolist(), pa.string()), pa.array(score)], [id_col, "lang_pred", "score"]
            )

    ids = docs.select(F.col(id_col), F.col(text_col))
    kind = ids.schema[0].dataType.simpleString()
    return ids.mapInArrow(predict, f"`{id_col}` {kind}, lang_pred string, score double")
