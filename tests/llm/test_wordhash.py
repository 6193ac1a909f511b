"""Fingerprints of words and stretches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from clinistar.llm import repeats
from clinistar.llm.wordhash import byte_stretches, split_words


def _opposites(size: int) -> list[str]:
    """Two words of ``size`` letters whose letters are swapped a and b, in Thue-Morse order."""
    bits = [i.bit_count() % 2 for i in range(size)]
    return ["".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)]


def test_regular_words_keep_their_own_fingerprints():
    words = [w for size in (64, 512, 1024, 4096, 65536) for w in _opposites(size)]
    values = split_words(pa.array([" ".join(words)])).value
    assert len(set(values.tolist())) == len(words)


def test_a_stretch_has_one_fingerprint_wherever_it_stands():
    draw = np.random.default_rng(1)
    text = draw.integers(0, 256, 50, dtype=np.uint8)
    data = np.concatenate([draw.integers(0, 256, 2_000_000, dtype=np.uint8), text, text[:7], text])
    start = np.array([2_000_000, 2_000_057, 2_000_050])
    value = byte_stretches(data, start, start + 50)
    assert value[0] == value[1] != value[2] and value[0] == byte_stretches(text, np.array([0]), np.array([50]))[0]


def test_texts_of_regular_words_are_not_repeats(spark):
    first, second = _opposites(1024)
    rest = " ".join(f"w{i}" for i in range(19))
    docs = spark.createDataFrame([(1, f"{first} {rest}"), (2, f"{second} {rest}"), (3, f"{first} {rest}")], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in repeats.cut_repeats(docs).collect()} == {1: 0, 2: 0, 3: 20}
