"""The whole preparation of a small corpus, stage by stage."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

# Made up for the test: an insult, and a credential that opens nothing.
INSULT = "zurkig"
KEY = "AKIA" + "QZ7RM2XW9LTB4KDH"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Texts of invented words: every fourth is toxic, some are near copies, some hold a key."""
    draw = random.Random(12)
    words = ["".join(draw.choices("aeioulmnrst", k=draw.randint(3, 8))) for _ in range(600)]
    rows = []
    for i in range(240):
        text = draw.choices(words, k=80)
        if i % 4 == 0:
            text[10:10] = [INSULT, "you", INSULT]
        if i % 20 == 1:
            text[40:40] = ["key", KEY]
        rows.append((i, " ".join(text), ("en", "fr")[i % 2], ("web", "books", "web")[i % 3]))
    rows += [(1000 + i, rows[i][1] + " again", "en", "web") for i in range(2, 240, 12)]
    rows += [(2000, None, None, None), (2001, "", "en", "web")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.withColumn("n_chars", F.length("text").cast("long")).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(240)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_takes_effect_on_what_is_left(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = corpus_pipeline.stored(stage(spark, docs, corpus), name)
        assert docs.columns[: len(columns)] == columns or name == "sentencepiece"
        kept[name] = {r.doc_id: r for r in docs.collect()}
    clean = {i for i in range(240) if i % 4}
    assert clean <= kept["toxicity"].keys() and not any(i < 240 and i % 4 == 0 for i in kept["toxicity"])
    # Near copies go, and of the two empty texts one stays.
    assert {i for i in kept["near_duplicates"] if i < 2000} == clean and len(kept["near_duplicates"]) == len(clean) + 1
    masked = kept["secrets"]
    assert masked.keys() == kept["near_duplicates"].keys()
    assert not any(KEY in (r.text or "") for r in masked.values())
    assert all(r.n_chars == len(r.text) for r in masked.values() if r.text is not None)
    assert all(r.text == kept["near_duplicates"][i].text for i, r in masked.items() if i % 20 != 1)
    assert 0 < len(kept["source_mix"]) < len(masked) and kept["sentencepiece"].keys() == kept["source_mix"].keys()


def test_an_empty_corpus_stays_empty(spark, corpus, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{corpus}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
