"""One ready job per corpus operator: ``job(spark, source_dir) -> DataFrame``.

``source_dir`` holds ``documents.parquet`` and, for some jobs, ``labels.parquet``
or ``embeddings.parquet``. Models learn from one part of the documents only,
chosen by a checksum of the id, so that results on the rest show how well they
work on new texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinistar.llm import (
    fill_middle, filter_audit, hamming_search, jaccard_join, language_id, mixing, repeats, secrets,
    sentencepiece_codec, subword_lm, token_files, toxicity,
)
from clinistar.llm.piece_model import default_model, load_model
from clinistar.session import new_work_folder


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _fold(parts: int) -> Column:
    """A fixed part number of each document."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = _table(spark, source_dir, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, source_dir, "labels").where(_fold(5) != 0))
    scored = model.score(docs.select("doc_id", "text"), score_col="score")
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest binary codes of every hundredth vector."""
    rows = _table(spark, source_dir, "embeddings").select("vec_id", hamming_search.sign_code(F.col("embedding")).alias("code"))
    return hamming_search.nearest_codes(rows, rows.where(F.col("vec_id") % 100 == 0))


def repeats_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document before and after removing passages that occur earlier."""
    rows = repeats.cut_repeats(_table(spark, source_dir, "documents"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def text_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of each document under the subword model and under word counts."""
    docs = _table(spark, source_dir, "documents")
    rows = subword_lm.score_texts(docs, load_model(default_model()), _fold(10) != 0)
    columns = ("n_tokens", "n_known", "train_tokens", "base_score", "score", "lattice_score")
    return rows.select("doc_id", (_fold(10) == 0).alias("held_out"), *columns)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sampling rate of every document, and the sample drawn."""
    rows = mixing.mix_documents(_table(spark, source_dir, "documents"))
    return rows.select("doc_id", "source", "lang", "topic", "n_tokens", "sampling_rate", "selected", "missed")


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class of near-duplicates and number of links of every document."""
    rows = jaccard_join.near_duplicates(_table(spark, source_dir, "documents"))
    return rows.select("doc_id", "class_id", "n_links", "n_copies")


def encoded_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Piece numbers of every document."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return sentencepiece_codec.encode_texts(docs, default_model()).drop("text")


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every candidate for a secret with its score; values appear as digests."""
    docs = _table(spark, source_dir, "documents")
    found = secrets.fit_scanner(docs).findings(docs)
    return found.select("doc_id", "word", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "score", "is_secret")


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document."""
    rows = language_id.identify_languages(_table(spark, source_dir, "documents"), _fold(4) != 2)
    return rows.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def moved_middles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digest of every document's fill-in-the-middle text, and of the text restored from it."""
    return fill_middle.digests(fill_middle.moved_pieces(_table(spark, source_dir, "documents")))


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every order of five quality filters removes at each step, per language."""
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    return filter_audit.audit_filters(filter_audit.mask_counts(docs, labels))


def token_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document as read back from packed token files."""
    folder = new_work_folder(spark, "token_files")
    token_files.write_token_files(_table(spark, source_dir, "documents"), folder, token_files.default_tokenizer())
    return token_files.read_documents(spark, folder)
