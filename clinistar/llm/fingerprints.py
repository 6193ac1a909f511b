"""Document fingerprints: the smallest hashes of a text's word shingles.

A text's shingles are its runs of five words. Of their 64-bit hashes the ``k``
smallest, without repeats, are the fingerprint. Two fingerprints estimate how
alike the texts are, how much of one is contained in the other, and how many
distinct shingles a text has; the fingerprint of a union is made from those of
its parts. All functions build column expressions and run inside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinistar.llm.tables import let

SIZE = 128
SHINGLE_WORDS = 5
_RANGE = float(2**64)


def add_fingerprint(
    docs: DataFrame, text_col: str = "text", out_col: str = "sketch", k: int = SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Append a text's fingerprint as a sorted array of longs.

    A text of fewer words than a shingle has one shingle, all its words. A null
    text or one without words has an empty fingerprint.
    """
    words = F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), "[ \\t-\\r]+"), lambda w: w != "")

    def hashes(w: Column) -> Column:
        shingle = lambda i: F.xxhash64(*[F.get(w, i + n) for n in range(shingle_words)])
        all_words = F.when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(w) >= shingle_words, F.transform(F.sequence(F.lit(0), F.size(w) - shingle_words), shingle)).otherwise(all_words)

    return docs.withColumn(out_col, F.slice(F.sort_array(F.array_distinct(let(words, hashes))), 1, k))


def merged(a: Column, b: Column, k: int = SIZE) -> Column:
    """The fingerprint of both texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def merge_fingerprints(rows: DataFrame, keys: list[str], sketch_col: str = "sketch", k: int = SIZE) -> DataFrame:
    """One fingerprint per key for all its rows' shingles.

    The hashes are cut to the ``k`` smallest per key by rank, so no group is
    collected whole. Keys that have only empty fingerprints are left out.
    """
    from pyspark.sql import Window

    hashes = rows.select(*keys, F.explode(sketch_col).alias("_hash")).distinct()
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("_hash"))
    smallest = hashes.withColumn("_place", place).where(F.col("_place") <= k)
    return smallest.groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(sketch_col))


def resemblance(a: Column, b: Column, k: int = SIZE) -> Column:
    """Estimated share of common shingles among all shingles of two texts, 0 to 1.

    Two empty fingerprints count as equal; an empty one and another as unlike.
    """
    both = merged(a, b, k)
    common = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(common / F.size(both))


def distinct_shingles(a: Column, k: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    share = (F.element_at(a, k).cast("double") + _RANGE / 2) / _RANGE
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second one also has."""
    common = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def as_text(sketch: Column) -> Column:
    """A fingerprint as a string of 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def compare_versions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edited_col: str = "edited", next_col: str = "next_sketch") -> DataFrame:
    """Fingerprint texts and their edited versions and say how alike they are.

    ``docs`` has the text's fingerprint in ``sketch`` and that of another
    document in ``next_col``. Null texts count as empty.
    """
    text, edited = (F.coalesce(F.col(c), F.lit("")) for c in (text_col, edited_col))
    both = add_fingerprint(docs, edited_col, "edited_sketch")
    return both.select(
        id_col,
        F.length(text).cast("long").alias("n_chars"),
        F.sha2(edited, 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col(next_col)).alias("near_next"),
    )
