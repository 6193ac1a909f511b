"""A star whose fact rows point to their dimension rows by generated keys.

The plain fact links most dimensions by attributes that repeat, so joining them multiplies
rows. Here every side of the fact carries the key of the one dimension row that has all its
attributes, and each key finds exactly one row.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinistar.operators.skew_join import balanced_key_join, expand_weighted, weigh
from clinistar.plans import star
from clinistar.schemas import KEYED_DIMENSIONS
from clinistar.session import run_concurrently, stored
from clinistar.sinks.files import write_table

KEYED_FACT_COLUMNS = ["record_id", "patient_id", "test_id", "treatment_id", "imaging_id", "trial_id", "participant_id"]


def _keyed(rows: DataFrame, dimension: DataFrame, name: str) -> DataFrame:
    """Replace the dimension's attributes in ``rows`` by its key, named ``<dimension>_key``; nulls are equal."""
    _, columns, key = KEYED_DIMENSIONS[name]
    dim = dimension.select(F.col(key).alias(f"{name}_key"), *[F.col(c).alias(f"_{c}") for c in columns])
    same = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(dim[f"_{c}"]) for c in columns])
    kept = [c for c in rows.columns if c not in columns]
    return rows.join(dim, same).select(*kept, f"{name}_key")


def keyed_fact(tables: Mapping[str, DataFrame], dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """One row per fact combination, repeats kept: record, patient and a key per dimension.

    ``dimensions`` must be stored tables, so that the fact and later readers see the same keys.
    Only enrolled patients have facts, so keys are looked up for their rows alone.
    """
    enrolled = tables["trial_participants"].where("patient_id is not null and trial_id is not null").select("patient_id").distinct()

    def side(name: str, weight: str, *others: str) -> DataFrame:
        source, columns, _ = KEYED_DIMENSIONS[name]
        rows = weigh(tables[source].where("patient_id is not null"), ["patient_id", *others, *columns], weight)
        return _keyed(rows.join(enrolled, "patient_id", "left_semi"), dimensions[name], name)

    enrolments = side("participant_dim", "_w_enrol", "trial_id").where("trial_id is not null")
    trials = _keyed(weigh(tables["clinical_trials"], ["trial_id", *KEYED_DIMENSIONS["trial_dim"][1]], "_w_trial"), dimensions["trial_dim"], "trial_dim")
    links = enrolments.join(trials, "trial_id").select(
        "patient_id", "trial_dim_key", "participant_dim_key", (F.col("_w_enrol") * F.col("_w_trial")).alias("_w_links")
    )
    sides = [
        (links, "_w_links"), (weigh(tables["patients_data"], ["patient_id"], "_w_regs"), "_w_regs"),
        (side("imaging_dim", "_w_images"), "_w_images"), (side("treatment_dim", "_w_records", "record_id"), "_w_records"),
        (side("test_dim", "_w_labs"), "_w_labs"),
    ]
    combos = balanced_key_join(
        [s for s, _ in sides], "patient_id", [w for _, w in sides],
        key_weights=star.patient_keys(dict(tables), star.FACT_SIDE_TABLES),
    )
    keys = [F.col(f"{name}_key").alias(key) for name, (_, _, key) in KEYED_DIMENSIONS.items()]
    return expand_weighted(combos).select("record_id", "patient_id", *keys)


def publish_keyed_star(tables: Mapping[str, DataFrame], root: str, partition_by: Sequence[str] = ()) -> dict[str, str]:
    """Write the five dimensions, then the fact with their keys; returns table -> folder.

    ``partition_by`` names columns of the fact to partition it by.
    """
    spark = tables["patients_data"].sparkSession
    folders = {name: f"{root.rstrip('/')}/{name}" for name in [*KEYED_DIMENSIONS, "keyed_fact"]}
    build = lambda name: write_table(star.keyed_dimension(name, tables[KEYED_DIMENSIONS[name][0]]), folders[name], "parquet")
    run_concurrently({name: (lambda n=name: build(n)) for name in KEYED_DIMENSIONS})
    dimensions = {name: spark.read.parquet(folders[name]) for name in KEYED_DIMENSIONS}
    write_table(keyed_fact(tables, dimensions), folders["keyed_fact"], "parquet", partition_by=partition_by)
    return folders


def _pack_tests(facts: DataFrame) -> DataFrame:
    """Facts that differ in their test alone as one row with the list of their ``test_id``, repeats kept.

    Rows are packed batch by batch as they are read, so nothing is moved or sorted for it and no
    list is longer than a batch. A patient's facts lie together and all have the same tests.
    """
    others = [c for c in facts.columns if c != "test_id"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.Table.from_batches([batch]).group_by(others, use_threads=False).aggregate([("test_id", "list")])
            yield from packed.select([*others, "test_id_list"]).rename_columns([*others, "tests"]).to_batches()

    schema = facts.select(*others, F.array("test_id").alias("tests")).schema
    packed = facts.select(*others, "test_id").mapInArrow(pack, schema).withColumn("tests", F.array_sort("tests"))
    return packed.withColumn("tests_key", F.sha2(F.array_join("tests", ","), 256))


def facts_with_attributes(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """The published fact joined to its five dimensions by the generated keys alone.

    The dimensions are too large to be sent to every task, and one join after the other would
    move every fact each time. So facts are packed by their tests first: each list of
    tests is looked up once, the other four dimensions are joined to the packed rows, and the
    last join writes out every fact where it is.
    """
    packed = stored(_pack_tests(spark.read.parquet(folders["keyed_fact"])), "packed_facts")
    lists = packed.select("tests_key", "tests").dropDuplicates(["tests_key"])
    sides = {"tests": lists.select("tests_key", F.explode("tests").alias("test_id")), "others": packed.drop("tests")}
    attributes = []
    for name, (_, columns, key) in KEYED_DIMENSIONS.items():
        side = "tests" if key == "test_id" else "others"
        sides[side] = sides[side].join(spark.read.parquet(folders[name]), key).drop(key)
        attributes += columns
    loads = [packed.select("tests_key"), lists.select("tests_key", F.size("tests").alias("_weight"))]
    rows = balanced_key_join([sides["others"], sides["tests"]], "tests_key", key_weights=loads)
    return rows.select("record_id", "patient_id", *attributes)
