"""Key search, the store by patient and the keyed star."""

from __future__ import annotations

from itertools import combinations

import pytest

from clinistar import jobs
from clinistar.operators import key_search
from clinistar.operators.key_search import minimal_keys
from clinistar.plans import keyed_star, patient_store
from clinistar.schemas import KEYED_DIMENSIONS, SOURCE_COLUMNS
from clinistar.session import new_work_folder
from clinistar.sources.tables import read_sources
from conftest import data_dir


def _keys(rows: list[tuple], columns: list[str]) -> list[frozenset]:
    """Try every column set, the smallest first."""
    rows, found = set(rows), []
    for n in range(1, len(columns) + 1) if len(rows) > 1 else []:
        for places in combinations(range(len(columns)), n):
            names = frozenset(columns[i] for i in places)
            if not any(k <= names for k in found) and len({tuple(r[i] for i in places) for r in rows}) == len(rows):
                found.append(names)
    return found


def test_key_discovery_matches_trying_every_set(spark):
    source = data_dir("odd")
    expected = set()
    for table, df in read_sources(spark, source).items():
        for key in _keys([tuple(r) for r in df.collect()], df.columns):
            names = [c for c in SOURCE_COLUMNS[table] if c in key]
            expected.add((table, ",".join(names), names == SOURCE_COLUMNS[table][:1]))
    assert {tuple(r) for r in jobs.key_discovery(spark, source).collect()} == expected


def test_only_sets_that_pass_on_a_share_of_values_are_tested_on_all_rows(spark, monkeypatch):
    agreeing, whole = key_search._agreeing, []

    def noted(rows, sets, parts=1):
        if parts == 1 and rows is df:
            whole.extend(sets)
        return agreeing(rows, sets, parts)

    monkeypatch.setattr(key_search, "_agreeing", noted)
    df = spark.range(3000).selectExpr("id", "id div 2 a", "id div 3 b")
    assert minimal_keys(df, sample_rows=1) == whole == [frozenset({"id"})]


def test_minimal_keys_look_beyond_the_sample(spark):
    rows = [(i // 8, i // 4 % 2, i % 4 if i % 3 else None, i % 4, "x") for i in range(64)]
    rows += [(9, None, 1, 7, "x"), (9, 1, None, 7, "x"), (9, 1, None, 7, "x")]
    df = spark.createDataFrame(rows, "a int, b int, c int, d int, e string")
    for sample in (2, 30, 1000):
        assert set(minimal_keys(df, sample)) == set(_keys(rows, df.columns))
    assert minimal_keys(df.limit(0)) == minimal_keys(df.where("a = 9 and c is null")) == []


@pytest.fixture(scope="module")
def stored(spark, small_dir):
    return patient_store.store_by_patient(read_sources(spark, small_dir), new_work_folder(spark, "test_store"), "test_store", buckets=8)


def test_one_patient_is_read_from_one_bucket(spark, stored, small_dir):
    patient = patient_store.busiest_patient(spark, stored)
    trials = read_sources(spark, small_dir)["clinical_trials"]
    for name in stored.values():
        rows = spark.table(name)
        parts = rows.where(rows.patient_id == patient)._jdf.queryExecution().toRdd().partitions()
        read = {file.urlEncodedPath() for part in parts for file in part.files()}
        # The number after the last underscore of a file's name is its bucket.
        assert len({path.rsplit("_", 1)[-1][:5] for path in read}) <= 1 < len(rows.inputFiles())
    found = patient_store.patient_file(spark, stored, trials, patient)
    assert {r.patient_id for r in found.where("table_name <> 'clinical_trials'").collect()} == {patient}
    for other in (patient + " ", patient.lstrip("0"), "", None):
        assert patient_store.patient_file(spark, stored, trials, other).count() == 0


def test_joins_on_the_patient_need_no_shuffle(spark, stored):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table(stored["medical_records"]).join(spark.table(stored["lab_results"]), "patient_id")
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_every_key_of_the_fact_finds_one_dimension_row(spark, hospital):
    folders = keyed_star.publish_keyed_star(hospital, new_work_folder(spark, "test_keyed"), partition_by=["trial_id"])
    fact = spark.read.parquet(folders["keyed_fact"])
    assert set(fact.columns) == set(keyed_star.KEYED_FACT_COLUMNS)
    for name, (_, _, key) in KEYED_DIMENSIONS.items():
        dimension = [r[0] for r in spark.read.parquet(folders[name]).select(key).collect()]
        assert len(set(dimension)) == len(dimension) and {r[0] for r in fact.select(key).collect()} <= set(dimension)
    assert fact.count() == keyed_star.facts_with_attributes(spark, folders).count() == 8


def test_dimensions_are_joined_to_packed_facts(spark, hospital):
    folders = keyed_star.publish_keyed_star(hospital, new_work_folder(spark, "test_packed"))
    keys = {key: [r[0] for r in spark.read.parquet(folders[name]).select(key).collect()] for name, (_, _, key) in KEYED_DIMENSIONS.items()}
    first = {key: found[0] for key, found in keys.items()}
    tests = keys["test_id"]
    facts = [("r1", "p1", t) for t in [*tests, tests[0]]] + [("r2", "p1", t) for t in [tests[0], *tests]]
    facts += [(None, "p2", tests[0]), (None, "p2", tests[0]), ("r1", "p2", tests[-1])]
    schema = "record_id string, patient_id string, " + ", ".join(f"{key} bigint" for key in keyed_star.KEYED_FACT_COLUMNS[2:])
    others = [first[key] for key in keyed_star.KEYED_FACT_COLUMNS[3:]]
    folders["keyed_fact"] = new_work_folder(spark, "test_packed") + "/keyed_fact"
    spark.createDataFrame([(*fact, *others) for fact in facts], schema).coalesce(1).write.parquet(folders["keyed_fact"])

    packed = keyed_star._pack_tests(spark.read.parquet(folders["keyed_fact"])).collect()
    assert len(packed) == 4 and len({r.tests_key for r in packed}) == 3
    rows = keyed_star.facts_with_attributes(spark, folders)
    assert not [file for file in rows.inputFiles() if "/keyed_fact/" in file]
    plain = spark.read.parquet(folders["keyed_fact"])
    for name, (_, _, key) in KEYED_DIMENSIONS.items():
        plain = plain.join(spark.read.parquet(folders[name]), key)
    count = lambda df: sorted(map(str, df.select(rows.columns).collect()))
    assert count(rows) == count(plain) and rows.count() == len(facts)
