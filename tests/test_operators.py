"""Operators on small rows built by the tests, odd rows included."""

from __future__ import annotations

import collections
import datetime

import pytest
from pyspark.sql import functions as F

from clinistar.operators.keys import build_dimension, with_surrogate_key
from clinistar.operators.mapping import apply_mapping, project_columns, rename_columns
from clinistar.operators.skew_join import balance_plan, balanced_key_join, expand_weighted


def test_surrogate_key_is_dense_and_repeatable(spark):
    rows = [(f"t{i % 7}", None if i % 5 == 0 else f"d{i % 11}", "x" if i % 3 else None) for i in range(400)]
    df = spark.createDataFrame(rows, "a string, b string, c string").distinct()
    n = df.count()
    keyed = with_surrogate_key(df, "k")
    first = {tuple(r[1:]): r[0] for r in keyed.collect()}
    assert sorted(first.values()) == list(range(n))
    # Any input partitioning and bucket count still numbers 0..n-1, and the
    # same bucket count gives every row the same key again.
    again = {tuple(r[1:]): r[0] for r in with_surrogate_key(df.repartition(3), "k").collect()}
    assert again == first
    other = with_surrogate_key(df.repartition(5), "k", buckets=3).collect()
    assert sorted(r[0] for r in other) == list(range(n))


def test_surrogate_key_rejects_existing_name(spark):
    df = spark.createDataFrame([("a",)], "k string")
    with pytest.raises(ValueError):
        with_surrogate_key(df, "k")


def test_build_dimension_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("A", None), ("a ", "x")], "n string, v string")
    dim = build_dimension(df, ["n", "v"], "id").collect()
    assert len(dim) == 3
    assert sorted(r.id for r in dim) == [0, 1, 2]


@pytest.mark.parametrize("rows_per_task", [1, 4, 10_000])
def test_balanced_join_equals_plain_join(spark, rows_per_task):
    # A hot key "h" with many rows on each side, a cold key, a key missing on
    # one side and null keys.
    left = [("h", f"l{i}") for i in range(12)] + [("c", "l_c"), ("only_left", "x"), (None, "n")]
    mid = [("h", f"m{i}") for i in range(5)] + [("c", "m_c"), (None, "n2")]
    right = [("h", f"r{i % 3}") for i in range(7)] + [("c", "r_c"), ("c", "r_c")]
    a = spark.createDataFrame(left, "k string, a string")
    b = spark.createDataFrame(mid, "k string, b string")
    c = spark.createDataFrame(right, "k string, c string")
    joined = balanced_key_join([a, b, c], "k", rows_per_task=rows_per_task).collect()
    actual = collections.Counter((r.k, r.a, r.b, r.c) for r in joined for _ in range(r.weight))
    expected = collections.Counter(
        (x[0], x[1], y[1], z[1])
        for x in left for y in mid for z in right
        if x[0] is not None and x[0] == y[0] == z[0]
    )
    assert actual == expected


def test_balance_plan_picks_the_largest_side_to_split(spark):
    a = spark.createDataFrame([("h",)] * 50 + [("c",)], "k string")
    b = spark.createDataFrame([("h",)] * 2 + [("c",)], "k string")
    hot, tasks = balance_plan([a, b], "k", rows_per_task=10)
    assert tasks == 11
    assert [(k, split) for k, split, _ in hot] == [("h", 0)]
    assert hot[0][2] == 11


def test_weighted_join_multiplies_weights(spark):
    a = spark.createDataFrame([("k", "x", 3), ("k", "y", 1)], "k string, a string, wa long")
    b = spark.createDataFrame([("k", "z", 2), (None, "z", 9)], "k string, b string, wb long")
    for rows_per_task in (1, 1000):
        totals = collections.Counter()
        for r in balanced_key_join([a, b], "k", ["wa", "wb"], rows_per_task=rows_per_task).collect():
            totals[(r.a, r.b)] += r.weight
        assert totals == {("x", "z"): 6, ("y", "z"): 2}


def test_heavy_weights_are_dealt_across_slices(spark):
    # One hot key whose heaviest side is a few rows with large weights
    # (groups of copies): every slice must carry part of the weight.
    a = spark.createDataFrame([("h", "x", 900), ("h", "y", 101), ("c", "z", 1)], "k string, a string, wa long")
    b = spark.createDataFrame([("h", "p", 2), ("h", "q", 1), ("c", "r", 1)], "k string, b string, wb long")
    joined = balanced_key_join([a, b], "k", ["wa", "wb"], rows_per_task=100)
    totals = collections.Counter()
    for r in joined.collect():
        totals[(r.k, r.a, r.b)] += r.weight
    assert totals == {("h", "x", "p"): 1800, ("h", "x", "q"): 900, ("h", "y", "p"): 202, ("h", "y", "q"): 101,
                      ("c", "z", "r"): 1}
    assert max(r.weight for r in joined.collect()) <= 100


def test_expand_weighted_writes_every_copy(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 250), ("d", 7)], "v string, weight long")
    out = collections.Counter(r.v for r in expand_weighted(df, rows_per_piece=100).collect())
    assert out == {"b": 1, "c": 250, "d": 7}


def test_apply_mapping_parses_exact_iso_dates_only(spark):
    df = spark.createDataFrame(
        [("2024-01-05", "12", "x"), ("03/04/2024", "abc", "y"), ("1900-02-30", None, "z"), (None, "7", None),
         (" 2024-01-05", "8", "w")],
        "d string, n string, s string",
    )
    out = apply_mapping(df, [("s", "string", "s", "string"), ("d", "string", "day", "date"), ("n", "string", "n", "int")])
    assert out.columns == ["s", "day", "n"]
    rows = [tuple(r) for r in out.collect()]
    assert rows == [
        ("x", datetime.date(2024, 1, 5), 12), ("y", None, None), ("z", None, None), (None, None, 7), ("w", None, 8)
    ]


def test_apply_mapping_rejects_bad_mappings(spark):
    df = spark.createDataFrame([("a", "b")], "x string, y string")
    with pytest.raises(ValueError):
        apply_mapping(df, [("missing", "string", "m", "string")])
    with pytest.raises(ValueError):
        apply_mapping(df, [("x", "string", "z", "string"), ("y", "string", "z", "string")])


def test_project_and_rename_keep_rows_and_order(spark):
    df = spark.createDataFrame([("1", "a", None), ("1", "a", None)], "id string, t string, u string")
    assert [tuple(r) for r in project_columns(df, ["u", "id"]).collect()] == [(None, "1"), (None, "1")]
    renamed = rename_columns(df, {"id": "new_id"})
    assert renamed.columns == ["new_id", "t", "u"]
    assert renamed.count() == 2
    with pytest.raises(ValueError):
        rename_columns(df, {"t": "u"})
    with pytest.raises(ValueError):
        rename_columns(df, {"nope": "x"})


def test_no_python_evaluation_in_star_plans(spark, small_dir):
    from clinistar import jobs

    for name in ["fact_table", "test_dim", "star_query", "key_audit", "date_conform"]:
        plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert node not in plan, (name, node)


def test_projection_reaches_the_scan(spark, small_dir):
    from clinistar.sources.tables import read_table

    df = read_table(spark, small_dir, "lab_results").select("test_name").where(F.col("test_name") == "CRP")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<test_name:string>" in plan
    assert "PushedFilters: [IsNotNull(test_name), EqualTo(test_name,CRP)]" in plan


def test_key_numbering_keeps_rows_out_of_single_partition_steps(spark, small_dir):
    from clinistar import jobs

    plan = jobs.test_dim(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    singles = [i for i, line in enumerate(lines) if "SinglePartition" in line]
    assert singles, "the bucket offsets are a running total over one partition"
    for i in singles:
        below = "\n".join(lines[i + 1:i + 4])
        assert "_bucket" in below and "HashAggregate" in below, below
    assert any("Window" in line and "_bucket" in line for line in lines)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fanout_products_sum_to_the_fact(spark, folder):
    from conftest import data_dir

    from clinistar import jobs

    source = data_dir(folder)
    fanout = jobs.fact_fanout_by_patient(spark, source).agg(F.sum("fact_rows")).collect()[0][0]
    assert fanout == jobs.fact_table(spark, source).count()


def test_quarantine_of_clean_rows_is_empty_and_keeps_the_columns(spark, tmp_path):
    from clinistar.operators.quality import write_quarantine

    checked = spark.createDataFrame([("r1", None)], "record_id string, reason string")
    clean, failed = write_quarantine(checked, str(tmp_path))
    assert clean.columns == ["record_id"] and clean.count() == 1 and failed.count() == 0
