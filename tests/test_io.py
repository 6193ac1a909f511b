"""Readers, sinks, the catalog, the raw-zone inventory and incremental ingest.

All files and rows here are made up for the tests.
"""

from __future__ import annotations

import collections
import datetime
import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clinistar.plans import catalog
from clinistar.sinks import files, landing
from clinistar.sources import raw_zone
from clinistar.sources.csv import read_csv, read_csv_by_header, read_csv_inferred
from clinistar.streaming.ingest import ingest_available, read_ingested

ODD_VALUES = [
    ("1", "line one\nline two"),
    ("2", 'say "hi", ok'),
    ("3", None),
    ("4", ""),
    ("007", " pad "),
    ("6", "NA"),
    ("7", "Zoë O'Brien-Núñez"),
    ("8", "a,b\r\nc"),
]


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="clinistar-io-")


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text)


def test_csv_edge_cases_read_whole(spark):
    path = os.path.join(_scratch(), "edge.csv")
    _write(path, 'id,t\n1,"l1\nl2"\n2,"say ""hi"", ok"\n3,\n4,""\n007, pad \n6,NA\n')
    rows = [tuple(r) for r in read_csv(spark, path, ["id", "t"]).collect()]
    assert rows == [("1", "l1\nl2"), ("2", 'say "hi", ok'), ("3", None), ("4", ""), ("007", " pad "), ("6", "NA")]


def test_declared_header_is_checked_and_headers_bind_by_name(spark):
    root = _scratch()
    _write(f"{root}/t/2024/01/01/a.csv", "id,t\n1,x\n")
    _write(f"{root}/t/2024/01/02/deep/b.csv", "t,id\r\ny,2\r\n\"q\r\nz\",3\r\n")
    _write(f"{root}/t/2024/01/03/c.csv", "id,t\n")
    with pytest.raises(Exception):
        read_csv(spark, f"{root}/t", ["id", "t"], recursive=True).collect()
    rows = sorted(tuple(r) for r in read_csv_by_header(spark, f"{root}/t", ["id", "t"]).collect())
    assert rows == [("1", "x"), ("2", "y"), ("3", "q\nz")]


def test_header_lines_go_however_files_are_dealt_to_tasks(spark):
    root = _scratch()
    for i in range(12):
        head, row = ("id,t", f"{i},x{i}") if i % 2 else ("t,id", f"x{i},{i}")
        _write(f"{root}/t/{i}.csv", f"{head}\n{row}\n")
    rows = read_csv_by_header(spark, f"{root}/t", ["id", "t"])
    for tasks in ("1", "3", "12"):
        spark.conf.set("spark.sql.files.minPartitionNum", tasks)
        found = sorted(tuple(r) for r in read_csv_by_header(spark, f"{root}/t", ["id", "t"]).collect())
        assert found == sorted((str(i), f"x{i}") for i in range(12))
    spark.conf.unset("spark.sql.files.minPartitionNum")
    assert rows.count() == 12


def test_wide_files_and_surplus_cells_are_errors_not_trimmed(spark):
    root = _scratch()
    names = [f"extra{i}" for i in range(30)]
    _write(f"{root}/wide/a.csv", ",".join([*names, "id", "t"]) + "\n" + ",".join(["z"] * 30 + ["1", "x"]) + "\n")
    assert [tuple(r) for r in read_csv_by_header(spark, f"{root}/wide", ["id", "t"]).collect()] == [("1", "x")]
    with pytest.raises(Exception, match="more columns than are read"):
        read_csv_by_header(spark, f"{root}/wide", ["id", "t"], width=8).collect()
    _write(f"{root}/long/a.csv", "id,t\n1,x,surplus\n")
    with pytest.raises(Exception, match="more cells than its header"):
        read_csv_by_header(spark, f"{root}/long", ["id", "t"]).collect()
    with pytest.raises(Exception):
        read_csv(spark, f"{root}/long", ["id", "t"]).collect()


def test_ingest_takes_old_files_once_and_ignores_later_rewrites(spark):
    root = _scratch()
    run = lambda: ingest_available(spark, f"{root}/raw", ["id"], f"{root}/out", f"{root}/state")
    days = lambda path, n: os.utime(path, (os.path.getmtime(path) - n * 86400,) * 2)
    _write(f"{root}/raw/a.csv", "id\n1\n")
    days(f"{root}/raw/a.csv", 60)
    run()
    _write(f"{root}/raw/b.csv", "id\n2\n")
    run()
    _write(f"{root}/raw/late.csv", "id\n3\n")
    days(f"{root}/raw/late.csv", 40)
    _write(f"{root}/raw/a.csv", "id\n9\n")
    run()
    assert sorted(r.id for r in read_ingested(spark, f"{root}/out", ["id"]).collect()) == ["1", "2", "3"]


def test_only_the_documented_types_are_inferred(spark):
    path = os.path.join(_scratch(), "kinds.csv")
    _write(path, "flag,time,big,day,n\ntrue,2024-01-01 10:00:00,123456789012345678901234,2024-01-02,7\n")
    found = read_csv_inferred(spark, path)
    assert [t for _, t in found.dtypes] == ["string", "string", "double", "date", "int"]
    assert found.first()[:2] == ("true", "2024-01-01 10:00:00")


def test_inferred_types(spark):
    path = os.path.join(_scratch(), "labs.csv")
    _write(path, "id,pid,day,res\na,0000000042,2024-01-05,5.4\nb,7,2024-02-29,<0.01\nc,,2023-12-31,NA\n")
    df = read_csv_inferred(spark, path)
    assert df.dtypes == [("id", "string"), ("pid", "int"), ("day", "date"), ("res", "string")]
    assert [r.pid for r in df.collect()] == [42, 7, None]


@pytest.mark.parametrize("fmt", ["csv", "parquet", "json"])
def test_sinks_round_trip(spark, fmt):
    df = spark.createDataFrame(ODD_VALUES * 2, "id string, t string")
    path = files.table_folder(_scratch(), fmt, "odd")
    files.write_table(df, path, fmt)
    files.write_table(df, path, fmt)  # a rerun replaces the earlier output
    back = files.read_back(spark, path, fmt, df.schema)
    assert collections.Counter(tuple(r) for r in back.collect()) == collections.Counter(ODD_VALUES * 2)
    data_files = [f for f in os.listdir(path) if f.startswith("part-")]
    if fmt == "csv":
        texts = [gzip.open(os.path.join(path, f), "rt", encoding="utf-8", newline="").read() for f in data_files]
        assert texts and all(f.endswith(".gz") for f in data_files) and all(t.startswith("id,t\n") for t in texts)
        written = collections.Counter(r for t in texts for r in t.removeprefix("id,t\n").replace("\r\n", "<CRLF>").split("\n"))
        assert written['007," pad "'] == written['3,'] == written['4,""'] == written['8,"a,b<CRLF>c"'] == written["6,NA"] == 2
    if fmt == "parquet":
        assert all(".gz." in f for f in data_files)
    if fmt == "json":
        text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in data_files)
        assert '"t":null' in text


def test_partitioned_sink_keeps_partition_values_as_text(spark):
    rows = [("1", "CRP"), ("2", "crp"), ("3", "CRP "), ("4", "123"), ("5", "CRP")]
    df = spark.createDataFrame(rows, "id string, test_name string")
    path = files.table_folder(_scratch(), "parquet", "labs")
    back = files.write_partitioned(df, path, "test_name")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    assert len([d for d in os.listdir(path) if d.startswith("test_name=")]) == 4


def test_landing_reports_each_table(spark):
    good = spark.createDataFrame(ODD_VALUES, "id string, t string")
    bad = spark.createDataFrame([("1", ["a"])], "id string, tags array<string>")
    raw = _scratch()
    status = {r.table_name: r for r in landing.land_tables({"good": good, "bad": bad}, raw, names={}).collect()}
    assert status["good"].status == "ok" and status["good"].row_count == len(ODD_VALUES)
    assert status["bad"].status == "failed" and status["bad"].error and status["bad"].row_count is None
    back = read_csv(spark, landing.landed_path(raw, "good"), ["id", "t"])
    assert collections.Counter(tuple(r) for r in back.collect()) == collections.Counter(ODD_VALUES)


def test_catalog_discovery_widening_and_type_checks(spark):
    root = _scratch()
    df = spark.createDataFrame([("p1", "Ann", "007"), ("p2", None, None)], "patient_id string, name string, phone string")
    path = f"{root}/patients"
    files.write_table(df.drop("phone"), path, "parquet")
    name = catalog.register_table(spark, "patients_probe", path, "parquet")
    assert spark.table(name).columns == ["patient_id", "name"]
    name = catalog.register_table(spark.newSession(), "patients_probe", path, "parquet")
    catalog.widen_and_append(spark, name, df)
    rows = collections.Counter(tuple(r) for r in spark.table(name).collect())
    assert rows == collections.Counter([("p1", "Ann", None), ("p2", None, None), ("p1", "Ann", "007"), ("p2", None, None)])
    with pytest.raises(ValueError):
        catalog.widen_and_append(spark, name, df.withColumn("name", F.lit(1)))
    assert spark.table(name).count() == 4


def test_delivery_manifest_and_header_check(spark):
    deliveries = spark.createDataFrame(
        [
            (1, "raw/lab_results/a.csv", "lab_results", datetime.datetime(2024, 1, 1),
             'result_id,patient_id,test_name,test_date,test_result,reference_range\r\n1,p,"x\r\ny",d,r,g\r\n2,p,t,d,r,g\r\n'),
            (2, "raw/lab_results/a.csv", "lab_results", datetime.datetime(2024, 1, 2),
             "result_id,test_name,patient_id,test_date,test_result,reference_range\n1,t,p,d,r,g"),
            (3, "raw/patients_data/b.csv", "patients_data", datetime.datetime(2024, 1, 3),
             "patient_id,first_name,last_name,date_of_birth,gender,ethnicity,address,contact_number\n"),
            (4, "raw/clinical_trial/c.csv", "clinical_trials", datetime.datetime(2024, 1, 4),
             "trial_id,trial_name,start_date,end_date,trial_description\n"),
            (5, "raw/trial_participants/d.csv", "trial_participants", datetime.datetime(2024, 1, 5),
             "participant_id,trial_id,patient_id,enrollment_date,participant_status,note\n"),
        ],
        "delivery_seq long, file_path string, table_name string, arrived_at timestamp, content string",
    )
    manifest = {r.delivery_seq: (r.records, r.replaces_earlier, r.current) for r in raw_zone.delivery_manifest(deliveries).collect()}
    assert manifest == {1: (2, False, False), 2: (1, True, True), 3: (0, False, True), 4: (0, False, True), 5: (0, False, True)}
    problems = {r.file_path: r.problem for r in raw_zone.header_check(deliveries).collect()}
    assert problems == {
        "raw/lab_results/a.csv": "reordered",
        "raw/clinical_trial/c.csv": "missing",
        "raw/trial_participants/d.csv": "extra",
    }


def test_incremental_ingest_takes_each_file_once(spark):
    root = _scratch()
    raw, target, checkpoint = f"{root}/raw/t", f"{root}/ingested", f"{root}/checkpoint"
    os.makedirs(raw)
    columns = ["id", "t"]
    _write(f"{raw}/2024/01/01/a.csv", "id,t\n1,x\n2,\"m\nl\"\n")
    ingest_available(spark, raw, columns, target, checkpoint)
    ingest_available(spark, raw, columns, target, checkpoint)  # idle run
    _write(f"{raw}/2024/01/01/a.csv", "id,t\n9,rewritten\n")  # same path again: ignored
    _write(f"{raw}/2024/01/02/b.csv", "t,id\r\ny,3\r\n")
    ingest_available(spark, raw, columns, target, checkpoint)  # a restart from the checkpoint
    rows = sorted(tuple(r) for r in read_ingested(spark, target, columns).collect())
    assert rows == [("1", "x"), ("2", "m\nl"), ("3", "y")]


def test_position_bound_files_leave_out_differing_headers(spark):
    deliveries = spark.createDataFrame(
        [
            (1, "raw/patients_data/a.csv", "patients_data", datetime.datetime(2024, 1, 1),
             "patient_id,first_name,last_name,date_of_birth,gender,ethnicity,address,contact_number\n1,a,b,c,d,e,f,g\n"),
            (2, "raw/patients_data/b.csv", "patients_data", datetime.datetime(2024, 1, 2),
             "first_name,patient_id,last_name,date_of_birth,gender,ethnicity,address,contact_number\na,1,b,c,d,e,f,g\n"),
        ],
        "delivery_seq long, file_path string, table_name string, arrived_at timestamp, content string",
    )
    assert [r.file_path for r in raw_zone.position_bound_files(deliveries).collect()] == ["raw/patients_data/a.csv"]


def test_single_line_reads_split_large_files(spark):
    path = os.path.join(_scratch(), "flat.csv")
    _write(path, "id,t\n" + "".join(f"{i},v{i}\n" for i in range(20000)))
    df = read_csv(spark, path, ["id", "t"], multi_line=False)
    assert df.count() == 20000
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        assert read_csv(spark, path, ["id", "t"], multi_line=False).rdd.getNumPartitions() > 1
        assert read_csv(spark, path, ["id", "t"]).rdd.getNumPartitions() == 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_incremental_ingest_in_bounded_batches(spark):
    root = _scratch()
    raw, target, checkpoint = f"{root}/raw/t", f"{root}/ingested", f"{root}/checkpoint"
    for i in range(5):
        _write(f"{raw}/2024/01/0{i + 1}/f{i}.csv", f"id,t\n{i},v{i}\n")
    ingest_available(spark, raw, ["id", "t"], target, checkpoint, max_files_per_trigger=2)
    assert sorted(r.id for r in read_ingested(spark, target, ["id", "t"]).collect()) == ["0", "1", "2", "3", "4"]
    assert len([d for d in os.listdir(target) if d.startswith("batch_id=")]) == 3


@pytest.mark.parametrize("fmt", ["csv", "parquet", "json"])
def test_catalog_entries_keep_nulls_and_empty_strings_apart(spark, fmt):
    rows = [("1", None), ("2", ""), ("3", " x "), ("4", 'a "b", c')]
    df = spark.createDataFrame(rows, "id string, t string")
    path = os.path.join(_scratch(), fmt)
    files.write_table(df, path, fmt)
    name = catalog.register_table(spark, f"kept_apart_{fmt}", path, fmt, schema=df.schema)
    assert sorted(map(tuple, spark.table(name).collect())) == rows


def test_fact_copy_by_trial_reads_one_partition(spark):
    from clinistar.plans import warehouse

    rows = [("1", "A"), ("1", "A"), ("2", "a"), ("3", "A "), ("4", ""), ("5", None), ("6", "007"), ("7", "x" * 400)]
    name = "fact_copy_by_trial"
    warehouse.publish_fact_by_trial(spark.createDataFrame(rows, "record_id string, trial_name string"), os.path.join(_scratch(), "fact"), name)
    assert warehouse.largest_trial(spark, name) == "A"
    for trial in {t for _, t in rows if t is not None} | {"unknown"}:
        found = warehouse.fact_of_trial(spark, name, trial)
        assert sorted(map(tuple, found.collect())) == [r for r in rows if r[1] == trial]
        assert len(found.inputFiles()) <= 1


@pytest.mark.parametrize("fmt", ["csv", "parquet", "json"])
def test_a_catalog_entry_is_switched_while_it_is_read(spark, fmt):
    import threading

    name, root = f"switched_{fmt}", _scratch()
    tables = [spark.createDataFrame([(str(i), "x")] * 3, "id string, t string") for i in range(4)]
    for i, df in enumerate(tables):
        files.write_table(df, f"{root}/{i}", fmt)
    catalog.register_table(spark, name, f"{root}/0", fmt, schema=tables[0].schema)
    seen, done = [], threading.Event()

    def read() -> None:
        while not done.is_set():
            seen.append({r.id for r in spark.table(name).collect()})

    reader = threading.Thread(target=read)
    reader.start()
    for i in range(1, 4):
        catalog.register_table(spark, name, f"{root}/{i}", fmt, schema=tables[0].schema)
        assert [r.id for r in spark.table(name).collect()] == [str(i)] * 3
    done.set()
    reader.join()
    assert seen and all(len(ids) == 1 for ids in seen)
    wider = spark.createDataFrame([("1", "x", "y")], "id string, t string, u string")
    files.write_table(wider, f"{root}/wider", fmt)
    catalog.register_table(spark, name, f"{root}/wider", fmt, schema=wider.schema)
    assert [tuple(r) for r in spark.table(name).collect()] == [("1", "x", "y")]


def test_published_json_is_compressed_and_reads_back(spark):
    df = spark.createDataFrame([("1", None), ("1", None), ("", "x")], "record_id string, trial_name string")
    folders = files.write_formats(df, _scratch(), "fact_table")
    assert [f for f in os.listdir(folders["json"]) if f.startswith("part-") and not f.endswith(".json.gz")] == []
    assert sorted(map(str, files.read_back(spark, folders["json"], "json", df.schema).collect())) == sorted(map(str, df.collect()))


def test_weighted_fact_rows_are_written_as_often_as_they_weigh(spark):
    from clinistar.plans import warehouse

    df = spark.createDataFrame([("1", "a", 3), ("2", "a", 1), ("3", "b", 2)], "record_id string, trial_name string, weight long")
    warehouse.publish_fact_by_trial(df, os.path.join(_scratch(), "fact"), "weighted_fact_by_trial")
    assert sorted(r.record_id for r in warehouse.fact_of_trial(spark, "weighted_fact_by_trial", "a").collect()) == ["1", "1", "1", "2"]
    assert warehouse.largest_trial(spark, "weighted_fact_by_trial") == "a"
