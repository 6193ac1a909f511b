"""Tables that follow the raw deliveries, against plain Python versions.

The delivered files are made up for the tests, corrupted records included.
"""

from __future__ import annotations

import csv
import datetime
import io
import random
from collections import Counter

import pytest

from clinistar.plans.raw_load import load_raw_zone
from clinistar.schemas import FACT_COLUMNS, KEYED_DIMENSIONS, SOURCE_COLUMNS
from clinistar.session import new_work_folder
from clinistar.sources.records import OPEN_QUOTE, WRONG_HEADER, WRONG_WIDTH, bound_records, split_records
from clinistar.streaming import fact_upkeep, lasting_keys, patient_history, profile_history

DELIVERY = "delivery_seq long, file_path string, table_name string, arrived_at timestamp, content string"
SPLITS = [[None], [3, 11, 11, None], [7, None]]


def _value(draw: random.Random, column: str) -> str | None:
    if column == "patient_id":
        return draw.choice(["p1", "p1", "p1", "p2", "P1", None])
    if column == "trial_id":
        return draw.choice(["t1", "t1", "t2", None])
    return draw.choice([f"{column[:4]}{draw.randrange(3)}", None, " pad ", 'say "hi", ok', "two\r\nlines"])


def _content(draw: random.Random, table: str, rows: list[dict]) -> str:
    columns = list(SOURCE_COLUMNS[table])
    if draw.random() < 0.3:
        draw.shuffle(columns)
    text = io.StringIO()
    writer = csv.writer(text, lineterminator=draw.choice(["\n", "\r\n"]))
    writer.writerow(columns)
    writer.writerows([row[c] for c in columns] for row in rows)
    return text.getvalue()


@pytest.fixture(scope="module")
def feed():
    """Twenty deliveries as (delivery_seq, file_path, table, arrived_at, rows, content), some of them rewrites."""
    draw = random.Random(11)
    later = [t for t in SOURCE_COLUMNS for _ in range(2)] + ["patients_data", "lab_results"]
    tables = [*draw.sample(list(SOURCE_COLUMNS), 6), *draw.sample(later, len(later))]
    out = []
    for seq, table in enumerate(tables):
        rows = [{c: _value(draw, c) for c in SOURCE_COLUMNS[table]} for _ in range(draw.choice([0, 3, 5, 8] if seq > 5 else [6]))]
        rows += rows[:1]
        path = f"raw/{table}/{draw.randrange(3) // 2}.csv"
        out.append((seq, path, table, datetime.datetime(2024, 1, 1 + seq), rows, _content(draw, table, rows)))
    return out


@pytest.fixture(scope="module")
def deliveries(spark, feed):
    return spark.createDataFrame([(*d[:4], d[5]) for d in feed], DELIVERY).repartition(3)


def test_records_keep_every_character():
    text = 'a,"b\r\nc",\r\n"say ""x"", ok", d ,""\n\n\r\n1,2\n"" , " x,\r\n,,'
    assert list(split_records(text)) == [
        ('a,"b\r\nc",', ["a", "b\r\nc", None]),
        ('"say ""x"", ok", d ,""', ['say "x", ok', " d ", ""]),
        ("1,2", ["1", "2"]),
        ('"" , " x,', [" ", ' " x', None]),
        (",,", [None, None, None]),
    ]
    assert list(split_records('1,2\n3,"open\n4,5\n')) == [("1,2", ["1", "2"]), ('3,"open\n4,5\n', None)]
    long = '"' + '""' * 200_000 + '"'
    assert [f for _, f in split_records(long)] == [['"' * 200_000]]


def test_malformed_records_are_set_apart():
    rows = lambda text: list(bound_records(text, ["a", "b"]))
    assert rows("b,a\r\n1,2\r\n3\r\n4,5,6\n7,\"8\n9,0") == [
        (["2", "1"], None, None), (None, WRONG_WIDTH, "3"), (None, WRONG_WIDTH, "4,5,6"), (None, OPEN_QUOTE, '7,"8\n9,0'),
    ]
    assert rows("a,b,c\n1,2,3\n") == [(None, WRONG_HEADER, "1,2,3")]
    assert rows("a,a\n1,2\n") == [(None, WRONG_HEADER, "1,2")]
    assert rows("a,b") == rows("a,b\n") == rows("") == []


def test_raw_load_accounts_for_every_record(spark, deliveries, feed):
    broken = [
        (90, "raw/lab_results/x.csv", "lab_results", None, ",".join(SOURCE_COLUMNS["lab_results"]) + "\n1,2,3,4,5,6\n1,2\n1,2,3,4,5,6,7\n"),
        (91, "raw/lab_results/y.csv", "lab_results", None, "id\n1\n2\n"),
        (92, "raw/other/z.csv", "other", None, "id\n1\n"),
    ]
    folder = new_work_folder(spark, "test_raw_load")
    result = load_raw_zone(deliveries.unionByName(spark.createDataFrame(broken, DELIVERY)), folder)
    current = {path: (table, rows) for _, path, table, _, rows, _ in feed}
    expected = {path: (table, len(rows), 0) for path, (table, rows) in current.items()}
    expected |= {"raw/lab_results/x.csv": ("lab_results", 1, 2), "raw/lab_results/y.csv": ("lab_results", 0, 2), "raw/other/z.csv": ("other", 0, 1)}
    assert {r.file_path: tuple(r)[1:] for r in result.collect()} == expected
    for table, columns in SOURCE_COLUMNS.items():
        wanted = Counter(tuple(row[c] for c in columns) for t, rows in current.values() if t == table for row in rows)
        wanted += Counter({("1", "2", "3", "4", "5", "6"): table == "lab_results"})
        assert Counter(map(tuple, spark.read.parquet(f"{folder}/clean/{table}").collect())) == wanted
    bad = spark.read.parquet(f"{folder}/quarantine").collect()
    assert Counter(r.record for r in bad) == Counter(["1,2", "1,2,3,4,5,6,7", "1", "2", "1"])


def _run(extend, deliveries, root: str, untils: list, *args) -> None:
    for until in untils:
        extend(deliveries, root, *args, until=until)
    assert extend(deliveries, root, *args) is False


@pytest.mark.parametrize("untils", SPLITS)
def test_patient_history(spark, deliveries, feed, untils):
    versions: dict[str, list] = {}
    for _, _, table, arrived, rows, _ in feed:
        if table == "patients_data":
            last = {row["patient_id"]: tuple(row.values())[1:] for row in rows if row["patient_id"] is not None}
            for patient, details in last.items():
                known = versions.setdefault(patient, [])
                if not known or known[-1][0] != details:
                    known.append((details, arrived))
    expected = {}
    for patient, known in versions.items():
        for i, (details, start) in enumerate(known):
            end = known[i + 1][1] if i + 1 < len(known) else None
            expected[patient, i + 1] = (*details, start, end, end is None)
    root = new_work_folder(spark, "test_history")
    _run(patient_history.extend_history, deliveries, root, untils)
    rows = patient_history.patient_history(spark, root).collect()
    assert {(r.patient_id, r.version): tuple(r)[2:] for r in rows} == expected
    assert len(rows) == len(expected) > len(versions)


@pytest.mark.parametrize("dimension,untils", [*[("test_dim", u) for u in SPLITS], *[(d, SPLITS[1]) for d in list(KEYED_DIMENSIONS)[1:]]])
def test_lasting_keys(spark, deliveries, feed, dimension, untils):
    source, columns, _ = KEYED_DIMENSIONS[dimension]
    expected: dict = {}
    for seq, _, table, _, rows, _ in feed:
        for row in rows if table == source else []:
            expected.setdefault(tuple(row[c] for c in columns), (len(expected), seq))
    root = new_work_folder(spark, "test_keys")
    _run(lasting_keys.extend_keys, deliveries, root, untils, dimension)
    rows = lasting_keys.read_keys(spark, root, dimension).collect()
    assert {tuple(r)[1:-1]: (r[0], r[-1]) for r in rows} == expected and len(rows) == len(expected)


@pytest.mark.parametrize("untils", SPLITS[:2])
def test_profile_history(spark, deliveries, feed, untils):
    expected, seen = {}, {}
    for seq, _, table, _, rows, _ in feed:
        for column in SOURCE_COLUMNS[table]:
            values = seen.setdefault((table, column), [])
            values += [row[column] for row in rows]
            filled = [v for v in values if v is not None]
            expected[seq, column] = (table, len(values), len(filled), len(set(filled)))
    root = new_work_folder(spark, "test_profiles")
    _run(profile_history.extend_profiles, deliveries, root, untils)
    rows = profile_history.profile_history(spark, root).collect()
    assert {(r.delivery_seq, r.column_name): (r.table_name, r.records, r.non_null, round(r.distinct_estimate)) for r in rows} == expected


def _fact(files: dict[str, tuple]) -> Counter:
    tables = {t: [row for table, rows in files.values() if table == t for row in rows] for t in SOURCE_COLUMNS}
    out: Counter = Counter()
    for record in tables["medical_records"]:
        mine = lambda t: [r for r in tables[t] if record["patient_id"] is not None and r["patient_id"] == record["patient_id"]]
        for _ in mine("patients_data"):
            for image in mine("imaging_results"):
                for lab in mine("lab_results"):
                    for enrolment in mine("trial_participants"):
                        for trial in tables["clinical_trials"]:
                            if trial["trial_id"] is not None and trial["trial_id"] == enrolment["trial_id"]:
                                row = {**image, **lab, **enrolment, **trial, **record}
                                out[tuple(row[c] for c in FACT_COLUMNS)] += 1
    return out


@pytest.mark.parametrize("untils", SPLITS)
def test_fact_upkeep(spark, deliveries, feed, untils):
    files, fact, expected = {}, Counter(), {}
    for seq, path, table, _, rows, _ in feed:
        files[path] = (table, rows)
        now = _fact(files)
        expected[seq] = ((now - fact).total(), (fact - now).total(), now.total())
        fact = now
    assert sum(removed > 0 for _, removed, _ in expected.values()) > 2
    root = new_work_folder(spark, "test_fact_upkeep")
    _run(fact_upkeep.update_fact, deliveries, root, untils)
    log = fact_upkeep.change_log(spark, root).collect()
    assert {r.delivery_seq: tuple(r)[1:] for r in log} == expected and len(log) == len(feed)
    assert Counter(map(tuple, fact_upkeep.current_fact(spark, root).collect())) == fact


def test_a_stopped_run_leaves_no_trace(spark, deliveries, monkeypatch):
    from clinistar.streaming.runs import RunStore

    whole, stopped = (new_work_folder(spark, "test_stopped") for _ in range(2))
    patient_history.extend_history(deliveries, whole)
    patient_history.extend_history(deliveries, stopped, until=8)
    with monkeypatch.context() as patch:
        patch.setattr(RunStore, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            patient_history.extend_history(deliveries, stopped, until=15)
    patient_history.extend_history(deliveries, stopped)
    rows = [Counter(map(tuple, patient_history.patient_history(spark, root).collect())) for root in (whole, stopped)]
    assert rows[0] == rows[1]
