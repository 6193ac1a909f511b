"""Stays, the census and lab flags against plain Python versions, on stored and made-up rows."""

from __future__ import annotations

import datetime
import re
from collections import Counter

import duckdb
import pytest

from clinistar import jobs
from clinistar.plans import reports, stays
from clinistar.schemas import SOURCE_COLUMNS
from conftest import data_dir

DAY = datetime.timedelta(days=1)


def _rows(folder: str, table: str) -> list[dict]:
    found = duckdb.sql(f"SELECT {', '.join(SOURCE_COLUMNS[table])} FROM read_parquet('{data_dir(folder)}/{table}.parquet')")
    return [dict(zip(found.columns, row)) for row in found.fetchall()]


def _date(text: str | None) -> datetime.date | None:
    for pattern, form in ((r"\d{4}-\d\d-\d\d", "%Y-%m-%d"), (r"\d\d/\d\d/\d{4}", "%m/%d/%Y")):
        if text and re.fullmatch(pattern, text, re.ASCII):
            try:
                return datetime.datetime.strptime(text, form).date()
            except ValueError:
                return None
    return None


def _stays(records: list[dict]) -> set[tuple]:
    out = set()
    for r in records:
        start, end = _date(r["admission_date"]), _date(r["discharge_date"])
        if start and (r["discharge_date"] is None or end and end >= start):
            out.add((r["record_id"], r["patient_id"], start, end))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_events_by_admission(spark, folder):
    by_patient: dict = {}
    for record, patient, start, end in _stays(_rows(folder, "medical_records")):
        by_patient.setdefault(patient, []).append((record, start, end or datetime.date.max))
    events = {("lab", r["result_id"], r["patient_id"], r["test_name"], r["test_date"], *r.values()) for r in _rows(folder, "lab_results")}
    events |= {("image", r["result_id"], r["patient_id"], r["imaging_type"], r["imaging_date"], *r.values()) for r in _rows(folder, "imaging_results")}
    expected: Counter = Counter()
    for kind, result, patient, name, text, *_ in events:
        day = _date(text)
        around = by_patient.get(patient, []) if day and patient is not None else []
        found = [(record, start) for record, start, end in around if start <= day <= end]
        expected.update((kind, result, patient, name, day, *stay) for stay in found or [(None, None)])
    assert Counter(map(tuple, jobs.events_by_admission(spark, data_dir(folder)).collect())) == expected


def _census(records: list[dict]) -> dict:
    known = [s for s in _stays(records) if s[1] is not None]
    if not known:
        return {}
    first, last = min(s[2] for s in known), max(max(s[2], s[3] or s[2]) for s in known)
    present: dict = {}
    for _, patient, start, end in known:
        for day in range((min(end or last, last) - start).days + 1):
            present.setdefault(start + day * DAY, set()).add(patient)
    days = [first + i * DAY for i in range((last - first).days + 1)]
    begun, ended = Counter(s[2] for s in known), Counter(s[3] for s in known)
    return {d: (len(present.get(d, ())), begun[d], ended[d]) for d in days}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_census(spark, folder):
    found = {r.day: tuple(r)[1:] for r in jobs.daily_census(spark, data_dir(folder)).collect()}
    assert found == _census(_rows(folder, "medical_records"))


def test_stays_of_one_patient_that_overlap_touch_or_nest(spark):
    dates = [
        ("a", "2024-01-01", "2024-01-09"), ("a", "2024-01-03", "2024-01-04"), ("a", "2024-01-10", "2024-01-10"),
        ("a", "2024-01-12", None), ("a", "2024-01-13", "2024-01-20"), ("b", "01/02/2024", "2024-01-01"),
        ("b", "2024-01-05", "2024-02-30"), (None, "2024-01-01", None), ("c", "2024-01-19", "2024-01-22"),
    ]
    rows = [(f"r{i}", p, a, d, None, None, None) for i, (p, a, d) in enumerate(dates)]
    records = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SOURCE_COLUMNS["medical_records"]))
    plain = [dict(zip(SOURCE_COLUMNS["medical_records"], r)) for r in rows]
    assert {r.day: tuple(r)[1:] for r in stays.daily_census(records).collect()} == _census(plain)
    assert stays.daily_census(records.limit(0)).count() == 0


def test_lab_range_flags(spark):
    cases = {
        ("5.20", "5.2-6"): "normal", ("5.1", "5.2-6"): "low", ("6.01", " 5.2-6 "): "high", (" 6 ", "5.2-6"): "normal",
        ("<0.01", "0-5"): "normal", ("<5", "0-5"): "normal", ("<5.1", "0-5"): None, ("<3", "3-5"): "low", ("<4", "3-5"): None,
        ("<0", "0-5"): None, ("6.5", "<6.5"): "high", ("6.4", "<6.5"): "normal", ("<6.5", "<6.5"): "normal", ("<7", "<6.5"): None,
        ("<1", "<0"): "high", ("NA", "1-2"): None, (None, "1-2"): None, ("1", None): None, ("1", "2-1"): None, ("1.", "1-2"): None,
        ("1", "1-2-3"): None, ("1\n", "1-2"): None, ("haemolysed, repeat", "<6"): None, ("-1", "1-2"): None, ("1", "below 2"): None,
    }
    rows = [("r", "p", "t", "d", value, span) for value, span in cases] * 2
    labs = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SOURCE_COLUMNS["lab_results"]))
    found = reports.lab_range_flags(labs).collect()
    assert len(found) == len(rows) and found[0].asDict().keys() == {*SOURCE_COLUMNS["lab_results"], "flag"}
    assert {(r.test_result, r.reference_range): r.flag for r in found} == cases
