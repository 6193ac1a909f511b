"""Linked patient numbers, the research extract and the readmission risk, on stored and made-up rows."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import pytest

from clinistar import jobs
from clinistar.plans import linkage, readmission_risk, research
from clinistar.schemas import SOURCE_COLUMNS
from clinistar.session import new_work_folder
from conftest import data_dir
from test_stays import _date, _rows


def _table(spark, name, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SOURCE_COLUMNS[name]))


def test_numbers_of_one_person_over_a_long_chain(spark):
    # Each number shares its last name with the one before and its contact number with the one after.
    chain = [(f"c{i:03}", " Ana", f"N{i // 2}", "1980-01-02" if i % 3 else "01/02/1980", None, None, None, f"t{(i + 1) // 2}") for i in range(150)]
    alone = [
        ("x1", "Bo", " ", "1980-01-01", None, None, None, ""), ("x2", "Bo", " ", "1980-01-01", None, None, None, ""),
        ("x3", "Bo", "Li", "1980-02-30", None, None, None, "7"), ("x4", "Bo", "Li", "1980-02-30", None, None, None, "7"),
        ("x5", None, "Li", "1980-02-03", None, None, None, "7"), ("x6", None, "Li", "1980-02-03", None, None, None, "7"),
    ]
    same = [("b", "ÉVA ", "Ö", "1999-12-31", None, None, None, None), ("a", "éva", "ö", "12/31/1999", None, None, None, None)]
    found = linkage.patient_linkage(_table(spark, "patients_data", (chain + alone + same) * 2)).collect()
    expected = {r[0]: ("c000", 150) for r in chain} | {r[0]: (r[0], 1) for r in alone} | {"a": ("a", 2), "b": ("a", 2)}
    assert len(found) == len(expected) and {r.patient_id: (r.person_id, r.patient_ids) for r in found} == expected
    assert linkage.patient_linkage(_table(spark, "patients_data", [])).count() == 0


def _extract(folder: str, k: int) -> tuple[dict, Counter]:
    """The patients shown with their traits, and the rows without pseudonyms."""
    plain = lambda text: text and text.strip(" ").lower()
    traits: dict = {}
    for r in _rows(folder, "patients_data"):
        born = _date(r["date_of_birth"])
        traits.setdefault(r["patient_id"], set()).add((born and born.year // 10 * 10, plain(r["gender"]), plain(r["ethnicity"])))
    records = {tuple(r.items()) for r in _rows(folder, "medical_records")}
    admitted = {dict(r)["patient_id"] for r in records}
    known = {p: next(iter(t)) for p, t in traits.items() if len(t) == 1 and p in admitted}
    sizes = Counter(known.values())
    shown = {p: t for p, t in known.items() if sizes[t] >= k}
    rows: Counter = Counter()
    for r in map(dict, records):
        if r["patient_id"] in shown:
            start, end = _date(r["admission_date"]), _date(r["discharge_date"])
            days = (end - start).days if start and end and end >= start else None
            rows[(*shown[r["patient_id"]], plain(r["diagnosis"]), start and start.year, days)] += 1
    return shown, rows


@pytest.mark.parametrize(("folder", "k"), [("sf0.001", 2), ("sf0.01", 5), ("odd", 1), ("odd", 3)])
def test_research_extract(spark, folder, k):
    tables = [spark.read.parquet(f"{data_dir(folder)}/{t}.parquet") for t in ("patients_data", "medical_records")]
    found = research.research_extract(*tables, secret="made up for the test", k=k).collect()
    shown, expected = _extract(folder, k)
    assert Counter(tuple(r)[1:] for r in found) == expected and expected
    names = {r.pseudonym for r in found}
    assert len(names) == len(shown) and not names & shown.keys()
    groups: dict = {}
    for r in found:
        groups.setdefault(tuple(r)[1:4], set()).add(r.pseudonym)
    assert min(map(len, groups.values())) >= k


def test_pseudonyms_follow_the_secret(spark):
    ids = spark.createDataFrame([("p1",), ("p2",), (None,), ("p1",)], "id string")
    named = lambda secret: [r[0] for r in ids.select(research.pseudonym("id", secret)).collect()]
    one, other = named("one"), named("other")
    assert one == named("one") and one[0] == one[3] != one[1] and one[2] is None
    assert not {*one} & {*other} - {None}
    assert "hidden" not in ids.select(research.pseudonym("id", "hidden"))._jdf.queryExecution().toString()
    with pytest.raises(ValueError, match="secret"):
        research.research_extract(ids, ids, secret="")


def _risks(spark, records) -> Counter:
    path = f"{new_work_folder(spark, 'test_risk')}/model"
    rows = readmission_risk.readmission_risk(records, path).collect()
    return Counter((r.record_id, r.patient_id, r.discharge_date, r.readmitted, round(r.risk, 6)) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_scored_discharges_and_their_outcome(spark, folder):
    records = [dict(r) for r in {tuple(r.items()) for r in _rows(folder, "medical_records")}]
    dates: dict = {}
    for r in records:
        dates.setdefault(r["patient_id"], set()).add(_date(r["admission_date"]))
    expected: Counter = Counter()
    for r in records:
        start, end = _date(r["admission_date"]), _date(r["discharge_date"])
        if r["patient_id"] is not None and start and end and end >= max(start, datetime.date(2024, 1, 1)):
            back = any(d and 1 <= (d - end).days <= 30 for d in dates[r["patient_id"]])
            expected[(r["record_id"], r["patient_id"], end, back)] += 1
    found = jobs.readmission_risk(spark, data_dir(folder)).collect()
    assert Counter(tuple(r)[:4] for r in found) == expected
    assert all(0 < r.risk < 1 for r in found)


def test_risk_knows_nothing_of_later_admissions(spark):
    records = spark.read.parquet(f"{data_dir('sf0.01')}/medical_records.parquet")
    day = datetime.date(2024, 6, 1)
    early = records.where("not coalesce(try_to_date(admission_date, 'yyyy-MM-dd'), try_to_date(admission_date, 'MM/dd/yyyy')) > date'2024-06-01'")
    until = lambda found: Counter((r[0], r[1], r[2], r[4]) for r in found.elements() if r[2] <= day)
    everything = _risks(spark, records)
    assert until(everything) == until(_risks(spark, early)) != Counter()
    assert everything == _risks(spark, records.union(records))


def test_risk_beats_the_common_share(spark):
    found = jobs.readmission_risk(spark, data_dir("sf0.1")).select("readmitted", "risk").collect()
    records = spark.read.parquet(f"{data_dir('sf0.1')}/medical_records.parquet")
    learned = readmission_risk.discharges(records).where("discharge_date < date'2023-12-02'")
    share = learned.selectExpr("avg(int(readmitted))").first()[0]
    loss = lambda risk: -sum(math.log(risk(r) if r.readmitted else 1 - risk(r)) for r in found) / len(found)
    assert len(found) >= 10_000
    assert loss(lambda r: r.risk) < loss(lambda r: share)


def test_risk_without_history(spark):
    records = _table(spark, "medical_records", [("r", "p", "2024-02-01", "2024-02-03", "flu", None, None)])
    assert [k[4] for k in _risks(spark, records)] == [0.5]
    assert not _risks(spark, records.limit(0))
