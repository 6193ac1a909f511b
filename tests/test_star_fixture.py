"""The star built over the small hand-made hospital of conftest, with results worked out by hand."""

from __future__ import annotations

import pytest

from clinistar.plans import star


@pytest.mark.parametrize("rows_per_task", [1, 2_000_000])
def test_join_chain_row_counts(hospital, rows_per_task):
    counts = [star.join_chain(hospital, steps, rows_per_task=rows_per_task).count() for steps in range(1, 6)]
    assert counts == [3, 5, 8, 16, 8]


@pytest.mark.parametrize("rows_per_task", [1, 2_000_000])
def test_fact_table(hospital, rows_per_task):
    fact = star.fact_table(hospital, rows_per_task=rows_per_task, rows_per_piece=1)
    rows = fact.collect()
    assert len(rows) == 8
    assert {r.patient_id for r in rows} == {"p1"}
    assert len({tuple(r) for r in rows}) == 4
    assert star.fact_distinct(hospital).count() == 4


def test_fanout_sums_to_the_fact(hospital):
    fanout = {r.patient_id: tuple(r)[1:] for r in star.fact_fanout_by_patient(hospital).collect()}
    assert fanout == {"p1": (2, 1, 2, 2, 1, 8), "p2": (1, 1, 1, 0, 1, 0), "p9": (1, 0, 0, 0, 0, 0)}
    heavy = [tuple(r) for r in star.fact_heavy_patients(hospital).collect()]
    assert heavy == [(1, "p1", 8)]


def test_dimensions(hospital):
    dims = star.dimensions(hospital)
    assert dims["patient_dim"].count() == 4

    def attrs(name):
        rows = dims[name].collect()
        assert sorted(r[0] for r in rows) == list(range(len(rows)))
        return sorted((tuple(r)[1:] for r in rows), key=lambda t: [(v is None, v or '') for v in t])

    assert attrs("test_dim") == [("A1C", "2024-01-02", "5.4"), ("CBC", "2024-01-02", None)]
    assert attrs("treatment_dim") == [("cast", "med_a", "fracture"), ("rest", "med_b", "flu"), ("rest", None, "flu")]
    assert len(attrs("imaging_dim")) == 3
    assert attrs("trial_dim") == [("alpha", "Dr X", "pilot")]
    assert attrs("participant_dim") == [("2024-01-10", "active"), ("2024-01-11", "withdrawn")]


def test_star_query_and_link_audit(hospital):
    assert [tuple(r) for r in star.star_query(hospital).collect()] == [("alpha", "F", 1, 2)]
    with_patient = star.fact_with_patient(hospital, rows_per_task=1)
    assert with_patient.count() == 8
    audit = {r.fact_column: tuple(r)[2:] for r in star.star_link_audit(hospital).collect()}
    # test_name: CBC and A1C each match one test_dim row; 4 fact rows each.
    assert audit["test_name"] == (2, 0, 0, 8)
    assert audit["patient_id"] == (1, 0, 0, 8)
    assert audit["treatment_description"] == (1, 0, 1, 16)


def test_trial_enrolment_status(hospital):
    rows = sorted(tuple(r) for r in star.trial_enrolment_status(hospital).collect())
    assert rows == [("alpha", "active", 2, 2)]
