"""The whole warehouse build over the hand-made hospital of conftest."""

from __future__ import annotations

import tempfile

from clinistar.plans import star, warehouse
from clinistar.sinks.landing import land_tables

EXPECTED_ROWS = {
    "patient_dim": 4, "test_dim": 2, "treatment_dim": 3, "imaging_dim": 3, "trial_dim": 1,
    "participant_dim": 2, "fact_table": 8,
}


def test_build_publish_register_and_rerun(spark, hospital):
    root = tempfile.mkdtemp(prefix="clinistar-etl-")
    status = {r.table_name: (r.status, r.row_count) for r in land_tables(hospital, f"{root}/raw").collect()}
    assert status["clinical_trial"] == ("ok", 2) and status["patients_data"] == ("ok", 4)

    def build():
        counts = warehouse.run_star_etl(spark, f"{root}/raw", f"{root}/out", "hospital_test", f"{root}/catalog")
        return sorted(tuple(r) for r in counts.collect())

    first = build()
    assert first == sorted((t, f, n) for t, n in EXPECTED_ROWS.items() for f in ("csv", "parquet", "json"))
    assert build() == first  # a rerun replaces the output instead of appending

    names = {t.name for t in spark.catalog.listTables("hospital_test")}
    assert len(names) == 21 and {"fact_table", "fact_table_parquet", "fact_table_json"} <= names
    assert [tuple(r) for r in warehouse.star_query_catalog(spark, "hospital_test").collect()] == [
        tuple(r) for r in star.star_query(hospital).collect()
    ]

    folders = {
        t: {f: f"{root}/out/{f}/{t}" for f in ("csv", "parquet", "json")} for t in EXPECTED_ROWS
    }
    parity = {r.table_name: tuple(r)[1:] for r in warehouse.format_parity(spark, folders).collect()}
    assert parity == {t: (n, n, n, True) for t, n in EXPECTED_ROWS.items()}
