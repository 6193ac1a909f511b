"""Profiles: exact counts and the distinct-count sketch's error against exact counts."""

from __future__ import annotations

import duckdb
import pytest

from clinistar import jobs
from clinistar.schemas import SOURCE_COLUMNS


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, folder):
    from conftest import data_dir

    source = data_dir(folder)
    con = duckdb.connect()
    exact = {}
    for table, columns in SOURCE_COLUMNS.items():
        path = f"{source}/{table}.parquet"
        for column in columns:
            nn, nd = con.execute(f"SELECT COUNT({column}), COUNT(DISTINCT {column}) FROM read_parquet('{path}')").fetchone()
            exact[(table, column)] = (nn, nd)
    rows = jobs.approx_table_profile(spark, source).collect()
    assert len(rows) == 38
    for r in rows:
        nn, nd = exact[(r.table_name, r.column_name)]
        assert r.non_null == nn
        assert abs(r.distinct_estimate - nd) <= 0.05 * nd, (r.table_name, r.column_name, r.distinct_estimate, nd)
