"""Operational reports against exact DuckDB figures (the median is a sketch, checked by rank)."""

from __future__ import annotations

import duckdb
import pytest

from clinistar import jobs

EXACT_SQL = """
WITH stays AS (
  SELECT diagnosis,
         CASE WHEN regexp_full_match(admission_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND regexp_full_match(discharge_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND try_strptime(admission_date, '%Y-%m-%d') IS NOT NULL
                AND try_strptime(discharge_date, '%Y-%m-%d') IS NOT NULL
                AND CAST(try_strptime(discharge_date, '%Y-%m-%d') AS DATE) >= CAST(try_strptime(admission_date, '%Y-%m-%d') AS DATE)
              THEN date_diff('day', CAST(try_strptime(admission_date, '%Y-%m-%d') AS DATE),
                                    CAST(try_strptime(discharge_date, '%Y-%m-%d') AS DATE)) END AS days
  FROM read_parquet('PATH')
)
SELECT diagnosis, COUNT(days), COUNT(*) - COUNT(days), MIN(days), AVG(days), MAX(days), LIST(days) FILTER (WHERE days IS NOT NULL)
FROM stays GROUP BY diagnosis
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_length_of_stay(spark, folder):
    from conftest import data_dir

    source = data_dir(folder)
    exact = {
        r[0]: r[1:]
        for r in duckdb.connect().execute(EXACT_SQL.replace("PATH", f"{source}/medical_records.parquet")).fetchall()
    }
    rows = jobs.length_of_stay(spark, source).collect()
    assert {r.diagnosis for r in rows} == set(exact)
    for r in rows:
        admissions, excluded, low, mean, high, values = exact[r.diagnosis]
        assert (r.admissions, r.excluded, r.min_days, r.max_days) == (admissions, excluded, low, high)
        assert (r.avg_days is None and mean is None) or abs(r.avg_days - mean) < 1e-9
        if values:
            values = sorted(values)
            below = sum(v < r.median_days for v in values)
            at_most = sum(v <= r.median_days for v in values)
            # The sketch's answer sits at the middle rank, give or take its rank error.
            slack = max(1, len(values) // 1000)
            assert below <= len(values) / 2 + slack and at_most >= len(values) / 2 - slack
