"""Every job with an SQL oracle returns the oracle's rows, as a multiset.

The statements run in DuckDB over the same Parquet tables; the jobs run in
Spark. Both the small tables and the odd tables (nulls, repeated rows,
repeated keys) are compared.
"""

from __future__ import annotations

import pytest

from clinistar import jobs
from oracle import diff, duckdb_rows, library_sql, multiset

SQL = library_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql_oracle(spark, name, folder):
    from conftest import data_dir

    source = data_dir(folder)
    columns, expected_rows = duckdb_rows(SQL[name].read_text(), source)
    df = getattr(jobs, name)(spark, source)
    assert df.columns == columns
    expected = multiset(expected_rows)
    actual = multiset(df.collect())
    assert actual == expected, diff(expected, actual)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["test_dim", "treatment_dim", "imaging_dim", "trial_dim", "participant_dim"])
def test_keyed_dimension_is_distinct_rows_numbered_densely(spark, name, folder):
    from conftest import data_dir

    from clinistar.schemas import KEYED_DIMENSIONS

    source_table, columns, key = KEYED_DIMENSIONS[name]
    source = data_dir(folder)
    _, expected_rows = duckdb_rows(f"SELECT DISTINCT {', '.join(columns)} FROM {source_table}", source)
    df = getattr(jobs, name)(spark, source)
    assert df.columns == [key, *columns]
    rows = df.collect()
    assert sorted(r[0] for r in rows) == list(range(len(expected_rows)))
    assert multiset(tuple(r)[1:] for r in rows) == multiset(expected_rows)
    # The same build gives every row the same key when read again.
    again = {tuple(r)[1:]: r[0] for r in getattr(jobs, name)(spark, source).collect()}
    assert again == {tuple(r)[1:]: r[0] for r in rows}
