"""Running an SQL oracle in DuckDB and comparing rows as multisets."""

from __future__ import annotations

import collections
import datetime
import decimal
import os
from pathlib import Path

import duckdb

LIBRARY = Path(__file__).resolve().parents[1] / "clinistar"


def library_sql() -> dict[str, Path]:
    """Every SQL oracle kept beside the library code, by query name."""
    return {p.stem: p for p in sorted(LIBRARY.glob("*/*.sql"))}


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for file in sorted(os.listdir(folder)):
        if file.endswith(".parquet"):
            con.execute(f"CREATE VIEW {file[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, file)}')")
    rel = con.execute(sql)
    columns = [d[0] for d in rel.description]
    return columns, rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(expected: collections.Counter, actual: collections.Counter, limit: int = 3) -> str:
    missing = list((expected - actual).items())[:limit]
    extra = list((actual - expected).items())[:limit]
    return f"missing {missing}; unexpected {extra}"
