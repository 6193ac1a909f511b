"""Conforming columns: mapping lists, projections and renames.

A mapping list has the shape of a conforming step in an ETL tool:
``(source column, source type, target column, target type)``. It is applied
as one ``select``, so Catalyst prunes unlisted columns right down to the scan.
Mistakes in the mapping itself (a missing source column, a repeated target)
are rejected from the schema alone, before any row is read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinistar.functions.dates import parse_iso_date

MappingEntry = tuple[str, str, str, str]


def _convert(col: Column, source_type: str, target_type: str) -> Column:
    target = target_type.strip().lower()
    if target == source_type.strip().lower():
        return col
    if target == "date":
        # Dates are accepted only in the exact ISO form; anything else is null.
        return parse_iso_date(col.cast("string"))
    return col.try_cast(target)


def validate_mapping(df: DataFrame, mappings: Sequence[MappingEntry]) -> None:
    """Raise ValueError for a missing source column or a repeated target name."""
    available = set(df.columns)
    missing = [src for src, _, _, _ in mappings if src not in available]
    if missing:
        raise ValueError(f"mapping names missing source columns: {missing}")
    targets = [dst for _, _, dst, _ in mappings]
    repeated = sorted({t for t in targets if targets.count(t) > 1})
    if repeated:
        raise ValueError(f"mapping repeats target columns: {repeated}")


def apply_mapping(df: DataFrame, mappings: Sequence[MappingEntry]) -> DataFrame:
    """Select, rename and convert the listed columns, in mapping order; drop the rest.

    A value that does not convert becomes null instead of failing the job
    (``try_cast``). Rows, including repeated rows, pass through one to one.
    """
    validate_mapping(df, mappings)
    return df.select(
        *[_convert(F.col(src), src_type, dst_type).alias(dst) for src, src_type, dst, dst_type in mappings]
    )


def identity_mapping(columns: Sequence[str], type_name: str = "string") -> list[MappingEntry]:
    """A mapping that keeps each listed column under its name and type."""
    return [(c, type_name, c, type_name) for c in columns]


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep ``columns`` in the given order; every row, repeats included, stays."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.select(*columns)


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns in place, keeping order, rows and values.

    A rename onto a name that another column keeps, or two renames onto one
    name, is rejected.
    """
    missing = [old for old in renames if old not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    final = [renames.get(c, c) for c in df.columns]
    repeated = sorted({c for c in final if final.count(c) > 1})
    if repeated:
        raise ValueError(f"rename would repeat column names: {repeated}")
    return df.withColumnsRenamed(dict(renames))
