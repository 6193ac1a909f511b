"""The catalog: databases and external tables over published folders.

Tables are registered as external tables (path plus format), so registering,
re-registering or dropping an entry never copies or deletes data, and a new
session can expose the same folder again from its path alone; Spark infers
the columns from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clinistar.sources.csv import CSV_READ_OPTIONS

# Options stored with a CSV catalog entry: the shared read options, without
# the header check (older files may have shorter headers after a widening).
# Only an unquoted empty field is null: the reader puts the null marker there,
# and a quoted empty field stays an empty string, as in the other formats.
CATALOG_CSV_OPTIONS: dict[str, str] = {
    **{k: v for k, v in CSV_READ_OPTIONS.items() if k != "mode"},
    "emptyValue": "",
    "nullValue": "\u0001",
}


def qualified(name: str, database: str | None = None) -> str:
    """A backquoted, optionally database-qualified table name."""
    return f"`{database}`.`{name}`" if database else f"`{name}`"


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if it does not exist, optionally at ``location``."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    fmt: str,
    database: str | None = None,
    schema: T.StructType | None = None,
) -> str:
    """Register (or re-register) an external table over ``path``; returns its name.

    Without ``schema`` the columns are discovered from the files: Parquet
    footers (merged across files), the CSV header (all text), or JSON fields.
    An entry of the same format and columns is switched to ``path`` in one step, so
    it can be read at any time; only another kind of table is dropped and made anew.
    """
    full = qualified(name, database)
    if switch_table(spark, f"{database}.{name}" if database else name, path, fmt, schema):
        return f"{database}.{name}" if database else name
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    options: dict[str, str] = {}
    if fmt == "csv":
        options = dict(CATALOG_CSV_OPTIONS)
    elif fmt == "parquet":
        options = {"mergeSchema": "true"}
    target = f"{database}.{name}" if database else name
    spark.catalog.createTable(target, path=path, source=fmt, schema=schema, **options)
    return target


def switch_table(spark: SparkSession, name: str, path: str, fmt: str, schema: T.StructType | None) -> bool:
    """Point an existing external table at ``path``; False if there is none of this format and columns."""
    if schema is None or not spark.catalog.tableExists(name):
        return False
    about = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    columns = [(f.name, f.dataType) for f in spark.table(name).schema]
    if about.get("Provider", "").lower() != fmt or about.get("Type") != "EXTERNAL" or columns != [(f.name, f.dataType) for f in schema]:
        return False
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)
    return True


def catalog_name(table: str, fmt: str) -> str:
    """Catalog entry of a published table: ``<table>`` for CSV, ``<table>_<format>`` otherwise."""
    return table if fmt == "csv" else f"{table}_{fmt}"


def widen_and_append(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Append ``df`` to catalog table ``name``, adding its new trailing columns first.

    The table's existing columns must lead ``df`` in the same order and with
    the same types; otherwise nothing is changed and ValueError is raised.
    Rows written earlier read the added columns as null.
    """
    table = spark.table(name)
    current = table.schema.fields
    incoming = df.schema.fields
    if len(incoming) < len(current):
        raise ValueError("an append may add columns but not drop them")
    for old, new in zip(current, incoming):
        if old.name != new.name:
            raise ValueError(f"column {new.name!r} is where {old.name!r} is; new columns go at the end")
        if old.dataType != new.dataType:
            raise ValueError(
                f"column {old.name!r} would change type from {old.dataType.simpleString()} "
                f"to {new.dataType.simpleString()}"
            )
    added = incoming[len(current):]
    if added:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({columns})")
        spark.catalog.refreshTable(name)
    df.write.mode("append").insertInto(name)
