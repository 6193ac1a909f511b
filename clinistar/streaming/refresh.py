"""Keeping the star current as raw files arrive.

Each source table has its own ingest stream (see ``ingest``) appending newly
delivered files to an ingested table. After each ingestion pass the whole
star is rebuilt, in batch, over everything ingested so far and published as
Parquet; generated keys are renumbered by each rebuild. Only ingestion is
incremental, so a run with no new files rebuilds the same star.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinistar.plans import star
from clinistar.plans.warehouse import build_star, publish_star, published_counts, register_star
from clinistar.schemas import LANDED_NAMES, SOURCE_COLUMNS, SOURCE_TABLES
from clinistar.session import run_concurrently
from clinistar.sinks.files import table_folder, write_table
from clinistar.streaming.ingest import ingest_available, read_ingested


def layout(root: str, table: str) -> tuple[str, str, str]:
    """(raw folder, ingested table folder, checkpoint folder) of one table under ``root``."""
    base = root.rstrip("/")
    return f"{base}/raw/{LANDED_NAMES[table]}", f"{base}/ingested/{table}", f"{base}/checkpoints/{table}"


def ingest_pass(spark: SparkSession, root: str, tables: Sequence[str] = SOURCE_TABLES, workers: int = 6) -> None:
    """Run every table's ingest stream once over the files delivered so far.

    The streams are independent queries with their own checkpoints, so they
    run side by side.
    """

    def ingest(table: str) -> None:
        raw, target, checkpoint = layout(root, table)
        ingest_available(spark, raw, SOURCE_COLUMNS[table], target, checkpoint)

    run_concurrently({t: (lambda t=t: ingest(t)) for t in tables}, workers)


def ingested_tables(spark: SparkSession, root: str, tables: Sequence[str] = SOURCE_TABLES) -> dict[str, DataFrame]:
    """Everything ingested so far, per source table."""
    return {t: read_ingested(spark, layout(root, t)[1], SOURCE_COLUMNS[t]) for t in tables}


def star_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of every star table built over ``tables``: (table_name, row_count).

    The fact table is counted from its weighted form, without writing out
    its repeated rows.
    """
    dims = star.dimensions(dict(tables))
    counts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in dims.items()
    ]
    fact = star.weighted_fact(dict(tables)).agg(F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("row_count"))
    counts.append(fact.select(F.lit("fact_table").alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def refresh_star(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Rebuild and publish (Parquet) the star over all ingested rows; returns rows per table."""
    built = build_star(ingested_tables(spark, root))
    paths = {name: table_folder(out_root, "parquet", name) for name in built}
    run_concurrently({name: (lambda n=name: write_table(built[n], paths[n], "parquet")) for name in built})
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, path in paths.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def refresh_catalog(spark: SparkSession, root: str, out_root: str, database: str, location: str | None = None) -> DataFrame:
    """Rebuild the star over all ingested rows, publish it in every format and switch the catalog to it.

    Every refresh writes to a folder of its own, so the catalog's entries read complete
    tables at any time: the old ones until the new ones are written. Earlier folders stay for
    readers that have begun. Returns the rows read back per table and format.
    """
    folders = publish_star(build_star(ingested_tables(spark, root)), f"{out_root.rstrip('/')}/{uuid.uuid4().hex}")
    register_star(spark, database, folders, location)
    return published_counts(spark, folders)
