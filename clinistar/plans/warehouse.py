"""The whole warehouse build: raw CSV extracts to catalogued star tables.

Steps, each a plain DataFrame function:

1. read the six landed CSV extracts as text with their declared columns
   (quoted multi-line fields whole, header names checked);
2. conform every table through its declared mapping list;
3. build the six dimensions and the fact table;
   The conformed tables are staged once as Parquet, so the multi-line CSV
   is parsed only once;
4. publish every star table as gzip CSV, gzip Parquet and JSON under
   ``<out>/<format>/<table>/``, replacing earlier output (Parquet first, the
   other two from the Parquet copy);
5. register 21 external catalog tables in one database.

A rerun overwrites the folders and re-registers the entries, so it gives the
same result. Publishing is not atomic across formats; a failed run is
repaired by running again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinistar.operators.mapping import apply_mapping, identity_mapping
from clinistar.operators.skew_join import expand_weighted
from clinistar.plans import star
from clinistar.plans.catalog import catalog_name, create_database, register_table
from clinistar.schemas import LANDED_NAMES, SOURCE_COLUMNS
from clinistar.session import new_work_folder, run_concurrently
from clinistar.sinks.files import FORMATS, read_back, write_formats, write_table
from clinistar.sinks.landing import landed_path
from clinistar.sources.csv import read_csv

# Declared mapping of each extract: every column kept as text under its name.
SOURCE_MAPPINGS = {table: identity_mapping(columns) for table, columns in SOURCE_COLUMNS.items()}

# The trial and gender question, asked of the published star through the
# catalog. Both sides are reduced to distinct rows before the join, so the
# fact's repeated rows never enter the join.
STAR_QUERY_CATALOG_SQL = """
WITH fact AS (
  SELECT DISTINCT patient_id, trial_name, record_id FROM {database}.fact_table_parquet
),
patients AS (
  SELECT DISTINCT patient_id, gender FROM {database}.patient_dim_parquet
)
SELECT fact.trial_name,
       patients.gender,
       CAST(COUNT(DISTINCT fact.patient_id) AS BIGINT) AS patients,
       CAST(COUNT(DISTINCT fact.record_id) AS BIGINT) AS admissions
FROM fact JOIN patients ON fact.patient_id = patients.patient_id
GROUP BY fact.trial_name, patients.gender
"""


def read_raw_extracts(spark: SparkSession, raw_root: str, multi_line: bool = True) -> dict[str, DataFrame]:
    """The six landed extracts, read as declared text columns.

    Without ``multi_line`` (no value holds a line break) large files are split across tasks.
    """
    return {
        table: read_csv(spark, landed_path(raw_root, LANDED_NAMES[table]), columns, multi_line=multi_line)
        for table, columns in SOURCE_COLUMNS.items()
    }


def conform(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Apply each table's declared mapping list."""
    return {table: apply_mapping(df, SOURCE_MAPPINGS[table]) for table, df in tables.items()}


def build_star(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven star tables, keyed by name."""
    tables = dict(tables)
    out = star.dimensions(tables)
    out["fact_table"] = star.fact_table(tables)
    return out


def publish_star(
    star_tables: Mapping[str, DataFrame], out_root: str, formats: Sequence[str] = FORMATS, workers: int = 7
) -> dict[str, dict[str, str]]:
    """Write every star table in every format; returns table -> format -> folder.

    Tables are published concurrently by a few driver threads.
    """
    return run_concurrently(
        {name: (lambda n=name, d=df: write_formats(d, out_root, n, formats)) for name, df in star_tables.items()},
        workers,
    )


def stage_conformed(
    spark: SparkSession, tables: Mapping[str, DataFrame], staging_root: str, workers: int = 4
) -> dict[str, DataFrame]:
    """Write conformed tables once as Parquet and return them read back from there.

    Multi-line CSV is parsed once per file by a single task; every star table
    then reads the columnar copy instead, with column pruning, and the build
    restarts from files rather than from the raw parse after a lost executor.
    """
    paths = {t: f"{staging_root.rstrip('/')}/{t}" for t in tables}
    run_concurrently(
        {t: (lambda t=t: write_table(tables[t], paths[t], "parquet", compression="snappy")) for t in tables},
        workers,
    )
    return {t: spark.read.parquet(p) for t, p in paths.items()}


def register_star(
    spark: SparkSession,
    database: str,
    folders: Mapping[str, Mapping[str, str]],
    location: str | None = None,
) -> list[tuple[str, str, str]]:
    """Register one external table per star table and format; returns (name, format, path)."""
    create_database(spark, database, location)
    entries = []
    for table, by_format in folders.items():
        schema = _published_schema(spark, by_format)
        for fmt, path in by_format.items():
            name = register_table(spark, catalog_name(table, fmt), path, fmt, database, schema)
            entries.append((name, fmt, path))
    return entries


def _published_schema(spark: SparkSession, by_format: Mapping[str, str]):
    """The table's schema from its Parquet copy (a footer read), if it has one.

    Text formats registered with this schema need no inference pass over
    their files.
    """
    return spark.read.parquet(by_format["parquet"]).schema if "parquet" in by_format else None


def published_counts(spark: SparkSession, folders: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Rows read back from every published folder: (table_name, format, row_count)."""
    counts = []
    for table, by_format in folders.items():
        schema = _published_schema(spark, by_format)
        for fmt, path in by_format.items():
            df = read_back(spark, path, fmt, schema)
            counts.append(
                df.agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(table).alias("table_name"), F.lit(fmt).alias("format"), F.col("row_count").cast("bigint")
                )
            )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def catalog_counts(spark: SparkSession, entries: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rows read through each catalog entry: (table_name, format, row_count)."""
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name.split(".")[-1]).alias("table_name"), F.lit(fmt).alias("format"),
            F.col("row_count").cast("bigint"),
        )
        for name, fmt, _ in entries
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def run_star_etl(
    spark: SparkSession,
    raw_root: str,
    out_root: str,
    database: str,
    database_location: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read, conform, build, publish and register; returns rows read back per table and format."""
    tables = stage_conformed(spark, conform(read_raw_extracts(spark, raw_root, multi_line)), new_work_folder(spark, "star_staging"))
    folders = publish_star(build_star(tables), out_root)
    register_star(spark, database, folders, database_location)
    return published_counts(spark, folders)


def format_parity(spark: SparkSession, folders: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Per published table: rows per format and whether all formats hold the same rows.

    Rows are compared as multisets with every column as text (keys as
    decimal text, null equal to null): all copies are counted per distinct
    row in one aggregation, with map-side partial counts.
    """
    out = []
    for table, by_format in folders.items():
        schema = spark.read.parquet(by_format["parquet"]).schema
        columns = [f.name for f in schema.fields]
        tagged = None
        for fmt in ("csv", "parquet", "json"):
            df = read_back(spark, by_format[fmt], fmt, schema)
            df = df.select(*[F.col(c).cast("string").alias(c) for c in columns], F.lit(fmt).alias("_fmt"))
            tagged = df if tagged is None else tagged.unionByName(df)
        per_row = tagged.groupBy(*columns).agg(
            *[F.count_if(F.col("_fmt") == F.lit(fmt)).alias(f"_{fmt}") for fmt in ("csv", "parquet", "json")]
        )
        out.append(
            per_row.agg(
                F.coalesce(F.sum("_csv"), F.lit(0)).cast("bigint").alias("csv_rows"),
                F.coalesce(F.sum("_parquet"), F.lit(0)).cast("bigint").alias("parquet_rows"),
                F.coalesce(F.sum("_json"), F.lit(0)).cast("bigint").alias("json_rows"),
                (F.count_if((F.col("_csv") != F.col("_parquet")) | (F.col("_csv") != F.col("_json"))) == 0).alias(
                    "same_rows"
                ),
            ).select(F.lit(table).alias("table_name"), "csv_rows", "parquet_rows", "json_rows", "same_rows")
        )
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result


def star_query_catalog(spark: SparkSession, database: str) -> DataFrame:
    """The trial and gender question over the catalogued Parquet star."""
    return spark.sql(STAR_QUERY_CATALOG_SQL.format(database=f"`{database}`"))


def publish_fact_by_trial(fact: DataFrame, path: str, name: str) -> None:
    """Write the fact with one partition per trial name and register it as catalog table ``name``.

    Partitions are named by a digest of the trial name. Names of any length, empty
    ones and those that differ only in case or blanks so get folders of their
    own, and the name itself stays a column. Rows are gathered by trial before
    the write, with large trials split over several tasks. If ``fact`` has a column
    ``weight``, each row is written that many times; the copies are made after
    the gathering, so that they are not moved.
    """
    keyed = fact.withColumn("trial_key", F.sha2("trial_name", 256)).hint("rebalance", "trial_key")
    if "weight" in fact.columns:
        keyed = expand_weighted(keyed)
    keyed.write.mode("overwrite").format("parquet").option("path", path).partitionBy("trial_key").saveAsTable(name)


def largest_trial(spark: SparkSession, name: str) -> str | None:
    """The trial name with the most fact rows; the first by code point among equals."""
    counts = spark.table(name).where("trial_name is not null").groupBy("trial_name").count()
    top = counts.orderBy(F.desc("count"), "trial_name").first()
    return top.trial_name if top else None


def fact_of_trial(spark: SparkSession, name: str, trial: str | None) -> DataFrame:
    """All fact rows of one trial name; reads that trial's partition only."""
    wanted = F.lit(trial).cast("string")
    rows = spark.table(name).where((F.col("trial_key") == F.sha2(wanted, 256)) & (F.col("trial_name") == wanted))
    return rows.drop("trial_key")
