"""Data-quality checks over the source tables and the fact table.

Every check aggregates before it joins: key counts are partial aggregates
(a key repeated on a third of all rows collapses map-side to one row per
task), and lookups against parent keys join one row per distinct value.
Rows with a null key never enter a shuffle join, so a mass of nulls cannot
land in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinistar.functions.dates import date_form, parse_iso_date
from clinistar.schemas import DATE_COLUMNS, FOREIGN_KEYS, PRIMARY_KEYS

Tables = Mapping[str, DataFrame]


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_keys(tables: Tables, keys: Mapping[str, str] = PRIMARY_KEYS) -> DataFrame:
    """Declared key values held by more than one row, and whether those rows are exact copies.

    Columns: table_name, key_value, copies, identical. Null keys are left out. Rows are
    compared by a digest of their other columns, so long texts are not shuffled.
    """
    out = []
    for table, key in keys.items():
        df = tables[table]
        others = [c for c in df.columns if c != key]
        # JSON leaves nulls out and quotes all else, so equal texts mean equal rows.
        rest = F.sha2(F.to_json(F.struct(*others)), 256)
        per_key = df.where(F.col(key).isNotNull()).select(key, rest.alias("_rest")).groupBy(key).agg(
            F.count(F.lit(1)).alias("copies"), (F.min("_rest") == F.max("_rest")).alias("_same")
        )
        out.append(
            per_key.where(F.col("copies") > 1).select(
                F.lit(table).alias("table_name"),
                F.col(key).cast("string").alias("key_value"),
                F.col("copies").cast("bigint"),
                F.col("_same").alias("identical"),
            )
        )
    return _union(out)


def _tagged_keys(tables: Tables, pairs: Sequence[tuple[str, str]], tags: Sequence[str] | None = None) -> DataFrame:
    """One row per source row and listed (table, column): table_name, column_name, _tag, _key."""
    frames = []
    for i, (table, column) in enumerate(pairs):
        tag = tags[i] if tags else f"{table}.{column}"
        frames.append(
            tables[table].select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                F.lit(tag).alias("_tag"), F.col(column).cast("string").alias("_key"),
            )
        )
    return _union(frames)


def _reference_counts(tables: Tables, links: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Per foreign key and distinct reference value: child rows, and whether a parent holds it.

    All constraints go through one aggregation and one join: child values
    and parent keys are tagged with their parent (table, column) and joined
    on (tag, value), one row per distinct value on each side. Null
    references stay out of the join.
    """
    tags = [f"{parent}.{parent_column}" for _, _, parent, parent_column in links]
    refs = _tagged_keys(tables, [(child, column) for child, column, _, _ in links], tags).groupBy(
        "table_name", "column_name", "_tag", "_key"
    ).agg(F.count(F.lit(1)).alias("_n"))
    parent_pairs = sorted({(parent, parent_column) for _, _, parent, parent_column in links})
    parents = (
        _tagged_keys(tables, parent_pairs)
        .where(F.col("_key").isNotNull())
        .select("_tag", "_key")
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    matched = refs.where(F.col("_key").isNotNull()).join(parents, ["_tag", "_key"], "left")
    nulls = refs.where(F.col("_key").isNull()).withColumn("_known", F.lit(None).cast("boolean"))
    return matched.unionByName(nulls)


def orphan_rows(tables: Tables, links: Sequence[tuple[str, str, str, str]] = FOREIGN_KEYS) -> DataFrame:
    """Non-null foreign key values that match no parent key, with their number of child rows."""
    refs = _reference_counts(tables, links)
    return refs.where(F.col("_key").isNotNull() & F.col("_known").isNull()).select(
        "table_name", "column_name", F.col("_key").alias("ref_value"), F.col("_n").cast("bigint").alias("rows")
    )


def key_audit(tables: Tables, fact_record_rows: DataFrame | None = None) -> DataFrame:
    """Violations of the declared primary and foreign keys, one row per constraint.

    ``fact_record_rows`` (one row per fact record_id value, null included,
    with ``_value`` and ``_fact_rows``) adds the fact table's record_id as a
    primary key, counted over the fact's rows without building the fact.
    Primary keys of all tables share one aggregation; foreign keys share one
    aggregation and one join.
    """
    per_key = _tagged_keys(tables, list(PRIMARY_KEYS.items())).groupBy("table_name", "column_name", "_key").agg(
        F.count(F.lit(1)).alias("_n")
    )
    if fact_record_rows is not None:
        per_key = per_key.unionByName(
            fact_record_rows.select(
                F.lit("fact_table").alias("table_name"), F.lit("record_id").alias("column_name"),
                F.col("_value").alias("_key"), F.col("_fact_rows").alias("_n"),
            )
        )
    primary = per_key.groupBy("table_name", "column_name").agg(
        F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("_n"))), F.lit(0)).alias("null_keys"),
        F.count_if(F.col("_key").isNotNull() & (F.col("_n") > 1)).alias("repeated_keys"),
        F.lit(0).alias("orphans"),
        F.sum("_n").alias("rows"),
    ).withColumn("kind", F.lit("primary"))
    foreign = _reference_counts(tables, FOREIGN_KEYS).groupBy("table_name", "column_name").agg(
        F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("_n"))), F.lit(0)).alias("null_keys"),
        F.lit(0).alias("repeated_keys"),
        F.coalesce(F.sum(F.when(F.col("_key").isNotNull() & F.col("_known").isNull(), F.col("_n"))), F.lit(0)).alias(
            "orphans"
        ),
        F.sum("_n").alias("rows"),
    ).withColumn("kind", F.lit("foreign"))
    declared = [(t, c, "primary") for t, c in PRIMARY_KEYS.items()]
    if fact_record_rows is not None:
        declared.append(("fact_table", "record_id", "primary"))
    declared += [(child, column, "foreign") for child, column, _, _ in FOREIGN_KEYS]
    # Every declared constraint gets its row, also over an empty table.
    constraints = F.broadcast(
        tables[next(iter(tables))].sparkSession.createDataFrame(
            declared, "table_name string, column_name string, kind string"
        )
    )
    found = primary.unionByName(foreign)
    return constraints.join(found, ["table_name", "column_name", "kind"], "left").select(
        "table_name", "column_name", "kind",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("null_keys", "repeated_keys", "orphans", "rows")],
    )


def quarantine_admissions(records: DataFrame, patients: DataFrame) -> DataFrame:
    """Admissions with a ``reason`` column: null when clean, else why they fail.

    Checked in order: 'null_record_id', 'null_patient_id', 'unknown_patient'
    (a patient_id equal to no registered patient_id).
    """
    columns = records.columns
    null_record = records.where(F.col("record_id").isNull()).withColumn("reason", F.lit("null_record_id"))
    null_patient = records.where(F.col("record_id").isNotNull() & F.col("patient_id").isNull()).withColumn(
        "reason", F.lit("null_patient_id")
    )
    keyed = records.where(F.col("record_id").isNotNull() & F.col("patient_id").isNotNull())
    known = patients.where(F.col("patient_id").isNotNull()).select("patient_id").distinct().withColumn(
        "_known", F.lit(True)
    )
    checked = keyed.join(known, "patient_id", "left").withColumn(
        "reason", F.when(F.col("_known").isNull(), F.lit("unknown_patient"))
    )
    return _union([d.select(*columns, "reason") for d in (null_record, null_patient, checked)])


def date_order_check(trials: DataFrame, records: DataFrame) -> DataFrame:
    """Trials ending before they start and admissions discharged before admission.

    Both dates must be exact ISO dates; equal dates are not inverted. The
    source rows are only read. Columns: table_name, row_key, start_value,
    end_value, days_inverted.
    """

    def inverted(df: DataFrame, table: str, key: str, start: str, end: str) -> DataFrame:
        s, e = parse_iso_date(start), parse_iso_date(end)
        return df.where(s.isNotNull() & e.isNotNull() & (e < s)).select(
            F.lit(table).alias("table_name"), F.col(key).alias("row_key"),
            F.col(start).alias("start_value"), F.col(end).alias("end_value"),
            F.datediff(s, e).cast("int").alias("days_inverted"),
        )

    return inverted(trials, "clinical_trials", "trial_id", "start_date", "end_date").unionByName(
        inverted(records, "medical_records", "record_id", "admission_date", "discharge_date")
    )


def date_conform(tables: Tables, date_columns: Sequence[tuple[str, str]] = DATE_COLUMNS) -> DataFrame:
    """Per date column: rows, nulls, ISO dates, US dates and invalid values.

    One pass per table counts all of its date columns; nothing is trimmed.
    """
    by_table: dict[str, list[str]] = {}
    for table, column in date_columns:
        by_table.setdefault(table, []).append(column)
    out = []
    for table, columns in by_table.items():
        df = tables[table]
        counts = [F.count(F.lit(1)).alias("rows")]
        for c in columns:
            form = date_form(c)
            counts += [
                F.count_if(form == "null").alias(f"{c}__nulls"),
                F.count_if(form == "iso").alias(f"{c}__iso"),
                F.count_if(form == "us").alias(f"{c}__us"),
                F.count_if(form == "invalid").alias(f"{c}__invalid"),
            ]
        agg = df.agg(*counts)
        entries = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"), F.col(f"{c}__nulls").alias("nulls"),
                    F.col(f"{c}__iso").alias("iso"), F.col(f"{c}__us").alias("us"),
                    F.col(f"{c}__invalid").alias("invalid"),
                )
                for c in columns
            ]
        )
        out.append(
            agg.select(F.col("rows"), F.inline(entries)).select(
                F.lit(table).alias("table_name"), "column_name", F.col("rows").cast("bigint"),
                F.col("nulls").cast("bigint"), F.col("iso").cast("bigint"),
                F.col("us").cast("bigint"), F.col("invalid").cast("bigint"),
            )
        )
    return _union(out)


def write_quarantine(checked: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write checked rows as a clean table and a quarantine table, and read both back.

    ``checked`` carries ``reason`` (null when clean). The clean table under
    ``<folder>/clean`` has exactly the input's columns; that under
    ``<folder>/quarantine`` has the reason too. Either may be empty.
    """
    spark = checked.sparkSession
    clean = checked.where(F.col("reason").isNull()).drop("reason")
    failed = checked.where(F.col("reason").isNotNull())
    out = []
    for rows, name in ((clean, "clean"), (failed, "quarantine")):
        rows.write.mode("overwrite").parquet(f"{folder}/{name}")
        out.append(spark.read.schema(rows.schema).parquet(f"{folder}/{name}"))
    return out[0], out[1]
