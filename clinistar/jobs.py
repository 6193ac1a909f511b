"""Ready-to-run jobs: each takes a session and the folder holding the source tables.

Every job reads the Parquet tables under ``source_dir`` (``<name>.parquet``)
and returns a DataFrame; nothing is collected to the driver. Jobs that publish
files write them under a fresh folder inside the session's shared folder (see
``clinistar.session``).
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from clinistar.operators import key_search, keys, mapping, profile, quality
from clinistar.plans import catalog, keyed_star as keyed, linkage, patient_store, raw_load, readmission_risk as risk, reports, research
from clinistar.plans import star, stays, warehouse
from clinistar.schemas import SOURCE_COLUMNS
from clinistar.session import new_work_folder, run_concurrently
from clinistar.sinks import files, landing
from clinistar.sources import raw_zone
from clinistar.sources.tables import read_sources, read_table
from clinistar.streaming import fact_upkeep as upkeep
from clinistar.streaming import lasting_keys as key_register
from clinistar.streaming import patient_history as patient_versions
from clinistar.streaming import profile_history as profiles
from clinistar.streaming.refresh import star_row_counts

# Catalog database the published star is registered in.
WAREHOUSE_DATABASE = "hospital_warehouse"

# Admissions conformed with parsed dates and a shorter treatment name.
ADMISSION_MAPPING = [
    ("record_id", "string", "record_id", "string"),
    ("patient_id", "string", "patient_id", "string"),
    ("admission_date", "string", "admission_date", "date"),
    ("discharge_date", "string", "discharge_date", "date"),
    ("diagnosis", "string", "diagnosis", "string"),
    ("treatment_description", "string", "treatment", "string"),
    ("prescribed_medications", "string", "prescribed_medications", "string"),
]


def _tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return read_sources(spark, source_dir)


# Star schema


def patient_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient dimension: every registration row, not deduplicated."""
    return star.patient_dim(read_table(spark, source_dir, "patients_data"))


def test_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lab test dimension: distinct (test_name, test_date, test_result) with test_id."""
    return star.keyed_dimension("test_dim", read_table(spark, source_dir, "lab_results"))


def treatment_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Treatment dimension: distinct treatment, medications and diagnosis with treatment_id."""
    return star.keyed_dimension("treatment_dim", read_table(spark, source_dir, "medical_records"))


def imaging_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Imaging dimension: distinct type, date and URL with imaging_id."""
    return star.keyed_dimension("imaging_dim", read_table(spark, source_dir, "imaging_results"))


def trial_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trial dimension: distinct name, investigator and description with a generated trial_id."""
    return star.keyed_dimension("trial_dim", read_table(spark, source_dir, "clinical_trials"))


def participant_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Participant dimension: distinct enrolment date and status with a generated participant_id."""
    return star.keyed_dimension("participant_dim", read_table(spark, source_dir, "trial_participants"))


def fact_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table: every per-patient combination, repeated rows included."""
    return star.fact_table(_tables(spark, source_dir))


def fact_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct rows of the fact table."""
    return star.fact_distinct(_tables(spark, source_dir))


def fact_fanout_by_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per patient, the row counts that multiply into the fact table."""
    return star.fact_fanout_by_patient(_tables(spark, source_dir))


def fact_heavy_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten patients contributing the most fact rows."""
    return star.fact_heavy_patients(_tables(spark, source_dir))


def fact_with_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows joined to the patient dimension."""
    return star.fact_with_patient(_tables(spark, source_dir))


def star_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per trial name and gender: distinct patients and admissions in the fact."""
    return star.star_query(_tables(spark, source_dir))


def trial_enrolment_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per trial name and participant status: distinct enrolments and patients."""
    return star.trial_enrolment_status(_tables(spark, source_dir))


def star_link_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fact-to-dimension link: unmatched and multi-matched values, joined rows."""
    return star.star_link_audit(_tables(spark, source_dir))


def join_records_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admissions with their patient registration rows."""
    return star.join_chain(_tables(spark, source_dir), 1)


def join_imaging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admission-patient rows paired with every image of the patient."""
    return star.join_chain(_tables(spark, source_dir), 2)


def join_labs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Imaging-join rows paired with every lab result of the patient."""
    return star.join_chain(_tables(spark, source_dir), 3)


def join_participants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lab-join rows paired with every enrolment of the patient."""
    return star.join_chain(_tables(spark, source_dir), 4)


def join_trials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Participant-join rows with the enrolled trial; unknown trials drop out."""
    return star.join_chain(_tables(spark, source_dir), 5)


# Conforming steps


def apply_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admissions conformed by a mapping that parses the two date columns."""
    return mapping.apply_mapping(read_table(spark, source_dir, "medical_records"), ADMISSION_MAPPING)


def project_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admissions projected to treatment, medications and diagnosis, rows kept."""
    return mapping.project_columns(
        read_table(spark, source_dir, "medical_records"),
        ["treatment_description", "prescribed_medications", "diagnosis"],
    )


def rename_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lab results with result_id renamed to lab_result_id."""
    return mapping.rename_columns(read_table(spark, source_dir, "lab_results"), {"result_id": "lab_result_id"})


def distinct_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (test_name, test_date, test_result) of the lab results."""
    return keys.distinct_rows(read_table(spark, source_dir, "lab_results"), ["test_name", "test_date", "test_result"])


def surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct imaging triples numbered 0..n-1 by a generated imaging_id."""
    triples = keys.distinct_rows(
        read_table(spark, source_dir, "imaging_results"), ["imaging_type", "imaging_date", "image_url"]
    )
    return keys.with_surrogate_key(triples, "imaging_id")


# Data quality and profiles


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared key values held by several rows, and whether they are exact copies."""
    return quality.duplicate_keys(_tables(spark, source_dir))


def orphan_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foreign key values that reference no parent row."""
    return quality.orphan_rows(_tables(spark, source_dir))


def key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the declared primary and foreign keys, the fact table's included."""
    tables = _tables(spark, source_dir)
    return quality.key_audit(tables, star.fact_rows_by_value(tables, "record_id"))


def key_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admissions failing the key checks, each with its reason.

    Clean and quarantined rows are written as two tables under a fresh work
    folder; the quarantine is read back.
    """
    tables = _tables(spark, source_dir)
    checked = quality.quarantine_admissions(tables["medical_records"], tables["patients_data"])
    folder = new_work_folder(spark, "key_quarantine")
    _, quarantine = quality.write_quarantine(checked, folder)
    return quarantine


def date_order_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trials ending before they start and admissions discharged before admission."""
    tables = _tables(spark, source_dir)
    return quality.date_order_check(tables["clinical_trials"], tables["medical_records"])


def date_conform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per date column: ISO, US, invalid and null values."""
    return quality.date_conform(_tables(spark, source_dir))


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source column: position, type and non-null count, with the table's row count."""
    return profile.table_profile(_tables(spark, source_dir))


def approx_table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source column: exact non-null count and estimated distinct values."""
    return profile.approx_table_profile(_tables(spark, source_dir))


def key_discovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source table: every smallest set of columns that identifies its rows."""
    found = run_concurrently({t: (lambda d=df: key_search.minimal_keys(d)) for t, df in _tables(spark, source_dir).items()})
    rows = [
        (table, ",".join(c for c in SOURCE_COLUMNS[table] if c in key), key == {SOURCE_COLUMNS[table][0]})
        for table, keys_found in found.items() for key in keys_found
    ]
    return spark.createDataFrame(rows, "table_name string, key_columns string, declared boolean")


# Raw zone inventory


def delivery_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw file delivery: record count, and whether it rewrites or is current."""
    return raw_zone.delivery_manifest(read_table(spark, source_dir, "landed_files"))


def header_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current raw files whose header differs from their table's declared columns.

    They are written apart from the files that may be loaded by column position.
    """
    return raw_zone.separate_by_header(read_table(spark, source_dir, "landed_files"), new_work_folder(spark, "header_check"))


def validated_raw_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per current raw file: records loaded into the clean tables and records quarantined."""
    return raw_load.load_raw_zone(read_table(spark, source_dir, "landed_files"), new_work_folder(spark, "validated_raw_load"))


def raw_zone_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """The star built from the current raw zone's CSV files: rows per star table."""
    folder = new_work_folder(spark, "raw_zone_star")
    return star_row_counts(raw_load.current_tables(read_table(spark, source_dir, "landed_files"), folder))


# Tables that follow the raw deliveries. Later runs over the same folder take new deliveries only.


def patient_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every patient's registration, with the time it held."""
    root = new_work_folder(spark, "patient_history")
    patient_versions.extend_history(read_table(spark, source_dir, "landed_files"), root)
    return patient_versions.patient_history(spark, root)


def lasting_keys(spark: SparkSession, source_dir: str, dimension: str = "test_dim") -> DataFrame:
    """A dimension whose rows keep their generated keys as raw files arrive."""
    root = new_work_folder(spark, "lasting_keys")
    key_register.extend_keys(read_table(spark, source_dir, "landed_files"), root, dimension)
    return key_register.read_keys(spark, root, dimension)


def profile_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery and column: records, filled and distinct values delivered so far."""
    root = new_work_folder(spark, "profile_history")
    profiles.extend_profiles(read_table(spark, source_dir, "landed_files"), root)
    return profiles.profile_history(spark, root)


def fact_upkeep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery: fact rows that it added and removed, the current fact table being written."""
    root = new_work_folder(spark, "fact_upkeep")
    upkeep.update_fact(read_table(spark, source_dir, "landed_files"), root)
    files.write_table(upkeep.current_fact(spark, root), f"{root}/fact_table", "parquet")
    return upkeep.change_log(spark, root)


# Sinks and the catalog


def _published(spark: SparkSession, df: DataFrame, job: str, table: str, fmt: str, **kwargs) -> DataFrame:
    root = new_work_folder(spark, job)
    path = files.table_folder(root, fmt, table)
    files.write_table(df, path, fmt, **kwargs)
    return files.read_back(spark, path, fmt, df.schema)


def sink_csv_gzip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admissions written as gzip CSV and read back."""
    df = read_table(spark, source_dir, "medical_records")
    return _published(spark, df, "sink_csv_gzip", "medical_records", "csv")


def sink_parquet_gzip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lab results written as gzip Parquet and read back."""
    df = read_table(spark, source_dir, "lab_results")
    return _published(spark, df, "sink_parquet_gzip", "lab_results", "parquet")


def sink_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Images written as JSON lines, null fields kept, and read back."""
    df = read_table(spark, source_dir, "imaging_results")
    return _published(spark, df, "sink_json", "imaging_results", "json")


def sink_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lab results written as Parquet partitioned by test_name and read back."""
    df = read_table(spark, source_dir, "lab_results")
    root = new_work_folder(spark, "sink_partitioned")
    path = files.table_folder(root, "parquet", "lab_results")
    return files.write_partitioned(df, path, "test_name")


def raw_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each source table landed as CSV in a fresh raw zone, with a status per table."""
    return landing.land_tables(_tables(spark, source_dir), new_work_folder(spark, "raw_landing"))


def _publish_star(spark: SparkSession, source_dir: str, job: str) -> tuple[str, dict[str, dict[str, str]]]:
    root = new_work_folder(spark, job)
    folders = warehouse.publish_star(warehouse.build_star(_tables(spark, source_dir)), f"{root}/out")
    return root, folders


def star_schema_etl(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole build: land the sources as CSV, then read, conform, build, publish, register."""
    root = new_work_folder(spark, "star_schema_etl")
    status = landing.land_tables(_tables(spark, source_dir), f"{root}/raw")
    failed = status.where("status <> 'ok'").select("table_name", "error").collect()
    if failed:
        raise RuntimeError(f"landing failed for {[tuple(r) for r in failed]}")
    return warehouse.run_star_etl(
        spark, f"{root}/raw", f"{root}/out", WAREHOUSE_DATABASE, f"{root}/catalog/{WAREHOUSE_DATABASE}.db"
    )


def catalog_register(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published star registered as 21 catalog tables, with rows read through each."""
    root, folders = _publish_star(spark, source_dir, "catalog_register")
    entries = warehouse.register_star(spark, WAREHOUSE_DATABASE, folders, f"{root}/catalog/{WAREHOUSE_DATABASE}.db")
    return warehouse.catalog_counts(spark, entries)


def format_parity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each published star table reads back the same from CSV, Parquet and JSON."""
    _, folders = _publish_star(spark, source_dir, "format_parity_check")
    return warehouse.format_parity(spark, folders)


def star_query_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trial and gender question answered through the catalogued Parquet star."""
    root, folders = _publish_star(spark, source_dir, "star_query_catalog")
    warehouse.register_star(spark, WAREHOUSE_DATABASE, folders, f"{root}/catalog/{WAREHOUSE_DATABASE}.db")
    return warehouse.star_query_catalog(spark, WAREHOUSE_DATABASE)


def catalog_discover(spark: SparkSession, source_dir: str) -> DataFrame:
    """patient_dim written as Parquet, then exposed as a table discovered from its files."""
    root = new_work_folder(spark, "catalog_discover")
    path = files.table_folder(root, "parquet", "patient_dim")
    files.write_table(star.patient_dim(read_table(spark, source_dir, "patients_data")), path, "parquet")
    catalog.register_table(spark, "patient_dim_discovered", path, "parquet")
    # Registering again, from a fresh session and the path alone, replaces the entry.
    name = catalog.register_table(spark.newSession(), "patient_dim_discovered", path, "parquet")
    return spark.table(name)


def catalog_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """patient_dim published without contact_number, then appended with it, widening the table."""
    root = new_work_folder(spark, "catalog_update")
    dim = star.patient_dim(read_table(spark, source_dir, "patients_data"))
    path = files.table_folder(root, "parquet", "patient_dim")
    files.write_table(dim.drop("contact_number"), path, "parquet")
    name = catalog.register_table(spark, "patient_dim_widened", path, "parquet")
    catalog.widen_and_append(spark, name, dim)
    return spark.table(name)


# Operational reports


def length_of_stay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per diagnosis: usable stays and their length in days (min, mean, approximate median, max)."""
    return reports.length_of_stay(read_table(spark, source_dir, "medical_records"))


def readmission_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per diagnosis: the share of stays followed by another admission within 30 days."""
    return reports.readmission_rate(read_table(spark, source_dir, "medical_records"))


def readmission_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every discharge since 2024 with its estimated risk of readmission within 30 days."""
    path = new_work_folder(spark, "readmission_risk")
    return risk.readmission_risk(read_table(spark, source_dir, "medical_records"), f"{path}/model")


def patient_linkage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per patient number: the person it belongs to, and how many numbers that person has."""
    return linkage.patient_linkage(read_table(spark, source_dir, "patients_data"))


def research_extract(spark: SparkSession, source_dir: str, secret: str | None = None) -> DataFrame:
    """Stays under pseudonyms for research. Without a secret, one is drawn, and pseudonyms hold for this run only."""
    tables = [read_table(spark, source_dir, name) for name in ("patients_data", "medical_records")]
    return research.research_extract(*tables, secret=secret or secrets.token_hex(32))


def trial_lab_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per trial enrolment and lab test: the value before enrolment and the latest after it."""
    names = ("trial_participants", "clinical_trials", "lab_results")
    return reports.trial_lab_change(*[read_table(spark, source_dir, n) for n in names])


def events_by_admission(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every lab result and image with the stays during which it was made."""
    names = ("medical_records", "lab_results", "imaging_results")
    return stays.events_by_admission(*[read_table(spark, source_dir, n) for n in names])


def daily_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per calendar day: patients in hospital, admissions and discharges."""
    return stays.daily_census(read_table(spark, source_dir, "medical_records"))


def lab_range_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every lab result marked low, normal or high against its reference range."""
    return reports.lab_range_flags(read_table(spark, source_dir, "lab_results"))


def keyed_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows with the attributes of the dimension rows that their generated keys point to."""
    folders = keyed.publish_keyed_star(_tables(spark, source_dir), new_work_folder(spark, "keyed_star"))
    return keyed.facts_with_attributes(spark, folders).drop("trial_description")


def patient_file(spark: SparkSession, source_dir: str, patient_id: str | None = None) -> DataFrame:
    """Everything held on one patient (by default the one with the most rows), from tables stored by patient."""
    tables = _tables(spark, source_dir)
    names = patient_store.store_by_patient(tables, new_work_folder(spark, "patient_file"), "by_patient")
    wanted = patient_store.busiest_patient(spark, names) if patient_id is None else patient_id
    return patient_store.patient_file(spark, names, tables["clinical_trials"], wanted)


def fact_table_by_trial(spark: SparkSession, source_dir: str, trial: str | None = None) -> DataFrame:
    """All fact rows of one trial (by default the largest), from a copy partitioned by trial."""
    path = files.table_folder(new_work_folder(spark, "fact_table_by_trial"), "parquet", "fact_table")
    name = "fact_table_by_trial"
    warehouse.publish_fact_by_trial(star.weighted_fact(_tables(spark, source_dir), pin_tasks=True), path, name)
    return warehouse.fact_of_trial(spark, name, warehouse.largest_trial(spark, name) if trial is None else trial)
