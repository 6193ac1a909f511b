"""Declared tables of the warehouse: sources, landed names, star and keys.

All six source tables arrive as text. Their column lists below are the
declared order of each extract; the first column is the declared (but
unenforced) primary key.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Declared columns of the six source extracts, in extract order.
SOURCE_COLUMNS: dict[str, list[str]] = {
    "patients_data": [
        "patient_id", "first_name", "last_name", "date_of_birth",
        "gender", "ethnicity", "address", "contact_number",
    ],
    "medical_records": [
        "record_id", "patient_id", "admission_date", "discharge_date",
        "diagnosis", "treatment_description", "prescribed_medications",
    ],
    "imaging_results": [
        "result_id", "patient_id", "imaging_type", "imaging_date",
        "image_url", "findings",
    ],
    "lab_results": [
        "result_id", "patient_id", "test_name", "test_date",
        "test_result", "reference_range",
    ],
    "clinical_trials": [
        "trial_id", "trial_name", "principal_investigator", "start_date",
        "end_date", "trial_description",
    ],
    "trial_participants": [
        "participant_id", "trial_id", "patient_id", "enrollment_date",
        "participant_status",
    ],
}

SOURCE_TABLES: list[str] = list(SOURCE_COLUMNS)

# File names (without ".csv") under which each source lands in the raw zone;
# the trials extract lands under the singular name.
LANDED_NAMES: dict[str, str] = {
    "clinical_trials": "clinical_trial",
    "imaging_results": "imaging_results",
    "lab_results": "lab_results",
    "medical_records": "medical_records",
    "patients_data": "patients_data",
    "trial_participants": "trial_participants",
}

# Declared primary key of each source table.
PRIMARY_KEYS: dict[str, str] = {t: cols[0] for t, cols in SOURCE_COLUMNS.items()}

# Declared foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("medical_records", "patient_id", "patients_data", "patient_id"),
    ("imaging_results", "patient_id", "patients_data", "patient_id"),
    ("lab_results", "patient_id", "patients_data", "patient_id"),
    ("trial_participants", "patient_id", "patients_data", "patient_id"),
    ("trial_participants", "trial_id", "clinical_trials", "trial_id"),
]

# Date columns of the sources, as (table, column).
DATE_COLUMNS: list[tuple[str, str]] = [
    ("patients_data", "date_of_birth"),
    ("medical_records", "admission_date"),
    ("medical_records", "discharge_date"),
    ("imaging_results", "imaging_date"),
    ("lab_results", "test_date"),
    ("clinical_trials", "start_date"),
    ("clinical_trials", "end_date"),
    ("trial_participants", "enrollment_date"),
]


def text_schema(columns: list[str]) -> T.StructType:
    """An all-text, nullable schema over the given column names."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def source_schema(table: str) -> T.StructType:
    """The declared all-text schema of one source table."""
    return text_schema(SOURCE_COLUMNS[table])


# The star schema. Dimensions other than patient_dim are the distinct
# attribute tuples of one source, each numbered by a generated key.
# name -> (source table, attribute columns, generated key column)
KEYED_DIMENSIONS: dict[str, tuple[str, list[str], str]] = {
    "test_dim": ("lab_results", ["test_name", "test_date", "test_result"], "test_id"),
    "treatment_dim": (
        "medical_records",
        ["treatment_description", "prescribed_medications", "diagnosis"],
        "treatment_id",
    ),
    "imaging_dim": ("imaging_results", ["imaging_type", "imaging_date", "image_url"], "imaging_id"),
    "trial_dim": (
        "clinical_trials",
        ["trial_name", "principal_investigator", "trial_description"],
        "trial_id",
    ),
    "participant_dim": ("trial_participants", ["enrollment_date", "participant_status"], "participant_id"),
}

PATIENT_DIM_COLUMNS: list[str] = SOURCE_COLUMNS["patients_data"]

# The fact table's eleven descriptive columns, in output order.
FACT_COLUMNS: list[str] = [
    "record_id", "patient_id", "imaging_type", "trial_name", "test_name",
    "treatment_description", "start_date", "end_date", "enrollment_date",
    "admission_date", "discharge_date",
]

STAR_TABLES: list[str] = [
    "patient_dim", "test_dim", "treatment_dim", "imaging_dim", "trial_dim",
    "participant_dim", "fact_table",
]

# Fact-to-dimension links as drawn for the star: (fact column, dimension, dimension column).
STAR_LINKS: list[tuple[str, str, str]] = [
    ("patient_id", "patient_dim", "patient_id"),
    ("test_name", "test_dim", "test_name"),
    ("treatment_description", "treatment_dim", "treatment_description"),
    ("imaging_type", "imaging_dim", "imaging_type"),
    ("trial_name", "trial_dim", "trial_name"),
    ("enrollment_date", "participant_dim", "enrollment_date"),
]
