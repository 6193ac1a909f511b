"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


def data_dir(name: str) -> str:
    """A folder of test tables (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from clinistar.session import build_session

    scratch = tempfile.mkdtemp(prefix="clinistar-tests-")
    session = build_session(
        master="local[8]",
        app_name="clinistar-tests",
        shuffle_partitions=8,
        driver_memory="8g",
        extra_conf={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return data_dir("odd")


@pytest.fixture(scope="session")
def hospital(spark):
    """A tiny hospital, made up for the tests: three patients (one registered
    twice), five admissions (one of an unknown patient, one without a
    patient), images, lab results and enrolments, one in an unknown trial."""
    from clinistar.schemas import SOURCE_COLUMNS

    rows = {
        "patients_data": [
            ("p1", "Ann", "One", "1980-01-01", "F", "a", "1 Elm St", "007"),
            ("p2", "Bo", "Two", "1975-05-05", "M", "b", "2 Elm St", None),
            ("p3", "Cy", "Three", "1990-09-09", "M", "a", "3 Elm St", "009"),
            ("p3", "Cy", "Three", "1990-09-09", "M", "a", "3 Elm St", "009"),
        ],
        "medical_records": [
            ("r1", "p1", "2024-01-01", "2024-01-03", "flu", "rest", None),
            ("r2", "p1", "2024-02-01", "2024-02-02", "flu", "rest", None),
            ("r3", "p2", "2024-01-05", "2024-01-04", "fracture", "cast", "med_a"),
            ("r4", "p9", "2024-01-06", "2024-01-07", "flu", "rest", "med_b"),
            ("r5", None, "2024-01-08", None, "flu", "rest", "med_b"),
        ],
        "imaging_results": [
            ("i1", "p1", "MRI", "2024-01-02", "u1", "clear"),
            ("i2", "p1", "MRI", "2024-02-01", "u2", "clear"),
            ("i3", "p2", "CT", "2024-01-05", "u3", None),
        ],
        "lab_results": [
            ("l1", "p1", "CBC", "2024-01-02", None, "4-11"),
            ("l2", "p1", "A1C", "2024-01-02", "5.4", "4-6"),
            ("l3", "p3", "CBC", "2024-01-02", None, "4-11"),
        ],
        "clinical_trials": [
            ("t1", "alpha", "Dr X", "2024-01-10", "2024-01-01", "pilot"),
            ("t2", "alpha", "Dr X", "2024-03-01", "2024-04-01", "pilot"),
        ],
        "trial_participants": [
            ("e1", "t1", "p1", "2024-01-10", "active"),
            ("e2", "t9", "p1", "2024-01-11", "withdrawn"),
            ("e3", "t2", "p2", "2024-01-10", "active"),
        ],
    }
    schema = {t: ", ".join(f"{c} string" for c in cols) for t, cols in SOURCE_COLUMNS.items()}
    return {t: spark.createDataFrame(r, schema[t]) for t, r in rows.items()}
