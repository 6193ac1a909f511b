"""The star schema: six dimensions, the fact table and the reports over them.

The fact table holds, per patient, every combination of an admission, a
registration row, an image, a lab result and an enrolment in a known trial.
It is built in two steps:

1. ``weighted_fact``: each side is reduced to the distinct values the fact
   keeps (a patient's lab results to its test names, its images to their
   types, and so on), each with the number of source rows it stands for. The
   reduced sides are joined on patient_id with ``balanced_key_join``; a
   combination's weight is the product of the side weights. This is the fact
   table with its repeated rows counted instead of written out, and the
   shuffles carry only the reduced sides.
2. ``fact_table``: ``expand_weighted`` writes every combination out ``weight``
   times where it is, in bounded pieces; the balanced join has already
   spread the work so that no task holds more than its share.

Distinct fact rows read the weighted form and never generate the repeated
rows. Reports that only need fact rows per value of one column (link and key
audits) do not build the fact at all: ``fact_rows_by_value`` multiplies one
side's per-patient counts by the patient's other side counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinistar.operators.keys import build_dimension, distinct_rows
from clinistar.operators.skew_join import (
    DEFAULT_ROWS_PER_TASK,
    balanced_key_join,
    expand_weighted,
    weigh,
)
from clinistar.schemas import FACT_COLUMNS, KEYED_DIMENSIONS, PATIENT_DIM_COLUMNS, SOURCE_COLUMNS, STAR_LINKS

Tables = dict[str, DataFrame]


# Dimensions


def patient_dim(patients: DataFrame) -> DataFrame:
    """Every registration row's eight columns, deliberately not deduplicated."""
    return patients.select(*PATIENT_DIM_COLUMNS)


def keyed_dimension(name: str, source: DataFrame, buckets: int | None = None) -> DataFrame:
    """One of the five keyed dimensions: distinct attributes plus a generated key."""
    _, columns, key = KEYED_DIMENSIONS[name]
    return build_dimension(source, columns, key, buckets=buckets)


def dimensions(tables: Tables, buckets: int | None = None) -> dict[str, DataFrame]:
    """The six dimensions of the star, keyed by table name."""
    dims = {"patient_dim": patient_dim(tables["patients_data"])}
    for name, (source, _, _) in KEYED_DIMENSIONS.items():
        dims[name] = keyed_dimension(name, tables[source], buckets)
    return dims


# Fact table


def trial_links(participants: DataFrame, trials: DataFrame) -> DataFrame:
    """Enrolments in known trials, reduced to what the fact keeps, weighted.

    Columns: patient_id, trial_name, start_date, end_date, enrollment_date,
    weight (pairs of an enrolment row and a trial row with equal trial_id).

    A trial holds few rows (phases and repeated rows), so this join does not
    multiply rows: a trial with many enrolments is a skewed input, which
    adaptive execution splits, or the trials side is broadcast when small.
    """
    enrolments = weigh(
        participants.where(F.col("patient_id").isNotNull() & F.col("trial_id").isNotNull()),
        ["trial_id", "patient_id", "enrollment_date"],
        "_w_enrol",
    )
    known = weigh(trials.where(F.col("trial_id").isNotNull()), ["trial_id", "trial_name", "start_date", "end_date"], "_w_trial")
    linked = enrolments.join(known, "trial_id")
    return linked.groupBy("patient_id", "trial_name", "start_date", "end_date", "enrollment_date").agg(
        F.sum(F.col("_w_enrol") * F.col("_w_trial")).alias("weight")
    )


def fact_sides(tables: Tables) -> list[tuple[DataFrame, str]]:
    """The five weighted sides of the fact, most selective first."""
    links = trial_links(tables["trial_participants"], tables["clinical_trials"]).withColumnRenamed(
        "weight", "_w_links"
    )
    registrations = weigh(tables["patients_data"], ["patient_id"], "_w_regs")
    images = weigh(tables["imaging_results"], ["patient_id", "imaging_type"], "_w_images")
    records = weigh(
        tables["medical_records"],
        ["patient_id", "record_id", "treatment_description", "admission_date", "discharge_date"],
        "_w_records",
    )
    labs = weigh(tables["lab_results"], ["patient_id", "test_name"], "_w_labs")
    return [
        (links, "_w_links"),
        (registrations, "_w_regs"),
        (images, "_w_images"),
        (records, "_w_records"),
        (labs, "_w_labs"),
    ]


def patient_keys(tables: Tables, names: list[str | DataFrame]) -> list[DataFrame]:
    """Per side, what its rows per patient are counted from.

    A table name stands for that table's raw patient_id column (a narrow
    scan; each row counts 1); a DataFrame is used as it is (patient_id and
    a ``_weight`` column).
    """
    return [tables[n].select("patient_id") if isinstance(n, str) else n for n in names]


# The table behind each fact side, in side order; hot patients are counted
# from their raw patient_id columns. Enrolments are counted before the trial
# lookup, which is close enough to steer the balance.
FACT_SIDE_TABLES = ["trial_participants", "patients_data", "imaging_results", "medical_records", "lab_results"]


def weighted_fact(
    tables: Tables,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    pin_tasks: bool = False,
) -> DataFrame:
    """Fact rows (the eleven columns) with ``weight``, their number of copies.

    A row dealt out over several slices of a hot patient appears once per
    slice; the weights of its parts add up to its number of copies.
    """
    sides = fact_sides(tables)
    combos = balanced_key_join(
        [s for s, _ in sides], "patient_id", [w for _, w in sides],
        key_weights=patient_keys(tables, FACT_SIDE_TABLES),
        rows_per_task=rows_per_task, pin_tasks=pin_tasks,
    )
    return combos.select(*FACT_COLUMNS, "weight")


def fact_table(
    tables: Tables,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    rows_per_piece: int | None = None,
) -> DataFrame:
    """The fact table: every combination, repeated rows included."""
    weighted = weighted_fact(tables, rows_per_task, pin_tasks=True)
    kwargs = {"rows_per_piece": rows_per_piece} if rows_per_piece else {}
    return expand_weighted(weighted, **kwargs).select(*FACT_COLUMNS)


def fact_distinct(tables: Tables, **kwargs) -> DataFrame:
    """Distinct rows of the fact table over its eleven columns.

    Each side is reduced to its distinct rows first; joining those on the
    patient gives every combination once.
    """
    sides = [side.drop(weight) for side, weight in fact_sides(tables)]
    keys = patient_keys(tables, FACT_SIDE_TABLES)
    return balanced_key_join(sides, "patient_id", key_weights=keys, pin_tasks=False, **kwargs).select(*FACT_COLUMNS)


def fact_fanout_by_patient(tables: Tables) -> DataFrame:
    """Per patient of medical_records, the row counts that multiply into the fact.

    Every count table has one row per patient, so the joins between them
    carry no skew however many rows a patient holds.
    """

    def per_patient(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
            F.count(F.lit(1)).alias(name)
        )

    links = trial_links(tables["trial_participants"], tables["clinical_trials"])
    link_counts = links.groupBy("patient_id").agg(F.sum("weight").alias("trial_links"))
    out = per_patient(tables["medical_records"], "records")
    for df, name in [
        (per_patient(tables["patients_data"], "patient_rows"), "patient_rows"),
        (per_patient(tables["imaging_results"], "images"), "images"),
        (per_patient(tables["lab_results"], "labs"), "labs"),
        (link_counts, "trial_links"),
    ]:
        out = out.join(df, "patient_id", "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint"))
    fact_rows = F.col("records") * F.col("patient_rows") * F.col("images") * F.col("labs") * F.col("trial_links")
    return out.select(
        "patient_id", F.col("records").cast("bigint").alias("records"), "patient_rows", "images", "labs",
        "trial_links", fact_rows.cast("bigint").alias("fact_rows"),
    )


def patient_factors(tables: Tables) -> DataFrame:
    """Per patient in the fact: the rows of each side that multiply into it.

    One row per patient with records, registrations, images, labs and trial
    links all above zero. Columns: patient_id and one count per side.
    """

    def per_patient(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
            F.count(F.lit(1)).cast("bigint").alias(name)
        )

    links = trial_links(tables["trial_participants"], tables["clinical_trials"])
    out = links.groupBy("patient_id").agg(F.sum("weight").cast("bigint").alias("trial_links"))
    for table, name in [
        ("patients_data", "patient_rows"), ("imaging_results", "images"),
        ("medical_records", "records"), ("lab_results", "labs"),
    ]:
        out = out.join(per_patient(tables[table], name), "patient_id")
    return out


# Where each fact column comes from: (side table, count column of that side).
_FACT_COLUMN_SIDES = {
    "record_id": ("medical_records", "records"),
    "treatment_description": ("medical_records", "records"),
    "admission_date": ("medical_records", "records"),
    "discharge_date": ("medical_records", "records"),
    "imaging_type": ("imaging_results", "images"),
    "test_name": ("lab_results", "labs"),
    "trial_name": (None, "trial_links"),
    "start_date": (None, "trial_links"),
    "end_date": (None, "trial_links"),
    "enrollment_date": (None, "trial_links"),
}
_FACTOR_COLUMNS = ["trial_links", "patient_rows", "images", "records", "labs"]


def fact_rows_by_value(tables: Tables, column: str, factors: DataFrame | None = None) -> DataFrame:
    """Fact rows per value of one fact column, without building the fact: (_value, _fact_rows).

    The fact rows holding value v of a side's column are, per patient, that
    side's rows with v times the product of the patient's other side counts.
    So each side is counted per (patient, value) and joined to one row per
    patient; the work grows with the inputs, not with the fact. Null values
    are kept as their own group.
    """
    factors = factors if factors is not None else patient_factors(tables)
    if column == "patient_id":
        total = reduce(lambda a, b: a * b, [F.col(c) for c in _FACTOR_COLUMNS])
        return factors.select(F.col("patient_id").alias("_value"), total.alias("_fact_rows"))
    table, own = _FACT_COLUMN_SIDES[column]
    if table is None:
        side = trial_links(tables["trial_participants"], tables["clinical_trials"]).groupBy("patient_id", column).agg(
            F.sum("weight").alias("_n")
        )
    else:
        side = tables[table].where(F.col("patient_id").isNotNull()).groupBy("patient_id", column).agg(
            F.count(F.lit(1)).alias("_n")
        )
    others = reduce(lambda a, b: a * b, [F.col(c) for c in _FACTOR_COLUMNS if c != own])
    joined = side.join(factors.select("patient_id", others.alias("_others")), "patient_id")
    return joined.groupBy(F.col(column).alias("_value")).agg(
        F.sum(F.col("_n") * F.col("_others")).cast("bigint").alias("_fact_rows")
    )


def fact_heavy_patients(tables: Tables, top: int = 10) -> DataFrame:
    """The ``top`` patients contributing the most fact rows, ranked 1..top.

    Ties are broken by patient_id ascending. The ranking window runs over the
    ``top`` rows left after the limit only.
    """
    fanout = fact_fanout_by_patient(tables).where(F.col("fact_rows") > 0)
    leaders = fanout.orderBy(F.col("fact_rows").desc(), F.col("patient_id").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("fact_rows").desc(), F.col("patient_id").asc()))
    return leaders.select(rank.cast("int").alias("rank"), "patient_id", "fact_rows")


def fact_with_patient(
    tables: Tables,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """Fact rows joined to patient_dim on patient_id, with the seven patient columns."""
    sides = fact_sides(tables)
    sides.insert(2, (patient_dim(tables["patients_data"]), None))
    names = FACT_SIDE_TABLES[:2] + ["patients_data"] + FACT_SIDE_TABLES[2:]
    combos = balanced_key_join(
        [s for s, _ in sides], "patient_id", [w for _, w in sides],
        key_weights=patient_keys(tables, names),
        rows_per_task=rows_per_task,
    )
    return expand_weighted(combos).select(*FACT_COLUMNS, *PATIENT_DIM_COLUMNS[1:])


# Reports over the star


def star_query(tables: Tables) -> DataFrame:
    """Per trial name and patient gender: distinct patients and admissions in the fact.

    A patient is in the fact when it has an admission, a registration, an
    image, a lab result and an enrolment in a known trial. Distinct counts do
    not depend on the fact's repeated rows, so the question is answered from
    the distinct (patient, trial name), (patient, gender) and (patient,
    record) pairs without building the fact. Every join below pairs a
    patient's few (trial, gender) pairs with its other rows, so none
    multiplies rows; a patient holding many admissions is an input skew that
    adaptive execution splits.
    """

    def ids(df: DataFrame) -> DataFrame:
        return df.where(F.col("patient_id").isNotNull()).select("patient_id").distinct()

    links = trial_links(tables["trial_participants"], tables["clinical_trials"])
    trial_names = links.select("patient_id", "trial_name").distinct()
    genders = tables["patients_data"].where(F.col("patient_id").isNotNull()).select("patient_id", "gender").distinct()
    eligible = (
        trial_names.join(genders, "patient_id")
        .join(ids(tables["imaging_results"]), "patient_id", "left_semi")
        .join(ids(tables["lab_results"]), "patient_id", "left_semi")
    )
    admissions = (
        tables["medical_records"].where(F.col("patient_id").isNotNull()).select("patient_id", "record_id").distinct()
    )
    return eligible.join(admissions, "patient_id").groupBy("trial_name", "gender").agg(
        F.countDistinct("patient_id").cast("bigint").alias("patients"),
        F.countDistinct("record_id").cast("bigint").alias("admissions"),
    )


def trial_enrolment_status(tables: Tables) -> DataFrame:
    """Per trial name and participant status: distinct enrolments and patients in known trials.

    Both sides are reduced to distinct rows first; a trial has few name rows,
    so the join on trial_id does not multiply rows.
    """
    enrolments = tables["trial_participants"].where(F.col("trial_id").isNotNull()).select(
        "trial_id", "participant_status", "participant_id", "patient_id"
    ).distinct()
    names = tables["clinical_trials"].where(F.col("trial_id").isNotNull()).select("trial_id", "trial_name").distinct()
    return enrolments.join(names, "trial_id").groupBy("trial_name", "participant_status").agg(
        F.countDistinct("participant_id").cast("bigint").alias("enrolments"),
        F.countDistinct("patient_id").cast("bigint").alias("patients"),
    )


def star_link_audit(tables: Tables) -> DataFrame:
    """Per fact-to-dimension link: distinct fact values, unmatched, multi-matched, joined rows.

    Fact rows per link value come from ``fact_rows_by_value``, without
    building the fact. All links then share one aggregation of dimension
    values and one join on (link, value), with one row per distinct value
    on each side, so no value can skew the join however often it occurs.
    """
    factors = patient_factors(tables)
    fact_values = None
    for fact_column, _, _ in STAR_LINKS:
        values = fact_rows_by_value(tables, fact_column, factors).where(F.col("_value").isNotNull()).select(
            F.lit(fact_column).alias("_link"), "_value", "_fact_rows"
        )
        fact_values = values if fact_values is None else fact_values.unionByName(values)
    dim_frames = []
    for fact_column, dim_table, dim_column in STAR_LINKS:
        if dim_table == "patient_dim":
            rows = patient_dim(tables["patients_data"])
        else:
            source, columns, _ = KEYED_DIMENSIONS[dim_table]
            rows = distinct_rows(tables[source], columns)
        dim_frames.append(rows.select(F.lit(fact_column).alias("_link"), F.col(dim_column).alias("_value")))
    dim_values = reduce(lambda a, b: a.unionByName(b), dim_frames)
    dim_counts = dim_values.groupBy("_link", "_value").agg(F.count(F.lit(1)).alias("_dim_rows"))
    joined = fact_values.join(dim_counts, ["_link", "_value"], "left")
    per_link = joined.groupBy("_link").agg(
        F.count(F.lit(1)).alias("fact_values"),
        F.count_if(F.col("_dim_rows").isNull()).alias("unmatched"),
        F.count_if(F.col("_dim_rows") > 1).alias("multi"),
        F.sum(F.col("_fact_rows") * F.coalesce(F.col("_dim_rows"), F.lit(0))).alias("joined_rows"),
    )
    links = fact_values.sparkSession.createDataFrame(
        [(c, d) for c, d, _ in STAR_LINKS], "fact_column string, dim_table string"
    )
    # Every link gets its row, also when the fact is empty.
    return F.broadcast(links).join(per_link, links.fact_column == per_link._link, "left").select(
        "fact_column", "dim_table",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("fact_values", "unmatched", "multi", "joined_rows")],
    )


# The join chain of the fact build, with every source column kept.

_RENAMES = {"imaging_results": "imaging_result_id", "lab_results": "lab_result_id"}


def _wide_side(tables: Tables, table: str) -> DataFrame:
    """A source table with the name that its result_id has in the chain."""
    df = tables[table]
    return df.withColumnRenamed("result_id", _RENAMES[table]) if table in _RENAMES else df


def _chain_columns(steps: int) -> list[str]:
    records = SOURCE_COLUMNS["medical_records"]
    cols = ["patient_id"] + [c for c in records if c != "patient_id"]
    cols += PATIENT_DIM_COLUMNS[1:]
    if steps >= 2:
        cols += ["imaging_result_id"] + SOURCE_COLUMNS["imaging_results"][2:]
    if steps >= 3:
        cols += ["lab_result_id"] + SOURCE_COLUMNS["lab_results"][2:]
    if steps >= 4:
        cols += ["participant_id", "trial_id", "enrollment_date", "participant_status"]
    return cols


# Rows of the join chain carry every source column, free-text findings
# included, so a task gets fewer of them than of the narrow fact rows.
CHAIN_ROWS_PER_TASK = 250_000


def join_chain(
    tables: Tables,
    steps: int,
    rows_per_task: int = CHAIN_ROWS_PER_TASK,
) -> DataFrame:
    """The fact build's join chain up to step ``steps`` (1..5), all columns kept.

    1: admissions with their patient rows; 2: with every image of the patient;
    3: with every lab result; 4: with every enrolment; 5: with the enrolment's
    trial, dropping enrolments in unknown trials. Repeated rows pair each time.
    """
    if not 1 <= steps <= 5:
        raise ValueError("steps must be between 1 and 5")
    if steps == 1:
        # A patient has few registration rows, so nothing multiplies.
        return tables["medical_records"].join(tables["patients_data"], "patient_id").select(*_chain_columns(1))
    order = ["medical_records", "patients_data", "imaging_results", "lab_results"][: min(steps, 3) + 1]
    sides = [_wide_side(tables, t) for t in order]
    if steps == 4:
        sides.append(tables["trial_participants"])
    if steps == 5:
        enrolments = tables["trial_participants"].where(F.col("trial_id").isNotNull())
        sides.append(enrolments.join(tables["clinical_trials"], "trial_id"))
    counted: list[str | DataFrame] = order + (["trial_participants"] if steps > 3 else [])
    # Rows this wide are joined as they are; grouping their free text would cost more than repeated rows do.
    rows = balanced_key_join(sides, "patient_id", key_weights=patient_keys(tables, counted), rows_per_task=rows_per_task)
    columns = _chain_columns(steps)
    if steps == 5:
        trial_cols = SOURCE_COLUMNS["clinical_trials"]
        columns = ["trial_id"] + [c for c in columns if c != "trial_id"] + trial_cols[1:]
    return rows.select(*columns)
