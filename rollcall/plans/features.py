"""Per-entity feature tables of a period, and their enrichment.

``training_table`` and ``scoring_table`` share one builder: the attendance
summary is the spine, and the per-entity parts (outlier flag, incident counts,
snapshot attributes, address, tenure, label or next site and level) are left
joined onto it. All parts but the outlier flag join on ``entity_id``, so after
one exchange on that key the joins reuse the same hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall import config as C
from rollcall.config import Period
from rollcall.operators import cohort as K
from rollcall.operators import enrich as E
from rollcall.operators import transitions as X
from rollcall.operators.rows import repeat_rows
from rollcall.sources.tables import Inputs, load_commutes

TRAINING_COLUMNS = (
    "entity_id", "tenure", "gender", "ethnicity", "level", "site", "address", "tardy_rate", "absent_rate",
    "reprimands", "suspensions", "language_support", "learning_support", "meal_support", "outlier", "attrited",
)
SCORING_COLUMNS = (
    "entity_id", "gender", "ethnicity", "level", "next_level", "site", "next_site", "address", "tardy_rate",
    "absent_rate", "reprimands", "suspensions", "language_support", "learning_support", "meal_support", "outlier",
    "tenure",
)
ENRICHMENT_COLUMNS = ("commute_bin", "commute", "area", "area_incidents")


def _keep_levels(df: DataFrame) -> DataFrame:
    """Drop the terminal level; a NULL level is dropped too (no demographics row that day)."""
    return df.filter(F.col("level") != C.TERMINAL_LEVEL)


def _feature_spine(inputs: Inputs, period: Period) -> tuple[DataFrame, DataFrame]:
    """Attendance summary joined with outlier flag, incidents, attributes and address.

    Returns ``(features, cohort)``; ``cohort`` is :func:`cohort_ids` of the period.
    The cohort reads one day of the fact table; equal parts of the plan share their exchanges.
    """
    daily = inputs["daily_status"]
    cohort = K.cohort_ids(daily, period.snapshot)
    profile = K.attendance_profile(daily, cohort, period.attendance)
    outliers = K.outlier_flag(inputs["outlier_runs"], period.outlier_year)
    incidents = K.incident_counts(inputs["incidents"], cohort, period.reprimands, period.suspensions)
    attributes = K.attributes_on(inputs["demographics"], cohort, period.snapshot)
    address = K.primary_address(inputs["contacts"], cohort)

    features = (
        profile.drop("first_day", "last_day")
        .join(outliers, "warehouse_id", "left")
        .withColumn("outlier", F.coalesce(F.col("outlier"), F.lit(False)))
        .join(incidents, "entity_id", "left")
    )
    # Snapshot demographics may repeat an entity; every other part has one row per key.
    features = (
        features.join(attributes, "entity_id", "left")
        .join(address, "entity_id", "left")
        .withColumn("reprimands", F.coalesce(F.col("reprimands"), F.lit(0)).cast("long"))
        .withColumn("suspensions", F.coalesce(F.col("suspensions"), F.lit(0)).cast("long"))
    )
    return _keep_levels(features), cohort


def training_table(inputs: Inputs, period: Period = C.TRAIN_PERIOD, outcomes: str = "daily_status") -> DataFrame:
    """Labelled feature table of ``period``; ``outcomes`` names the daily table that holds its outcome window.

    The label is repeated once per daily row of the entity on the snapshot day,
    as the published extract joins it through the raw snapshot rows; the
    repetition is a local, chunked ``explode`` after the level filter, not a
    join against the fact rows, so a hot entity never becomes a skewed join key.
    """
    if period.outcome is None:
        raise ValueError("a training period needs an outcome window")
    features, cohort = _feature_spine(inputs, period)
    label = K.attrition_label(cohort, inputs[outcomes], period.outcome, period.min_present_days)
    if period.tenure_cutoff is None:
        info = inputs["entity_info"].select("entity_id", "tenure")
        out = features.join(label.select("entity_id", "attrited", "snapshot_rows"), "entity_id", "left").join(info, "entity_id", "left")
        return repeat_rows(out, "snapshot_rows").select(*TRAINING_COLUMNS)
    tenure = K.tenure_class(inputs["entity_info"], cohort, period.tenure_cutoff).select("entity_id", "first_day")
    labelled = features.join(label.select("entity_id", "attrited", "snapshot_rows"), "entity_id", "left")
    out = (
        labelled.join(tenure, "entity_id", "left")
        .withColumn(
            "tenure",
            F.when(F.col("first_day") >= F.lit(period.tenure_cutoff), F.lit("New")).otherwise(F.lit("Returning")),
        )
    )
    return repeat_rows(out, "snapshot_rows").select(*TRAINING_COLUMNS)


def scoring_table(inputs: Inputs, period: Period = C.SCORE_PERIOD) -> DataFrame:
    """Unlabelled feature table of ``period`` with each entity's next site and next level.

    Tenure is the stored value. Every movement and placement match repeats the row.
    """
    features, cohort = _feature_spine(inputs, period)
    info = inputs["entity_info"].join(cohort.select("entity_id"), "entity_id", "left_semi").select(
        "entity_id", "tenure"
    )
    site_areas = inputs["site_areas"]
    placements = X.normalize_placements(inputs["placements"], site_areas)
    movements = X.normalize_movements(inputs["movements"], site_areas)
    out = X.next_site(features, placements, movements, current="stored_site")
    out = out.withColumn("next_level", X.next_level("_next_level", "level"))
    out = out.join(info, "entity_id", "left")
    return out.select(*SCORING_COLUMNS)


def commute_table(inputs: Inputs) -> DataFrame:
    loaded, _ = load_commutes(inputs["commutes"])
    return E.commute_feature(loaded)


def area_table(inputs: Inputs, report: str = C.AREA_REPORT, excluded: str = C.AREA_EXCLUDED_KIND) -> DataFrame:
    return E.area_exposure(inputs["site_areas"], inputs["area_incidents"], report, excluded)


def enrich(df: DataFrame, inputs: Inputs, report: str = C.AREA_REPORT) -> DataFrame:
    """Attach the commute bin and label, then the current site's area and its incident count."""
    out = E.attach_commute(df, commute_table(inputs))
    out = E.attach_area(out, area_table(inputs, report))
    return out.select(*df.columns, *ENRICHMENT_COLUMNS)


def enriched_training_table(inputs: Inputs, period: Period = C.TRAIN_PERIOD, report: str = C.AREA_REPORT) -> DataFrame:
    return enrich(training_table(inputs, period), inputs, report)


def enriched_scoring_table(inputs: Inputs, period: Period = C.SCORE_PERIOD, report: str = C.AREA_REPORT) -> DataFrame:
    return enrich(scoring_table(inputs, period), inputs, report)


def next_site_table(inputs: Inputs, period: Period = C.SCORE_PERIOD) -> DataFrame:
    """Snapshot demographics rows of the cohort with their next site (site as stored)."""
    cohort = K.cohort_ids(inputs["daily_status"], period.snapshot)
    base = inputs["demographics"].filter(F.col("day") == F.lit(period.snapshot)).join(
        cohort.select("entity_id"), "entity_id", "left_semi"
    ).select("entity_id", "site")
    site_areas = inputs["site_areas"]
    out = X.next_site(
        base,
        X.normalize_placements(inputs["placements"], site_areas),
        X.normalize_movements(inputs["movements"], site_areas),
        current="site",
    )
    return out.select("entity_id", "site", "next_site")


def next_level_table(inputs: Inputs, period: Period = C.SCORE_PERIOD) -> DataFrame:
    """Snapshot demographics rows of the cohort with their next level."""
    cohort = K.cohort_ids(inputs["daily_status"], period.snapshot)
    base = inputs["demographics"].filter(F.col("day") == F.lit(period.snapshot)).join(
        cohort.select("entity_id"), "entity_id", "left_semi"
    ).select("entity_id", "level")
    moves = inputs["movements"].select("entity_id", F.col("next_level").alias("_next_level"))
    out = base.join(moves, "entity_id", "left")
    return out.select("entity_id", "level", X.next_level("_next_level", "level").alias("next_level"))


__all__ = [
    "training_table", "scoring_table", "enriched_training_table", "enriched_scoring_table", "enrich",
    "next_site_table", "next_level_table",
]
