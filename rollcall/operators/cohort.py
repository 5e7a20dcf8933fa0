"""Cohort, label and per-entity feature operators.

Each operator takes input DataFrames and parameters and returns a lazy
DataFrame. Wherever a feature only needs a cohort *filter*, the fact table is
aggregated first (partial aggregation before the shuffle collapses hot
entities such as a catch-all id) and the small per-entity result is then
joined to the cohort; the semi-join never sees the raw fact rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall import config as C
from rollcall.config import Window
from rollcall.functions.expressions import count_where, date_window, rate_half_up, recode, starts_with


def cohort_ids(daily: DataFrame, on: date) -> DataFrame:
    """Distinct entities with a daily row of any status on ``on``.

    Returns ``(entity_id, snapshot_rows)``: ``snapshot_rows`` counts the entity's
    rows that day, which the training table uses to repeat the label as the
    published extract does.
    """
    return (
        daily.filter(F.col("day") == F.lit(on))
        .groupBy("entity_id")
        .agg(F.count(F.lit(1)).alias("snapshot_rows"))
    )


def snapshot_cohort(daily: DataFrame, entities: DataFrame, on: date) -> DataFrame:
    """Distinct (entity_id, warehouse_id) pairs with a row on ``on``, with the external id.

    A NULL warehouse id is its own pair and matches no dimension row.
    """
    pairs = daily.filter(F.col("day") == F.lit(on)).select("entity_id", "warehouse_id").distinct()
    return pairs.join(entities.select("warehouse_id", "external_id"), "warehouse_id", "left").select(
        "entity_id", "warehouse_id", "external_id"
    )


def present_days(daily: DataFrame, window: Window) -> DataFrame:
    """Rows with status exactly ``P`` per entity in ``window``; repeats count each time."""
    return (
        daily.filter(date_window("day", window.start, window.end) & (F.col("status") == C.PRESENT))
        .groupBy("entity_id")
        .agg(F.count(F.lit(1)).alias("present_days"))
    )


def attrition_label(cohort: DataFrame, daily: DataFrame, outcome: Window, min_days: int = 5) -> DataFrame:
    """Did-not-return label per cohort entity: fewer than ``min_days`` present days in ``outcome``.

    Tardy days do not count; an entity with no row in the window has 0 present
    days and is labelled as not returning. ``cohort`` columns pass through.
    """
    counts = present_days(daily, outcome)
    return (
        cohort.join(counts, "entity_id", "left")
        .withColumn("present_days", F.coalesce(F.col("present_days"), F.lit(0)).cast("long"))
        .withColumn("attrited", F.col("present_days") < F.lit(min_days))
    )


def attendance_profile(daily: DataFrame, cohort: DataFrame, window: Window) -> DataFrame:
    """Tardy and unexcused-absence rates per (warehouse_id, entity_id) of the cohort.

    Status and the excused flag are compared as exact text. ``N/A`` and NULL
    statuses are dropped; an absence with a NULL or unrecognised excused flag,
    and any unknown status, counts in neither numerator nor denominator.
    """
    status, excused = F.col("status"), F.col("excused")
    rows = daily.filter(
        date_window("day", window.start, window.end) & ~status.isin(C.NOT_APPLICABLE)
    )
    profile = rows.groupBy("warehouse_id", "entity_id").agg(
        count_where(status == C.PRESENT).alias("present_days"),
        count_where(status == C.TARDY).alias("tardy_days"),
        count_where((status == C.ABSENT) & (excused == C.UNEXCUSED_TEXT)).alias("absent_days"),
        count_where((status == C.ABSENT) & (excused == C.EXCUSED_TEXT)).alias("excused_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    p, t, a, e = (F.col(c) for c in ("present_days", "tardy_days", "absent_days", "excused_days"))
    profile = profile.join(cohort.select("entity_id"), "entity_id", "left_semi")
    return profile.select(
        "warehouse_id",
        "entity_id",
        p.cast("long").alias("present_days"),
        t.cast("long").alias("tardy_days"),
        a.cast("long").alias("absent_days"),
        e.cast("long").alias("excused_days"),
        rate_half_up(t, t + p).alias("tardy_rate"),
        rate_half_up(a, p + t + a + e).alias("absent_rate"),
        "first_day",
        "last_day",
    )


def incident_counts(
    incidents: DataFrame, cohort: DataFrame, reprimands: Window, suspensions: Window
) -> DataFrame:
    """Reprimand and suspension counts per cohort entity, each over its own window.

    One scan of the incident log serves both categories. Kinds are matched by a
    case-sensitive, untrimmed prefix; a NULL day is outside every window.
    """
    kind, day = F.col("kind"), F.col("day")
    is_rep = starts_with(kind, C.REPRIMAND_PREFIX) & date_window(day, reprimands.start, reprimands.end)
    is_sus = starts_with(kind, C.SUSPENSION_PREFIX) & date_window(day, suspensions.start, suspensions.end)
    counts = (
        incidents.filter(is_rep | is_sus)
        .groupBy("entity_id")
        .agg(count_where(is_rep).alias("reprimands"), count_where(is_sus).alias("suspensions"))
    )
    return cohort.select("entity_id").join(counts, "entity_id", "left").select(
        "entity_id",
        F.coalesce(F.col("reprimands"), F.lit(0)).cast("long").alias("reprimands"),
        F.coalesce(F.col("suspensions"), F.lit(0)).cast("long").alias("suspensions"),
    )


ATTRIBUTE_COLUMNS = (
    "entity_id", "gender", "ethnicity", "level", "site", "language_support", "learning_support", "meal_support",
)


def attributes_on(
    demographics: DataFrame, cohort: DataFrame, on: date, mergers: Mapping[str, str] = C.SITE_MERGERS
) -> DataFrame:
    """Demographic rows of cohort entities on ``on``, with site mergers applied.

    Every matching row is kept (an entity at two sites that day appears twice);
    the stored site is kept as ``stored_site`` for rules that need it.
    """
    rows = demographics.filter(F.col("day") == F.lit(on)).join(cohort.select("entity_id"), "entity_id", "left_semi")
    return rows.select(*ATTRIBUTE_COLUMNS, F.col("site").alias("stored_site")).withColumn(
        "site", recode("site", mergers)
    )


def primary_address(contacts: DataFrame, cohort: DataFrame) -> DataFrame:
    """Smallest non-NULL address per cohort entity in code-point order; NULL only if all are NULL."""
    first = contacts.groupBy("entity_id").agg(F.min("address").alias("address"))
    return first.join(cohort.select("entity_id"), "entity_id", "left_semi")


def outlier_flag(runs: DataFrame, year: int) -> DataFrame:
    """One flag per warehouse id from the runs of calendar ``year``: true if any run flagged it.

    The year is a half-open timestamp range so the filter reaches the scan.
    """
    start, end = date(year, 1, 1), date(year + 1, 1, 1)
    run_at = F.col("run_at")
    in_year = (run_at >= F.lit(start).cast("timestamp_ntz")) & (run_at < F.lit(end).cast("timestamp_ntz"))
    return runs.filter(in_year).groupBy("warehouse_id").agg(
        F.bool_or(F.coalesce(F.col("is_outlier"), F.lit(False))).alias("outlier")
    )


def tenure_class(info: DataFrame, cohort: DataFrame, cutoff: date) -> DataFrame:
    """``New`` when the first day is on or after ``cutoff``, else ``Returning`` (NULL included).

    One row per entity_info row of a cohort entity.
    """
    rows = info.join(cohort.select("entity_id"), "entity_id", "left_semi")
    return rows.select(
        "entity_id",
        "first_day",
        F.when(F.col("first_day") >= F.lit(cutoff), F.lit("New")).otherwise(F.lit("Returning")).alias("tenure"),
    )
