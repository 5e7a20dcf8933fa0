"""Enrichment features and site bookkeeping between the two periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall import config as C
from rollcall.functions.expressions import bin_right_closed, label_bins


def commute_feature(commutes: DataFrame) -> DataFrame:
    """Commute bin 1-7 and its label per commute row.

    The time is the transit time when known (neither NULL nor NaN), else the
    walking time; bins are right-closed ten-minute steps and an unknown,
    non-positive or absurd time falls into the last bin.
    """
    transit, walking = F.col("transit_seconds"), F.col("walking_seconds")
    t = F.when(transit.isNotNull() & ~F.isnan(transit), transit).otherwise(walking)
    b = bin_right_closed(t, C.COMMUTE_STEP_SECONDS, C.COMMUTE_BINS, C.COMMUTE_MAX_SECONDS, C.COMMUTE_FALLBACK_BIN)
    return commutes.select("entity_id", b.alias("commute_bin")).withColumn(
        "commute", label_bins("commute_bin", C.COMMUTE_LABELS)
    )


def attach_commute(df: DataFrame, commute: DataFrame) -> DataFrame:
    """Left-join the commute feature on entity id; no match gives the fallback bin and label."""
    out = df.join(commute, "entity_id", "left")
    return out.withColumn(
        "commute_bin", F.coalesce(F.col("commute_bin"), F.lit(C.COMMUTE_FALLBACK_BIN)).cast("int")
    ).withColumn("commute", F.coalesce(F.col("commute"), F.lit(C.COMMUTE_LABELS[-1])))


def area_incident_counts(area_incidents: DataFrame, excluded_kind: str = C.AREA_EXCLUDED_KIND) -> DataFrame:
    """Incidents per (report, area), leaving out one kind by exact text; NULL kinds count."""
    rows = area_incidents.filter(F.col("area").isNotNull() & ~F.col("kind").eqNullSafe(excluded_kind))
    return rows.groupBy("report", "area").agg(F.count(F.lit(1)).alias("incidents"))


def area_exposure(
    site_areas: DataFrame,
    area_incidents: DataFrame,
    report: str = C.AREA_REPORT,
    excluded_kind: str = C.AREA_EXCLUDED_KIND,
) -> DataFrame:
    """Per crosswalk site: its area and the area's counted incidents in ``report``.

    ``area_incidents`` is NULL for a NULL area or an area with no counted rows.
    """
    counts = (
        area_incident_counts(area_incidents.filter(F.col("report") == report), excluded_kind)
        .select("area", F.col("incidents").alias("area_incidents"))
    )
    return site_areas.select("site", "area").join(counts, "area", "left").select(
        "site", "area", "area_incidents"
    )


def attach_area(df: DataFrame, exposure: DataFrame, site: str = "site") -> DataFrame:
    """Left-join area and area incident count on the exact site text.

    ``exposure`` has one row per crosswalk site.
    """
    e = exposure.select(F.col("site").alias("_area_site"), "area", "area_incidents")
    return df.join(e, df[site] == e["_area_site"], "left").drop("_area_site")


def harmonize_levels(train: DataFrame, score: DataFrame, col: str = "site", other: str = C.OTHER_SITE) -> DataFrame:
    """Model level per period and value: values found in both tables keep their code, others become ``other``.

    Values are compared exactly with NULL equal to NULL, which grouping gives for free.
    """
    tagged = train.select(F.col(col).alias("site"), F.lit(True).alias("_a"), F.lit(False).alias("_b")).unionByName(
        score.select(F.col(col).alias("site"), F.lit(False).alias("_a"), F.lit(True).alias("_b"))
    )
    sets = tagged.groupBy("site").agg(F.bool_or("_a").alias("in_a"), F.bool_or("_b").alias("in_b"))
    periods = F.filter(
        F.array(
            F.when(F.col("in_a"), F.lit("train")),
            F.when(F.col("in_b"), F.lit("score")),
        ),
        lambda x: x.isNotNull(),
    )
    model = F.when(F.col("in_a") & F.col("in_b"), F.col("site")).otherwise(F.lit(other))
    return sets.select(F.explode(periods).alias("period"), "site", model.alias("model_site"))


def site_level_difference(train: DataFrame, score: DataFrame, col: str = "site") -> DataFrame:
    """Values present in only one table: ``closed`` (training only) or ``opened`` (scoring only),
    with that table's row count for the value.
    """
    tagged = train.select(F.col(col).alias("site"), F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        score.select(F.col(col).alias("site"), F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    )
    counts = tagged.groupBy("site").agg(F.sum("_a").alias("a"), F.sum("_b").alias("b"))
    return counts.filter((F.col("a") == 0) | (F.col("b") == 0)).select(
        "site",
        F.when(F.col("b") == 0, F.lit("closed")).otherwise(F.lit("opened")).alias("change"),
        F.greatest("a", "b").cast("long").alias("row_count"),
    )


def unmapped_sites(df: DataFrame, site_areas: DataFrame, col: str = "site") -> DataFrame:
    """Site values of ``df`` (NULL included) with no crosswalk row carrying a non-NULL area."""
    counts = df.groupBy(F.col(col).alias("site")).agg(F.count(F.lit(1)).alias("row_count"))
    mapped = site_areas.filter(F.col("area").isNotNull()).select(F.col("site").alias("_s"))
    return counts.join(mapped, counts["site"].eqNullSafe(mapped["_s"]), "left_anti")
