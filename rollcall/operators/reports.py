"""Summary reports over the feature tables: retention, absence and flows by site and segment.

Every report is one aggregation over a feature table; grouping treats NULL as
an ordinary value, so NULL sites and segments get their own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rollcall import config as C
from rollcall.functions.expressions import count_where


def _share(num: str, den: str) -> F.Column:
    return (F.col(num) / F.col(den)).cast("double")


def site_retention_summary(train: DataFrame) -> DataFrame:
    """Per site: rows, rows labelled as not returning, their share and the mean absence rate."""
    out = train.groupBy("site").agg(
        F.count(F.lit(1)).alias("row_count"),
        count_where(F.col("attrited")).alias("not_returned"),
        F.avg("absent_rate").alias("mean_absent_rate"),
    )
    return out.select("site", "row_count", "not_returned", _share("not_returned", "row_count").alias("not_returned_share"),
                      "mean_absent_rate")


SEGMENT_DIMENSIONS = ("level", "tenure", "gender", "ethnicity", "meal_support")


def attrition_by_segment(train: DataFrame, dimensions: tuple[str, ...] = SEGMENT_DIMENSIONS) -> DataFrame:
    """Not-return counts per value of each dimension, in one pass over the table.

    Each row is expanded into one (dimension, segment) pair per dimension and
    aggregated once, instead of scanning the table once per dimension.
    """
    pairs = F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("segment")) for d in dimensions
    ])
    rows = train.select(F.explode(pairs).alias("p"), "attrited").select("p.dimension", "p.segment", "attrited")
    out = rows.groupBy("dimension", "segment").agg(
        F.count(F.lit(1)).alias("row_count"), count_where(F.col("attrited")).alias("not_returned")
    )
    return out.withColumn("not_returned_share", _share("not_returned", "row_count"))


def absence_band(rate: str = "absent_rate") -> F.Column:
    """Tenth of the rounded absence rate, 0-9 (a rate of 1 is in band 9).

    The rate carries four decimals, so it is turned into an integer number of
    ten-thousandths first and the band is an exact integer division.
    """
    units = F.round(F.col(rate) * 10000).cast("long")
    return F.least(F.floor(units / 1000), F.lit(9)).cast("int")


def attrition_by_absence_band(train: DataFrame) -> DataFrame:
    out = train.groupBy(absence_band().alias("band")).agg(
        F.count(F.lit(1)).alias("row_count"), count_where(F.col("attrited")).alias("not_returned")
    )
    return out.withColumn("not_returned_share", _share("not_returned", "row_count"))


def _by_period(train: DataFrame, score: DataFrame, columns: list[str]) -> DataFrame:
    return train.select(F.lit("train").alias("period"), *columns).unionByName(
        score.select(F.lit("score").alias("period"), *columns)
    )


def chronic_absence_by_site(train: DataFrame, score: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Per period and site: rows and rows whose absence rate is at least ``threshold``."""
    rows = _by_period(train, score, ["site", "absent_rate"])
    out = rows.groupBy("period", "site").agg(
        F.count(F.lit(1)).alias("row_count"), count_where(F.col("absent_rate") >= threshold).alias("chronic")
    )
    return out.withColumn("chronic_share", _share("chronic", "row_count"))


def incident_rates_by_site(train: DataFrame, score: DataFrame) -> DataFrame:
    rows = _by_period(train, score, ["site", "reprimands", "suspensions"])
    out = rows.groupBy("period", "site").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("reprimands").cast("long").alias("reprimands"),
        F.sum("suspensions").cast("long").alias("suspensions"),
    )
    return out.withColumn("reprimands_per_row", _share("reprimands", "row_count")).withColumn(
        "suspensions_per_row", _share("suspensions", "row_count")
    )


def daily_attendance_by_site(daily: DataFrame, entity_sites: DataFrame, start, end) -> DataFrame:
    """Per (day, site): marked rows (P, T or A) and attended rows (P or T) of the site's entities.

    The fact rows in the window are joined to the entity-site pairs and then
    counted per day and site, which combines before the shuffle.
    """
    status = F.col("status")
    marked = daily.filter(
        F.col("day").between(F.lit(start), F.lit(end)) & status.isin(C.PRESENT, C.TARDY, C.ABSENT)
    ).select("entity_id", "day", "status")
    pairs = entity_sites.select("entity_id", "site").distinct()
    out = marked.join(pairs, "entity_id").groupBy("day", "site").agg(
        F.count(F.lit(1)).alias("marked"), count_where(status.isin(C.PRESENT, C.TARDY)).cast("long").alias("attended")
    )
    return out.withColumn("attended_share", _share("attended", "marked"))


def next_site_flows(score: DataFrame) -> DataFrame:
    out = score.groupBy("site", "next_site").agg(F.count(F.lit(1)).alias("row_count"))
    return out.withColumn(
        "leaving", F.coalesce(F.col("next_site").startswith(C.LEAVING_PREFIX), F.lit(False))
    )


def placement_status_by_site(placements: DataFrame) -> DataFrame:
    return placements.groupBy("site", "form_status").agg(
        F.count(F.lit(1)).alias("row_count"),
        count_where(F.col("projected_site").isNull()).alias("no_projection"),
        F.count_distinct("entity_id").alias("entities"),
    )


def commute_band_by_site(enriched_score: DataFrame) -> DataFrame:
    """Per site and commute band: rows and their share of the site's rows.

    The share's denominator is a window over the already aggregated rows
    (sites x seven bands), never over the entity rows.
    """
    out = enriched_score.groupBy("site", "commute", "commute_bin").agg(F.count(F.lit(1)).alias("row_count"))
    total = F.sum("row_count").over(W.partitionBy("site"))
    return out.withColumn("share", (F.col("row_count") / total).cast("double"))


def present_days_histogram(label: DataFrame, cap: int = 20) -> DataFrame:
    return label.groupBy(F.least(F.col("present_days"), F.lit(cap)).cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("entities")
    )


def label_threshold_sweep(label: DataFrame, lowest: int = 1, highest: int = 10) -> DataFrame:
    """Share labelled as not returning for each minimum of present days in ``lowest..highest``.

    Entities are first counted per present-days value (capped at ``highest``);
    each of those few rows is then expanded over the thresholds and summed.
    """
    hist = label.groupBy(F.least(F.col("present_days"), F.lit(highest)).alias("pd")).agg(
        F.count(F.lit(1)).alias("n")
    )
    expanded = hist.select("pd", "n", F.explode(F.sequence(F.lit(lowest), F.lit(highest))).alias("min_days"))
    out = expanded.groupBy("min_days").agg(
        F.sum("n").cast("long").alias("cohort"),
        F.sum(F.when(F.col("pd") < F.col("min_days"), F.col("n")).otherwise(F.lit(0))).cast("long").alias("not_returned"),
    )
    return out.select(F.col("min_days").cast("int"), "cohort", "not_returned",
                      _share("not_returned", "cohort").alias("share"))


def absence_rate_quantiles_by_site(train: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the absence rate per site.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a
    large site is summarised with partial aggregation rather than sorted in one task.
    """
    q = F.percentile_approx("absent_rate", [0.5, 0.9], accuracy)
    out = train.groupBy("site").agg(F.count(F.lit(1)).alias("row_count"), q.alias("q"))
    return out.select("site", "row_count", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def calibration_table(scored: DataFrame, prob: str = "predicted_prob", outcome: str = "y",
                      bins: int = 10) -> DataFrame:
    """Reliability of predicted probabilities: per bin of width ``1 / bins``, the rows, the mean
    predicted probability and the observed share of positive outcomes.

    Bin ``b`` holds ``b / bins <= p < (b + 1) / bins``; ``p = 1`` falls in the last bin. Rows
    with a NULL or NaN probability or a NULL outcome are left out. One grouped aggregate,
    combined map-side, so it scales with the rows and yields at most ``bins`` rows.
    """
    p, y = F.col(prob).cast("double"), F.col(outcome).cast("double")
    usable = scored.filter(p.isNotNull() & ~F.isnan(p) & y.isNotNull())
    b = F.least(F.floor(p * F.lit(bins)), F.lit(bins - 1)).cast("int")
    out = usable.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(p).alias("mean_predicted"), F.avg(y).alias("observed_rate")
    )
    return out.select(
        "bin",
        (F.col("bin") / F.lit(bins)).alias("low"),
        ((F.col("bin") + 1) / F.lit(bins)).alias("high"),
        F.col("rows").cast("long").alias("rows"),
        "mean_predicted",
        "observed_rate",
    )
