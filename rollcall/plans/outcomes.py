"""What became of the second period's entities, once the next period's daily rows are there.

They check the published risks against the actual outcome, label the second
period for training again, and find entities that left during a year.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall import config as C
from rollcall.functions.expressions import recode
from rollcall.model.posterior import ranked
from rollcall.operators.cohort import present_days
from rollcall.operators.history import sites_by_day
from rollcall.plans import features as P
from rollcall.sources.tables import Inputs

SEGMENTS = ("gender", "ethnicity", "language_support", "learning_support", "meal_support")


def with_outcome(rows: DataFrame, next_daily: DataFrame, outcome: C.Window = C.SECOND_OUTCOME, least: int = 5) -> DataFrame:
    """``rows`` with ``not_returned``: whether the entity has fewer than ``least`` present days in ``outcome``."""
    counts = present_days(next_daily, outcome).withColumnRenamed("present_days", "_days")
    return rows.join(counts, "entity_id", "left").withColumn("not_returned", F.coalesce("_days", F.lit(0)) < least).drop("_days")


def risk_outcome_check(labelled: DataFrame) -> DataFrame:
    """Brier score and AUC of ``predicted_prob`` against ``not_returned``, in one row.

    The AUC comes from ranks over range-partitioned rows; ties share their mean rank.
    """
    p, left = F.col("predicted_prob"), F.col("not_returned").cast("long")
    rows = labelled.select("predicted_prob", left.alias("y"))
    scored = rows.filter(p.isNotNull())
    ranks = ranked(scored.withColumn("key", F.lit("all")), "key", "predicted_prob").groupBy(F.col("value").alias("predicted_prob"))
    ranks = ranks.agg(((F.min("rank") + F.max("rank")) / 2).alias("rank"))
    leavers = scored.groupBy("predicted_prob").agg(F.sum("y").alias("leavers"))
    rank_sum = leavers.join(ranks, "predicted_prob").agg(F.sum(F.col("leavers") * F.col("rank")).alias("rank_sum"))
    totals = rows.agg(
        F.count(F.lit(1)).alias("row_count"), F.count(p).alias("scored"),
        F.coalesce(F.sum(F.when(p.isNotNull(), F.col("y"))), F.lit(0)).alias("not_returned"),
        F.avg(F.when(p.isNotNull(), F.col("y"))).alias("not_returned_share"),
        F.avg(p).alias("mean_prob"), F.avg((p - F.col("y")) ** 2).alias("brier"),
    )
    n = F.col("not_returned").cast("double")
    pairs = n * (F.col("scored") - n)
    auc = F.when(pairs > 0, (F.col("rank_sum") - n * (n + 1) / 2) / F.when(pairs > 0, pairs))
    # two tables of one row each
    return totals.withColumn("_one", F.lit(1)).join(rank_sum.withColumn("_one", F.lit(1)), "_one").withColumn("auc", auc).drop("_one", "rank_sum")


def risk_fairness_check(labelled: DataFrame, dimensions: tuple[str, ...] = SEGMENTS) -> DataFrame:
    """Predicted against actual not-return shares for every value of each dimension, NULL included."""
    p, left = F.col("predicted_prob"), F.col("not_returned")
    pairs = F.explode(F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("segment")) for d in dimensions)))
    rows = labelled.filter(p.isNotNull()).select(pairs.alias("s"), "predicted_prob", "not_returned")
    out = rows.groupBy(F.col("s.dimension").alias("dimension"), F.col("s.segment").alias("segment")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(left).alias("not_returned"), F.avg(p).alias("mean_prob"),
        F.avg(F.when(left, p)).alias("mean_prob_left"), F.avg(F.when(~left, p)).alias("mean_prob_returned"),
    )
    share = F.col("not_returned") / F.col("row_count")
    return out.select("dimension", "segment", "row_count", "not_returned", share.alias("not_returned_share"), "mean_prob", "mean_prob_left", "mean_prob_returned")


def retraining_table(inputs: Inputs, first_report: str = "2q-2022", second_report: str = "2q-2023") -> DataFrame:
    """Labelled, enriched rows of both periods, each with its own period's area report."""
    first = P.enriched_training_table(inputs, C.TRAIN_PERIOD, first_report)
    second = P.enrich(P.training_table(inputs, C.RETRAIN_PERIOD, "daily_status_next"), inputs, second_report)
    return first.select(F.lit("first").alias("period"), "*").union(second.select(F.lit("second").alias("period"), "*"))


def midyear_leavers(daily: DataFrame, next_daily: DataFrame, demographics: DataFrame, period: C.Period, least: int = 5) -> DataFrame:
    """Entities that attended in ``period`` but have no row on its snapshot day.

    With their latest site, and whether they came back in the outcome window,
    whose rows ``next_daily`` holds.
    """
    year = F.col("day").between(F.lit(period.attendance.start), F.lit(period.snapshot))
    attended = F.when(F.col("status").isin(C.PRESENT, C.TARDY), F.col("day"))
    spans = daily.filter(year).groupBy("entity_id").agg(
        F.min(attended).alias("first_attended"), F.max(attended).alias("last_attended"),
        F.count_distinct(attended).alias("attended_days"), F.max("day").alias("last_row"),
    )
    gone = spans.filter(F.col("first_attended").isNotNull() & (F.col("last_row") < F.lit(period.snapshot)))
    sites = demographics.filter(year).groupBy("entity_id", "day").agg(F.min(recode("site", C.SITE_MERGERS)).alias("site"))
    sites = sites.groupBy("entity_id").agg(F.max_by("site", "day").alias("site"))
    found = with_outcome(gone.join(sites, "entity_id", "left"), next_daily, period.outcome, least)
    return found.select("entity_id", "site", "first_attended", "last_attended", "attended_days", (~F.col("not_returned")).alias("came_back"))


def leaving_curve(daily: DataFrame, demographics: DataFrame, enrolled_from: date, terminal: str = C.TERMINAL_LEVEL) -> DataFrame:
    """Share of each site's entities that still attend after a number of days (a Kaplan-Meier estimate).

    An entity's time runs from its first to its last attended day. It left, unless it has a
    row on or after ``enrolled_from`` or was in the last level when last seen; it then counts
    as attending for as long as it is known. Its site is the first known one.
    """
    attended = F.when(F.col("status").isin(C.PRESENT, C.TARDY), F.col("day"))
    spans = daily.groupBy("entity_id").agg(F.min(attended).alias("first"), F.max(attended).alias("last"), F.max("day").alias("last_row")).filter("first is not null")
    levels = demographics.groupBy("entity_id", "day").agg(F.bool_or(F.col("level").eqNullSafe(F.lit(terminal))).alias("ended"))
    graduated = levels.groupBy("entity_id").agg(F.max_by("ended", "day").alias("graduated"))
    sites = sites_by_day(demographics).groupBy("entity_id").agg(F.min_by("site", "day").alias("site"))
    left = (F.col("last_row") < F.lit(enrolled_from)) & ~F.coalesce("graduated", F.lit(False))
    known = spans.join(graduated, "entity_id", "left").join(sites, "entity_id", "left")
    times = known.groupBy("site", F.datediff("last", "first").cast("long").alias("days")).agg(F.count(F.lit(1)).alias("n"), F.count_if(left).alias("leavers"))
    # a row for each site and number of days
    longer = Window.partitionBy("site").orderBy(F.desc("days"))
    times = times.withColumn("at_risk", F.sum("n").over(longer)).filter("leavers > 0")
    share = F.product(1 - F.col("leavers") / F.col("at_risk")).over(Window.partitionBy("site").orderBy("days"))
    return times.select("site", "days", "at_risk", "leavers", share.alias("attending_share"))
