"""Who was where on which day: sites as of a day, unchanged stretches of demographics, and runs of absent days."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall import config as C
from rollcall.functions.expressions import count_where, recode
from rollcall.operators.quality import daily_status_latest

ATTRIBUTES = ("gender", "ethnicity", "level", "site", "language_support", "learning_support", "meal_support")


def sites_by_day(demographics: DataFrame, mergers: Mapping[str, str] = C.SITE_MERGERS) -> DataFrame:
    """``entity_id, day, site``: the smallest site of each entity on every day that names one, site mergers applied."""
    known = demographics.filter(F.col("site").isNotNull())
    return known.groupBy("entity_id", "day").agg(F.min(recode("site", mergers)).alias("site"))


def with_site(rows: DataFrame, demographics: DataFrame) -> DataFrame:
    """``rows`` with the entity's site on their ``day``, and ``as_of``, the day from which it is known.

    It is the site of the latest day, not after the row's, that names one; both are NULL
    without such a day. An entity's days, one for each snapshot, travel as one value, so
    that an entity with very many rows can be spread over several tasks.
    """
    known = sites_by_day(demographics).groupBy("entity_id").agg(F.collect_list(F.struct("day", "site")).alias("_known"))
    found = rows.join(known, "entity_id", "left").withColumn("_latest", F.array_max(F.filter("_known", lambda k: k["day"] <= F.col("day"))))
    return found.withColumns({"as_of": F.col("_latest.day"), "site": F.col("_latest.site")}).drop("_known", "_latest")


def site_at_incident(incidents: DataFrame, demographics: DataFrame) -> DataFrame:
    """Each incident once, with the site that its entity attended at the time."""
    return with_site(incidents.dropDuplicates(["incident_id"]), demographics).select("incident_id", "entity_id", "kind", "day", "as_of", "site")


def demographic_history(demographics: DataFrame) -> DataFrame:
    """One row for each entity and stretch of days on which no attribute changes.

    Several rows of a day count as one with the smallest known values. An attribute
    that no row of a day knows keeps its earlier value. Days without a row don't end
    a stretch; it is valid until the day before the next one.
    """
    in_order = Window.partitionBy("entity_id").orderBy("day")
    days = demographics.groupBy("entity_id", "day").agg(*(F.min(c).alias(c) for c in ATTRIBUTES))
    days = days.select("entity_id", "day", F.struct(*(F.last(c, ignorenulls=True).over(in_order).alias(c) for c in ATTRIBUTES)).alias("now"))
    before = F.lag("now").over(in_order)
    changed = (F.row_number().over(in_order) == 1) | ~before.eqNullSafe(F.col("now"))
    runs = days.withColumn("changed", changed).withColumn("run", F.count_if("changed").over(in_order))
    runs = runs.groupBy("entity_id", "run").agg(F.min("day").alias("valid_from"), F.max("day").alias("last_seen"), F.first("now").alias("now"))
    valid_to = F.date_sub(F.lead("valid_from").over(Window.partitionBy("entity_id").orderBy("valid_from")), 1)
    return runs.select("entity_id", "valid_from", valid_to.alias("valid_to"), "last_seen", "now.*")


def absence_spells(daily: DataFrame, periods: Mapping[str, C.Window]) -> DataFrame:
    """Runs of absent days of each entity within a period, and the day on which it was back.

    Days without a row, or with another status, neither end a run nor count in it.
    """
    period = F.coalesce(*(F.when(F.col("day").between(F.lit(w.start), F.lit(w.end)), F.lit(name)) for name, w in periods.items()))
    rows = daily_status_latest(daily.filter(period.isNotNull())).filter(F.col("status").isin(C.PRESENT, C.TARDY, C.ABSENT))
    absent = F.col("status") == C.ABSENT
    marks = rows.select("entity_id", period.alias("period"), "day", absent.alias("absent"), (F.col("excused") == C.UNEXCUSED_TEXT).alias("unexcused"))
    # these narrow rows shrink so much in a shuffle that adaptive execution would merge too many into one sort
    n_parts = max(1, int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    in_order = Window.partitionBy("entity_id", "period").orderBy("day")
    # a run and the attended day that ends it have as many attended days before them
    run = F.count_if(~F.col("absent")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = marks.repartition(n_parts, "entity_id", "period").withColumns({"run": run, "after_absence": F.lag("absent").over(in_order)})
    absent_day = F.when(F.col("absent"), F.col("day"))
    # most days are attended and end no run; they are left out before runs are gathered in memory
    runs = numbered.filter("absent or after_absence").groupBy("period", "entity_id", "run").agg(
        F.min(absent_day).alias("first_day"), F.max(absent_day).alias("last_day"), F.count(absent_day).alias("absent_days"),
        count_where(F.col("absent") & F.col("unexcused")).alias("unexcused_days"), F.min(F.when(~F.col("absent"), F.col("day"))).alias("back_on"),
    )
    return runs.filter("absent_days > 0").drop("run")
