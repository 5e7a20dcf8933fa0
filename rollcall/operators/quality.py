"""Health checks of the daily fact table and the incident log.

They expose repeated loads, corrections, re-keyed and orphan ids and hot
entities. Nearly all are aggregations with partial (map-side) aggregation, so a
catch-all entity holding a large share of the rows is collapsed before the
shuffle rather than sent to one task. ``daily_status_duplicates`` sorts whole
rows, and spreads such an entity over tasks by day.
"""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rollcall import config as C
from rollcall.functions.expressions import count_where, starts_with

DAILY_COLUMNS = ("day", "warehouse_id", "entity_id", "status", "excused", "loaded_at")


def daily_status_latest(daily: DataFrame) -> DataFrame:
    """One current row per (entity_id, day): the latest ``loaded_at``.

    Ties on ``loaded_at`` go to the smallest status, then excused flag, then
    warehouse id, NULLs last. The choice is a ``min`` over an ordering struct,
    an aggregate that Spark combines map-side, so however many rows an entity
    has on one day only one per partition reaches the shuffle. Each partition comes
    out in the order of days, so writing it by day needs no further sort. Applying it to
    its own output, or to the input plus its output, returns the same table.
    """
    best = daily.groupBy("day", "entity_id").agg(F.min(latest_first_key()).alias("b"))
    return best.select("day", "b.warehouse_id", "entity_id", "b.status", "b.excused", "b.loaded_at")


def clock_micros(column: str) -> F.Column:
    """Microseconds of a zone-less time since 1970, from its date and clock parts: no session zone can reorder two of them."""
    clock = F.hour(column) * 3600 + F.minute(column) * 60
    seconds = F.datediff(F.to_date(column), F.lit(date(1970, 1, 1))).cast("long") * 86400 + clock
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), column) * 1_000_000).cast("long")


def latest_first_key() -> F.Column:
    """Ordering struct of a daily row: its ``min`` is the latest load, ties broken as in ``daily_status_latest``."""
    s, e, w = F.col("status"), F.col("excused"), F.col("warehouse_id")
    return F.struct(
        (-clock_micros("loaded_at")).alias("k0"),
        s.isNull().alias("k1"), s.alias("status"),
        e.isNull().alias("k2"), e.alias("excused"),
        w.isNull().alias("k3"), w.alias("warehouse_id"),
        F.col("loaded_at").alias("loaded_at"),
    )


def daily_status_duplicates(daily: DataFrame) -> DataFrame:
    """Entity-days with more than one row: rows, distinct whole rows (NULL equal to NULL) and statuses.

    Nearly every row is different, so counts of whole rows would hold next to the whole input in
    memory. The rows of an entity-day are sorted next to each other instead, and each is
    compared with the one before it; only entity-days with several rows are counted.
    """
    n_parts = max(1, int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rest = [c for c in DAILY_COLUMNS if c not in ("entity_id", "day")]
    beside = W.partitionBy("entity_id", "day").orderBy("status", *[c for c in rest if c != "status"])
    before = [F.lag(c).over(beside).alias(f"_{c}") for c in rest]
    rows = daily.repartition(n_parts, "entity_id", "day").select(
        *DAILY_COLUMNS, *before, F.lag(F.lit(True)).over(beside).alias("_before"), F.lead(F.lit(True)).over(beside).alias("_after")
    )
    first = F.col("_before").isNull()
    differs = {c: first | ~F.col(c).eqNullSafe(F.col(f"_{c}")) for c in rest}
    return rows.filter("_before or _after").groupBy("entity_id", "day").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(reduce(or_, differs.values())).alias("distinct_rows"),
        F.count_if(F.col("status").isNotNull() & differs["status"]).alias("statuses"),
    )


def rekeyed_entities(daily: DataFrame) -> DataFrame:
    rows = daily.filter(F.col("warehouse_id").isNotNull())
    out = rows.groupBy("entity_id").agg(
        F.count_distinct("warehouse_id").alias("warehouse_ids"),
        F.min("warehouse_id").alias("min_warehouse_id"),
        F.max("warehouse_id").alias("max_warehouse_id"),
        F.count(F.lit(1)).alias("row_count"),
    )
    return out.filter(F.col("warehouse_ids") > 1)


def orphan_warehouse_ids(daily: DataFrame, entities: DataFrame) -> DataFrame:
    """Non-NULL warehouse ids of the fact table missing from the dimension; aggregated before the anti-join."""
    used = daily.filter(F.col("warehouse_id").isNotNull()).groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("entity_id").alias("entities")
    )
    return used.join(entities.select("warehouse_id"), "warehouse_id", "left_anti")


def monthly_status_counts(daily: DataFrame) -> DataFrame:
    return daily.groupBy(F.trunc("day", "month").alias("month"), "status").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("entity_id").alias("entities")
    )


def approx_daily_attendees(daily: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct attending entities per day (relative SD ``rsd``)."""
    rows = daily.filter(F.col("status").isin(C.PRESENT, C.TARDY))
    return rows.groupBy("day").agg(F.approx_count_distinct("entity_id", rsd).cast("double").alias("attendees"))


def top_entities_by_rows(daily: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` entities with the most rows (ties to the smaller id), with their share of all rows.

    The ranking is a distributed top-k (``TakeOrderedAndProject``). The table's
    total is one global aggregate row appended to the ``n`` winners, so the
    final numbering and division run over ``n + 1`` rows only.
    """
    counts = daily.groupBy("entity_id").agg(F.count(F.lit(1)).alias("row_count"))
    top = counts.orderBy(F.col("row_count").desc(), F.col("entity_id").asc()).limit(n).select(
        "entity_id", "row_count", F.lit(None).cast("long").alias("total")
    )
    total = daily.agg(F.count(F.lit(1)).alias("total")).select(
        F.lit(None).cast("long").alias("entity_id"), F.lit(None).cast("long").alias("row_count"), "total"
    )
    both = top.unionByName(total).withColumn("total", F.max("total").over(W.partitionBy()))
    ranked = both.filter(F.col("entity_id").isNotNull()).withColumn(
        "rank", F.row_number().over(W.orderBy(F.col("row_count").desc(), F.col("entity_id").asc())).cast("int")
    )
    return ranked.select("rank", "entity_id", "row_count", (F.col("row_count") / F.col("total")).alias("share"))


def cohort_overlap(spark: SparkSession, daily: DataFrame, first: date, second: date) -> DataFrame:
    """Entities in both snapshot cohorts, only the first or only the second; absent categories count 0."""
    day = F.col("day")
    flags = daily.filter(day.isin(F.lit(first), F.lit(second))).groupBy("entity_id").agg(
        F.bool_or(day == F.lit(first)).alias("a"), F.bool_or(day == F.lit(second)).alias("b")
    )
    category = (
        F.when(F.col("a") & F.col("b"), F.lit("both"))
        .when(F.col("a"), F.lit("first_only"))
        .otherwise(F.lit("second_only"))
    )
    counts = flags.groupBy(category.alias("category")).agg(F.count(F.lit(1)).alias("entities"))
    names = spark.createDataFrame([("both",), ("first_only",), ("second_only",)], "category string")
    return names.join(counts, "category", "left").select(
        "category", F.coalesce(F.col("entities"), F.lit(0)).cast("long").alias("entities")
    )


def incident_category(kind: str = "kind") -> F.Column:
    return (
        F.when(starts_with(kind, C.REPRIMAND_PREFIX), F.lit("reprimand"))
        .when(starts_with(kind, C.SUSPENSION_PREFIX), F.lit("suspension"))
    )


def incident_kind_counts(incidents: DataFrame) -> DataFrame:
    out = incidents.groupBy("kind").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("entity_id").alias("entities")
    )
    return out.withColumn("category", incident_category())


__all__ = [
    "daily_status_latest", "daily_status_duplicates", "rekeyed_entities", "orphan_warehouse_ids",
    "monthly_status_counts", "approx_daily_attendees", "top_entities_by_rows", "cohort_overlap",
    "incident_kind_counts",
]
