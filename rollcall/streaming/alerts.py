"""Days on which a site's attendance falls clearly below its usual level, as daily loads arrive.

The stream keeps two counts for each site and day, which later loads and corrections
adjust. There are few of them however many entities there are, so the alerts are
worked out anew after each batch, and may also be withdrawn.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall import config as C
from rollcall.operators.history import with_site
from rollcall.streaming.attendance import daily_source, follow_loads
from rollcall.streaming.state import BucketedTable

COUNTS = "site string, day date, marked long, attended long"


def low_attendance(counts: DataFrame, usual_days: int = 20, deviations: float = 3.0) -> DataFrame:
    """School days of each site with an attendance more than ``deviations`` standard errors below that of the ``usual_days`` before.

    ``counts`` has the ``marked`` and ``attended`` entities for each site and day. Days with
    less than half the marked entities of the site's busiest day are no school days.
    """
    busiest = F.max("marked").over(Window.partitionBy("site"))
    school_days = counts.withColumn("busiest", busiest).filter((F.col("marked") > 0) & (2 * F.col("marked") >= F.col("busiest")))
    before = Window.partitionBy("site").orderBy("day").rowsBetween(-usual_days, -1)
    usual = F.sum("attended").over(before) / F.sum("marked").over(before)
    rated = school_days.select("site", "day", "marked", "attended", (F.col("attended") / F.col("marked")).alias("attended_share"), usual.alias("usual_share"), F.count("day").over(before).alias("days"))
    error = F.sqrt(F.col("usual_share") * (1 - F.col("usual_share")) / F.col("marked"))
    return rated.filter((F.col("days") == usual_days) & (F.col("attended_share") < F.col("usual_share") - deviations * error)).drop("days")


class SiteDays(BucketedTable):
    """Marked and attended entities for each site and day, and the alerts that follow from them."""

    def __init__(self, spark: SparkSession, root: str, demographics: DataFrame):
        super().__init__(spark, f"{root}/site-days", COUNTS, buckets=1, keys=("site", "day"))
        self.demographics = demographics
        self.alerts = f"{root}/alerts"

    def count(self, changed: DataFrame, batch_id: int) -> None:
        """Count the changed days of entities at their sites, and write the alerts as they are after this batch.

        Only what a day changes in the counts travels to the join with the sites, and days that change
        nothing, like repeated loads, do not.
        """
        marked = lambda row: F.coalesce(F.col(f"{row}.status").isin(C.PRESENT, C.TARDY, C.ABSENT), F.lit(False)).cast("long")
        attended = lambda row: F.coalesce(F.col(f"{row}.status").isin(C.PRESENT, C.TARDY), F.lit(False)).cast("long")
        changes = changed.select("entity_id", "day", (marked("new") - marked("old")).alias("marked"), (attended("new") - attended("old")).alias("attended"))
        rows = with_site(changes.filter("marked <> 0 or attended <> 0"), self.demographics).filter("site is not null")
        deltas = rows.groupBy("site", "day").agg(F.sum("marked").alias("marked"), F.sum("attended").alias("attended"))

        def total(column: str) -> Column:
            return (F.coalesce(F.col(f"old.{column}"), F.lit(0)) + F.coalesce(F.col(f"new.{column}"), F.lit(0))).alias(column)

        deltas.persist(StorageLevel.MEMORY_AND_DISK)  # the update reads them twice
        try:
            self.update(deltas, [total("marked"), total("attended")], batch_id)
        finally:
            deltas.unpersist()
        low_attendance(self.read(before=batch_id + 1)).write.mode("overwrite").parquet(f"{self.alerts}/v={batch_id}")

    def result(self) -> DataFrame:
        """The alerts after the latest batch."""
        done = self.versions()
        return self.spark.read.parquet(f"{self.alerts}/v={done[-1]}") if done else low_attendance(self.read())


def attendance_alerts(spark: SparkSession, root: str, state_dir: str, demographics: DataFrame, window: C.Window = C.SECOND_YEAR, files_per_batch: int | None = None) -> DataFrame:
    """Read the daily loads that have arrived under ``root`` since the last call with this ``state_dir``; returns the alerts."""
    source, glob = daily_source(spark, root)
    table = SiteDays(spark, state_dir, demographics)
    follow_loads(spark, source, state_dir, window.start, window.end, table.count, glob=glob, files_per_batch=files_per_batch)
    return table.result()
