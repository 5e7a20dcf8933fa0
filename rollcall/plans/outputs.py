"""Jobs that write tables: features with a report of their inputs, merged daily rows, corrected risks, histories, and loaded commutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.history import demographic_history
from rollcall.operators.quality import daily_status_latest
from rollcall.plans import features as P
from rollcall.plans import outcomes
from rollcall.plans.calibration import recalibrated, reliability_table
from rollcall.sources.schemas import INPUT_TABLES
from rollcall.sources.storage import existing, written
from rollcall.sources.tables import Inputs, load_commutes, profile_inputs, write_table


def write_feature_tables(inputs: Inputs, folder: str) -> DataFrame:
    """Write the training and scoring tables under ``folder``; returns each input's row count and columns."""
    write_table(P.training_table(inputs), f"{folder}/training_table")
    write_table(P.scoring_table(inputs), f"{folder}/scoring_table")
    return profile_inputs({name: inputs[name] for name in INPUT_TABLES})


def write_retraining_table(inputs: Inputs, folder: str) -> DataFrame:
    """Write the labelled rows of both periods under ``folder``; returns each input's row count and columns."""
    write_table(outcomes.retraining_table(inputs), f"{folder}/retraining_table")
    return profile_inputs({name: inputs[name] for name in (*INPUT_TABLES, "daily_status_next")})


def write_labelled_risks(risk: DataFrame, next_daily: DataFrame, path: str) -> DataFrame:
    """Write every published risk row with its entity's actual outcome; returns what was written."""
    write_table(outcomes.with_outcome(risk, next_daily), path)
    return risk.sparkSession.read.parquet(path)


def write_recalibrated_risks(risk: DataFrame, scored: DataFrame, folder: str) -> DataFrame:
    """Write the reliability table of out-of-fold scores and the risks that it corrects under ``folder``; returns the latter."""
    spark = risk.sparkSession
    write_table(reliability_table(scored), f"{folder}/reliability")
    write_table(recalibrated(risk, spark.read.parquet(f"{folder}/reliability")), f"{folder}/recalibrated_risk_table")
    return spark.read.parquet(f"{folder}/recalibrated_risk_table")


def update_demographic_history(demographics: DataFrame, path: str, buckets: int = 64) -> bool:
    """Bring the history table at ``path`` up to date with all snapshots; tells whether anything changed.

    Entities are kept in ``buckets``, and only those with a new, longer or ended stretch are
    rewritten. Loading a snapshot again leaves the table as it is.
    """
    spark = demographics.sparkSession
    history = demographic_history(demographics).withColumn("bucket", F.pmod(F.xxhash64("entity_id"), F.lit(buckets)).cast("int"))
    if existing(spark, path):
        history = written(history)
        old = spark.read.schema(history.schema).parquet(path)
        same = [F.count_if("new").alias("added"), F.count_if(~F.col("new")).alias("removed")]
        both = history.withColumn("new", F.lit(True)).union(old.select(history.columns).withColumn("new", F.lit(False)))
        changed = both.groupBy(history.columns).agg(*same).filter("added <> removed").select("bucket").distinct()
        history = written(history.join(changed, "bucket", "left_semi"))
        if history.isEmpty():
            return False
    history.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)
    return True


def merge_daily_status(spark: SparkSession, loads: DataFrame, path: str) -> None:
    """Merge ``loads`` into the current daily rows at ``path``, one for each entity and day, later loads first.

    The table is partitioned by day, and only the days that ``loads`` touches are
    rewritten. Merging the same loads again changes nothing.
    """
    rows = loads
    if existing(spark, path):
        days = loads.select("day").distinct()
        rows = loads.unionByName(spark.read.schema(loads.schema).parquet(path).join(days, "day", "left_semi"))
    current = written(daily_status_latest(rows))  # the files read above are replaced below
    current.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def write_commutes(raw: DataFrame, path: str, quarantine: str) -> None:
    """Write a commute extract's usable rows at ``path`` and those without an entity id at ``quarantine``."""
    loaded, set_aside = load_commutes(raw)
    write_table(loaded, path)
    write_table(set_aside, quarantine)
