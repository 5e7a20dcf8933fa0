"""Streaming jobs of the form ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rollcall import config as C
from rollcall.operators.cohort import cohort_ids
from rollcall.sources.storage import shared_dir
from rollcall.sources.tables import Inputs
from rollcall.streaming import alerts, attendance, returns


def attendance_stream_profile(spark: SparkSession, root: str) -> DataFrame:
    """Second-period running attendance counts per entity, built by the daily-load stream."""
    state = f"{shared_dir(spark).rstrip('/')}/attendance-stream-{uuid.uuid4().hex}"
    return attendance.attendance_stream_profile(spark, root, state)


def return_tracker(spark: SparkSession, root: str) -> DataFrame:
    """Which second-period cohort entities have come back, built by the stream of the new period's loads."""
    state = f"{shared_dir(spark).rstrip('/')}/return-tracker-{uuid.uuid4().hex}"
    cohort = cohort_ids(Inputs(spark, root)["daily_status"], C.SCORE_PERIOD.snapshot)
    return returns.track_returns(spark, root, state, cohort)


def attendance_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Days of the second period on which a site's attendance fell clearly below its usual level."""
    state = f"{shared_dir(spark).rstrip('/')}/attendance-alerts-{uuid.uuid4().hex}"
    return alerts.attendance_alerts(spark, root, state, Inputs(spark, root)["demographics"])
