"""Quarterly area incident reports: choosing the report of a date's quarter."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quarter_tag(as_of: date) -> str:
    """Report tag ``<q>q-<yyyy>`` of the calendar quarter containing ``as_of``."""
    return f"{(as_of.month - 1) // 3 + 1}q-{as_of.year}"


def report_for_quarter(area_incidents: DataFrame, as_of: date) -> DataFrame:
    """All rows of the report whose quarter contains ``as_of`` (exact tag match)."""
    return area_incidents.filter(F.col("report") == quarter_tag(as_of))
