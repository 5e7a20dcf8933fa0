"""Declared schemas of the input tables.

Every input is validated against its schema at the boundary: a missing column
or a column of another type fails the load, so a bad extract stops a job before
any work is done instead of producing silently wrong features.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DateType()
_B = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


INPUT_SCHEMAS: dict[str, T.StructType] = {
    "daily_status": _schema(
        ("day", _D), ("warehouse_id", _L), ("entity_id", _L), ("status", _S), ("excused", _S),
        ("loaded_at", T.TimestampNTZType()),
    ),
    "entities": _schema(("warehouse_id", _L), ("external_id", _S), ("enrollment_status", _S)),
    "entity_info": _schema(("entity_id", _L), ("first_day", _D), ("tenure", _S)),
    "demographics": _schema(
        ("day", _D), ("entity_id", _L), ("gender", _S), ("ethnicity", _S), ("level", _S), ("site", _S),
        ("language_support", _B), ("learning_support", _B), ("meal_support", _B),
    ),
    "contacts": _schema(("entity_id", _L), ("address", _S)),
    "incidents": _schema(("incident_id", _L), ("entity_id", _L), ("kind", _S), ("day", _D)),
    "outlier_runs": _schema(("warehouse_id", _L), ("is_outlier", _B), ("run_at", T.TimestampNTZType())),
    "movements": _schema(("entity_id", _L), ("site", _S), ("next_site", _S), ("level", _S), ("next_level", _S)),
    "placements": _schema(("entity_id", _L), ("site", _S), ("projected_site", _S), ("form_status", _S)),
    "commutes": _schema(("entity_id", _L), ("transit_seconds", T.DoubleType()), ("walking_seconds", T.DoubleType())),
    "area_incidents": _schema(("report", _S), ("kind", _S), ("area", T.IntegerType())),
    "site_areas": _schema(("site", _S), ("area", T.IntegerType()), ("site_title", _S)),
}

# Input tables in the order they are profiled after a load.
INPUT_TABLES: tuple[str, ...] = tuple(INPUT_SCHEMAS)

# Daily rows of the period after the second one; only the jobs that check outcomes need them.
INPUT_SCHEMAS["daily_status_next"] = INPUT_SCHEMAS["daily_status"]

# Columns that must never be NULL; rows breaking this are quarantined on load.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "daily_status": ("day", "entity_id", "loaded_at"),
    "entities": ("warehouse_id",),
    "entity_info": ("entity_id",),
    "demographics": ("day", "entity_id"),
    "contacts": ("entity_id",),
    "incidents": ("entity_id", "incident_id"),
    "outlier_runs": ("run_at", "warehouse_id"),
    "movements": ("entity_id",),
    "placements": ("entity_id",),
    "commutes": ("entity_id",),
    "area_incidents": ("report",),
    "site_areas": ("site", "site_title"),
}
