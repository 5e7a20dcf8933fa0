"""Where each entity goes next: canonical next sites and next levels.

The site crosswalk is a lookup with one row per site code; the movement and
placement extracts are joined by entity id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall import config as C
from rollcall.functions.expressions import successor


def normalize_movements(movements: DataFrame, site_areas: DataFrame, prefix: str = C.SITE_CODE_PREFIX) -> DataFrame:
    """Bare next-site codes that name a listed site get ``prefix``; all other values pass unchanged."""
    codes = site_areas.select(F.col("site").alias("_code")).distinct()
    joined = movements.join(codes, F.concat(F.lit(prefix), movements["next_site"]) == codes["_code"], "left")
    return joined.select(
        "entity_id",
        "site",
        F.coalesce(F.col("_code"), F.col("next_site")).alias("next_site"),
        "level",
        "next_level",
    )


def normalize_placements(
    placements: DataFrame,
    site_areas: DataFrame,
    statuses: Sequence[str] = C.MARKED_FORM_STATUSES,
    marker: str = C.NO_SCHOOL_PREFIX,
) -> DataFrame:
    """Projected-site titles become site codes; an empty placement with a known form status
    becomes ``marker + status``; anything else passes unchanged.
    """
    titles = site_areas.groupBy(F.col("site_title").alias("_title")).agg(F.min("site").alias("_code"))
    joined = placements.join(titles, placements["projected_site"] == titles["_title"], "left")
    projected, status = F.col("projected_site"), F.col("form_status")
    return joined.select(
        "entity_id",
        "site",
        F.when(projected.isNull() & status.isin(*statuses), F.concat(F.lit(marker), status))
        .otherwise(F.coalesce(F.col("_code"), projected))
        .alias("projected_site"),
        "form_status",
    )


def next_site(
    base: DataFrame, placements: DataFrame, movements: DataFrame, current: str = "stored_site"
) -> DataFrame:
    """Attach ``next_site``: the placement's projected site, else the movement's next site,
    else the current site. Every placement and movement match repeats the row.

    ``placements`` and ``movements`` are the normalized extracts. Both joins
    share one exchange of ``base`` on the entity id.
    """
    p = placements.select("entity_id", F.col("projected_site").alias("_projected"))
    m = movements.select("entity_id", F.col("next_site").alias("_moved"), F.col("next_level").alias("_next_level"))
    out = base.join(p, "entity_id", "left").join(m, "entity_id", "left")
    return out.withColumn("next_site", F.coalesce("_projected", "_moved", current)).drop("_projected", "_moved")


def next_level(explicit: str, level: str, ladder: Sequence[str] = C.LEVEL_LADDER) -> F.Column:
    """The recorded next level, else the successor of ``level`` on ``ladder`` by exact text."""
    return F.coalesce(F.col(explicit), successor(level, ladder))
