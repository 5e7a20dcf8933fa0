"""Guards run before scores are attached to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateRowsError(ValueError):
    """An entity appears more than once where one row per entity is required."""


def duplicate_rows(df: DataFrame, key: str = "entity_id") -> DataFrame:
    """Keys with more than one row, with the distinct non-NULL sites, next sites and commute bins among them.

    There are few sites and bins, so their sets are small, and each row is read once for all three counts.
    """
    counted = {"sites": "site", "next_sites": "next_site", "commute_bins": "commute_bin"}
    out = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"), *(F.size(F.collect_set(c)).cast("long").alias(name) for name, c in counted.items()))
    return out.filter(F.col("row_count") > 1)


def require_unique(df: DataFrame, key: str = "entity_id", on_duplicate: str = "error", order: list | None = None
                   ) -> DataFrame:
    """Fail when a key repeats (``on_duplicate="error"``) or keep its first row by ``order`` (``"first"``).

    The check is one aggregation whose result is bounded by the number of
    repeated keys; only whether any exist reaches the driver.
    """
    if on_duplicate == "first":
        from pyspark.sql import Window as W

        if not order:
            raise ValueError("a first-row rule needs an explicit order")
        rn = F.row_number().over(W.partitionBy(key).orderBy(*order))
        return df.withColumn("_rn", rn).filter(F.col("_rn") == 1).drop("_rn")
    if on_duplicate != "error":
        raise ValueError(f"unknown on_duplicate rule {on_duplicate!r}")
    repeated = df.groupBy(key).count().filter(F.col("count") > 1).limit(5).collect()
    if repeated:
        sample = ", ".join(str(r[key]) for r in repeated)
        raise DuplicateRowsError(f"{key} repeats in the table to be scored (e.g. {sample})")
    return df
