"""Published risks corrected by how often entities with such scores really left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall import config as C
from rollcall.functions.expressions import risk_band
from rollcall.model.posterior import ranked

RELIABILITY = "tenth int, row_count long, mean_score double, left_share double, corrected_share double"


def non_decreasing(values: list[float], weights: list[float]) -> list[float]:
    """The non-decreasing numbers with the least weighted squared distance from ``values``.

    Neighbours that fall are merged into their mean until none do.
    """
    merged: list[tuple[float, float, int]] = []
    for value, weight in zip(values, weights):
        merged.append((value, weight, 1))
        while len(merged) > 1 and merged[-2][0] >= merged[-1][0]:
            (a, m, i), (b, n, j) = merged[-2:]
            merged[-2:] = [((a * m + b * n) / (m + n), m + n, i + j)]
    return [value for value, _, count in merged for _ in range(count)]


def reliability_table(scored: DataFrame, parts: int = 10) -> DataFrame:
    """Mean score and share of leavers per tenth of ``scored`` (``predicted_prob, not_returned``), by rank of the score.

    ``corrected_share`` is the closest share that never falls as scores rise. Equal scores are in the same tenth.
    """
    scored = scored.filter("predicted_prob is not null")
    ranks = ranked(scored.withColumn("key", F.lit("all")), "key", "predicted_prob")
    lower = ranks.groupBy(F.col("value").alias("predicted_prob")).agg((F.min("rank") - 1).alias("lower"))
    by_score = scored.groupBy("predicted_prob").agg(F.count(F.lit(1)).alias("n"), F.count_if("not_returned").alias("leavers"))
    tenth = F.floor(parts * F.col("lower") / F.lit(max(1, scored.count()))).cast("int")
    table = by_score.join(lower, "predicted_prob").groupBy(tenth.alias("tenth")).agg(
        F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("predicted_prob")) / F.sum("n")).alias("score"), (F.sum("leavers") / F.sum("n")).alias("share")
    )
    # at most ``parts`` rows
    rows = table.orderBy("tenth").collect()
    shares = non_decreasing([r["share"] for r in rows], [r["n"] for r in rows])
    return scored.sparkSession.createDataFrame([(*r, share) for r, share in zip(rows, shares)], RELIABILITY)


def _between(value: Column, points: list[tuple[float, float]]) -> Column:
    """``value`` read off the straight lines that join ``points``."""
    lines = None
    for (x, y), (next_x, next_y) in zip(points, points[1:]):
        if next_x > x:
            line = y + (value - x) * ((next_y - y) / (next_x - x))
            lines = F.when(value <= next_x, line) if lines is None else lines.when(value <= next_x, line)
    return lines


def recalibrated(risk: DataFrame, reliability: DataFrame) -> DataFrame:
    """``risk`` with ``calibrated_prob`` and its band ``calibrated_risk``. A higher score never gets a lower probability."""
    points = [(r["mean_score"], r["corrected_share"]) for r in reliability.orderBy("tenth").collect()]
    out = risk.withColumn("calibrated_prob", _between(F.col("predicted_prob"), [(0.0, 0.0), *points, (1.0, 1.0)]))
    return out.withColumn("calibrated_risk", risk_band("calibrated_prob", C.RISK_BANDS, C.RISK_FLOOR_BAND))
