"""How many entities each site and level can expect next period, from the model's posterior draws."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.model.posterior import DrawSet
from rollcall.model.score import leaving_draws

#: The range leaves out this share of the possible counts on either side.
TAIL = 0.03
SUMS = "next_site string, next_level string, entities long, unscored long, expected double, counts binary"
FORECAST = "next_site string, next_level string, entities long, unscored long, expected double, low double, high double"


def _one_place(rows: DataFrame) -> DataFrame:
    """Each entity once, at the smallest of its next sites and levels (NULL last), with its distinct design vectors there."""
    place = F.struct(F.col("next_site").isNull().alias("no_site"), "next_site", F.col("next_level").isNull().alias("no_level"), "next_level")
    designs = rows.select("entity_id", place.alias("place"), "x", "model_site").groupBy("entity_id", "place", "x", "model_site").agg(F.count(F.lit(1)).alias("n"))
    places = designs.groupBy("entity_id", "place").agg(F.collect_list("x").alias("x"), F.collect_list(F.when(F.col("x").isNotNull(), F.struct("model_site", "n"))).alias("known"))
    first = places.groupBy("entity_id").agg(F.min_by(F.struct("place", "x", "known"), "place").alias("p"))
    return first.select("entity_id", "p.place.next_site", "p.place.next_level", "p.x", F.col("p.known.model_site").alias("model_sites"), F.col("p.known.n").alias("n"))


def enrolment_forecast(rows: DataFrame, draws: DrawSet) -> DataFrame:
    """Expected entities per ``next_site`` and ``next_level``, with a range.

    ``rows`` are scoring rows with ``x`` and ``model_site``. In each posterior draw
    every entity returns or not by its own chance, so the range holds both what the model does not
    know and plain luck. Each task adds its entities up to one count for each draw; entities without
    a score are counted, but not expected.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = _Sums(len(draws))
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                if len(row.x):
                    stays = 1.0 - np.average(leaving_draws(draws, np.vstack(row.x).astype(float), list(row.model_sites)), axis=0, weights=row.n)
                    luck = np.random.default_rng([draws.seed, 15485863, row.entity_id & (2**63 - 1)]).random(len(draws))
                    sums.add(row.next_site, row.next_level, 1, 0, stays.mean(), luck < stays)
                else:
                    sums.add(row.next_site, row.next_level, 1, 1, 0.0, 0)
        yield sums.frame()

    def forecast(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = _Sums(len(draws))
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                sums.add(*row[:5], np.frombuffer(row.counts, np.int64))
        out = sums.frame()
        ranges = [np.quantile(np.frombuffer(c, np.int64), [TAIL, 1 - TAIL]) for c in out.pop("counts")]
        yield out.assign(low=[float(low) for low, _ in ranges], high=[float(high) for _, high in ranges])

    return _one_place(rows).mapInPandas(count, SUMS).repartition("next_site", "next_level").mapInPandas(forecast, FORECAST)


class _Sums:
    """Entities, those without a score, expected and drawn counts for each site and level."""

    def __init__(self, draws: int):
        self.draws = draws
        self.places: dict[tuple, list] = {}

    def add(self, site: str | None, level: str | None, entities: int, unscored: int, expected: float, counts) -> None:
        place = self.places.setdefault((site, level), [0, 0, 0.0, np.zeros(self.draws, np.int64)])
        place[0] += entities
        place[1] += unscored
        place[2] += expected
        place[3] += counts

    def frame(self) -> pd.DataFrame:
        rows = [(*key, *numbers, counts.tobytes()) for key, (*numbers, counts) in self.places.items()]
        return pd.DataFrame(rows, columns=["next_site", "next_level", "entities", "unscored", "expected", "counts"])
