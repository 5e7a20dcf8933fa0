"""Scoring rows under posterior draws.

The draws are a bounded matrix (draws x parameters) shipped to the Python
workers with the function, and only design vectors and model sites pass through Python for the mean. The mean over draws is taken inside the batch, so the
rows x draws probabilities are never materialised as rows or shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.model.posterior import DrawSet

# Rows scored at once against all draws; bounds the (rows x draws) working matrix.
CHUNK_ROWS = 512
# Fewer where only their mean is kept: the matrix then stays in the processor's cache.
MEAN_ROWS = 16


def _group_effects(draws: DrawSet, names: list) -> np.ndarray:
    """Effects (draws x len(names)); a group unseen in training gets Normal(0, sigma^2) per draw,
    seeded by the group name so every task draws the same values."""
    index = {g: i for i, g in enumerate(draws.groups)}
    cols = []
    for name in names:
        if name in index:
            cols.append(draws.effects[:, index[name]])
        else:
            tag = zlib.crc32(("\x00" if name is None else str(name)).encode())
            z = np.random.default_rng([draws.seed, 104729, tag]).standard_normal(len(draws))
            cols.append(z * draws.sigma)
    return np.column_stack(cols) if cols else np.zeros((len(draws), 0))


def _clean(v):
    return None if isinstance(v, float) and np.isnan(v) else v


def leaving_draws(draws: DrawSet, x: np.ndarray, groups: list) -> np.ndarray:
    """Per-draw probabilities, shape (rows, draws)."""
    names = list(dict.fromkeys(groups))
    effects = np.ascontiguousarray(_group_effects(draws, names).T)
    slot = {g: i for i, g in enumerate(names)}
    pos = np.array([slot[g] for g in groups])
    return _inverse_logit(x, pos, draws.beta.T, effects)


def _inverse_logit(x: np.ndarray, pos: np.ndarray, beta: np.ndarray, effects: np.ndarray) -> np.ndarray:
    """Probabilities (rows x draws), worked out in place; ``pos`` is each row's place in ``effects``."""
    out = x @ beta
    out += effects[pos]
    np.negative(out, out=out)
    np.exp(out, out=out)
    out += 1.0
    return np.reciprocal(out, out=out)


def predict_mean(rows: DataFrame, draws: DrawSet, x: str = "x", group: str = "model_site",
                 out: str = "predicted_prob") -> DataFrame:
    """Add ``out``: the mean over all draws of the inverse logit of the row's linear predictor.

    A row whose design vector is NULL gets NULL.
    """

    @F.pandas_udf("double")
    def mean_probability(xs: pd.Series, sites: pd.Series) -> pd.Series:
        result = np.full(len(xs), np.nan)
        valid = np.flatnonzero(xs.notna().to_numpy())
        if len(valid):
            x = np.vstack(xs.iloc[valid].to_numpy()).astype(float)
            pos, names = pd.factorize(sites.iloc[valid], use_na_sentinel=False)
            effects = np.ascontiguousarray(_group_effects(draws, [None if pd.isna(v) else v for v in names]).T)
            for start in range(0, len(valid), MEAN_ROWS):
                part = slice(start, start + MEAN_ROWS)
                result[valid[part]] = _inverse_logit(x[part], pos[part], draws.beta.T, effects).mean(axis=1)
        return pd.Series(result)

    return rows.withColumn(out, mean_probability(F.col(x), F.col(group)))


def predict_draws(rows: DataFrame, draws: DrawSet, keep: list[str], x: str = "x", group: str = "model_site"
                  ) -> DataFrame:
    """One row per input row and draw: ``keep`` columns, chain, draw and probability.

    The output is rows x draws by definition; it is generated batch by batch
    on the executors, never by joining rows to draws.
    """
    fields = [f for f in rows.schema.fields if f.name in keep]
    schema = T.StructType(fields + [T.StructField("chain", T.IntegerType()), T.StructField("draw", T.IntegerType()),
                                    T.StructField("prob", T.DoubleType())])
    n_draws = len(draws)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for start in range(0, len(pdf), CHUNK_ROWS):
                part = pdf.iloc[start:start + CHUNK_ROWS]
                probs = np.full((len(part), n_draws), np.nan)
                valid = np.flatnonzero(part[x].notna().to_numpy())
                if len(valid):
                    xs = np.vstack(part[x].iloc[valid].to_numpy()).astype(float)
                    gs = [_clean(v) for v in part[group].iloc[valid].to_numpy()]
                    probs[valid] = leaving_draws(draws, xs, gs)
                frame = part[keep].loc[part.index.repeat(n_draws)].reset_index(drop=True)
                frame["chain"] = np.tile(draws.chain, len(part)).astype("int32")
                frame["draw"] = np.tile(draws.draw, len(part)).astype("int32")
                frame["prob"] = probs.ravel()
                yield frame

    return rows.mapInPandas(run, schema)
