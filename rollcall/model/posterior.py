"""Posterior draws, summaries and convergence diagnostics.

Draws are generated on executors, one task per chain, from a generator
seeded by ``(seed, chain)``, so a draw's value does not depend on how Spark
partitions the work. Summaries are aggregations over the long draws table
``(chain, draw, parameter, value)``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.model.fit import Posterior, gaussian_draws
from rollcall.sources.storage import written

DRAWS_SCHEMA = "chain int, draw int, parameter string, value double"


@dataclass
class DrawSet:
    """Posterior draws in matrix form, as used for scoring.

    ``beta`` is (draws x terms), ``effects`` (draws x groups) and ``sigma``
    (draws); an unseen group gets an effect drawn from Normal(0, sigma^2).
    """

    terms: list[str]
    groups: list
    chain: np.ndarray
    draw: np.ndarray
    beta: np.ndarray
    effects: np.ndarray
    sigma: np.ndarray
    seed: int = 0

    def __len__(self) -> int:
        return len(self.chain)


def chain_draws(posterior: Posterior, chain: int, draws: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """``draws`` samples of (theta, sigma) for one chain.

    A reweighted posterior gives the chain's slice of its resampled draws (when
    the requested shape matches the fit's); otherwise a grid point is drawn by
    weight and then theta from its Gaussian.
    """
    if (posterior.draw_index is not None and seed == posterior.seed and draws == posterior.draws_per_chain
            and chain < posterior.chains):
        p = len(posterior.terms)
        rows = posterior.sample[posterior.draw_index[chain * draws:(chain + 1) * draws]]
        return np.column_stack([rows[:, :p], rows[:, p + 1:]]), rows[:, p]
    rng = np.random.default_rng([seed, chain])
    k = rng.choice(len(posterior.weights), size=draws, p=posterior.weights)
    z = rng.standard_normal((draws, posterior.dim))
    jitter = rng.uniform(-0.5, 0.5, size=draws) * posterior.spacing
    theta = gaussian_draws(posterior, k, z)
    sigma = np.exp(posterior.log_sigma[k] + jitter)
    return theta, sigma


def draw_set(posterior: Posterior, chains: int = 4, draws: int = 1000, seed: int = 0) -> DrawSet:
    """All draws as matrices (bounded by ``chains x draws x parameters``)."""
    p = len(posterior.terms)
    parts = [chain_draws(posterior, c, draws, seed) for c in range(chains)]
    theta = np.vstack([t for t, _ in parts])
    sigma = np.concatenate([s for _, s in parts])
    return DrawSet(
        terms=posterior.terms, groups=posterior.groups,
        chain=np.repeat(np.arange(chains), draws), draw=np.tile(np.arange(draws), chains),
        beta=theta[:, :p], effects=theta[:, p:], sigma=sigma, seed=seed,
    )


def posterior_draws(spark: SparkSession, posterior: Posterior, chains: int = 4, draws: int = 1000,
                    seed: int = 0) -> DataFrame:
    """Long table ``(chain, draw, parameter, value)``, generated one chain per task."""
    names = posterior.parameter_names()
    p = len(posterior.terms)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for c in pdf["id"].to_numpy():
                theta, sigma = chain_draws(posterior, int(c), draws, seed)
                values = np.column_stack([theta[:, :p], sigma, theta[:, p:]])
                yield pd.DataFrame({
                    "chain": np.full(values.size, c, dtype="int32"),
                    "draw": np.repeat(np.arange(draws, dtype="int32"), len(names)),
                    "parameter": np.tile(np.array(names, dtype=object), draws),
                    "value": values.ravel(),
                })

    return spark.range(chains, numPartitions=max(1, chains)).mapInPandas(run, DRAWS_SCHEMA)


def ranked(df: DataFrame, key: str, value: str) -> DataFrame:
    """Add ``rank`` (1-based, by ``value`` within ``key``) without sorting any key in one task.

    The rows are range-partitioned on ``(key, value)`` and sorted within
    partitions, so large keys span many tasks. A row's rank is its place in its
    partition plus the key's rows in earlier partitions.
    """
    spark = df.sparkSession
    n_parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = written(
        df.select(F.col(key).alias("key"), F.col(value).cast("double").alias("value"))
        .repartitionByRange(n_parts, "key", "value")
        .sortWithinPartitions("key", "value")
        .select("key", "value", F.spark_partition_id().alias("pid"), F.monotonically_increasing_id().alias("place"))
    )
    earlier = Window.partitionBy("key").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = ordered.groupBy("key", "pid").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    starts = starts.select("key", "pid", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rank = F.col("place") - F.col("first") + F.col("before") + 1
    return ordered.join(starts, ["key", "pid"]).select("key", "value", rank.alias("rank"))


def posterior_summary(draws: DataFrame, prob: float = 0.94, key: str = "parameter", value: str = "value") -> DataFrame:
    """Per parameter: draws, mean, sample SD and the narrowest interval holding ``floor(prob n) + 1`` draws.

    The interval is ``[v_i, v_(i+k)]`` with ``k = floor(prob n)`` minimising
    ``v_(i+k) - v_i`` (the smallest ``i`` on ties). It is found by joining the
    ranked draws to themselves on ``(parameter, rank + k)``, an equi-join on a
    unique key, and taking a minimum per parameter.
    """
    moments = draws.groupBy(F.col(key).alias("key")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("sd"),
    )
    places = ranked(draws, key, value)
    span = F.floor(F.col("n") * F.lit(prob)).cast("long")
    lo = places.join(moments.select("key", "n"), "key").withColumn("k", span)
    hi = places.select(F.col("key").alias("hi_key"), F.col("rank").alias("hi_rank"), F.col("value").alias("hi_value"))
    pairs = lo.join(hi, (F.col("key") == F.col("hi_key")) & (F.col("hi_rank") == F.col("rank") + F.col("k")))
    best = pairs.groupBy("key").agg(
        F.min(F.struct((F.col("hi_value") - F.col("value")).alias("width"), F.col("rank"),
                       F.col("value").alias("low"), F.col("hi_value").alias("high"))).alias("b")
    )
    return moments.join(best, "key", "left").select(
        F.col("key").alias(key), "n", "mean", "sd", F.col("b.low").alias("hdi_low"), F.col("b.high").alias("hdi_high")
    )


# Diagnostics after Vehtari, Gelman, Simpson, Carpenter and Buerkner (2021). -----------------------

_NORMAL = NormalDist()


def _autocov(x: np.ndarray) -> np.ndarray:
    n = len(x)
    y = x - x.mean()
    size = 1 << (2 * n - 1).bit_length()
    f = np.fft.rfft(y, size)
    ac = np.fft.irfft(f * np.conj(f), size)[:n]
    return ac / n


def _ess(chains: np.ndarray) -> float:
    """Effective sample size of (chains x draws) with Geyer's initial monotone sequence."""
    m, n = chains.shape
    if n < 4 or np.all(chains == chains.flat[0]):
        return float("nan")
    acov = np.array([_autocov(c) for c in chains])
    chain_mean = chains.mean(axis=1)
    mean_var = acov[:, 0].mean() * n / (n - 1)
    var_plus = mean_var * (n - 1) / n + (chain_mean.var(ddof=1) if m > 1 else 0.0)
    rho = 1.0 - (mean_var - acov.mean(axis=0)) / var_plus
    rho[0] = 1.0
    t = 0
    total = 0.0
    prev_pair = float("inf")
    while t + 1 < n:
        pair = rho[t] + rho[t + 1]
        if pair < 0:
            break
        pair = min(pair, prev_pair)
        total += pair
        prev_pair = pair
        t += 2
    tau = -1.0 + 2.0 * total
    tau = max(tau, 1.0 / math.log10(m * n))
    return float(m * n / tau)


def _split(chains: list[np.ndarray]) -> np.ndarray:
    """Stretches of equal length, half the shortest chain: two from that chain and more from longer ones."""
    half = min(map(len, chains)) // 2
    return np.vstack([c[start:start + half] for c in chains
                      for start in np.linspace(0, len(c) - half, len(c) // half).astype(int)])


def _rank_normal(chains: np.ndarray) -> np.ndarray:
    flat = chains.ravel()
    order = flat.argsort(kind="mergesort")
    ranks = np.empty(len(flat))
    ranks[order] = np.arange(1, len(flat) + 1)
    # Average ranks of ties.
    _, inv, counts = np.unique(flat, return_inverse=True, return_counts=True)
    sums = np.bincount(inv, weights=ranks)
    ranks = sums[inv] / counts[inv]
    s = len(flat)
    z = np.array([_NORMAL.inv_cdf((r - 3 / 8) / (s + 1 / 4)) for r in ranks])
    return z.reshape(chains.shape)


def _rhat(chains: np.ndarray) -> float:
    m, n = chains.shape
    if n < 2:
        return float("nan")
    b = n * chains.mean(axis=1).var(ddof=1)
    w = chains.var(axis=1, ddof=1).mean()
    if w == 0:
        return float("nan")
    return float(math.sqrt(((n - 1) / n * w + b / n) / w))


def diagnose(chains: list[np.ndarray] | np.ndarray) -> dict:
    """Rank-normalised split R-hat, bulk and tail ESS, and the Monte Carlo SE of the mean; chains may differ in length."""
    sc = _split(chains)
    z = _rank_normal(sc)
    folded = _rank_normal(np.abs(sc - np.median(sc)))
    r_hat = max(_rhat(z), _rhat(folded))
    ess_bulk = _ess(z)
    q05, q95 = np.quantile(sc, [0.05, 0.95])
    ess_tail = min(_ess((sc <= q05).astype(float)), _ess((sc <= q95).astype(float)))
    ess_mean = _ess(sc)
    mcse = float(np.concatenate(chains).std(ddof=1) / math.sqrt(ess_mean)) if ess_mean and ess_mean > 0 else float("nan")
    return {"r_hat": r_hat, "ess_bulk": ess_bulk, "ess_tail": ess_tail, "mcse_mean": mcse}


DIAGNOSTICS_SCHEMA = "parameter string, draws long, r_hat double, ess_bulk double, ess_tail double, mcse_mean double"


def chain_diagnostics(draws: DataFrame) -> DataFrame:
    """Diagnostics per parameter; each parameter's draws form one group of chains x draws values,
    a size fixed by the sampler settings rather than by the data. A chain of fewer than 4 draws
    gives NaN."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["chain", "draw"])
        chains = [own.to_numpy() for _, own in pdf.groupby("chain")["value"]]
        out = diagnose(chains) if min(map(len, chains), default=0) >= 4 else dict.fromkeys(
            ["r_hat", "ess_bulk", "ess_tail", "mcse_mean"], float("nan"))
        return pd.DataFrame([{"parameter": pdf["parameter"].iloc[0], "draws": len(pdf), **out}])

    return draws.groupBy("parameter").applyInPandas(run, DIAGNOSTICS_SCHEMA)


__all__ = ["DrawSet", "draw_set", "posterior_draws", "posterior_summary", "chain_diagnostics", "diagnose"]
