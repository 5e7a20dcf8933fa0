"""Bayesian logistic regression with partially pooled group intercepts, fitted as Spark jobs.

Model::

    y_i ~ Bernoulli(p_i),  logit p_i = x_i . beta + u[g_i],  u_g ~ Normal(0, sigma^2)
    beta_j ~ Normal(0, tau_j^2),  sigma ~ HalfNormal(s)

The posterior is approximated by integrated nested Laplace approximation
(Rue, Martino and Chopin, 2009): on a grid of log sigma, the joint mode of
(beta, u) is found by Newton's method and the conditional posterior is the
Gaussian with the negative Hessian at the mode as precision; the grid points
are weighted by the Laplace estimate of the marginal likelihood times the
prior of sigma.

Each Newton iteration is one pass over the checkpointed design rows: the Python
workers compute, for every grid point and group, the partial sums
``sum w``, ``sum w x``, ``sum w x x^T``, ``sum (y - p)``, ``sum (y - p) x`` and
the log-likelihood (``w = p (1 - p)``), and add them up by grid point and group
after a shuffle. Only those sums, ``grid points x groups x 78`` numbers, reach the
driver. Group effects depend on each other through the coefficients alone, so the
driver eliminates them and solves systems of the size of the terms; it never holds
a matrix over all groups.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.sources.storage import checkpointed

log = logging.getLogger(__name__)

DEFAULT_SLOPE_SCALE = 2.5
# Candidates weighed at once: their values for a few rows stay in the processor's cache.
CANDIDATE_BLOCK = 2048


@dataclass
class Posterior:
    """Gaussian mixture over a grid of log sigma: everything needed to summarise, draw and score.

    At each grid point the coefficients have covariance ``roots @ roots.T``. Given them,
    the group effects are independent: their means fall by ``slopes`` for each
    coefficient's distance from its mode, and their SDs are ``spreads``.
    """

    terms: list[str]
    groups: list
    log_sigma: np.ndarray
    weights: np.ndarray
    modes: np.ndarray
    roots: np.ndarray
    slopes: np.ndarray
    spreads: np.ndarray
    spacing: float
    prior_scales: dict = field(default_factory=dict)
    sample: np.ndarray | None = None
    sample_weights: np.ndarray | None = None
    chains: int = 4
    draws_per_chain: int = 1000
    seed: int = 0
    draw_index: np.ndarray | None = None
    ess: float | None = None

    @property
    def dim(self) -> int:
        return self.modes.shape[1]

    def parameter_names(self) -> list[str]:
        return [*self.terms, "sigma", *[group_parameter(g) for g in self.groups]]

    def moments(self) -> tuple[np.ndarray, np.ndarray]:
        """Posterior mean and SD of ``terms``, sigma and group effects, in ``parameter_names`` order.

        With an importance-weighted sample these are the weighted moments of the
        sample; otherwise those of the Laplace mixture.
        """
        if self.sample is not None:
            w = self.sample_weights
            mean = w @ self.sample
            sd = np.sqrt(np.maximum(w @ self.sample**2 - mean**2, 0.0))
            return mean, sd
        w = self.weights
        through = self.slopes @ self.roots
        cov_diag = np.concatenate([(self.roots**2).sum(axis=2), self.spreads**2 + (through**2).sum(axis=2)], axis=1)
        mean = w @ self.modes
        second = w @ (cov_diag + self.modes**2)
        sd = np.sqrt(np.maximum(second - mean**2, 0.0))
        sig = np.exp(self.log_sigma)
        sig_mean = float(w @ sig)
        sig_sd = math.sqrt(max(float(w @ sig**2) - sig_mean**2, 0.0))
        p = len(self.terms)
        means = np.concatenate([mean[:p], [sig_mean], mean[p:]])
        sds = np.concatenate([sd[:p], [sig_sd], sd[p:]])
        return means, sds


def group_parameter(group) -> str:
    return f"site[{'NULL' if group is None else group}]"


def group_codes(sites: pd.Series, groups: list) -> np.ndarray:
    """Position in ``groups`` of each row's site, without a Python call per row.

    A missing site (NULL, read back as None or NaN) is the ``None`` group. A
    site that is not in ``groups`` is an error, as the fit knows every group.
    """
    named = [g for g in groups if g is not None]
    codes = pd.Categorical(sites, categories=named).codes.astype(np.int64)
    pos = np.array([groups.index(g) for g in named] + [-1], dtype=np.int64)
    out = pos[codes]  # code -1 (missing or unknown) picks the trailing -1
    missing = sites.isna().to_numpy()
    if None in groups:
        out[missing] = groups.index(None)
    unknown = out < 0
    if unknown.any():
        raise KeyError(f"sites outside the fitted groups: {sorted(set(sites[unknown].astype(str)))[:5]}")
    return out


def _stat_size(p: int) -> int:
    return 1 + p + p * (p + 1) // 2 + 1 + p + 1


def _partial_sums(theta: np.ndarray, groups: list, p: int):
    """Executor function: per partition, partial sums for every (grid point, group)."""
    iu = np.triu_indices(p)
    size = _stat_size(p)
    n_w = 1 + p + len(iu[0])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros((theta.shape[0], len(groups), size))
        for pdf in batches:
            if pdf.empty:
                continue
            g = group_codes(pdf["model_site"], groups)
            order = np.argsort(g, kind="stable")
            g = g[order]
            starts = np.flatnonzero(np.diff(g, prepend=-1))
            x = np.vstack(pdf["x"].to_numpy()).astype(float)[order]
            y = pdf["y"].to_numpy().astype(float)[order]
            terms = np.column_stack([np.ones(len(x)), x, x[:, iu[0]] * x[:, iu[1]]])
            # a column for each grid point, so that the sums over a group are matrix products
            eta = x @ theta[:, :p].T + theta[:, p:].T[g]
            prob = 1.0 / (1.0 + np.exp(-eta))
            w, r = prob * (1.0 - prob), y[:, None] - prob
            ll = np.add.reduceat(y[:, None] * eta - np.logaddexp(0.0, eta), starts, axis=0)
            for i, (start, end) in enumerate(zip(starts, [*starts[1:], len(g)])):
                own = acc[:, g[start]]
                own[:, :n_w] += w[start:end].T @ terms[start:end]
                own[:, n_w:-1] += r[start:end].T @ terms[start:end, : 1 + p]
                own[:, -1] += ll[i]
        yield from _packed(acc)

    return run


def _packed(acc: np.ndarray) -> Iterator[pd.DataFrame]:
    """Sums by grid point and group as rows, each with its numbers in one value."""
    ks, gs = np.nonzero(np.abs(acc).sum(axis=2) > 0)
    if len(ks):
        yield pd.DataFrame({"k": ks.astype("int32"), "g": gs.astype("int32"), "s": [row.tobytes() for row in acc[ks, gs]]})


def _pass(design: DataFrame, theta: np.ndarray, groups: list, p: int) -> np.ndarray:
    """One distributed pass: summed statistics, shape (grid points, groups, stat size)."""
    shape = (theta.shape[0], len(groups), _stat_size(p))

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros(shape)
        for pdf in batches:
            if len(pdf):
                np.add.at(acc, (pdf["k"].to_numpy(), pdf["g"].to_numpy()), np.frombuffer(b"".join(pdf["s"])).reshape(-1, shape[2]))
        yield from _packed(acc)

    schema = "k int, g int, s binary"
    part = design.mapInPandas(_partial_sums(theta, groups, p), schema)
    out = np.zeros(shape)
    for row in part.repartition("k", "g").mapInPandas(add, schema).collect():
        out[row["k"], row["g"]] = np.frombuffer(row["s"])
    return out


@dataclass
class _System:
    """The Newton system of one grid point, with the group effects eliminated from it."""

    log_joint: float
    step: np.ndarray
    schur: np.ndarray
    slopes: np.ndarray
    weights: np.ndarray


def _system(stats: np.ndarray, theta: np.ndarray, tau: np.ndarray, sigma: float, p: int) -> _System:
    iu = np.triu_indices(p)
    o_wxx = 1 + p
    o_r = o_wxx + p * (p + 1) // 2
    beta, u = theta[:p], theta[p:]
    wxx = np.zeros((p, p))
    wxx[iu] = stats[:, o_wxx:o_r].sum(axis=0)
    wxx = wxx + np.triu(wxx, 1).T + np.diag(1.0 / tau**2)
    weights, wx = stats[:, 0] + 1.0 / sigma**2, stats[:, 1:o_wxx]
    slopes = wx / weights[:, None]
    schur = wxx - slopes.T @ wx
    of_beta = stats[:, o_r + 1 : -1].sum(axis=0) - beta / tau**2
    of_u = stats[:, o_r] - u / sigma**2
    step = np.linalg.solve(schur, of_beta - slopes.T @ of_u)
    log_joint = (
        stats[:, -1].sum()
        - 0.5 * np.sum(np.log(2 * np.pi * tau**2)) - 0.5 * np.sum(beta**2 / tau**2)
        - 0.5 * len(u) * np.log(2 * np.pi * sigma**2) - 0.5 * np.sum(u**2) / sigma**2
    )
    return _System(log_joint, np.concatenate([step, of_u / weights - slopes @ step]), schur, slopes, weights)


def _newton(design, groups, p, tau, log_sigma, theta0, max_iter=30, tol=1e-7):
    """Joint modes for all grid points at once; returns modes, log marginal (Laplace) and the systems at the modes."""
    K = len(log_sigma)
    sigma = np.exp(log_sigma)
    theta = theta0.copy()
    prev_theta = theta.copy()
    prev_f = np.full(K, -np.inf)
    done = np.zeros(K, bool)
    systems: list[_System | None] = [None] * K
    for it in range(max_iter):
        active = np.flatnonzero(~done)
        for k, stats in zip(active, _pass(design, theta[active], groups, p)):
            found = _system(stats, theta[k], tau, sigma[k], p)
            if found.log_joint < prev_f[k] - 1e-9 * max(1.0, abs(prev_f[k])):
                theta[k] = 0.5 * (theta[k] + prev_theta[k])
                continue
            systems[k] = found
            if np.max(np.abs(found.step)) < tol:
                done[k] = True
                continue
            prev_theta[k], prev_f[k] = theta[k].copy(), found.log_joint
            theta[k] = theta[k] + found.step
        log.info("newton iteration %d: %d of %d grid points converged", it + 1, int(done.sum()), K)
        if done.all():
            break
    else:
        raise RuntimeError(f"{int((~done).sum())} of {K} grid points did not converge in {max_iter} iterations")
    logdet = np.array([np.linalg.slogdet(f.schur)[1] + np.log(f.weights).sum() for f in systems])
    log_marg = np.array([f.log_joint for f in systems]) + 0.5 * theta.shape[1] * np.log(2 * np.pi) - 0.5 * logdet
    return theta, log_marg, systems


def _likely_range(grid: np.ndarray, lp: np.ndarray) -> tuple[float, float]:
    """Where the log density ``lp`` is within 10 of its peak, judged from a coarse grid."""
    spacing, top = grid[1] - grid[0], int(lp.argmax())
    near = np.flatnonzero(lp > lp[top] - 10)
    if len(near) <= 3 and 0 < top < len(grid) - 1:
        # a narrow peak: a parabola through the highest point and its neighbours
        left, middle, right = lp[top - 1 : top + 2]
        bend = left - 2 * middle + right
        centre, sd = grid[top] + 0.5 * spacing * (left - right) / bend, spacing / math.sqrt(-bend)
        return centre - 5 * sd, centre + 5 * sd
    return max(grid[0], grid[near[0]] - spacing), min(grid[-1], grid[near[-1]] + spacing)


def _log_halfnormal(sigma: np.ndarray, scale: float) -> np.ndarray:
    return 0.5 * np.log(2.0 / np.pi) - np.log(scale) - sigma**2 / (2 * scale**2)


def fit_random_intercept_logit(
    design: DataFrame,
    terms: list[str],
    prior_scales: dict,
    grid_points: int = 21,
    coarse_points: int = 9,
    tol: float = 1e-4,
    least_sigma: float = 0.01,
    chains: int = 4,
    draws: int = 1000,
    seed: int = 0,
    candidates_per_draw: int = 8,
) -> Posterior:
    """Fit the model on design rows ``(y, model_site, x)``; ``x[0]`` is the intercept.

    A coarse grid finds where sigma is likely, and ``grid_points`` are laid over that range. After the Laplace mixture is found, ``candidates_per_draw x chains x draws``
    candidates are drawn from it and weighted by the exact posterior density
    (importance sampling: one more pass computes each candidate's
    log-likelihood). Moments use the weights; the kept ``chains x draws``
    draws are a systematic resample of the candidates. ``candidates_per_draw=0``
    keeps the plain mixture. The grid of sigma ends at 6 of its prior's scales, beyond
    which its prior has next to no mass. The design rows are checkpointed to the shared
    folder and cached for the duration of the fit, and released after.
    """
    p = len(terms)
    tau = np.array([prior_scales.get(t) or DEFAULT_SLOPE_SCALE for t in terms], dtype=float)
    sigma_scale = float(prior_scales.get("sigma") or DEFAULT_SLOPE_SCALE)
    found = design.select("model_site").distinct().collect()
    groups = sorted((r["model_site"] for r in found), key=lambda g: (g is None, g if g is not None else ""))
    # every pass visits all rows, so they are spread over all cores
    rows = checkpointed(design.select("y", "model_site", "x").repartition(design.sparkSession.sparkContext.defaultParallelism))
    try:
        ends = np.log(least_sigma), np.log(6 * sigma_scale)
        coarse = np.linspace(*ends, coarse_points)
        modes, log_marg, _ = _newton(rows, groups, p, tau, coarse, np.zeros((coarse_points, p + len(groups))), tol=0.05)
        density = lambda points, marginal: marginal + _log_halfnormal(np.exp(points), sigma_scale) + points
        low, high = _likely_range(coarse, density(coarse, log_marg))
        while True:
            grid = np.linspace(low, high, grid_points)
            nearest = np.abs(grid[:, None] - coarse[None, :]).argmin(axis=1)
            modes, log_marg, systems = _newton(rows, groups, p, tau, grid, modes[nearest], tol=tol)
            lp = density(grid, log_marg)
            w = np.exp(lp - lp.max())
            w /= w.sum()
            spacing = float(grid[1] - grid[0])
            centre = float(w @ grid)
            spread = math.sqrt(max(float(w @ (grid - centre) ** 2), 0.0))
            if spread >= 0.7 * spacing:
                break
            # a narrower posterior than the coarse grid showed
            coarse, spread = grid, max(spread, spacing / 4)
            low, high = centre - 4.5 * spread, centre + 4.5 * spread
        posterior = Posterior(
            terms=list(terms), groups=groups, log_sigma=grid, weights=w, modes=modes,
            roots=np.array([np.linalg.cholesky(np.linalg.inv(f.schur)) for f in systems]),
            slopes=np.array([f.slopes for f in systems]), spreads=np.array([f.weights**-0.5 for f in systems]),
            spacing=spacing, prior_scales=dict(prior_scales),
            chains=chains, draws_per_chain=draws, seed=seed,
        )
        if candidates_per_draw > 0:
            _reweight(rows, posterior, tau, sigma_scale, candidates_per_draw * chains * draws)
    finally:
        rows.unpersist()
    return posterior


def gaussian_draws(posterior: Posterior, points: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Standard normal rows ``z`` moved to the Gaussians of their grid ``points``."""
    theta = np.empty_like(z)
    p = len(posterior.terms)
    for k in np.unique(points):
        own = points == k
        moved = z[own, :p] @ posterior.roots[k].T
        theta[own, :p] = moved
        theta[own, p:] = z[own, p:] * posterior.spreads[k] - moved @ posterior.slopes[k].T
        theta[own] += posterior.modes[k]
    return theta


def mixture_sample(posterior: Posterior, n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """``n`` draws of (theta, log sigma) from the Laplace mixture and their log proposal density."""
    rng = np.random.default_rng([seed, 7919])
    k = rng.choice(len(posterior.weights), size=n, p=posterior.weights)
    z = rng.standard_normal((n, posterior.dim))
    jitter = rng.uniform(-0.5, 0.5, size=n) * posterior.spacing
    theta = gaussian_draws(posterior, k, z)
    log_sigma = posterior.log_sigma[k] + jitter
    logdet = np.log(posterior.roots.diagonal(axis1=1, axis2=2)).sum(axis=1) + np.log(posterior.spreads).sum(axis=1)
    log_q = (-0.5 * np.sum(z**2, axis=1) - 0.5 * posterior.dim * np.log(2 * np.pi) - logdet[k]
             + np.log(posterior.weights[k]) - np.log(posterior.spacing))
    return np.column_stack([theta, log_sigma]), log_q


def _log_partition(x: np.ndarray, g: np.ndarray, beta: np.ndarray, effects: np.ndarray, rows: int = 16) -> np.ndarray:
    """Sum over the rows of ``log(1 + exp(eta))`` for each candidate (a column of ``beta`` and ``effects``)."""
    total = np.zeros(beta.shape[1])
    space = np.empty((rows, beta.shape[1]))
    for start in range(0, len(x), rows):
        part = x[start : start + rows]
        eta = np.matmul(part, beta, out=space[: len(part)])
        eta += effects[g[start : start + rows]]
        if eta.max() > 40.0:  # beyond 40 the term is the value itself
            total += np.maximum(eta - 40.0, 0.0).sum(axis=0)
            np.minimum(eta, 40.0, out=eta)
        np.exp(eta, out=eta)
        eta += 1.0
        total += np.log(np.prod(eta, axis=0))  # one logarithm for the product of all rows
    return total


def _candidate_loglik(design: DataFrame, candidates: np.ndarray, groups: list, p: int) -> np.ndarray:
    """Log-likelihood of every candidate over all design rows, in one distributed pass.

    The candidates are broadcast; each task returns one partial sum per
    candidate and Spark adds them up by candidate index.
    """
    spark = design.sparkSession
    bc = spark.sparkContext.broadcast(candidates)
    n_groups = len(groups)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        beta, effects = bc.value[:, :p].T, bc.value[:, p : p + n_groups].T
        total = np.zeros(len(bc.value))
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["x"].to_numpy()).astype(float)
            y = pdf["y"].to_numpy().astype(float)
            g = group_codes(pdf["model_site"], groups)
            total += (y @ x) @ beta + np.bincount(g, y, n_groups) @ effects
            for first in range(0, len(total), CANDIDATE_BLOCK):
                block = slice(first, first + CANDIDATE_BLOCK)
                total[block] -= _log_partition(x, g, np.ascontiguousarray(beta[:, block]), np.ascontiguousarray(effects[:, block]))
        yield pd.DataFrame({"j": np.arange(len(total), dtype="int32"), "ll": total})

    summed = design.mapInPandas(run, "j int, ll double").groupBy("j").agg(F.sum("ll").alias("ll")).toArrow()
    out = np.zeros(len(candidates))
    out[summed.column("j").to_numpy()] = summed.column("ll").to_numpy()
    bc.unpersist()
    return out


def _reweight(design: DataFrame, posterior: Posterior, tau: np.ndarray, sigma_scale: float, n: int) -> None:
    """Importance-weight mixture candidates by the exact posterior and resample the kept draws."""
    p, n_groups = len(posterior.terms), len(posterior.groups)
    cand, log_q = mixture_sample(posterior, n, posterior.seed)
    ll = _candidate_loglik(design, cand[:, :-1], posterior.groups, p)
    beta, u, log_sigma = cand[:, :p], cand[:, p:p + n_groups], cand[:, -1]
    sigma = np.exp(log_sigma)
    log_p = (ll - 0.5 * np.sum(beta**2 / tau**2, axis=1) - 0.5 * np.sum(u**2, axis=1) / sigma**2
             - n_groups * log_sigma + _log_halfnormal(sigma, sigma_scale) + log_sigma)
    lw = log_p - log_q
    w = np.exp(lw - lw.max())
    w /= w.sum()
    posterior.ess = float(1.0 / np.sum(w**2))
    log.info("importance sampling: %d candidates, effective sample size %.0f", n, posterior.ess)
    posterior.sample = np.column_stack([beta, sigma, u])
    posterior.sample_weights = w
    kept = posterior.chains * posterior.draws_per_chain
    rng = np.random.default_rng([posterior.seed, 104723])
    positions = (rng.uniform() + np.arange(kept)) / kept
    idx = np.minimum(np.searchsorted(np.cumsum(w), positions), n - 1)
    posterior.draw_index = rng.permutation(idx)


def posterior_moments(spark, posterior: Posterior) -> DataFrame:
    """``(parameter, mean, sd)`` for every term, sigma and group effect."""
    means, sds = posterior.moments()
    rows = [(n, float(m), float(s)) for n, m, s in zip(posterior.parameter_names(), means, sds)]
    return spark.createDataFrame(rows, "parameter string, mean double, sd double")
