"""The pooled logistic model: fit against an exact sampler, summaries and scoring against brute force."""

import math

import numpy as np
import pandas as pd
import pytest

from rollcall.model.fit import fit_random_intercept_logit
from rollcall.model.posterior import DrawSet, chain_diagnostics, diagnose, posterior_summary
from rollcall.model.score import predict_draws, predict_mean

TERMS = ["Intercept", "a", "b"]
SCALES = {"Intercept": 3.0, "a": 2.5, "b": 2.5, "sigma": 3.0}


def _synthetic(seed=3, n=600):
    rng = np.random.default_rng(seed)
    groups = np.array(["g0", "g1", "g2", "g3", "g4", "g5"])
    sizes = np.array([0.35, 0.25, 0.2, 0.1, 0.07, 0.03])
    g = rng.choice(len(groups), size=n, p=sizes)
    x = np.column_stack([np.ones(n), rng.normal(size=n), rng.binomial(1, 0.3, size=n)])
    u = np.array([0.8, -0.5, 0.0, 0.4, -0.9, 0.3])
    eta = x @ np.array([-1.0, 0.9, -0.6]) + u[g]
    y = rng.binomial(1, 1 / (1 + np.exp(-eta)))
    return x, y, groups[g], list(groups)


def _hmc(x, y, gnames, groups, iters=7000, burn=1500, seed=11):
    """Reference posterior by Hamiltonian Monte Carlo in the non-centred parameterisation."""
    p, n_groups = x.shape[1], len(groups)
    gi = np.array([groups.index(v) for v in gnames])
    tau = np.array([SCALES[t] for t in TERMS])
    s_sig = SCALES["sigma"]

    def logp(q):
        b, z, ls = q[:p], q[p:p + n_groups], q[-1]
        sg = math.exp(ls)
        u = sg * z
        eta = x @ b + u[gi]
        pr = 1 / (1 + np.exp(-eta))
        lp = np.sum(y * eta - np.logaddexp(0, eta)) - 0.5 * np.sum(b**2 / tau**2) - 0.5 * np.sum(z**2) \
            - sg**2 / (2 * s_sig**2) + ls
        r = y - pr
        gu = np.bincount(gi, r, n_groups)
        grad = np.concatenate([x.T @ r - b / tau**2, gu * sg - z, [np.sum(gu * u) - sg**2 / s_sig**2 + 1]])
        return lp, grad

    rng = np.random.default_rng(seed)
    dim = p + n_groups + 1
    q = np.zeros(dim)
    q[-1] = math.log(0.5)
    out = []
    for it in range(iters):
        mom = rng.standard_normal(dim)
        lp0, g = logp(q)
        qn, mn = q.copy(), mom + 0.5 * 0.08 * g
        e = 0.08 * rng.uniform(0.7, 1.3)
        for step in range(30):
            qn = qn + e * mn
            lp1, g = logp(qn)
            if step < 29:
                mn = mn + e * g
        mn = mn + 0.5 * e * g
        if math.log(rng.uniform()) < (lp1 - 0.5 * mn @ mn) - (lp0 - 0.5 * mom @ mom):
            q = qn
        if it >= burn:
            sg = math.exp(q[-1])
            out.append(np.concatenate([q[:p], [sg], sg * q[p:p + n_groups]]))
    s = np.array(out)
    return s.mean(axis=0), s.std(axis=0)


@pytest.fixture(scope="module")
def fitted(spark):
    x, y, g, groups = _synthetic()
    pdf = pd.DataFrame({"y": y.astype("int32"), "model_site": g, "x": [row.tolist() for row in x]})
    design = spark.createDataFrame(pdf, "y int, model_site string, x array<double>").repartition(3)
    post = fit_random_intercept_logit(design, TERMS, SCALES, chains=2, draws=1000, seed=1)
    return post, (x, y, g, groups)


def test_fit_matches_exact_posterior_moments(fitted):
    post, (x, y, g, groups) = fitted
    assert post.groups == groups
    mean, sd = post.moments()
    ref_mean, ref_sd = _hmc(x, y, g, groups)
    names = post.parameter_names()
    for name, a, b, c, d in zip(names, mean, ref_mean, sd, ref_sd):
        assert abs(a - b) <= max(0.05, 0.1 * abs(b)), (name, a, b)
        assert abs(c - d) <= max(0.05, 0.1 * abs(d)), (name, c, d)
    assert post.ess > 500


def _draws(sigma=0.0):
    chain = np.repeat(np.arange(2), 5)
    draw = np.tile(np.arange(5), 2)
    beta = np.column_stack([np.linspace(-1, 1, 10), np.full(10, 2.0)])
    return DrawSet(terms=["Intercept", "a"], groups=["g1"], chain=chain, draw=draw, beta=beta,
                   effects=np.full((10, 1), 0.5), sigma=np.full(10, sigma), seed=0)


def test_predict_mean_averages_probabilities(spark):
    rows = spark.createDataFrame(
        [(1, "g1", [1.0, 0.3]), (2, "g2", [1.0, -0.2]), (3, None, [1.0, 0.0]), (4, "g1", None)],
        "entity_id long, model_site string, x array<double>",
    )
    got = {r.entity_id: r.predicted_prob for r in predict_mean(rows, _draws()).collect()}
    d = _draws()

    def expected(xv, eff):
        eta = d.beta @ np.array(xv) + eff
        return float(np.mean(1 / (1 + np.exp(-eta))))

    assert got[1] == pytest.approx(expected([1.0, 0.3], 0.5))
    assert got[2] == pytest.approx(expected([1.0, -0.2], 0.0))
    assert got[3] == pytest.approx(expected([1.0, 0.0], 0.0))
    assert got[4] is None
    # Mean of probabilities, not probability of the mean coefficients.
    assert got[1] != pytest.approx(1 / (1 + math.exp(-(0.0 + 0.6 + 0.5))))


def test_predict_draws_one_row_per_draw(spark):
    rows = spark.createDataFrame([(1, "g1", [1.0, 0.3]), (2, "g9", [1.0, 0.1])],
                                 "entity_id long, model_site string, x array<double>")
    out = predict_draws(rows, _draws(sigma=1.0), keep=["entity_id"]).toPandas()
    assert len(out) == 20
    means = out.groupby("entity_id")["prob"].mean()
    assert means[1] == pytest.approx(predict_mean(rows, _draws(sigma=1.0)).toPandas().set_index("entity_id")
                                     .loc[1, "predicted_prob"])
    # An unseen group draws its effect from Normal(0, sigma^2): the same in every task.
    again = predict_draws(rows.repartition(2), _draws(sigma=1.0), keep=["entity_id"]).toPandas()
    pd.testing.assert_frame_equal(out.sort_values(["entity_id", "chain", "draw"]).reset_index(drop=True),
                                  again.sort_values(["entity_id", "chain", "draw"]).reset_index(drop=True))


def test_posterior_summary_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    values = {"hot": rng.gamma(2.0, size=3000), "cold": rng.normal(size=40), "tie": np.array([1.0, 1.0, 2.0, 2.0, 3.0])}
    rows = [(k, float(v)) for k, vs in values.items() for v in vs]
    df = spark.createDataFrame(rows, "parameter string, value double").repartition(5)
    got = {r.parameter: r for r in posterior_summary(df).collect()}
    for k, vs in values.items():
        v = np.sort(vs)
        n = len(v)
        span = int(math.floor(0.94 * n))
        widths = v[span:] - v[: n - span]
        i = int(np.argmin(widths))
        r = got[k]
        assert r.n == n
        assert r.mean == pytest.approx(v.mean())
        assert r.sd == pytest.approx(v.std(ddof=1))
        assert (r.hdi_low, r.hdi_high) == (pytest.approx(v[i]), pytest.approx(v[i + span]))


def test_diagnostics_flag_disagreeing_chains(spark):
    rng = np.random.default_rng(2)
    good = rng.normal(size=(4, 1000))
    bad = good + np.array([[0.0], [0.0], [0.0], [2.0]])
    d_good, d_bad = diagnose(good), diagnose(bad)
    assert 0.99 < d_good["r_hat"] < 1.01
    assert d_good["ess_bulk"] > 2500 and d_good["ess_tail"] > 2000
    assert d_bad["r_hat"] > 1.2
    rows = [("x", c, i, float(good[c, i])) for c in range(4) for i in range(1000)]
    df = spark.createDataFrame(rows, "parameter string, chain int, draw int, value double")
    r = chain_diagnostics(df).first()
    assert r.draws == 4000 and r.r_hat == pytest.approx(d_good["r_hat"])


def test_diagnostics_use_all_of_a_longer_chain():
    rng = np.random.default_rng(3)
    short, long = rng.normal(size=400), rng.normal(size=2000)
    good = diagnose([short, long])
    assert good["r_hat"] < 1.02 and good["ess_bulk"] > 1800
    long[1000:] += 3  # beyond the length of the short chain
    assert diagnose([short, long])["r_hat"] > 1.2


def test_site_effect_summary_against_the_draws(spark, fitted):
    from rollcall.model.fit import group_parameter
    from rollcall.model.posterior import posterior_draws
    from rollcall.plans.risk import site_effect_summary

    post, (x, y, g, groups) = fitted
    design = spark.createDataFrame(
        pd.DataFrame({"y": y.astype("int32"), "model_site": g, "x": [row.tolist() for row in x]}),
        "y int, model_site string, x array<double>",
    )
    got = {r.model_site: r for r in site_effect_summary(spark, post, design).collect()}
    draws = posterior_draws(spark, post, post.chains, post.draws_per_chain, post.seed).toPandas()
    assert set(got) == set(groups)
    for site in groups:
        v = np.sort(draws.loc[draws["parameter"] == group_parameter(site), "value"].to_numpy())
        n, k = len(v), int(math.floor(0.94 * len(v)))
        i = int(np.argmin(v[k:] - v[: n - k]))
        r = got[site]
        assert r.training_rows == int((g == site).sum())
        assert abs(r.observed_rate - y[g == site].mean()) < 1e-12
        assert abs(r.mean - v.mean()) < 1e-9 and abs(r.sd - v.std(ddof=1)) < 1e-9
        assert (r.hdi_low, r.hdi_high) == (v[i], v[i + k])


def test_group_codes_match_a_per_row_lookup():
    from rollcall.model.fit import group_codes

    groups = ["A", "B", "Other", None]
    index = {g: i for i, g in enumerate(groups)}
    # Made-up site values: repeats, NULL as None and as NaN.
    values = ["B", None, "A", float("nan"), "Other", "B", "B", None]
    want = [index[None if isinstance(v, float) and math.isnan(v) else v] for v in values]
    assert group_codes(pd.Series(values, dtype=object), groups).tolist() == want
    assert group_codes(pd.Series([], dtype=object), groups).tolist() == []
    with pytest.raises(KeyError):
        group_codes(pd.Series(["Z"]), groups)
    with pytest.raises(KeyError):
        group_codes(pd.Series([None]), ["A"])


def _made_up_rows(n: int, groups: int):
    rng = np.random.default_rng(5)
    x = np.column_stack([np.ones(n), rng.normal(size=(n, 2))])
    return x, rng.integers(0, groups, n), (rng.random(n) < 0.3).astype(float), rng


def test_candidates_are_weighed_in_little_memory():
    import tracemalloc

    from rollcall.model import fit

    x, g, _, rng = _made_up_rows(500, 4)
    beta, effects = rng.normal(size=(3, fit.CANDIDATE_BLOCK)), rng.normal(size=(4, fit.CANDIDATE_BLOCK))
    beta[0, :5] = 60.0  # beyond the range where the exponential is taken
    tracemalloc.start()
    got = fit._log_partition(x, g, beta, effects)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    np.testing.assert_allclose(got, np.logaddexp(0.0, x @ beta + effects[g]).sum(axis=0), rtol=1e-12)
    assert peak < 2**20


def test_a_pass_sums_each_group_at_each_grid_point():
    from rollcall.model import fit

    x, g, y, rng = _made_up_rows(300, 4)
    theta = rng.normal(size=(2, 7))
    rows = pd.DataFrame({"y": y, "model_site": [f"s{i}" for i in g], "x": list(x)})
    (out,) = fit._partial_sums(theta, [f"s{i}" for i in range(4)], 3)(iter([rows]))
    for k, group, packed in out.itertuples(index=False):
        own = g == group
        xs, ys = x[own], y[own]
        eta = xs @ theta[k, :3] + theta[k, 3 + group]
        p = 1 / (1 + np.exp(-eta))
        w, r = p * (1 - p), ys - p
        pairs = (xs.T * w @ xs)[np.triu_indices(3)]
        want = [w.sum(), *(w @ xs), *pairs, r.sum(), *(r @ xs), (ys * eta - np.logaddexp(0, eta)).sum()]
        np.testing.assert_allclose(np.frombuffer(packed), want, rtol=1e-9, atol=1e-9)
    assert len(out) == 8
