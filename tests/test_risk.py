"""The risk job: what is published, and that publishing changes nothing else."""

import os

import pytest

from rollcall.model.fit import fit_random_intercept_logit
from rollcall.plans import risk
from rollcall.sources.tables import Inputs


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return Inputs(spark, os.path.join(data_root, "sf0.001"))


@pytest.fixture(scope="module")
def fitted(inputs):
    return risk.fit_model(inputs)


def test_publishing_first_rows_leaves_the_model_and_its_table_alone(inputs, fitted, tmp_path, monkeypatch):
    before = sorted(map(str, risk.risk_table(fitted).collect()))
    assert len(before) == fitted.score.count()
    monkeypatch.setattr(risk, "fit_model", lambda inputs, score: fitted)
    out = str(tmp_path / "risk")
    for _ in range(2):  # the second run replaces the first one's files
        published = risk.publish_risk_table(inputs, out, on_duplicate="first", order=["site", "next_site", "address"])
    stored = inputs.spark.read.csv(out, header=True)
    assert stored.columns == list(risk.RISK_COLUMNS)
    entities = fitted.score.select("entity_id").distinct().count()
    assert stored.count() == published.count() == entities
    assert sorted(map(str, risk.risk_table(fitted).collect())) == before


def test_duplicates_stop_the_job_before_the_fit(inputs, fitted, tmp_path, monkeypatch):
    twice = fitted.score.union(fitted.score)
    monkeypatch.setattr(risk.P, "enriched_scoring_table", lambda inputs: twice)
    monkeypatch.setattr(risk, "fit_model", lambda *a, **k: pytest.fail("the fit ran"))
    with pytest.raises(ValueError):
        risk.publish_risk_table(inputs, str(tmp_path / "never"))


def test_bands_and_summary_follow_the_probabilities(fitted):
    table = risk.risk_table(fitted)
    rows = table.collect()
    known = [r.predicted_prob for r in rows if r.predicted_prob is not None]
    assert known and all(0 < p < 1 for p in known)
    summary = risk.score_summary(table).first()
    assert (summary.max_prob, summary.min_prob) == (max(known), min(known))
    assert summary.mean_prob == pytest.approx(sum(known) / len(known))
    counts = {(r.site, r.attrition_risk): r.row_count for r in risk.risk_band_counts(table).collect()}
    assert sum(counts.values()) == len(rows)


def test_a_fit_with_many_groups(spark):
    rows = [(float((i * 7 + g) % 3 == 0), f"site{g:04d}", [1.0, (i % 5) - 2.0]) for g in range(300) for i in range(6)]
    design = spark.createDataFrame(rows, "y double, model_site string, x array<double>")
    posterior = fit_random_intercept_logit(design, ["Intercept", "slope"], {"sigma": 2.5}, draws=50, candidates_per_draw=2)
    assert len(posterior.groups) == 300


def test_forecast_counts_every_entity_once(spark):
    import numpy as np

    from rollcall.model.posterior import DrawSet
    from rollcall.plans.forecast import enrolment_forecast

    n = 4000
    draws = DrawSet(["Intercept"], ["s"], np.repeat(0, n), np.arange(n), np.zeros((n, 1)), np.zeros((n, 1)), np.zeros(n), 0)
    # made up: a half leaves, but for entity 30, whose two rows say 50% and next to nothing
    rows = [(i, "a", "1", [1.0], "s") for i in range(4)] + [(1, "b", "1", [1.0], "s"), (2, "a", None, [1.0], "s"), (3, None, "0", [1.0], "s")]
    rows += [(10, None, "1", None, "s"), (20, "c", "1", None, "s"), (20, "c", "1", [1.0], None), (30, "d", None, [1.0], "s"), (30, "d", None, [1.0], "t")]
    draws.groups, draws.effects = ["s", "t"], np.column_stack([np.zeros(n), np.full(n, -50.0)])
    df = spark.createDataFrame(rows, "entity_id long, next_site string, next_level string, x array<double>, model_site string")
    got = sorted((tuple(r) for r in enrolment_forecast(df, draws).collect()), key=str)
    want = [("a", "1", 4, 0, 2.0, 0.0, 4.0), ("c", "1", 1, 0, 0.5, 0.0, 1.0), ("d", None, 1, 0, 0.75, 0.0, 1.0), (None, "1", 1, 1, 0.0, 0.0, 0.0)]
    assert got == sorted(want, key=str)
