"""Drift and cross-validation on made-up rows with known effects."""

import numpy as np
import pytest

from rollcall import config as C
from rollcall.plans import validation


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up labelled rows: absence drives leaving, more so in the second period."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(1600):
        period = ("first", "second")[i % 2]
        values = {p: float(rng.integers(0, 5)) if p in C.DEFAULT_SPEC.standardized else float(rng.random() < 0.4) for p in C.DEFAULT_SPEC.predictors}
        values["absent_rate"] = float(rng.random())
        values["outlier"] = 0.0
        slope = 2.0 if period == "first" else 6.0
        left = rng.random() < 1 / (1 + np.exp(2 - slope * values["absent_rate"]))
        rows.append((period, i, f"s{i % 3}" if i % 7 else None, bool(left), *values.values()))
    return spark.createDataFrame(rows, ["period", "entity_id", "site", "attrited", *C.DEFAULT_SPEC.predictors])


def test_drift_shows_the_stronger_effect(labelled):
    rows = {r.parameter: r for r in validation.coefficient_drift(labelled).collect()}
    assert set(rows) == {"Intercept", *C.DEFAULT_SPEC.predictors, "sigma"}
    slope = rows["absent_rate"]
    assert slope.mean_first == pytest.approx(2, abs=1) and slope.mean_second == pytest.approx(6, abs=1.5)
    assert slope.prob_higher > 0.95
    if "outlier" in C.DEFAULT_SPEC.predictors:
        assert rows["outlier"].mean_first is None and rows["outlier"].prob_higher is None


def test_cross_validation_scores_each_row_once(labelled):
    rows = {r.fold: r for r in validation.cross_validation(labelled.filter("period = 'second'")).collect()}
    assert sorted(rows) == ["0", "1", "2", "3", "4", "all"]
    assert rows["all"].row_count == 800 == sum(r.row_count for f, r in rows.items() if f != "all")
    assert rows["all"].auc > 0.75 and rows["all"].mean_prob == pytest.approx(rows["all"].not_returned / 800, abs=0.04)
