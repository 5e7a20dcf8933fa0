"""Does the risk model hold? Fits on parts of the labelled rows, compared with each other and with what happened."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall import config as C
from rollcall.model import design as D
from rollcall.model.fit import Posterior, fit_random_intercept_logit
from rollcall.model.posterior import draw_set
from rollcall.model.score import predict_mean
from rollcall.plans.outcomes import risk_outcome_check
from rollcall.sources.storage import written


@dataclass
class SiteFit:
    """A fit with the sites as stored for groups, without predictors that are constant in its rows."""

    spec: C.ModelSpec
    moments: D.Moments
    posterior: Posterior

    def design(self, rows: DataFrame) -> DataFrame:
        return _design(rows, self.moments, self.spec)


def _design(rows: DataFrame, moments: D.Moments, spec: C.ModelSpec) -> DataFrame:
    return rows.select(F.col(spec.label).cast("int").alias("y"), F.col(spec.group).alias("model_site"), D.design_vector(moments, spec).alias("x"))


def fit_sites(rows: DataFrame, moments: D.Moments | None = None, spec: C.ModelSpec = C.DEFAULT_SPEC) -> SiteFit:
    """Fit on complete labelled ``rows``, standardised by ``moments`` or else by their own."""
    moments = moments or D.moments(rows, spec)
    scales = D.prior_scales(_design(rows, moments, spec), spec)
    spec = spec.only({p for p in spec.predictors if scales[p] is not None})
    return SiteFit(spec, moments, fit_random_intercept_logit(_design(rows, moments, spec), D.term_names(spec), scales))


def coefficient_drift(labelled: DataFrame, spec: C.ModelSpec = C.DEFAULT_SPEC) -> DataFrame:
    """The effects of both periods side by side, from a fit for each ``period`` ('first' and 'second').

    Both are standardised over all rows together, so that they compare. ``prob_higher`` is
    the probability that the second period's value is the larger one.
    """
    rows = written(D.complete_rows(labelled, spec))
    moments = D.moments(rows, spec)
    values = []
    for period in ("first", "second"):
        fit = fit_sites(rows.filter(F.col("period") == period), moments, spec)
        means, sds = fit.posterior.moments()
        sample = fit.posterior.sample[fit.posterior.draw_index]
        names = [*fit.posterior.terms, "sigma"]
        values.append({name: (float(means[i]), float(sds[i]), np.sort(sample[:, i])) for i, name in enumerate(names)})
    table = []
    for name in [*D.term_names(spec), "sigma"]:
        first, second = (v.get(name) for v in values)
        higher = float(np.searchsorted(first[2], second[2]).mean() / len(first[2])) if first and second else None
        table.append((name, *(first or (None, None))[:2], *(second or (None, None))[:2], higher))
    return labelled.sparkSession.createDataFrame(table, "parameter string, mean_first double, sd_first double, mean_second double, sd_second double, prob_higher double")


def out_of_fold_scores(labelled: DataFrame, folds: int = 5, spec: C.ModelSpec = C.DEFAULT_SPEC) -> DataFrame:
    """``fold, predicted_prob, not_returned`` of every complete row, scored by a fit that never saw its entity."""
    rows = D.complete_rows(labelled, spec).withColumn("fold", F.pmod("entity_id", F.lit(folds)).cast("string"))
    rows = written(rows)
    scored = []
    for fold in sorted(r["fold"] for r in rows.select("fold").distinct().collect()):
        fit = fit_sites(rows.filter(F.col("fold") != fold), spec=spec)
        held = predict_mean(fit.design(rows.filter(F.col("fold") == fold)), draw_set(fit.posterior))
        scored.append(held.select(F.lit(fold).alias("fold"), "predicted_prob", (F.col("y") == 1).alias("not_returned")))
    return written(reduce(DataFrame.union, scored))


def cross_validation(labelled: DataFrame, folds: int = 5, spec: C.ModelSpec = C.DEFAULT_SPEC) -> DataFrame:
    """Accuracy of scores from fits that never saw the entity, for each fold of entities and over all."""
    every = out_of_fold_scores(labelled, folds, spec)
    folds_of = [r["fold"] for r in every.select("fold").distinct().orderBy("fold").collect()]
    parts = [(name, every.filter(F.col("fold") == name)) for name in folds_of] + [("all", every)]
    checks = [risk_outcome_check(part).select(F.lit(name).alias("fold"), "row_count", "not_returned", "mean_prob", "brier", "auc") for name, part in parts]
    return reduce(DataFrame.union, checks)
