"""Fit, score and publish: the risk table of the scoring period.

``fit_model`` builds the enriched training and scoring tables, the design
rows and the priors, fits the pooled logistic model and keeps its draws.
``risk_table`` scores every enriched scoring row with the mean probability
over the draws and bands it. ``publish_risk_table`` runs the whole job with
its checks and writes the CSV output.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall import config as C
from rollcall.config import ModelSpec, Period
from rollcall.functions.expressions import risk_band
from rollcall.model import design as D
from rollcall.model.fit import Posterior, fit_random_intercept_logit, group_parameter
from rollcall.model.posterior import DrawSet, draw_set, posterior_draws, posterior_summary
from rollcall.model.score import predict_mean
from rollcall.plans import features as P
from rollcall.plans.checks import require_unique
from rollcall.sources.storage import written
from rollcall.sources.tables import Inputs, write_csv

log = logging.getLogger(__name__)

RISK_COLUMNS = (
    "entity_id", "gender", "ethnicity", "level", "next_level", "site", "next_site", "address", "tardy_rate",
    "absent_rate", "reprimands", "suspensions", "language_support", "learning_support", "meal_support", "outlier",
    "tenure", "commute_bin", "commute", "nearby_incidents", "predicted_prob", "attrition_risk",
)
FLAG_COLUMNS = ("language_support", "learning_support", "meal_support", "outlier")


@dataclass
class FittedModel:
    spec: ModelSpec
    moments: D.Moments
    posterior: Posterior
    draws: DrawSet
    train: DataFrame
    score: DataFrame
    design: DataFrame


def fit_model(
    inputs: Inputs,
    train_period: Period = C.TRAIN_PERIOD,
    score_period: Period = C.SCORE_PERIOD,
    spec: ModelSpec = C.DEFAULT_SPEC,
    settings: C.SamplerSettings = C.SamplerSettings(),
    report: str = C.AREA_REPORT,
    train_report: str | None = None,
    score: DataFrame | None = None,
) -> FittedModel:
    """Fit on the training period's rows, with what scoring the second period's rows needs.

    ``report`` is the area report of both tables, unless ``train_report`` names another for
    training. ``score`` is the enriched scoring table if the caller has it already.
    """
    # Both enriched tables feed several aggregates (moments, priors, site sets) and the
    # scoring pass; they are entity-level tables, checkpointed so each is computed once
    # and a lost executor does not send the fact-table scans back through the plan.
    train = written(P.enriched_training_table(inputs, train_period, train_report or report))
    if score is None:
        score = written(P.enriched_scoring_table(inputs, score_period, report))
    design, moments = D.design_matrix(train, score, spec)
    scales = D.prior_scales(design, spec)
    terms = D.term_names(spec)
    posterior = fit_random_intercept_logit(design, terms, scales, chains=settings.chains, draws=settings.draws,
                                           seed=settings.seed)
    draws = draw_set(posterior, settings.chains, settings.draws, settings.seed)
    return FittedModel(spec, moments, posterior, draws, train, score, design)


def scoring_rows(fitted: FittedModel, score: DataFrame | None = None) -> DataFrame:
    """Enriched scoring rows with their design vector ``x`` and ``model_site``."""
    return D.scoring_design(fitted.score if score is None else score, fitted.train, fitted.moments, fitted.spec,
                            sites_of=fitted.score)


def score_rows(fitted: FittedModel, score: DataFrame | None = None) -> DataFrame:
    """Enriched scoring rows with the posterior mean probability (NULL if a predictor is NULL)."""
    return predict_mean(scoring_rows(fitted, score), fitted.draws, x="x", group="model_site")


def risk_table(fitted: FittedModel, score: DataFrame | None = None) -> DataFrame:
    """Published columns: flags as 0/1, the area count as ``nearby_incidents``, probability and band.

    ``score`` replaces the rows to publish; the sites of the model stay those of the fit.
    """
    out = score_rows(fitted, score)
    for c in FLAG_COLUMNS:
        out = out.withColumn(c, F.col(c).cast("int"))
    out = out.withColumnRenamed("area_incidents", "nearby_incidents")
    out = out.withColumn("attrition_risk", risk_band("predicted_prob", C.RISK_BANDS, C.RISK_FLOOR_BAND))
    return out.select(*RISK_COLUMNS)


def score_summary(risk: DataFrame) -> DataFrame:
    """Mean, maximum and minimum predicted probability (NULLs skipped), one row."""
    return risk.agg(
        F.avg("predicted_prob").alias("mean_prob"),
        F.max("predicted_prob").alias("max_prob"),
        F.min("predicted_prob").alias("min_prob"),
    )


def risk_band_counts(risk: DataFrame) -> DataFrame:
    return risk.groupBy("site", "attrition_risk").agg(F.count(F.lit(1)).alias("row_count"))


def publish_risk_table(inputs: Inputs, output: str, on_duplicate: str = "error", order: list | None = None,
                       columns: list[str] | None = None) -> DataFrame:
    """Fit on the enriched training table, score, report and write the risk table as CSV.

    ``on_duplicate`` is ``"error"`` (an entity scored twice fails the job),
    ``"first"`` (keep the first row by ``order``) or ``"keep"``. ``columns``
    limits the written columns, e.g. to leave out addresses.
    """
    inputs.validate_all()
    score = written(P.enriched_scoring_table(inputs))
    published = score if on_duplicate == "keep" else require_unique(score, "entity_id", on_duplicate, order)
    fitted = fit_model(inputs, score=score)
    risk = risk_table(fitted, published)
    summary = score_summary(risk).first()
    log.info("predicted probability: mean %s, max %s, min %s", summary["mean_prob"], summary["max_prob"],
             summary["min_prob"])
    for row in posterior_summary(posterior_draws(inputs.spark, fitted.posterior)).collect():
        log.info("posterior %s: mean %.4f sd %.4f hdi [%.4f, %.4f]", row["parameter"], row["mean"], row["sd"],
                 row["hdi_low"], row["hdi_high"])
    write_csv(risk, output, columns)
    return risk


def site_effect_summary(spark, posterior: Posterior, design: DataFrame) -> DataFrame:
    """Per model site: training rows, observed not-return rate, and the posterior mean, SD and
    94% interval of the site's pooled intercept.

    Small sites are pulled towards 0 more strongly than large ones; putting each effect next
    to its row count and raw rate shows by how much. The draws are the fit's own seeded draws.
    """
    draws = posterior_draws(spark, posterior, posterior.chains, posterior.draws_per_chain, posterior.seed)
    names = [group_parameter(g) for g in posterior.groups]
    summary = posterior_summary(draws.filter(F.col("parameter").isin(names)))
    # One row per fitted group.
    sites = spark.createDataFrame([(group_parameter(g), g) for g in posterior.groups],
                                  "parameter string, model_site string")
    rows = design.groupBy(F.col("model_site").alias("_site")).agg(
        F.count(F.lit(1)).alias("training_rows"), F.avg("y").alias("observed_rate")
    )
    out = summary.join(sites, "parameter").join(rows, F.col("model_site").eqNullSafe(F.col("_site")), "left")
    return out.select(
        "model_site", F.coalesce("training_rows", F.lit(0)).cast("long").alias("training_rows"), "observed_rate",
        "mean", "sd", "hdi_low", "hdi_high",
    )


def risk_calibration(fitted: FittedModel, bins: int = 10) -> DataFrame:
    """Observed not-return rate of the training design rows per tenth of their posterior mean
    probability: a check of the fit on the rows it was fitted to (no later outcomes needed)."""
    from rollcall.operators.reports import calibration_table

    scored = predict_mean(fitted.design, fitted.draws, x="x", group="model_site")
    return calibration_table(scored, "predicted_prob", "y", bins)
