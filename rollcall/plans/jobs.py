"""Runnable jobs: each takes a SparkSession and the folder of input tables.

Every function here reads the validated inputs of ``root`` and returns a lazy
DataFrame; nothing is collected. They are the library's entry points for
batch schedulers and notebooks alike, and are thin: the work lives in the
operators and feature builders they compose.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall import config as C
from rollcall.operators import cohort as K
from rollcall.operators import enrich as E
from rollcall.operators import history as H
from rollcall.operators import identity as I
from rollcall.operators import quality as Q
from rollcall.operators import reports as R
from rollcall.operators import transitions as X
from rollcall.plans import features as P
from rollcall.plans import outcomes as O
from rollcall.sources.schemas import INPUT_TABLES
from rollcall.sources.storage import written
from rollcall.sources.tables import Inputs, load_commutes as _load_commutes
from rollcall.sources.tables import profile_inputs as _profile_inputs
from rollcall.sources.tables import table_path

TRAIN, SCORE = C.TRAIN_PERIOD, C.SCORE_PERIOD


def _cohort(inputs: Inputs, on: date = TRAIN.snapshot) -> DataFrame:
    return K.cohort_ids(inputs["daily_status"], on)


# Inputs -------------------------------------------------------------------------------------------

def profile_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Row count and column names of every input table, as stored."""
    return _profile_inputs({name: spark.read.parquet(table_path(root, name)) for name in INPUT_TABLES})


def load_commutes(spark: SparkSession, root: str) -> DataFrame:
    """The commute extract with NaN times as NULL; rows without an entity id are set aside."""
    loaded, _quarantined = _load_commutes(Inputs(spark, root)["commutes"])
    return loaded


def area_report_for_quarter(spark: SparkSession, root: str, as_of: date = date(2023, 5, 15)) -> DataFrame:
    """The area incident report of the calendar quarter containing ``as_of``."""
    from rollcall.sources.reports import report_for_quarter

    return report_for_quarter(Inputs(spark, root)["area_incidents"], as_of)


# Cohort and per-entity features --------------------------------------------------------------------

def snapshot_cohort(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return K.snapshot_cohort(inputs["daily_status"], inputs["entities"], TRAIN.snapshot)


def attrition_label(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    label = K.attrition_label(_cohort(inputs), inputs["daily_status"], TRAIN.outcome, TRAIN.min_present_days)
    return label.select("entity_id", "present_days", "attrited")


def attendance_profile(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return K.attendance_profile(inputs["daily_status"], _cohort(inputs), TRAIN.attendance)


def incident_counts(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return K.incident_counts(inputs["incidents"], _cohort(inputs), TRAIN.reprimands, TRAIN.suspensions)


def attributes_on(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return K.attributes_on(inputs["demographics"], _cohort(inputs), TRAIN.snapshot).select(*K.ATTRIBUTE_COLUMNS)


def primary_address(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return K.primary_address(inputs["contacts"], _cohort(inputs))


def outlier_flag(spark: SparkSession, root: str) -> DataFrame:
    return K.outlier_flag(Inputs(spark, root)["outlier_runs"], TRAIN.outlier_year)


def tenure_class(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return K.tenure_class(inputs["entity_info"], _cohort(inputs), TRAIN.tenure_cutoff)


def training_table(spark: SparkSession, root: str) -> DataFrame:
    return P.training_table(Inputs(spark, root), TRAIN)


def scoring_table(spark: SparkSession, root: str) -> DataFrame:
    return P.scoring_table(Inputs(spark, root), SCORE)


# Transitions and enrichment -----------------------------------------------------------------------

def normalize_movements(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return X.normalize_movements(inputs["movements"], inputs["site_areas"])


def normalize_placements(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return X.normalize_placements(inputs["placements"], inputs["site_areas"])


def next_site(spark: SparkSession, root: str) -> DataFrame:
    return P.next_site_table(Inputs(spark, root), SCORE)


def next_level(spark: SparkSession, root: str) -> DataFrame:
    return P.next_level_table(Inputs(spark, root), SCORE)


def commute_feature(spark: SparkSession, root: str) -> DataFrame:
    return P.commute_table(Inputs(spark, root))


def area_exposure(spark: SparkSession, root: str) -> DataFrame:
    return P.area_table(Inputs(spark, root))


def area_incident_counts(spark: SparkSession, root: str) -> DataFrame:
    return E.area_incident_counts(Inputs(spark, root)["area_incidents"])


def enriched_training_table(spark: SparkSession, root: str) -> DataFrame:
    return P.enriched_training_table(Inputs(spark, root), TRAIN)


def enriched_scoring_table(spark: SparkSession, root: str) -> DataFrame:
    return P.enriched_scoring_table(Inputs(spark, root), SCORE)


def harmonize_levels(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return E.harmonize_levels(P.training_table(inputs, TRAIN), P.scoring_table(inputs, SCORE))


def site_level_difference(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return E.site_level_difference(P.training_table(inputs, TRAIN), P.scoring_table(inputs, SCORE))


def unmapped_sites(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return E.unmapped_sites(P.scoring_table(inputs, SCORE), inputs["site_areas"])


# Reports ------------------------------------------------------------------------------------------

def site_retention_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.site_retention_summary(P.training_table(Inputs(spark, root), TRAIN))


def attrition_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return R.attrition_by_segment(P.training_table(Inputs(spark, root), TRAIN))


def attrition_by_absence_band(spark: SparkSession, root: str) -> DataFrame:
    return R.attrition_by_absence_band(P.training_table(Inputs(spark, root), TRAIN))


def chronic_absence_by_site(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return R.chronic_absence_by_site(P.training_table(inputs, TRAIN), P.scoring_table(inputs, SCORE))


def incident_rates_by_site(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return R.incident_rates_by_site(P.training_table(inputs, TRAIN), P.scoring_table(inputs, SCORE))


def daily_attendance_by_site(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    sites = K.attributes_on(inputs["demographics"], _cohort(inputs), TRAIN.snapshot)
    return R.daily_attendance_by_site(inputs["daily_status"], sites, TRAIN.attendance.start, TRAIN.attendance.end)


def next_site_flows(spark: SparkSession, root: str) -> DataFrame:
    return R.next_site_flows(P.scoring_table(Inputs(spark, root), SCORE))


def placement_status_by_site(spark: SparkSession, root: str) -> DataFrame:
    return R.placement_status_by_site(Inputs(spark, root)["placements"])


def commute_band_by_site(spark: SparkSession, root: str) -> DataFrame:
    return R.commute_band_by_site(P.enriched_scoring_table(Inputs(spark, root), SCORE))


def present_days_histogram(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return R.present_days_histogram(K.attrition_label(_cohort(inputs), inputs["daily_status"], TRAIN.outcome))


def label_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return R.label_threshold_sweep(K.attrition_label(_cohort(inputs), inputs["daily_status"], TRAIN.outcome))


def absence_rate_quantiles_by_site(spark: SparkSession, root: str) -> DataFrame:
    return R.absence_rate_quantiles_by_site(P.training_table(Inputs(spark, root), TRAIN))


def duplicate_scoring_rows(spark: SparkSession, root: str) -> DataFrame:
    from rollcall.plans.checks import duplicate_rows

    return duplicate_rows(P.enriched_scoring_table(Inputs(spark, root), SCORE))


# Fact-table health --------------------------------------------------------------------------------

def daily_status_latest(spark: SparkSession, root: str) -> DataFrame:
    return Q.daily_status_latest(Inputs(spark, root)["daily_status"])


def daily_status_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return Q.daily_status_duplicates(Inputs(spark, root)["daily_status"])


def rekeyed_entities(spark: SparkSession, root: str) -> DataFrame:
    return Q.rekeyed_entities(Inputs(spark, root)["daily_status"])


def orphan_warehouse_ids(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return Q.orphan_warehouse_ids(inputs["daily_status"], inputs["entities"])


def monthly_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return Q.monthly_status_counts(Inputs(spark, root)["daily_status"])


def approx_daily_attendees(spark: SparkSession, root: str) -> DataFrame:
    return Q.approx_daily_attendees(Inputs(spark, root)["daily_status"])


def top_entities_by_rows(spark: SparkSession, root: str) -> DataFrame:
    return Q.top_entities_by_rows(Inputs(spark, root)["daily_status"])


def cohort_overlap(spark: SparkSession, root: str) -> DataFrame:
    return Q.cohort_overlap(spark, Inputs(spark, root)["daily_status"], TRAIN.snapshot, SCORE.snapshot)


def incident_kind_counts(spark: SparkSession, root: str) -> DataFrame:
    return Q.incident_kind_counts(Inputs(spark, root)["incidents"])


# Model --------------------------------------------------------------------------------------------

def _enriched(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Both enriched tables, checkpointed: the model jobs run several aggregates over each."""
    return (written(P.enriched_training_table(inputs, TRAIN)),
            written(P.enriched_scoring_table(inputs, SCORE)))


def design_matrix(spark: SparkSession, root: str) -> DataFrame:
    from rollcall.model.design import design_matrix as build

    rows, _ = build(*_enriched(Inputs(spark, root)))
    return rows


def standardize_predictors(spark: SparkSession, root: str) -> DataFrame:
    from rollcall.model.design import standardize_predictors as build

    train, score = _enriched(Inputs(spark, root))
    return build(train, score)


def prior_table(spark: SparkSession, root: str) -> DataFrame:
    from rollcall.model.design import design_matrix as build
    from rollcall.model.design import prior_table as priors

    rows, _ = build(*_enriched(Inputs(spark, root)))
    return priors(rows)


def fit_random_intercept_logit(spark: SparkSession, root: str) -> DataFrame:
    """Posterior mean and SD of every model parameter."""
    from rollcall.model.fit import posterior_moments
    from rollcall.plans.risk import fit_model

    return posterior_moments(spark, fit_model(Inputs(spark, root)).posterior)


def posterior_draws(spark: SparkSession, root: str) -> DataFrame:
    """Seeded draws of every parameter, four chains of a thousand."""
    from rollcall.model.posterior import posterior_draws as draws
    from rollcall.plans.risk import fit_model

    return draws(spark, fit_model(Inputs(spark, root)).posterior, chains=4, draws=1000, seed=0)


def chain_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    from rollcall.model.posterior import chain_diagnostics as diagnose

    return diagnose(posterior_draws(spark, root))


def site_effect_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each model site's pooled intercept (mean, SD, 94% interval) beside its training rows and raw rate."""
    from rollcall.plans.risk import fit_model
    from rollcall.plans.risk import site_effect_summary as summarize

    fitted = fit_model(Inputs(spark, root))
    return summarize(spark, fitted.posterior, fitted.design)


def risk_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Reliability table of the fitted model over its training rows, in tenths of probability."""
    from rollcall.plans.risk import fit_model
    from rollcall.plans.risk import risk_calibration as calibrate

    return calibrate(fit_model(Inputs(spark, root)))


def risk_table(spark: SparkSession, root: str) -> DataFrame:
    from rollcall.plans.risk import fit_model
    from rollcall.plans.risk import risk_table as build

    return build(fit_model(Inputs(spark, root)))


def score_summary(spark: SparkSession, root: str) -> DataFrame:
    from rollcall.plans.risk import score_summary as summarize

    return summarize(risk_table(spark, root))


def risk_band_counts(spark: SparkSession, root: str) -> DataFrame:
    from rollcall.plans.risk import risk_band_counts as count

    return count(risk_table(spark, root))


# Outcomes -----------------------------------------------------------------------------------------

def _risk_with_outcome(spark: SparkSession, root: str) -> DataFrame:
    return O.with_outcome(risk_table(spark, root), Inputs(spark, root)["daily_status_next"])


def risk_outcome_check(spark: SparkSession, root: str) -> DataFrame:
    """How well the published risks foretold who did not return."""
    return O.risk_outcome_check(written(_risk_with_outcome(spark, root)))


def risk_fairness_check(spark: SparkSession, root: str) -> DataFrame:
    """Published risk against the actual outcome for each group of entities."""
    return O.risk_fairness_check(_risk_with_outcome(spark, root))


def retraining_table(spark: SparkSession, root: str) -> DataFrame:
    """Labelled feature rows of both periods."""
    return O.retraining_table(Inputs(spark, root))


def midyear_leavers(spark: SparkSession, root: str) -> DataFrame:
    """Entities that attended during a period but were gone by its snapshot day."""
    inputs = Inputs(spark, root)
    daily, after, people = inputs["daily_status"], inputs["daily_status_next"], inputs["demographics"]
    first = O.midyear_leavers(daily, daily, people, TRAIN).select(F.lit("first").alias("period"), "*")
    return first.union(O.midyear_leavers(daily, after, people, C.RETRAIN_PERIOD).select(F.lit("second").alias("period"), "*"))


def coefficient_drift(spark: SparkSession, root: str) -> DataFrame:
    """The model's effects in both periods, side by side."""
    from rollcall.plans.validation import coefficient_drift as compare

    return compare(retraining_table(spark, root))


def cross_validation(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the risk model on first-period entities that its fit never saw."""
    from rollcall.plans.validation import cross_validation as validate

    return validate(retraining_table(spark, root).filter("period = 'first'").drop("period"))


def recalibrated_risk_table(spark: SparkSession, root: str) -> DataFrame:
    """The published risks, corrected so that of those with 40% about 40% leave."""
    from rollcall.plans.calibration import recalibrated, reliability_table
    from rollcall.plans.validation import out_of_fold_scores

    labelled = retraining_table(spark, root).filter("period = 'first'").drop("period")
    return recalibrated(risk_table(spark, root), reliability_table(out_of_fold_scores(labelled)))


def enrolment_forecast(spark: SparkSession, root: str) -> DataFrame:
    """How many of the second period's entities each site and level can expect next period."""
    from rollcall.plans.forecast import enrolment_forecast as forecast
    from rollcall.plans.risk import fit_model, scoring_rows

    fitted = fit_model(Inputs(spark, root))
    return forecast(scoring_rows(fitted), fitted.draws)


# History and identity -----------------------------------------------------------------------------

def site_at_incident(spark: SparkSession, root: str) -> DataFrame:
    """Each incident with the site that its entity attended at the time."""
    inputs = Inputs(spark, root)
    return H.site_at_incident(inputs["incidents"], inputs["demographics"])


def absence_spells(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive absent school days of both periods."""
    return H.absence_spells(Inputs(spark, root)["daily_status"], {"first": TRAIN.attendance, "second": SCORE.attendance})


def demographic_history(spark: SparkSession, root: str) -> DataFrame:
    """Unchanged stretches of every entity's demographics."""
    return H.demographic_history(Inputs(spark, root)["demographics"])


def leaving_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per site, the share of entities that still attend after each number of days."""
    inputs = Inputs(spark, root)
    return O.leaving_curve(inputs["daily_status"].union(inputs["daily_status_next"]), inputs["demographics"], C.SECOND_OUTCOME.end)


def same_person(spark: SparkSession, root: str) -> DataFrame:
    """Entity ids that belong to one person."""
    inputs = Inputs(spark, root)
    return I.same_person([inputs["daily_status"], inputs["daily_status_next"]], inputs["entities"])


def households(spark: SparkSession, root: str) -> DataFrame:
    """Entities whose addresses are equal or nearly so."""
    return I.households(Inputs(spark, root)["contacts"])
