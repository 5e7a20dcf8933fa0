"""Model-ready rows: harmonised groups, standardised predictors and the design vector.

Moments are global aggregates (a handful of numbers) computed once over the
training design rows and reused for scoring, so the scoring rows are z-scored
with exactly the training mean and population SD.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall import config as C
from rollcall.config import ModelSpec
from rollcall.operators.enrich import harmonize_levels


@dataclass(frozen=True)
class Moments:
    """Mean and population SD per standardised predictor, from the training design rows."""

    mean: dict[str, float]
    sd: dict[str, float]


def complete_rows(df: DataFrame, spec: ModelSpec = C.DEFAULT_SPEC) -> DataFrame:
    """Rows whose predictors are all non-NULL."""
    cond = None
    for c in spec.predictors:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.filter(cond)


def moments(train: DataFrame, spec: ModelSpec = C.DEFAULT_SPEC) -> Moments:
    """Mean and population SD of the standardised predictors over complete training rows (one small aggregate)."""
    rows = complete_rows(train, spec)
    aggs = []
    for c in spec.standardized:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    r = rows.agg(*aggs).first()
    mean = {c: float(r[f"m_{c}"]) if r[f"m_{c}"] is not None else 0.0 for c in spec.standardized}
    sd = {c: float(r[f"s_{c}"]) if r[f"s_{c}"] is not None else 0.0 for c in spec.standardized}
    return Moments(mean, sd)


def zscore(c: str, m: Moments) -> F.Column:
    """``(x - mean) / sd`` with the training moments; 0 for a constant column, NULL for NULL."""
    x = F.col(c).cast("double")
    if m.sd[c] == 0.0:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(m.mean[c])) / F.lit(m.sd[c])


def standardize_predictors(train: DataFrame, score: DataFrame, spec: ModelSpec = C.DEFAULT_SPEC) -> DataFrame:
    """Z-scores of the standardised predictors of ``score`` rows, with the training moments."""
    m = moments(train, spec)
    return score.select("entity_id", "site", *[zscore(c, m).alias(f"z_{c}") for c in spec.standardized])


def model_sites(train: DataFrame, score: DataFrame, spec: ModelSpec = C.DEFAULT_SPEC) -> DataFrame:
    """``(period, site, model_site)``: one row per site value of each table (a small, site-sized table)."""
    return harmonize_levels(train, score, spec.group)


def attach_model_site(df: DataFrame, sites: DataFrame, period: str, spec: ModelSpec = C.DEFAULT_SPEC) -> DataFrame:
    """Left-join the period's model site on the site value (NULL equal to NULL).

    The mapping has one row per distinct site value.
    """
    m = sites.filter(F.col("period") == period).select(F.col("site").alias("_msite"), "model_site")
    return df.join(m, df[spec.group].eqNullSafe(m["_msite"]), "left").drop("_msite")


def design_vector(m: Moments, spec: ModelSpec = C.DEFAULT_SPEC) -> F.Column:
    """``[1, raw..., z(scaled)..., flags as 0/1..., z(scaled tail)...]`` as doubles, intercept first."""
    terms = [F.lit(1.0)]
    for c in spec.predictors:
        if c in spec.standardized:
            terms.append(zscore(c, m))
        else:
            terms.append(F.col(c).cast("double"))
    return F.array(*terms)


def design_matrix(train: DataFrame, score: DataFrame, spec: ModelSpec = C.DEFAULT_SPEC) -> tuple[DataFrame, Moments]:
    """Training design rows ``(entity_id, y, model_site, x)`` and the moments used to build them."""
    m = moments(train, spec)
    rows = attach_model_site(complete_rows(train, spec), model_sites(train, score, spec), "train", spec)
    out = rows.select(
        "entity_id",
        F.col(spec.label).cast("int").alias("y"),
        F.col("model_site"),
        design_vector(m, spec).alias("x"),
    )
    return out, m


def scoring_design(score: DataFrame, train: DataFrame, m: Moments, spec: ModelSpec = C.DEFAULT_SPEC,
                   sites_of: DataFrame | None = None) -> DataFrame:
    """Scoring rows with their model site and design vector; ``x`` is NULL when a predictor is NULL.

    ``sites_of`` is the scoring table that the model was fitted with, if ``score`` is a part of it.
    """
    rows = attach_model_site(score, model_sites(train, score if sites_of is None else sites_of, spec), "score", spec)
    complete = None
    for c in spec.predictors:
        complete = F.col(c).isNotNull() if complete is None else complete & F.col(c).isNotNull()
    return rows.withColumn("x", F.when(complete, design_vector(m, spec)))


def term_names(spec: ModelSpec = C.DEFAULT_SPEC) -> list[str]:
    return ["Intercept", *spec.predictors]


def prior_scales(design: DataFrame, spec: ModelSpec = C.DEFAULT_SPEC, slope_scale: float = 2.5) -> dict[str, float | None]:
    """Data-scaled default prior SDs: slope ``2.5 / sd(x_j)``; intercept ``s`` with
    ``s^2 = 2.5^2 + sum_j (2.5 m_j / d_j)^2``; sigma HalfNormal(``s``).

    A constant predictor (``sd = 0``) gets no scale and is left out of ``s``.
    """
    p = len(spec.predictors)
    aggs = []
    for j in range(p):
        xj = F.col("x")[j + 1]
        aggs += [F.avg(xj).alias(f"m{j}"), F.stddev_pop(xj).alias(f"d{j}")]
    r = design.agg(*aggs).first()
    scales: dict[str, float | None] = {}
    s2 = slope_scale**2
    for j, name in enumerate(spec.predictors):
        m, d = r[f"m{j}"], r[f"d{j}"]
        if d is None or d == 0.0:
            scales[name] = None
            continue
        scales[name] = slope_scale / d
        s2 += (slope_scale * m / d) ** 2
    scales["Intercept"] = s2**0.5
    scales["sigma"] = s2**0.5
    return scales


def prior_table(design: DataFrame, spec: ModelSpec = C.DEFAULT_SPEC) -> DataFrame:
    """The priors as rows ``(parameter, family, mu, scale)``."""
    scales = prior_scales(design, spec)
    rows = [("Intercept", "Normal", 0.0, scales["Intercept"])]
    rows += [(name, "Normal", 0.0, scales[name]) for name in spec.predictors]
    rows.append(("sigma", "HalfNormal", None, scales["sigma"]))
    return design.sparkSession.createDataFrame(rows, "parameter string, family string, mu double, scale double")
