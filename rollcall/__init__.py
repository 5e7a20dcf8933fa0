"""rollcall: period-over-period retention analytics on Spark.

Given daily attendance facts, incident logs and lookup tables, rollcall selects a
snapshot cohort, labels who did not come back in the next period, builds and
enriches per-entity features, fits a Bayesian logistic model with partially pooled
site intercepts as distributed Spark jobs, and publishes a table of probabilities
and risk bands.

Every operator is a lazy ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function. Dates, thresholds and code maps are parameters (see ``rollcall.config``).
"""

__version__ = "0.1.0"
