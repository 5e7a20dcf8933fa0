"""Composed jobs: feature tables, model fit and risk table, and the runnable ``(spark, root)`` jobs."""
