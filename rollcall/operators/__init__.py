"""DataFrame operators: cohort and features, transitions, enrichment, reports and fact-table checks."""
