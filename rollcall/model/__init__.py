"""Hierarchical logistic model: design rows, priors, nested Laplace fit, draws, diagnostics and scoring."""
