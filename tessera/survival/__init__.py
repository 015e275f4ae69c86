"""Survival analysis as Spark aggregations: Kaplan-Meier, log-rank, Cox, concordance, log-logistic AFT."""
