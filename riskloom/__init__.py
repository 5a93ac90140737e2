"""riskloom: surgical-registry risk modelling as Spark jobs.

Cohort selection, outcome derivation, profiling, imputation, encoding, rule-based features,
repeatable splits, model fitting, evaluation and attribution over longitudinal registry
exports, written with Spark DataFrames, Spark ML and Structured Streaming.
"""
