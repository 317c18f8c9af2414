"""Feature selection, imputation, scaling and model training.

Fitting runs on Spark and produces small, plain data structures that convert back to expressions.
"""
