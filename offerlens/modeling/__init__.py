"""Fitting, tuning, evaluating, explaining and applying spend models with Spark ML."""
