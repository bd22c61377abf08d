"""Statistical aggregates that return exactly 0 or null instead of floating-point noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _varies(value: Column) -> Column:
    return F.min(value) < F.max(value)


def population_variance(value: Column) -> Column:
    """Return the population variance: exactly 0 for a constant, null if there are no values."""
    return F.when(_varies(value), F.var_pop(value)).when(F.count(value) > 0, 0.0)


def sample_variance(value: Column) -> Column:
    """Return the unbiased variance: exactly 0 for a constant, null with fewer than two values."""
    return F.when(_varies(value), F.var_samp(value)).when(F.count(value) > 1, 0.0)


def summary(value: Column) -> Column:
    """Return a struct with the count ``n``, ``mean`` and sample ``variance`` of the values."""
    return F.struct(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        sample_variance(value).alias("variance"),
    )


def summary_stats(summary_a: Column, summary_b: Column) -> Column:
    """Return Welch's standard error of the difference in means of two :func:`summary` structs."""
    return F.sqrt(
        sum(F.try_divide(arm["variance"], arm["n"]) for arm in (summary_a, summary_b))
    )


def standardized_difference(summary_a: Column, summary_b: Column) -> Column:
    """Return the standardized mean difference of two summaries, weighting variances equally."""
    pooled_stddev = F.sqrt((summary_a["variance"] + summary_b["variance"]) / 2)
    return F.try_divide(summary_a["mean"] - summary_b["mean"], pooled_stddev)


def welch_standard_error(x: Column, y: Column) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    stddev_product = F.sqrt(population_variance(x) * population_variance(y))
    return F.try_divide(F.covar_pop(x, y), stddev_product)


def mean_squared_error(actual: Column, predicted: Column) -> Column:
    """Return the mean squared error."""
    error = actual - predicted
    return F.avg(error * error)


def rmse(actual: Column, predicted: Column) -> Column:
    """Return the root mean squared error."""
    return F.sqrt(mean_squared_error(actual, predicted))


def r2(actual: Column, predicted: Column) -> Column:
    """Return the coefficient of determination, negative for a predictor worse than the mean."""
    return 1 - F.try_divide(
        mean_squared_error(actual, predicted), population_variance(actual)
    )
