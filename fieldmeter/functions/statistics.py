"""Aggregates that treat a constant column exactly.

Merging partial aggregates can leave equal numbers with a deviation like 1e-17. Dividing by that
would turn floating-point noise into large scores, so constancy is tested on the extremes.
"""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldmeter.functions.numbers import finite_or_null


def is_constant(number: Column) -> Column:
    return F.min(number) == F.max(number)


def mean(number: Column) -> Column:
    """The average, which for equal numbers is exactly that number."""
    return F.when(is_constant(number), F.min(number)).otherwise(F.avg(number))


def sample_std(number: Column) -> Column:
    """Sample standard deviation: null for fewer than two numbers, 0 if they are all equal."""
    return F.when(is_constant(number) & (F.count(number) > 1), 0.0).otherwise(
        F.stddev_samp(number)
    )


def zscore_std(number: Column) -> Column:
    """Sample standard deviation where a z-score can be taken with it, otherwise null."""
    deviation = sample_std(number)
    return F.when(deviation > 0, finite_or_null(deviation))


def weighted_mean_and_std(number: Column, copies: Column) -> tuple[Column, Column]:
    """``mean`` and ``sample_std`` of non-null numbers that each stand for several copies.

    SQL has no weighted variance, and sums of squares would lose it to cancellation, so this uses
    MLlib's streaming one. That divides by ``n - sum(copies ** 2) / n``, where copies need ``n - 1``.
    """
    weight = copies.cast("double")
    summary = Summarizer.metrics("mean", "variance").summary(
        array_to_vector(F.array(number)), weight
    )
    n = F.sum(weight)
    squares = vector_to_array(summary["variance"])[0] * (n - F.sum(weight * weight) / n)
    return (
        F.when(is_constant(number), F.min(number)).otherwise(
            vector_to_array(summary["mean"])[0]
        ),
        F.sqrt(
            F.try_divide(F.when(is_constant(number), 0.0).otherwise(squares), n - 1)
        ),
    )


def covariance(first: Column, second: Column) -> Column:
    """Population covariance."""
    return F.when(is_constant(first) | is_constant(second), 0.0).otherwise(
        F.covar_pop(first, second)
    )


def correlation(first: Column, second: Column) -> Column:
    """Pearson's r of two columns that are null in the same rows; null if either is constant."""
    ratio = F.try_divide(
        F.covar_samp(first, second), zscore_std(first) * zscore_std(second)
    )
    return F.when(F.abs(ratio) > 1, F.signum(ratio)).otherwise(ratio)


def r2(label: Column, prediction: Column) -> Column:
    """``1 - SSres / SStot``, null below two rows. A constant label scores 1 if matched, else 0."""
    count = F.count(label)
    residual = label - prediction
    return (
        F.when(count < 2, F.lit(None))
        .when(is_constant(label), F.bool_and(label == prediction).cast("double"))
        .otherwise(
            1 - F.try_divide(F.sum(residual * residual), F.var_pop(label) * count)
        )
    )


def total(count: Column | str) -> Column:
    """A sum of counts that is 0, not null, over no rows."""
    return F.coalesce(F.sum(count), F.lit(0))
