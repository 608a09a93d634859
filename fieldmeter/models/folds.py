"""Split ordered examples into contiguous folds so that models are trained and evaluated on different periods."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmeter.config import TEST_FRACTION
from fieldmeter.operators.joins import join_null_safe
from fieldmeter.operators.ordering import add_row_numbers
from fieldmeter.workspace import materialize_summary

N_FOLDS = 3


def _fold_index(n_rows: Column, n_folds: int) -> Column:
    """Return the fold index for ``position``. The first ``n_rows mod n_folds`` folds get one extra row."""
    fold_size = F.floor(n_rows / n_folds)
    remainder = n_rows % n_folds
    starts = [
        fold * fold_size + F.least(F.lit(fold), remainder) for fold in range(1, n_folds)
    ]
    return sum((F.col("position") > start).cast("int") for start in starts)


def assign_folds(
    examples: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Split each group into contiguous folds, adding ``position``, ``n_examples`` and a zero-based ``fold``."""
    numbered = add_row_numbers(examples, order_by, group_by)
    if group_by:
        group_sizes = materialize_summary(
            examples.groupBy(*group_by).agg(F.count("*").alias("n_examples"))
        )
        numbered = join_null_safe(numbered, group_sizes, group_by)
    else:
        numbered = numbered.withColumn("n_examples", F.lit(examples.count()))
    return numbered.withColumn("fold", _fold_index(F.col("n_examples"), n_folds))


def temporal_train_test_split(
    examples: DataFrame,
    order_by: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    n_folds: int = N_FOLDS,
) -> tuple[DataFrame, DataFrame]:
    """Return a training set with a ``fold`` column and a test set of the last ``ceil(test_fraction * n)`` examples."""
    n_rows = examples.count()
    n_train = n_rows - math.ceil(Fraction(str(test_fraction)) * n_rows)
    numbered = add_row_numbers(examples, order_by)
    is_train = F.col("position") <= n_train
    return numbered.filter(is_train).withColumn(
        "fold", _fold_index(F.lit(n_train), n_folds)
    ), numbered.filter(~is_train)
