"""Predict sensor error from the reading value and battery level, with one model per reading type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldmeter.functions.numbers import is_finite
from fieldmeter.functions.statistics import r2
from fieldmeter.models.checks import CHECK_ORDER, ERROR, filter_valid_checks
from fieldmeter.models.folds import N_FOLDS, assign_folds
from fieldmeter.models.ridge import Ridge
from fieldmeter.operators.cleaning import nan_as_null
from fieldmeter.schema import MEASURE_COLUMNS
from fieldmeter.workspace import materialize_summary

ERROR_MODEL = Ridge(MEASURE_COLUMNS, ERROR)
PENALTIES = (1, 10, 100)

# Minimum valid checks required to fit a model for a reading type.
MIN_CHECKS = 10


def build_error_examples(checks: DataFrame) -> DataFrame:
    """Build training examples for the error model from valid checks."""
    valid_checks = filter_valid_checks(checks, "battery_level").filter(
        F.isnotnull("reading_type")
    )
    return valid_checks.select("reading_type", *CHECK_ORDER, *MEASURE_COLUMNS, ERROR)


def fit_error_models(checks: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit one error model per reading type and return them as a DataFrame that can be saved."""
    models = ERROR_MODEL.fit(build_error_examples(checks), ["reading_type"], [penalty])
    return models.filter(F.col("n_examples") >= MIN_CHECKS)


def correct_readings(readings: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``corrected_value``, the value plus its predicted error; null without a model or finite inputs."""
    value = F.col("value")
    corrected = F.when(
        is_finite(value) & is_finite(F.col("battery_level")),
        value + ERROR_MODEL.prediction(),
    )
    joined = nan_as_null(readings).join(models, "reading_type", "left")
    return joined.select(*readings.columns, corrected.alias("corrected_value"))


def cross_validate_penalties(
    checks: DataFrame, penalties: Sequence[float] = PENALTIES, n_folds: int = N_FOLDS
) -> DataFrame:
    """Compute ``mean_score`` (mean held-out R2) per reading type and penalty, flagging each type's ``is_best`` penalty.

    Ties go to the smallest penalty. One aggregation fits the models for all types, folds and
    penalties, and a second one scores them all.
    """
    examples = assign_folds(
        build_error_examples(checks), CHECK_ORDER, ["reading_type"], n_folds
    )
    examples = examples.filter(F.col("n_examples") >= MIN_CHECKS).drop("n_examples")
    other_folds = F.array_remove(
        F.sequence(F.lit(0), F.lit(n_folds - 1)), F.col("fold")
    )
    keys = ["reading_type", "fold"]
    models = materialize_summary(
        ERROR_MODEL.fit(
            examples.withColumn("fold", F.explode(other_folds)), keys, penalties
        )
    )

    rank_window = Window.partitionBy("reading_type").orderBy(
        F.desc("mean_score"), "penalty"
    )
    return (
        examples.join(models, keys)
        .groupBy(*keys, "penalty")
        .agg(r2(F.col(ERROR), ERROR_MODEL.prediction()).alias("score"))
        .repartition("reading_type")
        .groupBy("reading_type", "penalty")
        .agg(F.avg("score").alias("mean_score"))
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
    )
