"""Forecast the next reading of each series and compare against a rolling mean baseline."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from fieldmeter.config import DEFAULT_SETTINGS, ROLLING_WINDOW_ROWS, Settings
from fieldmeter.functions.rules import is_anomalous
from fieldmeter.functions.statistics import r2
from fieldmeter.functions.times import to_local_date
from fieldmeter.models.ridge import Ridge
from fieldmeter.operators.blocks import Blocks
from fieldmeter.operators.cleaning import get_valid_readings
from fieldmeter.operators.enrichment import calibrate
from fieldmeter.schema import SERIES_KEY, SERIES_ORDER
from fieldmeter.workspace import materialize_summary, stage, stage_with_metrics

FORECAST_MODEL = Ridge(("calibrated_value", "battery_level", "rolling_7"), "next_value")

# Minimum examples required in both the training and test sets to score a reading type.
MIN_EXAMPLES = 10


class Forecast(NamedTuple):
    """A table of fitted models, ready to be saved, and their scores."""

    models: DataFrame
    scores: DataFrame


def _lag_features(in_series: WindowSpec) -> dict[str, Column]:
    return {
        "_calibrated_value": F.lag("calibrated_value").over(in_series),
        "_battery_level": F.lag("battery_level").over(in_series),
        "_rolling_7": F.avg("calibrated_value").over(
            in_series.rowsBetween(-ROLLING_WINDOW_ROWS, -1)
        ),
    }


def build_forecast_examples(
    readings: DataFrame, test_days: int = 5, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build features for each valid reading, labeled with the ``next_value`` in its series.

    Only in-range values of types with a configured range are included. ``is_test`` marks examples whose
    next reading falls in the last ``test_days`` UTC days, so that period is held out from training.
    """
    calibrated = calibrate(
        readings.filter(F.col("reading_type").isin(list(settings.flag_ranges))),
        settings.calibration,
    )
    day = F.unix_date(to_local_date(F.col("timestamp")))
    valid_readings = get_valid_readings(
        calibrated.filter(~is_anomalous(settings.flag_ranges))
    )
    valid_readings, metrics = stage_with_metrics(valid_readings, last_day=F.max(day))

    # Build each example on its label's row, so the windows only need preceding rows.
    blocks = Blocks.plan(
        valid_readings,
        SERIES_KEY,
        SERIES_ORDER,
        lookback=ROLLING_WINDOW_ROWS,
        n_rows=metrics["n_rows"],
    )
    lagged = blocks.with_lookback(
        calibrate(valid_readings, settings.calibration), _lag_features
    )
    return lagged.filter(F.isnotnull("_calibrated_value")).select(
        "reading_type",
        *(F.col(f"_{name}").alias(name) for name in FORECAST_MODEL.features),
        F.col("calibrated_value").alias(FORECAST_MODEL.label),
        (day + test_days > metrics["last_day"]).alias("is_test"),
    )


def forecast_next_reading(
    readings: DataFrame, test_days: int = 5, settings: Settings = DEFAULT_SETTINGS
) -> Forecast:
    """Fit a ridge model per reading type and report model and baseline R2 on the held-out days."""
    examples = stage(build_forecast_examples(readings, test_days, settings))
    is_test = F.col("is_test")
    label = F.col(FORECAST_MODEL.label)
    models = materialize_summary(
        FORECAST_MODEL.fit(examples.filter(~is_test), ["reading_type"])
    )
    scores = (
        examples.join(models, "reading_type")
        .withColumn("_predicted", FORECAST_MODEL.prediction())
        .groupBy("reading_type")
        .agg(
            F.count_if(~is_test).alias("train_rows"),
            F.count_if(is_test).alias("test_rows"),
            r2(F.when(~is_test, label), F.col("_predicted")).alias("train_score"),
            r2(F.when(is_test, label), F.col("_predicted")).alias("test_score"),
            r2(F.when(is_test, label), F.col("rolling_7")).alias("baseline_score"),
        )
    )
    return Forecast(
        models, scores.filter(F.least("train_rows", "test_rows") >= MIN_EXAMPLES)
    )
