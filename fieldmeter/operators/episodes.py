"""Detect runs of consecutive readings in a series that indicate a persistent fault."""

from collections.abc import Callable, Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from fieldmeter.config import DEFAULT_SETTINGS, Settings
from fieldmeter.operators.blocks import Blocks
from fieldmeter.operators.cleaning import get_valid_readings
from fieldmeter.operators.enrichment import calibrate, flag_anomalies
from fieldmeter.schema import SERIES_KEY, SERIES_ORDER
from fieldmeter.workspace import stage, stage_with_metrics

# Values that a healthy probe can report for hours, by reading type, such as zero light at night.
IDLE_VALUES = MappingProxyType({"light": 0.0})


def _assign_episode_numbers(
    df: DataFrame,
    n_rows: int,
    lookback: int,
    build_run_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Apply ``build_run_columns``, keep ``_in_run`` rows and add an ``episode_no`` that increments on ``_opens``."""
    blocks = Blocks.plan(df, SERIES_KEY, SERIES_ORDER, lookback, n_rows)
    runs_df = blocks.with_lookback(df, build_run_columns).filter("_in_run")
    if blocks.cuts is not None:
        # Stage the input because running sums across blocks read it twice.
        runs_df = stage(runs_df)
    return blocks.with_running_sums(
        runs_df, {"episode_no": F.col("_opens").cast("long")}
    )


def find_anomaly_episodes(
    readings: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find maximal runs of flagged readings, numbered from 1 per series. Only an unflagged reading ends a run."""
    monitored_df = readings.filter(
        F.col("reading_type").isin(list(settings.flag_ranges))
    )
    valid_df, metrics = stage_with_metrics(get_valid_readings(monitored_df))
    flagged_df = flag_anomalies(
        calibrate(valid_df, settings.calibration), settings.flag_ranges
    )

    def build_run_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "_in_run": F.col("anomalous_reading"),
            "_opens": ~F.lag("anomalous_reading", 1, False).over(window),
        }

    by_episode = _assign_episode_numbers(
        flagged_df, metrics["n_rows"], 1, build_run_columns
    ).groupBy(*SERIES_KEY, "episode_no")
    return by_episode.agg(
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"),
        F.count("*").alias("n_readings"),
        F.min("calibrated_value").alias("min_calibrated"),
        F.max("calibrated_value").alias("max_calibrated"),
    )


def find_stuck_probes(
    readings: DataFrame,
    min_readings: int = 8,
    idle_values: Mapping[str, float] = IDLE_VALUES,
) -> DataFrame:
    """Find runs of at least ``min_readings`` valid readings in a series with exactly the same raw value.

    A stuck probe reports a plausible value, so neither the range rules nor the z-score detect it.
    """
    valid_df, metrics = stage_with_metrics(get_valid_readings(readings))
    value = F.col("value")
    is_idle = F.lit(False)
    for reading_type, idle_value in idle_values.items():
        is_idle |= (F.col("reading_type") == reading_type) & (value == idle_value)

    # A run is flagged starting at its second reading, the first one to repeat the value.
    def build_run_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "_in_run": (value == F.lag(value).over(window)) & ~is_idle,
            "_opens": ~value.eqNullSafe(F.lag(value, 2).over(window)),
            "_previous_time": F.lag("timestamp").over(window),
        }

    return (
        _assign_episode_numbers(valid_df, metrics["n_rows"], 2, build_run_columns)
        .groupBy(*SERIES_KEY, "episode_no", value)
        .agg(
            F.min("_previous_time").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            (F.count("*") + 1).alias("n_readings"),
        )
        .filter(F.col("n_readings") >= min_readings)
        .drop("episode_no")
    )
