"""Backfill jobs that reprocess stored data after a fix or rule change."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmeter.config import DEFAULT_SETTINGS, ANOMALY_RANGES, Range, Settings
from fieldmeter.functions.times import to_local_date
from fieldmeter.operators.cleaning import get_valid_readings
from fieldmeter.operators.enrichment import (
    SERIES_DAY_KEYS,
    add_daily_average,
    calibrate,
    calibrate_by_table,
    flag_anomalies,
)
from fieldmeter.operators.joins import join_null_safe
from fieldmeter.operators.timestamps import DayColumn, with_date
from fieldmeter.sources.store import Store
from fieldmeter.workspace import scratch_scope, stage


def get_latest_days(readings: DataFrame, n_days: int) -> list[date]:
    """Return the ``n_days`` calendar days ending on the latest UTC reading date, or an empty list if there is none."""
    last_day = readings.agg(to_local_date(F.max("timestamp"))).first()[0]
    return (
        [last_day - timedelta(days=offset) for offset in reversed(range(n_days))]
        if last_day
        else []
    )


def backfill_days(
    readings: DataFrame,
    store: Store,
    days: Sequence[date],
    day_column: DayColumn | None = None,
) -> None:
    """Idempotently overwrite whole UTC days in a raw store with the valid readings for those days.

    ``readings`` may come from the store itself. It is scanned in full unless ``day_column`` is given.
    """
    if not days:
        return
    if day_column:
        time_range = datetime.combine(min(days), time.min), datetime.combine(
            max(days), time.max
        )
        readings = day_column.prune(readings, *time_range)
    store.replace_days(
        with_date(
            get_valid_readings(
                readings.filter(to_local_date(F.col("timestamp")).isin(list(days)))
            )
        ),
        days,
    )


def store_calibrated(
    readings: DataFrame, store: Store, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Overwrite the store with the valid readings, adding the calibrated value, daily average and anomaly flag."""
    with scratch_scope():
        calibrated_df = with_date(
            calibrate(stage(get_valid_readings(readings)), settings.calibration)
        )
        store.replace(
            flag_anomalies(add_daily_average(calibrated_df), settings.flag_ranges)
        )


def recalibrate(
    store: Store,
    calibration_df: DataFrame,
    ranges: Mapping[str, Range] = ANOMALY_RANGES,
) -> DataFrame:
    """Reprocess a store written by ``store_calibrated`` using the coefficients in ``calibration_df``.

    Returns the changes to each series' daily average and anomaly flags. Everything is derived from
    the raw values, which are not modified, so the backfill is idempotent.
    """
    store.finish_moves()
    stored_df = store.read()
    if "rolling_7" in stored_df.columns:
        raise ValueError(
            "a processed store has rolling and scaled columns too; rebuild it from the raw readings"
        )
    if not calibration_df.groupBy("reading_type").count().filter("count > 1").isEmpty():
        raise ValueError(
            "a reading type has several calibration lines, which would multiply its stored rows"
        )

    previous_df = stored_df.withColumnsRenamed(
        {"calibrated_value": "_before", "anomalous_reading": "_was_flagged"}
    )
    recalibrated_df = flag_anomalies(
        calibrate_by_table(previous_df.drop("daily_avg"), calibration_df), ranges
    )
    is_flagged = F.col("anomalous_reading")
    was_flagged = F.col("_was_flagged")
    changes_df = stage(
        recalibrated_df.groupBy(*SERIES_DAY_KEYS).agg(
            F.count("*").alias("n_readings"),
            F.avg("_before").alias("daily_avg_before"),
            F.avg("calibrated_value").alias("daily_avg_after"),
            F.count_if(is_flagged & ~was_flagged).alias("newly_flagged"),
            F.count_if(was_flagged & ~is_flagged).alias("cleared"),
        )
    )
    averages_df = changes_df.select(
        *SERIES_DAY_KEYS, F.col("daily_avg_after").alias("daily_avg")
    )
    store.rewrite(
        join_null_safe(recalibrated_df, averages_df, SERIES_DAY_KEYS).select(
            *stored_df.columns
        )
    )
    return changes_df
