"""Forecast the remaining battery life of each sensor."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldmeter.config import VALID_BATTERY_RANGE
from fieldmeter.functions.statistics import covariance
from fieldmeter.functions.times import HOURS_PER_DAY, epoch_hours, hour_start

# Drain rates below this threshold, in points per day, are treated as noise.
MIN_DRAIN = 1e-6


def forecast_battery_life(readings: DataFrame, min_rise: float = 10.0) -> DataFrame:
    """Fit a linear drain rate to each sensor's current battery and estimate the days until it reaches 0.

    A battery replacement is detected when the hourly level rises by more than ``min_rise`` points, and
    only the hours after the last replacement are used in the fit. Spikes that revert in the next hour
    are ignored as measurement errors, as are rises not yet confirmed by a later hour.
    ``days_left`` counts from the last hour. It is 0 for an empty battery, otherwise null unless the level is falling.
    """
    battery = F.col("battery_level")
    hour = F.col("_hour")
    level = F.col("_level")
    # Failed measurements are clamped to the range bounds, so use boundary values only if an hour has no others.
    unclamped = F.when(
        (battery > VALID_BATTERY_RANGE.lo) & (battery < VALID_BATTERY_RANGE.hi), battery
    )
    hourly = (
        readings.filter(battery.between(*VALID_BATTERY_RANGE))
        .dropna(subset=["sensor_id", "timestamp"])
        .groupBy("sensor_id", epoch_hours(F.col("timestamp")).alias("_hour"))
        .agg(F.coalesce(F.avg(unclamped), F.avg(battery)).alias("_level"))
    )

    # Each window partition has at most one row per hour, regardless of the sensor's reporting frequency.
    sensor_window = Window.partitionBy("sensor_id")
    prev_level, next_level = (
        offset_fn(level).over(sensor_window.orderBy(hour))
        for offset_fn in (F.lag, F.lead)
    )
    min_delta = F.least(F.abs(level - prev_level), F.abs(level - next_level))
    is_spike = (min_delta > min_rise) & (min_delta > F.abs(next_level - prev_level))
    is_outlier = F.when(next_level.isNull(), level - prev_level > min_rise).otherwise(
        is_spike
    )
    hourly = (
        hourly.withColumn("_stray", is_outlier)
        .filter(~F.col("_stray").eqNullSafe(True))
        .withColumn("_before", prev_level)
    )
    hourly = hourly.withColumn(
        "_change",
        F.max(F.when(level - F.col("_before") > min_rise, hour)).over(sensor_window),
    )

    # Exclude the replacement hour, which mixes both batteries, and hours when the battery was already empty.
    include_in_fit = (F.isnull("_change") | (hour > F.col("_change"))) & ~F.col(
        "_before"
    ).eqNullSafe(VALID_BATTERY_RANGE.lo)
    x = F.when(include_in_fit, hour)
    y = F.when(include_in_fit, level)
    forecast = hourly.groupBy("sensor_id").agg(
        hour_start(F.max("_change")).alias("changed_at"),
        hour_start(F.max(hour)).alias("last_hour"),
        F.max_by(level, hour).alias("battery_level"),
        (-HOURS_PER_DAY * F.try_divide(covariance(x, y), covariance(x, x))).alias(
            "drain_per_day"
        ),
    )
    drain_rate = F.col("drain_per_day")
    days_left = F.when(battery == VALID_BATTERY_RANGE.lo, 0.0).when(
        drain_rate > MIN_DRAIN, battery / drain_rate
    )
    return forecast.withColumn("days_left", days_left)
