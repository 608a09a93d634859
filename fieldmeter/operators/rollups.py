"""Hourly and daily aggregations. The inputs are valid readings with a ``calibrated_value``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldmeter.config import ANOMALY_RANGES, OUTPUT_TIMEZONE
from fieldmeter.functions.times import to_local_date, epoch_hours, hour_start
from fieldmeter.operators.copies import explode_range
from fieldmeter.schema import SERIES_KEY


def daily_totals(calibrated_df: DataFrame) -> DataFrame:
    """Compute ``n_readings`` and ``total`` per series and UTC day. Unlike means, totals are additive."""
    grouped = calibrated_df.groupBy(
        *SERIES_KEY, to_local_date(F.col("timestamp")).alias("date")
    )
    return grouped.agg(
        F.count("*").alias("n_readings"), F.sum("calibrated_value").alias("total")
    )


def daily_avg_temperature(processed_df: DataFrame) -> DataFrame:
    """Compute the mean raw temperature per sensor and ``date``."""
    temperature_df = processed_df.filter(F.col("reading_type") == "temperature")
    return temperature_df.groupBy("date", "sensor_id").agg(
        F.avg("value").alias("avg_temp")
    )


def local_day_rollup(flagged_df: DataFrame, zone: str = OUTPUT_TIMEZONE) -> DataFrame:
    """Aggregate counts, means and anomalies by type, local day and sensor, with subtotals per day and per type.

    Only the sensor-level aggregation scans the readings. The subtotals are rolled up from its small result.
    """
    per_sensor_df = flagged_df.groupBy(
        "reading_type",
        to_local_date(F.col("timestamp"), zone).alias("date"),
        "sensor_id",
    ).agg(
        F.count("*").alias("_n"),
        F.sum("calibrated_value").alias("_total"),
        F.count_if("anomalous_reading").alias("_flagged"),
    )
    keys = ["reading_type", "date", "sensor_id"]
    level = (
        F.when(F.grouping("date") == 1, "type")
        .when(F.grouping("sensor_id") == 1, "day")
        .otherwise("sensor")
    )
    return (
        per_sensor_df.withColumn("_sensor", F.col("sensor_id"))
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            level.alias("level"),
            F.sum("_n").alias("n_readings"),
            F.count_distinct("_sensor").alias("n_sensors"),
            (F.sum("_total") / F.sum("_n")).alias("mean_calibrated"),
            F.sum("_flagged").alias("n_flagged"),
        )
        .select(
            "level", *keys, "n_readings", "n_sensors", "mean_calibrated", "n_flagged"
        )
    )


def hourly_wide_table(
    calibrated_df: DataFrame, reading_types: Sequence[str] = tuple(ANOMALY_RANGES)
) -> DataFrame:
    """Pivot to one row per sensor and hour, with a mean column for each of ``reading_types``.

    ``n_readings`` and the mean ``battery_level`` cover all types, including those not listed.
    """
    means = [
        F.avg(F.when(F.col("reading_type") == name, F.col("calibrated_value"))).alias(
            name
        )
        for name in reading_types
    ]
    return (
        calibrated_df.groupBy(
            "sensor_id", epoch_hours(F.col("timestamp")).alias("hour_start")
        )
        .agg(
            *means,
            F.count("*").alias("n_readings"),
            F.avg("battery_level").alias("battery_level"),
        )
        .withColumn("hour_start", hour_start(F.col("hour_start")))
    )


def fill_hourly_gaps(calibrated_df: DataFrame) -> DataFrame:
    """Return hourly means from each series' first hour to its last, linearly interpolating missing hours."""
    hourly_df = calibrated_df.groupBy(
        *SERIES_KEY, epoch_hours(F.col("timestamp")).alias("_hour")
    ).agg(F.count("*").alias("_n"), F.avg("calibrated_value").alias("_mean"))

    # Each window partition has at most one row per hour, regardless of the reporting frequency.
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("_hour")
    hour = F.col("_hour")
    mean = F.col("_mean")
    offset = F.col("_step")
    intervals_df = hourly_df.withColumns(
        {
            "_length": F.coalesce(F.lead(hour).over(series_window) - hour, F.lit(1)),
            "_rise": F.lead(mean).over(series_window) - mean,
        }
    )
    return explode_range(
        intervals_df, F.lit(0), F.col("_length") - 1, "_step", spread=True
    ).select(
        *SERIES_KEY,
        hour_start(hour + offset).alias("hour_start"),
        F.when(offset == 0, F.col("_n")).otherwise(0).alias("n_readings"),
        F.when(offset == 0, mean)
        .otherwise(mean + F.col("_rise") * offset / F.col("_length"))
        .alias("hourly_value"),
    )
