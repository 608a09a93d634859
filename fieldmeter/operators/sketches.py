"""Coverage estimates from mergeable daily HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmeter.functions.times import to_local_date, epoch_hours

# HyperLogLog with 2**14 registers takes at most 16 kB and has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def daily_coverage_sketches(readings: DataFrame) -> DataFrame:
    """Compute the row count and sketches of distinct ``sensors`` and ``sensor_hours`` per UTC day."""
    timestamp = F.col("timestamp")

    # Hash the IDs first because the sketch ignores empty strings.
    return (
        readings.dropna(subset=["sensor_id", "timestamp"])
        .groupBy(to_local_date(timestamp).alias("date"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("sensor_id"), HLL_LG_CONFIG_K).alias("sensors"),
            F.hll_sketch_agg(
                F.xxhash64("sensor_id", epoch_hours(timestamp)), HLL_LG_CONFIG_K
            ).alias("sensor_hours"),
        )
    )


def estimate_coverage(sketches_df: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate daily active sensors and covered hours, plus active sensors over the trailing ``window_days`` days.

    The window includes the current day. Multiple sketches for a day, such as one per load, are merged.
    """
    is_current_day = F.col("_days_back") == 0
    return (
        sketches_df.withColumn(
            "_days_back", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("date", "_days_back").alias("date"))
        .agg(
            F.sum(F.when(is_current_day, F.col("n_rows"))).alias("n_rows"),
            F.hll_sketch_estimate(
                F.hll_union_agg(F.when(is_current_day, F.col("sensors")))
            ).alias("active_sensors"),
            F.hll_sketch_estimate(
                F.hll_union_agg(F.when(is_current_day, F.col("sensor_hours")))
            ).alias("covered_hours"),
            F.hll_sketch_estimate(F.hll_union_agg("sensors")).alias(
                f"active_sensors_{window_days}d"
            ),
        )
        .filter(F.isnotnull("n_rows"))
    )
