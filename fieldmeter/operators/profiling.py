"""Data profiling: schema, row counts, value ranges and summary statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmeter.functions.columns import column, alias_columns
from fieldmeter.functions.numbers import (
    finite_or_null,
    floor_div,
    is_finite,
    percentage,
)
from fieldmeter.functions.rules import has_invalid_battery
from fieldmeter.functions.statistics import correlation, mean, sample_std, total
from fieldmeter.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    from_epoch_micros,
)
from fieldmeter.operators.cleaning import nan_as_null
from fieldmeter.operators.copies import COPIES, collapse_duplicates
from fieldmeter.operators.quantiles import (
    QUARTILES,
    exact_quantiles,
    quantile_neighbours,
)
from fieldmeter.operators.summaries import summarize_numbers
from fieldmeter.schema import MEASURE_COLUMNS
from fieldmeter.workspace import stage_with_metrics


def column_types(df: DataFrame) -> dict[str, str]:
    """Return a mapping of column names to data types, in schema order."""
    return dict(df.dtypes)


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column of any table with its type and its non-null and missing (null or NaN) counts."""
    n_rows = F.count("*")
    profiles = []
    for position, (name, type_name) in enumerate(df.dtypes, start=1):
        n_non_null = F.count(column(name))
        profile = {
            "column_name": F.lit(name),
            "position": F.lit(position),
            "column_type": F.lit(type_name),
            "non_null": n_non_null,
            "missing": n_rows - n_non_null,
            "missing_pct": percentage(n_rows - n_non_null, n_rows),
        }
        profiles.append(F.struct(*alias_columns(profile)))
    return (
        nan_as_null(df)
        .agg(F.array(*profiles).alias("_profiles"))
        .select(F.inline("_profiles"))
    )


def overview(readings: DataFrame) -> DataFrame:
    """Return a one-row summary of table size, duplicate count, missing and invalid counts, and value range."""
    row_count = F.col(COPIES)
    type_stats_df = (
        collapse_duplicates(nan_as_null(readings))
        .groupBy("reading_type")
        .agg(
            F.sum(row_count).alias("n_rows"),
            F.sum(row_count - 1).alias("duplicate_rows"),
            F.sum(F.when(F.isnull("value"), row_count)).alias("missing_values"),
            F.sum(F.when(has_invalid_battery(), row_count)).alias("invalid_battery"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return type_stats_df.agg(
        total("n_rows").alias("n_rows"),
        F.lit(len(readings.columns)).alias("n_columns"),
        *(
            total(name).alias(name)
            for name in ("duplicate_rows", "missing_values", "invalid_battery")
        ),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.count("*").alias("n_types"),
    )


def describe_numeric(
    df: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of each column's finite values."""

    def build_aggregates(value: Column) -> dict[str, Column]:
        min_max = {"minimum": F.min(value), "maximum": F.max(value)}
        return {
            "n": F.count(value),
            "mean": mean(value),
            "std": sample_std(value),
            **min_max,
        }

    quartiles_df = exact_quantiles(df, columns, QUARTILES)
    summary_df = summarize_numbers(df, columns, build_aggregates).join(
        quartiles_df, "column_name", "left"
    )
    return summary_df.select(
        "column_name", "n", "mean", "std", "minimum", *QUARTILES, "maximum"
    )


def _round_to_second(micros: Column) -> Column:
    return (
        floor_div(micros + MICROS_PER_SECOND // 2, MICROS_PER_SECOND)
        * MICROS_PER_SECOND
    )


def describe_timestamps(readings: DataFrame) -> DataFrame:
    """Return one row with the timestamp count, min and max, plus the quartiles and mean to the nearest second.

    Timestamps are pre-aggregated per second, so the shuffle is bounded by the time span rather than the
    row count. Results stay exact: any value between two timestamps in a bucket rounds to the same second.
    """
    micros = F.col("_micros")
    micros_df = readings.filter(F.isnotnull("timestamp")).select(
        epoch_micros(F.col("timestamp")).alias("_micros")
    )
    buckets_df = micros_df.groupBy(_round_to_second(micros).alias("_second")).agg(
        F.lit("timestamp").alias("column_name"),
        F.count("*").alias("n_rows"),
        F.min(micros).alias("lo"),
        F.max(micros).alias("hi"),
        F.sum(micros - _round_to_second(micros)).alias("_excess"),
    )
    bucket_micros_sum = F.col("_second").cast("decimal(38,0)") * F.col(
        "n_rows"
    ) + F.col("_excess")
    buckets_df, metrics = stage_with_metrics(
        buckets_df,
        n=total("n_rows"),
        earliest=F.min("lo"),
        latest=F.max("hi"),
        micros=F.sum(bucket_micros_sum),
    )
    mean_micros = int(metrics["micros"]) // metrics["n"] if metrics["n"] else None

    def interpolate_quartile(name: str) -> Column:
        interpolated = F.expr(
            f"{name}.below + floor(({name}.above - {name}.below) * {name}.weight)"
        )
        return from_epoch_micros(_round_to_second(F.max(interpolated))).alias(name)

    return quantile_neighbours(
        buckets_df, ["column_name"], QUARTILES, metrics["n_rows"]
    ).agg(
        F.lit(metrics["n"]).cast("long").alias("n"),
        from_epoch_micros(F.lit(metrics["earliest"]).cast("long")).alias("earliest"),
        *(interpolate_quartile(name) for name in QUARTILES),
        from_epoch_micros(F.lit(metrics["latest"]).cast("long")).alias("latest"),
        from_epoch_micros(_round_to_second(F.lit(mean_micros).cast("long"))).alias(
            "mean_time"
        ),
    )


def type_counts(readings: DataFrame) -> DataFrame:
    """Count rows per reading type, including null."""
    return readings.groupBy("reading_type").agg(F.count("*").alias("n"))


def sensor_stats(
    readings: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Compute mean, min, max and sample standard deviation of each column's finite values per non-null sensor ID."""
    agg_funcs = {"mean": mean, "min": F.min, "max": F.max, "std": sample_std}
    known_sensors_df = readings.filter(F.isnotnull("sensor_id"))
    finite_df = known_sensors_df.withColumns(
        {name: finite_or_null(column(name)) for name in columns}
    )
    return finite_df.groupBy("sensor_id").agg(
        *(
            agg_func(column(name)).alias(f"{name}_{label}")
            for name in columns
            for label, agg_func in agg_funcs.items()
        )
    )


def battery_value_correlation(readings: DataFrame) -> DataFrame:
    """Compute Pearson's r of value and battery level per reading type, over the ``n`` rows where both are finite."""
    value = F.col("value")
    battery = F.col("battery_level")
    both_finite = is_finite(value) & is_finite(battery)
    pairs_df = readings.withColumns(
        {
            "value": F.when(both_finite, value),
            "battery_level": F.when(both_finite, battery),
        }
    )
    by_type = pairs_df.groupBy("reading_type")
    return by_type.agg(
        F.count(value).alias("n"), correlation(value, battery).alias("correlation")
    )
