"""Enrich readings with calibrated values, anomaly flags and per-series averages."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fieldmeter.config import (
    DEFAULT_CALIBRATION,
    ANOMALY_RANGES,
    ROLLING_WINDOW_ROWS,
    Calibration,
    Range,
)
from fieldmeter.functions.numbers import floor_div, nan_to_null
from fieldmeter.functions.rules import calibrated_value, is_anomalous, is_outside_bounds
from fieldmeter.functions.times import MICROS_PER_DAY, epoch_micros
from fieldmeter.operators.blocks import BLOCK, Blocks
from fieldmeter.operators.joins import join_null_safe
from fieldmeter.schema import SERIES_KEY, SERIES_ORDER
from fieldmeter.workspace import materialize_summary, stage

SERIES_DAY_KEYS = (*SERIES_KEY, "date")


def calibrate(
    readings: DataFrame, calibration: Mapping[str, Calibration] = DEFAULT_CALIBRATION
) -> DataFrame:
    """Add ``calibrated_value``. Types without a rule keep their raw value."""
    return readings.withColumn("calibrated_value", calibrated_value(calibration))


def flag_anomalies(
    calibrated_df: DataFrame, ranges: Mapping[str, Range] = ANOMALY_RANGES
) -> DataFrame:
    """Add ``anomalous_reading``, true if the calibrated value is missing or outside its type's range."""
    return calibrated_df.withColumn("anomalous_reading", is_anomalous(ranges))


def _join_rules(
    df: DataFrame, rules_df: DataFrame, join_keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Left join the matching rule as the struct ``_rule``. The planner broadcasts small rule tables."""
    lookup_df = rules_df.select(F.struct(*join_keys, *fields).alias("_rule"))
    return df.join(
        lookup_df, [F.col(key) == F.col(f"_rule.{key}") for key in join_keys], "left"
    )


def calibrate_by_table(
    readings: DataFrame,
    coefficients_df: DataFrame,
    join_keys: Sequence[str] = ("reading_type",),
    fallback: Mapping[str, Calibration] | None = None,
) -> DataFrame:
    """Like ``calibrate``, but use a lookup table with one ``multiplier`` and ``offset_value`` per key.

    Unmatched rows keep their raw value, unless ``fallback`` has a rule for their type.
    """
    adjusted_value = F.col("value") * F.col("_rule.multiplier") + F.col(
        "_rule.offset_value"
    )
    calibrated_col = nan_to_null(
        F.coalesce(adjusted_value, calibrated_value(fallback or {}))
    )
    joined_df = _join_rules(
        readings, coefficients_df, join_keys, ["multiplier", "offset_value"]
    )
    return joined_df.withColumn("calibrated_value", calibrated_col).drop("_rule")


def flag_by_table(
    calibrated_df: DataFrame,
    ranges_df: DataFrame,
    join_keys: Sequence[str] = ("reading_type",),
) -> DataFrame:
    """Like ``flag_anomalies``, but use a lookup table with one ``lo`` and ``hi`` per key. Null means unbounded."""
    value = F.col("calibrated_value")
    flag = value.isNull() | is_outside_bounds(
        value, F.col("_rule.lo"), F.col("_rule.hi")
    )
    return (
        _join_rules(calibrated_df, ranges_df, join_keys, ["lo", "hi"])
        .withColumn("anomalous_reading", flag)
        .drop("_rule")
    )


def rolling_mean(window: WindowSpec, n_rows: int = ROLLING_WINDOW_ROWS) -> Column:
    """Return the mean calibrated value over the current row and up to ``n_rows - 1`` preceding rows."""
    return F.avg("calibrated_value").over(window.rowsBetween(1 - n_rows, 0))


def add_daily_average(calibrated_df: DataFrame) -> DataFrame:
    """Set ``daily_avg``, the mean calibrated value per series and ``date``.

    Uses an aggregate and a join because AQE can split a skewed day in a join but not in a window.
    """
    means_df = stage(
        calibrated_df.groupBy(*SERIES_DAY_KEYS).agg(
            F.avg("calibrated_value").alias("_day_mean")
        )
    )
    return (
        join_null_safe(calibrated_df, means_df, SERIES_DAY_KEYS)
        .withColumn("daily_avg", F.col("_day_mean"))
        .drop("_day_mean")
    )


def add_series_averages(
    calibrated_df: DataFrame,
    order: Sequence[str] = SERIES_ORDER,
    n_rows: int | None = None,
    flag_col: str | None = None,
) -> DataFrame:
    """Add ``daily_avg`` and ``rolling_7`` in a single shuffle. ``n_rows`` is the approximate row count, if known.

    Given a boolean ``flag_col``, ``<flag_col>_in_window`` indicates whether ``rolling_7`` includes a flagged row.
    If ``order`` starts with ``date``, both averages share one sort and large series can be split between days.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        flags = (
            {
                f"{flag_col}_in_window": F.max(flag_col).over(
                    window.rowsBetween(1 - ROLLING_WINDOW_ROWS, 0)
                )
            }
            if flag_col
            else {}
        )
        return {"rolling_7": rolling_mean(window), **flags}

    ordered_by_date = order[0] == "date"
    blocks = Blocks.plan(
        calibrated_df,
        SERIES_KEY,
        order,
        lookback=ROLLING_WINDOW_ROWS - 1,
        n_rows=n_rows,
        whole_runs=ordered_by_date,
    )
    rolling_df = blocks.with_lookback(calibrated_df, build_window_columns)
    day_window = Window.partitionBy(*SERIES_KEY, BLOCK, "date")
    averages_df = rolling_df.withColumn(
        "daily_avg", F.avg("calibrated_value").over(day_window)
    ).drop(BLOCK)
    if blocks.cuts is None or blocks.cuts.whole_runs:
        return averages_df

    # A day may span multiple blocks in a split series, so compute daily means for those few series separately.
    by_day = blocks.rows_of_cut_groups(calibrated_df).groupBy(*SERIES_DAY_KEYS)
    means_df = materialize_summary(
        by_day.agg(F.avg("calibrated_value").alias("_day_mean"))
    )
    joined_df = join_null_safe(averages_df, means_df, SERIES_DAY_KEYS)
    return joined_df.withColumn("daily_avg", F.coalesce("_day_mean", "daily_avg")).drop(
        "_day_mean"
    )


def find_affected_days(day_counts_df: DataFrame, is_new: Column) -> DataFrame:
    """Find the days in each series that received new readings or are within a rolling window of one that did.

    ``day_counts_df`` can have multiple ``n_readings`` rows per series and ``day``, and ``is_new`` identifies
    the new ones. Unchanged series are filtered out before grouping or sorting. The result contains
    the series key, ``date``, ``n_readings`` and ``has_new``.
    """
    daily_df = (
        day_counts_df.join(
            day_counts_df.filter(is_new).select(*SERIES_KEY),
            list(SERIES_KEY),
            "left_semi",
        )
        .groupBy(*SERIES_KEY, F.col("day").alias("date"))
        .agg(
            F.sum("n_readings").alias("n_readings"), F.bool_or(is_new).alias("has_new")
        )
    )
    asc_window = Window.partitionBy(*SERIES_KEY).orderBy("date")
    desc_window = Window.partitionBy(*SERIES_KEY).orderBy(F.desc("date"))
    last_row = F.col("_last_row")
    first_row = last_row - F.col("n_readings") + 1
    rows_since_new = first_row - F.max(F.when(F.col("has_new"), last_row)).over(
        asc_window
    )
    rows_until_new = (
        F.min(F.when(F.col("has_new"), first_row)).over(desc_window) - last_row
    )
    return (
        daily_df.withColumn("_last_row", F.sum("n_readings").over(asc_window))
        .withColumn("_distance", F.least(rows_since_new, rows_until_new))
        .filter(F.col("_distance") < ROLLING_WINDOW_ROWS)
        .select(*SERIES_DAY_KEYS, "n_readings", "has_new")
    )


def add_rolling_days(
    calibrated_df: DataFrame, days: int = 7, n_rows: int | None = None
) -> DataFrame:
    """Add ``window_rows`` and ``rolling_<days>d``, the series' row count and mean over ``(t - days, t]``.

    A sliding range frame would re-aggregate the whole window for every row. Instead, time is divided
    into buckets as wide as the window. A row's window covers its own bucket up to its offset, plus the
    previous bucket after that offset. A prefix sum and a suffix sum compute this in linear time and
    avoid subtraction, which could lose precision because of a spike outside the window.
    """
    bucket_width = days * MICROS_PER_DAY
    micros = F.col("_micros")
    is_original = F.col("_tiles_back") == 0
    replicated_df = (
        calibrated_df.withColumn("_micros", epoch_micros(F.col("timestamp")))
        .withColumn("_tiles_back", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumns(
            {
                "_tile": floor_div(micros, bucket_width) + F.col("_tiles_back"),
                "_at": F.pmod(micros, F.lit(bucket_width)),
            }
        )
        .drop("_micros")
    )
    blocks = Blocks.plan(
        replicated_df,
        [*SERIES_KEY, "_tile"],
        ["_at"],
        n_rows=None if n_rows is None else 2 * n_rows,
    )

    value = F.col("calibrated_value")
    prefix_terms = {
        "_own_sum": F.when(is_original, value),
        "_own_rows": is_original.cast("long"),
    }
    suffix_terms = {
        "_earlier_sum": F.when(~is_original, value),
        "_earlier_rows": (~is_original).cast("long"),
    }
    row_count = F.col("_own_rows") + F.col("_earlier_rows")
    return (
        blocks.with_running_sums(replicated_df, prefix_terms, suffix_terms)
        .filter(is_original)
        .withColumns(
            {
                "window_rows": row_count,
                f"rolling_{days}d": (F.col("_own_sum") + F.col("_earlier_sum"))
                / row_count,
            }
        )
        .drop("_tiles_back", "_tile", "_at", *prefix_terms, *suffix_terms)
    )
