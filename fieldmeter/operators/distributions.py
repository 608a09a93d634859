"""Histograms and kernel density estimates for distribution plots."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fieldmeter.functions.columns import column
from fieldmeter.functions.numbers import is_finite
from fieldmeter.functions.statistics import zscore_std
from fieldmeter.operators.summaries import count_numeric_values, summarize_numbers
from fieldmeter.schema import MEASURE_COLUMNS
from fieldmeter.workspace import create_local_df

DEFAULT_BINS = {"value": 15, "battery_level": 10}

# A density below this is reported as 0.
MIN_DENSITY = 1e-30

_SQRT_TAU = math.sqrt(math.tau)


def _collect_column_stats(df: DataFrame, columns: Sequence[str]) -> list[Row]:
    """Collect the count, min, max and standard deviation of each column with at least one finite value."""

    def build_aggregates(value: Column) -> dict[str, Column]:
        return {
            "n": F.count(value),
            "lo": F.min(value),
            "hi": F.max(value),
            "std": zscore_std(value),
        }

    return [
        stats
        for stats in summarize_numbers(df, columns, build_aggregates).collect()
        if stats.n
    ]


def histograms(df: DataFrame, bins: Mapping[str, int] = DEFAULT_BINS) -> DataFrame:
    """Count each column's finite values in equal-width bins from its minimum to its maximum.

    Empty bins are included, the last bin contains the maximum, and a constant column has one bin.
    """
    edges, bin_structs = [], []
    for name, _, lo, hi, _ in _collect_column_stats(df, list(bins)):
        n_bins = bins[name] if hi > lo else 1
        bounds = [lo + index * (hi - lo) / n_bins for index in range(n_bins + 1)]
        edges += [
            (name, index, bounds[index - 1], bounds[index])
            for index in range(1, n_bins + 1)
        ]
        value = column(name).cast("double")
        index = F.least(
            F.floor(F.try_divide(n_bins * (value - lo), F.lit(hi - lo))) + 1,
            F.lit(n_bins),
        )
        bin_id = F.when(is_finite(value), index.cast("int"))
        bin_structs.append(
            F.struct(F.lit(name).alias("column_name"), bin_id.alias("bin"))
        )

    bins_df = create_local_df(
        df.sparkSession, edges, "column_name string, bin int, lo double, hi double"
    )
    if not edges:
        return bins_df.withColumn("n", F.lit(0).cast("long"))
    counts_df = (
        df.select(F.inline(F.array(*bin_structs)))
        .groupBy("column_name", "bin")
        .agg(F.count("*").alias("n"))
    )
    return bins_df.join(counts_df, ["column_name", "bin"], "left").fillna({"n": 0})


def _kernel_cutoff_radius(bandwidth: float) -> float:
    """Return the distance beyond which a kernel contributes less than one ULP of ``MIN_DENSITY``."""
    log_peak = -math.log(bandwidth * _SQRT_TAU)
    return bandwidth * math.sqrt(
        2 * max(log_peak - math.log(math.ulp(MIN_DENSITY)), 0.0)
    )


def density_curves(
    df: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS, n_points: int = 200
) -> DataFrame:
    """Estimate each column's Gaussian kernel density at ``n_points`` evenly spaced points from min to max.

    The bandwidth follows Scott's rule. Each distinct value is evaluated once, and only at grid points
    within its kernel's cutoff radius. A column with fewer than two distinct values has no curve.
    """
    spark = df.sparkSession
    kernels, grid = [], []
    for name, n, lo, hi, std in _collect_column_stats(df, columns):
        if std is not None:
            bandwidth = std * n**-0.2
            kernels.append(
                (
                    name,
                    lo,
                    hi - lo,
                    bandwidth,
                    _kernel_cutoff_radius(bandwidth),
                    n * bandwidth * _SQRT_TAU,
                )
            )
            grid += [
                (name, step + 1, lo + step * (hi - lo) / (n_points - 1))
                for step in range(n_points)
            ]
    kernel_schema = "column_name string, lo double, span double, bandwidth double, reach double, mass double"

    value, lo, span, radius = (
        F.col("number"),
        F.col("lo"),
        F.col("span"),
        F.col("reach"),
    )
    first_step = F.greatest(
        F.floor((value - radius - lo) / span * (n_points - 1)), F.lit(0)
    )
    last_step = F.least(
        F.ceil((value + radius - lo) / span * (n_points - 1)), F.lit(n_points - 1)
    )
    distance = (lo + F.col("_step") * span / (n_points - 1) - value) / F.col(
        "bandwidth"
    )
    densities_df = (
        count_numeric_values(df, columns)
        .join(
            F.broadcast(create_local_df(spark, kernels, kernel_schema)), "column_name"
        )
        .withColumn("_step", F.explode(F.sequence(first_step, last_step)))
        .groupBy("column_name", (F.col("_step") + 1).cast("int").alias("point"))
        .agg(
            F.sum(
                F.exp(-0.5 * distance * distance) * F.col("n_rows") / F.col("mass")
            ).alias("density")
        )
    )
    density = F.col("density")
    return (
        create_local_df(spark, grid, "column_name string, point int, x double")
        .join(densities_df, ["column_name", "point"], "left")
        .withColumn("density", F.when(density >= MIN_DENSITY, density).otherwise(0.0))
    )
