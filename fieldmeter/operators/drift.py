"""Detect distribution drift in probe measurements that row-level rules would miss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmeter.functions.columns import alias_columns
from fieldmeter.operators.blocks import Blocks
from fieldmeter.operators.cleaning import drop_missing
from fieldmeter.schema import READING_COLUMNS, SERIES_KEY
from fieldmeter.workspace import materialize_summary, stage_with_metrics


def distribution_drift(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute ``n_old``, ``n_new``, both means and the exact Kolmogorov-Smirnov ``ks_distance`` per series.

    Only valid readings are counted, and a reading present in both tables counts as old. The distance is
    null unless both sides have readings. It is computed from cumulative counts over each series' distinct
    values, and high-cardinality series are split into blocks.
    """
    combined_df = drop_missing(
        old_df.select(*READING_COLUMNS, F.lit(True).alias("_old"))
    )
    combined_df = combined_df.union(
        drop_missing(new_df.select(*READING_COLUMNS, F.lit(False)))
    )
    deduped_df = combined_df.groupBy(*READING_COLUMNS).agg(
        F.bool_or("_old").alias("_old")
    )
    by_value = deduped_df.groupBy(*SERIES_KEY, "value")
    counts_df = by_value.agg(
        F.count_if("_old").alias("old"), F.count_if(~F.col("_old")).alias("new")
    )
    counts_df, metrics = stage_with_metrics(counts_df)

    def weighted_mean(count_col: str) -> Column:
        return F.try_divide(F.sum(F.col(count_col) * F.col("value")), F.sum(count_col))

    aggregates = {
        "n_old": F.sum("old"),
        "n_new": F.sum("new"),
        "mean_old": weighted_mean("old"),
        "mean_new": weighted_mean("new"),
    }
    totals_df = materialize_summary(
        counts_df.groupBy(*SERIES_KEY).agg(*alias_columns(aggregates))
    )
    blocks = Blocks.plan(counts_df, SERIES_KEY, ["value"], n_rows=metrics["n_rows"])
    cumulative_df = blocks.with_running_sums(
        counts_df, {"_old_so_far": F.col("old"), "_new_so_far": F.col("new")}
    )
    cdf_diff = F.abs(
        F.try_divide("_old_so_far", "n_old") - F.try_divide("_new_so_far", "n_new")
    )
    by_series = cumulative_df.join(totals_df, list(SERIES_KEY)).groupBy(*SERIES_KEY)
    return by_series.agg(
        *(F.max(name).alias(name) for name in aggregates),
        F.max(cdf_diff).alias("ks_distance")
    )
