"""Iterative outlier removal: fit, drop outliers and refit, for all groups at once."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmeter.functions.columns import alias_columns
from fieldmeter.operators.joins import join_null_safe
from fieldmeter.workspace import materialize_summary

MAX_PASSES = 10


class TrimResult(NamedTuple):
    """A per-group summary of row counts and the final fit, and a filter that keeps only inliers."""

    summary: DataFrame
    keep: Callable[[DataFrame], DataFrame]


def trim_until_stable(
    df: DataFrame,
    key: str,
    fit_aggregates: Mapping[str, Column],
    is_outlier: Callable[[Column], Column],
    max_passes: int = MAX_PASSES,
    weight: Column | None = None,
) -> TrimResult:
    """Remove outliers from each ``key`` group until a pass drops no rows or ``max_passes`` is reached.

    ``fit_aggregates`` are computed on each pass. ``is_outlier`` receives them as a struct and returns
    whether to drop a row; null keeps it. A group's state is just its fit history, and a row is an
    inlier if no fit rejects it. Each pass is therefore one scan and one small aggregation: the data
    is never rewritten and the query plan does not grow. ``weight`` is each row's frequency weight.
    """
    fit_struct = F.struct(*alias_columns(fit_aggregates))
    row_count = F.count("*") if weight is None else F.sum(weight)

    # The fit after the final pass only summarizes the remaining rows and is not used for filtering.
    is_inlier = ~F.coalesce(
        F.exists(F.slice("_fits", 1, max_passes), is_outlier), F.lit(False)
    )

    def filter_inliers(fits_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
        return (
            join_null_safe(candidates_df, fits_df.select(key, "_fits"), [key], "inner")
            .filter(is_inlier)
            .drop("_fits")
        )

    initial_state = {
        "n_start": row_count,
        "n_kept": row_count,
        "rounds": F.lit(0),
        "converged": F.lit(False),
        "_fits": F.array(fit_struct),
    }
    is_active = ~F.col("converged")
    n_remaining = F.when(is_active, F.coalesce("_n", F.lit(0))).otherwise(
        F.col("n_kept")
    )
    has_dropped_rows = n_remaining < F.col("n_kept")
    state_updates = {
        "n_kept": n_remaining,
        "rounds": F.col("rounds") + has_dropped_rows.cast("int"),
        "converged": ~has_dropped_rows,
        "_fits": F.when(
            has_dropped_rows, F.array_append("_fits", F.col("_fit"))
        ).otherwise(F.col("_fits")),
    }

    state_df = materialize_summary(df.groupBy(key).agg(*alias_columns(initial_state)))
    for _ in range(max_passes):
        active_df = state_df.filter(is_active)
        if active_df.isEmpty():
            break
        refits_df = (
            filter_inliers(active_df, df)
            .groupBy(key)
            .agg(row_count.alias("_n"), fit_struct.alias("_fit"))
        )
        state_df = materialize_summary(
            join_null_safe(state_df, refits_df, [key])
            .withColumns(state_updates)
            .drop("_n", "_fit")
        )

    last_fit = F.element_at("_fits", -1)
    return TrimResult(
        state_df.withColumns({name: last_fit[name] for name in fit_aggregates}).drop(
            "_fits"
        ),
        partial(filter_inliers, state_df),
    )
