"""Exact and approximate quantiles.

Spark's built-in ``percentile`` collects all distinct values of a group in one task. The exact quantiles
here compute value counts first, then locate the target ranks with a distributed cumulative sum.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmeter.functions.columns import alias_columns
from fieldmeter.functions.numbers import is_finite
from fieldmeter.operators.blocks import Blocks
from fieldmeter.operators.joins import join_null_safe
from fieldmeter.operators.summaries import count_numeric_values
from fieldmeter.workspace import materialize_summary, stage_with_metrics

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
QUARTILES_AND_TAILS = {"p01": 0.01, **QUARTILES, "p99": 0.99}

# The rank error of an approximate quantile is at most the row count divided by this value.
SKETCH_ACCURACY = 5_000


def quantile_neighbours(
    bins_df: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    n_bins: int | None = None,
) -> DataFrame:
    """Return a struct per group and quantile with the values ``below`` and ``above`` it and a ``weight``.

    ``bins_df`` is a staged table of disjoint ranges from ``lo`` to ``hi``, each with its ``n_rows``.
    Quantile ``p`` of ``n`` values is at the zero-based position ``p * (n - 1)``; ``weight`` is the
    fractional part of that position. Neighbours in different bins are exact. Neighbours in the
    same bin are returned as its two bounds, which is also exact if the bin contains a single value.
    """
    group_sizes_df = materialize_summary(
        bins_df.groupBy(*keys).agg(F.sum("n_rows").alias("_n"))
    )
    blocks = Blocks.plan(bins_df, keys, ["lo"], n_rows=n_bins)
    ranked_df = join_null_safe(
        blocks.with_running_sums(bins_df, {"_end": F.col("n_rows")}),
        group_sizes_df,
        keys,
    )

    first_rank = F.col("_end") - F.col("n_rows")
    last_rank = F.col("_end") - 1
    neighbours = {}
    for name, probability in probabilities.items():
        position = (F.col("_n") - 1) * probability
        neighbours[name] = {
            "below": F.max(
                F.when(F.floor(position).between(first_rank, last_rank), F.col("hi"))
            ),
            "above": F.max(
                F.when(F.ceil(position).between(first_rank, last_rank), F.col("lo"))
            ),
            "weight": F.max(position - F.floor(position)),
        }
    return ranked_df.groupBy(*keys).agg(
        *(
            F.struct(*alias_columns(fields)).alias(name)
            for name, fields in neighbours.items()
        )
    )


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute linearly interpolated quantiles for each ``group_by`` and ``column_name`` group with finite values."""
    keys = [*group_by, "column_name"]
    value = F.col("number")
    bins_df = count_numeric_values(df, columns, group_by).select(
        *keys, value.alias("lo"), value.alias("hi"), "n_rows"
    )
    bins_df, metrics = stage_with_metrics(bins_df)
    interpolated = {
        name: F.expr(f"{name}.below + ({name}.above - {name}.below) * {name}.weight")
        for name in probabilities
    }
    return quantile_neighbours(
        bins_df, keys, probabilities, metrics["n_rows"]
    ).withColumns(interpolated)


def approx_quantiles(
    df: DataFrame,
    column: str = "value",
    probabilities: Mapping[str, float] = QUARTILES_AND_TAILS,
    group_by: Sequence[str] = ("reading_type",),
) -> DataFrame:
    """Compute the count and approximate quantiles of each group's finite values in one scan with bounded memory."""
    estimates = F.percentile_approx(
        column, list(probabilities.values()), SKETCH_ACCURACY
    )
    grouped = df.filter(is_finite(F.col(column))).groupBy(*group_by)
    return grouped.agg(
        F.count("*").alias("n"),
        *(estimates[index].alias(name) for index, name in enumerate(probabilities)),
    )
