"""Join helpers that keep partitions balanced when join keys are skewed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmeter.session import get_task_count
from fieldmeter.workspace import stage_with_metrics

MAX_BROADCAST_BYTES = 32 << 20

# Estimated size of a row with a few numeric columns in a broadcast hash table.
ROW_BYTES = 96

# Lower bound on the target number of rows per salt bucket.
MIN_SLICE_ROWS = 200

_SAMPLES_PER_SLICE = 50


def stage_lookup(table: DataFrame, variable_bytes: Column | int = 0) -> DataFrame:
    """Stage the smaller side of a join. It is broadcast if it fits ``MAX_BROADCAST_BYTES`` and shuffled otherwise."""
    staged_df, metrics = stage_with_metrics(
        table, n_bytes=F.sum(F.lit(ROW_BYTES).cast("long") + variable_bytes)
    )
    return (
        F.broadcast(staged_df)
        if (metrics["n_bytes"] or 0) <= MAX_BROADCAST_BYTES
        else staged_df
    )


def find_skewed_keys(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Return the keys exceeding half a task's share of ``n_rows``, with their salt bucket count ``n_slices``.

    Key frequencies are estimated from a sample, which can affect task balance but never correctness.
    There are at most about two skewed keys per task, so the result carries a broadcast hint.
    """
    spark = df.sparkSession
    rows_per_slice = max(n_rows / (2 * get_task_count(spark)), MIN_SLICE_ROWS)
    fraction = min(_SAMPLES_PER_SLICE / rows_per_slice, 1.0)
    n_slices = F.ceil(F.count("*") / (rows_per_slice * fraction)).alias("n_slices")
    skewed_keys = (
        df.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg(n_slices)
        .filter("n_slices > 1")
    )
    return F.broadcast(
        spark.createDataFrame(skewed_keys.toArrow(), skewed_keys.schema)
        if n_rows > rows_per_slice
        else skewed_keys.limit(0)
    )


def add_salt(
    df: DataFrame, key: str, skewed_keys: DataFrame, spread_by: str
) -> DataFrame:
    """Add the salt column ``slice`` and the bucket count ``n_slices``, which are 0 and null for non-skewed keys."""
    salt = F.pmod(F.xxhash64(spread_by), F.coalesce("n_slices", F.lit(1)))
    return df.join(skewed_keys, key, "left").withColumn("slice", salt)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    *,
    n_rows: int,
    spread_by: str,
    how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, salting the skewed keys of ``df`` and replicating their ``table`` rows per salt."""
    skewed_keys = find_skewed_keys(df, key, n_rows)
    all_salts = F.explode(F.sequence(F.lit(0), F.coalesce("n_slices", F.lit(1)) - 1))
    replicated_df = (
        table.join(skewed_keys, key, "left")
        .withColumn("slice", all_salts)
        .drop("n_slices")
    )
    return (
        add_salt(df, key, skewed_keys, spread_by)
        .join(replicated_df, [key, "slice"], how)
        .drop("slice", "n_slices")
    )
