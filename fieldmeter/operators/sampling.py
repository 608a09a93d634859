"""Random splits and samples of exact size.

All randomness comes from a seeded hash of each row's content. Results are therefore independent of
input order and partitioning, and are deterministic across task retries.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldmeter.config import SEED, TEST_FRACTION
from fieldmeter.functions.columns import all_columns, column, row_hash
from fieldmeter.functions.numbers import floor_div, is_finite
from fieldmeter.functions.statistics import total
from fieldmeter.operators.copies import (
    COPIES,
    collapse_duplicates,
    expand_duplicates,
    explode_range,
)
from fieldmeter.workspace import materialize_summary, stage, stage_with_metrics

_RANDOM_BITS = 60
_HISTOGRAM_BITS = 12

# Maximum number of rows to sort when finding the exact cutoff of a split.
MAX_CANDIDATES = 10_000

# Maximum average rows per hash bucket, and the threshold above which a bucket is dense. Only one bucket
# in tens of millions exceeds it by chance, so a dense bucket indicates a heavily duplicated row.
_BUCKET_ROWS, _CROWDED_ROWS = 16, 40

# Initial search margin around the expected cutoff, in standard deviations.
CUTOFF_STDDEVS = 8


def _is_in_lowest_n(
    candidates_df: DataFrame, n: int, n_candidates: int, tie_breakers: list[Column]
) -> Column:
    """Return a predicate matching exactly the ``n`` of ``n_candidates`` rows with the lowest ``_draw``.

    Histograms of the leading bits of ``_draw`` narrow the cutoff range by a factor of 4,096 per
    scan, until few enough rows remain to sort. The full table is never sorted.
    """
    if n == 0:
        return F.lit(False)
    for shift in range(_RANDOM_BITS - _HISTOGRAM_BITS, -1, -_HISTOGRAM_BITS):
        if n_candidates <= MAX_CANDIDATES:
            break
        prefix = F.shiftright("_draw", shift)
        for bucket, n_candidates in sorted(
            candidates_df.groupBy(prefix).count().collect()
        ):
            if n_candidates >= n:
                break
            n -= n_candidates
        candidates_df = candidates_df.filter(prefix == bucket)
    sort_key = F.struct("_draw", *tie_breakers)
    lowest_df = (
        candidates_df.select(sort_key.alias("_place")).orderBy("_place").limit(n)
    )
    return (
        sort_key
        <= materialize_summary(lowest_df.agg(F.max("_place").alias("_cutoff"))).scalar()
    )


def train_test_split(
    df: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    n_rows: int | None = None,
) -> DataFrame:
    """Add ``split``, which is ``test`` for exactly ``ceil(test_fraction * n)`` rows and ``train`` for the rest.

    The rows with the lowest hashes form the test set. Nearly all rows are assigned from their hash
    alone, without a shuffle. Only rows near the cutoff and heavily duplicated rows are shuffled.
    ``df`` is scanned several times; passing ``n_rows`` saves one scan.
    """
    if not 0 <= test_fraction <= 1:
        raise ValueError(f"test_fraction must lie between 0 and 1, not {test_fraction}")
    fraction = Fraction(test_fraction).limit_denominator(1_000_000)
    n_rows = df.count() if n_rows is None else n_rows
    input_columns = all_columns(df)
    hashed_df = df.withColumn(
        "_hash", F.shiftrightunsigned(row_hash(input_columns, seed), 64 - _RANDOM_BITS)
    )
    flagged_df = _with_dense_bucket_flag(hashed_df, n_rows)

    score = F.col("_hash") - fraction.numerator * (
        2**_RANDOM_BITS // fraction.denominator
    )
    margin = min(
        math.ceil(2**_RANDOM_BITS * CUTOFF_STDDEVS / (2 * math.sqrt(n_rows + 1))),
        2**_RANDOM_BITS,
    )
    while True:
        is_candidate = F.col("_crowded") | (F.abs(score) <= margin)
        staged_df, n_guaranteed, n_candidates = _stage_split_candidates(
            flagged_df.filter(is_candidate | (score < 0)), is_candidate, fraction
        )
        n_remaining = math.ceil(fraction * n_rows) - n_guaranteed
        if 0 <= n_remaining <= n_candidates:
            break
        if margin == 2**_RANDOM_BITS:
            raise ValueError(
                f"the table does not have {n_rows} rows, or changed while it was split"
            )
        margin = min(4 * margin, 2**_RANDOM_BITS)

    copy_index = F.col("_copy")
    min_test_copies = F.col("_owed")
    max_test_copies = F.col("_owed") + F.col("_lots")
    is_selected = _is_in_lowest_n(
        explode_range(staged_df, min_test_copies + 1, max_test_copies, "_copy"),
        n_remaining,
        n_candidates,
        [*input_columns, copy_index],
    )

    def add_split_label(subset_df: DataFrame, is_test: Column) -> DataFrame:
        return subset_df.select(
            *input_columns, F.when(is_test, "test").otherwise("train").alias("split")
        )

    resolved_df = add_split_label(
        expand_duplicates(staged_df, "_copy"),
        (copy_index <= min_test_copies) | (copy_index <= max_test_copies) & is_selected,
    )
    return add_split_label(flagged_df.filter(~is_candidate), score < 0).union(
        resolved_df
    )


def _stage_split_candidates(
    flagged_df: DataFrame, is_candidate: Column, fraction: Fraction
) -> tuple[DataFrame, int, int]:
    """Stage the distinct candidate rows and return them with the totals of ``_owed`` and ``_lots``.

    ``_owed`` counts the copies guaranteed to be in the test set, ``_lots`` counts the additional
    copies eligible for selection, and ``_draw`` is the score that ranks them.

    To avoid skewing either set, a row in a dense bucket is guaranteed the integer part of its test
    quota, and one more copy is eligible with the fractional part as its probability. For other
    candidates, every copy is eligible. Non-candidate input rows are already in the test set, so
    they are only counted, as a single all-null group.
    """
    is_dense = F.col("_crowded")
    n_copies = F.col(COPIES)
    has_hash = F.isnotnull("_hash")
    quota_numerator = F.when(is_dense, n_copies).otherwise(1) * fraction.numerator
    quota_floor = floor_div(quota_numerator, fraction.denominator)
    hash_threshold = (quota_numerator % fraction.denominator) * (
        2**_RANDOM_BITS // fraction.denominator
    )
    allocation_columns = {
        "_owed": F.when(~has_hash, n_copies)
        .when(is_dense, quota_floor)
        .otherwise(quota_floor * n_copies),
        "_lots": F.when(~has_hash | (hash_threshold == 0), 0)
        .when(is_dense, 1)
        .otherwise(n_copies),
        "_draw": F.col("_hash") - hash_threshold,
    }
    distinct_df = collapse_duplicates(
        flagged_df.select(
            *(
                F.when(is_candidate, column(name)).alias(name)
                for name in flagged_df.columns
            )
        )
    )
    distinct_df, metrics = stage_with_metrics(
        distinct_df.withColumns(allocation_columns),
        n_sure=total("_owed"),
        n_lots=total("_lots"),
    )
    return distinct_df.filter(has_hash), metrics["n_sure"], metrics["n_lots"]


def _with_dense_bucket_flag(hashed_df: DataFrame, n_rows: int) -> DataFrame:
    """Add ``_crowded`` to flag rows in dense hash buckets. Only the bucket counts are shuffled to find them."""
    bucket = F.shiftright("_hash", _RANDOM_BITS - (n_rows // _BUCKET_ROWS).bit_length())
    bucket_counts_df = hashed_df.groupBy(bucket.alias("_bucket")).count()
    dense_buckets_df = materialize_summary(
        bucket_counts_df.filter(F.col("count") > _CROWDED_ROWS).drop("count")
    )
    joined_df = hashed_df.join(dense_buckets_df, bucket == F.col("_bucket"), "left")
    return joined_df.withColumn("_crowded", F.isnotnull("_bucket")).drop("_bucket")


def scatter_sample(
    readings: DataFrame, sample_size: int = 1000, seed: int = SEED
) -> DataFrame:
    """Sample ``sample_size`` plottable rows per reading type without replacement, or all if there are fewer.

    ``type_rows`` is the number of plottable rows of that type before sampling.
    """
    is_plottable = (
        F.isnotnull("reading_type")
        & is_finite(F.col("value"))
        & is_finite(F.col("battery_level"))
    )
    input_columns = all_columns(readings)
    distinct_df = stage(collapse_duplicates(readings.filter(is_plottable)))
    type_counts_df = materialize_summary(
        distinct_df.groupBy("reading_type").agg(F.sum(COPIES).alias("type_rows"))
    )
    score = (
        F.shiftrightunsigned(
            row_hash([*input_columns, F.col("_copy")], seed), 64 - _RANDOM_BITS
        )
        / 2.0**_RANDOM_BITS
    )

    # Only the lowest scores are sampled, so prefilter before ranking. The probability of too few rows is below 1e-30.
    oversample_size = sample_size + 12 * math.sqrt(sample_size) + 150
    rank_window = Window.partitionBy("reading_type").orderBy("_draw", *input_columns)
    return (
        expand_duplicates(distinct_df, "_copy")
        .withColumn("_draw", score)
        .join(type_counts_df, "reading_type")
        .filter(F.col("_draw") * F.col("type_rows") <= oversample_size)
        .withColumn("_rank", F.row_number().over(rank_window))
        .filter(F.col("_rank") <= sample_size)
        .select(*input_columns, "type_rows")
    )
