"""Window computations over skewed groups that may be too large for one task.

A window partitioned by series sends a whole series to one task, regardless of its size. This module
samples the data to find large groups and range-partitions each one by sort key into blocks well below
one task's share of the rows. Windows are then partitioned by group and block, and values needed from
other blocks are passed in explicitly. Sampling only affects the block boundaries, so results are
exact. If no group is large, the query plan is that of a plain window.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fieldmeter.operators.joins import join_null_safe
from fieldmeter.session import get_task_count
from fieldmeter.workspace import create_local_df

BLOCK = "_block"

# Groups below this size are not worth splitting.
MIN_BLOCK_ROWS = 100_000
BLOCKS_PER_TASK = 4
SAMPLES_PER_BLOCK = 100

# Approximate limit on block boundaries per table. Bounds all data collected or broadcast in this module.
MAX_CUTS = 50_000

_EXACT_JSON = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
}


class _BlockBoundaries(NamedTuple):
    """Block boundaries of all large groups, stored in one constant array with an ascending slice per group.

    Each boundary holds the sort keys where a block begins (``start``) and where its lookback overlap
    begins (``lead_in``). ``groups`` holds the offset (``_first``) and length (``_n_cuts``) of each slice.
    If ``whole_runs`` is set, no boundary separates rows with the same value in the first sort column.
    """

    array: Column
    groups: DataFrame
    most_per_group: int
    whole_runs: bool


def _select_boundary_candidates(
    ranked_df: DataFrame, keys: Sequence[str], order: Sequence[str], stride: int
) -> DataFrame:
    """Select two sampled rows per block of each large group, with the rank and boundary of their run's start."""
    run_window = Window.partitionBy(*keys, order[0]).orderBy(*order[1:])
    # Nulls sort first, so this key precedes every row in the run, including unsampled rows.
    start_key = F.struct(
        order[0],
        *(
            F.lit(None).cast(ranked_df.schema[name].dataType).alias(name)
            for name in order[1:]
        ),
    )
    boundary = F.struct(
        start_key.alias("start"),
        F.first("_cut.lead_in").over(run_window).alias("lead_in"),
    )
    candidate_cols = {
        "_run_rank": F.first("_rank").over(run_window),
        "_run_cut": F.to_json(boundary, _EXACT_JSON),
        "_n_sampled": F.count("*").over(Window.partitionBy(*keys)),
    }
    is_candidate = (F.col("_rank") % stride).isin(0, stride // 2)
    return ranked_df.withColumns(candidate_cols).filter(
        is_candidate & (F.col("_n_sampled") >= stride)
    )


def _run_aligned_boundaries(
    candidates: Sequence[Row], stride: int, lookback: int
) -> list[str] | None:
    """Return boundaries that pack whole runs into blocks of up to ``stride`` samples, or None if they do not fit."""
    boundary_by_rank = {
        candidate["_run_rank"]: candidate["_run_cut"] for candidate in candidates
    }
    boundaries, block_start = [], 1
    for start, end in pairwise([*boundary_by_rank, candidates[0]["_n_sampled"] + 1]):
        if end - block_start > stride:
            # Lookback rows can only come from the immediately preceding block.
            if end - start > stride or start - block_start < lookback:
                return None
            boundaries.append(boundary_by_rank[start])
            block_start = start
    return boundaries


def _sample_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lookback: int,
    block_rows: int,
    whole_runs: bool,
) -> _BlockBoundaries | None:
    stride = max(min(SAMPLES_PER_BLOCK, block_rows), lookback + 1)
    sample_df = (
        df.select(*keys, *order)
        .sample(min(1.0, stride / block_rows), seed=0)
        .repartition(*keys)
    )
    if lookback:
        sample_df = sample_df.distinct()

    # The sample is a subset of the input, so at least ``lookback`` input rows fall in ``[lead_in, start)``.
    group_window = Window.partitionBy(*keys).orderBy(*order)
    sort_key = F.struct(*order)
    boundary = F.struct(
        sort_key.alias("start"),
        F.lag(sort_key, lookback).over(group_window).alias("lead_in"),
    )
    ranked_df = sample_df.withColumns(
        {"_cut": boundary, "_rank": F.row_number().over(group_window)}
    )
    candidates_df = (
        _select_boundary_candidates(ranked_df, keys, order, stride)
        if whole_runs
        else ranked_df.filter(F.col("_rank") % stride == 0)
    )
    candidates_df = candidates_df.drop(*order).withColumn(
        "_cut", F.to_json("_cut", _EXACT_JSON)
    )

    rows_by_group: dict[tuple, list[Row]] = {}
    for candidate in sorted(candidates_df.collect(), key=lambda row: row["_rank"]):
        rows_by_group.setdefault(candidate[: len(keys)], []).append(candidate)
    run_boundaries = {
        group: _run_aligned_boundaries(rows, stride, lookback)
        for group, rows in rows_by_group.items()
        if whole_runs
    }
    whole_runs = whole_runs and None not in run_boundaries.values()
    json_boundaries, group_slices = [], []
    for group, rows in rows_by_group.items():
        if boundaries := (
            run_boundaries[group]
            if whole_runs
            else [row["_cut"] for row in rows if row["_rank"] % stride == 0]
        ):
            group_slices.append((*group, len(json_boundaries), len(boundaries)))
            json_boundaries += boundaries
    if not json_boundaries:
        return None

    # Constant folding turns the parsed JSON into a literal, which rows can index without each holding a copy.
    boundary_array = F.from_json(
        F.lit(f"[{','.join(json_boundaries)}]"),
        ArrayType(ranked_df.schema["_cut"].dataType),
        _EXACT_JSON,
    )
    schema = (
        ranked_df.select(*keys)
        .schema.toNullable()
        .add("_first", "integer")
        .add("_n_cuts", "integer")
    )
    groups_df = create_local_df(df.sparkSession, group_slices, schema)
    return _BlockBoundaries(
        boundary_array,
        groups_df,
        max(n_boundaries for *_, n_boundaries in group_slices),
        whole_runs,
    )


def _window_sums(
    keys: Sequence[str],
    order: Sequence[str],
    prefix_cols: Collection[str],
    suffix_cols: Collection[str],
) -> dict[str, Column]:
    group_window = Window.partitionBy(*keys)
    frames = dict.fromkeys(prefix_cols, group_window.orderBy(*order))
    if suffix_cols:
        (integer_key,) = order
        suffix_window = group_window.orderBy(F.desc(integer_key)).rangeBetween(
            Window.unboundedPreceding, -1
        )
        frames |= dict.fromkeys(suffix_cols, suffix_window)
    return {
        name: F.coalesce(F.sum(name).over(frame), F.lit(0))
        for name, frame in frames.items()
    }


@dataclass(frozen=True)
class Blocks:
    """A plan for splitting a table's large groups into blocks. ``cuts`` is None if no group is large."""

    keys: Sequence[str]
    order: Sequence[str]
    cuts: _BlockBoundaries | None

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        lookback: int = 0,
        n_rows: int | None = None,
        whole_runs: bool = False,
    ) -> "Blocks":
        """Choose block boundaries for ``df``, grouped by ``keys`` and sorted ascending by ``order``.

        ``lookback`` is the maximum number of preceding rows that ``with_lookback`` will need.
        Pass ``n_rows`` to skip a count when the table size is known. A run is the set of rows in a group
        with the same value in the first sort column, such as a date. With ``whole_runs``, boundaries
        fall between runs unless that would make a block too large.
        """
        n_rows = df.count() if n_rows is None else n_rows
        n_blocks = min(BLOCKS_PER_TASK * get_task_count(df.sparkSession), MAX_CUTS)
        block_rows = max(MIN_BLOCK_ROWS, n_rows // n_blocks)
        boundaries = (
            _sample_boundaries(df, keys, order, lookback, block_rows, whole_runs)
            if n_rows > block_rows
            else None
        )
        return cls(keys, order, boundaries)

    def rows_of_cut_groups(self, df: DataFrame) -> DataFrame:
        """Filter to rows in groups that were split. ``cuts`` must not be None."""
        return join_null_safe(df, F.broadcast(self.cuts.groups), self.keys, "left_semi")

    def with_lookback(
        self, df: DataFrame, columns: Callable[[WindowSpec], dict[str, Column]]
    ) -> DataFrame:
        """Add window columns that read at most the planned ``lookback`` preceding rows.

        The last rows of each block are replicated to the next block and dropped there after use. The
        result keeps the ``BLOCK`` column and is partitioned by group and block.
        """
        window = Window.partitionBy(*self.keys, BLOCK).orderBy(*self.order)
        if self.cuts is None:
            return df.withColumn(BLOCK, F.lit(0)).withColumns(columns(window))

        def get_target_blocks(block_id: Column) -> Column:
            in_overlap = self._cut(block_id)["lead_in"] <= F.struct(*self.order)
            return F.when(in_overlap, F.array(block_id, block_id + 1)).otherwise(
                F.array(block_id)
            )

        return (
            self._locate(df, "_destinations", get_target_blocks, F.array(F.lit(0)))
            .select("*", F.posexplode_outer("_destinations").alias("_copy", BLOCK))
            .drop("_destinations")
            .withColumns(columns(window))
            .filter(F.col("_copy") == 0)
            .drop("_copy")
        )

    def with_running_sums(
        self,
        df: DataFrame,
        prefix_terms: Mapping[str, Column],
        suffix_terms: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add running sums within each group. An empty sum is 0.

        ``prefix_terms`` are summed over rows whose sort key is at most the current row's. ``suffix_terms``
        are summed over the remaining rows and require a single integer sort key. Each block sums its
        own rows and adds the totals of the other blocks as an offset.
        """
        suffix_terms = suffix_terms or {}
        terms = {**prefix_terms, **suffix_terms}
        df = df.withColumns(terms)
        if self.cuts is None:
            return df.withColumns(
                _window_sums(self.keys, self.order, prefix_terms, suffix_terms)
            )

        block_keys = [*self.keys, BLOCK]
        on_boundary = F.col(BLOCK) % 2 == 1
        by_block = self._assign(self.rows_of_cut_groups(df)).groupBy(*block_keys)
        totals_df = by_block.agg(*(F.sum(name).alias(name) for name in terms))
        offset_cols = _window_sums(self.keys, [BLOCK], prefix_terms, suffix_terms)
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(BLOCK)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offset_cols |= {
            name: F.when(on_boundary, offset_cols[name]).otherwise(
                F.sum(name).over(preceding_window)
            )
            for name in prefix_terms
        }
        offsets_df = totals_df.select(
            *block_keys, *(offset_cols[name].alias(f"_offset{name}") for name in terms)
        )

        # Rows on a boundary share the same sums, which come entirely from the offsets, so they can be salted.
        joined_df = join_null_safe(
            self._assign(df), F.broadcast(offsets_df), block_keys
        )
        joined_df = joined_df.withColumn(
            "_salt", F.when(on_boundary, F.spark_partition_id())
        )
        local_sums = _window_sums(
            [*block_keys, "_salt"], self.order, prefix_terms, suffix_terms
        )
        sums = {
            name: F.zeroifnull(f"_offset{name}")
            + F.when(on_boundary, 0).otherwise(local_sums[name])
            for name in terms
        }
        return joined_df.withColumns(sums).drop(
            BLOCK, "_salt", *(f"_offset{name}" for name in terms)
        )

    def _assign(self, df: DataFrame) -> DataFrame:
        """Add the ``BLOCK`` column, an ID that increases with the sort key within each group.

        Rows whose sort key equals a boundary get a separate, odd block ID. A hot sort key is sure
        to be sampled as a boundary, so the even-numbered blocks stay small despite skew.
        """

        def get_block_id(n_boundaries: Column) -> Column:
            return 2 * n_boundaries - self._cut(n_boundaries - 1)["start"].eqNullSafe(
                F.struct(*self.order)
            ).cast("int")

        return self._locate(df, BLOCK, get_block_id, F.lit(0))

    def _cut(self, index: Column) -> Column:
        """Return the boundary at ``index`` in the row's group, or null if the index is out of range."""
        return F.get(
            self.cuts.array,
            F.when((index >= 0) & (index < F.col("_n_cuts")), F.col("_first") + index),
        )

    def _locate(
        self,
        df: DataFrame,
        name: str,
        finish: Callable[[Column], Column],
        default: Column,
    ) -> DataFrame:
        """Count the boundaries at or before each row by binary search, and add ``finish(count)`` as ``name``."""

        def advance(acc: Column, step: Column) -> Column:
            boundary_reached = self._cut(acc + step - 1)["start"] <= F.struct(
                *self.order
            )
            return F.when(boundary_reached, acc + step).otherwise(acc)

        steps = F.lit(
            [
                1 << power
                for power in reversed(range(self.cuts.most_per_group.bit_length()))
            ]
        )
        result_col = F.when(F.isnull("_n_cuts"), default).otherwise(
            F.aggregate(steps, F.lit(0), advance, finish)
        )
        joined_df = join_null_safe(df, F.broadcast(self.cuts.groups), self.keys)
        return joined_df.withColumn(name, result_col).drop("_first", "_n_cuts")
