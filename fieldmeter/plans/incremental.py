"""Tables that are updated incrementally, without a full rebuild.

Each class merges one batch of readings into its tables with ``apply(batch_df, batch_id)``. This
matches the ``foreachBatch`` signature, so it works for both scheduled and streaming jobs. Applying
a batch is idempotent, whether it is replayed after a restart or by mistake.
"""

from collections.abc import Collection, Iterator, Sequence
from datetime import date, datetime
from functools import reduce
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmeter.config import DEFAULT_SETTINGS, Settings
from fieldmeter.functions.statistics import total
from fieldmeter.functions.times import to_local_date, timestamp_ntz_literal
from fieldmeter.operators.cleaning import drop_missing, nan_as_null
from fieldmeter.operators.copies import COPIES, collapse_duplicates
from fieldmeter.operators.enrichment import SERIES_DAY_KEYS, calibrate
from fieldmeter.operators.joins import join_null_safe
from fieldmeter.operators.rollups import daily_totals
from fieldmeter.operators.timestamps import DayColumn, with_date
from fieldmeter.schema import (
    MEASURE_COLUMNS,
    READING_COLUMNS,
    READING_DDL,
    SERIES_KEY,
    SERIES_DDL,
)
from fieldmeter.sources.batch_tables import (
    BATCH_COLUMN,
    BatchTable,
    KeyedTable,
    LookupResult,
    parallelize_writes,
    collect_affected_days,
)
from fieldmeter.sources.parquet import read_parquet, write_partitioned
from fieldmeter.workspace import (
    scratch_folder,
    scratch_scope,
    stage,
    stage_with_metrics,
)


def get_arrival_days(deliveries: DataFrame) -> list[date]:
    """Return the distinct UTC dates of ``arrived_at`` in ascending order."""
    return sorted(
        day
        for (day,) in deliveries.select(to_local_date(F.col("arrived_at")))
        .distinct()
        .collect()
    )


def stage_by_day(df: DataFrame, day: Column) -> DataFrame:
    """Stage ``df`` partitioned by ``day``, stored as ``date``, so that each run can read only the days it needs."""
    spark = df.sparkSession
    dated_df = df.withColumn("date", day)
    staging_dir = scratch_folder(spark, "landed")
    write_partitioned(
        dated_df.hint("rebalance", "date"), staging_dir, ["date"], "append"
    )
    return read_parquet(spark, staging_dir, dated_df.schema)


def iter_arrival_batches(
    deliveries: DataFrame, n_batches: int | None = None
) -> Iterator[tuple[date, DataFrame]]:
    """Yield ``(last_day, batch_df)`` pairs in arrival order, one per day or about ``n_batches`` in total.

    The deliveries are staged once, partitioned by day, so that each batch reads only its own rows.
    """
    days = get_arrival_days(deliveries)
    staged_df = stage_by_day(deliveries, to_local_date(F.col("arrived_at")))
    days_per_batch = max(1, ceil(len(days) / n_batches)) if n_batches else 1
    for start in range(0, len(days), days_per_batch):
        batch_days = days[start : start + days_per_batch]
        yield batch_days[-1], staged_df.filter(
            F.col("date").between(batch_days[0], batch_days[-1])
        ).drop("date")


class TimestampLoader:
    """Loads only readings newer than the high watermark, the maximum timestamp loaded so far.

    The watermark is stored in each run's commit record, so it advances atomically with the data.
    Late rows at or before it are never loaded; if that matters, track files by name instead.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = BatchTable(spark, path, f"load_date date, {READING_DDL}")

    def mark(self) -> str | None:
        """Return the watermark as an ISO string, or None if no rows have been loaded."""
        return self.table.commits.last().get("mark")

    def run(
        self, source_df: DataFrame, load_date: date, day_column: DayColumn | None = None
    ) -> int:
        """Append the rows of ``source_df`` that are newer than the watermark and return their count.

        If ``day_column`` is given, days before the watermark are pruned from the scan.
        """
        saved_watermark = self.mark()
        if saved_watermark and day_column:
            source_df = day_column.prune(
                source_df, datetime.fromisoformat(saved_watermark)
            )
        timestamp = F.col("timestamp")
        watermark = timestamp_ntz_literal(saved_watermark)
        new_df = nan_as_null(source_df).filter(
            timestamp.isNotNull() & (watermark.isNull() | (timestamp > watermark))
        )
        next_watermark = F.coalesce(F.max(timestamp), watermark).cast("string")
        batch_id = self.table.commits.last_id() + 1
        return self.table.append(
            batch_id,
            new_df.withColumn("load_date", F.lit(load_date)),
            mark=next_watermark,
        )["n_rows"]

    def read(self) -> DataFrame:
        return self.table.read()


class MergeResult(NamedTuple):
    """Row counts from merging a batch, and the ``days`` that received inserts."""

    offered: int
    inserted: int
    skipped: int
    table_rows: int
    days: Sequence[str]


class DistinctReadings:
    """Stores each distinct reading exactly once, despite late or repeated delivery. Comparison is null-safe.

    Each batch is deduplicated against the table itself, limited to the minutes the batch covers,
    so there is no separate state that grows over time. Subclasses may store additional columns.
    """

    EXTRA_DDL = "date date"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = BatchTable(spark, path, f"{READING_DDL}, {self.EXTRA_DDL}")

    def collapse(self, batch_df: DataFrame) -> DataFrame:
        """Deduplicate a batch, recording each reading's occurrence count in ``COPIES``."""
        return collapse_duplicates(nan_as_null(batch_df.select(*READING_COLUMNS)))

    def derive(self, readings: DataFrame) -> DataFrame:
        """Add the columns defined in ``EXTRA_DDL``."""
        return with_date(readings)

    def apply(
        self, batch_df: DataFrame, batch_id: int, lookup: LookupResult | None = None
    ) -> MergeResult:
        """Insert the rows that are not already in the table. Replaying a batch returns its original result.

        If given, ``lookup`` must come from a ``look_up`` call that included this batch.
        """
        if not self.table.has(batch_id):
            self._insert_unseen(batch_df, batch_id, lookup)
        commit = self.table.commits.get(batch_id)
        n_incoming = commit["offered"]
        n_inserted = commit["n_rows"]
        return MergeResult(
            n_incoming,
            n_inserted,
            n_incoming - n_inserted,
            commit["total_rows"],
            commit["days"],
        )

    @scratch_scope()
    def catch_up(
        self, batches: Sequence[DataFrame], first_id: int
    ) -> list[MergeResult]:
        """Apply pending batches in order, sharing a single lookup of previously stored rows."""
        lookup = self.look_up(batches, first_id)
        return [
            self.apply(batch_df, batch_id, lookup)
            for batch_id, batch_df in enumerate(batches, first_id)
        ]

    def look_up(
        self, batches: Sequence[DataFrame], first_id: int
    ) -> LookupResult | None:
        """Look up stored rows matching the uncommitted ``batches``, which are numbered from ``first_id``.

        Returns None if fewer than two batches are pending or the table is empty.
        """
        pending_batches = [
            batch_df
            for batch_id, batch_df in enumerate(batches, first_id)
            if not self.table.has(batch_id)
        ]
        if len(pending_batches) < 2 or not self.table.commits.last().get("total_rows"):
            return None
        distinct_df = self.derive(
            self.collapse(reduce(DataFrame.unionByName, pending_batches))
        )
        return self.table.look_up(distinct_df.select(*READING_COLUMNS, "date"))

    def inserted_by(self, batch_id: int) -> DataFrame:
        """Return the rows inserted by a committed batch, for updating downstream tables."""
        days = self.table.commits.get(batch_id)["days"]
        return (
            self.table.read_batches(days)
            .filter(F.col(BATCH_COLUMN) == batch_id)
            .drop(BATCH_COLUMN)
        )

    def read(self) -> DataFrame:
        return self.table.read()

    @scratch_scope()
    def _insert_unseen(
        self, batch_df: DataFrame, batch_id: int, lookup: LookupResult | None
    ) -> None:
        distinct_df = self.derive(self.collapse(batch_df))
        if not self.table.commits.last():
            self.table.append(
                batch_id,
                distinct_df,
                offered=total(COPIES),
                days=collect_affected_days(),
            )
            return
        keys = [*READING_COLUMNS, "date"]
        if lookup:
            incoming_df, metrics = stage_with_metrics(
                distinct_df, offered=total(COPIES), days=collect_affected_days()
            )
            stored_df = self.table.candidates_since(
                lookup, incoming_df.select(*keys), metrics["days"], metrics["n_rows"]
            )
        else:
            incoming_df, metrics = stage_with_metrics(
                distinct_df, offered=total(COPIES)
            )
            stored_df = self.table.candidates(incoming_df.select(*keys))
        new_df = join_null_safe(
            incoming_df,
            stored_df.select(*READING_COLUMNS),
            READING_COLUMNS,
            "left_anti",
        )
        with parallelize_writes(new_df.sparkSession, metrics["n_rows"]):
            self.table.append(
                batch_id,
                new_df,
                offered=F.lit(metrics["offered"]),
                days=collect_affected_days(),
            )


class CurrentReadings:
    """Stores the latest version of each reading, keyed by sensor, type and timestamp.

    Conflicts are resolved by latest ``arrived_at``, then highest value, then highest battery level,
    with nulls lowest. This is a total order, so the result does not depend on how rows are
    batched. Rows with an incomplete key or a missing value are written to the ``rejected`` table.
    """

    KEY = ("timestamp", *SERIES_KEY, "date")
    PRECEDENCE = ("arrived_at", *MEASURE_COLUMNS)

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{READING_DDL}, arrived_at timestamp_ntz"
        self.table = KeyedTable(
            spark, f"{path}/current", f"{schema}, date date", self.KEY
        )
        self.rejected = BatchTable(spark, f"{path}/rejected", schema)

    @scratch_scope()
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch. Rows without ``arrived_at`` are treated as the oldest."""
        if "arrived_at" not in batch_df.columns:
            batch_df = batch_df.withColumn(
                "arrived_at", F.lit(None).cast("timestamp_ntz")
            )
        batch_df = nan_as_null(batch_df)
        is_incomplete = F.greatest(
            *(F.isnull(name) for name in (*SERIES_KEY, "timestamp", "value"))
        )
        self.rejected.append(batch_id, batch_df.filter(is_incomplete))

        grouped = with_date(batch_df.filter(~is_incomplete)).groupBy(*self.KEY)
        incoming_df = grouped.agg(F.max(F.struct(*self.PRECEDENCE)).alias("_offered"))
        upserts_df = (
            self._better_than_stored(incoming_df)
            if self.table.commits.last()
            else incoming_df
        )
        self.table.upsert(batch_id, upserts_df.select(*self.KEY, "_offered.*"))

    def catch_up(self, batches: Sequence[DataFrame], first_id: int) -> None:
        """Apply pending batches in order."""
        for batch_id, batch_df in enumerate(batches, first_id):
            self.apply(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("date")

    def _better_than_stored(self, incoming_df: DataFrame) -> DataFrame:
        incoming_df = stage(incoming_df)
        stored_df = self.table.candidates(incoming_df.select(*self.KEY))
        current_df = stored_df.select(
            *self.KEY, F.struct(*self.PRECEDENCE).alias("_held")
        )
        return incoming_df.join(current_df, list(self.KEY), "left").filter(
            F.isnull("_held") | (F.col("_offered") > F.col("_held"))
        )


def add_to_totals(
    table: KeyedTable, increments_df: DataFrame, days: Collection[str]
) -> DataFrame:
    """Return ``increments_df`` with the table's current ``n_readings`` and ``total`` added for matching keys."""
    current_df = table.read(days).select(
        *table.keys, F.col("n_readings").alias("_n"), F.col("total").alias("_total")
    )
    sums = {
        "n_readings": F.col("n_readings") + F.zeroifnull("_n"),
        "total": F.col("total") + F.zeroifnull("_total"),
    }
    return increments_df.join(current_df, table.keys, "left").withColumns(sums)


class DailyAverages:
    """Maintains the mean calibrated value per series and UTC day over all distinct, complete readings.

    Counts and totals are stored with the mean, so each batch only needs to add its new rows to them.
    """

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.settings = settings
        self.seen = DistinctReadings(spark, f"{path}/readings")
        schema = f"{SERIES_DDL}, date date, n_readings bigint, total double, daily_avg double"
        self.table = KeyedTable(spark, f"{path}/averages", schema, SERIES_DAY_KEYS)

    def apply(
        self, batch_df: DataFrame, batch_id: int, lookup: LookupResult | None = None
    ) -> None:
        days = self.seen.apply(drop_missing(batch_df), batch_id, lookup).days
        increments_df = daily_totals(
            calibrate(self.seen.inserted_by(batch_id), self.settings.calibration)
        )
        totals_df = add_to_totals(self.table, increments_df, days)
        self.table.upsert(
            batch_id,
            totals_df.withColumn("daily_avg", F.col("total") / F.col("n_readings")),
        )

    @scratch_scope()
    def catch_up(self, batches: Sequence[DataFrame], first_id: int) -> None:
        """Apply pending batches in order, sharing a single lookup of previously stored readings."""
        lookup = self.seen.look_up(
            [drop_missing(batch_df) for batch_df in batches], first_id
        )
        for batch_id, batch_df in enumerate(batches, first_id):
            self.apply(batch_df, batch_id, lookup)

    def read(self) -> DataFrame:
        return self.table.read().drop("total")
