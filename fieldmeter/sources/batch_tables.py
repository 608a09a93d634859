"""Incremental Parquet tables with exactly-once batch writes.

Each batch writes its own partitions, ``date=<day>/batch=<id>``, and then publishes a small commit
file. Readers ignore uncommitted batches. Replaying a partially written batch overwrites its
partitions, and replaying a committed batch is a no-op. This requires increasing batch IDs,
identical rows on replay and a single writer per table, all of which Structured Streaming guarantees.
"""

from collections.abc import Collection, Sequence
from contextlib import AbstractContextManager
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldmeter import filesystem
from fieldmeter.functions.times import epoch_minutes
from fieldmeter.operators.joins import join_null_safe
from fieldmeter.session import session_options
from fieldmeter.sources.commit_log import CommitLog
from fieldmeter.sources.parquet import write_partitioned
from fieldmeter.workspace import (
    observe_metrics,
    create_local_df,
    stage,
    stage_with_metrics,
)

BATCH_COLUMN = "batch"
_TOMBSTONE_COLUMN = "withdrawn"

# Maximum number of 8-byte key hashes to broadcast in a lookup.
MAX_BROADCAST_KEYS = 5_000_000

# Date-partitioned readings are sorted by this integer epoch minute. Parquet stores its min/max statistics
# per file and page, which enables data skipping in lookups. Spark cannot skip on the timestamp column itself.
_MINUTE_COLUMN = "minute"

# Scan the whole date partition if a lookup touches more distinct minutes in it than this.
MAX_PROBED_MINUTES = 240

# Approximate shuffle size of one reading, and the task size bounds used by ``parallelize_writes``.
_BYTES_PER_READING = 25
_MIN_TASK_BYTES = 512 * 1024
_MAX_TASK_BYTES = 64 * 1024 * 1024


def _date_partition_value() -> Column:
    return F.coalesce(F.col("date").cast("string"), F.lit(filesystem.NULL_PARTITION))


def _filter_by_key_hashes(df: DataFrame, keys: DataFrame) -> DataFrame:
    key_hash = F.xxhash64(*keys.columns)
    return df.join(
        F.broadcast(keys.select(key_hash.alias("_hash"))),
        key_hash == F.col("_hash"),
        "left_semi",
    )


def collect_affected_days() -> Column:
    """Return an aggregate that collects the distinct date partition values, in the format ``read`` expects."""
    return F.collect_set(_date_partition_value())


def parallelize_writes(
    spark: SparkSession, n_readings: int
) -> AbstractContextManager[None]:
    """Temporarily size shuffle partitions so that all cores sort and write a batch of about ``n_readings`` rows.

    Most of a batch falls on one date, which Spark would assign to a single task unless it had millions of rows.
    """
    task_bytes = max(
        n_readings * _BYTES_PER_READING // spark.sparkContext.defaultParallelism,
        _MIN_TASK_BYTES,
    )
    options = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes)}
    return session_options(spark, options if task_bytes < _MAX_TASK_BYTES else {})


class LookupResult(NamedTuple):
    """The staged ``rows`` returned by a key lookup over batches up to and including ``last_batch``."""

    rows: DataFrame
    last_batch: int


class BatchTable:
    """An append-only table written in batches, partitioned by ``date`` if the schema has that column."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.columns = StructType.fromDDL(schema).names
        self.is_dated = "date" in self.columns
        self.commits = CommitLog(spark, f"{path}/_commits")
        self._is_timed = self.is_dated and "timestamp" in self.columns
        self._stored_schema = f"{schema}, {BATCH_COLUMN} bigint" + (
            f", {_MINUTE_COLUMN} bigint" if self._is_timed else ""
        )

    def has(self, batch_id: int) -> bool:
        return batch_id <= self.commits.last_id()

    def append(self, batch_id: int, df: DataFrame, **aggregates: Column) -> dict:
        """Append a batch unless it is already committed, and return its commit record.

        The record holds the batch's ``n_rows``, the cumulative ``total_rows`` and the given batch
        aggregates, so these metrics are committed atomically with the data.
        """
        if self.has(batch_id):
            return self.commits.get(batch_id)
        df, observation = observe_metrics(
            df.hint("rebalance", "date") if self.is_dated else df, **aggregates
        )
        df = df.select(*self.columns)
        if self.is_dated:
            df = df.withColumn(BATCH_COLUMN, F.lit(batch_id))
            if self._is_timed:
                df = df.withColumn(_MINUTE_COLUMN, epoch_minutes(F.col("timestamp")))
                df = df.sortWithinPartitions("date", BATCH_COLUMN, _MINUTE_COLUMN)
            write_partitioned(df, self.path, ["date", BATCH_COLUMN], "replace_written")
        else:
            df.write.parquet(
                f"{self.path}/{BATCH_COLUMN}={batch_id}",
                "overwrite",
                compression="snappy",
            )
        record = observation.get
        record["total_rows"] = (
            self.commits.last().get("total_rows", 0) + record["n_rows"]
        )
        self.commits.commit(batch_id, record)
        return record

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Return the committed rows. If ``days`` is given, only those date partitions are listed and read."""
        return self.read_batches(days).drop(BATCH_COLUMN)

    def read_batches(
        self, days: Collection[str] | None = None, first_batch: int = 0
    ) -> DataFrame:
        """Like ``read``, but include the ``batch`` column and skip batches before ``first_batch``."""
        return self._scan(days, first_batch).select(*self.columns, BATCH_COLUMN)

    def look_up(self, keys: DataFrame) -> LookupResult:
        """Prefetch committed candidate rows for the ``keys`` of several pending batches in a single lookup."""
        stored_days = [
            name.partition("=")[2]
            for name in filesystem.list_names(self.spark, self.path)
        ]
        late_keys, metrics = stage_with_metrics(
            keys.filter(_date_partition_value().isin(stored_days))
        )
        candidates_df = self.candidates(late_keys)
        if metrics["n_rows"] > MAX_BROADCAST_KEYS:
            candidates_df = join_null_safe(
                candidates_df, late_keys, late_keys.columns, "left_semi"
            )
        return LookupResult(
            stage(candidates_df.hint("rebalance")), self.commits.last_id()
        )

    def candidates_since(
        self, lookup: LookupResult, keys: DataFrame, days: Collection[str], n_keys: int
    ) -> DataFrame:
        """Like ``candidates``, but scan only batches after ``lookup``, which must cover the ``n_keys`` keys on ``days``."""
        prefetched_df = lookup.rows.filter(_date_partition_value().isin(list(days)))
        first_batch = lookup.last_batch + 1
        if n_keys > MAX_BROADCAST_KEYS:
            return prefetched_df.unionByName(self.candidates(keys, first_batch))
        return _filter_by_key_hashes(
            prefetched_df.unionByName(self.read_batches(days, first_batch)), keys
        )

    def candidates(self, keys: DataFrame, first_batch: int = 0) -> DataFrame:
        """Return a superset of the stored rows matching the staged ``keys``, to be narrowed by an exact join.

        The keys must include ``date`` and ``timestamp``. A few late rows can touch weeks of history, so
        only the Parquet pages covering their minutes are read. The dates with the fewest keys are also
        filtered by a broadcast semi join on key hashes, so only dates with many keys need a shuffle.
        Batches before ``first_batch`` are skipped.
        """
        minutes = F.collect_set(epoch_minutes(F.col("timestamp")))
        minutes_to_probe = F.when(F.size(minutes) <= MAX_PROBED_MINUTES, minutes)
        day_stats = sorted(
            keys.groupBy(_date_partition_value())
            .agg(F.count("*"), minutes_to_probe)
            .collect(),
            key=lambda row: row[1],
        )
        n_sparse = sum(
            n_keys <= MAX_BROADCAST_KEYS
            for n_keys in accumulate(n_keys for _, n_keys, _ in day_stats)
        )
        sparse_days = {day: day_minutes for day, _, day_minutes in day_stats[:n_sparse]}
        dense_days = [day for day, *_ in day_stats[n_sparse:]]

        scans = [
            self._scan(
                [day for day, day_minutes in sparse_days.items() if not day_minutes],
                first_batch,
            )
        ]
        if filter_minutes := [
            minute
            for day_minutes in sparse_days.values()
            for minute in day_minutes or ()
        ]:
            probe_scan = self._scan(
                [day for day, day_minutes in sparse_days.items() if day_minutes],
                first_batch,
            )
            scans.append(
                probe_scan.filter(
                    f"{_MINUTE_COLUMN} IN ({', '.join(map(str, filter_minutes))})"
                )
            )
        candidates_df = _filter_by_key_hashes(
            reduce(DataFrame.unionByName, scans),
            keys.filter(~_date_partition_value().isin(dense_days)),
        )
        return (
            candidates_df.unionByName(self._scan(dense_days, first_batch))
            if dense_days
            else candidates_df
        ).select(*self.columns, BATCH_COLUMN)

    def _scan(self, days: Collection[str] | None, first_batch: int = 0) -> DataFrame:
        last_batch = self.commits.last_id()
        partition_dirs = (
            filesystem.list_names(self.spark, self.path) if last_batch >= 0 else []
        )
        if not self.is_dated:
            partition_dirs = [
                name
                for name in partition_dirs
                if first_batch <= int(name.partition("=")[2]) <= last_batch
            ]
        elif days is not None:
            partition_dirs = [
                name for name in partition_dirs if name.partition("=")[2] in days
            ]
        if not partition_dirs:
            return create_local_df(self.spark, [], self._stored_schema)
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self.path
        )
        df = reader.parquet(
            *(filesystem.escape_glob(f"{self.path}/{name}") for name in partition_dirs)
        )
        return df.filter(F.col(BATCH_COLUMN).between(first_batch, last_batch))


class KeyedTable:
    """A merge-on-read table with one current row per key, supporting batch upserts and deletes.

    A batch writes only changed rows, so a few late rows never force a partition rewrite, and
    readers select the latest version of each key. A date partition is updated by only a few batches.
    A table without date partitions is updated by every batch, so a full snapshot is written every
    ``FULL_WRITE_EVERY`` batches and readers start from the latest one.
    """

    FULL_WRITE_EVERY = 16

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        self.keys = list(keys)
        self._versions = BatchTable(
            spark, path, f"{schema}, {_TOMBSTONE_COLUMN} boolean"
        )
        self.columns = self._versions.columns[:-1]
        self.commits = self._versions.commits

    def has(self, batch_id: int) -> bool:
        return self._versions.has(batch_id)

    def upsert(
        self,
        batch_id: int,
        df: DataFrame,
        withdrawn: DataFrame | None = None,
        **aggregates: Column,
    ) -> dict:
        """Upsert ``df`` and delete the keys in ``withdrawn``. Keys must be unique across both inputs."""
        changes = df.select(*self.columns).withColumn(_TOMBSTONE_COLUMN, F.lit(False))
        if withdrawn is not None:
            tombstones = withdrawn.select(*self.keys).withColumn(
                _TOMBSTONE_COLUMN, F.lit(True)
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)

        base_batch = self._base_batch()
        if (
            not self._versions.is_dated
            and batch_id - base_batch >= self.FULL_WRITE_EVERY
        ):
            unchanged_df = join_null_safe(
                self.read(), changes.select(*self.keys), self.keys, "left_anti"
            )
            changes = changes.unionByName(
                unchanged_df.withColumn(_TOMBSTONE_COLUMN, F.lit(False))
            )
            base_batch = batch_id
        return self._versions.append(
            batch_id, changes, base_batch=F.lit(base_batch), **aggregates
        )

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Return the current rows, optionally limited to the date partitions in ``days``."""
        versions = self._versions.read_batches(days, self._base_batch())
        return (
            self._patched(versions)
            if self._versions.is_dated and days is None
            else self._current(versions)
        )

    def read_matching(self, partial_keys: DataFrame) -> DataFrame:
        """Return the current rows matching ``partial_keys`` on a subset of the key columns, filtering before merging."""
        versions = self._versions.read_batches(first_batch=self._base_batch())
        return self._current(
            versions.join(partial_keys, partial_keys.columns, "left_semi")
        )

    def candidates(self, keys: DataFrame) -> DataFrame:
        """Return a superset of the current rows matching ``keys``. See ``BatchTable.candidates``."""
        return self._current(self._versions.candidates(keys))

    def _patched(self, versions: DataFrame) -> DataFrame:
        """Like ``_current``, but use each date's largest batch as a base and avoid shuffling its unchanged rows."""
        partition_key = F.concat_ws("/", _date_partition_value(), BATCH_COLUMN)
        partition_counts = sorted(
            versions.groupBy(_date_partition_value(), partition_key).count().collect(),
            key=lambda row: row["count"],
        )
        base_by_day = {day: (name, n_rows) for day, name, n_rows in partition_counts}
        if (
            sum(row["count"] for row in partition_counts)
            - sum(n_rows for _, n_rows in base_by_day.values())
            > MAX_BROADCAST_KEYS
        ):
            return self._current(versions)
        is_base = partition_key.isin([name for name, _ in base_by_day.values()])
        base_df = versions.filter(is_base)
        delta_df = versions.filter(~is_base)
        key_hash = F.xxhash64(*self.keys)
        delta_hashes = F.broadcast(delta_df.select(key_hash.alias("_hash")))
        hash_matches = key_hash == F.col("_hash")
        unchanged_df = (
            base_df.join(delta_hashes, hash_matches, "left_anti")
            .filter(~F.col(_TOMBSTONE_COLUMN))
            .select(*self.columns)
        )
        return unchanged_df.unionByName(
            self._current(
                base_df.join(delta_hashes, hash_matches, "left_semi").unionByName(
                    delta_df
                )
            )
        )

    def _current(self, versions: DataFrame) -> DataFrame:
        value_columns = [
            name for name in self._versions.columns if name not in self.keys
        ]
        latest_df = versions.groupBy(*self.keys).agg(
            *(F.max_by(name, BATCH_COLUMN).alias(name) for name in value_columns)
        )
        return latest_df.filter(~F.col(_TOMBSTONE_COLUMN)).select(*self.columns)

    def _base_batch(self) -> int:
        return self.commits.last().get("base_batch", 0)
