"""Queries for incremental batch loads of the daily deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmeter.functions.times import to_local_date
from fieldmeter.operators.timestamps import DayColumn
from fieldmeter.plans.incremental import (
    CurrentReadings,
    DailyAverages,
    DistinctReadings,
    TimestampLoader,
    iter_arrival_batches,
    get_arrival_days,
    stage_by_day,
)
from fieldmeter.plans.processing import ProcessedBuilds
from fieldmeter.queries import sql_fragments as sql
from fieldmeter.queries.tables import read_table
from fieldmeter.schema import READING_COLUMNS
from fieldmeter.sources.inbox import Inbox
from fieldmeter.sources.replay import deliver_files
from fieldmeter.workspace import scratch_folder, create_local_df

# Number of delivery batches for queries whose results do not depend on batching.
N_BATCHES = 3


def _load_archive_and_deliveries(
    spark: SparkSession, data_dir: str, table: CurrentReadings | DailyAverages
) -> DataFrame:
    table.apply(read_table(spark, data_dir, "readings"), 0)
    batches = iter_arrival_batches(
        read_table(spark, data_dir, "daily_readings"), N_BATCHES
    )
    table.catch_up([batch_df for _, batch_df in batches], first_id=1)
    return table.read()


def incremental_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run daily loads of readings newer than the saved watermark; return the loaded rows with their load dates."""
    deliveries = read_table(spark, data_dir, "daily_readings")
    loader = TimestampLoader(spark, scratch_folder(spark, "loaded"))
    staged_df = stage_by_day(
        deliveries.withColumn("arrived_on", to_local_date(F.col("arrived_at"))),
        to_local_date(F.col("timestamp")),
    )
    for day in get_arrival_days(deliveries):
        loader.run(staged_df.filter(F.col("arrived_on") <= day), day, DayColumn("date"))
    return loader.read()


INCREMENTAL_BY_TIMESTAMP_SQL = f"""
    SELECT arrival_date AS load_date, {sql.FIVE} FROM {sql.DELIVERIES_WITH_WATERMARK}
    WHERE timestamp IS NOT NULL AND (mark IS NULL OR timestamp > mark)"""


def merge_new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each daily batch into a deduplicated copy of the archive; return the row counts for each merge."""
    table = DistinctReadings(spark, scratch_folder(spark, "merged"))
    table.apply(read_table(spark, data_dir, "readings"), 0)
    merge_log = []
    batches = iter_arrival_batches(read_table(spark, data_dir, "daily_readings"))
    batches_by_day = dict(batches)
    for day, stats in zip(
        batches_by_day,
        table.catch_up(list(batches_by_day.values()), first_id=1),
        strict=True,
    ):
        merge_log.append(
            (day, stats.offered, stats.inserted, stats.skipped, stats.table_rows)
        )
    schema = "arrival_date date, offered bigint, inserted bigint, skipped bigint, table_rows bigint"
    return create_local_df(spark, merge_log, schema)


MERGE_NEW_READINGS_SQL = f"""
    WITH first_seen AS (
        SELECT min(day) AS arrival_date
        FROM (SELECT '-infinity'::DATE AS day, {sql.FIVE} FROM {sql.READINGS}
              UNION ALL SELECT arrived_at::DATE, {sql.FIVE} FROM {sql.DELIVERIES})
        GROUP BY {sql.FIVE}
    ), merges AS (
        SELECT *, (SELECT count(*) FROM first_seen WHERE arrival_date = batch.arrival_date) AS inserted,
               (SELECT count(*) FROM first_seen WHERE arrival_date <= batch.arrival_date) AS table_rows
        FROM (SELECT arrived_at::DATE AS arrival_date, count(*) AS offered FROM daily_readings GROUP BY ALL) AS batch
    )
    SELECT arrival_date, offered, inserted, offered - inserted AS skipped, table_rows FROM merges"""


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deliveries into a copy of the archive, keeping the latest version per sensor, type and timestamp."""
    return _load_archive_and_deliveries(
        spark, data_dir, CurrentReadings(spark, scratch_folder(spark, "current"))
    )


UPSERT_CORRECTIONS_SQL = f"""
    SELECT * FROM (SELECT *, NULL::TIMESTAMP AS arrived_at FROM {sql.READINGS}
                   UNION ALL SELECT {sql.FIVE}, arrived_at FROM {sql.DELIVERIES})
    WHERE sensor_id IS NOT NULL AND reading_type IS NOT NULL AND timestamp IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id, reading_type, timestamp
                               ORDER BY arrived_at DESC NULLS LAST, value DESC, battery_level DESC NULLS LAST) = 1"""


def refresh_daily_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the archive's daily averages and refresh them incrementally with new and late-arriving readings."""
    return _load_archive_and_deliveries(
        spark, data_dir, DailyAverages(spark, scratch_folder(spark, "averages"))
    )


REFRESH_DAILY_AVERAGES_SQL = sql.daily_averages(sql.ALL_READINGS)


def rebuild_after_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed table from the archive, rebuild it with the daily files added, and diff the builds by day."""
    scratch_dir = scratch_folder(spark, "builds")
    builds = ProcessedBuilds(spark, f"{scratch_dir}/builds")
    inbox = Inbox(f"{scratch_dir}/inbox", trusted=True)
    archive = read_table(spark, data_dir, "readings")
    old_build = builds.rebuild(archive)
    deliver_files(read_table(spark, data_dir, "daily_readings"), inbox)
    new_build = builds.rebuild(
        archive.unionByName(inbox.read(spark).select(*READING_COLUMNS))
    )
    return builds.changes_by_day(old_build, new_build)


REBUILD_AFTER_NEW_FILES_SQL = f"""
    SELECT timestamp::DATE AS date, count(earlier) AS rows_before, count(later) AS rows_after,
           count(*) - count(earlier) AS rows_added, count(*) - count(later) AS rows_removed
    FROM (SELECT {sql.FIVE}, true AS earlier FROM {sql.inliers()})
    FULL JOIN (SELECT {sql.FIVE}, true AS later FROM {sql.inliers(sql.ALL_READINGS)}) USING ({sql.FIVE})
    GROUP BY ALL"""
