"""Streaming jobs for the fleet dashboards: file quality, hourly statistics and latest readings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fieldmeter.config import DEFAULT_SETTINGS, Settings
from fieldmeter.functions.columns import alias_columns
from fieldmeter.functions.numbers import is_finite, percentage
from fieldmeter.functions.times import interval_literal, epoch_hours, hour_start
from fieldmeter.operators.cleaning import drop_missing
from fieldmeter.operators.enrichment import calibrate
from fieldmeter.operators.quality import ingestion_counters, value_counters
from fieldmeter.schema import READING_DDL, SERIES_KEY, SERIES_ORDER
from fieldmeter.sources.batch_tables import BatchTable, KeyedTable
from fieldmeter.sources.parquet import read_parquet
from fieldmeter.streaming.job import StreamJob, upsert_changes


class QualityLog(StreamJob):
    """Runs the ingestion and range checks on each incoming file and logs the counts. No data is rejected."""

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(spark, path, settings)
        self.counters = ingestion_counters() | value_counters()
        counters_ddl = ", ".join(f"{name} bigint" for name in self.counters)
        self.log = BatchTable(spark, f"{path}/log", f"file_name string, {counters_ddl}")

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"log": stream_df.writeStream.foreachBatch(self.apply)}

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.log.append(
            batch_id, batch_df.groupBy("file_name").agg(*alias_columns(self.counters))
        )

    def read(self) -> DataFrame:
        """Return one row per file. Counts are summed because a large delivery may span multiple batches."""
        file_counts = (
            self.log.read()
            .groupBy("file_name")
            .agg(*(F.sum(name).alias(name) for name in self.counters))
        )
        return file_counts.withColumn(
            "anomaly_pct", percentage(F.col("anomalies"), F.col("total_records"))
        ).drop("anomalies")


class HourlyStatistics(StreamJob):
    """Maintains fleet-wide statistics of raw values per reading type and hour. Files must include ``arrived_at``.

    Rows that arrive more than ``cutoff`` after their event time are counted as late and routed to a
    side output. No watermark is used, since it would make lateness depend on batch boundaries. The
    state grows by only one row per reading type and hour.
    """

    NEEDS_ARRIVAL_TIMES = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: Settings = DEFAULT_SETTINGS,
        cutoff: timedelta = timedelta(hours=48),
    ) -> None:
        super().__init__(spark, path, settings)
        self.cutoff = cutoff
        schema = (
            "reading_type string, hour_start timestamp_ntz, n_readings bigint, n_late bigint, "
            "min_value double, mean_value double, max_value double"
        )
        self.hours = KeyedTable(
            spark, f"{path}/hours", schema, ["reading_type", "hour_start"]
        )

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        event_time = F.col("timestamp")
        valid_df = stream_df.filter(
            event_time.isNotNull()
            & F.isnotnull("reading_type")
            & is_finite(F.col("value"))
        )
        is_late = F.col("arrived_at") - event_time > interval_literal(self.cutoff)
        on_time_value = F.when(~is_late, F.col("value"))
        hourly_stats = valid_df.groupBy(
            "reading_type", epoch_hours(event_time).alias("_hour")
        ).agg(
            F.count(on_time_value).alias("n_readings"),
            F.count_if(is_late).alias("n_late"),
            F.min(on_time_value).alias("min_value"),
            F.avg(on_time_value).alias("mean_value"),
            F.max(on_time_value).alias("max_value"),
        )
        return {
            "hours": upsert_changes(
                hourly_stats.withColumn("hour_start", hour_start(F.col("_hour"))),
                self.hours,
            ),
            "late": valid_df.filter(is_late)
            .writeStream.format("parquet")
            .option("path", f"{self.path}/late"),
        }

    def read(self) -> DataFrame:
        return self.hours.read()

    def late_rows(self) -> DataFrame:
        """Return the side output of late rows excluded from the statistics."""
        schema = f"file_name string, {READING_DDL}, arrived_at timestamp_ntz"
        return read_parquet(self.spark, f"{self.path}/late", schema)


class LatestReadings(StreamJob):
    """Tracks the latest complete reading per series, with one state row each. Late rows never overwrite newer ones."""

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(spark, path, settings)
        self.latest = KeyedTable(
            spark,
            f"{path}/latest",
            f"{READING_DDL}, calibrated_value double",
            SERIES_KEY,
        )

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        latest_df = (
            drop_missing(stream_df)
            .groupBy(*SERIES_KEY)
            .agg(F.max(F.struct(*SERIES_ORDER)).alias("_newest"))
        )
        calibrated_df = calibrate(
            latest_df.select(*SERIES_KEY, "_newest.*"), self.settings.calibration
        )
        return {"latest": upsert_changes(calibrated_df, self.latest)}

    def read(self) -> DataFrame:
        return self.latest.read()
