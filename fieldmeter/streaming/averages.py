"""Streaming jobs that maintain per-series averages. Each reading is counted once, even if late or duplicated."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fieldmeter.config import DEFAULT_SETTINGS, ROLLING_WINDOW_ROWS, Settings
from fieldmeter.functions.statistics import total
from fieldmeter.operators.blocks import Blocks
from fieldmeter.operators.cleaning import drop_missing
from fieldmeter.operators.enrichment import (
    SERIES_DAY_KEYS,
    calibrate,
    find_affected_days,
    rolling_mean,
)
from fieldmeter.operators.rollups import daily_totals
from fieldmeter.plans.incremental import DailyAverages, DistinctReadings, add_to_totals
from fieldmeter.schema import (
    READING_COLUMNS,
    READING_DDL,
    SERIES_KEY,
    SERIES_DDL,
    SERIES_ORDER,
)
from fieldmeter.sources.batch_tables import (
    BATCH_COLUMN,
    BatchTable,
    KeyedTable,
    collect_affected_days,
)
from fieldmeter.streaming.job import StreamJob
from fieldmeter.workspace import scratch_scope, stage_with_metrics


class DailyAverageStream(StreamJob):
    """Updates ``DailyAverages`` from the inbox stream."""

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(spark, path)
        self.averages = DailyAverages(spark, path, settings)

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"averages": stream_df.writeStream.foreachBatch(self.averages.apply)}

    def read(self) -> DataFrame:
        return self.averages.read()


class WeeklyWindows(StreamJob):
    """Maintains the mean calibrated value per series over seven-day sliding windows starting at each UTC midnight.

    New readings are pre-aggregated by day, so only the daily totals are exploded into seven windows.
    """

    DAYS = 7

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(spark, path, settings)
        self.seen = DistinctReadings(spark, f"{path}/readings")
        schema = f"{SERIES_DDL}, date date, n_readings bigint, total double, weekly_avg double"
        self.windows = KeyedTable(spark, f"{path}/windows", schema, SERIES_DAY_KEYS)

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"windows": stream_df.writeStream.foreachBatch(self.apply)}

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        days = self.seen.apply(drop_missing(batch_df), batch_id).days
        window_starts = {
            str(date.fromisoformat(day) - timedelta(offset))
            for day in days
            for offset in range(self.DAYS)
        }
        increments = (
            daily_totals(
                calibrate(self.seen.inserted_by(batch_id), self.settings.calibration)
            )
            .withColumn("_back", F.explode(F.sequence(F.lit(0), F.lit(self.DAYS - 1))))
            .groupBy(*SERIES_KEY, F.date_sub("date", "_back").alias("date"))
            .agg(F.sum("n_readings").alias("n_readings"), F.sum("total").alias("total"))
        )
        totals = add_to_totals(self.windows, increments, window_starts)
        self.windows.upsert(
            batch_id,
            totals.withColumn("weekly_avg", F.col("total") / F.col("n_readings")),
        )

    def read(self) -> DataFrame:
        return self.windows.read().select(
            *SERIES_KEY,
            F.col("date").cast("timestamp_ntz").alias("window_start"),
            F.date_add("date", self.DAYS).cast("timestamp_ntz").alias("window_end"),
            "n_readings",
            "weekly_avg",
        )


class RollingMeans(StreamJob):
    """Maintains ``rolling_7`` for every reading and recomputes it when late readings arrive.

    A new reading depends on the previous six and affects the next six, which may fall on any day.
    A small table of row counts per series and day identifies those days, so each batch reads
    only those days and writes only new or updated rows.
    """

    LOOKBACK = ROLLING_WINDOW_ROWS - 1

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(spark, path, settings)
        self.seen = DistinctReadings(spark, f"{path}/readings")
        self.day_counts = BatchTable(
            spark, f"{path}/day_counts", f"{SERIES_DDL}, day date, n_readings bigint"
        )
        schema = f"{READING_DDL}, rolling_7 double, date date"
        self.means = KeyedTable(
            spark, f"{path}/means", schema, [*READING_COLUMNS, "date"]
        )

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"means": stream_df.writeStream.foreachBatch(self.apply)}

    @scratch_scope()
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.seen.apply(drop_missing(batch_df), batch_id)
        new_by_day = self.seen.inserted_by(batch_id).groupBy(
            *SERIES_KEY, F.col("date").alias("day")
        )
        self.day_counts.append(
            batch_id, new_by_day.agg(F.count("*").alias("n_readings"))
        )

        affected_days = find_affected_days(
            self.day_counts.read_batches(), F.col(BATCH_COLUMN) == batch_id
        )
        affected_days, metrics = stage_with_metrics(
            affected_days, days=collect_affected_days(), n_readings=total("n_readings")
        )
        readings = self.seen.table.read_batches(metrics["days"]).join(
            affected_days, list(SERIES_DAY_KEYS), "left_semi"
        )

        def build_rolling_columns(series_window: WindowSpec) -> dict[str, Column]:
            max_batch_id = F.max(BATCH_COLUMN).over(
                series_window.rowsBetween(-self.LOOKBACK, 0)
            )
            return {
                "rolling_7": rolling_mean(series_window),
                "_changed": max_batch_id == batch_id,
            }

        blocks = Blocks.plan(
            readings, SERIES_KEY, SERIES_ORDER, self.LOOKBACK, metrics["n_readings"]
        )
        rolling_df = blocks.with_lookback(
            calibrate(readings, self.settings.calibration), build_rolling_columns
        )
        self.means.upsert(batch_id, rolling_df.filter("_changed"))

    def read(self) -> DataFrame:
        return self.means.read().drop("date")
