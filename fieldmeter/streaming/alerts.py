"""Streaming jobs that alert on outliers, gaps between readings and overdue sensors."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fieldmeter.config import DEFAULT_SETTINGS, Settings
from fieldmeter.filesystem import exists
from fieldmeter.functions.columns import alias_columns
from fieldmeter.functions.numbers import is_finite
from fieldmeter.functions.times import (
    interval_literal,
    epoch_hours,
    timestamp_ntz_literal,
)
from fieldmeter.operators.cleaning import nan_as_null, get_valid_readings
from fieldmeter.operators.copies import COPIES
from fieldmeter.operators.joins import join_null_safe
from fieldmeter.operators.outliers import baseline, is_outlier, z_score
from fieldmeter.operators.timestamps import parse_reading_time
from fieldmeter.plans.incremental import DistinctReadings
from fieldmeter.schema import READING_COLUMNS, SERIES_KEY
from fieldmeter.sources.batch_tables import KeyedTable
from fieldmeter.sources.parquet import read_parquet, write_parquet
from fieldmeter.streaming.job import StreamJob
from fieldmeter.workspace import (
    scratch_scope,
    materialize_summary,
    create_local_df,
    stage,
)


class OutlierAlerts(StreamJob):
    """Appends an alert for each incoming reading that is a z-score outlier against its series' saved baseline."""

    ALERT_COLUMNS = {
        "file_name": "string",
        "sensor_id": "string",
        "timestamp": "timestamp_ntz",
        "reading_type": "string",
        "value": "double",
        "z_score": "double",
    }

    def save_baselines(self, history_df: DataFrame) -> None:
        """Save the mean and standard deviation of each series. Call this before the stream first starts."""
        baselines = (
            get_valid_readings(history_df)
            .groupBy(*SERIES_KEY)
            .agg(*alias_columns(baseline(F.col("value"))))
        )
        write_parquet(
            baselines.filter(F.isnotnull("baseline_std")), f"{self.path}/baselines"
        )

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        value = F.col("value")
        alerts = (
            stream_df.filter(F.isnotnull("timestamp") & is_finite(value))
            .join(read_parquet(self.spark, f"{self.path}/baselines"), list(SERIES_KEY))
            .withColumn(
                "z_score", z_score(value, F.col("baseline_mean"), F.col("baseline_std"))
            )
            .filter(is_outlier(F.col("z_score"), self.settings.z_threshold))
            .select(*self.ALERT_COLUMNS)
        )
        return {
            "alerts": alerts.writeStream.format("parquet").option(
                "path", f"{self.path}/alerts"
            )
        }

    def read(self) -> DataFrame:
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in self.ALERT_COLUMNS.items()
        )
        path = f"{self.path}/alerts"
        if not exists(self.spark, path):
            return create_local_df(self.spark, [], schema)
        return read_parquet(self.spark, path, schema)


class GapAlerts(StreamJob):
    """Detects gaps of more than an hour between a sensor's consecutive readings.

    The state table has one row per activity session, including the gap that follows it. A batch needs
    no other history: its sessions are merged with the stored sessions they can affect, which adds,
    splits or deletes gaps, and only changed rows are written. The merge skips sensors absent from the
    batch and sessions whose gap ended before the sensor's earliest new reading.
    """

    LONGEST_PAUSE = timedelta(hours=1)

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(spark, path, settings)
        schema = "sensor_id string, active_from timestamp_ntz, silent_from timestamp_ntz, silent_until timestamp_ntz"
        self.spells = KeyedTable(
            spark, f"{path}/spells", schema, ["sensor_id", "silent_from"]
        )

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "spells": stream_df.select(
                "sensor_id", "timestamp"
            ).writeStream.foreachBatch(self.apply)
        }

    @scratch_scope()
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # A gap cannot fit within an hourly bucket, so only each bucket's first and last readings are needed.
        by_hour = batch_df.dropna(subset=["sensor_id", "timestamp"]).groupBy(
            "sensor_id", epoch_hours(F.col("timestamp"))
        )
        interval_cols = ["sensor_id", "active_from", "silent_from"]
        incoming_df = by_hour.agg(
            F.min("timestamp").alias("active_from"),
            F.max("timestamp").alias("silent_from"),
        )
        incoming_df = stage(incoming_df.select(*interval_cols))
        earliest_df = materialize_summary(
            incoming_df.groupBy("sensor_id").agg(
                F.min("active_from").alias("_earliest")
            )
        )
        existing_df = self.spells.read_matching(earliest_df.select("sensor_id")).join(
            earliest_df, "sensor_id"
        )
        existing_df = stage(
            existing_df.filter(
                F.isnull("silent_until") | (F.col("silent_until") >= F.col("_earliest"))
            )
        )
        merged_df = stage(
            self._merge(existing_df.select(*interval_cols).unionByName(incoming_df))
        )
        changed_df = join_null_safe(
            merged_df, existing_df, self.spells.columns, "left_anti"
        )
        self.spells.upsert(
            batch_id,
            changed_df,
            withdrawn=existing_df.join(merged_df, self.spells.keys, "left_anti"),
        )

    def read(self) -> DataFrame:
        gap_seconds = (F.col("silent_until") - F.col("silent_from")).cast("long")
        gaps = self.spells.read().filter(F.isnotnull("silent_until"))
        return gaps.select(
            "sensor_id",
            "silent_from",
            "silent_until",
            gap_seconds.alias("silent_seconds"),
        )

    def _merge(self, intervals: DataFrame) -> DataFrame:
        """Merge overlapping and nearby activity intervals into sessions. A sensor has at most two intervals per hour."""
        sensor_window = Window.partitionBy("sensor_id").orderBy(
            "active_from", "silent_from"
        )
        active_until = F.max("silent_from").over(
            sensor_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn(
                "_resumes",
                F.col("active_from") - active_until
                > interval_literal(self.LONGEST_PAUSE),
            )
            .withColumn("_spell", F.count_if("_resumes").over(sensor_window))
            .groupBy("sensor_id", "_spell")
            .agg(
                F.min("active_from").alias("active_from"),
                F.max("silent_from").alias("silent_from"),
            )
            .withColumn("silent_until", F.lead("active_from").over(sensor_window))
            .drop("_spell")
        )


class _FirstSeenReadings(DistinctReadings):
    """Deduplicated readings with their earliest arrival time."""

    EXTRA_DDL = "heard_at timestamp_ntz, date date"

    def collapse(self, df: DataFrame) -> DataFrame:
        by_reading = nan_as_null(df).groupBy(*READING_COLUMNS)
        return by_reading.agg(
            F.count("*").alias(COPIES), F.min("arrived_at").alias("heard_at")
        )


class OverdueSensors(StreamJob):
    """Opens an alert when a sensor stops reporting and clears it when the sensor reports again.

    Readings arrive in daily files with ``arrived_at``. A contact is recorded whenever a file contains a
    previously unseen row for a sensor, regardless of its event time. After a contact, the sensor is overdue:

    * after ``max_wait`` without another contact: the next file had no new rows for it or never arrived;
    * immediately, if its latest reading was between ``max_age`` and ``max_wait`` old: it stopped during the day.

    A contact is flagged ``bad_clock`` if its latest reading is after the arrival time or more than
    ``MAX_DELAY`` before it. Such sensors are evaluated on arrival times only.

    The job uses the latest arrival time as its clock. As long as files are processed in arrival order,
    alerts are independent of batch boundaries. To open alerts even when no files arrive, pass the
    UTC time as ``now`` for a scheduled run, or enable ``wall_clock`` for a long-running stream.
    """

    MAX_DELAY = timedelta(days=30)

    NEEDS_ARRIVAL_TIMES = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: Settings = DEFAULT_SETTINGS,
        max_age: timedelta = timedelta(hours=6),
        max_wait: timedelta = timedelta(hours=28),
        wall_clock: bool = False,
        now: datetime | None = None,
    ) -> None:
        super().__init__(spark, path, settings)
        self.max_age = max_age
        self.max_wait = max_wait
        self.wall_clock = wall_clock
        self.now = now
        self.seen = _FirstSeenReadings(spark, f"{path}/readings")
        contact_ddl = "heard_at timestamp_ntz, last_seen timestamp_ntz, bad_clock boolean, overdue_at timestamp_ntz"
        alert_schema = f"sensor_id string, {contact_ddl}, cleared_at timestamp_ntz"
        self.contacts = KeyedTable(
            spark, f"{path}/contacts", f"sensor_id string, {contact_ddl}", ["sensor_id"]
        )
        self.alerts = KeyedTable(
            spark, f"{path}/alerts", alert_schema, ["sensor_id", "heard_at"]
        )

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        if self.wall_clock:
            heartbeats = (
                self.spark.readStream.format("rate").option("numPartitions", 1).load()
            )
            heartbeats = heartbeats.select(
                parse_reading_time(heartbeats).utc.alias("arrived_at")
            )
            stream_df = stream_df.unionByName(heartbeats, allowMissingColumns=True)
        return {"alerts": stream_df.writeStream.foreachBatch(self.apply)}

    @scratch_scope()
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.contacts.has(batch_id):
            return
        previous_clock = timestamp_ntz_literal(
            self.contacts.commits.last().get("clock")
        )
        latest_time = F.greatest(
            F.max("arrived_at"),
            previous_clock,
            timestamp_ntz_literal(self.now and self.now.isoformat()),
        )
        if self.alerts.has(batch_id):
            # On replay, reuse the clock value committed with this batch's alerts.
            clock = timestamp_ntz_literal(self.alerts.commits.get(batch_id)["clock"])
        else:
            clock = timestamp_ntz_literal(
                batch_df.agg(latest_time.cast("string")).first()[0]
            )
        self.seen.apply(batch_df.filter(F.isnotnull("sensor_id")), batch_id)
        contacts = stage(self._contacts(self.seen.inserted_by(batch_id)))

        # Alerts from earlier batches are only updated to clear them, or deleted if the next contact was on time.
        overdue_at = F.col("overdue_at")
        is_latest = F.isnull("cleared_at")
        is_new = F.col("_is_new")
        was_raised = ~is_new & (overdue_at <= previous_clock)
        became_overdue = F.when(is_latest, overdue_at <= clock).otherwise(
            overdue_at < F.col("cleared_at")
        )
        should_upsert = became_overdue & ~(was_raised & is_latest)
        should_delete = was_raised & ~became_overdue
        self.alerts.upsert(
            batch_id,
            contacts.filter(should_upsert),
            contacts.filter(should_delete),
            clock=clock.cast("string"),
        )
        self.contacts.upsert(
            batch_id, contacts.filter(is_latest & is_new), clock=clock.cast("string")
        )

    def read(self) -> DataFrame:
        """Return all alerts with the preceding contact and its latest reading time. Open alerts have a null ``cleared_at``."""
        return self.alerts.read().withColumn("is_open", F.isnull("cleared_at"))

    def _contacts(self, new_readings: DataFrame) -> DataFrame:
        """Union each sensor's stored contact with later ones from ``new_readings``.

        ``cleared_at`` is the time of the sensor's next contact.
        """
        heard_at = F.col("heard_at")
        age = F.col("heard_at") - F.col("last_seen")
        is_stale = (age > interval_literal(self.max_age)) & (
            age <= interval_literal(self.max_wait)
        )
        status_cols = {
            "bad_clock": (
                ~age.between(
                    interval_literal(timedelta(0)), interval_literal(self.MAX_DELAY)
                )
            ).eqNullSafe(True),
            "overdue_at": F.when(is_stale, heard_at).otherwise(
                heard_at + interval_literal(self.max_wait)
            ),
            "_is_new": F.lit(True),
        }
        new_contacts = (
            new_readings.groupBy("sensor_id", "heard_at")
            .agg(F.max("timestamp").alias("last_seen"))
            .withColumns(status_cols)
        )

        # Each sensor's window partition has one row per delivery.
        sensor_window = Window.partitionBy("sensor_id")
        return (
            new_contacts.unionByName(
                self.contacts.read().withColumn("_is_new", F.lit(False))
            )
            .withColumn(
                "_stored_at",
                F.max(F.when(~F.col("_is_new"), heard_at)).over(sensor_window),
            )
            .filter(
                ~F.col("_is_new")
                | F.isnull("_stored_at")
                | (heard_at > F.col("_stored_at"))
            )
            .withColumn(
                "cleared_at", F.lead(heard_at).over(sensor_window.orderBy(heard_at))
            )
        )
