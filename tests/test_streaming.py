"""Tests for file-based streaming jobs, including out-of-order data and checkpoint recovery."""

import os
import time
from collections import defaultdict
from datetime import UTC, timedelta

import pyarrow.parquet as pq
import pytest
from fieldmeter.queries.tables import read_table
from fieldmeter.schema import READING_WITH_ARRIVAL_SCHEMA
from fieldmeter.sources.inbox import Inbox
from fieldmeter.streaming.alerts import GapAlerts, OutlierAlerts, OverdueSensors
from fieldmeter.streaming.averages import (
    DailyAverageStream,
    RollingMeans,
    WeeklyWindows,
)
from fieldmeter.streaming.monitors import HourlyStatistics, LatestReadings, QualityLog
from fieldmeter.workspace import create_local_df
from tests.support import (
    at,
    collect_column,
    counted_rows,
    to_multiset,
    make_readings_df,
    make_series_rows,
    write_file,
)


@pytest.fixture(scope="module")
def files(hostile_dir):
    """Return the edge-case daily readings grouped by file name, in arrival order."""
    rows_by_file = defaultdict(list)
    for row in (
        pq.read_table(f"{hostile_dir}/daily_readings.parquet")
        .sort_by("arrived_at")
        .to_pylist()
    ):
        rows_by_file[row["file_name"]].append(
            [row[name] for name in READING_WITH_ARRIVAL_SCHEMA.names]
        )
    return list(rows_by_file.values())


def test_batch_replay_is_idempotent_after_failure_between_commit_and_checkpoint(
    spark, tmp_path, monkeypatch
):
    job = HourlyStatistics(spark, str(tmp_path / "job"))
    inbox = Inbox(str(tmp_path / "inbox"), READING_WITH_ARRIVAL_SCHEMA)
    rows = [
        ("a", at(), "light", 1.0, 1.0, at(2)),
        ("a", at(), "light", 9.0, 1.0, at(2, microseconds=1)),
    ]
    write_file(tmp_path / "inbox" / "first.parquet", rows, READING_WITH_ARRIVAL_SCHEMA)
    original_upsert = job.hours.upsert

    def upsert_then_fail(batch_id, updates):
        original_upsert(batch_id, updates)
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(job.hours, "upsert", upsert_then_fail)
        job.catch_up(inbox)
    write_file(
        tmp_path / "inbox" / "second.parquet",
        [("b", at(), "light", 3.0, 1.0, at(1))],
        READING_WITH_ARRIVAL_SCHEMA,
    )
    job.catch_up(inbox)
    assert to_multiset(job.read()) == to_multiset(
        [("light", at(), 2, 1, 1.0, 2.0, 3.0)]
    )
    assert collect_column(job.late_rows(), "value") == [9.0]


def test_arrival_time_defaults_to_file_modification_time(spark, tmp_path):
    path = write_file(
        tmp_path / "inbox" / "plain.parquet",
        make_series_rows([1.0, 2.0], step=timedelta(days=2)),
    )
    os.utime(path, (at(3).replace(tzinfo=UTC).timestamp(),) * 2)
    job = HourlyStatistics(spark, str(tmp_path / "job"))
    job.catch_up(Inbox(str(tmp_path / "inbox"), READING_WITH_ARRIVAL_SCHEMA))
    assert collect_column(job.read(), "n_late", order="hour_start") == [1, 0]
    assert collect_column(job.late_rows(), "arrived_at") == [at(3)]


def test_running_stream_ingests_file_with_old_modification_time(spark, tmp_path):
    write_file(tmp_path / "inbox" / "today.parquet", make_series_rows([1.0]))
    job = QualityLog(spark, str(tmp_path / "job"))
    (query,) = job.start(
        Inbox(str(tmp_path / "inbox"), trusted=True), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        restored_path = write_file(
            tmp_path / "restored.parquet", make_series_rows([1.0, 2.0])
        )
        os.utime(restored_path, (time.time() - 30 * 86_400,) * 2)
        os.rename(restored_path, tmp_path / "inbox" / "restored.parquet")
        # Wait twice: the first call can return after a directory listing that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_column(job.read(), "total_records", order="file_name") == [2, 1]


def test_late_row_updates_only_next_six_rolling_means(spark, tmp_path):
    job = RollingMeans(spark, str(tmp_path))
    job.apply(
        make_readings_df(
            spark, [("a", at(2 * day), "light", 0.0, 1.0) for day in range(20)]
        ),
        0,
    )
    job.apply(make_readings_df(spark, [("a", at(19), "light", 7.0, 1.0)]), 1)
    assert collect_column(job.read(), "rolling_7") == [0] * 10 + [1] * 7 + [0] * 4
    assert job.means.commits.get(1)["n_rows"] == 7


def test_late_rows_split_and_retract_gap_alerts(spark, tmp_path):
    job = GapAlerts(spark, str(tmp_path))
    batches = [([0, 1, 5], [(1, 5)]), ([3], [(1, 3), (3, 5)]), ([2, 4], [])]
    for batch_id, (hours, gaps) in enumerate(batches):
        job.apply(
            make_readings_df(
                spark, [("a", at(hours=hour), None, None, None) for hour in hours]
            ),
            batch_id,
        )
        expected = [
            ("a", at(hours=start), at(hours=end), 3600 * (end - start))
            for start, end in gaps
        ]
        assert to_multiset(job.read()) == to_multiset(expected)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that applies a daily batch, arriving at 01:00, to ``OverdueSensors`` and returns its alerts."""
    job = OverdueSensors(spark, str(tmp_path))

    def apply_batch(day, **latest_timestamps):
        rows = [
            (sensor_id, ts, "light", 1.0, 50.0, at(day, hours=1))
            for sensor_id, ts in latest_timestamps.items()
        ]
        job.apply(create_local_df(spark, rows, READING_WITH_ARRIVAL_SCHEMA), day)
        return {
            row.sensor_id: (row.overdue_at, row.cleared_at, row.bad_clock)
            for row in job.read().collect()
        }

    return apply_batch


def test_overdue_alert_stays_open_until_sensor_sends_new_reading(deliver):
    open_alert = {"died": (at(1, hours=1), None, False)}
    assert deliver(1, steady=at(1), paused=at(1), died=at(0, hours=10)) == open_alert
    assert deliver(2, steady=at(2), died=at(0, hours=10)) == open_alert
    assert deliver(3, steady=at(3)) == open_alert | {
        "paused": (at(2, hours=5), None, False)
    }
    assert deliver(4, steady=at(4), paused=at(4)) == open_alert | {
        "paused": (at(2, hours=5), at(4, hours=1), False)
    }


def test_clock_skew_neither_triggers_nor_suppresses_alerts(deliver):
    assert deliver(1, reset=at(1), ahead=at(300)) == {}
    assert deliver(2, reset=at(-1886)) == {}
    assert (
        deliver(3, reset=at(-1885))
        == deliver(4, reset=at(-1884))
        == {"ahead": (at(2, hours=5), None, True)}
    )


def test_gap_batch_skips_unaffected_sensors_and_earlier_intervals(spark, tmp_path):
    job = GapAlerts(spark, str(tmp_path))
    daily_rows = [
        (str(sensor_id), at(day), None, None, None)
        for sensor_id in range(100)
        for day in range(20)
    ]
    job.apply(make_readings_df(spark, daily_rows), 0)
    with counted_rows(spark) as row_counts:
        job.apply(make_readings_df(spark, [("7", at(25), None, None, None)]), 1)
    assert row_counts["shuffled"] < 100 and row_counts["written"] < 10
    assert job.read().count() == 100 * 19 + 1


def test_wall_clock_triggers_alerts_without_new_files(spark, tmp_path):
    inbox = Inbox(str(tmp_path / "inbox"), READING_WITH_ARRIVAL_SCHEMA)
    write_file(
        tmp_path / "inbox" / "last.parquet",
        [("a", at(), "light", 1.0, 1.0, at(hours=1))],
        READING_WITH_ARRIVAL_SCHEMA,
    )
    job = OverdueSensors(spark, str(tmp_path / "job"), wall_clock=True)
    job.catch_up(inbox)
    time.sleep(1)
    job.catch_up(inbox)
    assert to_multiset(job.read()) == to_multiset(
        [("a", at(hours=1), at(), False, at(hours=29), None, True)]
    )


def test_overdue_batch_aggregates_and_writes_readings_once(spark, tmp_path):
    rows = [
        ("a", at(seconds=second), "light", 1.0, 50.0, at(hours=12))
        for second in range(2_000)
    ]
    job = OverdueSensors(spark, str(tmp_path))
    with counted_rows(spark) as row_counts:
        job.apply(create_local_df(spark, rows, READING_WITH_ARRIVAL_SCHEMA), 0)
    assert row_counts["written"] < 2_100 and row_counts["shuffled"] < 4_100
    assert to_multiset(job.read().select("heard_at", "last_seen")) == to_multiset(
        [(at(hours=12), at(seconds=1_999))]
    )
