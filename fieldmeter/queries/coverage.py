"""Queries for hourly reporting coverage, gaps, and hourly and daily rollups."""

from pyspark.sql import DataFrame, SparkSession

from fieldmeter.operators import rollups
from fieldmeter.operators.cleaning import get_valid_readings
from fieldmeter.operators.coverage import Coverage
from fieldmeter.operators.enrichment import calibrate, flag_anomalies
from fieldmeter.operators.sketches import daily_coverage_sketches, estimate_coverage
from fieldmeter.queries import sql_fragments as sql
from fieldmeter.queries.tables import read_table
from fieldmeter.sources.parquet import write_parquet
from fieldmeter.workspace import scratch_folder


def _read_calibrated_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibrate(get_valid_readings(read_table(spark, data_dir, "readings")))


def gaps_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing hours per sensor."""
    return Coverage(read_table(spark, data_dir, "readings")).gaps_by_sensor()


GAPS_BY_SENSOR_SQL = f"SELECT sensor_id, count(*) AS missing_hours FROM {sql.missing_hours()} GROUP BY ALL"


def hourly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of sensors reporting in each hour, including the full last day."""
    return Coverage(
        read_table(spark, data_dir, "readings"), full_last_day=True
    ).by_hour()


HOURLY_COVERAGE_SQL = f"""
    SELECT *, coalesce(100 * reporting_sensors / nullif(expected_sensors, 0), 0) AS coverage_pct
    FROM (
        SELECT hour_start, (SELECT count(DISTINCT sensor_id) FROM readings) AS expected_sensors,
               count(DISTINCT sensor_id) AS reporting_sensors
        FROM (SELECT unnest({sql.expected_hours("readings", 23)}) AS hour_start)
        LEFT JOIN readings ON date_trunc('hour', timestamp) = hour_start
        GROUP BY hour_start
    )"""


def outage_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sensor's consecutive missing hours into outages with a start, end and duration."""
    return Coverage(
        read_table(spark, data_dir, "readings"), full_last_day=True
    ).outages()


OUTAGE_INTERVALS_SQL = f"""
    SELECT sensor_id, min(hour_start) AS gap_start, max(hour_start) + INTERVAL 1 HOUR AS gap_end,
           count(*) AS missing_hours
    FROM (
        SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY sensor_id ORDER BY hour_start)) AS outage
        FROM {sql.missing_hours(last_hour=23)} WHERE sensor_id IS NOT NULL
    )
    GROUP BY sensor_id, outage"""


def approx_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily cardinality sketches and use them to estimate active sensors per day and trailing week."""
    sketches = daily_coverage_sketches(read_table(spark, data_dir, "readings"))
    return estimate_coverage(
        write_parquet(sketches, f"{scratch_folder(spark, 'coverage')}/sketches")
    )


def fill_hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to hourly frequency and linearly interpolate missing hours."""
    return rollups.fill_hourly_gaps(_read_calibrated_archive(spark, data_dir))


FILL_HOURLY_GAPS_SQL = f"""
    WITH hours AS (
        SELECT sensor_id, reading_type, date_trunc('hour', timestamp) AS hour_start, count(*) AS n,
               {{'second': epoch(hour_start), 'mean': avg(calibrated_value)}} AS point
        FROM {sql.usable()} GROUP BY 1, 2, 3
    ), grid AS (
        SELECT sensor_id, reading_type,
               unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
        FROM hours GROUP BY 1, 2
    ), flanked AS (
        SELECT *, lag(point IGNORE NULLS) OVER in_series AS a, lead(point IGNORE NULLS) OVER in_series AS b
        FROM grid LEFT JOIN hours USING (sensor_id, reading_type, hour_start)
        WINDOW in_series AS (PARTITION BY sensor_id, reading_type ORDER BY hour_start)
    )
    SELECT sensor_id, reading_type, hour_start, coalesce(n, 0) AS n_readings,
           coalesce(point.mean, a.mean + (b.mean - a.mean) * (epoch(hour_start) - a.second) / (b.second - a.second))
               AS hourly_value
    FROM flanked"""


def hourly_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the archive to one row per sensor and hour, with a column for each known reading type."""
    return rollups.hourly_wide_table(_read_calibrated_archive(spark, data_dir))


HOURLY_WIDE_TABLE_SQL = f"""
    SELECT sensor_id, date_trunc('hour', timestamp) AS hour_start,
           avg(calibrated_value) FILTER (reading_type = 'temperature') AS temperature,
           avg(calibrated_value) FILTER (reading_type = 'humidity') AS humidity,
           avg(calibrated_value) FILTER (reading_type = 'soil_moisture') AS soil_moisture,
           avg(calibrated_value) FILTER (reading_type = 'light') AS light,
           count(*) AS n_readings, avg(battery_level) AS battery_level
    FROM {sql.usable()} GROUP BY ALL"""


def local_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up calibrated readings and anomaly flags by type, local day and sensor, with subtotals for dashboards."""
    return rollups.local_day_rollup(
        flag_anomalies(_read_calibrated_archive(spark, data_dir))
    )


LOCAL_DAY_ROLLUP_SQL = f"""
    SELECT CASE WHEN date IS NULL THEN 'type' WHEN sensor_id IS NULL THEN 'day' ELSE 'sensor' END AS level,
           reading_type, date, sensor_id, count(*) AS n_readings, count(DISTINCT sensor_id) AS n_sensors,
           avg(calibrated_value) AS mean_calibrated, count(*) FILTER (flagged) AS n_flagged
    FROM (SELECT *, {sql.LOCAL_TIME}::DATE AS date, {sql.IS_FLAGGED} AS flagged FROM {sql.usable()})
    GROUP BY reading_type, ROLLUP (date, sensor_id)"""
