"""Schemas and readers for the sensor fleet tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from fieldmeter.schema import READING_DDL
from fieldmeter.sources.parquet import read_parquet

TABLE_SCHEMAS = {
    # Historical readings, one row per measurement.
    "readings": READING_DDL,
    # Rows from the daily gateway files, with their source file name and arrival time.
    "daily_readings": f"file_name string, arrived_at timestamp_ntz, {READING_DDL}",
    # Raw binary content of files uploaded by individual loggers.
    "upload_files": "file_name string, content binary",
    # Raw lines from CSV exports.
    "csv_lines": "file_name string, line_no bigint, line_text string",
    # Manually entered records with string timestamps.
    "submissions": (
        "submission_id bigint, sensor_id string, timestamp string, reading_type string, "
        "value double, battery_level double, note string"
    ),
    # Readings paired with reference values from a trusted handheld instrument.
    "spot_checks": f"check_id bigint, {READING_DDL}, reference_value double",
    # Site-specific linear calibration parameters and expected value ranges.
    "calibration_params": "reading_type string, multiplier double, offset_value double",
    "value_ranges": "reading_type string, lo double, hi double",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema in ``TABLE_SCHEMAS``, or infer the schema if none is declared."""
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS.get(name))
