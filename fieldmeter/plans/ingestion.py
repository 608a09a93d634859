"""Jobs that ingest raw readings from Parquet, daily files, uploads and CSV exports."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmeter.config import DEFAULT_SETTINGS, Settings
from fieldmeter.filesystem import check_replaceable, exists, write_json
from fieldmeter.functions.rules import ingestion_error_conditions
from fieldmeter.operators.cleaning import split_invalid
from fieldmeter.operators.profiling import column_types
from fieldmeter.operators.quality import ingestion_counters
from fieldmeter.operators.sampling import train_test_split
from fieldmeter.schema import READING_COLUMNS
from fieldmeter.session import session_options
from fieldmeter.sources.csv_exports import parse_lines, read_lines
from fieldmeter.sources.inbox import DailyFile, Inbox, file_date
from fieldmeter.sources.parquet import read_parquet, write_parquet
from fieldmeter.sources.uploads import audit_files, decode_uploads
from fieldmeter.workspace import observe_metrics, scratch_scope, stage

logger = logging.getLogger(__name__)


class SnapshotResult(NamedTuple):
    """Output paths and data quality counts from an ingestion run."""

    train_path: str
    test_path: str
    raw_path: str
    checks: dict[str, int]


class LoadResult(NamedTuple):
    """The rows written by a job, and its persisted report of rejected or adapted input."""

    rows: DataFrame
    report: DataFrame


def snapshot_readings(
    readings: DataFrame, output_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> SnapshotResult:
    """Write the unmodified readings to ``raw`` and the train and test sets to ``splits``, overwriting both.

    The schema and the counts of missing and invalid values are written to ``ingestion.json``. No rows are rejected.
    """
    spark = readings.sparkSession
    raw_path = f"{output_dir}/raw"
    splits_path = f"{output_dir}/splits"
    train_path = f"{splits_path}/split=train"
    test_path = f"{splits_path}/split=test"
    counters = ingestion_counters()
    observed_df, observation = observe_metrics(readings, **counters)
    raw_df = write_parquet(observed_df, raw_path)
    checks = {
        name: count for name, count in observation.get.items() if name in counters
    }
    write_json(
        spark,
        f"{output_dir}/ingestion.json",
        {"columns": column_types(raw_df), "checks": checks},
    )
    logger.info("Ingested into %s: %s", raw_path, checks)

    check_replaceable(spark, splits_path, "split=")
    # Concurrent writers keep one file open per split, so tasks avoid sorting by the partition column.
    with scratch_scope(), session_options(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": "3"}
    ):
        labelled_df = train_test_split(
            raw_df, settings.test_fraction, settings.seed, observation.get["n_rows"]
        )
        labelled_df.write.option("partitionOverwriteMode", "static").parquet(
            splits_path, "overwrite", "split", "snappy"
        )
    for path in (train_path, test_path):
        if not exists(spark, path):
            write_parquet(raw_df.limit(0), path)
    return SnapshotResult(train_path, test_path, raw_path, checks)


def ingest(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> SnapshotResult:
    """Run ``snapshot_readings`` on a Parquet file or directory."""
    return snapshot_readings(read_parquet(spark, input_path), output_dir, settings)


def read_inbox_with_audit(
    spark: SparkSession,
    inbox: Inbox,
    audit_path: str | None,
    files: Sequence[DailyFile] | None = None,
) -> DataFrame:
    """Read an inbox. Unless it is trusted, overwrite the Parquet table at ``audit_path``, if given, with its file audit."""
    df, audit_df = inbox.open(spark, files)
    if audit_path and audit_df is not None:
        write_parquet(audit_df, audit_path)
    return df


def load_days(
    spark: SparkSession,
    inbox: Inbox,
    n_days: int = 7,
    last_day: date | None = None,
    report_path: str | None = None,
    audit_path: str | None = None,
) -> DataFrame:
    """Read the files for the ``n_days`` days ending on ``last_day``, which defaults to the latest file date.

    Files are selected by name only, so no others are opened. Files without a valid date in their name
    are logged, and listed in a JSON report at ``report_path`` if given. The audit of the opened
    files is written to the Parquet table at ``audit_path``.
    """
    files = inbox.files(spark)
    dated_files = [file for file in files if file.day]
    last_day = last_day or max((file.day for file in dated_files), default=date.min)
    selected_files = [
        file
        for file in dated_files
        if timedelta(0) <= last_day - file.day < timedelta(days=n_days)
    ]

    undated_names = [file.name for file in files if not file.day]
    if undated_names:
        logger.warning(
            "Not loaded, for lack of a valid date in the name: %d files like %s",
            len(undated_names),
            undated_names[0],
        )
    if report_path:
        write_json(
            spark,
            report_path,
            {"n_chosen": len(selected_files), "undated": undated_names},
        )
    df = read_inbox_with_audit(spark, inbox, audit_path, selected_files)
    return df.select("file_name", file_date().alias("file_date"), *inbox.schema.names)


def quarantine_invalid(readings: DataFrame, output_dir: str) -> LoadResult:
    """Write valid rows to ``valid`` and invalid rows, with their rejection reasons, to ``quarantine``.

    The row count for each rejection reason is written to ``reasons.json``.
    """
    valid_df, rejected_df = split_invalid(readings)
    counters = {
        reason: F.count_if(condition)
        for reason, condition in ingestion_error_conditions().items()
    }
    rejected_df, observation = observe_metrics(rejected_df, **counters)
    result = LoadResult(
        write_parquet(valid_df, f"{output_dir}/valid"),
        write_parquet(rejected_df, f"{output_dir}/quarantine"),
    )
    write_json(readings.sparkSession, f"{output_dir}/reasons.json", observation.get)
    logger.info("Quarantined: %s", observation.get)
    return result


def load_uploads(
    files_df: DataFrame, output_dir: str, align: bool = False
) -> LoadResult:
    """Write the rows of uploaded files to ``raw`` and the status of each file to ``audit``.

    By default, only files that exactly match the expected schema are loaded. With ``align``, mismatched
    files are mapped to the five reading columns and also loaded, so no readable rows are lost.
    """
    with scratch_scope():
        uploads = decode_uploads(files_df)
        audit_df = write_parquet(audit_files(uploads.files), f"{output_dir}/audit")
        readings = (
            uploads.rows
            if align
            else uploads.rows.join(
                audit_df.filter("status = 'ok'"), "file_name", "left_semi"
            )
        )
        return LoadResult(write_parquet(readings, f"{output_dir}/raw"), audit_df)


def load_csv_exports(
    spark: SparkSession, input_dir: str, output_dir: str
) -> LoadResult:
    """Parse a directory of CSV exports, writing typed rows to ``raw`` and malformed lines to ``malformed``."""
    line_kind = F.col("line_kind")
    parsed_df = parse_lines(read_lines(spark, input_dir))
    with scratch_scope():
        parsed_df = stage(
            parsed_df.withColumn(
                "line_text", F.when(line_kind == "malformed", F.col("line_text"))
            )
        )
        readings = parsed_df.filter(line_kind == "reading").select(
            "file_name", *READING_COLUMNS
        )
        malformed_df = parsed_df.filter(line_kind == "malformed").select(
            "file_name", "line_text"
        )
        return LoadResult(
            write_parquet(readings, f"{output_dir}/raw"),
            write_parquet(malformed_df, f"{output_dir}/malformed"),
        )
