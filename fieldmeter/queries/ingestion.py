"""Queries that ingest readings from the archive, daily files, uploads, CSV exports and external tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmeter.functions.numbers import extract_json_number
from fieldmeter.operators import sampling
from fieldmeter.operators.cleaning import nan_as_null
from fieldmeter.operators.conform import conform_readings
from fieldmeter.plans import ingestion
from fieldmeter.queries import sql_fragments as sql
from fieldmeter.queries.tables import read_table, table_path
from fieldmeter.schema import READING_SCHEMA
from fieldmeter.sources.inbox import Inbox
from fieldmeter.sources.parquet import read_parquet
from fieldmeter.sources.replay import deliver_files, deliver_text_files
from fieldmeter.sources.uploads import check_schemas, check_types, decode_uploads
from fieldmeter.workspace import scratch_folder, create_local_df


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the archive with its train and test sets; return data quality metrics and output row counts."""
    result = ingestion.ingest(
        spark, table_path(data_dir, "readings"), scratch_folder(spark, "ingest")
    )
    metrics_df = create_local_df(
        spark,
        [list(result.checks.values())],
        ", ".join(f"{name} bigint" for name in result.checks),
    )
    paths = {
        "raw_rows": result.raw_path,
        "train_rows": result.train_path,
        "test_rows": result.test_path,
    }
    row_counts = {
        name: read_parquet(spark, path, READING_SCHEMA).agg(F.count("*")).scalar()
        for name, path in paths.items()
    }
    return metrics_df.withColumns(row_counts)


INGEST_READINGS_SQL = f"""
    SELECT {sql.INGESTION_COUNTS}, count(*) AS raw_rows,
           count(*) - (count(*) + 4) // 5 AS train_rows, (count(*) + 4) // 5 AS test_rows
    FROM {sql.READINGS}"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label exactly 20% of the raw archive as test rows using a reproducible random split."""
    return sampling.train_test_split(
        nan_as_null(read_table(spark, data_dir, "readings"))
    )


def quarantine_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the archive into valid and quarantine tables; return the quarantined rows with rejection reasons."""
    readings = read_table(spark, data_dir, "readings")
    return ingestion.quarantine_invalid(
        readings, scratch_folder(spark, "quarantine")
    ).report


QUARANTINE_INVALID_SQL = f"""
    SELECT *, concat_ws(',',
        CASE WHEN sensor_id IS NULL THEN 'missing_sensor_id' END,
        CASE WHEN timestamp IS NULL THEN 'missing_timestamp' END,
        CASE WHEN reading_type IS NULL THEN 'missing_reading_type' END,
        CASE WHEN value IS NULL THEN 'missing_value' END,
        CASE WHEN {sql.HAS_INVALID_BATTERY} THEN 'invalid_battery' END) AS reasons
    FROM {sql.READINGS} WHERE reasons <> ''"""


def load_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest seven days of daily files, based on the date in each file name."""
    scratch_dir = scratch_folder(spark, "daily")
    inbox = Inbox(f"{scratch_dir}/inbox", trusted=True)
    deliver_files(read_table(spark, data_dir, "daily_readings"), inbox)
    return ingestion.load_days(
        spark, inbox, n_days=7, report_path=f"{scratch_dir}/files.json"
    )


LOAD_DAILY_FILES_SQL = rf"""
    SELECT file_name, try_cast(regexp_extract(file_name, '\d{{4}}-\d\d-\d\d') AS DATE) AS file_date, {sql.FIVE}
    FROM {sql.DELIVERIES} QUALIFY file_date > max(file_date) OVER () - 7"""


def audit_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid uploads; return the status of every file, including corrupt ones."""
    return ingestion.load_uploads(
        read_table(spark, data_dir, "upload_files"), scratch_folder(spark, "uploads")
    ).report


def ingest_mixed_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every readable upload and align it to the reading schema, regardless of schema drift."""
    files = read_table(spark, data_dir, "upload_files")
    return ingestion.load_uploads(
        files, scratch_folder(spark, "uploads"), align=True
    ).rows


def check_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each upload's schema, reporting columns as ok, missing, extra or mistyped."""
    return check_schemas(read_table(spark, data_dir, "upload_files"))


def type_check_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count type mismatches and invalid timestamps per upload, before casting can hide them."""
    return check_types(decode_uploads(read_table(spark, data_dir, "upload_files")))


def ingest_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports as typed readings, quarantining malformed lines."""
    scratch_dir = scratch_folder(spark, "csv")
    deliver_text_files(
        read_table(spark, data_dir, "csv_lines"), f"{scratch_dir}/exports"
    )
    return ingestion.load_csv_exports(spark, f"{scratch_dir}/exports", scratch_dir).rows


INGEST_CSV_EXPORTS_SQL = rf"""
    WITH split AS (
        SELECT file_name, line_text, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
        FROM csv_lines
    ), unquoted AS (
        SELECT file_name,
               [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '') FOR field IN raw] AS f
        FROM split WHERE len(raw) = 5 AND array_to_string(raw, ',') = line_text
    )
    SELECT file_name, f[1] AS sensor_id, try_cast(left(f[2], 26) AS TIMESTAMP) AS timestamp, f[3] AS reading_type,
           try_cast(nullif(f[4], 'NaN') AS DOUBLE) AS value, try_cast(nullif(f[5], 'NaN') AS DOUBLE) AS battery_level
    FROM unquoted
    WHERE (f[2] IS NULL OR timestamp IS NOT NULL
           AND regexp_full_match(f[2], '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,9}})?'))
      AND regexp_full_match(coalesce(f[4], 'NaN'), 'NaN|{sql.DECIMAL_PATTERN}')
      AND regexp_full_match(coalesce(f[5], 'NaN'), 'NaN|{sql.DECIMAL_PATTERN}')"""


def conform_foreign_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the ``events`` table to the reading schema, renaming columns and extracting battery level from JSON."""
    column_mapping = {
        "reading_id": "event_id",
        "sensor_id": F.concat(F.lit("sensor_"), F.col("user_id").cast("string")),
        "timestamp": "ts",
        "reading_type": "event_type",
        "battery_level": extract_json_number(F.col("props"), "k"),
    }
    return conform_readings(read_table(spark, data_dir, "events"), column_mapping)


CONFORM_FOREIGN_TABLE_SQL = f"""
    SELECT event_id AS reading_id, 'sensor_' || user_id AS sensor_id, ts AS timestamp, event_type AS reading_type,
           if(isnan(value), NULL, value) AS value,
           CASE WHEN regexp_full_match(k, '{sql.DECIMAL_PATTERN}') THEN k::DOUBLE END AS battery_level
    FROM (SELECT *, CASE WHEN json_valid(props) THEN json_extract_string(props, '$.k') END AS k FROM events)"""
