"""Queries that clean, calibrate, enrich and scale readings."""

from pyspark.sql import DataFrame, SparkSession

from fieldmeter.operators import enrichment, outliers, timestamps
from fieldmeter.operators.cleaning import nan_as_null, get_valid_readings
from fieldmeter.operators.preparation import prepare_readings
from fieldmeter.plans.learning import save_scaler, apply_saved_scaler
from fieldmeter.plans.transformation import audit_cleaning, filter_outliers, transform
from fieldmeter.queries import sql_fragments as sql
from fieldmeter.queries.tables import read_table
from fieldmeter.schema import MEASURE_COLUMNS, READING_COLUMNS
from fieldmeter.sources.parquet import write_parquet
from fieldmeter.workspace import scratch_folder, stage, stage_with_metrics


def transform_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform historical readings into the 15-column processed table, saving the scaler and per-stage row counts."""
    scratch_dir = scratch_folder(spark, "transform")
    readings = read_table(spark, data_dir, "readings")
    return transform(
        readings,
        scaler_path=f"{scratch_dir}/scaler",
        audit_path=f"{scratch_dir}/stages.json",
    ).rows


TRANSFORM_READINGS_SQL = f"SELECT * FROM {sql.processed_readings()}"


def transform_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the readings transform on manual submissions, parsing string timestamps and preserving extra columns."""
    return transform(read_table(spark, data_dir, "submissions")).rows


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates, incomplete rows and global outliers from historical readings, without enriching them."""
    return prepare_readings(read_table(spark, data_dir, "readings")).rows


CLEAN_READINGS_SQL = f"SELECT {sql.FIVE}, timestamp::DATE AS date FROM {sql.inliers()}"


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input, output and dropped rows per cleaning stage for historical readings and manual submissions."""
    sources = {
        name: read_table(spark, data_dir, name) for name in ("readings", "submissions")
    }
    return audit_cleaning(sources, f"{scratch_folder(spark, 'audit')}/stages")


def _stage_sizes_sql(source: str, input_sql: str, timestamp_predicate: str) -> str:
    return f"""(
        WITH distinct_rows AS (
            SELECT DISTINCT * REPLACE (if(isfinite(value), value, NULL) AS value,
                                       if(isfinite(battery_level), battery_level, NULL) AS battery_level)
            FROM {input_sql}
        ), complete AS (SELECT * FROM distinct_rows WHERE {sql.IS_COMPLETE}),
        kept AS (SELECT * FROM complete QUALIFY coalesce(abs({sql.z_score()}) <= 3, true))
        SELECT '{source}' AS source, [
            (SELECT count(*) FROM {source}), (SELECT count(*) FROM distinct_rows), (SELECT count(*) FROM complete),
            (SELECT count(*) FROM kept), (SELECT count(*) FROM kept WHERE {timestamp_predicate})] AS sizes
    )"""


STAGE_COUNTS_SQL = f"""
    SELECT source, stage_no,
           ['drop_duplicates', 'drop_missing', 'remove_outliers', 'parse_timestamps'][stage_no] AS stage,
           sizes[stage_no] AS rows_in, sizes[stage_no + 1] AS rows_out, rows_in - rows_out AS rows_dropped
    FROM (
        SELECT *, unnest([1, 2, 3, 4]) AS stage_no
        FROM ({_stage_sizes_sql("readings", "readings", "true")}
              UNION ALL {_stage_sizes_sql("submissions", sql.PARSED_SUBMISSIONS, "written IS NOT NULL")})
    )"""


def zscore_filter_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop z-score outliers per reading type, since types such as light and temperature are not comparable."""
    audit_path = f"{scratch_folder(spark, 'outliers')}/removed.json"
    return filter_outliers(
        read_table(spark, data_dir, "readings"), audit_path, by=["reading_type"]
    )


ZSCORE_FILTER_BY_TYPE_SQL = f"""
    SELECT {sql.FIVE}, {sql.z_score("PARTITION BY reading_type")} AS z_score
    FROM {sql.usable()} QUALIFY coalesce(abs(z_score) <= 3, true)"""


def correct_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip values to three standard deviations from the global mean, keeping every row."""
    return outliers.correct_outliers(read_table(spark, data_dir, "readings"))


CORRECT_OUTLIERS_SQL = f"""
    SELECT {sql.FIVE}, CASE WHEN value < lo THEN lo WHEN value > hi THEN hi ELSE value END AS corrected_value,
           coalesce(value < lo OR value > hi, false) AS was_corrected
    FROM (
        SELECT *, 3 * nullif(stddev(finite) OVER (), 0) AS reach,
               avg(finite) OVER () - reach AS lo, avg(finite) OVER () + reach AS hi
        FROM (SELECT *, if(isfinite(value), value, NULL) AS finite FROM {sql.READINGS})
    )"""


def drop_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter outliers per reading type until convergence, write the remaining rows and return a per-type summary."""
    valid_df = stage(get_valid_readings(read_table(spark, data_dir, "readings")))
    trim_result = outliers.drop_outliers_until_stable(valid_df)
    write_parquet(
        trim_result.keep(valid_df), f"{scratch_folder(spark, 'outliers')}/kept"
    )
    return trim_result.summary


DROP_OUTLIERS_UNTIL_STABLE_SQL = f"""
    WITH RECURSIVE remaining AS (
        SELECT 0 AS pass, reading_type, value FROM {sql.usable()}
        UNION ALL
        SELECT pass + 1, reading_type, value FROM remaining WHERE pass < 10
        QUALIFY coalesce(abs({sql.z_score("PARTITION BY reading_type")}) <= 3, true)
    ), passes AS (
        SELECT reading_type, pass, count(*) AS n, avg(value) AS mean, stddev(value) AS std,
               min(value) AS min_value, max(value) AS max_value
        FROM remaining GROUP BY ALL
    )
    SELECT reading_type, max(n) OVER of_type AS n_start, n AS n_kept,
           (count(DISTINCT n) OVER of_type - 1)::INT AS rounds, rounds < 10 AS converged,
           mean, std, min_value, max_value
    FROM passes WINDOW of_type AS (PARTITION BY reading_type) QUALIFY pass = 10"""


def calibrate_and_flag_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate raw readings and flag anomalies using site-specific rule tables instead of the defaults."""
    readings = nan_as_null(read_table(spark, data_dir, "readings"))
    calibrated_df = enrichment.calibrate_by_table(
        readings, read_table(spark, data_dir, "calibration_params")
    )
    return enrichment.flag_by_table(
        calibrated_df, read_table(spark, data_dir, "value_ranges")
    )


CALIBRATE_AND_FLAG_BY_RULES_SQL = f"""
    SELECT {sql.FIVE}, coalesce(value * multiplier + offset_value, value) AS calibrated_value,
           calibrated_value IS NULL OR coalesce(calibrated_value < lo OR calibrated_value > hi, false)
               AS anomalous_reading
    FROM {sql.READINGS}
    LEFT JOIN calibration_params USING (reading_type) LEFT JOIN value_ranges USING (reading_type)"""


def rolling_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a per-series rolling mean to each valid reading, using a time-based seven-day window."""
    valid_df, metrics = stage_with_metrics(
        get_valid_readings(read_table(spark, data_dir, "readings"))
    )
    return enrichment.add_rolling_days(
        enrichment.calibrate(valid_df), days=7, n_rows=metrics["n_rows"]
    )


ROLLING_7D_SQL = f"""
    SELECT *, count(*) OVER last_week AS window_rows, avg(calibrated_value) OVER last_week AS rolling_7d
    FROM {sql.usable()}
    WINDOW last_week AS (PARTITION BY sensor_id, reading_type ORDER BY epoch_us(timestamp)
                         RANGE 604799999999 PRECEDING)"""


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse submission timestamp strings into UTC timestamps and dates, dropping rows that fail to parse."""
    return timestamps.parse_timestamps(
        nan_as_null(read_table(spark, data_dir, "submissions"))
    )


PARSE_TIMESTAMPS_SQL = f"""
    SELECT submission_id, {sql.READING_COLUMNS_NAN_AS_NULL}, note, written::DATE AS date
    FROM (SELECT * REPLACE (coalesce(written - utc_offset, written) AS timestamp) FROM {sql.PARSED_SUBMISSIONS})
    WHERE written IS NOT NULL"""


def localize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format submission timestamps as ISO 8601 in India Standard Time, assuming Berlin time if no offset is given."""
    timestamps_df = read_table(spark, data_dir, "submissions").select(
        "submission_id", "timestamp"
    )
    return timestamps.localize_timestamps(timestamps_df, input_zone="Europe/Berlin")


# DuckDB resolves an ambiguous local time (DST overlap) to the later instant, so try one hour earlier first.
LOCALIZE_TIMESTAMPS_SQL = f"""
    SELECT submission_id, instant AS timestamp,
           strftime(timezone('Asia/Kolkata', instant), '%Y-%m-%dT%H:%M:%S+0530') AS timestamp_iso
    FROM (
        SELECT submission_id, timezone('Europe/Berlin', written) AS later, later - INTERVAL 1 HOUR AS earlier,
               coalesce(timezone('UTC', written - utc_offset),
                        if(timezone('Europe/Berlin', earlier) = written, earlier, later)) AS instant
        FROM {sql.PARSED_SUBMISSIONS}
    )"""


def scaler_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the imputer and scaler on historical readings, save and reload them, and apply them to daily readings."""
    scaler_path = f"{scratch_folder(spark, 'scaler')}/scaler"
    save_scaler(read_table(spark, data_dir, "readings"), scaler_path)
    return apply_saved_scaler(
        read_table(spark, data_dir, "daily_readings").select(*READING_COLUMNS),
        scaler_path,
    )


_FINITE_SQL = """sensor_id, timestamp, reading_type, if(isfinite(value), value, NULL) AS value,
    if(isfinite(battery_level), battery_level, NULL) AS battery_level"""


def _standardized_sql(input_sql: str, partition_clause: str) -> str:
    """Build SQL that imputes and standardizes ``input_sql`` using statistics from rows where ``fit`` is true."""
    fit_window = f"FILTER (fit) OVER ({partition_clause})"
    imputed_sql = ", ".join(
        f"coalesce({name}, median({name}) {fit_window}) AS {name}"
        for name in MEASURE_COLUMNS
    )
    scaled_sql = ", ".join(
        f"({name} - avg({name}) {fit_window}) / coalesce(nullif(stddev_pop({name}) {fit_window}, 0), 1) AS {name}_scaled"
        for name in MEASURE_COLUMNS
    )
    return f"(SELECT *, {scaled_sql} FROM (SELECT * REPLACE ({imputed_sql}) FROM ({input_sql})))"


_ARCHIVE_SQL = f"SELECT {_FINITE_SQL}, true AS fit FROM readings"
_ARCHIVE_AND_NEW_SQL = (
    f"{_ARCHIVE_SQL} UNION ALL SELECT {_FINITE_SQL}, false FROM daily_readings"
)

SCALER_ROUNDTRIP_SQL = f"SELECT * EXCLUDE (fit) FROM {_standardized_sql(_ARCHIVE_AND_NEW_SQL, '')} WHERE NOT fit"


def standardize_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with exact medians and standardize per reading type, saving the fitted statistics."""
    readings = read_table(spark, data_dir, "readings")
    scaler_path = f"{scratch_folder(spark, 'scaler')}/scaler"
    save_scaler(readings, scaler_path, by=["reading_type"])
    return apply_saved_scaler(readings, scaler_path)


STANDARDIZE_BY_TYPE_SQL = f"SELECT * EXCLUDE (fit) FROM {_standardized_sql(_ARCHIVE_SQL, 'PARTITION BY reading_type')}"


def approx_fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the imputer and scaler in a single scan, using approximate medians."""
    scaler_path = f"{scratch_folder(spark, 'scaler')}/scaler"
    return save_scaler(
        read_table(spark, data_dir, "readings"), scaler_path, median="approximate"
    )
