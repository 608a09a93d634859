"""Exploratory queries on the archive: data profiles, summary statistics and plot data."""

from pyspark.sql import DataFrame, SparkSession

from fieldmeter.filesystem import write_json
from fieldmeter.operators import distributions, ordering, profiling, sampling
from fieldmeter.operators.quantiles import approx_quantiles
from fieldmeter.queries import sql_fragments as sql
from fieldmeter.queries.tables import read_table, table_path
from fieldmeter.sources.parquet import read_parquet, register_view
from fieldmeter.workspace import scratch_folder

# Unpivot value and battery_level into one row per finite measurement.
_NUMBERS_SQL = """(
    SELECT column_name, x FROM readings UNPIVOT (x FOR column_name IN (value, battery_level)) WHERE isfinite(x)
)"""


def explore_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the archive as the ``sensor_readings`` view, save its schema and return summary statistics."""
    readings = register_view(
        read_parquet(spark, table_path(data_dir, "readings")), "sensor_readings"
    )
    write_json(
        spark,
        f"{scratch_folder(spark, 'explore')}/columns.json",
        profiling.column_types(readings),
    )
    return profiling.overview(readings)


EXPLORE_READINGS_SQL = f"""
    SELECT count(*) AS n_rows, 5 AS n_columns, count(*) - count(DISTINCT ({sql.FIVE})) AS duplicate_rows,
           count(*) - count(value) AS missing_values, count(*) FILTER ({sql.HAS_INVALID_BATTERY}) AS invalid_battery,
           min(value) AS min_value, max(value) AS max_value, count(DISTINCT [reading_type]) AS n_types
    FROM {sql.READINGS}"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored column's data type with its non-null and missing counts."""
    return profiling.column_profile(
        read_parquet(spark, table_path(data_dir, "readings"))
    )


COLUMN_PROFILE_SQL = f"""
    SELECT column_name, position, column_type, non_null, n - non_null AS missing,
           coalesce(100 * missing / nullif(n, 0), 0) AS missing_pct
    FROM (
        SELECT unnest(string_split('{sql.FIVE}', ', ')) AS column_name, unnest([1, 2, 3, 4, 5]) AS position,
               unnest(['string', 'timestamp_ntz', 'string', 'double', 'double']) AS column_type,
               unnest([count(sensor_id), count(timestamp), count(reading_type), count(value), count(battery_level)])
                   AS non_null,
               count(*) AS n
        FROM {sql.READINGS}
    )"""


def preview_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five readings in a deterministic order."""
    return ordering.preview(read_table(spark, data_dir, "readings"))


PREVIEW_READINGS_SQL = f"""
    SELECT (row_number() OVER (ORDER BY timestamp, sensor_id, reading_type, value, battery_level))::INT AS position, *
    FROM {sql.READINGS} QUALIFY position <= 5"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize value and battery level with count, mean, standard deviation, min, max and exact quartiles."""
    return profiling.describe_numeric(read_table(spark, data_dir, "readings"))


DESCRIBE_NUMERIC_SQL = f"""
    SELECT column_name, count(x) AS n, avg(x) AS mean, stddev(x) AS std, min(x) AS minimum,
           quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
           max(x) AS maximum
    FROM (VALUES ('value'), ('battery_level')) AS names(column_name) LEFT JOIN {_NUMBERS_SQL} USING (column_name)
    GROUP BY ALL"""


def describe_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reading timestamps with count, min, max, quartiles and mean."""
    return profiling.describe_timestamps(read_table(spark, data_dir, "readings"))


def _nearest_second_sql(micros: str) -> str:
    return f"date_trunc('second', make_timestamp(({micros})::BIGINT + 500000))"


DESCRIBE_TIMESTAMPS_SQL = f"""
    SELECT count(timestamp) AS n, min(timestamp) AS earliest,
           {_nearest_second_sql("floor(quantile_cont(epoch_us(timestamp), 0.25))")} AS p25,
           {_nearest_second_sql("floor(quantile_cont(epoch_us(timestamp), 0.5))")} AS p50,
           {_nearest_second_sql("floor(quantile_cont(epoch_us(timestamp), 0.75))")} AS p75,
           max(timestamp) AS latest,
           {_nearest_second_sql("sum(epoch_us(timestamp)) // count(timestamp)")} AS mean_time
    FROM readings"""


def approx_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail quantiles per reading type in a single scan."""
    return approx_quantiles(read_table(spark, data_dir, "readings"))


def type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per reading type."""
    return profiling.type_counts(read_table(spark, data_dir, "readings"))


TYPE_COUNTS_SQL = "SELECT reading_type, count(*) AS n FROM readings GROUP BY ALL"


def sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, min, max and standard deviation of value and battery level per sensor."""
    return profiling.sensor_stats(read_table(spark, data_dir, "readings"))


SENSOR_STATS_SQL = """
    SELECT sensor_id, avg(v) AS value_mean, min(v) AS value_min, max(v) AS value_max, stddev(v) AS value_std,
           avg(b) AS battery_level_mean, min(b) AS battery_level_min, max(b) AS battery_level_max,
           stddev(b) AS battery_level_std
    FROM (
        SELECT sensor_id, if(isfinite(value), value, NULL) AS v, if(isfinite(battery_level), battery_level, NULL) AS b
        FROM readings
    )
    WHERE sensor_id IS NOT NULL GROUP BY ALL"""


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values and battery levels in equal-width bins."""
    return distributions.histograms(read_table(spark, data_dir, "readings"))


HISTOGRAMS_SQL = f"""
    WITH extents AS (
        SELECT column_name, min(x) AS low, max(x) - min(x) AS span,
               CASE WHEN min(x) = max(x) THEN 1 WHEN column_name = 'value' THEN 15 ELSE 10 END AS k
        FROM {_NUMBERS_SQL} GROUP BY column_name
    ), counts AS (
        SELECT column_name, if(span = 0, 1, least(floor(k * (x - low) / span) + 1, k))::INT AS bin, count(*) AS n
        FROM {_NUMBERS_SQL} JOIN extents USING (column_name) GROUP BY ALL
    )
    SELECT column_name, bin, low + (bin - 1) * span / k AS lo, low + bin * span / k AS hi, coalesce(n, 0) AS n
    FROM (SELECT *, unnest(generate_series(1, k))::INT AS bin FROM extents) LEFT JOIN counts USING (column_name, bin)"""


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Gaussian kernel density estimates to overlay on the histograms."""
    return distributions.density_curves(read_table(spark, data_dir, "readings"))


DENSITY_CURVES_SQL = f"""
    WITH grid AS (
        SELECT column_name, h, point, low + (point - 1) * span / 199 AS place
        FROM (
            SELECT column_name, min(x) AS low, max(x) - min(x) AS span, stddev(x) * pow(count(*), -0.2) AS h,
                   unnest(generate_series(1, 200))::INT AS point
            FROM {_NUMBERS_SQL} GROUP BY column_name HAVING min(x) < max(x)
        )
    )
    SELECT column_name, point, place AS x, if(estimate < 1e-30, 0, estimate) AS density
    FROM (
        SELECT column_name, point, place, avg(exp(-pow((place - x) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS estimate
        FROM grid JOIN {_NUMBERS_SQL} USING (column_name) GROUP BY ALL
    )"""


def battery_value_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between value and battery level per reading type."""
    return profiling.battery_value_correlation(read_table(spark, data_dir, "readings"))


BATTERY_VALUE_CORRELATION_SQL = """
    SELECT reading_type, count(x) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
    FROM (
        SELECT reading_type, isfinite(value) AND isfinite(battery_level) AS paired,
               if(paired, value, NULL) AS x, if(paired, battery_level, NULL) AS y
        FROM readings
    )
    GROUP BY reading_type"""


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of 1,000 rows per type for a scatter plot of value against battery level."""
    return sampling.scatter_sample(read_table(spark, data_dir, "readings"))


def series_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one time series per reading type, combining values from all sensors."""
    return ordering.series_by_type(read_table(spark, data_dir, "readings"))


SERIES_BY_TYPE_SQL = f"""
    SELECT reading_type, row_number() OVER (PARTITION BY reading_type ORDER BY timestamp, value) AS position,
           timestamp, value
    FROM {sql.READINGS} WHERE reading_type IS NOT NULL AND timestamp IS NOT NULL AND value IS NOT NULL"""
