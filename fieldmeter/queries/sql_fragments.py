"""Pieces of DuckDB SQL that the queries' ``_SQL`` statements share.

The rules are spelt out here, not taken from ``fieldmeter.config``, so that a statement checks its
query independently.
"""

FIVE = "sensor_id, timestamp, reading_type, value, battery_level"

READING_COLUMNS_NAN_AS_NULL = (
    "sensor_id, timestamp, reading_type, if(isnan(value), NULL, value) AS value, "
    "if(isnan(battery_level), NULL, battery_level) AS battery_level"
)

READINGS = f"(SELECT {READING_COLUMNS_NAN_AS_NULL} FROM readings)"
DELIVERIES = (
    f"(SELECT file_name, arrived_at, {READING_COLUMNS_NAN_AS_NULL} FROM daily_readings)"
)
ALL_READINGS = (
    f"(SELECT {FIVE} FROM readings UNION ALL SELECT {FIVE} FROM daily_readings)"
)

# Each delivered row with the greatest timestamp of all earlier arrival days.
DELIVERIES_WITH_WATERMARK = f"""(
    SELECT *, (SELECT max(timestamp) FROM daily_readings WHERE arrived_at::DATE < arrival_date) AS mark
    FROM (SELECT arrived_at::DATE AS arrival_date, {FIVE} FROM {DELIVERIES})
)"""

IS_COMPLETE = (
    "sensor_id IS NOT NULL AND timestamp IS NOT NULL AND reading_type IS NOT NULL "
    "AND isfinite(value) AND isfinite(battery_level)"
)

CALIBRATED_VALUE = """CASE reading_type
    WHEN 'temperature' THEN 1.02 * value - 0.3 WHEN 'humidity' THEN 0.99 * value + 0.5 ELSE value END"""

IS_FLAGGED = """CASE reading_type
    WHEN 'temperature' THEN calibrated_value NOT BETWEEN -40 AND 85
    WHEN 'humidity' THEN calibrated_value NOT BETWEEN 0 AND 100
    WHEN 'soil_moisture' THEN calibrated_value NOT BETWEEN 0 AND 100
    WHEN 'light' THEN calibrated_value NOT BETWEEN 0 AND 200000
    ELSE false END"""

IS_OUT_OF_RANGE = """CASE reading_type
    WHEN 'temperature' THEN value NOT BETWEEN -40 AND 85 WHEN 'humidity' THEN value NOT BETWEEN 0 AND 100
    ELSE false END"""

IS_IMPLAUSIBLE = "(value IS NULL OR abs(value) > 1000)"
HAS_INVALID_BATTERY = "battery_level NOT BETWEEN 0 AND 100"

INGESTION_COUNTS = f"""count(*) AS total_records,
    count(*) - count(sensor_id) AS missing_sensor_id,
    count(*) - count(timestamp) AS missing_timestamp,
    count(*) - count(reading_type) AS missing_reading_type,
    count(*) - count(value) AS missing_value,
    count(*) FILTER ({HAS_INVALID_BATTERY}) AS invalid_battery"""

ANOMALY_PCT = f"coalesce(100 * count(*) FILTER ({IS_IMPLAUSIBLE}) / nullif(count(*), 0), 0) AS anomaly_pct"

LOCAL_TIME = "timezone('Asia/Kolkata', timezone('UTC', timestamp))"
LOCAL_ISO = f"strftime({LOCAL_TIME}, '%Y-%m-%dT%H:%M:%S+0530')"

SERIES_WINDOW = (
    "PARTITION BY sensor_id, reading_type ORDER BY timestamp, value, battery_level"
)
ROLLING_7 = f"avg(calibrated_value) OVER ({SERIES_WINDOW} ROWS 6 PRECEDING)"

DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def usable(source: str = "readings") -> str:
    """The distinct, complete readings of a source with their calibrated value."""
    distinct = f"SELECT DISTINCT {FIVE} FROM {source} WHERE {IS_COMPLETE}"
    return f"(SELECT *, {CALIBRATED_VALUE} AS calibrated_value FROM ({distinct}))"


def z_score(partition: str = "") -> str:
    """The z-score of ``value`` within a window partition; null if its values are all equal."""
    over = f"OVER ({partition})"
    varies = f"min(value) {over} < max(value) {over}"
    return f"CASE WHEN {varies} THEN (value - avg(value) {over}) / stddev(value) {over} END"


def inliers(source: str = "readings") -> str:
    """The usable readings of a source that pass the pooled outlier filter."""
    return f"(SELECT * FROM {usable(source)} QUALIFY coalesce(abs({z_score()}) <= 3, true))"


def processed_readings(source: str = "readings", stored: bool = False) -> str:
    """The processed table of a source. In a store, ``date`` is the local day and an empty id is null."""
    scaled = ", ".join(
        f"({name} - avg({name}) OVER ()) / coalesce(nullif(stddev_pop({name}) OVER (), 0), 1) AS {name}_scaled"
        for name in ("calibrated_value", "battery_level", "daily_avg", "rolling_7")
    )
    sensor, time_of_day = (
        ("nullif(sensor_id, '')", LOCAL_TIME) if stored else ("sensor_id", "timestamp")
    )
    return f"""(
        SELECT {sensor} AS sensor_id, timezone('UTC', timestamp) AS timestamp, reading_type, value, battery_level,
               calibrated_value, {time_of_day}::DATE AS date, daily_avg, rolling_7,
               {IS_FLAGGED} AS anomalous_reading, {LOCAL_ISO} AS timestamp_iso, {scaled}
        FROM (
            SELECT *, avg(calibrated_value) OVER (PARTITION BY sensor_id, reading_type, timestamp::DATE) AS daily_avg,
                   {ROLLING_7} AS rolling_7
            FROM {inliers(source)}
        )
    )"""


def daily_averages(source: str) -> str:
    """Count and mean calibrated value of a source's usable readings per series and UTC day."""
    return f"""
        SELECT sensor_id, reading_type, timestamp::DATE AS date, count(*) AS n_readings,
               avg(calibrated_value) AS daily_avg
        FROM {usable(source)} GROUP BY ALL"""


def expected_hours(source: str, last_hour: int = 0) -> str:
    """A list of the hours from the first midnight of a source through ``last_hour`` o'clock on its last day."""
    first = "min(timestamp)::DATE::TIMESTAMP"
    last = f"max(timestamp)::DATE + INTERVAL {last_hour} HOUR"
    return f"(SELECT generate_series({first}, {last}, INTERVAL 1 HOUR) FROM {source})"


def missing_hours(source: str = "readings", last_hour: int = 0) -> str:
    """Every sensor and expected hour without a reading. A null sensor covers no hour."""
    return f"""(
        SELECT sensor_id, unnest({expected_hours(source, last_hour)}) AS hour_start
        FROM (SELECT DISTINCT sensor_id FROM {source})
        EXCEPT
        SELECT sensor_id, date_trunc('hour', timestamp) FROM {source} WHERE sensor_id IS NOT NULL
    )"""


def r2(label: str, prediction: str, condition: str = "true") -> str:
    """An aggregate for R2 over the rows that meet a condition."""
    only = f"FILTER ({condition})"
    return f"""CASE
        WHEN count(*) {only} < 2 THEN NULL
        WHEN min({label}) {only} = max({label}) {only} THEN (bool_and({label} = {prediction}) {only})::DOUBLE
        ELSE 1 - avg(pow({label} - ({prediction}), 2)) {only} / var_pop({label}) {only} END"""


# Submissions with their time as ``written`` and its ``utc_offset``, each null if it is invalid or absent.
PARSED_SUBMISSIONS = r"""(
    SELECT * EXCLUDE (parts), try_cast(left(parts.clock, 26) AS TIMESTAMP) AS written,
           CASE WHEN parts.zone = 'Z' THEN INTERVAL 0 MINUTE
                WHEN parts.zone <> '' THEN to_minutes(
                    (parts.zone[1] || '1')::INT * (60 * parts.zone[2:3]::INT + right(parts.zone, 2)::INT))
           END AS utc_offset
    FROM (
        SELECT *, regexp_extract(
            trim(timestamp, ' '),
            '^(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?)(Z|[+-](?:[01]\d|2[0-3]):?[0-5]\d)?$',
            ['clock', 'zone']) AS parts
        FROM submissions
    )
)"""
