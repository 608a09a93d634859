"""The five-column readings schema used as input by every job."""

from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

READING_SCHEMA = StructType(
    [
        StructField("sensor_id", StringType()),
        StructField("timestamp", TimestampNTZType()),
        StructField("reading_type", StringType()),
        StructField("value", DoubleType()),
        StructField("battery_level", DoubleType()),
    ]
)
READING_COLUMNS = tuple(READING_SCHEMA.names)
READING_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in READING_SCHEMA
)

# Readings plus the UTC arrival time of their source file, as recorded by the receiver.
READING_WITH_ARRIVAL_SCHEMA = StructType(
    [*READING_SCHEMA.fields, StructField("arrived_at", TimestampNTZType())]
)

MEASURE_COLUMNS = ("value", "battery_level")

# A series is one sensor's readings of one type. The measure columns break ties between equal timestamps.
SERIES_KEY = ("sensor_id", "reading_type")
SERIES_DDL = "sensor_id string, reading_type string"
SERIES_ORDER = ("timestamp", *MEASURE_COLUMNS)
