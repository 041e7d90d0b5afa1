"""Record layouts, generated from one ordered field list.

An hourly observation has 21 fields in a fixed wire order. The same list
produces the JSON wire schema (times as text), the staging schema (times
parsed, ``key`` in front), the warehouse schema (64-bit integers, zone-less
times) and the archive response schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Kinds of observation fields.
UTC_TIME = "utc_time"      # an instant; text 'yyyy-MM-dd HH:mm:ss+00:00' on the wire
LOCAL_TIME = "local_time"  # a zone-less local clock; text 'yyyy-MM-dd HH:mm:ss'
DOUBLE = "double"
INT = "int"
STRING = "string"

# The 21 observation fields in wire order, with their kinds.
OBSERVATION_FIELDS: list[tuple[str, str]] = [
    ("date_UTC", UTC_TIME),
    ("temperature_2m", DOUBLE),
    ("relative_humidity_2m", DOUBLE),
    ("dew_point_2m", DOUBLE),
    ("apparent_temperature", DOUBLE),
    ("precipitation", DOUBLE),
    ("weather_code", INT),
    ("wind_speed_10m", DOUBLE),
    ("wind_speed_100m", DOUBLE),
    ("wind_direction_10m", DOUBLE),
    ("wind_direction_100m", DOUBLE),
    ("is_day", INT),
    ("sunshine_duration", DOUBLE),
    ("location_id", INT),
    ("latitude", DOUBLE),
    ("longitude", DOUBLE),
    ("elevation", DOUBLE),
    ("city", STRING),
    ("timezone", STRING),
    ("UtcOffsetSeconds", INT),
    ("date", LOCAL_TIME),
]

OBSERVATION_NAMES: list[str] = [name for name, _ in OBSERVATION_FIELDS]
FIELD_KIND: dict[str, str] = dict(OBSERVATION_FIELDS)

# The 12 hourly variables requested from the archive, in the order the
# response arrays follow (the same order as in the wire record).
HOURLY_VARIABLES: list[str] = [
    "temperature_2m",
    "relative_humidity_2m",
    "dew_point_2m",
    "apparent_temperature",
    "precipitation",
    "weather_code",
    "wind_speed_10m",
    "wind_speed_100m",
    "wind_direction_10m",
    "wind_direction_100m",
    "is_day",
    "sunshine_duration",
]

# Hourly variables that arrive as floats but are integer codes.
CODE_VARIABLES: list[str] = ["weather_code", "is_day"]

# Measured readings (double-valued hourly variables); NaN marks a missing one.
READING_COLUMNS: list[str] = [v for v in HOURLY_VARIABLES if v not in CODE_VARIABLES]

DOUBLE_FIELDS = [n for n, k in OBSERVATION_FIELDS if k == DOUBLE]
INT_FIELDS = [n for n, k in OBSERVATION_FIELDS if k == INT]
STRING_FIELDS = [n for n, k in OBSERVATION_FIELDS if k == STRING]

# Dimension columns and daily measures of the dashboard models.
DIMENSION_COLUMNS = ["location_id", "latitude", "longitude", "elevation", "city", "timezone"]
DAILY_MEASURES = [
    "MaxTemperature",
    "MinTemperature",
    "MaxApparentTemperature",
    "MinApparentTemperature",
    "AccumPrecipitation",
]


def _spark_type(kind: str, stage: str) -> T.DataType:
    if kind == DOUBLE:
        return T.DoubleType()
    if kind == STRING:
        return T.StringType()
    if kind == INT:
        return T.LongType() if stage == "warehouse" else T.IntegerType()
    if stage == "wire":
        return T.StringType()
    if kind == UTC_TIME:
        return T.TimestampNTZType() if stage == "warehouse" else T.TimestampType()
    return T.TimestampNTZType()


def observation_schema(stage: str = "staging") -> T.StructType:
    """The 21 observation fields for ``stage`` in ('wire', 'staging', 'warehouse')."""
    return T.StructType([T.StructField(n, _spark_type(k, stage), True) for n, k in OBSERVATION_FIELDS])


def staging_schema() -> T.StructType:
    """``key`` as text, then the 21 fields with both times parsed."""
    return T.StructType([T.StructField("key", T.StringType(), True)] + observation_schema("staging").fields)


def warehouse_schema() -> T.StructType:
    """``key`` and integers as 64-bit, both times zone-less (UTC clock and local clock)."""
    return T.StructType([T.StructField("key", T.LongType(), True)] + observation_schema("warehouse").fields)


STAGING_COLUMNS = ["key"] + OBSERVATION_NAMES

# One landed archive response per row.
RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType(), True),
    T.StructField("request_id", T.LongType(), True),
    T.StructField("location_id", T.IntegerType(), True),
    T.StructField("latitude", T.DoubleType(), True),
    T.StructField("longitude", T.DoubleType(), True),
    T.StructField("elevation", T.DoubleType(), True),
    T.StructField("timezone", T.BinaryType(), True),
    T.StructField("UtcOffsetSeconds", T.IntegerType(), True),
    T.StructField("hourly", T.StructType([
        T.StructField("time", T.LongType(), True),
        T.StructField("time_end", T.LongType(), True),
        T.StructField("interval", T.IntegerType(), True),
        T.StructField("variables", T.ArrayType(T.ArrayType(T.FloatType(), True), True), True),
    ]), True),
    T.StructField("fetched_at", T.TimestampType(), True),
])

# One archive request per row.
REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("location_id", T.IntegerType(), True),
    T.StructField("place_name", T.StringType(), True),
    T.StructField("latitude", T.DoubleType(), True),
    T.StructField("longitude", T.DoubleType(), True),
    T.StructField("start_date", T.DateType(), True),
    T.StructField("end_date", T.DateType(), True),
    T.StructField("hourly_variables", T.ArrayType(T.StringType(), True), True),
    T.StructField("timezone", T.StringType(), True),
    T.StructField("requested_at", T.TimestampType(), True),
])

# Messages as a topic holds them (the layout a Kafka source produces).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])
