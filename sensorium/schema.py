"""Schemas of the sensor payload, the flat sensor row and the readings table.

Everything is derived from two lists: the declared metrics (payload name and
flat column, in flat-row order) and the flat row's column order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve declared metrics: payload name -> flat-row column.
DECLARED_METRICS: dict[str, str] = {
    "Temperature": "Temperature",
    "Rain": "Rain",
    "Pressure": "Pressure",
    "Humidity": "Humidity",
    "Visibility": "Visibility",
    "CO": "CO",
    "Sound": "Sound",
    "NO": "NO",
    "NO2": "NO2",
    "Wind Gust": "Wind_Gust",
    "Wind Direction": "Wind_Direction",
    "Wind Speed": "Wind_Speed",
}

# The 22 columns of a flat sensor row, in stored order.
FLAT_COLUMNS: list[str] = [
    "active", "type", "name", "coordinates",
    "Temperature", "Rain", "Pressure", "Humidity", "Visibility", "CO", "Sound", "NO", "NO2",
    "sensor_height", "source_name", "db_name", "document", "webDisplay", "third_party",
    "Wind_Gust", "Wind_Direction", "Wind_Speed",
]

# Sentinel stored for a missing value in a flat row.
MISSING = "no_value"

FLAT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in FLAT_COLUMNS])

HOT_SCHEMA = T.StructType(FLAT_SCHEMA.fields + [T.StructField("generation", T.LongType(), True)])

# A metric body: its meta block and its series, time key -> number text, in written order.
METRIC_SCHEMA = T.StructType([
    T.StructField("meta", T.StructType([
        T.StructField("units", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("theme", T.StringType()),
    ])),
    T.StructField("data", T.MapType(T.StringType(), T.StringType())),
])


def _record_schema(metric_type: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("active", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("geom", T.StructType([
            T.StructField("type", T.StringType()),
            T.StructField("coordinates", T.StringType()),
        ])),
        T.StructField("sensor_height", T.StringType()),
        T.StructField("data", T.MapType(T.StringType(), metric_type)),
        T.StructField("source", T.MapType(T.StringType(), T.StringType())),
    ])


# One sensor record with typed metric bodies. Parsing a record whose metric is not
# an object voids its whole ``data`` map, so such messages are parsed again with
# metric bodies kept as JSON text (RECORD_TEXT_SCHEMA) and each body parsed alone.
RECORD_SCHEMA = _record_schema(METRIC_SCHEMA)
RECORD_TEXT_SCHEMA = _record_schema(T.StringType())

MESSAGE_SCHEMA = T.ArrayType(RECORD_SCHEMA)
MESSAGE_TEXT_SCHEMA = T.ArrayType(RECORD_TEXT_SCHEMA)

READINGS_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("reading_time", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("units", T.StringType()),
    T.StructField("type", T.StringType()),
])

# The raw topic record as dumped or delivered.
MESSAGES_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])

# Identity of one topic message; rows equal in these are redelivered copies.
MESSAGE_ID = ["topic", "topic_partition", "msg_offset"]
