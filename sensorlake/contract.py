"""The sensor reading contract: field names, domains, units and table layouts.

Every rule in the library (the ingestion gate, the record rules and the
producer contract) is built from these values, so the three definitions of a
valid reading cannot drift apart.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The five device types, in catalogue order.
DEVICE_TYPES = ("temperature", "humidity", "vibration", "co2", "sound")

# Allowed reading statuses.
STATUSES = ("OK", "WARN", "ALERT")

# The unit each device type reports in (°C is U+00B0 followed by C).
UNITS = {
    "temperature": "°C",
    "humidity": "%",
    "vibration": "g",
    "co2": "ppm",
    "sound": "dB",
}

# Normal value range per device type: (low, high, decimals), bounds inclusive.
VALUE_RANGES = {
    "temperature": (18.0, 30.0, 2),
    "humidity": (40.0, 70.0, 2),
    "vibration": (0.0, 1.0, 3),
    "co2": (400.0, 1200.0, 0),
    "sound": (30.0, 90.0, 0),
}

# The six keys of a reading payload, in producer order.
PAYLOAD_KEYS = ("device_id", "device_type", "timestamp", "value", "unit", "status")

# Parse schema for payloads.  `value` is read as a variant so that a quoted
# number can be told apart from a JSON number (a quoted number is not a value).
PAYLOAD_PARSE_SCHEMA = (
    "device_id string, device_type string, timestamp string, "
    "value variant, unit string, status string"
)

# Columns of the readings table, in table order, and its partition columns.
READINGS_COLUMNS = (
    "device_id",
    "device_type",
    "value",
    "unit",
    "status",
    "event_time",
    "event_date",
)
READINGS_PARTITIONS = ("event_date", "device_type")

READINGS_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("device_type", T.StringType()),
    ]
)

# Columns of the dead-letter table and its partition column.
DEAD_LETTER_COLUMNS = ("raw_json", "rejected_at", "reason", "rejected_date")
DEAD_LETTER_PARTITIONS = ("rejected_date",)
DEAD_LETTER_REASON = "schema_validation_failed"

DEAD_LETTER_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("raw_json", T.StringType()),
        T.StructField("rejected_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("rejected_date", T.DateType()),
    ]
)

# Payload fields beyond the reading schema, one row each.
NEW_FIELDS_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("field", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("event_date", T.DateType()),
    ]
)

# Landed topic layout: one row per delivered message.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Error codes of the record rules, in report order.
RECORD_RULE_CODES = (
    "device_id",
    "device_type",
    "timestamp_required",
    "timestamp_format",
    "value",
    "unit_required",
    "unit_mismatch",
    "status",
)

# Error codes of the producer contract, in report order.
CONTRACT_RULE_CODES = (
    "malformed_json",
    "missing_fields",
    "extra_fields",
    "device_id",
    "device_type",
    "timestamp_format",
    "value",
    "unit_mismatch",
    "status",
)

# Strict ISO 8601 date or date-time: date, optional T or space with hh:mm,
# optional :ss and fraction, optional Z or +hh:mm.  \z so that a trailing
# newline does not match.
ISO_8601_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?\z"
)

# Timestamp texts the ingestion reads as instants: the ISO forms above plus a
# year or a year-month alone, after outer white space is removed.
READABLE_TIME_PATTERN = (
    r"^\d{4}(-\d{2}(-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?)?)?\z"
)
