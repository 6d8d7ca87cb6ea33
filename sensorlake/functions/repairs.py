"""Repairs of rejected payload fields whose meaning is clear."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.contract import DEVICE_TYPES, STATUSES
from sensorlake.functions.checks import gate, known_status, known_type, unit_for
from sensorlake.functions.parsing import event_date, event_time, is_json_string, json_number, parse_payload

# A JSON number that makes up a whole text.
NUMBER_TEXT = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
MILLISECONDS = r"\A[0-9]{13}\z"


def _valid_form(text: Column, valid: tuple[str, ...]) -> Column:
    """The valid value that a text equals but for spaces around it and the case of A to Z."""
    plain = F.translate(F.btrim(text, F.lit(" ")), ascii_uppercase, ascii_lowercase)
    found = F.lit(None).cast("string")
    for value in valid:
        found = F.when(plain == value.lower(), value).otherwise(found)
    return found


def repaired_readings(rejected: DataFrame) -> DataFrame:
    """Readings from payload texts that the ingestion rejects, after repair.

    Repairs only fields that fail: ``device_type`` and ``status`` in other case
    or with spaces around, a ``timestamp`` in milliseconds, a quoted number as
    ``value`` and a missing ``unit``.  Adds the readings columns and
    ``repairs``, the keys of the repaired fields in order, to ``raw_json`` and
    the other columns.  Rows that pass as they are, or still fail, are left out.
    """
    keep = rejected.columns
    parsed = rejected.select(*keep, F.inline(F.array(parse_payload("raw_json"))))
    number, text = json_number("value"), F.try_variant_get("value", "$", "string")
    read = parsed.select(
        *keep, "device_id", "device_type", "timestamp", "unit", "status",
        event_time("timestamp").alias("event_time"), number.alias("value"),
        F.when(number.isNull() & is_json_string(F.col("value")) & text.rlike(NUMBER_TEXT), text.try_cast("double")).alias("number"),
    ).where(~gate())
    kind = F.when(known_type("device_type"), F.col("device_type")).otherwise(_valid_form(F.col("device_type"), DEVICE_TYPES))
    fixed = {
        "device_type": F.when(~known_type("device_type"), kind),
        "status": F.when(~known_status("status"), _valid_form(F.col("status"), STATUSES)),
        "timestamp": F.when(
            F.col("event_time").isNull() & F.col("timestamp").rlike(MILLISECONDS),
            F.timestamp_millis(F.col("timestamp").try_cast("long")),
        ),
        "unit": F.when(F.col("unit").isNull(), unit_for(kind)),
        "value": F.col("number"),
    }
    result = read.select(
        *keep, "device_id",
        F.coalesce(fixed["device_type"], "device_type").alias("device_type"),
        F.coalesce("value", "number").alias("value"),
        F.coalesce("unit", fixed["unit"]).alias("unit"),
        F.coalesce(fixed["status"], "status").alias("status"),
        F.coalesce("event_time", fixed["timestamp"]).alias("event_time"),
        F.array_compact(F.array(*[F.when(fixed[key].isNotNull(), F.lit(key)) for key in sorted(fixed)])).alias("repairs"),
    )
    return result.where(gate()).select(
        *keep, "device_id", "device_type", "value", "unit", "status", "event_time", event_date("event_time").alias("event_date"), "repairs"
    )
