"""Column expressions for the three definitions of a valid reading.

* the ingestion gate: what the readings table stores;
* the record rules: stricter checks on the parsed fields;
* the producer contract: checks on the raw JSON itself (key set, JSON types).

Every check is a never-null boolean or an ordered array of error codes, so a
whole table or stream is validated in one projection.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.contract import (
    DEVICE_TYPES,
    ISO_8601_PATTERN,
    PAYLOAD_KEYS,
    STATUSES,
    UNITS,
)
from sensorlake.functions.parsing import (
    is_json_number,
    is_json_string,
    json_text,
    strict_object,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _true(cond: Column) -> Column:
    """A condition with null read as false."""
    return F.coalesce(cond, F.lit(False))


def known_type(device_type: Column | str) -> Column:
    return _true(_col(device_type).isin(*DEVICE_TYPES))


def known_status(status: Column | str) -> Column:
    return _true(_col(status).isin(*STATUSES))


def unit_for(device_type: Column | str) -> Column:
    """The unit of a device type; null for unknown types."""
    pairs = chain.from_iterable((F.lit(t), F.lit(u)) for t, u in UNITS.items())
    return F.try_element_at(F.create_map(*pairs), _col(device_type))


def iso_ok(timestamp: Column | str) -> Column:
    """True when the text is a strict ISO 8601 date or date-time of a real instant."""
    ts = _col(timestamp)
    return _true(ts.rlike(ISO_8601_PATTERN) & ts.try_cast("timestamp").isNotNull())


def unit_ok(device_type: Column | str, unit: Column | str) -> Column:
    """True when the unit is its known type's unit; unknown types are not checked."""
    device_type, unit = _col(device_type), _col(unit)
    return F.when(known_type(device_type), _true(unit == unit_for(device_type))).otherwise(
        F.lit(True)
    )


def _nonempty(c: Column) -> Column:
    return _true(c.isNotNull() & (c != F.lit("")))


def gate(
    device_id: Column | str = "device_id",
    device_type: Column | str = "device_type",
    event_time: Column | str = "event_time",
    value: Column | str = "value",
    unit: Column | str = "unit",
    status: Column | str = "status",
) -> Column:
    """The ingestion's acceptance rule; never null."""
    return (
        _nonempty(_col(device_id))
        & known_type(device_type)
        & _true(_col(event_time).isNotNull())
        & _true(_col(value).isNotNull())
        & _true(_col(unit).isNotNull())
        & known_status(status)
    )


def _codes(*pairs: tuple[Column, str]) -> Column:
    """Ordered array of the codes whose condition holds."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for cond, code in pairs]))


def record_errors(
    device_id: Column | str = "device_id",
    device_type: Column | str = "device_type",
    timestamp: Column | str = "timestamp",
    value: Column | str = "value",
    unit: Column | str = "unit",
    status: Column | str = "status",
) -> Column:
    """Record-rule error codes of parsed fields, in rule order; empty when valid."""
    device_id, device_type, timestamp = _col(device_id), _col(device_type), _col(timestamp)
    value, unit, status = _col(value), _col(unit), _col(status)
    ts_missing = ~_nonempty(timestamp)
    unit_missing = ~_nonempty(unit)
    return _codes(
        (~_nonempty(device_id), "device_id"),
        (~known_type(device_type), "device_type"),
        (ts_missing, "timestamp_required"),
        (~ts_missing & ~iso_ok(timestamp), "timestamp_format"),
        (value.isNull(), "value"),
        (unit_missing, "unit_required"),
        (~unit_missing & ~unit_ok(device_type, unit), "unit_mismatch"),
        (~known_status(status), "status"),
    )


def _key_array() -> Column:
    return F.array(*[F.lit(k) for k in PAYLOAD_KEYS])


def field_drift(obj: Column) -> Column:
    """Struct(missing, extra) of contract keys lacking and unexpected keys present.

    ``obj`` is the map from :func:`strict_object`; both arrays are sorted and
    null when the payload is not one JSON object.
    """
    keys = F.map_keys(obj)
    return F.struct(
        F.array_sort(F.array_except(_key_array(), keys)).alias("missing"),
        F.array_sort(F.array_except(keys, _key_array())).alias("extra"),
    )


def contract_errors_of(obj: Column) -> Column:
    """Producer-contract error codes of a payload map, in rule order.

    A payload that is not exactly one JSON object gets ``malformed_json``
    alone.  A missing key also fails its own field's rule.
    """
    drift = field_drift(obj)
    device_id = obj.getItem("device_id")
    device_type = obj.getItem("device_type")
    timestamp = obj.getItem("timestamp")
    value = obj.getItem("value")
    unit = obj.getItem("unit")
    status = obj.getItem("status")
    type_text = json_text(device_type)
    errors = _codes(
        (F.size(drift["missing"]) > 0, "missing_fields"),
        (F.size(drift["extra"]) > 0, "extra_fields"),
        (~_nonempty(json_text(device_id)), "device_id"),
        (~known_type(type_text), "device_type"),
        (~(is_json_string(timestamp) & iso_ok(json_text(timestamp))), "timestamp_format"),
        (~is_json_number(value), "value"),
        (known_type(type_text) & ~_true(json_text(unit) == unit_for(type_text)), "unit_mismatch"),
        (~known_status(json_text(status)), "status"),
    )
    return F.when(obj.isNull(), F.array(F.lit("malformed_json"))).otherwise(errors)


def contract_errors(raw_json: Column | str) -> Column:
    """Producer-contract error codes of payload text; empty when it meets the contract."""
    return contract_errors_of(strict_object(_col(raw_json)))
