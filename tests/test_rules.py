"""The three validity definitions: ingestion gate, record rules, producer contract."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from sensorlake.functions.checks import gate, iso_ok, record_errors, unit_ok
from sensorlake.operators.messages import parse_text, with_contract_errors, with_field_drift
from sensorlake.plans import messages as jobs

# A made-up reading used as the base of the test payloads.
BASE = {
    "device_id": "kiln-07",
    "device_type": "temperature",
    "timestamp": "2026-04-17T06:42:10+00:00",
    "value": 31.75,
    "unit": "°C",
    "status": "OK",
}


def _variant(**changes):
    doc = dict(BASE)
    for key, value in changes.items():
        if value is KeyError:
            doc.pop(key)
        else:
            doc[key] = value
    return json.dumps(doc)


def _check_all(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, raw_json string")
    checked = with_field_drift(with_contract_errors(parse_text(df))).select(
        "id",
        gate().alias("accepted"),
        record_errors().alias("record"),
        F.col("contract_errors").alias("contract"),
        "missing",
        "extra",
    )
    return {r["id"]: r for r in checked.collect()}


# Payloads made up for the test; several are deliberately corrupted.
CASES = [
    # (payload, accepted, record errors, contract errors)
    (_variant(), True, [], []),
    (_variant(value=None), False, ["value"], ["value"]),
    (_variant(status="FAULTY"), False, ["status"], ["status"]),
    (_variant(timestamp="17 April"), False, ["timestamp_format"], ["timestamp_format"]),
    (_variant(device_type="torque", unit="Nm"), False, ["device_type"], ["device_type"]),
    (_variant(device_id=""), False, ["device_id"], ["device_id"]),
    (_variant(status=KeyError), False, ["status"], ["missing_fields", "status"]),
    (_variant(value="31.75"), False, ["value"], ["value"]),
    (_variant(value=True), False, ["value"], ["value"]),
    (_variant(unit=None), False, ["unit_required"], ["unit_mismatch"]),
    (_variant(unit="K"), True, ["unit_mismatch"], ["unit_mismatch"]),
    (_variant(unit=""), True, ["unit_required"], ["unit_mismatch"]),
    (_variant(unit="℃"), True, ["unit_mismatch"], ["unit_mismatch"]),
    (_variant(firmware="1.0"), True, [], ["extra_fields"]),
    (_variant(timestamp="2024"), True, ["timestamp_format"], ["timestamp_format"]),
    (_variant(device_id=7), True, [], ["device_id"]),
    (_variant(timestamp="2025-01-01T00:00:00-05:00"), True, [], []),
    (_variant(status=" OK "), False, ["status"], ["status"]),
    (_variant(status="ok"), False, ["status"], ["status"]),
    (_variant(device_type="Temperature"), False, ["device_type"], ["device_type"]),
    (_variant()[:20], False, list(("device_id", "device_type", "timestamp_required", "value", "unit_required", "status")), ["malformed_json"]),
    (None, False, ["device_id", "device_type", "timestamp_required", "value", "unit_required", "status"], ["malformed_json"]),
    (_variant() + " }garbage", True, [], ["malformed_json"]),
    (_variant() + "\n", True, [], []),
    ("[" + _variant() + "]", False, ["device_id", "device_type", "timestamp_required", "value", "unit_required", "status"], ["malformed_json"]),
    (_variant().replace('"', "'"), True, [], ["malformed_json"]),
    (_variant().replace('"status": "OK"', '"status": "OK", "status": "WARN"'), True, [], ["malformed_json"]),
    (_variant().replace("31.75", "NaN"), True, [], ["malformed_json"]),
]


@pytest.mark.parametrize("index", range(len(CASES)))
def test_rule_codes(spark, index):
    payload, accepted, record, contract = CASES[index]
    row = _check_all(spark, [payload])[0]
    assert row["accepted"] is accepted
    assert row["record"] == record
    assert row["contract"] == contract


def test_field_drift_lists_sorted_keys(spark):
    rows = _check_all(
        spark,
        [_variant(status=KeyError, unit=KeyError, zeta=1, alpha=None), _variant()[:10], _variant()],
    )
    assert rows[0]["missing"] == ["status", "unit"]
    assert rows[0]["extra"] == ["alpha", "zeta"]
    assert rows[1]["missing"] is None and rows[1]["extra"] is None
    assert rows[2]["missing"] == [] and rows[2]["extra"] == []


@pytest.mark.parametrize(
    "text, ok",
    [
        ("2025-01-01", True),
        ("2025-01-01T10:15", True),
        ("2025-01-01 10:15:30.5Z", True),
        ("2025-01-01T10:15:30+05:30", True),
        ("2025-01-01T10:15:30\n", False),
        (" 2025-01-01", False),
        ("2025", False),
        ("2025-02-30", False),
        ("2025-01-01T25:00:00", False),
        ("", False),
        (None, False),
    ],
)
def test_iso_ok(spark, text, ok):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(iso_ok("t")).first()[0] is ok


@pytest.mark.parametrize(
    "device_type, unit, ok",
    [
        ("temperature", "°C", True),
        ("temperature", "℃", False),
        ("temperature", None, False),
        ("co2", "ppm", True),
        ("co2", "PPM", False),
        ("pressure", "bar", True),
        (None, None, True),
    ],
)
def test_unit_ok(spark, device_type, unit, ok):
    df = spark.createDataFrame([(device_type, unit)], "t string, u string")
    assert df.select(unit_ok("t", "u")).first()[0] is ok


def test_rules_nest_on_the_landed_topic(spark, small):
    gate_rows = jobs.validity_gate(spark, small)
    valid = jobs.valid_records(spark, small)
    contract = jobs.contract_errors(spark, small)
    joined = gate_rows.join(valid, "msg_id").join(contract, "msg_id")
    counts = joined.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("accepted").isNull() | F.col("valid").isNull()).alias("nulls"),
        F.count_if(F.col("valid") & ~F.col("accepted")).alias("valid_not_accepted"),
        F.count_if((F.size("errors") == 0) & ~F.col("valid")).alias("contract_not_valid"),
    ).first()
    assert counts["n"] == spark.read.parquet(f"{small}/sensor_messages.parquet").count()
    assert counts["nulls"] == 0
    assert counts["valid_not_accepted"] == 0
    assert counts["contract_not_valid"] == 0


def test_invalid_utf8_is_rejected_everywhere(spark):
    # made-up payload: valid except for a stray byte inside an extra field
    good = json.dumps({**BASE, "note": "ab"}).encode()
    broken = good.replace(b'"ab"', b'"a\xffb"')
    df = spark.createDataFrame([(1, bytearray(broken))], "id long, value binary")
    from sensorlake.operators.messages import parse_messages

    checked = with_contract_errors(parse_messages(df)).select(
        gate().alias("accepted"), "contract_errors", "device_id"
    ).first()
    assert checked["accepted"] is False
    assert checked["contract_errors"] == ["malformed_json"]
    assert checked["device_id"] is None
