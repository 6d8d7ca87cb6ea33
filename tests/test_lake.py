"""Curated tables, storage tiers, saved dead letters and error sentences."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from sensorlake.contract import READINGS_TABLE_SCHEMA
from sensorlake.functions.repairs import repaired_readings
from sensorlake.plans import telemetry
from sensorlake.plans.messages import contract_error_texts_job, contract_errors, record_error_texts_job, record_errors_job

# A made-up reading; the tests damage copies of it.
GOOD = {"device_id": "d-1", "device_type": "co2", "timestamp": "2026-03-04T05:06:07Z", "value": 7.5, "unit": "ppm", "status": "OK"}


def _plain(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.fixture(scope="module")
def rows(spark, small):
    return telemetry.readings(spark, small, keep=()).collect()


def test_repairs(spark):
    cases = [
        ({"status": " warn "}, ["status"], {"status": "WARN"}),
        ({"device_type": "CO2", "unit": None}, ["device_type", "unit"], {"device_type": "co2", "unit": "ppm"}),
        ({"timestamp": "1772600767000"}, ["timestamp"], {"event_time": dt.datetime(2026, 3, 4, 5, 6, 7)}),
        ({"timestamp": 1772600767000, "value": "-1.5e2"}, ["timestamp", "value"], {"value": -150.0}),
        # A wrong unit passes the gate, so it is not touched.
        ({"unit": "℃", "value": "8"}, ["value"], {"unit": "℃", "value": 8.0}),
        ({}, None, None), ({"status": "\tok"}, None, None), ({"status": "OK"}, None, None), ({"value": "08"}, None, None),
        ({"value": " 8"}, None, None), ({"value": True}, None, None), ({"timestamp": " 1772600767000"}, None, None),
        ({"device_id": "", "status": "ok"}, None, None),
    ]
    texts = [(i, json.dumps({**GOOD, **change})) for i, (change, _, _) in enumerate(cases)] + [(99, None), (98, "{")]
    found = {r.i: r for r in repaired_readings(spark.createDataFrame(texts, "i long, raw_json string")).collect()}
    assert sorted(found) == [i for i, (_, repairs, _) in enumerate(cases) if repairs]
    for i, r in found.items():
        assert r.repairs == cases[i][1]
        assert {k: r[k] for k in cases[i][2]} == cases[i][2]
