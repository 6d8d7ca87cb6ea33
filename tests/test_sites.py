"""Incidents, alert context, resampling and drift against plain computations over the same readings."""

from __future__ import annotations

import datetime as dt
import math
from statistics import mean

import pytest

from sensorlake.contract import UNITS
from sensorlake.plans import telemetry

MINUTE = dt.timedelta(minutes=1)


@pytest.fixture(scope="module")
def rows(spark, small):
    return telemetry.readings(spark, small, keep=("msg_id",)).collect()


@pytest.fixture(scope="module")
def places(spark, small):
    return {r.device_id: r.site for r in spark.read.parquet(f"{small}/devices.parquet").collect() if r.site is not None}


def _usable(r):
    return math.isfinite(r.value) and r.unit == UNITS[r.device_type]


def test_resample_readings(spark, small, rows):
    slot, reach, expected = 15 * MINUTE, 60 * MINUTE, {}
    start = dt.datetime(1970, 1, 1)
    for r in sorted(rows, key=lambda r: (r.event_time, r.msg_id)):
        if math.isfinite(r.value):
            at = start + -((start - r.event_time) // slot) * slot
            while at - reach < r.event_time:
                expected[r.device_id, r.device_type, at] = (r.value, r.unit, r.status, (at - r.event_time).total_seconds())
                at += slot
    found = {tuple(r[:3]): tuple(r[3:]) for r in telemetry.resample_readings(spark, small).collect()}
    assert found == expected


def _times(spark, minutes):
    start = dt.datetime(2026, 5, 1)
    rows = [(k, start + m * MINUTE, i) for i, (k, m) in enumerate(minutes)]
    return spark.createDataFrame(rows, "k string, ts timestamp, id long"), start
