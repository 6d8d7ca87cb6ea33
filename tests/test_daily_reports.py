"""Time out of range, forecasts and site reports against plain computations over the same readings."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sensorlake.contract import UNITS, VALUE_RANGES
from sensorlake.plans import  telemetry

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def rows(spark, small):
    return telemetry.readings(spark, small, keep=("msg_id", "kafka_ts")).collect()


@pytest.fixture(scope="module")
def last_day(spark, small):
    return spark.read.parquet(f"{small}/sensor_messages.parquet").agg(F.to_date(F.max("kafka_ts"))).first()[0]


@pytest.mark.parametrize("reach", [dt.timedelta(hours=1), dt.timedelta(hours=55)])
def test_time_out_of_range(spark, small, rows, monkeypatch, reach):
    # Small buckets, so that a device's readings lie in many of them.
    monkeypatch.setattr(telemetry, "ORDER_BUCKET_ROWS", 20)
    outside = defaultdict(dict)
    for r in rows:
        if math.isfinite(r.value) and r.unit == UNITS[r.device_type]:
            low, high, _ = VALUE_RANGES[r.device_type]
            values = outside[r.device_id, r.device_type]
            values[r.event_time] = values.get(r.event_time, False) or not low <= r.value <= high
    expected = defaultdict(lambda: [0.0, 0.0])
    for key, values in outside.items():
        times = sorted(values)
        for taken, following in zip(times, [*times[1:], dt.datetime.max]):
            start, end = taken, min(taken + reach, following)
            while start < end:
                midnight = dt.datetime.combine(start.date() + DAY, dt.time())
                seconds = (min(end, midnight) - start).total_seconds()
                total = expected[*key, start.date()]
                total[0] += seconds
                total[1] += seconds * values[taken]
                start = midnight
    found = {tuple(r[:3]): r[3:] for r in telemetry.time_out_of_range(spark, small, reach).collect()}
    assert found.keys() == expected.keys() and any(b for _, b in expected.values())
    for key, total in expected.items():
        assert found[key] == pytest.approx(tuple(total))


def _expected_reports(rows, places, until):
    entering = defaultdict(lambda: defaultdict(list))
    for r in rows:
        night = max(r.event_date, r.kafka_ts.date()) + DAY
        if r.device_id in places and night <= until:
            entering[places[r.device_id], r.device_type, r.event_date][night].append(r.value)
    expected = {}
    for group, nights in entering.items():
        so_far = []
        for revision, night in enumerate(sorted(nights), 1):
            so_far += nights[night]
            usable = [v for v in so_far if math.isfinite(v)]
            mean = pytest.approx(sum(usable) / len(usable)) if usable else None
            expected[*group, night] = (revision, len(nights[night]), len(so_far), mean)
    return expected
