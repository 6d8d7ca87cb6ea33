"""Jobs over the landed tables, checked against brute-force pandas versions,
round trips, error bounds or held-out accuracy."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensorlake.functions.checks import record_errors
from sensorlake.operators.messages import parse_text
from sensorlake.plans import catalogue, generation, messages, sketches, telemetry


@pytest.fixture(scope="module")
def accepted(spark, small) -> pd.DataFrame:
    rows = telemetry.readings(spark, small, keep=("msg_id", "kafka_ts"))
    return rows.toPandas()


def _ordered(accepted):
    return accepted.sort_values(["device_id", "event_time", "msg_id"])


def test_status_changes(spark, small, accepted):
    got = telemetry.status_changes(spark, small).toPandas()
    df = _ordered(accepted)
    df["prev"] = df.groupby("device_id")["status"].shift()
    expected = df[df["prev"].notna() & (df["prev"] != df["status"])]
    assert sorted(got["msg_id"]) == sorted(expected["msg_id"])
    merged = got.merge(expected, on="msg_id")
    assert (merged["from_status"] == merged["prev"]).all()


def test_alert_episodes(spark, small, accepted):
    got = telemetry.alert_episodes(spark, small).toPandas()
    expected = []
    for device, rows in _ordered(accepted).groupby("device_id"):
        run = []
        for r in list(rows.itertuples()) + [None]:
            if r is not None and r.status == "ALERT":
                run.append(r)
                continue
            if run:
                expected.append((device, run[0].msg_id, len(run), run[-1].event_time))
            run = []
    assert len(got) == len(expected)
    got_keyed = {(r.device_id, r.first_msg_id): (r.readings, r.end_time) for r in got.itertuples()}
    for device, first, n, end in expected:
        assert got_keyed[(device, first)] == (n, end)


def test_device_outages(spark, small, accepted):
    got = telemetry.device_outages(spark, small).toPandas()
    times = accepted[["device_id", "event_time"]].drop_duplicates().sort_values(["device_id", "event_time"])
    times["prev"] = times.groupby("device_id")["event_time"].shift()
    gaps = times[(times["event_time"] - times["prev"]) > pd.Timedelta(hours=6)]
    assert len(got) == len(gaps)
    assert set(zip(got.device_id, got.gap_end)) == set(zip(gaps.device_id, gaps.event_time))


def test_ingest_lag_nearest_rank(spark, small, accepted):
    got = telemetry.ingest_lag_by_hour(spark, small).toPandas().set_index("hour")
    df = accepted.copy()
    df["lag"] = (df["kafka_ts"] - df["event_time"]).dt.total_seconds()
    df["hour"] = df["kafka_ts"].dt.floor("h")
    for hour, rows in df.groupby("hour"):
        lags = np.sort(rows["lag"].to_numpy())
        for name, p in (("p50_lag", 0.5), ("p95_lag", 0.95)):
            assert got.loc[hour, name] == pytest.approx(lags[math.ceil(p * len(lags)) - 1], abs=1e-6)
        assert got.loc[hour, "messages"] == len(lags)


def test_top_devices_and_last_seen(spark, small, accepted):
    top = telemetry.top_devices_by_rows(spark, small).toPandas()
    counts = accepted.groupby("device_id").size().reset_index(name="n")
    counts = counts.sort_values(["n", "device_id"], ascending=[False, True]).head(10)
    assert list(top["device_id"]) == list(counts["device_id"])
    assert list(top["rank"]) == list(range(1, 11))
    seen = catalogue.device_last_seen(spark, small).toPandas().set_index("device_id")
    devices = spark.read.parquet(f"{small}/devices.parquet").count()
    assert len(seen) == devices
    per = accepted.groupby("device_id").size()
    for device, n in per.items():
        if device in seen.index:
            assert seen.loc[device, "readings"] == n


def test_distinct_device_estimates(spark, small, accepted):
    got = sketches.approx_distinct_devices_per_day(spark, small).toPandas().set_index("event_date")
    exact = accepted.groupby("event_date")["device_id"].nunique()
    for day, n in exact.items():
        est = got.loc[day, "devices_est"]
        if n < 100:
            assert est == n
        else:
            assert abs(est - n) <= 0.05 * n


def test_heavy_devices_bounds(spark, small, accepted):
    got = sketches.approx_heavy_devices(spark, small).toPandas().set_index("device_id")
    counts = accepted.groupby("device_id").size()
    total = counts.sum()
    for device, n in counts.items():
        if n >= 0.01 * total:
            assert device in got.index
        if n < 0.005 * total:
            assert device not in got.index
    for device, row in got.iterrows():
        assert abs(row["readings_est"] - counts[device]) <= 0.001 * total


def test_quantile_rank_bounds(spark, small, accepted):
    got = sketches.approx_value_quantiles_by_type(spark, small).toPandas().set_index("device_type")
    finite = accepted[np.isfinite(accepted["value"])]
    for device_type, rows in finite.groupby("device_type"):
        values = rows["value"].to_numpy()
        assert got.loc[device_type, "finite_readings"] == len(values)
        for name, p in (("q05", 0.05), ("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q95", 0.95)):
            q = got.loc[device_type, name]
            assert q in set(values)
            # With tied values the rank of q is a range; p must fall within it,
            # give or take 0.01.
            assert (values < q).mean() - 0.01 <= p <= (values <= q).mean() + 0.01


def test_generated_readings_are_valid_and_stable(spark, small):
    a = generation.generate_readings(spark, small, n=2000, seed=5)
    errors = a.select(record_errors().alias("e")).where(F.size("e") > 0).count()
    assert errors == 0
    b = generation.generate_readings(spark, small, n=2000, seed=5).repartition(7)
    assert a.exceptAll(b).count() == 0 and a.count() == 2000


def test_encode_round_trip(spark, small):
    encoded = messages.encode_json(spark, small)
    back = parse_text(encoded.select("msg_id", F.col("payload").cast("string").alias("raw_json")))
    original = messages.parse_readings(spark, small)
    fields = ["msg_id", "device_id", "device_type", "timestamp", "value", "unit", "status"]
    joined = back.select(*fields).exceptAll(original.join(encoded.select("msg_id"), "msg_id").select(*fields))
    assert joined.count() == 0
