"""Grouped jobs against pandas versions computed from the same accepted readings
and parsed messages."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from sensorlake.contract import VALUE_RANGES
from sensorlake.plans import catalogue, messages, sketches, telemetry
from sensorlake.plans.ingestion import partition_inventory


@pytest.fixture(scope="module")
def accepted(spark, small) -> pd.DataFrame:
    return telemetry.readings(spark, small, keep=("msg_id", "kafka_ts")).toPandas()


@pytest.fixture(scope="module")
def devices(small) -> pd.DataFrame:
    frame = pd.read_parquet(f"{small}/devices.parquet")
    for col in ("installed_at", "retired_at"):
        frame[col] = pd.to_datetime(frame[col], utc=True).dt.tz_localize(None)
    return frame


def _finite(values: pd.Series) -> pd.Series:
    return values.where(np.isfinite(values))


def _close(a, b) -> bool:
    if pd.isna(a) and pd.isna(b):
        return True
    return abs(a - b) <= 1e-9 * max(1.0, abs(b))


def test_hourly_stats(spark, small, accepted):
    got = telemetry.hourly_device_stats(spark, small).toPandas()
    df = accepted.assign(hour=accepted["event_time"].dt.floor("h"), fv=_finite(accepted["value"]))
    exp = df.groupby(["device_id", "device_type", "hour"]).agg(
        readings=("value", "size"), min_value=("fv", "min"), max_value=("fv", "max"), avg_value=("fv", "mean")
    ).reset_index()
    merged = got.merge(exp, on=["device_id", "device_type", "hour"], suffixes=("", "_e"))
    assert len(merged) == len(got) == len(exp)
    assert (merged["readings"] == merged["readings_e"]).all()
    for col in ("min_value", "max_value", "avg_value"):
        assert all(_close(a, b) for a, b in zip(merged[col], merged[col + "_e"]))


def test_daily_rollup(spark, small, accepted):
    got = telemetry.daily_device_rollup(spark, small).toPandas()
    df = accepted.assign(fv=_finite(accepted["value"]))
    exp = df.groupby(["device_id", "device_type", "event_date"]).agg(
        readings=("value", "size"),
        ok=("status", lambda s: (s == "OK").sum()),
        alert=("status", lambda s: (s == "ALERT").sum()),
        stddev_value=("fv", "std"),
    ).reset_index()
    merged = got.merge(exp, on=["device_id", "device_type", "event_date"], suffixes=("", "_e"))
    assert len(merged) == len(got) == len(exp)
    assert (merged["ok"] == merged["ok_e"]).all() and (merged["alert"] == merged["alert_e"]).all()
    assert all(_close(a, b) for a, b in zip(merged["stddev_value"], merged["stddev_value_e"]))


def test_status_shares(spark, small, accepted):
    got = telemetry.status_counts_by_type_day(spark, small).toPandas()
    sums = got.groupby(["event_date", "device_type"])["share"].sum()
    assert np.allclose(sums, 1.0)
    assert got["readings"].sum() == len(accepted)


def test_catalogue_jobs(spark, small, accepted, devices):
    known = set(devices["device_id"])
    unknown = catalogue.unknown_devices(spark, small).toPandas()
    exp = accepted[~accepted["device_id"].isin(known)].groupby("device_id").size()
    assert dict(zip(unknown["device_id"], unknown["readings"])) == exp.to_dict()

    conflicts = catalogue.device_type_conflicts(spark, small).toPandas()
    joined = accepted.merge(devices[["device_id", "device_type"]], on="device_id", suffixes=("", "_cat"))
    exp = joined[joined["device_type"] != joined["device_type_cat"]].groupby(["device_id", "device_type"]).size()
    assert {(r.device_id, r.reported_type): r.readings for r in conflicts.itertuples()} == exp.to_dict()

    retired = catalogue.retired_device_readings(spark, small).toPandas()
    joined = accepted.merge(devices[["device_id", "retired_at"]], on="device_id")
    after = joined[joined["retired_at"].notna() & (joined["event_time"] > joined["retired_at"])]
    assert dict(zip(retired["device_id"], retired["readings_after"])) == after.groupby("device_id").size().to_dict()

    site = catalogue.site_daily_summary(spark, small).toPandas()
    joined = accepted.merge(devices[["device_id", "site"]], on="device_id")
    exp = joined.groupby(["site", "event_date", "device_type"]).agg(
        readings=("value", "size"), devices=("device_id", "nunique")
    )
    got = site.set_index(["site", "event_date", "device_type"])[["readings", "devices"]]
    assert got.sort_index().equals(exp.sort_index().astype(got.dtypes.to_dict()))


def test_silent_devices(spark, small, accepted, devices):
    got = catalogue.silent_devices(spark, small).toPandas()
    end = pd.read_parquet(f"{small}/sensor_messages.parquet", columns=["kafka_ts"])["kafka_ts"].max()
    end = end.tz_convert(None) if end.tzinfo else end
    start = end - pd.Timedelta(hours=24)
    recent = set(accepted[(accepted["event_time"] > start) & (accepted["event_time"] <= end)]["device_id"])
    service = devices[devices["retired_at"].isna() | (devices["retired_at"] > end)]
    expected = set(service["device_id"]) - recent
    assert set(got["device_id"]) == expected


def test_value_band_and_lateness(spark, small, accepted):
    band = telemetry.value_out_of_band(spark, small).toPandas()
    lo = accepted["device_type"].map(lambda t: VALUE_RANGES[t][0])
    hi = accepted["device_type"].map(lambda t: VALUE_RANGES[t][1])
    outside = accepted[~((accepted["value"] >= lo) & (accepted["value"] <= hi))]
    assert sorted(band["msg_id"]) == sorted(outside["msg_id"])
    late = telemetry.late_arrivals(spark, small).toPandas()
    lag = (accepted["kafka_ts"] - accepted["event_time"]).dt.total_seconds()
    assert sorted(late["msg_id"]) == sorted(accepted[lag > 3600]["msg_id"])
    ahead = telemetry.future_timestamps(spark, small).toPandas()
    assert sorted(ahead["msg_id"]) == sorted(accepted[-lag > 300]["msg_id"])


def test_partition_inventory(spark, small, accepted):
    got = partition_inventory(spark, small).toPandas()
    exp = accepted.groupby(["event_date", "device_type"]).agg(
        readings=("value", "size"), devices=("device_id", "nunique")
    )
    got = got.set_index(["event_date", "device_type"])[["readings", "devices"]]
    assert got.sort_index().equals(exp.sort_index().astype(got.dtypes.to_dict()))


@pytest.fixture(scope="module")
def parsed(spark, small) -> pd.DataFrame:
    return messages.parse_readings(spark, small).toPandas()


def test_distinct_payload_estimate(spark, small):
    got = sketches.approx_distinct_payloads(spark, small).first()
    values = pd.read_parquet(f"{small}/sensor_messages.parquet", columns=["value"])["value"]
    exact = values.dropna().map(bytes).nunique()
    assert got["messages"] == len(values)
    assert abs(got["distinct_payloads_est"] - exact) <= 0.03 * exact


def test_clock_drift(spark, small, accepted):
    got = telemetry.device_clock_drift(spark, small).toPandas()
    df = accepted.assign(
        day=accepted["kafka_ts"].dt.date,
        offset=(accepted["event_time"] - accepted["kafka_ts"]).dt.total_seconds(),
    )
    expected = {}
    for (device, day), rows in df.groupby(["device_id", "day"]):
        values = np.sort(rows["offset"].to_numpy())
        expected[(device, day)] = values[int(np.ceil(0.5 * len(values))) - 1]
    assert len(got) == len(expected)
    for r in got.itertuples():
        assert r.offset_seconds == pytest.approx(expected[(r.device_id, r.day)], abs=1e-6)
    first = got.sort_values("day").groupby("device_id").head(1)
    assert first["change_seconds"].isna().all()


def test_site_alert_rollup(spark, small, accepted, devices):
    got = catalogue.site_alert_rollup(spark, small).toPandas()
    joined = accepted.merge(devices[["device_id", "site"]], on="device_id")
    joined["hour"] = joined["event_time"].dt.floor("h")
    exp = joined.groupby(["site", "hour"]).agg(
        readings=("status", "size"),
        alert_readings=("status", lambda s: (s == "ALERT").sum()),
        devices=("device_id", "nunique"),
    )
    in_alert = joined[joined["status"] == "ALERT"].groupby(["site", "hour"])["device_id"].nunique()
    got = got.set_index(["site", "hour"]).sort_index()
    exp = exp.sort_index()
    assert len(got) == len(exp)
    assert (got["readings"].to_numpy() == exp["readings"].to_numpy()).all()
    assert (got["alert_readings"].to_numpy() == exp["alert_readings"].to_numpy()).all()
    assert (got["devices"].to_numpy() == exp["devices"].to_numpy()).all()
    assert (got["devices_in_alert"] == in_alert.reindex(got.index).fillna(0).astype(int)).all()


def test_firmware_drift(spark, small, devices):
    import json as _json

    got = catalogue.device_firmware_drift(spark, small).toPandas()
    raw = pd.read_parquet(f"{small}/sensor_messages.parquet", columns=["value"])["value"].dropna()
    counts = Counter()
    for payload in raw:
        try:
            doc = _json.loads(bytes(payload).decode("utf-8"))
        except (ValueError, UnicodeDecodeError):
            continue
        if isinstance(doc, dict) and isinstance(doc.get("firmware"), str) and isinstance(doc.get("device_id"), str):
            counts[(doc["device_id"], doc["firmware"])] += 1
    catalogue_fw = dict(zip(devices["device_id"], devices["firmware"]))
    expected = {
        k: n for k, n in counts.items() if k[0] in catalogue_fw and catalogue_fw[k[0]] != k[1]
    }
    got_map = {(r.device_id, r.reported_firmware): r.messages for r in got.itertuples()}
    # Python's reader is more lenient than the strict object rule (it takes
    # NaN and repeated keys), so it may see a few more messages.
    assert set(got_map) <= set(expected)
    assert sum(got_map.values()) >= 0.95 * sum(expected.values())
