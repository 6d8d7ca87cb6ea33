"""Physical plans: no Python evaluation, one JSON parse per message, pruned scans."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from sensorlake.plans import catalogue, messages, telemetry


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        messages.validity_gate,
        messages.record_errors_job,
        messages.contract_errors,
        messages.gate_vs_contract,
        telemetry.hourly_device_stats,
        telemetry.status_changes,
        catalogue.site_daily_summary,
    ],
)
def test_no_python_evaluation(spark, small, job):
    plan = _plan(job(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


@pytest.mark.parametrize("job", [messages.validity_gate, messages.parse_readings, messages.record_errors_job])
def test_one_parse_and_pruned_scan(spark, small, job):
    plan = _plan(job(spark, small))
    assert plan.count("from_json") == 1
    assert "ReadSchema: struct<msg_id:bigint,value:binary>" in plan


def test_contract_parse_is_not_copied(spark, small):
    plan = _plan(messages.gate_vs_contract(spark, small))
    assert plan.count("parseJson") == 1


def test_routing_adds_no_shuffle(spark, small):
    from sensorlake.operators.messages import (
        accepted_rows,
        dead_letter_table,
        parse_messages,
        readings_table,
        rejected_rows,
    )

    landed = spark.read.parquet(f"{small}/sensor_messages.parquet").select("value")
    parsed = parse_messages(landed)
    for df in (readings_table(accepted_rows(parsed)), dead_letter_table(rejected_rows(parsed))):
        plan = _plan(df)
        assert "Exchange" not in plan
        assert plan.count("from_json") == 1


@pytest.fixture(scope="module")
def many_messages(spark, tmp_path_factory) -> str:
    """A topic of 20,000 short messages, made up for these tests."""
    base = str(tmp_path_factory.mktemp("many"))
    at = F.timestamp_seconds(F.lit(1_775_000_000) + F.col("id"))
    payload = F.to_json(F.struct(
        F.format_string("device-%d", F.col("id") % 50).alias("device_id"),
        F.lit("humidity").alias("device_type"),
        F.date_format(at, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("timestamp"),
        (F.col("id") % 97).cast("double").alias("value"),
        F.lit("%").alias("unit"),
        F.lit("OK").alias("status"),
    ))
    rows = spark.range(20_000).select(F.col("id").alias("msg_id"), at.alias("kafka_ts"), payload.cast("binary").alias("value"))
    rows.write.parquet(f"{base}/sensor_messages.parquet")
    return base


@pytest.mark.parametrize("job", [telemetry.device_clock_drift, telemetry.ingest_lag_by_hour, telemetry.reading_zscore_anomalies])
def test_stored_rows_are_not_broadcast_beyond_the_threshold(spark, many_messages, job):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100KB")
    try:
        plan = _plan(job(spark, many_messages))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan
    for join in plan.split("BroadcastHashJoin")[1:]:
        assert "BuildLeft" not in join.splitlines()[0]
