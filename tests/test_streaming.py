"""Streaming ingestion: exact split into two tables, restarts, checkpoint ownership."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from sensorlake.contract import MESSAGE_SCHEMA
from sensorlake.sources.tables import message_stream, read_dead_letters, read_readings
from sensorlake.streaming.ingest import (
    claim_checkpoint,
    IngestionPaths,
    await_all,
    check_paths,
    run_to_end,
    start_ingestion,
)

# A made-up reading; the tests also land deliberately broken payloads.
GOOD = {
    "device_id": "s1",
    "device_type": "humidity",
    "timestamp": "2026-03-01T10:00:00Z",
    "value": 50.5,
    "unit": "%",
    "status": "OK",
}


def _land(spark, folder, payloads, first_id):
    rows = [
        (first_id + i, "t", 0, first_id + i, None, None, None if p is None else bytearray(p.encode()))
        for i, p in enumerate(payloads)
    ]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumn(
        "kafka_ts", F.lit("2026-03-01 11:00:00").cast("timestamp")
    )
    df.coalesce(1).write.mode("append").parquet(folder)


def _run(spark, landing, paths):
    await_all(start_ingestion(message_stream(spark, landing, 1), paths, run_to_end()))


def test_split_restart_and_resume(spark, scratch):
    landing = f"{scratch}/landing"
    paths = IngestionPaths.under(f"{scratch}/tables")
    first = [json.dumps(GOOD), json.dumps(GOOD), json.dumps({**GOOD, "status": "BAD"}), None, "", "{"]
    _land(spark, landing, first, 0)
    _run(spark, landing, paths)
    readings = read_readings(spark, paths.readings)
    dead = read_dead_letters(spark, paths.dead_letters)
    assert readings.count() == 2
    assert dead.count() == 4
    assert dead.where(F.col("raw_json").isNull()).count() == 1
    assert dead.select(F.countDistinct("rejected_at")).first()[0] == 1
    assert dead.where(F.col("reason") != "schema_validation_failed").count() == 0
    assert readings.columns == [
        "device_id", "device_type", "value", "unit", "status", "event_time", "event_date",
    ]

    # A restart with no new input adds nothing.
    _run(spark, landing, paths)
    assert read_readings(spark, paths.readings).count() == 2
    assert read_dead_letters(spark, paths.dead_letters).count() == 4

    # New input: only it is added.
    _land(spark, landing, [json.dumps({**GOOD, "device_id": "s2"}), "x"], 100)
    _run(spark, landing, paths)
    assert read_readings(spark, paths.readings).count() == 3
    assert read_dead_letters(spark, paths.dead_letters).count() == 5

    # The partitioned layout prunes to the asked partition.
    pruned = read_readings(spark, paths.readings).where(F.col("event_date") == "2026-03-01")
    assert "PartitionFilters: [isnotnull(event_date" in pruned._jdf.queryExecution().executedPlan().toString()


def test_checkpoint_belongs_to_its_output(spark, scratch):
    landing = f"{scratch}/landing"
    _land(spark, landing, [json.dumps(GOOD)], 0)
    paths = IngestionPaths.under(f"{scratch}/a")
    _run(spark, landing, paths)
    other = IngestionPaths(
        readings=f"{scratch}/b/readings",
        readings_checkpoint=paths.readings_checkpoint,
        dead_letters=f"{scratch}/b/dead",
        dead_letters_checkpoint=f"{scratch}/b/_dead_ck",
    )
    with pytest.raises(ValueError, match="belongs to output"):
        start_ingestion(message_stream(spark, landing), other, run_to_end())


def test_a_new_checkpoint_over_a_written_table_is_refused(spark, scratch):
    table = os.path.join(scratch, "table")
    os.makedirs(os.path.join(table, "_spark_metadata"))
    with pytest.raises(ValueError, match="another checkpoint"):
        claim_checkpoint(spark, os.path.join(scratch, "fresh"), table)


def test_overlapping_paths_are_refused():
    with pytest.raises(ValueError, match="overlaps"):
        check_paths(IngestionPaths("/x/t", "/x/t/_ck", "/x/d", "/x/d_ck"))


def test_stream_equals_batch(spark, small):
    from sensorlake.plans.ingestion import batch_ingest_readings, stream_ingest_readings

    stream = stream_ingest_readings(spark, small)
    batch = batch_ingest_readings(spark, small)
    assert stream.count() == batch.count()
    assert stream.exceptAll(batch).count() == 0
    assert batch.exceptAll(stream).count() == 0


def test_a_failing_output_stops_the_job_with_an_error(spark, scratch):
    landing = f"{scratch}/landing"
    _land(spark, landing, [json.dumps(GOOD), "bad"], 0)
    paths = IngestionPaths.under(f"{scratch}/tables")
    # A plain file where the dead-letter folder should be makes that output fail
    # after the readings output has started.
    os.makedirs(f"{scratch}/tables", exist_ok=True)
    with open(f"{scratch}/tables/dead_letters", "w") as blocker:
        blocker.write("not a folder")
    with pytest.raises(Exception):
        await_all(start_ingestion(message_stream(spark, landing), paths, run_to_end()))
    assert not spark.streams.active
