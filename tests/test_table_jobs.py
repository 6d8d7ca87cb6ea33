"""Ingestion, table-maintenance and streaming-state jobs compared with batch
versions of the same result."""

from __future__ import annotations

import glob
import math

import pytest
from pyspark.sql import functions as F

from sensorlake.contract import READINGS_COLUMNS
from sensorlake.functions.checks import contract_errors
from sensorlake.operators.messages import accepted_rows, parse_messages, parse_text
from sensorlake.plans import generation, ingestion, sketches, telemetry
from sensorlake.sources.tables import kafka_message_stream, read_dead_letters, read_readings, write_kafka


@pytest.fixture(scope="module")
def batch_readings(spark, small):
    return telemetry.readings(spark, small, keep=("msg_id", "kafka_ts")).cache()


def _same_bag(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_reconciliation_accounts_for_every_message(spark, small, batch_readings):
    row = ingestion.ingest_reconciliation(spark, small).first()
    assert row["unaccounted"] == 0
    assert row["readings"] == batch_readings.count()


def test_dead_letters_are_the_complement(spark, small, batch_readings):
    dead = ingestion.stream_dead_letters(spark, small)
    messages = spark.read.parquet(f"{small}/sensor_messages.parquet").count()
    assert dead.count() == messages - batch_readings.count()
    assert dead.select(F.countDistinct("reason")).first()[0] == 1


def test_strict_variants_nest(spark, small):
    gate_rows = ingestion.stream_ingest_readings(spark, small)
    record = ingestion.strict_ingest_record_rules(spark, small)
    contract = ingestion.strict_ingest_contract(spark, small)
    assert record.exceptAll(gate_rows).count() == 0
    assert contract.exceptAll(record).count() == 0
    assert contract.count() < record.count() < gate_rows.count()


def test_compaction_keeps_rows(spark, small):
    paths = ingestion._stream_run(spark, small, "compaction_test")
    before = ingestion.read_readings(spark, paths.readings)
    target = f"{paths.readings}_compacted"
    after = ingestion.compact_partitions(spark, paths.readings, target)
    assert _same_bag(before, after)
    local = target.replace("file:", "")
    for folder in glob.glob(f"{local}/event_date=*/device_type=*"):
        assert len(glob.glob(f"{folder}/*.parquet")) == 1


def test_day_type_reads_one_partition(spark, small, batch_readings):
    got = ingestion.readings_for_day_type(spark, small)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2026-03-02" in plan
    expected = batch_readings.where(
        (F.col("event_date") == "2026-03-02") & (F.col("device_type") == "temperature")
    ).select(*READINGS_COLUMNS)
    assert _same_bag(got, expected)


def test_dedup_resends_keeps_one_per_payload(spark, small):
    got = ingestion.stream_dedup_resends(spark, small)
    msgs = spark.read.parquet(f"{small}/sensor_messages.parquet").select("value")
    distinct = accepted_rows(parse_messages(msgs.distinct()))
    assert got.count() == distinct.count()


def test_keyed_upsert_matches_latest_version(spark, small):
    got = ingestion.readings_keyed_upsert(spark, small).toPandas()
    rows = telemetry.readings(spark, small, keep=("msg_id", "kafka_ts")).toPandas()
    rows = rows.sort_values(["kafka_ts", "msg_id"]).groupby(["device_id", "event_time"]).tail(1)
    assert len(got) == len(rows)
    assert sorted(got["msg_id"]) == sorted(rows["msg_id"])


def test_stream_state_matches_batch(spark, small, batch_readings):
    counts = ingestion.stream_status_counts(spark, small)
    expected = batch_readings.groupBy("device_type", "status").agg(F.count(F.lit(1)).alias("readings"))
    assert _same_bag(counts, expected)
    days = ingestion.stream_daily_active_devices(spark, small).toPandas().set_index("event_date")
    exact = batch_readings.groupBy("event_date").agg(F.countDistinct("device_id").alias("n")).toPandas()
    for row in exact.itertuples():
        assert abs(days.loc[row.event_date, "devices_est"] - row.n) <= 0.05 * row.n


def test_hll_is_exact_for_small_sets(spark):
    df = spark.range(0, 99 * 50).select(
        (F.col("id") % 99).alias("n"), F.concat(F.lit("dx-"), (F.col("id") % 99).cast("string")).alias("d")
    )
    for k in (1, 2, 17, 60, 99):
        sub = df.where(F.col("n") < k)
        est = sub.agg(F.hll_sketch_estimate(F.hll_sketch_agg("d", sketches.DEVICE_SKETCH_LG_K))).first()[0]
        assert est == k


def test_legacy_merge_sources(spark, small):
    got = ingestion.legacy_overlap_merge(spark, small).toPandas()
    keys = ["device_id", "device_type", "event_time", "value", "unit", "status"]
    legacy = ingestion.legacy_rows(spark, small).toPandas()[keys]
    stream = telemetry.readings(spark, small, keep=()).toPandas()[keys]
    for frame in (legacy, stream, got):
        frame["value"] = frame["value"].map(lambda v: "NaN" if isinstance(v, float) and math.isnan(v) else v)
    lk = set(map(tuple, legacy.drop_duplicates().to_numpy()))
    sk = set(map(tuple, stream.drop_duplicates().to_numpy()))
    assert len(got) == len(lk | sk)
    source = {tuple(r[:6]): r[6] for r in got[keys + ["source"]].to_numpy()}
    for key, src in source.items():
        assert src == ("both" if key in lk and key in sk else "legacy" if key in lk else "stream")


def test_published_readings_meet_the_contract(spark, small):
    published = generation.publish_synthetic_readings(spark, small, n=3000, seed=9)
    text = published.select(F.col("value").cast("string").alias("raw_json"))
    assert text.where(F.size(contract_errors("raw_json")) > 0).count() == 0
    assert accepted_rows(parse_text(text)).count() == 3000


def test_synthetic_stream_matches_batch_draws(spark, small, scratch):
    import time

    target, checkpoint = f"{scratch}/published", f"{scratch}/_ck"
    query = generation.start_synthetic_stream(spark, small, target, checkpoint, rows_per_batch=500)
    deadline = time.time() + 120
    while time.time() < deadline and (query.lastProgress is None or query.lastProgress["batchId"] < 2):
        time.sleep(0.5)
    query.stop()
    streamed = spark.read.parquet(target)
    n = streamed.count()
    assert n >= 1000 and n % 500 == 0
    batch = generation.generate_readings(spark, small, n=n, seed=42).select(
        F.col("reading_index").alias("msg_index"),
        F.to_json(F.struct("device_id", "device_type", "timestamp", "unit", "status")).alias("t"),
        "value",
    )
    parsed = parse_text(streamed.select("msg_index", F.col("value").cast("string").alias("raw_json")))
    again = parsed.select(
        "msg_index",
        F.to_json(F.struct("device_id", "device_type", "timestamp", "unit", "status")).alias("t"),
        "value",
    )
    assert _same_bag(batch, again)


def test_jobs_on_the_stored_table(spark, small):
    stored = ingestion.stream_ingest_readings(spark, small)
    for job in (telemetry.readings_dedup, sketches.approx_distinct_devices_per_day):
        assert _same_bag(job(spark, small, stored=stored), job(spark, small))
    # Means may differ in the last bits with the summation order.
    a, b = (
        telemetry.hourly_device_stats(spark, small, **kw).withColumn("avg_value", F.round("avg_value", 9))
        for kw in ({"stored": stored}, {})
    )
    assert _same_bag(a, b)


def test_published_folder_feeds_the_stream(spark, small, scratch):
    folder = f"{scratch}/published"
    generation.publish_synthetic_readings(spark, small, n=1500, seed=4, target=folder)
    paths = ingestion.ingest_stream_to_end(spark, folder, f"{scratch}/tables")
    assert ingestion.read_readings(spark, paths.readings).count() == 1500
    assert ingestion.read_dead_letters(spark, paths.dead_letters).count() == 0


def test_compaction_sizes_files_from_bytes(spark, small):
    paths = ingestion._stream_run(spark, small, "compaction_size_test")
    before = ingestion.read_readings(spark, paths.readings)
    sizes = (
        spark.read.schema(ingestion.READINGS_TABLE_SCHEMA)
        .parquet(paths.readings)
        .select("event_date", "device_type", "_metadata.file_path", "_metadata.file_size")
        .distinct()
        .groupBy("event_date", "device_type")
        .agg(F.sum("file_size").alias("bytes"))
        .toPandas()
    )
    target = f"{paths.readings}_small_files"
    after = ingestion.compact_partitions(spark, paths.readings, target, file_bytes=4096)
    assert _same_bag(before, after)
    local = target.replace("file:", "")
    for row in sizes.itertuples():
        folder = f"{local}/event_date={row.event_date}/device_type={row.device_type}"
        assert 1 <= len(glob.glob(f"{folder}/*.parquet")) <= math.ceil(row.bytes / 4096)


def test_replay_moves_passing_dead_letters(spark, small, scratch):
    dead = spark.read.parquet(f"{small}/dead_letters.parquet")
    first, second, readings = f"{scratch}/dead_1", f"{scratch}/dead_2", f"{scratch}/readings"
    ingestion.move_passing(dead, readings, first)
    left = read_dead_letters(spark, first)
    passing = accepted_rows(parse_text(dead))
    stored = read_readings(spark, readings).count()
    assert stored == passing.count() > 0
    assert _same_bag(left, dead.select(*left.columns).exceptAll(passing.select(*left.columns)))
    ingestion.move_passing(left, readings, second)
    assert read_readings(spark, readings).count() == stored
    assert _same_bag(read_dead_letters(spark, second), left)


def test_device_numbers_are_dense(spark, small):
    devices = spark.read.parquet(f"{small}/devices.parquet")
    numbers = sorted(r.device_index for r in generation.numbered_devices(devices).collect())
    assert numbers == list(range(devices.count()))


class _Recorder:
    """Stands in for a reader or writer whose connector is not installed; keeps format and options."""

    def __init__(self):
        self.options, self.kind = {}, None

    def format(self, kind):
        self.kind = kind
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        return self

    def selectExpr(self, *columns):
        self.columns = columns
        return self

    def select(self, *columns):
        self.columns = columns
        return self

    def save(self):
        self.saved = True

    readStream = write = property(lambda self: self)


def test_kafka_options():
    source = kafka_message_stream(_Recorder(), "b1:9092,b2:9092", "readings", "earliest", 500, {"failOnDataLoss": "false"})
    assert source.kind == "kafka"
    assert source.options == {
        "kafka.bootstrap.servers": "b1:9092,b2:9092",
        "subscribe": "readings",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
        "failOnDataLoss": "false",
    }
    sink = _Recorder()
    write_kafka(sink, "b1:9092", "readings")
    assert (sink.kind, sink.columns, sink.saved) == ("kafka", ("value",), True)
    assert sink.options == {"kafka.bootstrap.servers": "b1:9092", "topic": "readings"}
