"""Ingestion jobs: stream or backfill the topic into the two tables, and the
table maintenance and streaming variants built on them.

Each job writes into a fresh folder under the session's shared folder
(``spark.checkpoint.dir``) and returns what it wrote, read back from the
committed files.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.contract import (
    DEAD_LETTER_PARTITIONS,
    DEVICE_TYPES,
    READINGS_COLUMNS,
    READINGS_PARTITIONS,
    READINGS_TABLE_SCHEMA,
    STATUSES,
)
from sensorlake.operators.messages import (
    accepted_rows,
    dead_letter_table,
    parse_messages,
    parse_text,
    readings_table,
    rejected_rows,
)
from sensorlake.session import configure, new_run_dir
from sensorlake.sources.tables import (
    message_stream,
    read_dead_letters,
    read_new_fields,
    read_readings,
    read_table,
    spread,
    table_path,
)
from sensorlake.streaming.ingest import IngestionPaths, await_all, run_to_end, start_ingestion, start_new_fields
from sensorlake.streaming.notices import read_notices, start_alert_notices
from sensorlake.streaming.stateful import (
    read_latest_snapshot,
    start_daily_active_devices,
    start_dedup_ingestion,
    start_status_counts,
    start_window_stats,
)
from sensorlake.streaming.upsert import read_upserted, start_keyed_upsert

# Target size of one compacted file.
COMPACT_FILE_BYTES = 128 * 1024 * 1024


def _topic_path(base: str) -> str:
    return table_path(base, "sensor_messages")


def ingest_stream_to_end(
    spark: SparkSession,
    source: str,
    root: str,
    rule: str = "gate",
    name: str = "ingest",
    files_per_batch: int | None = None,
) -> IngestionPaths:
    """Run the streaming ingestion over everything landed under ``source`` and stop.

    Every task writes what it has read; compaction merges small files later.
    ``files_per_batch`` parts a large backlog into micro-batches, so that a
    stop loses the work of one of them at most.
    """
    paths = IngestionPaths.under(root)
    queries = start_ingestion(
        message_stream(spark, source, files_per_batch), paths, trigger=run_to_end(), rule=rule, name=name
    )
    await_all(queries)
    return paths


def _stream_run(
    spark: SparkSession, base: str, job: str, rule: str = "gate", files_per_batch: int | None = None
) -> IngestionPaths:
    configure(spark)
    root = new_run_dir(spark, job)
    # Query names must be unique among active queries; the run folder's id is.
    name = f"{job}_{root.rsplit('/', 1)[-1][:8]}"
    return ingest_stream_to_end(spark, _topic_path(base), root, rule, name, files_per_batch)


def stream_ingest_readings(spark: SparkSession, base: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the topic into the readings and dead-letter tables; return the readings."""
    paths = _stream_run(spark, base, "stream_ingest_readings", files_per_batch=files_per_batch)
    return read_readings(spark, paths.readings)


def stream_dead_letters(spark: SparkSession, base: str) -> DataFrame:
    """Stream the topic into both tables; return the dead letters."""
    paths = _stream_run(spark, base, "stream_dead_letters")
    return read_dead_letters(spark, paths.dead_letters)


def capture_new_fields(spark: SparkSession, base: str, files_per_batch: int | None = None) -> DataFrame:
    """Ingest the topic and keep the fields senders add to the schema in a table beside the readings.

    That table has its own checkpoint and carries ``msg_id``, so what the
    readings drop can be found again until the schema has it.
    """
    paths = _stream_run(spark, base, "capture_new_fields", files_per_batch=files_per_batch)
    root = paths.readings.rsplit("/", 1)[0]
    stream = message_stream(spark, _topic_path(base), files_per_batch)
    await_all([start_new_fields(stream, f"{root}/new_fields", f"{root}/_checkpoints/new_fields", run_to_end())])
    return read_new_fields(spark, f"{root}/new_fields").drop("event_date")


def strict_ingest_record_rules(spark: SparkSession, base: str) -> DataFrame:
    """Streaming ingestion that stores only messages passing every record rule."""
    paths = _stream_run(spark, base, "strict_ingest_record_rules", rule="record_rules")
    return read_readings(spark, paths.readings)


def strict_ingest_contract(spark: SparkSession, base: str) -> DataFrame:
    """Streaming ingestion that stores only messages meeting the producer contract."""
    paths = _stream_run(spark, base, "strict_ingest_contract", rule="contract")
    return read_readings(spark, paths.readings)


def clustered_for_write(df: DataFrame, partitions) -> DataFrame:
    """Group rows of the same table partition into few tasks before a batch write.

    A rebalance lets adaptive execution split partitions that are too large
    (a hot device's day) and merge small ones, so each table partition gets
    a few well-sized files instead of one file per task.
    """
    return df.hint("rebalance", *partitions)


def ingest_batch(
    messages: DataFrame, root: str, rejected_at: dt.datetime | None = None, rule: str = "gate"
) -> IngestionPaths:
    """Bounded ingestion of landed messages with plain batch writes.

    Writes the readings and the dead letters under ``root`` and stops.  The
    result does not depend on how the input is split; every row of a run gets
    the same ``rejected_at``.
    """
    paths = IngestionPaths.under(root)
    clock = F.lit(rejected_at) if rejected_at else F.current_timestamp()
    parsed = parse_messages(messages.select("value"))
    (
        clustered_for_write(readings_table(accepted_rows(parsed, rule)), READINGS_PARTITIONS)
        .write.mode("errorifexists")
        .partitionBy(*READINGS_PARTITIONS)
        .parquet(paths.readings)
    )
    (
        clustered_for_write(dead_letter_table(rejected_rows(parsed, rule), clock), DEAD_LETTER_PARTITIONS)
        .write.mode("errorifexists")
        .partitionBy(*DEAD_LETTER_PARTITIONS)
        .parquet(paths.dead_letters)
    )
    return paths


def batch_ingest_readings(spark: SparkSession, base: str) -> DataFrame:
    """Backfill: ingest the whole landed topic once as a batch run; return the readings."""
    configure(spark)
    root = new_run_dir(spark, "batch_ingest_readings")
    paths = ingest_batch(spread(read_table(spark, base, "sensor_messages").select("value")), root)
    return read_readings(spark, paths.readings)


def ingest_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Counts of messages, stored readings and dead letters of one streaming run."""
    paths = _stream_run(spark, base, "ingest_reconciliation")
    messages = read_table(spark, base, "sensor_messages").agg(F.count(F.lit(1)).alias("messages"))
    readings = read_readings(spark, paths.readings).agg(F.count(F.lit(1)).alias("readings"))
    dead = read_dead_letters(spark, paths.dead_letters).agg(
        F.count(F.lit(1)).alias("dead_letters")
    )
    # One-row aggregates side by side, as scalar subqueries.
    counts = messages.select(
        "messages",
        readings.scalar().alias("readings"),
        dead.scalar().alias("dead_letters"),
    )
    return counts.withColumn(
        "unaccounted", F.col("messages") - F.col("readings") - F.col("dead_letters")
    )


def compact_partitions(
    spark: SparkSession, table: str, target: str, file_bytes: int = COMPACT_FILE_BYTES
) -> DataFrame:
    """Rewrite a readings table into ``target`` with few large files per partition.

    Each (event_date, device_type) partition gets ceil(bytes / file_bytes)
    files (128 MB by default), measured from the sizes of its current files:
    rows are spread over that many file slots by a hash and each slot is
    written by one task.  The new
    table goes to a separate folder, so readers of the old one never see a
    half-rewritten partition; switching readers to ``target`` is the commit.
    """
    files = (
        spark.read.schema(READINGS_TABLE_SCHEMA)
        .parquet(table)
        .select(*READINGS_PARTITIONS, "_metadata.file_path", "_metadata.file_size")
        .distinct()
    )
    sizes = files.groupBy(*READINGS_PARTITIONS).agg(
        F.greatest(
            F.lit(1).cast("long"),
            F.ceil(F.sum("file_size") / F.lit(file_bytes)),
        ).alias("__files")
    )
    rows = read_readings(spark, table)
    slotted = rows.join(sizes, list(READINGS_PARTITIONS)).withColumn(
        "__slot", F.pmod(F.xxhash64(*READINGS_COLUMNS), F.col("__files"))
    )
    (
        slotted.repartition(*READINGS_PARTITIONS, "__slot")
        .drop("__files", "__slot")
        .write.mode("errorifexists")
        .partitionBy(*READINGS_PARTITIONS)
        .parquet(target)
    )
    return read_readings(spark, target)


def compact_readings_partitions(spark: SparkSession, base: str) -> DataFrame:
    """Stream-ingest the topic, then compact the readings table; return it."""
    paths = _stream_run(spark, base, "compact_readings_partitions")
    return compact_partitions(spark, paths.readings, f"{paths.readings}_compacted")


def readings_for_day_type(
    spark: SparkSession,
    base: str,
    day: str = "2026-03-02",
    device_type: str = "temperature",
) -> DataFrame:
    """Readings of one day and type, read from the matching partition only."""
    paths = _stream_run(spark, base, "readings_for_day_type")
    table = read_readings(spark, paths.readings)
    return table.where(
        (F.col("event_date") == F.lit(day).cast("date")) & (F.col("device_type") == device_type)
    )


def partition_inventory(
    spark: SparkSession,
    base: str,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Per readings partition: rows, distinct devices and time range."""
    from sensorlake.plans.telemetry import readings

    rows = readings(spark, base, keep=(), stored=stored)
    return rows.groupBy(*READINGS_PARTITIONS).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("device_id").alias("devices"),
        F.min("event_time").alias("min_event_time"),
        F.max("event_time").alias("max_event_time"),
    )


def move_passing(dead: DataFrame, readings: str, remaining: str) -> None:
    """Move dead letters that pass today's gate into the table at ``readings``.

    Rows that still fail are written unchanged to ``remaining``, a new folder
    that takes the place of the dead-letter table.  It is written first, so
    after a failure the old table and the readings still hold every row once.
    """
    parsed = parse_text(dead)
    clustered_for_write(rejected_rows(parsed).select(*dead.columns), DEAD_LETTER_PARTITIONS).write.mode(
        "errorifexists"
    ).partitionBy(*DEAD_LETTER_PARTITIONS).parquet(remaining)
    clustered_for_write(readings_table(accepted_rows(parsed)), READINGS_PARTITIONS).write.mode(
        "append"
    ).partitionBy(*READINGS_PARTITIONS).parquet(readings)


def replay_dead_letters(spark: SparkSession, base: str) -> DataFrame:
    """Readings from dead letters that pass today's gate; the others form the new dead-letter table."""
    configure(spark)
    root = new_run_dir(spark, "replay_dead_letters")
    move_passing(spread(read_table(spark, base, "dead_letters")), f"{root}/readings", f"{root}/dead_letters")
    return read_readings(spark, f"{root}/readings")


# DuckDB SQL stating what legacy_backfill returns, over legacy_readings.
LEGACY_BACKFILL_SQL = """
SELECT device_id, device_type, value, unit, status, event_time,
       CAST(timezone('UTC', event_time) AS DATE) AS event_date
FROM legacy_readings
WHERE device_id IS NOT NULL AND device_id <> ''
  AND device_type IN ('temperature', 'humidity', 'vibration', 'co2', 'sound')
  AND event_time IS NOT NULL AND value IS NOT NULL AND unit IS NOT NULL
  AND status IN ('OK', 'WARN', 'ALERT')
"""


def legacy_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the old flat readings table that meet the ingestion's gate."""
    legacy = read_table(configure(spark), base, "legacy_readings")
    device_id = F.col("device_id")
    keep = (
        device_id.isNotNull()
        & (device_id != "")
        & F.col("device_type").isin(*DEVICE_TYPES)
        & F.col("event_time").isNotNull()
        & F.col("value").isNotNull()
        & F.col("unit").isNotNull()
        & F.col("status").isin(*STATUSES)
    )
    return legacy.where(F.coalesce(keep, F.lit(False))).withColumn(
        "event_date", F.to_date("event_time")
    ).select(*READINGS_COLUMNS)


def legacy_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Migrate the old flat readings into the partitioned layout; return the result."""
    root = new_run_dir(spark, "legacy_backfill")
    clustered_for_write(legacy_rows(spark, base), READINGS_PARTITIONS).write.mode(
        "errorifexists"
    ).partitionBy(*READINGS_PARTITIONS).parquet(f"{root}/readings")
    return read_readings(spark, f"{root}/readings")


def legacy_overlap_merge(
    spark: SparkSession,
    base: str,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Distinct readings of the legacy and the new tables, with their source."""
    from sensorlake.plans.telemetry import readings

    fields = ["device_id", "device_type", "event_time", "value", "unit", "status"]
    legacy = legacy_rows(spark, base).select(*fields, F.lit(1).alias("l"), F.lit(0).alias("s"))
    stream = readings(spark, base, keep=(), stored=stored).select(
        *fields, F.lit(0).alias("l"), F.lit(1).alias("s")
    )
    # Grouping treats NaN as equal to NaN; partial aggregation collapses
    # repeats before the shuffle.
    merged = legacy.unionByName(stream).groupBy(*fields).agg(
        F.max("l").alias("l"), F.max("s").alias("s")
    )
    tagged = merged.select(
        *fields,
        F.to_date("event_time").alias("event_date"),
        F.when((F.col("l") == 1) & (F.col("s") == 1), "both")
        .when(F.col("l") == 1, "legacy")
        .otherwise("stream")
        .alias("source"),
    )
    root = new_run_dir(spark, "legacy_overlap_merge")
    clustered_for_write(tagged, READINGS_PARTITIONS).write.mode("errorifexists").partitionBy(
        *READINGS_PARTITIONS
    ).parquet(root)
    back = spark.read.parquet(root)
    return back.select(*fields, "event_date", "source")


def _stateful_run(spark: SparkSession, base: str, job: str, start, files_per_batch: int | None = None) -> str:
    configure(spark)
    root = new_run_dir(spark, job)
    stream = message_stream(spark, _topic_path(base), files_per_batch)
    query = start(stream, f"{root}/out", f"{root}/_checkpoint", run_to_end())
    await_all([query])
    return f"{root}/out"


def stream_status_counts(spark: SparkSession, base: str) -> DataFrame:
    """Running readings per (device_type, status), kept in streaming state."""
    out = _stateful_run(spark, base, "stream_status_counts", start_status_counts)
    return read_latest_snapshot(spark, out).select("device_type", "status", "readings")


def stream_daily_active_devices(spark: SparkSession, base: str) -> DataFrame:
    """Streaming per-day distinct-device estimates from sketches kept in state."""
    out = _stateful_run(spark, base, "stream_daily_active_devices", start_daily_active_devices)
    return read_latest_snapshot(spark, out).select("event_date", "devices_est")


def stream_window_stats(spark: SparkSession, base: str) -> DataFrame:
    """Five-minute event-time windows per device type, with a watermark for late data."""
    out = _stateful_run(spark, base, "stream_window_stats", start_window_stats)
    return spark.read.parquet(out)


def stream_alert_notices(
    spark: SparkSession, base: str, quiet: dt.timedelta = dt.timedelta(hours=1), files_per_batch: int | None = None
) -> DataFrame:
    """A notice for each device that reports ALERT, at most one in ``quiet``."""
    out = _stateful_run(spark, base, "stream_alert_notices", partial(start_alert_notices, quiet=quiet), files_per_batch)
    return read_notices(spark, out, f"{out.rsplit('/', 1)[0]}/_checkpoint", quiet)


def stream_dedup_resends(spark: SparkSession, base: str) -> DataFrame:
    """Streaming ingestion that stores each distinct accepted payload once."""
    out = _stateful_run(spark, base, "stream_dedup_resends", start_dedup_ingestion)
    return read_readings(spark, out)


def readings_keyed_upsert(spark: SparkSession, base: str) -> DataFrame:
    """One current reading per (device_id, event_time), merged batch by batch."""
    out = _stateful_run(spark, base, "readings_keyed_upsert", start_keyed_upsert)
    return read_upserted(spark, out)
