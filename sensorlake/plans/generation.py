"""Seeded synthetic readings for catalogue devices, typed and as JSON messages.

Each row's draws are hashes of (seed, field, index), so the output is the
same whatever the partitioning and needs no serial state.  Readings are
spaced 1.25 s apart on average, with a jitter below 0.75 s.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.contract import STATUSES, VALUE_RANGES
from sensorlake.functions.checks import unit_for
from sensorlake.operators.messages import encode_payload
from sensorlake.plans.catalogue import devices
from sensorlake.plans.learning import seeded_uniform
from sensorlake.session import new_run_dir
from sensorlake.sources.tables import write_kafka_stream

DEFAULT_START = "2026-03-01T00:00:00Z"
# Readings generated per catalogue device when no count is given.
READINGS_PER_DEVICE = 25
GAP_MICROS = 1_250_000
JITTER_MICROS = 750_000
NUMBERING_BUCKETS = 1024


def _draw(seed: int, field: str) -> Column:
    return seeded_uniform(seed, F.lit(field), F.col("reading_index"))


def _by_type(index: int) -> Column:
    pairs = []
    for t, bounds in VALUE_RANGES.items():
        pairs += [F.lit(t), F.lit(float(bounds[index]))]
    return F.try_element_at(F.create_map(*pairs), F.col("device_type"))


def _start_micros(start: str) -> int:
    moment = datetime.fromisoformat(start.replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return int(moment.timestamp()) * 1_000_000 + moment.microsecond


def numbered_devices(catalogue: DataFrame) -> DataFrame:
    """Catalogue devices with a dense ``device_index``, the same on every run.

    Devices are numbered within hash buckets, and each bucket starts where the
    ones before it end, so no task sees the whole catalogue.
    """
    spread = catalogue.select("device_id", "device_type").withColumn(
        "__bucket", F.pmod(F.xxhash64("device_id"), F.lit(NUMBERING_BUCKETS))
    )
    counts = spread.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    through = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    firsts = counts.select("__bucket", (F.sum("__n").over(through) - F.col("__n")).alias("__first"))
    inside = F.row_number().over(Window.partitionBy("__bucket").orderBy("device_id", "device_type"))
    return (
        spread.withColumn("__place", inside - 1)
        .join(firsts, "__bucket")
        .select("device_id", "device_type", (F.col("__first") + F.col("__place")).alias("device_index"))
    )


def draw_readings(
    indexes: DataFrame, devices: DataFrame, device_count: int, seed: int, start: str
) -> DataFrame:
    """Readings for rows of ``reading_index`` (batch or stream), drawn from hashes.

    ``devices`` comes from :func:`numbered_devices` and holds ``device_count``
    rows.
    """
    picked = indexes.withColumn(
        "device_index", F.floor(_draw(seed, "device") * F.lit(device_count)).cast("long")
    ).join(devices, "device_index")
    low, high, decimals = _by_type(0), _by_type(1), _by_type(2)
    scale = F.pow(F.lit(10.0), decimals)
    steps = F.round((high - low) * scale) + 1
    # One division of whole numbers gives the double nearest to the decimal.
    value = (F.round(low * scale) + F.floor(_draw(seed, "value") * steps)) / scale
    status = F.element_at(
        F.array(*[F.lit(s) for s in STATUSES]),
        (F.floor(_draw(seed, "status") * F.lit(len(STATUSES))) + 1).cast("int"),
    )
    micros = (
        F.lit(_start_micros(start))
        + F.col("reading_index") * F.lit(GAP_MICROS)
        + F.floor(_draw(seed, "jitter") * F.lit(JITTER_MICROS))
    )
    stamp = F.concat(
        F.date_format(F.timestamp_micros(micros.cast("long")), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"),
        F.lit("+00:00"),
    )
    return picked.select(
        "reading_index",
        "device_id",
        "device_type",
        stamp.alias("timestamp"),
        value.alias("value"),
        unit_for("device_type").alias("unit"),
        status.alias("status"),
    )


def generate_readings(
    spark: SparkSession,
    base: str,
    n: int | None = None,
    seed: int = 42,
    start: str = DEFAULT_START,
) -> DataFrame:
    """``n`` readings (default: 25 per catalogue device) drawn for catalogue devices."""
    numbered = numbered_devices(devices(spark, base))
    count = numbered.count()
    if n is None:
        n = READINGS_PER_DEVICE * count
    ids = spark.range(n).withColumnRenamed("id", "reading_index")
    return draw_readings(ids, numbered, count, seed, start)


def start_synthetic_stream(
    spark: SparkSession,
    base: str,
    target: str,
    checkpoint: str,
    rows_per_batch: int,
    seed: int = 42,
    start: str = DEFAULT_START,
    trigger: dict | None = None,
    kafka_servers: str | None = None,
):
    """Publish generated readings continuously as JSON messages.

    A ``rate-micro-batch`` source numbers the readings, so each micro-batch
    carries the next ``rows_per_batch`` indexes and a restart continues from
    the checkpoint; the draws are the same as :func:`generate_readings`.
    Messages go to the Parquet folder ``target``, or, with ``kafka_servers``,
    to the Kafka topic named ``target``.
    """
    numbered = numbered_devices(devices(spark, base))
    count = numbered.count()
    indexes = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", str(rows_per_batch))
        .load()
        .select(F.col("value").alias("reading_index"))
    )
    readings = draw_readings(indexes, numbered, count, seed, start)
    payloads = readings.select(
        F.col("reading_index").alias("msg_index"), encode_payload().alias("value")
    )
    trigger = trigger or {"processingTime": "1 second"}
    if kafka_servers:
        return write_kafka_stream(payloads, kafka_servers, target, checkpoint, trigger)
    return (
        payloads.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def publish_synthetic_readings(
    spark: SparkSession,
    base: str,
    n: int | None = None,
    seed: int = 42,
    start: str = DEFAULT_START,
    target: str | None = None,
) -> DataFrame:
    """Generated readings as JSON message payloads, landed where the stream reads.

    Writes ``msg_index, value`` as Parquet to ``target`` (a new folder in the
    shared folder by default) and returns what was written.  For a live topic
    use :func:`sensorlake.sources.tables.write_kafka` on the same rows.
    """
    generated = generate_readings(spark, base, n, seed, start)
    payloads = generated.select(
        F.col("reading_index").alias("msg_index"), encode_payload().alias("value")
    )
    folder = target or f"{new_run_dir(spark, 'publish_synthetic_readings')}/messages"
    payloads.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)
