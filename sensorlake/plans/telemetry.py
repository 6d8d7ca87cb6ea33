"""Telemetry analytics over accepted readings.

The readings are those the ingestion stores (duplicates included), derived
here from the landed topic with the same parsing and gate; on a cluster the
same functions run on the stored readings table.

Grouped statistics rely on partial aggregation; ordered per-device work
(status changes, alert runs, outages) uses the bucketed window operators so
one very busy device never becomes one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.contract import READINGS_COLUMNS, VALUE_RANGES
from sensorlake.functions.checks import unit_for
from sensorlake.operators.messages import accepted_readings
from sensorlake.operators.quantiles import nearest_rank
from sensorlake.operators.sequences import (
    fill_forward,
    latest_per_slot,
    with_key_time_bucket,
    with_previous,
)
from sensorlake.plans.messages import messages
from sensorlake.session import cut_lineage
from sensorlake.sources.tables import spread

# Rows per time bucket of a device in ordered per-device windows.
ORDER_BUCKET_ROWS = 200_000

_DAY_MICROS = 86_400_000_000


def readings(
    spark: SparkSession,
    base: str,
    keep=("msg_id", "kafka_ts"),
    stored: DataFrame | None = None,
) -> DataFrame:
    """Accepted readings of the landed topic, with ``keep`` message columns.

    Jobs that need only the readings columns also accept ``stored``, the
    readings table as written by the ingestion (``read_readings``); they then
    read its columns instead of parsing the topic again.
    """
    if stored is not None:
        if keep:
            raise ValueError(f"the stored readings table has no {list(keep)} columns")
        return stored.select(*READINGS_COLUMNS)
    return accepted_readings(spread(messages(spark, base).select(*keep, "value")), keep)


def finite(value: Column | str) -> Column:
    """The value when it is a finite number, else null."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def _seconds_between(later: str, earlier: str) -> Column:
    """Exact difference of two instants in seconds, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def hourly_device_stats(
    spark: SparkSession,
    base: str,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Per device and UTC hour: readings and min / max / mean of finite values."""
    rows = readings(spark, base, keep=(), stored=stored).withColumn("fv", finite("value"))
    return rows.groupBy(
        "device_id", "device_type", F.date_trunc("hour", "event_time").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("fv").alias("min_value"),
        F.max("fv").alias("max_value"),
        F.avg("fv").alias("avg_value"),
    )


def daily_device_rollup(
    spark: SparkSession,
    base: str,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Per device and day: readings, status counts, mean and sample deviation."""
    rows = readings(spark, base, keep=(), stored=stored).withColumn("fv", finite("value"))
    status = F.col("status")
    return rows.groupBy("device_id", "device_type", "event_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(status == "OK").alias("ok"),
        F.count_if(status == "WARN").alias("warn"),
        F.count_if(status == "ALERT").alias("alert"),
        F.avg("fv").alias("avg_value"),
        F.stddev_samp("fv").alias("stddev_value"),
    )


def status_counts_by_type_day(
    spark: SparkSession,
    base: str,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Readings per day, type and status, with the status's share of its day and type."""
    counts = (
        readings(spark, base, keep=(), stored=stored)
        .groupBy("event_date", "device_type", "status")
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    day_type = Window.partitionBy("event_date", "device_type")
    return counts.withColumn("share", F.col("readings") / F.sum("readings").over(day_type))


def _ordered_status(spark: SparkSession, base: str) -> DataFrame:
    rows = cut_lineage(
        readings(spark, base, keep=("msg_id",)).select("msg_id", "device_id", "event_time", "status")
    )
    bucketed = with_key_time_bucket(rows, ["device_id"], "event_time", "bucket", ORDER_BUCKET_ROWS)
    ordered = with_previous(
        bucketed, ["device_id"], ["event_time", "msg_id"], ["status"], F.col("bucket")
    )
    return ordered.drop("bucket")


def status_changes(spark: SparkSession, base: str) -> DataFrame:
    """Each accepted message whose status differs from its device's previous one."""
    ordered = _ordered_status(spark, base)
    changed = ordered.where(
        F.col("prev_status").isNotNull() & (F.col("prev_status") != F.col("status"))
    )
    return changed.select(
        "msg_id",
        "device_id",
        "event_time",
        F.col("prev_status").alias("from_status"),
        F.col("status").alias("to_status"),
    )


def alert_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Maximal runs of consecutive ALERT readings per device."""
    ordered = cut_lineage(_ordered_status(spark, base))
    alert = F.col("status") == "ALERT"
    starts = ordered.withColumn(
        "start",
        F.when(
            alert & (F.col("prev_status").isNull() | (F.col("prev_status") != "ALERT")),
            F.struct(F.col("msg_id").alias("msg_id"), F.col("event_time").alias("event_time")),
        ),
    )
    bucketed = with_key_time_bucket(
        starts, ["device_id"], "event_time", "bucket", ORDER_BUCKET_ROWS
    )
    tagged = fill_forward(
        bucketed, ["device_id"], ["event_time", "msg_id"], "start", F.col("bucket"), "episode"
    )
    return (
        tagged.where(alert)
        .groupBy("device_id", F.col("episode.msg_id").alias("first_msg_id"))
        .agg(
            F.min("episode.event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            F.count(F.lit(1)).alias("readings"),
        )
    )


def device_outages(
    spark: SparkSession,
    base: str,
    threshold_hours: float = 6.0,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Gaps longer than the threshold between a device's consecutive reading times."""
    times = cut_lineage(
        readings(spark, base, keep=(), stored=stored).select("device_id", "event_time").distinct()
    )
    bucketed = with_key_time_bucket(times, ["device_id"], "event_time", "bucket", ORDER_BUCKET_ROWS)
    prev = with_previous(
        bucketed, ["device_id"], ["event_time"], ["event_time"], F.col("bucket")
    ).drop("bucket")
    gaps = prev.select(
        "device_id",
        F.col("prev_event_time").alias("gap_start"),
        F.col("event_time").alias("gap_end"),
        _seconds_between("event_time", "prev_event_time").alias("gap_seconds"),
    )
    return gaps.where(F.col("gap_seconds") > F.lit(threshold_hours * 3600.0))


def ingest_lag_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Per arrival hour: messages, nearest-rank p50 and p95 of arrival lag, max lag."""
    lags = cut_lineage(
        readings(spark, base, keep=("kafka_ts",)).select(
            F.date_trunc("hour", "kafka_ts").alias("hour"),
            _seconds_between("kafka_ts", "event_time").alias("lag"),
        )
    )
    summary = lags.groupBy("hour").agg(
        F.count(F.lit(1)).alias("messages"), F.max("lag").alias("max_lag")
    )
    ranks = nearest_rank(lags, ["hour"], "lag", {"p50_lag": 0.5, "p95_lag": 0.95})
    return summary.join(ranks, "hour", "left").select(
        "hour", "messages", "p50_lag", "p95_lag", "max_lag"
    )


def reading_zscore_anomalies(
    spark: SparkSession, base: str, min_readings: int = 30, z: float = 4.0
) -> DataFrame:
    """Readings more than ``z`` population deviations from their device's mean."""
    rows = cut_lineage(
        readings(spark, base, keep=("msg_id",))
        .select("msg_id", "device_id", finite("value").alias("value"))
        .where(F.col("value").isNotNull())
    )
    stats = (
        rows.groupBy("device_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("value").alias("mean_value"),
            F.stddev_pop("value").alias("sd_value"),
        )
        .where((F.col("n") >= min_readings) & (F.col("sd_value") > 0))
    )
    scored = rows.join(stats, "device_id").withColumn(
        "zscore", (F.col("value") - F.col("mean_value")) / F.col("sd_value")
    )
    return scored.where(F.abs(F.col("zscore")) > z).select(
        "msg_id", "device_id", "value", "mean_value", "sd_value", "zscore"
    )


def _band(device_type: Column, index: int) -> Column:
    pairs = []
    for t, bounds in VALUE_RANGES.items():
        pairs += [F.lit(t), F.lit(bounds[index])]
    return F.try_element_at(F.create_map(*pairs), device_type)


def value_out_of_band(spark: SparkSession, base: str) -> DataFrame:
    """Accepted readings outside their type's normal range, NaN and infinities included."""
    rows = readings(spark, base, keep=("msg_id",))
    t, v = F.col("device_type"), F.col("value")
    inside = ~F.isnan(v) & (v >= _band(t, 0)) & (v <= _band(t, 1))
    return rows.where(~inside).select("msg_id", "device_id", "device_type", "value", "status")


def readings_dedup(spark: SparkSession, base: str, stored: DataFrame | None = None) -> DataFrame:
    """Accepted readings identical in every field, collapsed with a copy count."""
    rows = readings(spark, base, keep=(), stored=stored)
    return rows.groupBy(
        "device_id", "device_type", "event_time", "value", "unit", "status"
    ).agg(F.first("event_date").alias("event_date"), F.count(F.lit(1)).alias("copies")).select(
        "device_id", "device_type", "value", "unit", "status", "event_time", "event_date", "copies"
    )


def resample_readings(
    spark: SparkSession,
    base: str,
    reach: dt.timedelta = dt.timedelta(hours=1),
    slot: dt.timedelta = dt.timedelta(minutes=15),
) -> DataFrame:
    """Each device's latest finite reading at regular instants, for charts and model training.

    A reading serves the instants up to ``reach`` after it; longer gaps stay gaps.
    """
    rows = readings(spark, base, keep=("msg_id",)).where(finite("value").isNotNull())
    found = latest_per_slot(
        rows, ["device_id", "device_type"], "event_time", ["msg_id"], ["value", "unit", "status"], slot, reach
    )
    return found.select(
        "device_id", "device_type", "slot", "value", "unit", "status",
        _seconds_between("slot", "event_time").alias("age_seconds"),
    )


def time_out_of_range(
    spark: SparkSession,
    base: str,
    reach: dt.timedelta = dt.timedelta(hours=1),
    stored: DataFrame | None = None,
) -> DataFrame:
    """Per device, kind and UTC day: seconds with a known value, and those outside the normal range.

    A value holds until the next reading, ``reach`` at most; after that
    nothing is known.  Only finite values in the kind's own unit count.  Where
    several readings share a time, one outside the range decides.
    """
    t, v = F.col("device_type"), finite("value")
    usable = readings(spark, base, keep=(), stored=stored).where(v.isNotNull() & (F.col("unit") == unit_for("device_type")))
    outside = (v < _band(t, 0)) | (v > _band(t, 1))
    keys = ["device_id", "device_type"]
    instants = cut_lineage(usable.groupBy(*keys, "event_time").agg(F.bool_or(outside).alias("outside")))
    bucketed = with_key_time_bucket(instants, keys, "event_time", "bucket", ORDER_BUCKET_ROWS)
    # Walking back in time, the previous row is the next reading.
    start = F.unix_micros("event_time")
    backwards = with_previous(bucketed.withColumn("back", -start), keys, ["back"], ["event_time"], -F.col("bucket"), "next_")
    held = backwards.withColumn(
        "end", F.least(F.unix_micros("next_event_time"), start + F.lit(reach // dt.timedelta(microseconds=1)))
    )
    last_day = F.to_date(F.timestamp_micros(F.col("end") - 1))
    daily = held.select("*", F.explode(F.sequence(F.to_date("event_time"), last_day, F.expr("interval 1 day"))).alias("day"))
    midnight = F.unix_date("day").cast("long") * F.lit(_DAY_MICROS)
    seconds = F.least("end", midnight + F.lit(_DAY_MICROS)) - F.greatest(start, midnight)
    return daily.groupBy(*keys, "day").agg(
        (F.sum(seconds) / F.lit(1_000_000.0)).alias("known_seconds"),
        (F.sum(F.when(F.col("outside"), seconds).otherwise(0)) / F.lit(1_000_000.0)).alias("outside_seconds"),
    )


def late_arrivals(spark: SparkSession, base: str, threshold_seconds: float = 3600.0) -> DataFrame:
    """Accepted readings that reached the topic more than the threshold after being taken."""
    rows = readings(spark, base, keep=("msg_id", "kafka_ts")).select(
        "msg_id",
        "device_id",
        "event_time",
        "kafka_ts",
        _seconds_between("kafka_ts", "event_time").alias("lag_seconds"),
    )
    return rows.where(F.col("lag_seconds") > threshold_seconds)


def future_timestamps(spark: SparkSession, base: str, slack_seconds: float = 300.0) -> DataFrame:
    """Accepted readings stamped later than their arrival plus the slack."""
    rows = readings(spark, base, keep=("msg_id", "kafka_ts")).select(
        "msg_id",
        "device_id",
        "event_time",
        "kafka_ts",
        _seconds_between("event_time", "kafka_ts").alias("ahead_seconds"),
    )
    return rows.where(F.col("ahead_seconds") > slack_seconds)


def top_devices_by_rows(
    spark: SparkSession,
    base: str,
    k: int = 10,
    stored: DataFrame | None = None,
) -> DataFrame:
    """The k devices with the most accepted readings and their share of all readings."""
    counts = (
        readings(spark, base, keep=(), stored=stored)
        .groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    total = counts.agg(F.sum("readings")).scalar()
    ordering = [F.col("readings").desc(), F.col("device_id").asc()]
    top = counts.orderBy(*ordering).limit(k)
    # The window runs over the k rows kept by the limit only.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*ordering)))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "device_id",
        "readings",
        (F.col("readings") / total).alias("share"),
    )


def device_clock_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per device and arrival day: how far reading times run ahead of arrival.

    ``offset_seconds`` is the median of (event_time - kafka_ts) over the
    device's accepted messages that day (nearest rank), ``change_seconds``
    its change since the device's previous day with messages.  A steady
    trend points at a drifting device clock.  Late replays are part of the
    distribution, which is why the median is used rather than the mean.
    """
    rows = cut_lineage(
        readings(spark, base, keep=("kafka_ts",)).select(
            "device_id",
            F.to_date("kafka_ts").alias("day"),
            _seconds_between("event_time", "kafka_ts").alias("offset"),
        )
    )
    medians = nearest_rank(
        rows, ["device_id", "day"], "offset", {"offset_seconds": 0.5}, accuracy=1000
    )
    counts = rows.groupBy("device_id", "day").agg(F.count(F.lit(1)).alias("messages"))
    daily = counts.join(medians, ["device_id", "day"], "left")
    # One row per device and day: the per-device window is bounded by days.
    by_device = Window.partitionBy("device_id").orderBy("day")
    return daily.select(
        "device_id",
        "day",
        "messages",
        "offset_seconds",
        (F.col("offset_seconds") - F.lag("offset_seconds").over(by_device)).alias("change_seconds"),
    )
