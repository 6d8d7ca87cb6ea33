"""Jobs that compare accepted readings with the device catalogue.

Readings are aggregated per device (or per device and day) before they meet
the catalogue, so the join handles one row per device rather than one per
reading.  The catalogue does not grow with message volume; the planner
broadcasts it when its measured size is under the broadcast threshold and
falls back to a shuffle join (with skew splitting) otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.parsing import json_text
from sensorlake.operators.messages import decode_messages, with_payload_object
from sensorlake.plans.messages import messages
from sensorlake.plans.telemetry import finite, readings
from sensorlake.session import configure
from sensorlake.sources.tables import read_table, spread


def devices(spark: SparkSession, base: str) -> DataFrame:
    return read_table(configure(spark), base, "devices")


def unknown_devices(spark: SparkSession, base: str, stored: DataFrame | None = None) -> DataFrame:
    """Devices with accepted readings that are missing from the catalogue."""
    per_device = (
        readings(spark, base, keep=(), stored=stored)
        .groupBy("device_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
    )
    return per_device.join(devices(spark, base).select("device_id"), "device_id", "left_anti")


def device_type_conflicts(
    spark: SparkSession,
    base: str,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Catalogue devices whose readings report another device type."""
    per_type = (
        readings(spark, base, keep=(), stored=stored)
        .groupBy("device_id", F.col("device_type").alias("reported_type"))
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    catalogue = devices(spark, base).select(
        "device_id", F.col("device_type").alias("catalogue_type")
    )
    joined = per_type.join(catalogue, "device_id")
    return joined.where(F.col("reported_type") != F.col("catalogue_type")).select(
        "device_id", "reported_type", "catalogue_type", "readings"
    )


def retired_device_readings(
    spark: SparkSession,
    base: str,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Devices with accepted readings taken after their retirement."""
    retired = devices(spark, base).where(F.col("retired_at").isNotNull()).select(
        "device_id", "retired_at"
    )
    rows = readings(spark, base, keep=(), stored=stored).select("device_id", "event_time")
    after = rows.join(retired, "device_id").where(F.col("event_time") > F.col("retired_at"))
    return after.groupBy("device_id", "retired_at").agg(
        F.count(F.lit(1)).alias("readings_after"), F.max("event_time").alias("last_event_time")
    )


def device_last_seen(spark: SparkSession, base: str, stored: DataFrame | None = None) -> DataFrame:
    """Every catalogue device with its accepted-reading count and latest reading time."""
    per_device = (
        readings(spark, base, keep=(), stored=stored)
        .groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("readings"), F.max("event_time").alias("last_event_time"))
    )
    catalogue = devices(spark, base).select("device_id", "site")
    joined = catalogue.join(per_device, "device_id", "left")
    return joined.select(
        "device_id",
        "site",
        F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
        "last_event_time",
    )


def silent_devices(
    spark: SparkSession,
    base: str,
    quiet_hours: float = 24.0,
    stored: DataFrame | None = None,
) -> DataFrame:
    """In-service catalogue devices with no accepted reading in the last quiet period.

    The period ends at the latest broker time of the landed topic.
    """
    end = messages(spark, base).agg(F.max("kafka_ts")).scalar()
    start = end - F.make_dt_interval(secs=F.lit(quiet_hours * 3600.0))
    rows = readings(spark, base, keep=(), stored=stored).where(F.col("event_time") <= end)
    per_device = rows.groupBy("device_id").agg(
        F.max("event_time").alias("last_event_time"),
        F.count_if(F.col("event_time") > start).alias("recent"),
    )
    in_service = devices(spark, base).where(
        F.col("retired_at").isNull() | (F.col("retired_at") > end)
    )
    joined = in_service.select("device_id", "site", "installed_at").join(
        per_device, "device_id", "left"
    )
    return joined.where(F.coalesce("recent", F.lit(0)) == 0).select(
        "device_id", "site", "installed_at", "last_event_time"
    )


def site_daily_summary(
    spark: SparkSession,
    base: str,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Per site, day and device type: readings, devices and finite-value statistics."""
    rows = readings(spark, base, keep=(), stored=stored).withColumn("fv", finite("value"))
    per_device_day = rows.groupBy("device_id", "event_date", "device_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("fv").alias("fn"),
        F.sum("fv").alias("fsum"),
        F.min("fv").alias("fmin"),
        F.max("fv").alias("fmax"),
    )
    joined = per_device_day.join(devices(spark, base).select("device_id", "site"), "device_id")
    return joined.groupBy("site", "event_date", "device_type").agg(
        F.sum("n").alias("readings"),
        # one row per device after the first aggregation
        F.count(F.lit(1)).alias("devices"),
        (F.sum("fsum") / F.sum("fn")).alias("avg_value"),
        F.min("fmin").alias("min_value"),
        F.max("fmax").alias("max_value"),
    )


def site_alert_rollup(
    spark: SparkSession, base: str, stored: DataFrame | None = None
) -> DataFrame:
    """Per site and hour: readings, ALERT readings, devices reporting and devices in alert.

    Readings are first reduced per (device, hour), so the catalogue join sees
    one row per device-hour.
    """
    rows = readings(spark, base, keep=(), stored=stored)
    per_device_hour = rows.groupBy(
        "device_id", F.date_trunc("hour", "event_time").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") == "ALERT").alias("alerts"),
    )
    joined = per_device_hour.join(devices(spark, base).select("device_id", "site"), "device_id")
    rollup = joined.groupBy("site", "hour").agg(
        F.sum("n").alias("readings"),
        F.sum("alerts").alias("alert_readings"),
        F.count(F.lit(1)).alias("devices"),
        F.count_if(F.col("alerts") > 0).alias("devices_in_alert"),
    )
    return rollup.withColumn(
        "alert_device_share", F.col("devices_in_alert") / F.col("devices")
    )


def device_firmware_drift(spark: SparkSession, base: str) -> DataFrame:
    """Firmware versions that payloads report and the catalogue does not hold.

    Some devices add a ``firmware`` key to their payloads.  Per catalogue
    device and reported version that differs from the catalogue's (or where
    the catalogue has none): messages, first and last broker time.  Payloads
    that are not one JSON object, or whose ``firmware`` is not a JSON string,
    report nothing.
    """
    staged = with_payload_object(
        decode_messages(spread(messages(spark, base).select("kafka_ts", "value")))
    )
    reported = staged.select(
        F.col("payload_object")["device_id"].alias("id_value"),
        json_text(F.col("payload_object")["firmware"]).alias("reported_firmware"),
        "kafka_ts",
    ).where(F.col("reported_firmware").isNotNull())
    per_version = (
        reported.select(
            json_text(F.col("id_value")).alias("device_id"), "reported_firmware", "kafka_ts"
        )
        .groupBy("device_id", "reported_firmware")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("kafka_ts").alias("first_seen"),
            F.max("kafka_ts").alias("last_seen"),
        )
    )
    catalogue = devices(spark, base).select(
        "device_id", F.col("firmware").alias("catalogue_firmware")
    )
    joined = per_version.join(catalogue, "device_id")
    return joined.where(
        ~F.col("reported_firmware").eqNullSafe(F.col("catalogue_firmware"))
    ).select(
        "device_id", "catalogue_firmware", "reported_firmware", "messages", "first_seen", "last_seen"
    )
