"""Approximate answers from mergeable sketches, built map-side in one pass.

HyperLogLog sketches count distinct values, Greenwald-Khanna summaries give
quantiles and a frequent-items sketch finds heavy hitters.  Every sketch is a
partial aggregate, so a hot key costs no more than any other key.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.plans.messages import messages
from sensorlake.plans.telemetry import finite, readings

# log2 of HLL buckets: 2^14 buckets give about 0.8% relative standard error,
# and sets below a few thousand values are counted exactly.
DEVICE_SKETCH_LG_K = 14
# 2^16 buckets (about 0.4% error) for payload counts, which can be large.
PAYLOAD_SKETCH_LG_K = 16
QUANTILE_ACCURACY = 10_000
# Items tracked by the frequent-items sketch: count error at most 3.5 / M of
# all rows, i.e. 0.035% for M = 10,000.
HEAVY_ITEMS_TRACKED = 10_000


def approx_distinct_devices_per_day(
    spark: SparkSession,
    base: str,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Estimated distinct devices with accepted readings per reading day."""
    rows = readings(spark, base, keep=(), stored=stored)
    return rows.groupBy("event_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("device_id", DEVICE_SKETCH_LG_K)).alias(
            "devices_est"
        )
    )


def approx_distinct_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Message count and estimated distinct non-null payloads of the topic."""
    msgs = messages(spark, base).select("value")
    return msgs.agg(
        F.count(F.lit(1)).alias("messages"),
        F.hll_sketch_estimate(F.hll_sketch_agg("value", PAYLOAD_SKETCH_LG_K)).alias(
            "distinct_payloads_est"
        ),
    )


def approx_value_quantiles_by_type(
    spark: SparkSession,
    base: str,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Approximate 5/25/50/75/95th percentiles of finite values per device type."""
    rows = readings(spark, base, keep=(), stored=stored).select("device_type", finite("value").alias("fv"))
    probs = [0.05, 0.25, 0.5, 0.75, 0.95]
    agg = (
        rows.where(F.col("fv").isNotNull())
        .groupBy("device_type")
        .agg(
            F.count(F.lit(1)).alias("finite_readings"),
            F.percentile_approx("fv", probs, QUANTILE_ACCURACY).alias("q"),
        )
    )
    names = ["q05", "q25", "q50", "q75", "q95"]
    return agg.select(
        "device_type", "finite_readings", *[F.col("q")[i].alias(n) for i, n in enumerate(names)]
    )


def approx_heavy_devices(
    spark: SparkSession,
    base: str,
    report_share: float = 0.0075,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Devices sending a large share of accepted readings, with estimated counts.

    One pass builds a frequent-items sketch and the total count.  Devices whose
    estimate reaches ``report_share`` of the total are reported: with the
    sketch's error bound this includes every device at 1% or more and none
    under 0.5%.  At most 1 / ``report_share`` devices can reach the share; the
    sketch lists twice as many, for its estimates may lie too high.
    """
    listed = 2 * math.ceil(1 / report_share)
    if listed > HEAVY_ITEMS_TRACKED:
        raise ValueError(f"report_share must be at least {2 / HEAVY_ITEMS_TRACKED}, the least the sketch can tell")
    rows = readings(spark, base, keep=(), stored=stored)
    sketch = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(device_id, {listed}, {HEAVY_ITEMS_TRACKED})").alias("top"),
    )
    items = sketch.select("n", F.explode("top").alias("t"))
    return items.where(F.col("t.count") >= F.col("n") * report_share).select(
        F.col("t.item").alias("device_id"), F.col("t.count").cast("long").alias("readings_est")
    )
