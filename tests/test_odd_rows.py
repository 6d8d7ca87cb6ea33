"""Laws that must hold on the copy of the tables with nulls, repeated rows and
repeated keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sensorlake.plans import ingestion, messages, telemetry


@pytest.fixture(scope="module")
def odd(data_dir):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    return folder


def test_every_message_lands_once(spark, odd):
    row = ingestion.ingest_reconciliation(spark, odd).first()
    assert row["unaccounted"] == 0


def test_rule_lists_are_never_null(spark, odd):
    record = messages.record_errors_job(spark, odd)
    contract = messages.contract_errors(spark, odd)
    assert record.where(F.col("errors").isNull()).count() == 0
    assert contract.where(F.col("errors").isNull()).count() == 0
    assert messages.valid_records(spark, odd).where(F.col("valid").isNull()).count() == 0


def test_dedup_counts_add_up(spark, odd):
    readings = telemetry.readings(spark, odd, keep=()).count()
    copies = telemetry.readings_dedup(spark, odd).agg(F.sum("copies")).first()[0]
    assert copies == readings
