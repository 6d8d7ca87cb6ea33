"""Message-level jobs: decode, parse, check and re-encode each landed message.

Every job here is a narrow projection over ``sensor_messages``: one output
row per message, no shuffle, and only the columns it needs are scanned.
Each takes the folder holding the tables (``base``) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.checks import gate, iso_ok, record_errors, unit_ok
from sensorlake.functions.texts import contract_error_texts, record_error_texts
from sensorlake.operators.messages import (
    accepted_rows,
    decode_messages,
    encode_payload,
    parse_messages,
    with_contract_errors,
    with_field_drift,
)
from sensorlake.session import configure
from sensorlake.sources.tables import read_table, spread


def messages(spark: SparkSession, base: str) -> DataFrame:
    """The landed topic, ``sensor_messages``."""
    return read_table(configure(spark), base, "sensor_messages")


def parsed_messages(spark: SparkSession, base: str, keep=("msg_id",)) -> DataFrame:
    """Every message parsed, with ``keep`` columns carried along."""
    return parse_messages(spread(messages(spark, base).select(*keep, "value")))


def decode_payload(spark: SparkSession, base: str) -> DataFrame:
    """Payload bytes as text, untouched."""
    return decode_messages(spread(messages(spark, base).select("msg_id", "value")))


def parse_readings(spark: SparkSession, base: str) -> DataFrame:
    """Every message parsed into the six reading fields plus its reading time."""
    return parsed_messages(spark, base).select(
        "msg_id",
        "raw_json",
        "device_id",
        "device_type",
        "timestamp",
        "value",
        "unit",
        "status",
        "event_time",
    )


def validity_gate(spark: SparkSession, base: str) -> DataFrame:
    """The ingestion's acceptance decision for every message; never null."""
    return parsed_messages(spark, base).select("msg_id", gate().alias("accepted"))


def field_drift(spark: SparkSession, base: str) -> DataFrame:
    """Contract keys each payload lacks and unexpected keys it carries."""
    staged = with_field_drift(decode_messages(spread(messages(spark, base).select("msg_id", "value"))))
    return staged.select("msg_id", "missing", "extra")


def iso_timestamp_check(spark: SparkSession, base: str) -> DataFrame:
    """Whether each message's timestamp text is strict ISO 8601."""
    return parsed_messages(spark, base).select(
        "msg_id", "timestamp", iso_ok("timestamp").alias("iso_ok")
    )


def unit_check(spark: SparkSession, base: str) -> DataFrame:
    """Whether each message's unit is its device type's unit."""
    return parsed_messages(spark, base).select(
        "msg_id", unit_ok("device_type", "unit").alias("unit_ok")
    )


def contract_errors(spark: SparkSession, base: str) -> DataFrame:
    """Producer-contract failures of each raw payload, in rule order."""
    staged = with_contract_errors(decode_messages(spread(messages(spark, base).select("msg_id", "value"))))
    return staged.select("msg_id", F.col("contract_errors").alias("errors"))


def record_errors_job(spark: SparkSession, base: str) -> DataFrame:
    """Record-rule failures of each parsed message, in rule order."""
    return parsed_messages(spark, base).select("msg_id", record_errors().alias("errors"))


def valid_records(spark: SparkSession, base: str) -> DataFrame:
    """Whether each message passes every record rule; never null."""
    return parsed_messages(spark, base).select(
        "msg_id", (F.size(record_errors()) == 0).alias("valid")
    )


def encode_json(spark: SparkSession, base: str) -> DataFrame:
    """Accepted messages re-serialised as JSON payload bytes."""
    accepted = accepted_rows(parsed_messages(spark, base))
    return accepted.select("msg_id", encode_payload().alias("payload"))


def gate_vs_record_rules(spark: SparkSession, base: str) -> DataFrame:
    """Messages the ingestion stores although they break a record rule."""
    staged = parsed_messages(spark, base).select(
        "msg_id", gate().alias("accepted"), record_errors().alias("errors")
    )
    return staged.where(F.col("accepted") & (F.size("errors") > 0)).select("msg_id", "errors")


def gate_vs_contract(spark: SparkSession, base: str) -> DataFrame:
    """Messages the ingestion stores although they break the producer contract."""
    staged = with_contract_errors(parsed_messages(spark, base))
    return staged.where(gate() & (F.size("contract_errors") > 0)).select(
        "msg_id", F.col("contract_errors").alias("errors")
    )


def record_error_texts_job(spark: SparkSession, base: str) -> DataFrame:
    """Why each message breaks the record rules, in sentences."""
    return parsed_messages(spark, base).select("msg_id", record_error_texts().alias("texts"))


def contract_error_texts_job(spark: SparkSession, base: str) -> DataFrame:
    """Why each payload breaks the producer contract, in sentences for those who build the senders."""
    staged = with_contract_errors(parsed_messages(spark, base))
    return staged.select(
        "msg_id", contract_error_texts(F.col("contract_errors"), F.col("payload_object")).alias("texts")
    )
