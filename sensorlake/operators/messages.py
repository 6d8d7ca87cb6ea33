"""DataFrame steps of the ingestion: parse, check, route and shape messages.

Each step takes and returns a DataFrame, works on batch and streaming input
alike and passes unrelated columns (ids, broker metadata) through.  None of
them shuffles: parsing and routing are narrow projections and filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.contract import (
    DEAD_LETTER_REASON,
    PAYLOAD_KEYS,
    READINGS_COLUMNS,
)
from sensorlake.functions.checks import (
    contract_errors_of,
    field_drift,
    gate,
    record_errors,
)
from sensorlake.functions.parsing import (
    decode_payload,
    entry_texts,
    event_date,
    event_time,
    json_number,
    object_of_wrapped,
    parse_payload,
    payload_entries,
    wrapped_payload,
)

RULES = ("gate", "record_rules", "contract")


def _others(df: DataFrame, drop: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in drop]


def decode_messages(df: DataFrame, value: str = "value") -> DataFrame:
    """Replace the payload bytes with their text, ``raw_json``."""
    return df.select(*_others(df, [value]), decode_payload(value).alias("raw_json"))


def parse_text(df: DataFrame, raw_json: str = "raw_json") -> DataFrame:
    """Add the six parsed reading fields and ``event_time`` to payload text.

    The payload is parsed once per row: the parsed struct is expanded with
    ``inline`` rather than by reading its fields one by one, which would let
    the optimizer copy the parse into every filter that uses a field.
    """
    keep = _others(df, list(PAYLOAD_KEYS) + ["event_time"])
    parsed = df.select(*keep, F.inline(F.array(parse_payload(raw_json))))
    return parsed.select(
        *keep,
        "device_id",
        "device_type",
        "timestamp",
        json_number("value").alias("value"),
        "unit",
        "status",
        event_time("timestamp").alias("event_time"),
    )


def parse_messages(df: DataFrame, value: str = "value") -> DataFrame:
    """Decode and parse landed messages; one output row per input row."""
    return parse_text(decode_messages(df, value))


def pinned(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed exactly once per row.

    The optimizer may copy a projected expression into every later filter or
    projection that refers to it; for a JSON parse that would multiply the
    cost.  Values produced by a generator are never copied, so the
    expressions are wrapped in a one-row ``inline``.
    """
    row = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(row)))


def with_payload_object(df: DataFrame, raw_json: str = "raw_json") -> DataFrame:
    """Add ``payload_object``: the payload as a key map when it is one JSON object."""
    staged = pinned(df, __wrapped=wrapped_payload(raw_json))
    obj = object_of_wrapped(raw_json, "__wrapped")
    return pinned(staged, payload_object=obj).drop("__wrapped")


def with_contract_errors(df: DataFrame, raw_json: str = "raw_json") -> DataFrame:
    """Add ``contract_errors`` computed from the raw payload text."""
    staged = df if "payload_object" in df.columns else with_payload_object(df, raw_json)
    return pinned(staged, contract_errors=contract_errors_of(F.col("payload_object")))


def with_field_drift(df: DataFrame, raw_json: str = "raw_json") -> DataFrame:
    """Add ``missing`` and ``extra`` key lists computed from the raw payload text."""
    staged = df if "payload_object" in df.columns else with_payload_object(df, raw_json)
    drift = field_drift(F.col("payload_object"))
    return staged.withColumn("missing", drift["missing"]).withColumn("extra", drift["extra"])


def with_record_errors(df: DataFrame) -> DataFrame:
    """Add ``record_errors`` computed from the parsed fields."""
    return df.withColumn("record_errors", record_errors())


def with_acceptance(df: DataFrame, rule: str = "gate", name: str = "accepted") -> DataFrame:
    """Add a never-null boolean routing column for one of the three rules.

    ``gate`` is what the ingestion stores; ``record_rules`` and ``contract``
    are the stricter variants.  The contract rule reads ``raw_json``.
    """
    if rule == "gate":
        return df.withColumn(name, gate())
    if rule == "record_rules":
        return df.withColumn(name, F.size(record_errors()) == 0)
    if rule == "contract":
        staged = with_contract_errors(df)
        keep = [c for c in df.columns if c != name]
        return staged.select(*keep, (F.size("contract_errors") == 0).alias(name))
    raise ValueError(f"unknown routing rule {rule!r}; expected one of {RULES}")


def accepted_rows(df: DataFrame, rule: str = "gate") -> DataFrame:
    """Rows the rule accepts."""
    staged = with_acceptance(df, rule, "__accepted")
    return staged.where(F.col("__accepted")).drop("__accepted")


def rejected_rows(df: DataFrame, rule: str = "gate") -> DataFrame:
    """The exact complement of :func:`accepted_rows` (the rule is never null)."""
    staged = with_acceptance(df, rule, "__accepted")
    return staged.where(~F.col("__accepted")).drop("__accepted")


def readings_table(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Shape accepted rows as readings: the table columns plus any ``keep`` ids."""
    staged = df.withColumn("event_date", event_date("event_time"))
    return staged.select(*READINGS_COLUMNS, *keep)


def new_fields_table(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per accepted row and payload key beyond the reading schema.

    ``field`` is the key.  ``content`` is a string's text, null for JSON null
    and else the JSON text as sent.  Of a repeated key the last one counts.
    Works on parsed rows that still have their ``raw_json``.
    """
    def is_new(entry: Column) -> Column:
        return ~entry["key"].isin(*PAYLOAD_KEYS)

    found = pinned(df, __entries=payload_entries("raw_json")).where(F.exists("__entries", is_new))
    # Only payloads with new fields are read a second time, for the text as sent.
    staged = pinned(found, __texts=entry_texts("raw_json"))
    entries, texts = F.col("__entries"), F.col("__texts")

    def with_text(entry: Column, i: Column) -> Column:
        text = F.get(texts, i)
        content = F.when(entry["value"].isNull() | text.rlike("^[\"']"), entry["value"]).otherwise(text)
        later = F.slice(entries, i + 2, F.size(entries))
        last = ~F.exists(later, lambda other: other["key"] == entry["key"])
        return F.struct(entry["key"].alias("field"), content.alias("content"), (is_new(entry) & last).alias("__kept"))

    rows = staged.select(*keep, "device_id", "event_time", F.inline(F.transform(entries, with_text))).where("__kept")
    return rows.drop("__kept").withColumn("event_date", event_date("event_time"))


def dead_letter_table(df: DataFrame, rejected_at: Column | None = None) -> DataFrame:
    """Wrap rejected payloads with rejection time, date and the fixed reason.

    ``rejected_at`` defaults to the current time, which in a stream is the
    time of the micro-batch and so is shared by all its rows.
    """
    clock = F.current_timestamp() if rejected_at is None else rejected_at
    return df.select(
        "raw_json",
        clock.alias("rejected_at"),
        F.lit(DEAD_LETTER_REASON).alias("reason"),
    ).withColumn("rejected_date", F.to_date("rejected_at"))


def accepted_readings(
    messages: DataFrame, keep: Sequence[str] = ("msg_id", "kafka_ts"), rule: str = "gate"
) -> DataFrame:
    """Readings the ingestion stores from landed messages, with ``keep`` ids.

    Reads only the columns it needs, so the scan prunes the rest.
    """
    source = messages.select(*keep, "value")
    return readings_table(accepted_rows(parse_messages(source), rule), keep)


def encode_payload() -> Column:
    """The six reading fields of each row as UTF-8 JSON payload bytes.

    Text fields become JSON strings and ``value`` a JSON number.  NaN and the
    infinities are written as ``NaN`` and ``1e999`` / ``-1e999``, bare tokens
    that parse back to the same double (a quoted ``"NaN"`` would not).
    """
    text_fields = [k for k in PAYLOAD_KEYS if k != "value"]
    head = F.to_json(F.struct(*[F.col(k) for k in text_fields]), {"ignoreNullFields": "false"})
    v = F.col("value")
    number = (
        F.when(v.isNull(), F.lit("null"))
        .when(F.isnan(v), F.lit("NaN"))
        .when(v == F.lit(float("inf")), F.lit("1e999"))
        .when(v == F.lit(float("-inf")), F.lit("-1e999"))
        .otherwise(v.cast("string"))
    )
    opened = F.regexp_replace(head, r"\}\z", "")
    return F.concat(opened, F.lit(',"value":'), number, F.lit("}")).cast("binary")
