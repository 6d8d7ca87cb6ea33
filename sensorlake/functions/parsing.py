"""Column expressions that turn payload bytes into typed reading fields.

All of them are built-in Spark expressions, so they run inside the JVM,
work the same in batch and streaming plans, and never fail on bad input:
anything unreadable becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.contract import PAYLOAD_PARSE_SCHEMA, READABLE_TIME_PATTERN

# White space removed around timestamp texts: space, tab, newline, carriage
# return, form feed and vertical tab.
_WHITE_SPACE = " \t\n\r\f\u000b"

# Variant types that stand for a JSON number.
_NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"

# Texts that stand for numbers JSON cannot write, so senders may quote them.
_SPECIAL_NUMBERS = ("NaN", "Infinity", "+Infinity", "-Infinity", "+INF", "-INF")

# A JSON string in either kind of quotes, which the parser accepts alike.
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"' r"|'(?:[^'\\]++|\\.)*+'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_payload(value: Column | str) -> Column:
    """Message bytes as UTF-8 text, unchanged; null stays null."""
    return _col(value).cast("string")


def parse_payload(raw_json: Column | str) -> Column:
    """Struct of the six reading fields parsed from payload text.

    Fields are matched by exact key; extra keys are ignored and the last
    duplicate wins.  Numbers or objects in text fields keep their JSON text.
    ``value`` is left as a variant; see :func:`json_number`.  Text that is
    not valid UTF-8 is not JSON and gives all nulls.
    """
    return F.from_json(utf8_text(raw_json), PAYLOAD_PARSE_SCHEMA)


def utf8_text(raw_json: Column | str) -> Column:
    """The text when its bytes are valid UTF-8, else null."""
    raw = _col(raw_json)
    return F.when(F.is_valid_utf8(raw), raw)


def json_number(v: Column | str) -> Column:
    """A variant holding a JSON number as a double, else null.

    Quoted numbers, booleans, null and objects give null.  ``NaN``,
    ``Infinity`` and ``INF`` with a sign count as numbers, bare or quoted, and
    overflowing numbers give infinity.
    """
    v = _col(v)
    kind = F.schema_of_variant(v)
    text = F.try_variant_get(v, "$", "string")
    return F.when(kind.rlike(_NUMBER_TYPES), F.try_variant_get(v, "$", "double")).when(
        (kind == "STRING") & text.isin(*_SPECIAL_NUMBERS), text.try_cast("double")
    )


def event_time(timestamp: Column | str) -> Column:
    """Reading time from its text, as an instant; null when unreadable.

    Accepts an ISO date or date-time (T or space, optional fraction, Z or
    +hh:mm, no zone meaning UTC) and a year or year-month alone, after outer
    white space is removed.  Other forms Spark's cast would take, such as a
    bare time or a named zone, give null.
    """
    text = F.btrim(_col(timestamp), F.lit(_WHITE_SPACE))
    return F.when(text.rlike(READABLE_TIME_PATTERN), text.try_cast("timestamp"))


def event_date(ts: Column | str) -> Column:
    """UTC date of an instant (the session time zone is pinned to UTC)."""
    return F.to_date(_col(ts))


def payload_entries(raw_json: Column | str) -> Column:
    """All top-level keys of a payload with their content as text, in payload order.

    Strings are decoded and JSON null gives null; other content is written
    anew, so ``1.50`` reads ``1.5`` (:func:`entry_texts` has it as sent).  A
    repeated key appears once each time.
    """
    return F.map_entries(F.from_json(utf8_text(raw_json), "map<string,string>"))


def entry_texts(raw_json: Column | str) -> Column:
    """The JSON text of each top-level value of a payload, exactly as sent, in payload order.

    For payloads that :func:`payload_entries` can read.  The text is cut at
    brackets and commas outside strings, and the pieces of one value are
    joined again by counting open brackets.
    """
    pieces = F.regexp_extract_all(_col(raw_json), F.lit(f"(?s)(?:[^\"',{{}}\\[\\]]++|{_JSON_STRING})++|[,{{}}\\[\\]]"), F.lit(0))

    def add(state: Column, piece: Column) -> Column:
        depth = state["depth"] + F.when(piece.isin("{", "["), 1).when(piece.isin("}", "]"), -1).otherwise(0)
        ends = ((piece == ",") & (depth == 1)) | (piece.isin("}", "]") & (depth == 0))
        opens = piece.isin("{", "[") & (depth == 1)
        return F.struct(
            depth.alias("depth"),
            F.when(ends, F.array_append(state["done"], state["open"])).otherwise(state["done"]).alias("done"),
            F.when(ends | opens, "").otherwise(F.concat(state["open"], piece)).alias("open"),
        )

    start = F.struct(F.lit(0).alias("depth"), F.array().cast("array<string>").alias("done"), F.lit("").alias("open"))
    members = F.aggregate(pieces, start, add)["done"]
    return F.transform(members, lambda m: F.btrim(F.regexp_replace(m, rf"(?s)^\s*+(?:{_JSON_STRING})\s*+:", ""), F.lit(" \t\r\n")))


def wrapped_payload(raw_json: Column | str) -> Column:
    """The payload text inside ``[`` ... ``]``, parsed strictly as a variant.

    Strict parsing refuses single quotes, bare NaN and repeated keys.  The
    brackets make most text after the first value a syntax error.
    """
    return F.try_parse_json(F.concat(F.lit("["), utf8_text(raw_json), F.lit("]")))


def object_of_wrapped(raw_json: Column | str, wrapped: Column | str) -> Column:
    """The key map of a payload whose wrapped parse holds exactly one object.

    A stray ``]`` after the object closes the bracket and hides what follows
    it, so text with a ``]`` must also be the value of a one-key object.
    """
    raw, wrapped = _col(raw_json), _col(wrapped)
    single = F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    keyed = F.json_object_keys(F.concat(F.lit('{"v":'), utf8_text(raw), F.lit("}")))
    return F.when(
        raw.rlike(r"\}\s*\z") & single & (~raw.contains("]") | keyed.isNotNull()),
        F.try_variant_get(wrapped, "$[0]", "map<string,variant>"),
    )


def strict_object(raw_json: Column | str) -> Column:
    """The payload as a map of key to JSON value when it is exactly one object.

    The text must be one valid JSON object: double quotes, no NaN, no key
    twice and nothing but white space after it.  Anything else gives null.
    """
    return object_of_wrapped(raw_json, wrapped_payload(raw_json))


def is_json_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == F.lit("STRING"), F.lit(False))


def is_json_number(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).rlike(_NUMBER_TYPES), F.lit(False))


def json_text(v: Column) -> Column:
    """The text of a variant holding a JSON string, else null."""
    return F.when(is_json_string(v), F.try_variant_get(v, "$", "string"))
