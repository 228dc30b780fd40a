"""Strict decoding of order message bodies.

A body is valid when it is UTF-8 text holding one JSON object with the six
order fields of the right JSON types.  ``from_json`` cannot tell a JSON string
from a number (it turns ``"12.20"`` into a decimal and ``5`` into the string
``"5"``), so bodies are parsed into a ``VARIANT``, which keeps the JSON type of
every value, and each field is checked against it.  All of it runs in the JVM.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordertide.functions.money import round_cents
from pyspark.sql import types as T

from ordertide.schema import MAX_AMOUNT, ORDER_BODY_SCHEMA

# Reasons a message is set aside, in the order they are tested.
EMPTY = "empty"
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
BAD_VALUE = "bad_value"
REASONS = (EMPTY, MALFORMED, MISSING_FIELD, BAD_VALUE)

# YYYY-MM-DDTHH:MM:SS with an optional fraction of one to six digits; there is no year 0.
EVENT_TIME_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
# A number as JSON writes it, and nothing else.
NUMBER_PATTERN = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Seconds since 1970 of the years 1 to 9999, which the text form of a time can name.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799
# JSON allows space, tab, carriage return and line feed around a value.
OBJECT_START = r"^[ \t\r\n]*\{"

STRING_FIELDS = tuple(
    f.name for f in ORDER_BODY_SCHEMA.fields if isinstance(f.dataType, T.StringType) and f.name != "event_time"
)
# JSON value types (as ``schema_of_variant`` names them) each declared type accepts.
INTEGER_TYPES = ("BIGINT",)
NUMBER_TYPES = ("BIGINT", "DOUBLE", "FLOAT")


def parse_body(value: str | Column = "value") -> Column:
    """The body parsed into a ``VARIANT`` (null when it does not begin with JSON).

    Spark's parser ignores what follows the first value.  So the body is parsed as the first element of an
    array that ends with a hash of the body: with anything more in the body, the second element is not that hash.
    A field name that occurs twice in one object makes the body malformed.
    """
    raw = F.col(value) if isinstance(value, str) else value
    return F.try_parse_json(F.concat(F.lit("["), raw.cast("string"), F.lit(","), F.xxhash64(raw).cast("string"), F.lit("]")))


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def body_fields(body: str | Column) -> Column:
    """The declared fields of a parsed body as a struct of ``VARIANT`` values, in one pass.

    A field is null when absent and a variant null when the JSON says ``null``.
    """
    spec = ", ".join(f"{f.name} variant" for f in ORDER_BODY_SCHEMA.fields)
    return F.try_variant_get(_as_col(body), "$[0]", f"struct<{spec}>")


def body_values(body: str | Column) -> Column:
    """The declared fields of a parsed body, cast to their types, in one pass.

    The casts are lenient (a JSON string ``"12"`` becomes the number 12), so
    these values only count once ``decode_body`` has checked the JSON types.
    ``amount`` stays text, so that it is rounded only once.
    """
    typed = ", ".join(
        f"{f.name} {'string' if f.name == 'amount' else f.dataType.simpleString()}"
        for f in ORDER_BODY_SCHEMA.fields
    )
    return F.try_variant_get(_as_col(body), "$[0]", f"struct<{typed}>")


def lenient_fields(fields: str | Column, values: str | Column) -> tuple[Column, Column]:
    """``body_fields`` and ``body_values`` with wrongly typed fields read as what they clearly mean.

    An order id or amount sent as a string that is a JSON number stands for that number, and an event time sent as an
    integer for that many seconds since 1970 UTC.  Everything else stays as it is, for ``decode_body`` to judge.
    """
    fields, values = _as_col(fields), _as_col(values)

    def number(name: str) -> Column:
        text = F.try_variant_get(fields[name], "$", "string")
        quoted = (F.schema_of_variant(fields[name]) == "STRING") & text.rlike(NUMBER_PATTERN)
        return F.coalesce(F.when(quoted, F.try_parse_json(text)), fields[name])

    seconds = F.when(
        F.schema_of_variant(fields["event_time"]).isin(*INTEGER_TYPES), F.try_variant_get(fields["event_time"], "$", "bigint")
    )
    seconds = F.when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds)
    wall = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    iso = F.replace(wall.cast("string"), F.lit(" "), F.lit("T"))
    read = {"order_id": number("order_id"), "amount": number("amount")}
    read["event_time"] = F.coalesce(iso.cast("variant"), fields["event_time"])
    typed = {
        "order_id": F.try_variant_get(read["order_id"], "$", "bigint"),
        "amount": F.try_variant_get(read["amount"], "$", "string"),
        "event_time": F.coalesce(iso, values["event_time"]),
    }
    names = [f.name for f in ORDER_BODY_SCHEMA.fields]
    return (
        F.struct(*[read.get(n, fields[n]).alias(n) for n in names]),
        F.struct(*[typed.get(n, values[n]).alias(n) for n in names]),
    )


def decode_body(value: str | Column = "value", body: str | Column | None = None,
                fields: str | Column | None = None, values: str | Column | None = None) -> Column:
    """Decode a binary message body into a struct, checked against ``ORDER_BODY_SCHEMA``.

    The struct holds ``reason`` (null for a valid body, else one of
    ``REASONS``, the first that applies) and the six typed order fields,
    which are only meaningful when ``reason`` is null.

    ``body``, ``fields`` and ``values`` may name columns already holding
    ``parse_body``, ``body_fields`` and ``body_values``; computing them in
    earlier projections parses and walks each body only once.
    """
    raw = _as_col(value)
    text = raw.cast("string")
    body = parse_body(raw) if body is None else _as_col(body)
    fields = body_fields(body) if fields is None else _as_col(fields)
    values = body_values(body) if values is None else _as_col(values)

    # JSON type of each field; absent fields give null and JSON nulls 'VOID'.
    types = {f.name: F.coalesce(F.schema_of_variant(fields[f.name]), F.lit("VOID")) for f in ORDER_BODY_SCHEMA.fields}
    # Digits are cut, not rounded, before the one rounding to cents.
    digits = F.regexp_replace(values["amount"], r"(\.[0-9]{24})[0-9]+$", "$1")
    amount = round_cents(digits.try_cast("decimal(38,24)"))
    event_text = values["event_time"]
    event_time = event_text.try_cast("timestamp_ntz")

    is_empty = raw.isNull() | (F.octet_length(raw) == 0)
    complete = F.coalesce(F.try_variant_get(body, "$[1]", "bigint") == F.xxhash64(raw), F.lit(False))
    is_malformed = ~F.is_valid_utf8(raw) | ~text.rlike(OBJECT_START) | ~complete
    is_missing = F.lit(False)
    for t in types.values():
        is_missing = is_missing | (t == "VOID")

    numeric = types["amount"].startswith("DECIMAL") | types["amount"].isin(*NUMBER_TYPES)
    fits = F.abs(amount) <= F.lit(Decimal(MAX_AMOUNT))
    good = (
        types["order_id"].isin(*INTEGER_TYPES)
        & (types["event_time"] == "STRING")
        & event_text.rlike(EVENT_TIME_PATTERN)
        & event_time.isNotNull()
        & numeric
        & fits
    )
    for name in STRING_FIELDS:
        good = good & (types[name] == "STRING")

    reason = (
        F.when(is_empty, F.lit(EMPTY))
        .when(is_malformed, F.lit(MALFORMED))
        .when(is_missing, F.lit(MISSING_FIELD))
        .when(~F.coalesce(good, F.lit(False)), F.lit(BAD_VALUE))
    )
    return F.struct(
        reason.alias("reason"),
        values["order_id"].alias("order_id"),
        event_time.alias("event_time"),
        *[values[name].alias(name) for name in STRING_FIELDS],
        F.when(fits, amount).cast("decimal(12,2)").alias("amount"),
    )
