"""Order messages: decoding, quarantine, redelivery and de-duplication.

Decoding is a projection (no shuffle) and works the same on a batch of
archived broker records and on a live stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.messages import body_fields, body_values, decode_body, lenient_fields, parse_body
from ordertide.operators.lateness import DELAY, mark_late

POSITION = ("partition", "offset", "timestamp")
DECODED = ("order_id", "event_time", "product", "product_category", "continent", "amount")


def classify_messages(messages: DataFrame, lenient: bool = False) -> DataFrame:
    """Every message with its position, ``reason`` (null when valid) and decoded fields.

    With ``lenient``, wrongly typed fields are read as what they clearly mean (see ``lenient_fields``), and ``recovered``
    marks the messages that are valid only so.

    Each body is parsed once and walked twice (once for the JSON types of
    the fields, once for their values), each step in its own projection;
    Catalyst keeps those projections apart because their results are used
    many times.  The decoded row leaves through a one-element ``inline``:
    a later filter on ``reason`` cannot be pushed below a generator, while
    through plain projections Catalyst would copy the whole decode into the
    scan's filter and run it twice per message.
    """
    parsed = messages.select(*POSITION, "value", parse_body("value").alias("_body"))
    walked = parsed.select(
        *POSITION, "value", "_body", body_fields("_body").alias("_fields"), body_values("_body").alias("_values")
    )
    also = []
    if lenient:
        fields, values = lenient_fields("_fields", "_values")
        changed = F.lit(False)
        for name, kind in (("order_id", "STRING"), ("amount", "STRING"), ("event_time", "BIGINT")):
            changed = changed | F.coalesce(F.schema_of_variant(F.col("_fields")[name]) == kind, F.lit(False))
        walked = walked.select(*POSITION, "value", "_body", fields.alias("_fields"), values.alias("_values"), changed.alias("recovered"))
        also = ["recovered"]
    decoded = decode_body("value", "_body", "_fields", "_values")
    row = F.struct(*POSITION, *also, *[decoded[c].alias(c) for c in ("reason", *DECODED)])
    return walked.select(F.inline(F.array(row)))


def split_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(orders, rejected)``: valid messages decoded, and invalid ones with their reason."""
    classified = classify_messages(messages)
    orders = classified.where(F.col("reason").isNull()).select(*POSITION, *DECODED)
    rejected = classified.where(F.col("reason").isNotNull()).select(*POSITION, "reason")
    return orders, rejected


def recover_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(orders, rejected)``, with messages of wrongly typed but readable fields among the orders.

    Every order id is there once.  A message that is valid as it stands always wins over one that was
    ``recovered``; among equals the first sent does.  ``rejected`` lists what cannot be read either way, with its reason.
    """
    classified = classify_messages(messages, lenient=True)
    rest = [c for c in DECODED if c != "order_id"]
    best = F.min(F.struct("recovered", "timestamp", "partition", "offset", *rest)).alias("_best")
    orders = classified.where("reason IS NULL").groupBy("order_id").agg(best).select("order_id", "_best.*")
    return orders, classified.where("reason IS NOT NULL").select(*POSITION, "reason")


def decode_order_messages(messages: DataFrame) -> DataFrame:
    """One typed order per valid message; every redelivery gives its own row."""
    return split_messages(messages)[0]


def rejected_order_messages(messages: DataFrame) -> DataFrame:
    """Every invalid message with the first reason that applies."""
    return split_messages(messages)[1]


def rejected_message_counts(rejected: DataFrame) -> DataFrame:
    """Invalid messages per partition and reason, with the first and last send time."""
    return rejected.groupBy("partition", "reason").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def redelivered_orders(orders: DataFrame) -> DataFrame:
    """Order ids carried by more than one valid message, and how many distinct versions they had.

    ``count_distinct`` over the decoded tuple is planned as a two-level
    aggregation (distinct by order and tuple first), so no order's copies are
    collected into one list.
    """
    version = F.struct("event_time", "product", "product_category", "continent", "amount")
    return (
        orders.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct(version).alias("versions"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .where(F.col("deliveries") > 1)
    )


def dedupe_order_messages(orders: DataFrame) -> DataFrame:
    """One row per order id: the valid message sent first (then lowest partition, then offset)."""
    rest = [c for c in orders.columns if c not in ("order_id", "timestamp", "partition", "offset")]
    rank = ["timestamp", "partition", "offset", *rest]
    return (
        orders.groupBy("order_id")
        .agg(F.min(F.struct(*rank)).alias("_first"))
        .select(
            *[F.col(f"_first.{c}").alias(c) for c in POSITION],
            "order_id",
            *[F.col(f"_first.{c}").alias(c) for c in rest],
        )
    )


def late_order_messages(orders: DataFrame, counted: DataFrame, delay: str = DELAY) -> DataFrame:
    """Counted orders a watermark ``delay`` behind would drop, judged in send order.

    The watermark follows every valid message (redeliveries included): it is
    the greatest event time among messages sent strictly earlier, minus ``delay``.
    """
    marked = mark_late(counted, orders.select("timestamp", "event_time"), "timestamp", delay)
    return marked.where("is_late").select("order_id", "partition", "offset", "timestamp", "event_time", "watermark")
