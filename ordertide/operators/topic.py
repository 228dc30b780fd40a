"""Watching the order topic: who sends faulty messages, and whether the raw backup is whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.windows import utc_wall_time
from ordertide.operators.messages import DECODED, classify_messages

RECORD = ("partition", "offset")
RETENTION = "168 hours"


def client_faults(messages: DataFrame, clients: DataFrame, retention: str = RETENTION) -> DataFrame:
    """Per producer client: its messages, and how many are invalid, redelivered, changed or from a wrong clock.

    ``clients`` names the sender of a record (partition, offset); messages without one count under a null client.
    A valid message is redelivered when an earlier one carried its order, from any client, and changed when it
    also differs from the order's first message.  A clock is wrong when the order lies after the message or
    more than ``retention`` before it.

    Messages are first counted per client, order and content, so that a storm of copies of one order is a
    single row when the order's first message is looked up.
    """
    sent = utc_wall_time("timestamp")
    content = [c for c in DECODED if c != "order_id"]
    off = (F.col("event_time") > sent) | (F.col("event_time") < sent - F.expr(f"INTERVAL {retention}"))
    senders = clients.groupBy(*RECORD).agg(F.min("client_id").alias("client_id"))
    read = classify_messages(messages).join(senders, list(RECORD), "left")
    valid = F.col("reason").isNull()
    copies = (
        read.groupBy("client_id", valid.alias("_valid"), *[F.when(valid, F.col(c)).alias(c) for c in DECODED])
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count_if(off).alias("_off"),
            F.min(F.struct("timestamp", *RECORD)).alias("_at"),
        )
    )
    first = F.min(F.struct("_at", *content)).over(Window.partitionBy("order_id", "_valid"))
    ranked = copies.withColumn("_first", first)
    differs = F.struct(*content) != F.struct(*[F.col(f"_first.{c}") for c in content])
    again = F.col("_n") - (F.col("_at") == F.col("_first._at")).cast("int")

    def total(amount, condition):
        return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0)).cast("bigint")

    good = F.col("_valid")
    return ranked.groupBy("client_id").agg(
        F.sum("_n").alias("messages"),
        total(F.col("_n"), ~good).alias("invalid"),
        total(again, good).alias("redelivered"),
        total(F.col("_n"), good & differs).alias("changed"),
        total(F.col("_off"), good).alias("wrong_clock"),
    )


def check_topic_backup(messages: DataFrame, log: DataFrame) -> DataFrame:
    """Records of the topic whose raw backup is missing, damaged or repeated, the first that applies.

    ``log`` has a row per record written, with the length and CRC-32 of the body.  Only those two numbers of
    a message are moved, not its body, and both sides are reduced together in a single shuffle: a record is
    undamaged when the least and the greatest log entry equal it.
    """
    body = F.struct(F.octet_length("value").cast("bigint").alias("size"), F.crc32("value").alias("sum"))
    nothing = F.lit(None).cast("struct<size:bigint,sum:bigint>")
    entry = F.struct(F.col("value_bytes").alias("size"), F.col("value_crc32").alias("sum"))
    both = messages.select(*RECORD, body.alias("sent"), nothing.alias("written")).unionByName(
        log.select(*RECORD, nothing.alias("sent"), entry.alias("written"))
    )
    records = both.groupBy(*RECORD).agg(
        F.min("sent").alias("sent"),
        F.min("written").alias("low"),
        F.max("written").alias("high"),
        F.count("written").alias("log_rows"),
    )
    same = F.col("low").eqNullSafe(F.col("sent")) & F.col("high").eqNullSafe(F.col("sent"))
    status = F.when(F.col("log_rows") == 0, "missing").when(~same, "damaged").when(F.col("log_rows") > 1, "repeated")
    return records.where("sent IS NOT NULL").select(*RECORD, status.alias("status"), "log_rows").where("status IS NOT NULL")
