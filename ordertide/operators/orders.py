"""Order archive operators: validation, de-duplication and windowing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.windows import utc_wall_time, window_bounds, window_start
from ordertide.schema import ORDER_FIELDS, WINDOW


def complete(orders: DataFrame) -> DataFrame:
    """Rows whose six order fields are all present."""
    cond = F.lit(True)
    for name in ORDER_FIELDS:
        cond = cond & F.col(name).isNotNull()
    return orders.where(cond)


def null_reasons(columns=ORDER_FIELDS):
    """Sorted ``null:<column>`` reasons of a row, as an array column."""
    return F.array_sort(
        F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in columns]))
    )


def rejected_order_events(orders: DataFrame) -> DataFrame:
    """Archived rows missing one of the six order fields, with sorted ``null:<column>`` reasons.

    Repeated input rows give repeated output rows; empty strings count as present.
    """
    cond = F.lit(False)
    for name in ORDER_FIELDS:
        cond = cond | F.col(name).isNull()
    return orders.where(cond).select(*orders.columns, null_reasons().alias("reasons"))


def dedupe_orders(orders: DataFrame) -> DataFrame:
    """One row per ``order_id``: the first received complete row.

    Ties on ``received_at`` go to the smallest amount, then event time,
    product, category and continent (strings in code point order).  Rows with
    a missing field never win.  The pick is a ``min`` over a struct, an
    aggregate with a map-side partial step, so an order id repeated millions
    of times is reduced before the shuffle instead of landing whole in one task.
    """
    cols = [c for c in orders.columns if c != "order_id"]
    rank = ["received_at", "amount", "event_time", "product", "product_category", "continent"]
    rank += [c for c in cols if c not in rank]
    best = F.min(F.struct(*[F.col(c) for c in rank])).alias("_best")
    return (
        complete(orders)
        .groupBy("order_id")
        .agg(best)
        .select("order_id", *[F.col(f"_best.{c}").alias(c) for c in cols])
    )


def assign_window(orders: DataFrame, size: str = WINDOW, time_col: str = "event_time") -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window of each row.

    Rows without an event time are dropped; repeated rows are kept.
    """
    w = window_bounds(time_col, size)
    return (
        orders.where(F.col(time_col).isNotNull())
        .withColumn("_w", w)
        .select(*orders.columns, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"))
    )


def orders_of_both(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Every order of the archive or the topic once, as the archive has it if it is in both.

    ``events`` are archived rows and ``messages`` decoded valid messages.  Within the archive
    the first received complete row wins, as in ``dedupe_orders``, and on the topic the first sent message.
    Both rules are one ``min`` over a struct, so a single shuffle settles both sources.
    """
    rest = ["amount", "event_time", "product", "product_category", "continent"]
    archived = complete(events).select(
        "order_id", F.lit(0).alias("_source"), F.col("received_at").alias("_at"),
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"), *rest,
    )
    sent = messages.select(
        "order_id", F.lit(1).alias("_source"), utc_wall_time("timestamp").alias("_at"), "partition", "offset", *rest
    )
    best = F.min(F.struct("_source", "_at", "partition", "offset", *rest)).alias("_best")
    return archived.unionByName(sent).groupBy("order_id").agg(best).select("order_id", *[f"_best.{c}" for c in rest])


def correction_impact(events: DataFrame, size: str = WINDOW) -> DataFrame:
    """Windows and categories whose orders or revenue change if the last correction of each order counts.

    An order's first version is the one received first, its last the one received last; ties in either
    go to the smallest amount, then event time, product, category and continent.  Both are found in one pass.
    An order counts once by each, in that version's own window and category.
    """
    rest = ["amount", "event_time", "product", "product_category", "continent"]
    # Counting down to a fixed time makes the latest version the least.
    until = F.lit("1970-01-01").cast("timestamp_ntz") - F.col("received_at")
    versions = complete(events).groupBy("order_id").agg(
        F.min(F.struct("received_at", *rest)).alias("first"), F.min(F.struct(until.alias("until"), *rest)).alias("last")
    )

    def side(version: str, first: int, last: int):
        amount = F.col(f"{version}.amount")
        zero = F.lit(0).cast("decimal(12,2)")
        return F.struct(
            F.col(f"{version}.event_time").alias("event_time"), F.col(f"{version}.product_category").alias("product_category"),
            F.lit(first).alias("first_orders"), F.lit(last).alias("last_orders"),
            (amount if first else zero).alias("first_revenue"), (amount if last else zero).alias("last_revenue"),
        )

    same = F.struct(*[F.col(f"first.{c}") for c in rest]) == F.struct(*[F.col(f"last.{c}") for c in rest])
    counted = versions.select(F.inline(F.when(same, F.array(side("first", 1, 1))).otherwise(
        F.array(side("first", 1, 0), side("last", 0, 1)))))
    groups = counted.groupBy(window_start("event_time", size).alias("window_start"), "product_category").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("first_orders", "last_orders")],
        *[F.sum(c).cast("decimal(22,2)").alias(c) for c in ("first_revenue", "last_revenue")],
    )
    return groups.where("first_orders <> last_orders OR first_revenue <> last_revenue")
