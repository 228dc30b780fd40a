"""Batch jobs over the order archive and the raw messages.

Each job reads whole tables, lets Catalyst push filters into the scans, and
writes through ``ordertide.sinks.store`` so only touched dates are rewritten.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.windows import wall_time, window_start
from ordertide.operators.lateness import DELAY, windows_needing_backfill
from ordertide.operators.messages import dedupe_order_messages, recover_messages, split_messages
from ordertide.operators.metrics import conform_metrics, metric_violations, window_aggregates, window_metrics
from ordertide.operators.orders import dedupe_orders, orders_of_both, rejected_order_events
from ordertide.schema import METRICS_KEY, WINDOW
from ordertide.sinks.store import replace_all, replace_keys, replace_windows, stamp_loaded_at


def metrics_from_archive(events: DataFrame, size: str = WINDOW) -> DataFrame:
    """Window metrics of the deduplicated order archive."""
    return window_metrics(dedupe_orders(events), size)


def metrics_from_messages(messages: DataFrame, size: str = WINDOW) -> DataFrame:
    """Window metrics of the valid, deduplicated order messages (the batch twin of the stream)."""
    orders, _ = split_messages(messages)
    return window_metrics(dedupe_order_messages(orders), size)


def orders_in_range(events: DataFrame, start: datetime, end: datetime, size: str = WINDOW) -> DataFrame:
    """Deduplicated orders whose window starts in ``[start, end)``.

    The winning row of an order is chosen over the whole archive, but only
    orders with some row in the range can win there.  So the range filter on
    ``event_time`` (pushed into the scan) finds those order ids first, and only
    their rows are deduplicated: the work grows with the range, and the
    semi-join becomes a broadcast when AQE measures the id set as small.
    """
    lo = wall_time(start)
    hi = wall_time(end)
    # A window starting before ``end`` may hold times up to one window length past it.
    candidates = (
        events.where((F.col("event_time") >= lo) & (F.col("event_time") < hi + F.expr(f"INTERVAL {size}")))
        .where(F.col("order_id").isNotNull())
        .select("order_id")
        .distinct()
    )
    orders = dedupe_orders(events.join(candidates, "order_id", "left_semi"))
    ws = window_start("event_time", size)
    return orders.where((ws >= lo) & (ws < hi))


def backfill_metrics(spark: SparkSession, events: DataFrame, table: str, start: datetime, end: datetime,
                     loaded_at: datetime | None = None, size: str = WINDOW) -> DataFrame:
    """Recompute the windows starting in ``[start, end)`` and replace them whole in ``table``.

    Recovers orders a stream dropped as late.  Rerunning gives the same table.
    Returns the rows written.
    """
    new_rows = stamp_loaded_at(window_metrics(orders_in_range(events, start, end, size), size), loaded_at)
    replace_windows(spark, table, new_rows, start, end)
    return new_rows


def repair_late_windows(spark: SparkSession, events: DataFrame, table: str, loaded_at: datetime | None = None,
                        size: str = WINDOW, delay: str = DELAY) -> DataFrame:
    """Recompute the groups that held late orders and replace exactly those keys in ``table``.

    Returns the keys that were repaired.
    """
    keys = windows_needing_backfill(dedupe_orders(events), size, delay).select(*METRICS_KEY).checkpoint()

    def in_keys(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("window_start", window_start("event_time", size))
        return rows.join(keys, list(METRICS_KEY), "left_semi").drop("window_start")

    # Only orders with some row in a repaired group can count there.
    candidates = in_keys(events).where("order_id IS NOT NULL").select("order_id").distinct()
    affected = in_keys(dedupe_orders(events.join(candidates, "order_id", "left_semi")))
    new_rows = stamp_loaded_at(window_metrics(affected, size), loaded_at)
    replace_keys(spark, table, new_rows, keys)
    return keys


def load_metrics_from_messages(spark: SparkSession, messages: DataFrame, table: str,
                               rejected_messages_path: str | None = None,
                               rejected_groups_path: str | None = None,
                               loaded_at: datetime | None = None, size: str = WINDOW) -> DataFrame:
    """Compute window metrics from all order messages and upsert them into ``table``.

    Invalid messages go to ``rejected_messages_path`` and groups that break
    the table's limits to ``rejected_groups_path`` (both Parquet, appended
    with ``quarantined_at``, the run's load time), each with its reasons.  Stored rows of written keys are
    replaced; all other rows stay.  Returns the rows written.
    """
    orders, rejected = split_messages(messages)
    stamp = wall_time(loaded_at) if loaded_at is not None else F.localtimestamp()
    if rejected_messages_path:
        rejected.withColumn("quarantined_at", stamp).write.mode("append").parquet(rejected_messages_path)
    checked = window_aggregates(dedupe_order_messages(orders), size).withColumn("reasons", metric_violations())
    checked = checked.checkpoint()
    if rejected_groups_path:
        checked.where(F.size("reasons") > 0).drop("products").withColumn("quarantined_at", stamp).write.mode(
            "append"
        ).parquet(rejected_groups_path)
    new_rows = stamp_loaded_at(conform_metrics(checked.where(F.size("reasons") == 0)), loaded_at)
    replace_keys(spark, table, new_rows)
    return new_rows


def _set_aside(rows: DataFrame, path: str, stamp) -> None:
    rows.withColumn("quarantined_at", stamp).write.mode("append").parquet(path)


def rebuild_metrics_table(spark: SparkSession, events: DataFrame, messages: DataFrame, table: str,
                          rejected_path: str | None = None, loaded_at: datetime | None = None,
                          size: str = WINDOW) -> DataFrame:
    """Compute ``table`` anew from every order in the archive or on the topic; nothing stored before stays.

    For a change of formula or a lost table.  An order in both sources counts once, as the archive has it.
    Under ``rejected_path``, incomplete archive rows (``events``), invalid messages (``messages``) and
    groups that break the table's limits (``groups``) are appended with their reasons.  Running it again gives
    the same table.  Returns the rows written.
    """
    orders, rejected = split_messages(messages)
    stamp = wall_time(loaded_at) if loaded_at is not None else F.localtimestamp()
    checked = window_aggregates(orders_of_both(events, orders), size).withColumn("reasons", metric_violations()).checkpoint()
    if rejected_path:
        _set_aside(rejected_order_events(events), f"{rejected_path}/events", stamp)
        _set_aside(rejected, f"{rejected_path}/messages", stamp)
        _set_aside(checked.where(F.size("reasons") > 0).drop("products"), f"{rejected_path}/groups", stamp)
    new_rows = stamp_loaded_at(conform_metrics(checked.where(F.size("reasons") == 0)), loaded_at)
    replace_all(spark, table, new_rows)
    return new_rows


def recover_rejected_orders(messages: DataFrame, rejected_path: str | None = None, size: str = WINDOW) -> DataFrame:
    """Metrics of the windows that lacked orders because their messages were wrongly typed.

    Each row is the whole group's metrics with the recovered orders in it, ready to be upserted, and
    ``recovered_orders`` says how many those are.  Messages that cannot be read leniently either are appended to
    ``rejected_path`` with their reasons.
    """
    orders, rejected = recover_messages(messages)
    if rejected_path:
        _set_aside(rejected, rejected_path, F.localtimestamp())
    groups = window_aggregates(orders, size, also={"recovered_orders": F.count_if("recovered")})
    fit = groups.where("recovered_orders > 0").where(F.size(metric_violations()) == 0)
    return conform_metrics(fit, also=["recovered_orders"])
