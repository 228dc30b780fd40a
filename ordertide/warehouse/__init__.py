"""Jobs over a folder of Parquet tables.

The folder holds ``order_events.parquet`` (the typed order archive),
``order_messages.parquet`` (raw broker records), ``message_clients.parquet`` (who
sent them), ``backup_log.parquet`` (what the raw topic backup wrote) and
``metrics_in_30_seconds.parquet`` (the stored metrics table).  Every function
takes ``(spark, folder)``, reads the whole tables it needs and returns a lazy
DataFrame; nothing is collected.  Report parameters (categories, time range)
default to the evening flash-sale report and can be overridden.

Next to this module, ``<name>.sql`` holds an independent DuckDB statement of
what several of these jobs return, over views named after the tables; the
tests compare the two.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ordertide import plans
from ordertide.operators import messages, metrics, orders, sales, stored, topic
from ordertide.schema import WINDOW
from ordertide.session import scratch_path
from ordertide.sources import tables

# Default report parameters: the categories and the two evening hours of the 2026-03-03 flash sale.
REPORT_CATEGORIES = ("Electronics", "Garden & Outdoor")
REPORT_START = datetime(2026, 3, 3, 20, 0, 0)
REPORT_END = datetime(2026, 3, 3, 22, 0, 0)
REPORT_KEY = (datetime(2026, 3, 3, 20, 0, 30), "Electronics")
FIVE_MINUTES = "5 minutes"


def sql_text(name: str) -> str | None:
    """The DuckDB statement stored beside this module for job ``name``, if there is one."""
    path = os.path.join(os.path.dirname(__file__), f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as handle:
        return handle.read()


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_order_events(spark, tables.table_path(folder, "order_events"))


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_order_messages(spark, tables.table_path(folder, "order_messages"))


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_metrics(spark, tables.table_path(folder, "metrics_in_30_seconds"))


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return orders.dedupe_orders(_events(spark, folder))


def _valid_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.decode_order_messages(_messages(spark, folder))


def _counted_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.dedupe_order_messages(_valid_messages(spark, folder))


# Order archive ---------------------------------------------------------------

def window_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, average order value, order count and distinct products per 30 s window and category."""
    return metrics.window_metrics(_orders(spark, folder))


def window_metrics_5_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """The window metrics over five-minute windows."""
    return metrics.window_metrics(_orders(spark, folder), FIVE_MINUTES)


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per window and category."""
    return metrics.revenue_by_category(_orders(spark, folder))


def avg_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Average order value per window and category."""
    return metrics.avg_order_value(_orders(spark, folder))


def order_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per window and category."""
    return metrics.order_volume(_orders(spark, folder))


def order_volume_by_continent(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per window and customer continent."""
    return metrics.order_volume_by_continent(_orders(spark, folder))


def order_volume_by_continent_and_category(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per window, category and continent."""
    return metrics.order_volume_by_continent(_orders(spark, folder), by_category=True).select(
        "window_start", "product_category", "continent", "order_volume"
    )


def unique_products(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct products per window and category, as JSON text."""
    return metrics.unique_products(_orders(spark, folder))


def unique_products_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct products per window over all categories, and how many."""
    return metrics.unique_products_by_window(_orders(spark, folder))


def approx_unique_products_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct products per window, from a fixed-size sketch per window."""
    return metrics.approx_unique_products(_orders(spark, folder))


def approx_unique_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct products per window and category."""
    return metrics.approx_unique_products(_orders(spark, folder), by=("product_category",))


def check_window_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Window and category groups whose metrics do not fit the table, with reasons."""
    return metrics.check_window_metrics(_orders(spark, folder))


def rejected_order_events(spark: SparkSession, folder: str) -> DataFrame:
    """Archived rows missing a required field, with reasons."""
    return orders.rejected_order_events(_events(spark, folder))


def dedupe_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One valid row per order: the first received."""
    return _orders(spark, folder)


def assign_window(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived row with a time, with its 30-second window."""
    return orders.assign_window(_events(spark, folder), WINDOW)


def category_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Per window, categories that differ only in case or outer spaces, with their spellings."""
    return metrics.category_variants(_orders(spark, folder))


def hourly_unique_products(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct products per hour, merged from the 30-second sketches."""
    return metrics.rollup_unique_products(metrics.product_sketches(_orders(spark, folder)), "1 hour")


def reconcile_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Keys where the stored table disagrees with metrics recomputed from the archive."""
    return stored.reconcile_metrics(_stored(spark, folder), window_metrics(spark, folder))


def correction_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Windows that would change if the last correction of each order counted instead of its first record."""
    return orders.correction_impact(_events(spark, folder))


# Sales reports ---------------------------------------------------------------

def sales_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents in which a category sold over five times its average window of the hour before."""
    return sales.sales_spikes(_orders(spark, folder))


def best_selling_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-selling products per day and category."""
    return sales.best_selling_products(_orders(spark, folder))


def suspicious_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders over a hundred times their category's median amount, and the window revenue they distort."""
    return sales.suspicious_amounts(_orders(spark, folder))


# Order messages --------------------------------------------------------------

def decode_order_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid order message, decoded."""
    return _valid_messages(spark, folder)


def rejected_order_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every invalid order message with its reason."""
    return messages.rejected_order_messages(_messages(spark, folder))


def rejected_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid messages per partition and reason."""
    return messages.rejected_message_counts(rejected_order_messages(spark, folder))


def redelivered_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders delivered more than once, and how many versions they had."""
    return messages.redelivered_orders(_valid_messages(spark, folder))


def dedupe_order_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One valid message per order: the first sent."""
    return _counted_messages(spark, folder)


def window_metrics_from_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Window metrics of the valid, deduplicated messages."""
    return metrics.window_metrics(_counted_messages(spark, folder))


def late_order_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Counted orders a 60-second watermark may drop, in send order."""
    valid = _valid_messages(spark, folder)
    return messages.late_order_messages(valid, messages.dedupe_order_messages(valid))


def recover_rejected_orders(spark: SparkSession, folder: str, rejected_path: str | None = None) -> DataFrame:
    """Metrics of the windows that regain orders whose messages were wrongly typed.

    What stays rejected is written to ``rejected_path``, a new scratch folder by default.
    """
    return plans.recover_rejected_orders(_messages(spark, folder), rejected_path or scratch_path(spark, "still-rejected"))


def client_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid messages, redeliveries, changed resends and wrong clocks per producer client."""
    clients = tables.read_message_clients(spark, tables.table_path(folder, "message_clients"))
    return topic.client_faults(_messages(spark, folder), clients)


def check_topic_backup(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records whose raw backup is missing, damaged or repeated."""
    log = tables.read_backup_log(spark, tables.table_path(folder, "backup_log"))
    return topic.check_topic_backup(_messages(spark, folder), log)


# Stored metrics --------------------------------------------------------------

def read_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored metrics row, in the declared types."""
    return _stored(spark, folder)


def check_stored_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows that break the table's rules, with reasons."""
    return stored.check_stored_metrics(_stored(spark, folder))


def duplicate_metric_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys stored more than once."""
    return stored.duplicate_metric_keys(_stored(spark, folder))


def dedupe_stored_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table with one row per key, the latest loaded."""
    return stored.dedupe_stored_metrics(_stored(spark, folder))


def inconsistent_stored_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows whose values contradict each other."""
    return stored.inconsistent_stored_metrics(_stored(spark, folder))


def metrics_for_category(spark: SparkSession, folder: str, categories=REPORT_CATEGORIES) -> DataFrame:
    """Stored history of the given categories."""
    return stored.metrics_for_category(_stored(spark, folder), *categories)


def metrics_between(spark: SparkSession, folder: str, start: datetime = REPORT_START,
                    end: datetime = REPORT_END) -> DataFrame:
    """Stored rows whose window starts in ``[start, end)``."""
    return stored.metrics_between(_stored(spark, folder), start, end)


def metrics_at(spark: SparkSession, folder: str, key=REPORT_KEY) -> DataFrame:
    """Stored rows of one key."""
    return stored.metrics_at(_stored(spark, folder), *key)


def category_totals_between(spark: SparkSession, folder: str, start: datetime = REPORT_START,
                            end: datetime = REPORT_END) -> DataFrame:
    """Dashboard totals per category over ``[start, end)``."""
    return stored.category_totals_between(_stored(spark, folder), start, end)


def hourly_category_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly revenue and orders per category from the stored rows."""
    return stored.hourly_category_totals(_stored(spark, folder))


def daily_category_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue and orders per category from the stored rows."""
    return stored.daily_category_totals(_stored(spark, folder))


def metrics_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per window date: stored rows, newest window and load time, and the load lag."""
    return stored.metrics_freshness(_stored(spark, folder))
