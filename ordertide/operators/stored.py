"""Queries and checks over the stored metrics table.

The store enforces none of the table's declared rules, so these jobs find
rows that break them, repair repeated keys, and serve the dashboard reads the
table's indexes were built for.  All are scans, filters and one-key
aggregations; none needs more than one shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.money import average_cents
from ordertide.functions.text import canonical_products_json, is_canonical_products
from ordertide.functions.windows import wall_time
from ordertide.schema import MAX_CATEGORY_CHARS, METRICS_COLUMNS, METRICS_KEY, METRICS_VALUES

REQUIRED = METRICS_KEY + METRICS_VALUES


def keyed(metrics: DataFrame) -> DataFrame:
    """Rows whose key columns are both present."""
    return metrics.where(F.col("window_start").isNotNull() & F.col("product_category").isNotNull())


def check_stored_metrics(metrics: DataFrame) -> DataFrame:
    """Stored rows breaking a declared rule, with sorted reasons.

    Reasons: ``null:<column>`` for each missing required column and
    ``category_too_long`` for a category over 400 characters.  A missing
    ``loaded_at`` is allowed; repeated keys are judged by ``duplicate_metric_keys``.
    """
    reasons = F.array_sort(
        F.array_compact(
            F.array(
                *[F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in REQUIRED],
                F.when(F.char_length("product_category") > MAX_CATEGORY_CHARS, F.lit("category_too_long")),
            )
        )
    )
    return (
        metrics.select(*METRICS_COLUMNS, reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
    )


def duplicate_metric_keys(metrics: DataFrame) -> DataFrame:
    """Keys held by two or more stored rows, with how many."""
    return (
        keyed(metrics)
        .groupBy(*METRICS_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def dedupe_stored_metrics(metrics: DataFrame) -> DataFrame:
    """One row per key: the latest loaded, ties to the greatest values.

    Order of preference: ``loaded_at``, revenue, volume, average, product
    text; a null is lowest everywhere.  ``max`` over a struct compares field by
    field with nulls first, which is exactly that order, and it aggregates
    map-side before the shuffle.
    """
    rank = (
        "loaded_at",
        "revenue_per_window_per_category",
        "order_volume_per_continent",
        "avg_order_value_per_category",
        "unique_products_ordered_per_window",
    )
    return (
        keyed(metrics)
        .groupBy(*METRICS_KEY)
        .agg(F.max(F.struct(*[F.col(c) for c in rank])).alias("_best"))
        .select(*METRICS_KEY, *[F.col(f"_best.{c}").alias(c) for c in rank])
        .select(*METRICS_COLUMNS)
    )


def inconsistent_stored_metrics(metrics: DataFrame) -> DataFrame:
    """Complete stored rows whose values contradict each other, with sorted problems.

    Problems: ``volume_not_positive``; ``average_mismatch`` (the average is
    not revenue / volume rounded to cents); ``products_not_canonical`` (the
    text is not a compact, sorted JSON array of distinct strings); and
    ``more_products_than_orders``.
    """
    complete = metrics
    for c in REQUIRED:
        complete = complete.where(F.col(c).isNotNull())
    volume = F.col("order_volume_per_continent")
    canonical = is_canonical_products(F.col("unique_products_ordered_per_window"))
    listed = F.size(F.from_json(canonical_products_json(F.col("unique_products_ordered_per_window")), "array<string>"))
    problems = F.array_sort(
        F.array_compact(
            F.array(
                F.when(volume < 1, F.lit("volume_not_positive")),
                F.when(
                    (volume >= 1)
                    & (
                        average_cents(F.col("revenue_per_window_per_category"), volume)
                        != F.col("avg_order_value_per_category")
                    ),
                    F.lit("average_mismatch"),
                ),
                F.when(~canonical, F.lit("products_not_canonical")),
                F.when(canonical & (listed > volume), F.lit("more_products_than_orders")),
            )
        )
    )
    return complete.select(*METRICS_COLUMNS, problems.alias("problems")).where(F.size("problems") > 0)


def metrics_for_category(metrics: DataFrame, *categories: str) -> DataFrame:
    """Stored rows of the given categories, matched exactly; pushed into the scan as ``In``."""
    return metrics.where(F.col("product_category").isin(list(categories)))


def _on_dates(metrics: DataFrame, first: datetime, last: datetime) -> DataFrame:
    """Bound the partition column, if ``metrics`` has it, so that other dates are not even listed."""
    if "window_date" not in metrics.columns:
        return metrics
    return metrics.where(F.col("window_date").between(F.lit(first.date()), F.lit(last.date())))


def metrics_between(metrics: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Stored rows whose window starts in ``[start, end)``; pushed into the scan.

    With the column ``window_date`` (``read_metrics_table(..., with_date=True)``), only the range's dates are read.
    """
    ws = F.col("window_start")
    return _on_dates(metrics, start, end).where((ws >= wall_time(start)) & (ws < wall_time(end)))


def metrics_at(metrics: DataFrame, window_start: datetime, category: str) -> DataFrame:
    """Every stored copy of one key; prunes dates like ``metrics_between``."""
    return _on_dates(metrics, window_start, window_start).where(
        (F.col("window_start") == wall_time(window_start))
        & (F.col("product_category") == F.lit(category))
    )


def _totals(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("revenue_per_window_per_category").alias("revenue"),
        F.sum("order_volume_per_continent").cast("bigint").alias("orders"),
        F.count(F.lit(1)).alias("stored_rows"),
    )


def category_totals_between(metrics: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Revenue, orders and stored rows per category over windows starting in ``[start, end)``."""
    rows = metrics_between(metrics, start, end).where(F.col("product_category").isNotNull())
    return _totals(rows, ["product_category"])


def hourly_category_totals(metrics: DataFrame) -> DataFrame:
    """The stored 30-second rows rolled up to hours per category."""
    rows = keyed(metrics).withColumn("hour_start", F.window("window_start", "1 hour").start)
    return _totals(rows, ["hour_start", "product_category"])


def daily_category_totals(metrics: DataFrame) -> DataFrame:
    """The stored 30-second rows rolled up to UTC days per category."""
    rows = keyed(metrics).withColumn("day", F.to_date("window_start"))
    return _totals(rows, ["day", "product_category"])


def metrics_freshness(metrics: DataFrame) -> DataFrame:
    """Per window date: stored rows, the latest window and load time, and how far loads lag behind.

    ``load_lag_seconds`` is the newest ``loaded_at`` minus the end of the
    newest window of that date (negative when loads ran ahead of the data,
    null when no row of the date has a load time).
    """
    rows = metrics.where(F.col("window_start").isNotNull()).withColumn("window_date", F.to_date("window_start"))
    agg = rows.groupBy("window_date").agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.max("window_start").alias("latest_window_start"),
        F.max("loaded_at").alias("latest_loaded_at"),
        F.sum(F.col("loaded_at").isNull().cast("int")).cast("bigint").alias("rows_without_load_time"),
    )
    lag = F.expr("timestampdiff(MICROSECOND, latest_window_start, latest_loaded_at)") - F.lit(30_000_000)
    return agg.withColumn("load_lag_seconds", (lag / 1_000_000).cast("decimal(20,6)"))


def reconcile_metrics(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Keys where the stored table disagrees with recomputed metrics.

    ``status`` is the first of: ``duplicate`` (more than one stored row),
    ``missing`` (computed only), ``extra`` (stored only), ``different`` (a
    value differs; null differs from everything).  Both sides are grouped by
    the key, so the full outer join reuses that partitioning.
    """
    s = (
        keyed(stored)
        .groupBy(*METRICS_KEY)
        .agg(
            F.count(F.lit(1)).alias("stored_rows"),
            *[F.max(c).alias(f"s_{c}") for c in METRICS_VALUES],
        )
    )
    c = computed.select(*METRICS_KEY, *[F.col(v).alias(f"c_{v}") for v in METRICS_VALUES]).withColumn(
        "_computed", F.lit(True)
    )
    joined = s.join(c, list(METRICS_KEY), "full_outer")
    differs = F.lit(False)
    for v in METRICS_VALUES:
        differs = differs | ~F.coalesce(F.col(f"s_{v}") == F.col(f"c_{v}"), F.lit(False))
    rows = F.coalesce(F.col("stored_rows"), F.lit(0)).cast("bigint")
    status = (
        F.when(rows > 1, F.lit("duplicate"))
        .when(rows == 0, F.lit("missing"))
        .when(F.col("_computed").isNull(), F.lit("extra"))
        .when(differs, F.lit("different"))
    )
    return joined.select(*METRICS_KEY, status.alias("status"), rows.alias("stored_rows")).where(
        F.col("status").isNotNull()
    )
