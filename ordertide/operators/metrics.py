"""Window metrics per product category, and the breakdowns behind them.

Every function takes deduplicated orders (batch or streaming) and groups them
by tumbling event-time window.  The group-by is one shuffle on the window and
key; sums, counts and ``collect_set`` all have map-side partial aggregation,
so a flash-sale group that holds a large share of the rows arrives at its
reducer as one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.money import average_cents, fits_abs
from ordertide.functions.text import products_json
from ordertide.functions.windows import window_bounds, window_start
from ordertide.schema import MAX_AVERAGE, MAX_CATEGORY_CHARS, MAX_REVENUE, MAX_VOLUME, WINDOW

# Size of the distinct-product sketches: 2**12 HLL slots, about 1.6% standard error,
# at most a few kilobytes per group.
SKETCH_LG_K = 12


def window_aggregates(orders: DataFrame, size: str = WINDOW, by=("product_category",),
                      time_col: str = "event_time", also: dict | None = None) -> DataFrame:
    """Unrounded metrics per window and ``by`` columns.


    Columns: ``window_start``, the ``by`` columns, ``revenue`` (exact sum,
    ``decimal(22,2)``), ``order_count`` (bigint), ``average`` (rounded to
    cents, before any narrowing) and ``products`` (the distinct product
    names).  Grouping is on the ``window`` struct itself, so on a stream
    with a watermark on ``time_col`` Spark can close windows and drop their
    state; ``window_start`` is always ``timestamp_ntz``.  ``also`` maps names to
    further aggregates of each group.
    """
    also = also or {}
    return (
        orders.groupBy(window_bounds(time_col, size).alias("_window"), *by)
        .agg(
            F.sum("amount").alias("revenue"),
            F.count(F.lit(1)).alias("order_count"),
            F.collect_set("product").alias("products"),
            *[c.alias(name) for name, c in also.items()],
        )
        .select(
            F.col("_window.start").cast("timestamp_ntz").alias("window_start"),
            *by,
            "revenue",
            "order_count",
            "products",
            average_cents(F.col("revenue"), F.col("order_count")).alias("average"),
            *also,
        )
    )


def _too_long(col: str = "product_category"):
    return F.char_length(col) > MAX_CATEGORY_CHARS


def metric_violations():
    """Sorted reasons a group's metrics do not fit the metrics table."""
    return F.array_sort(
        F.array_compact(
            F.array(
                F.when(_too_long(), F.lit("category_too_long")),
                F.when(~fits_abs(F.col("revenue"), MAX_REVENUE), F.lit("revenue_too_large")),
                F.when(~fits_abs(F.col("average"), MAX_AVERAGE), F.lit("average_too_large")),
                F.when(F.col("order_count") > MAX_VOLUME, F.lit("volume_too_large")),
            )
        )
    )


def conform_metrics(aggregates: DataFrame, also=()) -> DataFrame:
    """Cast checked aggregates to the metrics table's column types and order; the columns ``also`` follow."""
    return aggregates.select(
        "window_start",
        "product_category",
        F.col("revenue").cast("decimal(15,2)").alias("revenue_per_window_per_category"),
        F.col("average").cast("decimal(10,2)").alias("avg_order_value_per_category"),
        F.col("order_count").cast("int").alias("order_volume_per_continent"),
        products_json(F.col("products")).alias("unique_products_ordered_per_window"),
        *also,
    )


def check_metrics(aggregates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)`` of ``window_aggregates`` output, checked before any narrowing cast.

    ``valid`` is conformed to the table's types (casts cannot overflow);
    ``rejected`` keeps the unrounded values with sorted reasons.
    """
    checked = aggregates.withColumn("reasons", metric_violations())
    good = conform_metrics(checked.where(F.size("reasons") == 0))
    bad = checked.where(F.size("reasons") > 0).select(
        "window_start",
        "product_category",
        F.col("revenue").cast("decimal(22,2)").alias("revenue"),
        "order_count",
        F.col("average").cast("decimal(22,2)").alias("average"),
        "reasons",
    )
    return good, bad


def split_window_metrics(orders: DataFrame, size: str = WINDOW) -> tuple[DataFrame, DataFrame]:
    """``(metrics, rejected)`` from one aggregation: rows that fit the table, and those that do not."""
    return check_metrics(window_aggregates(orders, size))


def window_metrics(orders: DataFrame, size: str = WINDOW) -> DataFrame:
    """Revenue, average order value, order count and distinct products per window and category.

    Groups that would break the table's limits are left out; see
    ``check_window_metrics`` for them.
    """
    return split_window_metrics(orders, size)[0]


def check_window_metrics(orders: DataFrame, size: str = WINDOW) -> DataFrame:
    """Window and category groups whose metrics break the table's limits, with sorted reasons."""
    return split_window_metrics(orders, size)[1]


def revenue_by_category(orders: DataFrame, size: str = WINDOW) -> DataFrame:
    """Exact revenue per window and category; groups beyond ``decimal(15,2)`` are left out."""
    agg = orders.groupBy(window_start("event_time", size).alias("window_start"), "product_category").agg(
        F.sum("amount").alias("revenue")
    )
    return agg.where(fits_abs(F.col("revenue"), MAX_REVENUE)).select(
        "window_start",
        "product_category",
        F.col("revenue").cast("decimal(15,2)").alias("revenue_per_window_per_category"),
    )


def avg_order_value(orders: DataFrame, size: str = WINDOW) -> DataFrame:
    """Average order value per window and category, rounded once to cents."""
    agg = orders.groupBy(window_start("event_time", size).alias("window_start"), "product_category").agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("order_count")
    )
    avg = average_cents(F.col("revenue"), F.col("order_count"))
    return agg.withColumn("average", avg).where(fits_abs(F.col("average"), MAX_AVERAGE)).select(
        "window_start",
        "product_category",
        F.col("average").cast("decimal(10,2)").alias("avg_order_value_per_category"),
    )


def order_volume(orders: DataFrame, size: str = WINDOW) -> DataFrame:
    """Number of orders per window and category (the table's ``order_volume_per_continent``).

    A count that does not fit an ``int`` makes the query fail.
    """
    return (
        orders.groupBy(window_start("event_time", size).alias("window_start"), "product_category")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("window_start", "product_category", F.col("n").cast("int").alias("order_volume_per_continent"))
    )


def order_volume_by_continent(orders: DataFrame, size: str = WINDOW, by_category: bool = False) -> DataFrame:
    """Orders per window and continent; with ``by_category`` also per category.

    With ``by_category`` the volumes of a (window, category) pair sum to its
    ``order_volume``.
    """
    keys = ["product_category", "continent"] if by_category else ["continent"]
    return (
        orders.groupBy(window_start("event_time", size).alias("window_start"), *keys)
        .agg(F.count(F.lit(1)).cast("int").alias("order_volume"))
    )


def unique_products(orders: DataFrame, size: str = WINDOW) -> DataFrame:
    """Distinct products per window and category, as sorted compact JSON text."""
    return orders.groupBy(window_start("event_time", size).alias("window_start"), "product_category").agg(
        products_json(F.collect_set("product")).alias("unique_products_ordered_per_window")
    )


def unique_products_by_window(orders: DataFrame, size: str = WINDOW) -> DataFrame:
    """Distinct products of each window over all categories, as JSON text, and how many."""
    return (
        orders.groupBy(window_start("event_time", size).alias("window_start"))
        .agg(F.collect_set("product").alias("_p"))
        .select(
            "window_start",
            products_json(F.col("_p")).alias("unique_products"),
            F.size("_p").cast("int").alias("unique_product_count"),
        )
    )


def product_sketches(orders: DataFrame, size: str = WINDOW, by=(), lg_k: int = SKETCH_LG_K) -> DataFrame:
    """A mergeable HLL sketch of the product names per window (and ``by`` columns).

    The sketch (Apache DataSketches HLL) has a fixed upper size however many
    products a window holds, so aggregation and streaming state stay
    bounded; while a group is small it keeps exact hash coupons, so small
    counts come out exact.  Sketches of several windows merge with
    ``hll_union_agg`` into coarser rollups without rereading orders.
    """
    return orders.groupBy(window_start("event_time", size).alias("window_start"), *by).agg(
        F.hll_sketch_agg("product", lg_k).alias("product_sketch")
    )


def approx_unique_products(orders: DataFrame, size: str = WINDOW, by=(), lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct products per window (and ``by`` columns), from ``product_sketches``."""
    return product_sketches(orders, size, by, lg_k).select(
        "window_start", *by, F.hll_sketch_estimate("product_sketch").cast("double").alias("approx_unique_products")
    )


def rollup_unique_products(sketches: DataFrame, size: str, by=()) -> DataFrame:
    """Estimated distinct products over coarser windows, merged from finer ``product_sketches``.

    Merging sketches reads one small sketch per fine window instead of the
    orders again, and stays bounded however many products there are.
    """
    return (
        sketches.groupBy(window_start("window_start", size).alias("window_start"), *by)
        .agg(F.hll_union_agg("product_sketch").alias("_s"))
        .select("window_start", *by, F.hll_sketch_estimate("_s").cast("double").alias("approx_unique_products"))
    )


def category_variants(orders: DataFrame, size: str = WINDOW) -> DataFrame:
    """Per window, categories that differ only in letter case or outer spaces.

    Producers that send ``Electronics``, ``electronics `` and ``ELECTRONICS``
    split one category's metrics over several keys; this lists each such
    family with its spellings (sorted), their number and the orders they
    hold.  Grouping is on the folded name, one shuffle with partial sets.
    """
    folded = F.lower(F.trim(F.col("product_category")))
    return (
        orders.groupBy(window_start("event_time", size).alias("window_start"), folded.alias("folded_category"))
        .agg(F.collect_set("product_category").alias("_v"), F.count(F.lit(1)).alias("orders"))
        .where(F.size("_v") > 1)
        .select(
            "window_start",
            "folded_category",
            F.array_sort("_v").alias("variants"),
            F.size("_v").cast("int").alias("variant_count"),
            "orders",
        )
    )
