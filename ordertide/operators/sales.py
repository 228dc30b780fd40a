"""Reports on what sells: sudden spikes, best sellers and amounts out of line.

Every function takes de-duplicated orders.  They first reduce the orders to one row per window or
product, with partial sums on the map side, so that a flash sale reaches its reducer as a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.windows import window_start

DAY_SECONDS = 86_400


def sales_spikes(orders: DataFrame, window_seconds: int = 30, history_seconds: int = 3_600, factor: int = 5,
                 least_orders: int = 10) -> DataFrame:
    """Incidents in which a category sells over ``factor`` times its average window of the time before.

    A window is a spike if it holds at least ``least_orders`` orders and more than ``factor`` times
    the category's mean per window over the preceding ``history_seconds``.  Spikes that follow each other
    without a gap are one incident, with its orders, revenue and fullest window.

    The moving sum runs per category and day.  The windows at the end of a day are also given to the next one as
    its history, so that a category with years of windows is still spread over many tasks.
    """
    second = F.unix_seconds(F.col("window_start").cast("timestamp"))
    windows = (
        orders.groupBy(window_start("event_time", f"{window_seconds} seconds").alias("window_start"), "product_category")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue"))
        .withColumn("_s", second)
    )

    def day(seconds):
        return F.floor(seconds / DAY_SECONDS)

    days = F.array_distinct(F.array(day(F.col("_s")), day(F.col("_s") + history_seconds)))
    before = Window.partitionBy("product_category", "_day").orderBy("_s").rangeBetween(-history_seconds, -1)
    share = history_seconds // window_seconds
    spikes = (
        windows.withColumn("_day", F.explode(days))
        .withColumn("_before", F.coalesce(F.sum("orders").over(before), F.lit(0)))
        .where((F.col("_day") == day(F.col("_s"))) & (F.col("orders") >= least_orders)
               & (F.col("orders") * share > F.col("_before") * factor))
    )
    # Spikes without a gap keep the same distance between their time and their rank.
    rank = F.row_number().over(Window.partitionBy("product_category").orderBy("_s"))
    return (
        spikes.withColumn("_incident", F.col("_s") - rank * window_seconds)
        .groupBy("product_category", "_incident")
        .agg(
            F.min("window_start").alias("started_at"),
            (F.max("window_start") + F.expr(f"INTERVAL {window_seconds} SECONDS")).alias("ended_at"),
            F.sum("orders").alias("orders"),
            F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
            F.max("orders").alias("peak_orders"),
        )
        .drop("_incident")
    )


def best_selling_products(orders: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products with the most orders per day and category.

    Ties go to the greater revenue, then to the name that is first in code point order; groups with
    fewer products list them all.  Spark cuts each task's part of a group to ``top`` rows
    before it moves them, so a category with millions of products costs no more than one with ten.
    """
    sold = orders.groupBy(F.to_date("event_time").alias("day"), "product_category", "product").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("decimal(22,2)").alias("revenue")
    )
    best = Window.partitionBy("day", "product_category").orderBy(F.desc("orders"), F.desc("revenue"), "product")
    return (
        sold.withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= top)
        .select("day", "product_category", "place", "product", "orders", "revenue")
    )


def suspicious_amounts(orders: DataFrame, factor: int = 100, size: str = "30 seconds") -> DataFrame:
    """Orders whose amount is over ``factor`` times the usual one of their category, and the revenue they distort.

    The usual amount is the exact median without signs.  ``window_revenue`` is that of the order's window and
    category, ``clean_revenue`` the same without its suspicious orders.
    """
    orders = orders.select("order_id", window_start("event_time", size).alias("window_start"), "product_category", "amount")
    # One row per distinct amount first: the median of a large category then reads few rows.
    amounts = orders.groupBy("product_category", F.abs("amount").alias("_size")).agg(F.count(F.lit(1)).alias("_n"))
    usual = amounts.groupBy("product_category").agg(
        F.percentile("_size", 0.5, F.col("_n")).cast("decimal(13,3)").alias("usual_amount")
    )
    marked = orders.join(usual, "product_category").withColumn(
        "_odd", F.abs("amount") > F.col("usual_amount") * factor
    )
    sums = marked.groupBy("window_start", "product_category").agg(
        F.sum("amount").cast("decimal(22,2)").alias("window_revenue"),
        F.coalesce(F.sum(F.when(~F.col("_odd"), F.col("amount"))), F.lit(0)).cast("decimal(22,2)").alias("clean_revenue"),
        F.max("_odd").alias("_any"),
    )
    return (
        marked.where("_odd")
        .join(sums.where("_any"), ["window_start", "product_category"])
        .select("order_id", "window_start", "product_category", "amount", "usual_amount", "window_revenue", "clean_revenue")
    )
