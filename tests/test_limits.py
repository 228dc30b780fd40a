"""The metrics table's limits, checked exactly at their edges."""

from decimal import Decimal

from pyspark.sql import types as T

from ordertide.operators import metrics

from tests.helpers import at

AGGREGATES = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("revenue", T.DecimalType(22, 2)),
    T.StructField("order_count", T.LongType()),
    T.StructField("products", T.ArrayType(T.StringType())),
    T.StructField("average", T.DecimalType(22, 2)),
])


def aggregate(spark, category="c", revenue="1.00", count=1, average="1.00"):
    return spark.createDataFrame(
        [(at("00:00:00"), category, Decimal(revenue), count, ["p"], Decimal(average))], AGGREGATES)


def verdict(spark, **kw):
    good, bad = metrics.check_metrics(aggregate(spark, **kw))
    rejected = [list(r.reasons) for r in bad.collect()]
    return (good.count(), rejected)


def test_category_length_edge(spark):
    assert verdict(spark, category="é" * 400) == (1, [])
    assert verdict(spark, category="é" * 401) == (0, [["category_too_long"]])


def test_revenue_edge(spark):
    assert verdict(spark, revenue="9999999999999.99", count=100000000, average="99999.99") == (1, [])
    assert verdict(spark, revenue="-10000000000000.00", count=100000000, average="-100000.00") == (
        0, [["revenue_too_large"]])


def test_average_edge(spark):
    assert verdict(spark, revenue="99999999.99", average="99999999.99") == (1, [])
    assert verdict(spark, revenue="100000000.00", average="100000000.00") == (0, [["average_too_large"]])


def test_volume_edge(spark):
    assert verdict(spark, count=2147483647) == (1, [])
    assert verdict(spark, count=2147483648) == (0, [["volume_too_large"]])


def test_conformed_types_at_the_edges(spark):
    good, _ = metrics.check_metrics(aggregate(spark, revenue="9999999999999.99", count=2147483647,
                                              average="4656.61"))
    (row,) = good.collect()
    assert row.revenue_per_window_per_category == Decimal("9999999999999.99")
    assert row.order_volume_per_continent == 2147483647
