"""Approximate distinct products stay within 10% of the exact count on every row."""

import json
import os

import pytest
from pyspark.sql import functions as F

from ordertide import warehouse
from ordertide.operators import metrics

from tests.helpers import at, events


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_every_row_within_ten_percent(spark, data_dir, sf):
    folder = os.path.join(data_dir, sf)
    exact = {r.window_start: r.unique_product_count for r in warehouse.unique_products_by_window(spark, folder).collect()}
    approx = {r.window_start: r.approx_unique_products for r in warehouse.approx_unique_products_by_window(spark, folder).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - v) <= 0.1 * v for k, v in exact.items())
    exact = {(r[0], r[1]): len(json.loads(r[2])) for r in warehouse.unique_products(spark, folder).collect()}
    approx = {(r[0], r[1]): r[2] for r in warehouse.approx_unique_products_by_category(spark, folder).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - v) <= 0.1 * v for k, v in exact.items())


def test_large_groups_and_merged_sketches(spark):
    df = spark.range(20000).selectExpr(
        "id AS order_id", "timestamp_ntz'2024-01-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, id % 120) AS event_time",
        "concat('product-', CAST(id % 5000 AS STRING)) AS product", "'c' AS product_category", "'X' AS continent",
        "CAST(1 AS DECIMAL(12,2)) AS amount")
    (row,) = metrics.approx_unique_products(df, "1 hour").collect()
    assert abs(row.approx_unique_products - 5000) <= 0.1 * 5000
    merged = metrics.product_sketches(df).agg(F.hll_sketch_estimate(F.hll_union_agg("product_sketch")).alias("n"))
    assert abs(merged.collect()[0].n - 5000) <= 0.1 * 5000


def test_small_groups_are_exact(spark):
    df = events(spark, [(i, at("00:00:01"), f"p{i % 3}", "c", "X", "1.00") for i in range(9)])
    assert [r.approx_unique_products for r in metrics.approx_unique_products(df).collect()] == [3.0]


def test_hourly_rollup_of_sketches(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    orders = warehouse.dedupe_orders(spark, folder)
    exact = {r.h: r.n for r in orders.groupBy(F.window("event_time", "1 hour").start.alias("h"))
             .agg(F.count_distinct("product").alias("n")).collect()}
    approx = {r.window_start: r.approx_unique_products for r in warehouse.hourly_unique_products(spark, folder).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - v) <= 0.1 * v for k, v in exact.items())
