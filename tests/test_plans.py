"""The physical plans keep the properties the jobs rely on at scale."""

import os
import re

from ordertide import warehouse


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    text = plan(warehouse.metrics_between(spark, folder))
    assert re.search(r"PushedFilters: \[IsNotNull\(window_start\), GreaterThanOrEqual\(window_start", text)
    text = plan(warehouse.metrics_for_category(spark, folder))
    assert "In(product_category" in text
    text = plan(warehouse.window_metrics(spark, folder))
    assert "IsNotNull(order_id)" in text


def test_projection_is_pruned(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    text = plan(warehouse.metrics_at(spark, folder).select("revenue_per_window_per_category"))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "loaded_at" not in scan and "unique_products_ordered_per_window" not in scan


def test_aggregations_are_partial_before_the_shuffle(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    text = plan(warehouse.window_metrics(spark, folder))
    assert "partial_min" in text and "partial_sum" in text and "partial_collect_set" in text
