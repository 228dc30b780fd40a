from datetime import datetime
from decimal import Decimal

from ordertide.operators import metrics, orders

from tests.helpers import at, events, golden_events


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_golden_window_metrics(spark):
    got = rows(metrics.window_metrics(orders.dedupe_orders(golden_events(spark))))
    assert got == [
        (at("00:00:00"), "office", Decimal("20.01"), Decimal("10.01"), 2, '["ink, blue","pen"]'),
        (at("00:00:00"), "toys", Decimal("5.00"), Decimal("5.00"), 1, '["ball"]'),
        (at("00:00:30"), "office", Decimal("4.00"), Decimal("1.33"), 3, '["pen"]'),
        (at("00:01:30"), "toys", Decimal("-0.01"), Decimal("-0.01"), 2, '["ball","kite"]'),
    ]


def test_schema_matches_table(spark):
    df = metrics.window_metrics(golden_events(spark))
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("window_start", "timestamp_ntz"),
        ("product_category", "string"),
        ("revenue_per_window_per_category", "decimal(15,2)"),
        ("avg_order_value_per_category", "decimal(10,2)"),
        ("order_volume_per_continent", "int"),
        ("unique_products_ordered_per_window", "string"),
    ]


def test_average_rounds_once(spark):
    # 10,000 orders of 0.01 and 10,001 of 0.00 average 0.0049997..., which is 0.00, not 0.01.
    base = datetime(2024, 1, 1)
    df = spark.range(20001).selectExpr(
        "id AS order_id", "timestamp_ntz'2024-01-01 00:00:00' AS event_time", "'p' AS product",
        "'c' AS product_category", "'EUROPE' AS continent",
        "CAST(CASE WHEN id < 10000 THEN 0.01 ELSE 0.00 END AS DECIMAL(12,2)) AS amount",
        "timestamp_ntz'2024-01-01 00:00:00' AS received_at",
    )
    got = rows(metrics.avg_order_value(df))
    assert got == [(base, "c", Decimal("0.00"))]


def test_half_cent_ties_go_away_from_zero(spark):
    df = events(spark, [
        (1, at("00:00:01"), "a", "up", "X", "10.00"), (2, at("00:00:02"), "a", "up", "X", "10.01"),
        (3, at("00:00:01"), "a", "down", "X", "-0.01"), (4, at("00:00:02"), "a", "down", "X", "0.00"),
    ])
    got = {r.product_category: r.avg_order_value_per_category for r in metrics.avg_order_value(df).collect()}
    assert got == {"up": Decimal("10.01"), "down": Decimal("-0.01")}


def test_windows_before_1970_floor_down(spark):
    df = events(spark, [
        (1, datetime(1969, 12, 31, 23, 59, 59, 999999), "a", "c", "X", "1.00"),
        (2, datetime(1969, 12, 31, 23, 58, 59, 500000), "a", "c", "X", "1.00"),
        (3, datetime(1900, 1, 1, 0, 0, 10), "a", "c", "X", "1.00"),
    ])
    got = sorted(r.window_start for r in orders.assign_window(df).collect())
    assert got == [datetime(1900, 1, 1), datetime(1969, 12, 31, 23, 58, 30), datetime(1969, 12, 31, 23, 59, 30)]


def test_groups_beyond_limits_are_set_aside(spark):
    long_name = "x" * 401
    df = events(spark, [
        (1, at("00:00:01"), "a", "ok" * 200, "X", "1.00"),
        (2, at("00:00:01"), "a", long_name, "X", "1.00"),
        (3, at("00:00:01"), "a", "big", "X", "99999999.99"),
        (4, at("00:00:02"), "a", "big", "X", "99999999.99"),
    ])
    kept = {r.product_category for r in metrics.window_metrics(df).collect()}
    assert kept == {"ok" * 200, "big"}
    rejected = {r.product_category: r.reasons for r in metrics.check_window_metrics(df).collect()}
    assert rejected == {long_name: ["category_too_long"]}


def test_average_too_large(spark):
    df = events(spark, [(1, at("00:00:01"), "a", "c", "X", "9999999999.99")])
    bad = metrics.check_window_metrics(df).collect()
    assert [r.reasons for r in bad] == [["average_too_large"]]
    assert metrics.window_metrics(df).count() == 0
    assert metrics.revenue_by_category(df).count() == 1


def test_product_text_is_compact_sorted_and_unescaped(spark):
    df = events(spark, [
        (1, at("00:00:01"), 'quote " and \\ slash', "c", "X", "1.00"),
        (2, at("00:00:02"), "Émile ✨", "c", "X", "1.00"),
        (3, at("00:00:03"), "Zed", "c", "X", "1.00"),
        (4, at("00:00:04"), "Zed ", "c", "X", "1.00"),
        (5, at("00:00:05"), "Zed", "c", "X", "1.00"),
    ])
    (row,) = metrics.unique_products(df).collect()
    assert row.unique_products_ordered_per_window == '["Zed","Zed ","quote \\" and \\\\ slash","Émile ✨"]'


def test_breakdowns_sum_to_volume(spark):
    df = orders.dedupe_orders(golden_events(spark))
    volume = {(r[0], r[1]): r[2] for r in metrics.order_volume(df).collect()}
    by = {}
    for r in metrics.order_volume_by_continent(df, by_category=True).collect():
        by[(r.window_start, r.product_category)] = by.get((r.window_start, r.product_category), 0) + r.order_volume
    assert by == volume
    per_window = {}
    for r in metrics.order_volume_by_continent(df).collect():
        per_window[r.window_start] = per_window.get(r.window_start, 0) + r.order_volume
    assert per_window == {at("00:00:00"): 3, at("00:00:30"): 3, at("00:01:30"): 2}


def test_unique_products_by_window_and_sketch(spark):
    df = golden_events(spark)
    exact = {r.window_start: (r.unique_products, r.unique_product_count)
             for r in metrics.unique_products_by_window(df).collect()}
    assert exact[at("00:00:00")] == ('["ball","ink, blue","pen"]', 3)
    approx = {r.window_start: r.approx_unique_products for r in metrics.approx_unique_products(df).collect()}
    for key, (_, count) in exact.items():
        assert abs(approx[key] - count) <= 0.1 * count


def test_five_minute_windows(spark):
    got = rows(metrics.window_metrics(golden_events(spark), "5 minutes"))
    assert [(r[0], r[1], r[4]) for r in got] == [(at("00:00:00"), "office", 5), (at("00:00:00"), "toys", 3)]


def test_category_variants(spark):
    df = events(spark, [
        (1, at("00:00:01"), "a", "Electronics", "X", "1.00"),
        (2, at("00:00:02"), "a", "electronics ", "X", "1.00"),
        (3, at("00:00:03"), "a", " ELECTRONICS", "X", "1.00"),
        (4, at("00:00:04"), "a", "Electronics", "X", "1.00"),
        (5, at("00:00:05"), "a", "Toys", "X", "1.00"),
        (6, at("00:00:40"), "a", "electronics", "X", "1.00"),
    ])
    got = [tuple(r) for r in metrics.category_variants(df).collect()]
    assert got == [(at("00:00:00"), "electronics", [" ELECTRONICS", "Electronics", "electronics "], 3, 4)]
