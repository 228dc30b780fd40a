from datetime import datetime
from decimal import Decimal

from ordertide.operators import stored

from tests.helpers import at, metrics_rows

W0, W1 = at("00:00:00"), at("00:00:30")
L1, L2 = datetime(2024, 1, 2), datetime(2024, 1, 3)


def sample(spark):
    return metrics_rows(spark, [
        (W0, "office", "20.01", "10.01", 2, '["ink, blue","pen"]', L1),
        (W0, "office", "20.01", "10.01", 2, '["ink, blue","pen"]', L2),
        (W0, "toys", "5.00", "5.00", 1, '["ball"]', None),
        (W0, "toys", "6.00", "6.00", 1, '["ball"]', None),
        (W1, "office", "4.00", "1.34", 3, '["pen"]', L1),
        (W1, "books", "4.00", "2.00", 0, '["b","a"]', L1),
        (W1, "games", "4.00", "4.00", 1, '["a","b"]', L1),
        (W1, "x" * 401, None, "1.00", 1, "[]", None),
        (None, "office", "1.00", "1.00", 1, '["pen"]', L1),
        (W1, None, "1.00", "1.00", 1, '["pen"]', L1),
    ])


def test_check_stored_metrics(spark):
    got = sorted((r.product_category, tuple(r.reasons)) for r in stored.check_stored_metrics(sample(spark)).collect()
                 if r.product_category)
    assert got == [("office", ("null:window_start",)),
                   ("x" * 401, ("category_too_long", "null:revenue_per_window_per_category"))]


def test_duplicate_keys_ignore_null_key_parts(spark):
    got = sorted((r.window_start, r.product_category, r.copies) for r in stored.duplicate_metric_keys(sample(spark)).collect())
    assert got == [(W0, "office", 2), (W0, "toys", 2)]


def test_dedupe_keeps_latest_loaded_then_greatest(spark):
    got = {(r.window_start, r.product_category): (r.loaded_at, r.revenue_per_window_per_category)
           for r in stored.dedupe_stored_metrics(sample(spark)).collect()}
    assert got[(W0, "office")] == (L2, Decimal("20.01"))
    assert got[(W0, "toys")] == (None, Decimal("6.00"))
    assert len(got) == 6


def test_inconsistent_rows(spark):
    got = {r.product_category: list(r.problems) for r in stored.inconsistent_stored_metrics(sample(spark)).collect()}
    assert got == {
        "office": ["average_mismatch"],
        "books": ["products_not_canonical", "volume_not_positive"],
        "games": ["more_products_than_orders"],
    }


def test_filters_and_totals(spark):
    df = sample(spark)
    assert stored.metrics_for_category(df, "toys", "Office").count() == 2
    assert stored.metrics_between(df, W1, at("00:01:00")).count() == 5
    assert stored.metrics_at(df, W0, "office").count() == 2
    totals = {r.product_category: (r.revenue, r.orders, r.stored_rows)
              for r in stored.category_totals_between(df, W0, at("00:01:00")).collect()}
    assert totals["office"] == (Decimal("44.02"), 7, 3)
    assert totals["x" * 401] == (None, 1, 1)
    hourly = {r.product_category: r.stored_rows for r in stored.hourly_category_totals(df).collect()}
    assert hourly["office"] == 3 and None not in hourly


def test_reconcile_statuses(spark):
    stored_rows = metrics_rows(spark, [
        (W0, "a", "1.00", "1.00", 1, '["p"]', None),
        (W0, "b", "1.00", "1.00", 1, '["p"]', None),
        (W0, "b", "1.00", "1.00", 1, '["p"]', None),
        (W0, "c", "1.00", "1.00", 1, '["p"]', None),
        (W0, "d", "1.00", None, 1, '["p"]', None),
    ])
    computed = metrics_rows(spark, [
        (W0, "a", "1.00", "1.00", 1, '["p"]', None),
        (W0, "b", "1.00", "1.00", 1, '["p"]', None),
        (W0, "d", "1.00", "1.00", 1, '["p"]', None),
        (W0, "e", "1.00", "1.00", 1, '["p"]', None),
    ]).drop("loaded_at")
    got = {r.product_category: (r.status, r.stored_rows) for r in stored.reconcile_metrics(stored_rows, computed).collect()}
    assert got == {"b": ("duplicate", 2), "c": ("extra", 1), "d": ("different", 1), "e": ("missing", 0)}
