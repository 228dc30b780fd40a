from datetime import datetime
from decimal import Decimal

from ordertide.operators import orders

from tests.helpers import at, events


def test_dedupe_takes_first_received_then_smallest_amount(spark):
    df = events(spark, [
        (1, at("00:00:01"), "pen", "c", "X", "5.00", at("00:01:00")),
        (1, at("00:00:01"), "pen", "c", "X", "4.00", at("00:01:00")),
        (1, at("00:00:01"), "pen", "c", "X", "1.00", at("00:02:00")),
        (2, at("00:00:01"), None, "c", "X", "1.00", at("00:00:01")),
        (2, at("00:00:02"), "pen", "c", "X", "2.00", at("00:05:00")),
        (3, at("00:00:01"), "pen", "c", "X", None, at("00:00:01")),
        (4, at("00:00:01"), "b", "c", "X", "1.00", at("00:00:09")),
        (4, at("00:00:01"), "a", "c", "X", "1.00", at("00:00:09")),
    ])
    got = {r.order_id: (r.amount, r.product, r.received_at) for r in orders.dedupe_orders(df).collect()}
    assert got == {
        1: (Decimal("4.00"), "pen", at("00:01:00")),
        2: (Decimal("2.00"), "pen", at("00:05:00")),
        4: (Decimal("1.00"), "a", at("00:00:09")),
    }


def test_rejected_rows_list_each_missing_field(spark):
    df = events(spark, [
        (1, at("00:00:01"), "", "c", "X", "1.00"),
        (None, None, "p", "c", None, None, at("00:00:00")),
        (None, None, "p", "c", None, None, at("00:00:00")),
    ])
    got = [r.reasons for r in orders.rejected_order_events(df).collect()]
    assert got == [["null:amount", "null:continent", "null:event_time", "null:order_id"]] * 2


def test_assign_window_keeps_repeats_and_drops_missing_times(spark):
    df = events(spark, [
        (1, at("00:00:29.999999"), "p", "c", "X", "1.00"),
        (1, at("00:00:29.999999"), "p", "c", "X", "1.00"),
        (2, None, "p", "c", "X", "1.00", at("00:00:00")),
    ])
    got = [(r.window_start, r.window_end) for r in orders.assign_window(df).collect()]
    assert got == [(at("00:00:00"), at("00:00:30"))] * 2


def test_dedupe_plan_aggregates_before_the_shuffle(spark):
    df = events(spark, [(1, at("00:00:01"), "p", "c", "X", "1.00")])
    plan = orders.dedupe_orders(df)._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan


def test_dates_far_from_now(spark):
    df = events(spark, [(1, datetime(1970, 1, 1, 0, 0, 45), "p", "c", "X", "1.00")])
    (row,) = orders.assign_window(df).collect()
    assert row.window_start == datetime(1970, 1, 1, 0, 0, 30)
