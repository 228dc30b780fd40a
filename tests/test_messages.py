from datetime import datetime
from decimal import Decimal

from ordertide.operators import messages as ops

from tests.helpers import messages

VALID = ('{"order_id": 1, "event_time": "2024-01-01T00:00:00", "product": "pen", '
         '"product_category": "office", "continent": "EUROPE", "amount": 10.00}')


def body(**fields):
    import json

    base = {"order_id": 7, "event_time": "2024-01-01T00:00:05.25", "product": "pen",
            "product_category": "office", "continent": "EUROPE", "amount": 1.5}
    base.update(fields)
    return json.dumps({k: v for k, v in base.items() if v is not ...})


def reasons(spark, bodies):
    df = messages(spark, bodies)
    out = {r.offset: r.reason for r in ops.rejected_order_messages(df).collect()}
    return [out.get(i) for i in range(len(bodies))]


def test_valid_message_decodes(spark):
    (row,) = ops.decode_order_messages(messages(spark, [VALID])).collect()
    assert (row.order_id, row.event_time, row.product, row.product_category, row.continent, row.amount) == (
        1, datetime(2024, 1, 1), "pen", "office", "EUROPE", Decimal("10.00"))


def test_reasons_follow_their_order(spark):
    # Made-up broken bodies, one per rule.
    bodies = [
        VALID,
        None,
        "",
        "{oops",
        "{}",
        "null",
        "[1, 2, 3]",
        b"\xff\xfe\x00garbage",
        body(order_id="ORD-1"),
        body(event_time=...),
        body(event_time=None),
        body(amount="12.20"),
        body(event_time=1772468339),
        body(event_time="2026/03/02 10:00"),
        body(event_time="2026-02-30T00:00:00"),
        body(event_time="2026-03-02T00:00:00.1234567"),
        body(order_id=99999999999999999999),
        body(amount=12345678901.5),
        body(product=5),
        body(order_id="x", product=None),
        '{"order_id": 1, "order_id": 2}',
        " " + VALID + "\n",
    ]
    assert reasons(spark, bodies) == [
        None, "empty", "empty", "malformed", "missing_field", "malformed", "malformed", "malformed",
        "bad_value", "missing_field", "missing_field", "bad_value", "bad_value", "bad_value", "bad_value",
        "bad_value", "bad_value", "bad_value", "bad_value", "missing_field", "malformed", None,
    ]


def test_decode_and_reject_cover_every_message_once(spark):
    bodies = [VALID, "{oops", None, body(amount=-0.005), body(amount=19.990000000000002)]
    df = messages(spark, bodies)
    good = {r.offset for r in ops.decode_order_messages(df).collect()}
    bad = {r.offset for r in ops.rejected_order_messages(df).collect()}
    assert good | bad == set(range(len(bodies))) and not good & bad


def test_amounts_round_half_away_from_zero(spark):
    df = messages(spark, [body(amount=-0.005), body(amount=0.125), body(amount=19.990000000000002),
                          body(amount=9999999999.994), body(amount=9999999999.995), body(amount=3)])
    got = {r.offset: r.amount for r in ops.decode_order_messages(df).collect()}
    assert got == {0: Decimal("-0.01"), 1: Decimal("0.13"), 2: Decimal("19.99"), 3: Decimal("9999999999.99"),
                   5: Decimal("3.00")}


def test_text_is_kept_exactly(spark):
    df = messages(spark, [body(product="  Zed  ✨", product_category="Café & Thé ")])
    (row,) = ops.decode_order_messages(df).collect()
    assert row.product == "  Zed  ✨" and row.product_category == "Café & Thé "


def test_dedupe_keeps_first_sent_copy(spark):
    df = messages(spark, [body(order_id=1, amount=5), body(order_id=2), body(order_id=1, amount=6)])
    got = {r.order_id: (r.offset, r.amount) for r in ops.dedupe_order_messages(ops.decode_order_messages(df)).collect()}
    assert got == {1: (0, Decimal("5.00")), 2: (1, Decimal("1.50"))}


def test_redelivered_orders_count_versions(spark):
    df = messages(spark, [body(order_id=1), body(order_id=1), body(order_id=1, amount=2), body(order_id=2)])
    (row,) = ops.redelivered_orders(ops.decode_order_messages(df)).collect()
    assert (row.order_id, row.deliveries, row.versions) == (1, 3, 2)


def test_rejected_counts(spark):
    df = messages(spark, ["{oops", "", "{oops", VALID])
    got = {(r.partition, r.reason): r.messages for r in ops.rejected_message_counts(ops.rejected_order_messages(df)).collect()}
    assert got == {(0, "malformed"): 2, (0, "empty"): 1}


def test_nothing_may_follow_the_object(spark):
    # Made-up bodies that begin with a good order.
    more = [" xyz", VALID, ",{}", "]", ',"end"]', ",1]", "\n,"]
    assert reasons(spark, [VALID + x for x in more]) == ["malformed"] * len(more)


def test_strict_times_and_single_rounding(spark):
    times = ["2026-03-02T00:00:00\n", "0000-03-02T00:00:00"]
    assert reasons(spark, [body(event_time=t) for t in times]) == ["bad_value"] * 2
    amounts = ["1.0049999999999999999999999999", "1.005", "-1.005", "1e1", "19.990000000000002"]
    rows = ops.decode_order_messages(messages(spark, [VALID.replace("10.00", a) for a in amounts])).orderBy("offset").collect()
    assert [str(r.amount) for r in rows] == ["1.00", "1.01", "-1.01", "10.00", "19.99"]
