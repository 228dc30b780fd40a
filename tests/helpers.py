"""Small builders for hand-made test rows."""

from datetime import datetime
from decimal import Decimal

from ordertide.schema import DECODED_ORDERS_SCHEMA, METRICS_SCHEMA, ORDER_EVENTS_SCHEMA, ORDER_MESSAGES_SCHEMA

DAY = datetime(2024, 1, 1)


def at(text):
    """A wall time on 2024-01-01, given as 'HH:MM:SS[.ffffff]'."""
    return datetime.fromisoformat(f"2024-01-01T{text}")


def events(spark, rows):
    """order_events rows: (order_id, event_time, product, category, continent, amount, received_at)."""
    fixed = [
        (r[0], r[1], r[2], r[3], r[4], None if r[5] is None else Decimal(str(r[5])), r[6] if len(r) > 6 else r[1])
        for r in rows
    ]
    return spark.createDataFrame(fixed, ORDER_EVENTS_SCHEMA)


def golden_events(spark):
    """The golden case: window edges, a rounding tie, a comma in a name, refunds and free items."""
    return events(
        spark,
        [
            (1, at("00:00:00"), "pen", "office", "EUROPE", "10.00"),
            (2, at("00:00:29.999999"), "ink, blue", "office", "ASIA", "10.01"),
            (3, at("00:00:10"), "ball", "toys", "EUROPE", "5.00"),
            (4, at("00:00:30"), "pen", "office", "EUROPE", "1.00"),
            (5, at("00:00:40"), "pen", "office", "EUROPE", "1.00"),
            (6, at("00:00:59"), "pen", "office", "AFRICA", "2.00"),
            (7, at("00:01:30"), "ball", "toys", "ASIA", "-0.01"),
            (8, at("00:01:31"), "kite", "toys", "ASIA", "0.00"),
        ],
    )


def messages(spark, bodies, start=None):
    """order_messages rows from bodies (bytes, str or None), one second apart on partition 0."""
    start = start or datetime(2024, 1, 1)
    rows = []
    for i, body in enumerate(bodies):
        value = body.encode("utf-8") if isinstance(body, str) else body
        rows.append((None, value, "orders", 0, i, datetime.fromtimestamp(start.timestamp() + i), 0))
    return spark.createDataFrame(rows, ORDER_MESSAGES_SCHEMA)


def metrics_rows(spark, rows):
    return spark.createDataFrame(
        [
            (r[0], r[1], None if r[2] is None else Decimal(str(r[2])), None if r[3] is None else Decimal(str(r[3])),
             r[4], r[5], r[6])
            for r in rows
        ],
        METRICS_SCHEMA,
    )


__all__ = ["DAY", "DECODED_ORDERS_SCHEMA", "at", "events", "golden_events", "messages", "metrics_rows"]
