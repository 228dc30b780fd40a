"""The message queries over the test tables equal a plain-Python reading of each record."""

import datetime
import decimal
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from ordertide import warehouse

PATTERN = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$")
FIELDS = ("order_id", "event_time", "product", "product_category", "continent", "amount")
CENT = decimal.Decimal("0.01")
LIMIT = decimal.Decimal("9999999999.99")


def _reject_constant(name):
    raise ValueError(name)


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def read(value):
    """(reason, decoded fields) of one message body."""
    if value is None or len(value) == 0:
        return "empty", None
    try:
        obj = json.loads(value.decode("utf-8"), parse_float=decimal.Decimal,
                         parse_constant=_reject_constant, object_pairs_hook=_no_duplicates)
    except (UnicodeDecodeError, ValueError):
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    if any(obj.get(f) is None for f in FIELDS):
        return "missing_field", None
    oid, when, amount = obj["order_id"], obj["event_time"], obj["amount"]
    if type(oid) is not int or not -(2 ** 63) <= oid < 2 ** 63:
        return "bad_value", None
    if not isinstance(when, str) or not PATTERN.match(when):
        return "bad_value", None
    try:
        when = datetime.datetime.fromisoformat(when)
    except ValueError:
        return "bad_value", None
    if any(not isinstance(obj[f], str) for f in ("product", "product_category", "continent")):
        return "bad_value", None
    if type(amount) not in (int, decimal.Decimal):
        return "bad_value", None
    cents = decimal.Decimal(amount).quantize(CENT, rounding=decimal.ROUND_HALF_UP)
    if abs(cents) > LIMIT:
        return "bad_value", None
    return None, (oid, when, obj["product"], obj["product_category"], obj["continent"], cents)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    table = pq.read_table(os.path.join(folder, "order_messages.parquet")).to_pylist()
    records = []
    for r in table:
        reason, fields = read(r["value"])
        ts = r["timestamp"].astimezone(datetime.timezone.utc).replace(tzinfo=None)
        records.append(((r["partition"], r["offset"], ts), reason, fields))
    return folder, records


def utc(ts):
    return ts.astimezone(datetime.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def test_decode_and_reject(spark, case):
    folder, records = case
    decoded = {(r.partition, r.offset): (r.order_id, r.event_time, r.product, r.product_category, r.continent, r.amount)
               for r in warehouse.decode_order_messages(spark, folder).collect()}
    rejected = {(r.partition, r.offset): r.reason for r in warehouse.rejected_order_messages(spark, folder).collect()}
    assert decoded == {pos[:2]: f for pos, reason, f in records if reason is None}
    assert rejected == {pos[:2]: reason for pos, reason, _ in records if reason is not None}


def test_dedupe_and_redeliveries(spark, case):
    folder, records = case
    valid = [(pos, f) for pos, reason, f in records if reason is None]
    first = {}
    for pos, f in sorted(valid, key=lambda x: (x[0][2], x[0][0], x[0][1])):
        first.setdefault(f[0], (pos[:2], f))
    got = {r.order_id: ((r.partition, r.offset), (r.order_id, r.event_time, r.product, r.product_category,
                                                  r.continent, r.amount))
           for r in warehouse.dedupe_order_messages(spark, folder).collect()}
    assert got == first
    by_id = {}
    for pos, f in valid:
        by_id.setdefault(f[0], []).append((pos, f))
    want = {oid: (len(c), len({f[1:] for _, f in c})) for oid, c in by_id.items() if len(c) > 1}
    got = {r.order_id: (r.deliveries, r.versions) for r in warehouse.redelivered_orders(spark, folder).collect()}
    assert got == want


def test_rejected_counts(spark, case):
    folder, records = case
    want = {}
    for pos, reason, _ in records:
        if reason is not None:
            n, lo, hi = want.get((pos[0], reason), (0, pos[2], pos[2]))
            want[(pos[0], reason)] = (n + 1, min(lo, pos[2]), max(hi, pos[2]))
    got = {(r.partition, r.reason): (r.messages, utc(r.first_timestamp), utc(r.last_timestamp))
           for r in warehouse.rejected_message_counts(spark, folder).collect()}
    assert got == want


def test_late_order_messages(spark, case):
    folder, records = case
    valid = [(pos, f) for pos, reason, f in records if reason is None]
    counted = {}
    for pos, f in sorted(valid, key=lambda x: (x[0][2], x[0][0], x[0][1])):
        counted.setdefault(f[0], (pos, f))
    want = {}
    for oid, (pos, f) in counted.items():
        earlier = [g[1] for p, g in valid if p[2] < pos[2]]
        if earlier and f[1] < max(earlier) - datetime.timedelta(seconds=60):
            want[oid] = max(earlier) - datetime.timedelta(seconds=60)
    got = {r.order_id: r.watermark for r in warehouse.late_order_messages(spark, folder).collect()}
    assert got == want
