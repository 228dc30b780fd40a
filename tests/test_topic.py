"""Client faults, backup checks, recovered and rebuilt orders equal a plain-Python reading of the tables."""

import datetime
import decimal
import json
import os
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from ordertide import plans, warehouse
from ordertide.operators import topic
from ordertide.operators.messages import recover_messages
from ordertide.sources import tables

from tests.helpers import at, messages
from tests.test_messages_bruteforce import read

NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
EPOCH = datetime.datetime(1970, 1, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def sent(row):
    return (row["timestamp"].astimezone(datetime.timezone.utc).replace(tzinfo=None), row["partition"], row["offset"])


def test_client_faults(spark, folder):
    clients = {(r["partition"], r["offset"]): r["client_id"] for r in table(folder, "message_clients")}
    want, first = defaultdict(Counter), {}
    for r in sorted(table(folder, "order_messages"), key=sent):
        count = want[clients.get((r["partition"], r["offset"]))]
        count["messages"] += 1
        reason, order = read(r["value"])
        if reason:
            count["invalid"] += 1
            continue
        if order[0] in first:
            count["redelivered"] += 1
            count["changed"] += order != first[order[0]]
        first.setdefault(order[0], order)
        count["wrong_clock"] += not sent(r)[0] - datetime.timedelta(hours=168) <= order[1] <= sent(r)[0]
    names = ("messages", "invalid", "redelivered", "changed", "wrong_clock")
    got = {r.client_id: tuple(r[n] for n in names) for r in warehouse.client_faults(spark, folder).collect()}
    assert got == {c: tuple(n[k] for k in names) for c, n in want.items()}


def test_topic_backup(spark, folder):
    log = defaultdict(list)
    for r in table(folder, "backup_log"):
        log[r["partition"], r["offset"]].append((r["value_bytes"], r["value_crc32"]))
    want = {}
    for r in table(folder, "order_messages"):
        record, body = (r["partition"], r["offset"]), r["value"]
        entries, right = log[record], (None, None) if body is None else (len(body), zlib.crc32(body))
        if not entries:
            want[record] = ("missing", 0)
        elif set(entries) != {right}:
            want[record] = ("damaged", len(entries))
        elif len(entries) > 1:
            want[record] = ("repeated", len(entries))
    got = warehouse.check_topic_backup(spark, folder).collect()
    assert len(got) == len(want) and {(r.partition, r.offset): (r.status, r.log_rows) for r in got} == want


def test_backup_of_null_and_empty_bodies(spark):
    sent = messages(spark, [None, None, b"", b""])
    log = spark.createDataFrame(
        [(0, 0, None, None), (0, 1, 0, 0), (0, 2, 0, 0), (0, 3, None, None), (9, 9, 1, 1)],
        "partition int, offset long, value_bytes long, value_crc32 long",
    )
    assert {(r.offset, r.status) for r in topic.check_topic_backup(sent, log).collect()} == {(1, "damaged"), (3, "damaged")}


def body(**changes):
    """A made-up order message with some fields changed."""
    fields = {"order_id": 1, "event_time": "2024-01-01T00:00:05", "product": "pen", "product_category": "office",
              "continent": "ASIA", "amount": 2.5}
    return json.dumps({**fields, **changes})


RECOVERABLE = [
    body(order_id="7"), body(order_id=8, amount="1.005"), body(order_id=9, event_time=1704067210),
    body(order_id="10", amount="1e1", event_time=1704067200),
]
LOST = [
    body(order_id="7.5"), body(order_id=" 7"), body(order_id="x"), body(amount="12,5"), body(amount="99999999999"),
    body(event_time=1704067210.5), body(event_time="1704067210"), body(event_time=1704067210000), body(product=5),
    "{", "", body(amount=None),
]


def test_lenient_reading(spark):
    orders, rejected = recover_messages(messages(spark, [*RECOVERABLE, *LOST, body(order_id=20)]))
    got = {r.order_id: (r.event_time, str(r.amount), r.recovered) for r in orders.collect()}
    assert got == {
        7: (at("00:00:05"), "2.50", True), 8: (at("00:00:05"), "1.01", True), 9: (at("00:00:10"), "2.50", True),
        10: (at("00:00:00"), "10.00", True), 20: (at("00:00:05"), "2.50", False),
    }
    assert sorted(r.offset for r in rejected.collect()) == list(range(len(RECOVERABLE), len(RECOVERABLE) + len(LOST)))


def test_a_valid_message_beats_an_earlier_recovered_one(spark, tmp_path):
    sent = messages(spark, [body(order_id="1", amount=1), body(order_id=1, amount=2), body(order_id="2", amount=4), "{"])
    rows = plans.recover_rejected_orders(sent, str(tmp_path / "left")).collect()
    assert [(r.order_volume_per_continent, str(r.revenue_per_window_per_category), r.recovered_orders) for r in rows] == [(2, "6.00", 1)]
    assert [r.reason for r in spark.read.parquet(str(tmp_path / "left")).collect()] == ["malformed"]


def lenient(value):
    """The order in a message after numbers in text and times in seconds are put right, or None."""
    try:
        fields = json.loads(value.decode())
        for name in ("order_id", "amount"):
            if isinstance(fields[name], str) and NUMBER.fullmatch(fields[name]):
                fields[name] = json.loads(fields[name])
        if type(fields["event_time"]) is int:
            fields["event_time"] = (EPOCH + datetime.timedelta(seconds=fields["event_time"])).isoformat()
        return read(json.dumps(fields).encode())[1]
    except (AttributeError, KeyError, TypeError, ValueError, OverflowError):
        return None


def test_recovered_orders_of_the_tables(spark, folder):
    rows = sorted(table(folder, "order_messages"), key=sent)
    valid = {o[0] for r in rows if (o := read(r["value"])[1])}
    found = {}
    for r in rows:
        order = read(r["value"])[0] and lenient(r["value"])
        if order and order[0] not in valid:
            found.setdefault(order[0], order)
    orders = recover_messages(tables.read_order_messages(spark, tables.table_path(folder, "order_messages")))[0]
    got = {r.order_id: (r.order_id, r.event_time, r.product, r.product_category, r.continent, r.amount)
           for r in orders.where("recovered").collect()}
    assert got == found
    rows = warehouse.recover_rejected_orders(spark, folder).collect()
    assert sum(r.recovered_orders for r in rows) == len(found)
