"""Checks of the stored table equal a plain-Python reading of each stored row."""

import decimal
import json
import os

import pyarrow.parquet as pq
import pytest

from ordertide import warehouse

REQUIRED = ("window_start", "product_category", "revenue_per_window_per_category", "avg_order_value_per_category",
            "order_volume_per_continent", "unique_products_ordered_per_window")


def canonical(text):
    try:
        items = json.loads(text)
    except ValueError:
        return None
    if not isinstance(items, list) or not all(isinstance(x, str) for x in items):
        return None
    if items != sorted(set(items)):
        return None
    if json.dumps(items, ensure_ascii=False, separators=(",", ":")) != text:
        return None
    return items


def problems(row):
    out = []
    volume = row["order_volume_per_continent"]
    if volume < 1:
        out.append("volume_not_positive")
    else:
        avg = (row["revenue_per_window_per_category"] / volume).quantize(decimal.Decimal("0.01"),
                                                                          rounding=decimal.ROUND_HALF_UP)
        if avg != row["avg_order_value_per_category"]:
            out.append("average_mismatch")
    items = canonical(row["unique_products_ordered_per_window"])
    if items is None:
        out.append("products_not_canonical")
    elif len(items) > volume:
        out.append("more_products_than_orders")
    return sorted(out)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_inconsistent_rows(spark, data_dir, sf):
    decimal.getcontext().prec = 50
    folder = os.path.join(data_dir, sf)
    rows = pq.read_table(os.path.join(folder, "metrics_in_30_seconds.parquet")).to_pylist()
    want = sorted((repr(r["window_start"]), r["product_category"] or "", tuple(problems(r)))
                  for r in rows if all(r[c] is not None for c in REQUIRED) and problems(r))
    got = sorted((repr(r.window_start), r.product_category or "", tuple(r.problems))
                 for r in warehouse.inconsistent_stored_metrics(spark, folder).collect())
    assert got == want
