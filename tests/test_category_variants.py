"""Category variants over the test tables equal a plain-Python grouping of the deduplicated orders."""

import os

import pytest
from pyspark.sql import functions as F

from ordertide import warehouse


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_category_variants_match_python(spark, data_dir, sf):
    folder = os.path.join(data_dir, sf)
    families = {}
    orders = warehouse.dedupe_orders(spark, folder).withColumn("w", F.window("event_time", "30 seconds").start)
    for r in orders.select("w", "product_category").collect():
        key = (r.w, r.product_category.strip(" ").lower())
        names, n = families.get(key, (set(), 0))
        names.add(r.product_category)
        families[key] = (names, n + 1)
    want = sorted((k[0], k[1], sorted(v[0]), len(v[0]), v[1]) for k, v in families.items() if len(v[0]) > 1)
    got = sorted(tuple(r) for r in warehouse.category_variants(spark, folder).collect())
    assert got == [tuple(w) for w in want]
    assert got, "the tables hold case and space variants of some categories"
