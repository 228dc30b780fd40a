"""Product lists as compact JSON array text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def products_json(products: Column) -> Column:
    """Sorted, compact JSON text of an array of distinct product names.

    ``array_sort`` compares strings by their UTF-8 bytes, which is code point
    order; ``to_json`` writes no spaces and leaves non-ASCII characters
    unescaped.
    """
    return F.to_json(F.array_sort(products))


def canonical_products_json(text: Column) -> Column:
    """The canonical form of a stored product list, or null when it is not a JSON array."""
    parsed = F.from_json(text, "array<string>")
    return F.when(
        F.exists(parsed, lambda x: x.isNull()), F.lit(None).cast("string")
    ).otherwise(products_json(F.array_distinct(parsed)))


def is_canonical_products(text: Column) -> Column:
    """True when ``text`` is exactly a compact, sorted JSON array of distinct strings."""
    return F.coalesce(canonical_products_json(text) == text, F.lit(False))
