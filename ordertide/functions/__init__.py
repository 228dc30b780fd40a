"""Column expressions shared by batch and streaming jobs.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions run inside the JVM and can be reused unchanged on a streaming
DataFrame.
"""

from ordertide.functions.messages import body_fields, body_values, decode_body, parse_body
from ordertide.functions.money import average_cents, fits_abs, round_cents
from ordertide.functions.text import canonical_products_json, is_canonical_products, products_json
from ordertide.functions.windows import wall_time, window_bounds, window_start

__all__ = [
    "average_cents",
    "body_fields",
    "body_values",
    "canonical_products_json",
    "decode_body",
    "fits_abs",
    "is_canonical_products",
    "parse_body",
    "products_json",
    "round_cents",
    "wall_time",
    "window_bounds",
    "window_start",
]
