"""DataFrame-to-DataFrame operators over orders, messages and stored metrics."""
from ordertide.operators.messages import (
    decode_order_messages,
    dedupe_order_messages,
    late_order_messages,
    redelivered_orders,
    rejected_message_counts,
    rejected_order_messages,
    split_messages,
)
from ordertide.operators.metrics import (
    approx_unique_products,
    avg_order_value,
    category_variants,
    check_metrics,
    check_window_metrics,
    conform_metrics,
    order_volume,
    order_volume_by_continent,
    product_sketches,
    revenue_by_category,
    rollup_unique_products,
    unique_products,
    unique_products_by_window,
    window_aggregates,
    window_metrics,
)
from ordertide.operators.orders import assign_window, dedupe_orders, rejected_order_events
from ordertide.operators.stored import (
    category_totals_between,
    check_stored_metrics,
    daily_category_totals,
    dedupe_stored_metrics,
    duplicate_metric_keys,
    hourly_category_totals,
    inconsistent_stored_metrics,
    metrics_at,
    metrics_between,
    metrics_for_category,
    metrics_freshness,
    reconcile_metrics,
)

__all__ = [
    "approx_unique_products",
    "avg_order_value",
    "category_totals_between",
    "category_variants",
    "check_metrics",
    "check_stored_metrics",
    "check_window_metrics",
    "conform_metrics",
    "daily_category_totals",
    "decode_order_messages",
    "dedupe_order_messages",
    "dedupe_stored_metrics",
    "duplicate_metric_keys",
    "hourly_category_totals",
    "inconsistent_stored_metrics",
    "late_order_messages",
    "metrics_at",
    "metrics_between",
    "metrics_for_category",
    "metrics_freshness",
    "order_volume",
    "order_volume_by_continent",
    "product_sketches",
    "reconcile_metrics",
    "redelivered_orders",
    "rejected_message_counts",
    "rejected_order_messages",
    "revenue_by_category",
    "rollup_unique_products",
    "split_messages",
    "unique_products",
    "unique_products_by_window",
    "window_aggregates",
    "window_metrics",
]
