"""Batch jobs that compose the operators with the metrics-table sinks."""

from ordertide.plans.jobs import (
    backfill_metrics,
    load_metrics_from_messages,
    metrics_from_archive,
    metrics_from_messages,
    rebuild_metrics_table,
    recover_rejected_orders,
    repair_late_windows,
)

__all__ = [
    "metrics_from_archive",
    "metrics_from_messages",
    "recover_rejected_orders",
]
