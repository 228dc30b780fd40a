"""Readers for the order archive, the raw order messages and the metrics table."""

from ordertide.sources.tables import read_metrics, read_order_events, read_order_messages, table_path

__all__ = ["read_metrics", "read_order_events", "read_order_messages", "table_path"]
