"""Structured Streaming jobs over the order message topic.

They reuse the batch expressions: the same decoder, the same window
aggregates and the same metrics-table sinks, applied to each micro-batch.
"""

__all__ = [
]
