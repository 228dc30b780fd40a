"""Writers for the metrics table: a partitioned catalog table, or a database over JDBC."""

__all__ = [
]
