"""Batch readers with declared column types.

Each reader selects the declared columns by name and casts them to the
declared types, so Parquet column pruning and filter pushdown still reach the
scan: a later ``where`` on ``window_start`` or ``event_time`` shows up in the
scan's ``PushedFilters`` and a projection of two columns reads two columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.schema import (
    BACKUP_LOG_SCHEMA,
    MESSAGE_CLIENTS_SCHEMA,
    METRICS_SCHEMA,
    ORDER_EVENTS_SCHEMA,
    ORDER_MESSAGES_SCHEMA,
)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_order_events(spark: SparkSession, path: str) -> DataFrame:
    """The typed order archive (``order_id`` … ``received_at``)."""
    return _typed(spark.read.parquet(path), ORDER_EVENTS_SCHEMA)


def read_order_messages(spark: SparkSession, path: str) -> DataFrame:
    """Raw broker records archived as Parquet: key, value, topic, partition, offset, timestamp."""
    return _typed(spark.read.parquet(path), ORDER_MESSAGES_SCHEMA)


def read_message_clients(spark: SparkSession, path: str) -> DataFrame:
    """The producer client of each broker record."""
    return _typed(spark.read.parquet(path), MESSAGE_CLIENTS_SCHEMA)


def read_backup_log(spark: SparkSession, path: str) -> DataFrame:
    """The log of the raw topic backup, one row per record written."""
    return _typed(spark.read.parquet(path), BACKUP_LOG_SCHEMA)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Exported metrics rows, every one as stored, in their declared column types.

    ``path`` holds plain Parquet files.  The folder of a catalog table also keeps replaced versions of its dates, so read
    such a table by name, with ``ordertide.sinks.store.read_metrics_table``.
    """
    return _typed(spark.read.parquet(path), METRICS_SCHEMA)
