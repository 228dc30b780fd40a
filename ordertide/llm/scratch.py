"""Intermediate tables on the cluster's shared checkpoint folder, and batches fit for long texts.

Tasks reread such a table after an executor is lost, instead of recomputing its lineage.
"""

from __future__ import annotations

import atexit
import contextlib

from pyspark.sql import DataFrame, SparkSession

from ordertide.session import delete_folder, scratch_path

_made: list[tuple[SparkSession, str, DataFrame]] = []


#: Spark's own number of rows per Arrow batch is made for numbers; with texts it takes gigabytes.
TEXT_ROWS = 500
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with texts, and keep Arrow batches of this session small from now on.

    A number of rows per batch that the session has chosen itself, other than Spark's default, stays.
    """
    if spark.conf.get(_BATCH_ROWS) == "10000":
        spark.conf.set(_BATCH_ROWS, TEXT_ROWS)
    return spark.read.parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and return a reader of it.

    Shuffle files of the write go when it ends, as nothing reads them again.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(_CLEAN_SHUFFLES)
    spark.conf.set(_CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _made.append((spark, path, table))
    return table


def _delete(spark: SparkSession, path: str) -> None:
    with contextlib.suppress(Exception):  # the session may have ended already
        delete_folder(spark, path)


def discard(*tables: DataFrame) -> None:
    """Delete the folders of tables that ``materialize`` returned, once nothing reads them any more."""
    for made in [m for m in _made if any(m[2] is t for t in tables)]:
        _made.remove(made)
        _delete(*made[:2])


def release() -> None:
    """Delete the folders that ``materialize`` made in this process.

    Call it once the results that read them are written.  It also runs when the process ends.
    """
    while _made:
        _delete(*_made.pop()[:2])


atexit.register(release)
