"""Turn raw documents into packed training sequences, one stored stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm import decontamination, line_dedup, quality
from ordertide.llm.near_duplicates import near_duplicates
from ordertide.llm.queries import packed_places
from ordertide.llm.scratch import materialize, read_texts


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    good = read_texts(spark, f"{folder}/labels.parquet").where("quality = 1").select("doc_id")
    model = quality.train(docs.join(good, "doc_id", "left_semi"), docs)
    return quality.score_quality(docs, model).where("score >= 0.7").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete later copies of repeated line runs and count characters anew."""
    cleaned = line_dedup.dedupe_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    others = materialize(near_duplicates(docs).where("NOT kept").select("doc_id"), "copies")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    benchmark = read_texts(spark, f"{folder}/benchmark.parquet")
    leaks = materialize(decontamination.contaminated(docs, benchmark).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens."""
    return packed_places(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_copies),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` of ``folder``; each result is stored before the next stage reads it."""
    docs = read_texts(spark, f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
