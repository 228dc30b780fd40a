"""Each operator applied to whole tables of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm import decontamination, licenses, line_dedup, packing, quality, secrets, sequence_model, substring_dedup, urls
from ordertide.llm.lexical_search import search
from ordertide.llm.near_duplicates import near_duplicates
from ordertide.llm.scratch import materialize, read_texts

#: Which addresses to take or leave, whatever their labels say: (verdict, host, path prefix).
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_texts(spark, f"{folder}/{name}.parquet")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Take or leave every page by its address.

    Mined rules come from pages that show a labelled document, whose number stands in the address: a
    page is bad if its document is toxic or of low quality.
    """
    pages, labels = _table(spark, folder, "pages"), _table(spark, folder, "labels")
    host, path = urls.url_parts(F.col("url"))
    shown = pages.select(urls.url_tokens(host, path).alias("tokens"), F.regexp_extract(path, r"/(\d{1,18})(?:\D|$)", 1).alias("doc_id"))
    shown = shown.withColumn("doc_id", F.expr("try_cast(doc_id AS bigint)"))
    verdict = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), "block").otherwise("allow")
    labelled = shown.join(labels.select("doc_id", verdict.alias("verdict")), "doc_id").select("tokens", "verdict")
    return urls.judge_urls(pages, URL_RULES, materialize(urls.mine_rules(labelled), "url-rules"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain items of ``benchmark``, with the items."""
    return decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in ``documents``: counts per known format, a digest of those spans, and all spans as text."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id", of_kind("assign"), of_kind("access"), of_kind("hex"),
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"), of_kind("entropy"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned without the documents held out for testing."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    good = labels.where("quality = 1").where(~held_out).select("doc_id")
    model = quality.train(docs.join(good, "doc_id", "left_semi"), docs)
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens: where each piece lies, and a checksum of its ids."""
    return packed_places(_table(spark, folder, "documents"))


def packed_places(docs: DataFrame) -> DataFrame:
    """``packing.pack_documents`` with the CRC-32 of each piece's ids in place of the ids."""
    pieces = packing.token_pieces(docs, packing.default_tokenizer())
    small = materialize(pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32"), "pieces")
    return packing.assign_sequences(small)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of ``documents``, each source being a tree of one directory per language."""
    docs = _table(spark, folder, "documents")
    path = F.concat_ws("/", F.coalesce("source", F.lit("unknown")), "lang", F.col("doc_id").cast("string"))
    return licenses.scan_licenses(docs.select("doc_id", path.alias("path"), "text"))


def deduped_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` without the later copies of repeated line runs."""
    return line_dedup.dedupe_lines(_table(spark, folder, "documents"))


def deduped_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of ``documents`` without 50-byte strings of earlier ones: sizes and a digest."""
    found = substring_dedup.dedupe_substrings(_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` on three-word shingles with a similarity of 0.85."""
    return near_duplicates(_table(spark, folder, "documents"), shingle=3, percent=85)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each of ``documents`` is, by a hidden Markov model learned without the tenth held out for testing."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    model = sequence_model.train(docs.where(~held_out))
    scored = sequence_model.score_texts(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten ``documents`` that fit each item of ``benchmark`` best."""
    return search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
