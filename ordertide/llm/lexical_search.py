"""The best documents for each of many query items, by exact integer term scores.

The index holds slices of some thousand documents, with their postings in the order of terms.  Items travel in
bundles: for each slice, a bundle carries the scores of its documents so far through one stage of terms after the
other, meets the slice's postings there (a cogroup), and adds what that stage's terms contribute.  Rare terms come first, so
that the scores that are moved stay sparse; after the most common terms each slice keeps only its best documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.scratch import materialize
from ordertide.llm.words import NOT_ALPHANUMERIC, blocks, word_hashes

#: Documents in one slice of the index.
SLICE_DOCUMENTS = 4_096
#: Query items that travel together.
BUNDLE_ITEMS = 256
#: Shares of the documents that hold a term, at which the next stage begins.
STAGES = (0.01, 0.1)
#: Slots of the filter for terms that no item has: its size is fixed, and a wrongly kept term only costs space.
FILTER_BITS = 22

_INDEX = "slice long, doc_ids array<long>, sizes array<long>, terms array<long>, first array<int>, docs array<int>, counts array<int>"
_BUNDLE = "slice long, bundle int, items array<long>, terms array<struct<item:int,term:long,weight:long,stage:int>>, at_item array<int>, at_doc array<int>, score array<long>"


def _slots(terms: np.ndarray) -> np.ndarray:
    return (terms >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def item_terms(items: DataFrame) -> DataFrame:
    """Distinct terms of each item: (item_id, term), terms being hashes."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in blocks(batch.column("text")):
                words = word_hashes(data, offsets, NOT_ALPHANUMERIC)
                rows = np.repeat(np.arange(at, at + len(offsets) - 1), np.diff(words.first))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item_id").take(pa.array(rows)), pa.array(words.hashes.view(np.int64))], names=["item_id", "term"]
                )

    ids = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(find, f"item_id {ids}, term long").distinct()


def index_documents(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Slices of documents with their sizes in terms, and postings of the terms whose slot is ``wanted``.

    Term ``t`` of a slice has the postings ``first[t]:first[t + 1]`` of ``docs`` (places in the slice) and ``counts``.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        ids: list[pa.Array] = []
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        sizes: list[np.ndarray] = []
        n = 0

        def flush() -> pa.RecordBatch:
            terms, places = (np.concatenate(p) for p in zip(*parts, strict=True))
            order = np.lexsort([places, terms])
            terms, places = terms[order], places[order]
            new = np.concatenate([[True], (terms[1:] != terms[:-1]) | (places[1:] != places[:-1])])[: len(terms)]
            at = np.flatnonzero(new)
            counts = np.diff(np.append(at, len(terms)))
            terms, places = terms[at], places[at]
            first = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]])[: len(terms)])
            columns = [pa.array([(task << 32) + number], pa.int64())]
            for values, kind in (
                (pa.concat_arrays(ids), pa.int64()), (np.concatenate(sizes), pa.int64()), (terms[first].view(np.int64), pa.int64()),
                (np.append(first, len(terms)), pa.int32()), (places, pa.int32()), (counts, pa.int32()),
            ):
                values = values.cast(kind) if isinstance(values, pa.Array) else pa.array(values.astype(kind.to_pandas_dtype()))
                columns.append(pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values))
            return pa.RecordBatch.from_arrays(columns, names=["slice", "doc_ids", "sizes", "terms", "first", "docs", "counts"])

        for batch in batches:
            for at, data, offsets in blocks(batch.column("text")):
                words = word_hashes(data, offsets, NOT_ALPHANUMERIC)
                per_doc = np.diff(words.first)
                keep = wanted[_slots(words.hashes)]
                parts.append((words.hashes[keep], np.repeat(np.arange(n, n + len(per_doc)), per_doc)[keep]))
                sizes.append(per_doc)
                ids.append(batch.column("doc_id").slice(at, len(per_doc)))
                n += len(per_doc)
                if n >= SLICE_DOCUMENTS:
                    yield flush()
                    ids, parts, sizes, n, number = [], [], [], 0, number + 1
        if n:
            yield flush()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(build, _INDEX)


def _list(table: pa.Table, name: str) -> np.ndarray:
    """The values of a list column that has one row."""
    return table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _one_row(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def _best(scores: np.ndarray, item_ids: np.ndarray, doc_ids: np.ndarray, top: int) -> pa.Table:
    """The ``top`` documents of each row of ``scores``, by falling score and rising id."""
    found = []
    for item, row in zip(item_ids, scores, strict=True):
        places = np.flatnonzero(row)
        if len(places) > top:
            least = np.partition(row[places], len(places) - top)[len(places) - top]
            places = places[row[places] >= least]
        places = places[np.lexsort([doc_ids[places], -row[places]])][:top]
        found.append((np.full(len(places), item), doc_ids[places], row[places]))
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("item_id", "doc_id", "score"), columns, strict=True)))


def search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 per item: (item_id, rank, doc_id, score).

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII, in either ASCII case.
    With N documents that have terms, L terms in them and n in the document, of which tf are the term, which df documents
    hold, a term adds ``w * (10^9 tf div (1000 tf + 8 m))``, where ``w = floor(1000 ln((2N + 2) / (2 df + 1)))`` and
    ``m = 10 + 90 n N div L``.  Equal scores are ranked by ascending ``doc_id``.

    Documents and items without an id are left out.  Repeated document rows are ranked one by one; repeated items count once,
    and those that share an id are one item with the terms of all.  Null texts have no terms.
    """
    asked = materialize(item_terms(items.where("item_id IS NOT NULL")), "item-terms")
    slots = asked.select(F.shiftrightunsigned("term", 64 - FILTER_BITS).alias("slot")).distinct().toPandas()["slot"]  # 2^22 at most
    wanted = np.zeros(1 << FILTER_BITS, bool)
    wanted[slots.to_numpy(np.int64)] = True
    index = materialize(index_documents(docs.where("doc_id IS NOT NULL"), wanted), "search-index")

    total = index.select(F.explode("sizes").alias("n")).agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    n_docs, n_terms = total["docs"], total["terms"]
    held = index.select(F.explode(F.transform("terms", lambda t, i: F.struct(
        t.alias("term"), (F.get("first", i + 1) - F.get("first", i)).alias("df")))).alias("t")).groupBy("t.term").agg(F.sum("t.df").alias("df"))
    weight = F.floor(1000 * F.log((F.lit(2.0) * n_docs + 2) / (2 * F.col("df") + 1)))
    stage = F.lit(0)
    for share in STAGES:
        stage = stage + (F.col("df") > share * n_docs).cast("int")

    # Bundles of items, one copy for each slice of the index.
    bundles = max(1, math.ceil(asked.select("item_id").distinct().count() / BUNDLE_ITEMS))
    weighted = asked.join(held, "term").groupBy("item_id").agg(F.collect_list(F.struct("term", weight.alias("weight"), stage.alias("stage"))).alias("terms"))
    grouped = weighted.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(bundles)).cast("int").alias("bundle")).agg(F.collect_list(F.struct("item_id", "terms")).alias("i"))
    flat = F.flatten(F.transform("i", lambda x, k: F.transform(x["terms"], lambda t: F.struct(k.alias("item"), t["term"].alias("term"), t["weight"].alias("weight"), t["stage"].alias("stage")))))
    none = F.array().cast("array<int>")
    bundled = materialize(grouped.select("bundle", F.col("i.item_id").cast("array<long>").alias("items"), flat.alias("terms")), "bundles")
    copies = index.select("slice", F.explode(F.sequence(F.lit(0), F.lit(bundles - 1))).alias("bundle"))
    carried = copies.join(bundled, "bundle").select(
        "slice", "bundle", "items", "terms", none.alias("at_item"), none.alias("at_doc"), none.cast("array<long>").alias("score"))

    def visit(stage: int, last: bool):
        def add(bundle: pa.Table, postings: pa.Table) -> pa.Table:
            if not len(bundle):
                return _best(np.zeros((0, 0)), np.zeros(0), np.zeros(0), top) if last else bundle
            sizes, terms, first = (_list(postings, c) for c in ("sizes", "terms", "first"))
            places, counts = _list(postings, "docs"), _list(postings, "counts").astype(np.int64)
            query = bundle["terms"].combine_chunks().flatten()
            item, term, weight, at = (query.field(f).to_numpy(zero_copy_only=False) for f in ("item", "term", "weight", "stage"))
            now = (at == stage) & np.isin(term, terms)
            item, term, weight = item[now].astype(np.int64), term[now], weight[now]
            # Terms are in the order of unsigned hashes.
            slot = np.searchsorted(terms.view(np.uint64), term.view(np.uint64))
            n = (first[slot + 1] - first[slot]).astype(np.int64)
            posting = np.arange(n.sum()) + np.repeat(first[slot] - (np.cumsum(n) - n), n)
            m = 10 + 90 * sizes * n_docs // max(1, n_terms)
            share = 1_000_000_000 * counts // (1000 * counts + 8 * m[places])
            width, items = len(sizes), _list(bundle, "items")
            cell = np.repeat(item, n) * width + places[posting]
            # Sums of integers far below 2^53 are exact in doubles.
            scores = np.bincount(cell, (np.repeat(weight, n) * share[posting]).astype(np.float64), width * len(items)).astype(np.int64)
            scores[_list(bundle, "at_item").astype(np.int64) * width + _list(bundle, "at_doc")] += _list(bundle, "score")
            if last:
                return _best(scores.reshape(len(items), width), items, _list(postings, "doc_ids"), top)
            cells = np.flatnonzero(scores)
            carried = (cells // width).astype(np.int32), (cells % width).astype(np.int32), scores[cells]
            return pa.Table.from_arrays([*bundle.columns[:4], *map(_one_row, carried)], names=bundle.column_names)

        return add

    copied = index.toDF(*index.columns).withColumn("bundle", F.explode(F.sequence(F.lit(0), F.lit(bundles - 1))))
    for number in range(len(STAGES) + 1):
        last = number == len(STAGES)
        schema = "item_id long, doc_id long, score long" if last else _BUNDLE
        carried = carried.groupBy("slice", "bundle").cogroup(copied.groupBy("slice", "bundle")).applyInArrow(visit(number, last), schema)
    # A document counts as often as it has rows, so ranks go by rows.
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return carried.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
