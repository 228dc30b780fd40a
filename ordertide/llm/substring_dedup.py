"""Remove byte strings that an earlier document already holds.

A byte goes if it lies in a string of ``length`` bytes that also starts in a document with a smaller id.

1. Of equal texts only the first takes part; the others go as a whole.
2. In every such string, the 24-byte gram with the smallest hash is its anchor.  Equal strings have equal anchors, so only
   strings around anchors that several documents share can repeat.
3. All strings with the same anchor occurrence overlap in one short excerpt.  Equal excerpts are merged, and keep
   their smallest document.
4. Parts of an anchor's excerpts that share a longer anchor too are sorted by a suffix array; neighbours that agree in ``length`` bytes are one
   string, whose first document is the smallest of them.  The strings of anchors with very many excerpts are grouped one by one instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.scratch import discard, materialize
from ordertide.llm.suffix_arrays import suffix_array
from ordertide.llm.words import blocks, mix

#: Bytes of an anchor.  Shorter ones are fewer, but in large tables many of them meet by chance.
GRAM = 24
#: Ids of copies that are sent to every task; with more, the texts are shuffled to leave the copies out.
SENT_COPIES = 2_000_000
#: Strings that one excerpt covers at most.
STRINGS = 64
#: Distinct excerpts of one anchor that a task sorts; beyond it, Spark groups their strings.
EXCERPTS = 2_000
#: Bytes that go into one suffix array, apart from an anchor's own excerpts.
SORTED_BYTES = 50_000

_BASE = np.array([0x9E3779B97F4A7C15], np.uint64)


def _least_grams(data: np.ndarray, length: int, gram: int) -> np.ndarray:
    """For each string of ``length`` bytes: the smallest hash of the ``gram``-byte grams in it."""
    # Hashes of twice as many bytes come from two hashes next to each other.
    grams, size, base = data.astype(np.uint64), 1, _BASE
    for bit in f"{gram:b}"[1:]:
        grams = grams[:-size] * base + grams[size:]
        size, base = size * 2, base * base
        if bit == "1":
            grams = grams[:-1] * _BASE + data[size:]
            size, base = size + 1, base * _BASE
    grams = mix(grams)
    window = length - gram + 1
    least, reach = grams, 1
    while reach * 2 <= window:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    return np.minimum(least[: len(least) - (window - reach)], least[window - reach :])


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For a block of texts: text and hash of each anchor, its first string in the text, and the number of such strings."""
    strings = np.maximum(np.diff(offsets) - length + 1, 0)
    if not strings.any():
        none = np.zeros(0, np.int64)
        return none, none, none, none
    least = _least_grams(data, length, min(GRAM, length))
    new = np.concatenate([[True], least[1:] != least[:-1], [True]])
    # Strings that reach into the next text belong to none.
    new[offsets[:-1][strings > 0]] = new[(offsets[:-1] + strings)[strings > 0]] = True
    first = np.flatnonzero(new)
    first, runs = first[:-1], np.diff(first)
    text = np.searchsorted(offsets, first, "right") - 1
    inside = first - offsets[text] < strings[text]
    text, first, runs = text[inside], first[inside], runs[inside]
    # Repetitive text keeps one anchor for long; its excerpts are cut, so that they stay short.
    parts = -(-runs // STRINGS)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    text, first, runs = (np.repeat(x, parts) for x in (text, first, runs))
    first = first + nth * STRINGS
    return text, least[first].view(np.int64), first - offsets[text], np.minimum(STRINGS, runs - nth * STRINGS)


def _open_parts(excerpts: list[bytes], length: int) -> list[tuple[int, int, int]]:
    """(excerpt, begin, end) of the parts whose strings may also be in another excerpt.

    Equal strings have equal anchors for any size of gram, so anchors of most of a string's length leave little to sort.
    """
    sizes = np.array([len(e) for e in excerpts])
    ends = np.cumsum(sizes)
    least = _least_grams(np.frombuffer(b"".join(excerpts), np.uint8), length, length * 4 // 5)
    owner = np.repeat(np.arange(len(excerpts)), sizes)[: len(least)]
    at = np.flatnonzero(np.arange(len(least)) + length <= ends[owner])
    at = at[np.argsort(least[at], kind="stable")]
    starts = np.flatnonzero(np.concatenate([[True], least[at[1:]] != least[at[:-1]]]))
    stops = np.append(starts[1:], len(at))
    several = owner[at[starts]] != owner[at[stops - 1]]
    at = np.sort(at[np.repeat(several, stops - starts)])
    found, first = np.unique(owner[at], return_index=True)
    last = np.append(first[1:], len(at))[: len(found)] - 1
    begins = (ends - sizes)[found]
    return list(zip(found.tolist(), (at[first] - begins).tolist(), (at[last] - begins + length).tolist(), strict=True))


def _first_holders(text: bytes, left: np.ndarray, holder: np.ndarray, length: int) -> np.ndarray:
    """For each byte of joined excerpts: the smallest holder of the string that starts there, or its own where none fits.

    ``left`` has the bytes from each byte to its excerpt's end, ``holder`` its excerpt's document.
    """
    order = np.array(suffix_array(text))
    order = order[left[order] >= length]
    strings = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), length)[order]
    starts = np.flatnonzero(np.concatenate([[True], (strings[1:] != strings[:-1]).any(axis=1)]))
    out = holder.copy()
    out[order] = np.repeat(np.minimum.reduceat(holder[order], starts), np.diff(np.append(starts, len(order))))
    return out


def repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """Per document with repeated strings: (doc_id, spans), the byte ranges to remove, merged and in order.

    ``docs`` has unique, non-null doc_id and text; rows without either are ignored, and so are texts under ``length`` bytes.
    """
    every = docs.select("doc_id", "text").where(f"doc_id IS NOT NULL AND octet_length(text) >= {length}")
    sizes = materialize(every.select("doc_id", F.octet_length("text").alias("end"), F.unhex(F.sha2("text", 256)).alias("digest")), "digests")
    firsts = sizes.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    copies = materialize(sizes.join(firsts, "doc_id", "left_anti").groupBy("doc_id").agg(F.max("end").alias("end")), "copies")
    discard(sizes)
    copied = copies.select("doc_id")
    texts = every.join(F.broadcast(copied) if copies.count() <= SENT_COPIES else copied, "doc_id", "left_anti")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in blocks(batch.column("text")):
                text, *found = anchors(data, offsets, length)
                ids = batch.column("doc_id").take(pa.array(first + text))
                columns = [pa.array(x, t) for x, t in zip(found, (pa.int64(), pa.int32(), pa.int32()), strict=True)]
                yield pa.RecordBatch.from_arrays([ids, *columns], names=["doc_id", "anchor", "start", "n"])

    def excerpt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data = batch.column("text")[i].as_py().encode()
                places = batch.column("places").slice(i, 1).flatten()
                start, n = (places.field(f).to_pylist() for f in ("start", "n"))
                columns = [places.field("anchor"), pa.array(start, pa.int32()), pa.array([data[a : a + k + length - 1] for a, k in zip(start, n, strict=True)], pa.binary())]
                ids = pa.array([batch.column("doc_id")[i].as_py()] * len(start), pa.int64())
                yield pa.RecordBatch.from_arrays([ids, *columns], names=["doc_id", "anchor", "start", "piece"])

    def older_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[int, int, bytes, int]] = []

        def solve(rows: list[tuple[int, int, bytes, int]]) -> pa.RecordBatch:
            parts = _open_parts([r[2] for r in rows], length)
            old, ends = np.zeros(0, np.int64), np.zeros(1, np.int64)
            if parts:
                of, begin, end = np.array(parts).T
                ends = np.concatenate([[0], np.cumsum(end - begin)])
                place = np.arange(ends[-1])
                holder = np.repeat([rows[k][3] for k in of], end - begin)
                firsts = _first_holders(b"".join(rows[k][2][a:b] for k, a, b in parts), np.repeat(ends[1:], end - begin) - place, holder, length)
                found = np.flatnonzero(firsts < holder)
                old = (place - np.repeat(ends[:-1] - begin, end - begin))[found]
                ends = np.searchsorted(found, ends)
            rows = [rows[k] for k, *_ in parts]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(old, pa.int32()))
            columns = [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()), lists]
            return pa.RecordBatch.from_arrays(columns, names=["anchor", "key", "old"])

        size = 0
        for batch in batches:
            # An anchor with one excerpt has nothing to compare; at a batch's ends, its neighbour may be in the next one.
            anchor = batch.column("anchor").to_numpy()
            differs = np.concatenate([[False], anchor[1:] != anchor[:-1], [False]])
            batch = batch.filter(pa.array(~(differs[:-1] & differs[1:])))
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "key", "piece", "holder")), strict=True):
                if size >= SORTED_BYTES and row[0] != waiting[-1][0]:
                    yield solve(waiting)
                    waiting, size = [], 0
                waiting.append(row)
                size += len(row[2])
        if waiting:
            yield solve(waiting)

    found = texts.mapInArrow(find, "doc_id long, anchor long, start int, n int")
    holders = Window.partitionBy("anchor")
    shared = found.withColumns({"a": F.min("doc_id").over(holders), "b": F.max("doc_id").over(holders)}).where("a < b")
    places = materialize(shared.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "n")).alias("places")), "places")
    pieces = every.join(places, "doc_id").mapInArrow(excerpt, "doc_id long, anchor long, start int, piece binary")
    pieces = materialize(pieces.withColumn("key", F.xxhash64("piece")), "excerpts")
    discard(places)

    merged = pieces.groupBy("anchor", "key", "piece").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("last"))
    merged = materialize(merged, "merged")
    spots = materialize(pieces.select("doc_id", "anchor", "key", "start", F.length("piece").alias("size")), "spots")
    discard(pieces)
    # Which strings of an excerpt an older document than the excerpt's holder has.  Anchors with many excerpts leave before the
    # others are dealt out by anchor, so that no task gets a very large group.
    large = materialize(merged.groupBy("anchor").count().where(f"count > {EXCERPTS}").select("anchor"), "large-anchors")
    held_by = merged.select("anchor", "key", "piece", "holder")
    few, many = held_by.join(large, "anchor", "left_anti"), held_by.join(large, "anchor")
    sorted_ = few.repartition("anchor").sortWithinPartitions("anchor", "key").mapInArrow(older_strings, "anchor long, key long, old array<int>")
    sorted_ = materialize(sorted_.where("size(old) > 0"), "older-strings")
    strings = many.select("anchor", "key", "holder", F.posexplode(F.expr(f"transform(sequence(1, length(piece) - {length - 1}), i -> substring(piece, i, {length}))")).alias("nth", "string"))
    least = strings.groupBy("string").agg(F.min("holder").alias("least"))
    grouped = strings.join(least, "string").where("least < holder").groupBy("anchor", "key").agg(F.collect_list("nth").alias("old"))
    older = sorted_.unionByName(materialize(grouped, "older-strings"))

    held = merged.select("anchor", "key", "holder", "last").join(older, ["anchor", "key"], "left").where("holder < last OR old IS NOT NULL")
    rows = spots.join(held, ["anchor", "key"])
    whole = F.array(F.struct("start", (F.col("start") + F.col("size")).alias("end")))
    single = F.transform("old", lambda i: F.struct((F.col("start") + i).alias("start"), (F.col("start") + i + length).alias("end")))
    gone = F.when(F.col("holder") < F.col("doc_id"), whole).otherwise(single)
    ranges = rows.select("doc_id", gone.alias("gone")).where("size(gone) > 0").groupBy("doc_id").agg(F.flatten(F.collect_list("gone")).alias("gone"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for gone in batch.column("gone"):
                spans = np.array([gone.values.field("start").to_numpy(), gone.values.field("end").to_numpy()])
                spans = spans[:, np.argsort(spans[0], kind="stable")]
                ends = np.maximum.accumulate(spans[1])
                new = np.concatenate([[True], spans[0, 1:] > ends[:-1]])
                last = np.concatenate([np.flatnonzero(new)[1:] - 1, [len(ends) - 1]])
                out.append([{"start": a, "end": b} for a, b in zip(spans[0, new].tolist(), ends[last].tolist(), strict=True)])
            spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, spans_type)], names=["doc_id", "spans"])

    merged_ranges = ranges.mapInArrow(merge, "doc_id long, spans array<struct<start:int,end:int>>")
    spans = merged_ranges.unionByName(copies.select("doc_id", F.array(F.struct(F.lit(0).alias("start"), "end")).alias("spans")))
    spans = materialize(spans, "repeated-spans")
    discard(copies, spots, merged, large)
    return spans


def dedupe_substrings(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove repeated strings: (doc_id, n_bytes, spans, kept), one row per row of ``docs``.

    ``spans`` lists the removed byte ranges of the text, ``kept`` has the bytes that are left.  A null text is
    empty.  Rows with a null doc_id keep their text, and other columns are ignored.  A doc_id must not occur twice with different texts.
    """
    spans = repeated_spans(docs, length)
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    joined = docs.select("doc_id", data.alias("data")).join(spans, "doc_id", "left")
    starts = F.concat(F.array(F.lit(0)), F.col("spans.end"))
    ends = F.concat(F.col("spans.start"), F.array(F.length("data")))
    parts = F.zip_with(starts, ends, lambda a, b: F.substring("data", a + 1, b - a))
    kept = F.when(F.col("spans").isNull(), F.col("data")).otherwise(F.aggregate(parts, F.lit(b""), lambda x, y: F.concat(x, y)))
    return joined.select("doc_id", F.length("data").cast("long").alias("n_bytes"), F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"), kept.alias("kept"))
