"""Near-duplicate documents by MinHash banding, exact verification and connected components.

Documents whose word-shingle sets have a Jaccard similarity of at least ``percent`` / 100 are linked;
a group is a connected component of the links.

1. Every document gets many universal-hash minima of its shingle set, folded into band keys.  The
   number of bands follows from the threshold, so that a pair at the threshold shares no band with a
   probability of at most one in a million.
2. Documents with equal shingle sets form a class, and only its smallest id goes on.
3. In each band bucket, members are compared with one leader and linked documents are merged by
   alternating large-star and small-star.  A bucket of thousands of near copies so costs one
   comparison per member.  After ``LEADER_ROUNDS`` leaders, whatever pairs of a bucket still lie in
   different groups are compared directly, so that no link is lost.  These few documents get longer
   signatures, which tell many edited copies of one text apart more sharply.
4. A comparison first counts equal minima in the two signatures, inside the join, and drops the pair
   when a similarity at the threshold would give so few with a probability under one in a million.
   The rest are decided on their full shingle sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.scratch import materialize
from ordertide.llm.words import blocks, distinct, mix, shingle_hashes, word_hashes

ROWS_PER_BAND = 6
MISS_PROBABILITY = 1e-6
LEADER_ROUNDS = 2
#: Words of 64 one-bit minima in the signatures of documents that are compared pair by pair.
LONG_SIGNATURE = 36

#: Minima kept per signature word: seven bits each, a spare bit between them, the top byte free.
_LANES = 7
_SPARE_BITS = 0x0080808080808080
_LOW_BITS = 0x007F7F7F7F7F7F7F

_SIGNED = "doc_id long, n_shingles long, set_key binary, bands array<long>, minima array<long>"


def band_count(percent: int) -> int:
    """Bands needed to miss a pair at the threshold with at most ``MISS_PROBABILITY``."""
    return math.ceil(math.log(MISS_PROBABILITY) / math.log(1 - (percent / 100) ** ROWS_PER_BAND))


def alike(percent: int, bands: int) -> str:
    """SQL condition on ``minima`` and ``minima_a``: enough of them are equal for the threshold."""
    words = bands * ROWS_PER_BAND // _LANES
    n, p = words * _LANES, percent / 100
    differ_at_most = math.ceil(n * (1 - p) + 5 * math.sqrt(n * p * (1 - p)))
    counts = (f"bit_count(((minima[{i}] ^ minima_a[{i}]) + {_LOW_BITS}L) & {_SPARE_BITS}L)" for i in range(words))
    return f"{' + '.join(counts)} <= {differ_at_most}"


def closely_alike(percent: int) -> str:
    """The same on signatures of one-bit minima, of which half the different ones are equal by chance."""
    n, p = LONG_SIGNATURE * 64, (1 - percent / 100) / 2
    differ_at_most = math.ceil(n * p + 5 * math.sqrt(n * p * (1 - p)))
    counts = (f"bit_count(minima[{i}] ^ minima_a[{i}])" for i in range(LONG_SIGNATURE))
    return f"{' + '.join(counts)} <= {differ_at_most}"


def long_signatures(docs: DataFrame, shingle: int) -> DataFrame:
    """Per document with shingles: the lowest bit of many minima, 64 to a number."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = LONG_SIGNATURE * 64
        rng = np.random.default_rng(13)
        factors = rng.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        shifts = rng.integers(0, 1 << 63, n, dtype=np.uint64)
        for batch in batches:
            out = []
            for _, data, offsets in blocks(batch.column("text")):
                hashes, first, *_ = shingle_hashes(word_hashes(data, offsets), shingle)
                low = np.zeros((len(offsets) - 1, LONG_SIGNATURE), np.uint64)
                for i in range(n):
                    least = mix(np.minimum.reduceat(hashes * factors[i] + shifts[i], first[:-1]))
                    low[:, i // 64] |= (least & np.uint64(1)) << np.uint64(i % 64)
                out += list(low.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, pa.list_(pa.int64()))], names=["doc_id", "minima"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, minima array<long>")


def signatures(docs: DataFrame, shingle: int, bands: int) -> DataFrame:
    """Per document: size and digest of its shingle set, a key per band, and seven bits per minimum."""
    words = bands * ROWS_PER_BAND // _LANES

    def lists(parts: list[np.ndarray]) -> pa.ListArray:
        rows = np.concatenate(parts).view(np.int64)
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(11)
        factors = rng.integers(0, 1 << 63, bands * ROWS_PER_BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        shifts = rng.integers(0, 1 << 63, bands * ROWS_PER_BAND, dtype=np.uint64)
        for batch in batches:
            counts, keys, banded, packed = [], [], [], []
            for _, data, offsets in blocks(batch.column("text")):
                hashes, first, *_ = shingle_hashes(word_hashes(data, offsets), shingle)
                sets = [distinct(hashes[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
                sizes = np.array([len(x) for x in sets])
                counts.append(sizes)
                keys += [hashlib.blake2b(x, digest_size=16).digest() for x in sets]
                out = np.zeros((len(sets), bands), np.uint64)
                low = np.zeros((len(sets), words), np.uint64)
                if full := np.flatnonzero(sizes).tolist():
                    values = np.concatenate([sets[i] for i in full])
                    starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                    for band in range(bands):
                        key = np.full(len(full), band, np.uint64)
                        for i in range(band * ROWS_PER_BAND, (band + 1) * ROWS_PER_BAND):
                            least = mix(np.minimum.reduceat(values * factors[i] + shifts[i], starts))
                            key = mix(key ^ least)
                            if i < words * _LANES:
                                low[full, i // _LANES] |= (least & np.uint64(127)) << np.uint64(8 * (i % _LANES))
                        out[full, band] = key
                banded.append(out)
                packed.append(low)
            if counts:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(np.concatenate(counts), pa.int64()), pa.array(keys, pa.binary()), lists(banded), lists(packed)],
                    names=["doc_id", "n_shingles", "set_key", "bands", "minima"],
                )

    return docs.select("doc_id", "text").mapInArrow(sign, _SIGNED)


def verified(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold."""

    def shingles(texts: pa.Array) -> list[np.ndarray]:
        out = []
        for _, data, offsets in blocks(texts):
            hashes, first, *_ = shingle_hashes(word_hashes(data, offsets), shingle)
            out += [distinct(hashes[i:j]) for i, j in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
        return out

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, left = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                keep = []
                texts_a = part.column("text_a")
                for i, (a, right) in enumerate(zip(part.column("a").to_pylist(), shingles(part.column("text_b")), strict=True)):
                    if a != known:
                        known, left = a, shingles(texts_a.slice(i, 1))[0]
                    both = np.concatenate([left, right])
                    both.sort()
                    common = int(np.count_nonzero(both[1:] == both[:-1]))
                    keep.append(100 * common >= percent * (len(both) - common))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    return pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it reaches: (node, component).

    Large-star links a node's larger neighbours to its smallest one, small-star its smaller ones;
    both keep the components, and alternating them ends in stars around the smallest nodes.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small_least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (
            large.join(small_least, "a")
            .select(F.explode(F.array(F.struct(F.col("a").alias("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.a", "e.b")
            .where("a <> b")
            .distinct()
        )
        edges = materialize(small, "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group near-duplicate documents.

    Takes ``doc_id`` (unique, not null) and ``text`` and ignores other columns.  Returns, per document,
    ``doc_id``, ``n_shingles`` (size of its shingle set), ``component_id`` (smallest id of its group) and
    ``kept`` (whether it is that document).  A null or blank text has an empty set and is a group of its
    own; a text of fewer than ``shingle`` words is one shingle.
    """
    docs = docs.select("doc_id", "text")
    bands = band_count(percent)
    signed = materialize(signatures(docs, shingle, bands), "signatures")
    full = signed.where("n_shingles > 0")
    classes = full.groupBy("set_key").agg(F.min("doc_id").alias("rep"))
    reps = full.join(classes.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
    banded = reps.select(F.col("doc_id").alias("rep"), F.posexplode("bands").alias("nth", "band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("c")).where("c > 1").select("band")
    members = banded.join(shared, "band").join(reps.select(F.col("doc_id").alias("rep"), F.col("n_shingles").alias("n"), "minima"), "rep")
    members = materialize(members, "buckets")
    nodes = materialize(members.select("rep").distinct(), "nodes")
    texts = materialize(docs.join(nodes.withColumnRenamed("rep", "doc_id"), "doc_id"), "texts")
    # Sets whose sizes differ too much cannot reach the threshold either.
    fits = f"100 * least(n, n_a) >= {int(percent)} * greatest(n, n_a)"

    links = None
    labels = nodes.withColumn("component", F.col("rep"))
    for round_ in range(LEADER_ROUNDS + 1):
        labelled = members.join(labels, "rep")
        other = labelled.select("band", F.col("rep").alias("a"), F.col("n").alias("n_a"), F.col("minima").alias("minima_a"), F.col("component").alias("c_a"))
        if round_ < LEADER_ROUNDS:
            order = F.col("a") if round_ == 0 else F.xxhash64("a", "band", F.lit(round_))
            leaders = other.groupBy("band").agg(F.min(F.struct(order.alias("o"), "a", "n_a", "minima_a", "c_a")).alias("l"))
            pairs = labelled.join(leaders.select("band", "l.*"), "band").where(f"c_a <> component AND {fits} AND {alike(percent, bands)}")
        else:
            mixed = labelled.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("band")
            open_ = labelled.join(mixed, "band").select("band", "nth", "rep", "n", "component")
            open_texts = texts.join(open_.select(F.col("rep").alias("doc_id")).distinct(), "doc_id")
            longer = long_signatures(open_texts, shingle).withColumnRenamed("doc_id", "rep")
            own = reps.select(F.col("doc_id").alias("rep"), "bands")
            open_ = materialize(open_.join(longer, "rep").join(own, "rep"), "open")
            other = open_.select("band", *(F.col(c).alias(f"{c}_a") for c in ("rep", "n", "minima", "component", "bands")))
            # A pair that shares several buckets is compared in the first of them only.
            once = "nth = array_position(zip_with(bands, bands_a, (x, y) -> x = y), true) - 1"
            pairs = open_.join(other, "band").where(f"component_a < component AND {fits} AND {closely_alike(percent)} AND {once}")
            pairs = pairs.withColumnRenamed("rep_a", "a")
        pairs = materialize(pairs.select("a", F.col("rep").alias("b")).distinct(), "pairs")
        if pairs.isEmpty():
            continue
        found = materialize(verified(pairs, texts, shingle, percent), "links")
        if found.isEmpty():
            continue
        links = found if links is None else links.union(found)
        grouped = materialize(components(links), "components")
        labels = nodes.join(grouped.withColumnRenamed("node", "rep"), "rep", "left").select("rep", F.coalesce("component", "rep").alias("component"))
    labelled = classes.join(labels, "rep", "left").select("set_key", F.coalesce("component", "rep").alias("component_id"))
    return (
        signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
        .join(labelled, "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
