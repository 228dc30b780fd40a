"""Find training passages that repeat benchmark items.

The items form a BM25 inverted index; every passage of every document is a query.  An item's own score
is 1, so that thresholds mean the same for short and long items.  Retrieval is exact but skips most work
by upper bounds, as block-max WAND does:

1. the common terms that cannot lift any item over the threshold by themselves are set aside;
2. items form blocks, with the largest weight of each term per block; for a passage, only blocks are opened in
   which its other terms could make up the rest;
3. the items of open blocks get their full score.

What is retrieved is verified on the texts: enough of the question's three-word sequences, and enough of
the answer's words, must stand in the passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.words import NOT_ALPHANUMERIC, blocks, distinct, shingle_hashes, word_hashes, Words

#: Words between the starts of passages; a passage is twice as long, so that any run of so many words lies in one.
STRIDE = 64
BLOCK_ITEMS = 2
#: Characters of benchmark text that one index holds; a larger benchmark is searched in several passes.
INDEX_CHARS = 20_000_000
K1, B = 1.2, 0.75
#: Bounds of so many stretches and blocks are held at once.
BOUNDS = 4_000_000
#: Share of the threshold that common terms may reach by themselves.
ASIDE = 0.5


class Index(NamedTuple):
    """Inverted index: per term a run of ``part`` and ``weight``, and a run of ``block`` and ``block_max``.

    ``rare`` is each term's largest weight, or 0 for the common terms set aside, which add up to at most ``common``.
    """

    terms: np.ndarray
    first: np.ndarray
    part: np.ndarray
    weight: np.ndarray
    first_block: np.ndarray
    block: np.ndarray
    block_max: np.ndarray
    rare: np.ndarray
    common: float
    item_ids: list
    grams: list[np.ndarray]
    answers: list[np.ndarray]


def question_and_answer(text: str) -> tuple[str, str]:
    """Split an item before its last sentence.

    A single sentence is all question, and so is an item whose question alone has under three words, too few to recognise it by.
    """
    cuts = [m.end() for m in re.finditer(r"[.?!:]\s+", text.rstrip())]
    if not cuts or len(_words(text[: cuts[-1]]).hashes) < 3:
        return text, ""
    return text[: cuts[-1]], text[cuts[-1] :]


def _words(text: str) -> Words:
    data = np.frombuffer(text.encode(), np.uint8)
    return word_hashes(data, np.array([0, len(data)]), NOT_ALPHANUMERIC)


def build_index(items: list[tuple], threshold: float) -> Index:
    """Index (item_id, text) pairs.  Items of over ``STRIDE`` words are indexed in parts of that length."""
    parts, ids, grams, answers = [], [], [], []
    for item_id, text in items:
        words = _words(text or "").hashes
        question, answer = map(_words, question_and_answer(text or ""))
        n_parts = max(1, round(len(words) / STRIDE)) if len(words) else 0
        for part in np.array_split(words, n_parts) if n_parts else []:
            parts.append(part)
            ids.append(item_id)
            grams.append(distinct(shingle_hashes(question, 3).hashes))
            answers.append(distinct(answer.hashes))
    if not parts:
        none = np.zeros(0, np.int64)
        return Index(none.view(np.uint64), none, none, none, none, none, none, none, 0.0, [], [], [])
    lengths = np.array([len(p) for p in parts])
    words = np.concatenate(parts)
    terms = distinct(words)
    pairs, counts = np.unique(np.searchsorted(terms, words) * len(parts) + np.repeat(np.arange(len(parts)), lengths), return_counts=True)
    term, part = np.divmod(pairs, len(parts))
    found = np.bincount(term)
    idf = np.log1p((len(parts) - found + 0.5) / (found + 0.5))
    weight = idf[term] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[part] / lengths.mean()))
    weight /= np.bincount(part, weight)[part]
    first = np.searchsorted(term, np.arange(len(terms) + 1))
    rare = np.maximum.reduceat(weight, first[:-1])
    # Set common terms aside as long as they leave every item under a part of the threshold.
    lifted, common = np.zeros(len(parts)), 0.0
    for t in np.argsort(-found, kind="stable").tolist():
        run = slice(first[t], first[t + 1])
        lifted[part[run]] += weight[run]
        if max(common, lifted[part[run]].max()) > ASIDE * threshold:
            break
        common, rare[t] = max(common, float(lifted[part[run]].max())), 0
    n_blocks = -(-len(parts) // BLOCK_ITEMS)
    pairs, at = np.unique(term * n_blocks + part // BLOCK_ITEMS, return_index=True)
    first_block = np.searchsorted(pairs // n_blocks, np.arange(len(terms) + 1))
    return Index(terms, first, part, weight, first_block, pairs % n_blocks, np.maximum.reduceat(weight, at), rare, common, ids, grams, answers)


def _runs(first: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Positions of the runs of all ``terms``, one after the other."""
    sizes = first[terms + 1] - first[terms]
    return np.arange(sizes.sum()) + np.repeat(first[terms] - np.cumsum(sizes) + sizes, sizes)


def retrieve(index: Index, words: Words, threshold: float) -> Iterator[tuple[int, int, int, int, float]]:
    """Yield (text, first word, end word, index part, score) for every passage and part over the threshold."""
    hashes, n_terms = words.hashes, len(index.terms)
    if not len(hashes) or not n_terms:
        return
    at = np.searchsorted(index.terms, hashes)
    at[at == n_terms] = 0
    known = index.terms[at] == hashes
    # Sum the largest weights of rare terms per stretch of STRIDE words and block.
    sizes = np.diff(words.first)
    stretches = -(-sizes // STRIDE)
    base = np.cumsum(stretches) - stretches
    rare = np.flatnonzero(known & (index.rare[at] > 0))
    text = np.searchsorted(words.first, rare, "right") - 1
    stretch = base[text] + (rare - words.first[text]) // STRIDE
    pairs = np.unique(stretch * n_terms + at[rare])
    stretch, term = np.divmod(pairs, n_terms)
    n_blocks = int(index.block.max()) + 1
    text_of = np.repeat(np.arange(len(sizes)), stretches)
    height = max(1, BOUNDS // n_blocks)
    for low in range(0, len(text_of), height):
        # One stretch more, as a passage is a stretch and the next one of its text.
        high = min(low + height, len(text_of))
        some = slice(*np.searchsorted(stretch, [low, high + 1]))
        runs = _runs(index.first_block, term[some])
        where = np.repeat(stretch[some] - low, index.first_block[term[some] + 1] - index.first_block[term[some]]) * n_blocks + index.block[runs]
        bound = np.bincount(where, index.block_max[runs], minlength=(high + 1 - low) * n_blocks).reshape(-1, n_blocks)
        both = bound[: high - low].copy()
        followed = np.flatnonzero(text_of[low + 1 : high + 1] == text_of[low:high][: len(text_of) - low - 1])
        both[followed] += bound[followed + 1]
        open_ = both + index.common >= threshold - 1e-9
        for p in np.flatnonzero(open_.any(1)).tolist():
            t = int(text_of[low + p])
            a = int(words.first[t]) + (low + p - int(base[t])) * STRIDE
            b = min(a + 2 * STRIDE, int(words.first[t + 1]))
            terms = np.unique(at[a:b][known[a:b]])
            runs = _runs(index.first, terms)
            runs = runs[open_[p][index.part[runs] // BLOCK_ITEMS]]
            scores = np.bincount(index.part[runs], index.weight[runs])
            for i in np.flatnonzero(scores >= threshold - 1e-9).tolist():
                yield t, a, b, i, float(scores[i])


def _share(part: np.ndarray, whole: np.ndarray) -> float:
    return float(np.isin(part, whole).mean()) if len(part) else 1.0


def contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5, question: float = 0.5, answer: float = 0.5) -> DataFrame:
    """Pairs of documents and the benchmark items that they contain.

    ``benchmark`` has item_id and text, ``docs`` doc_id and text; other columns are ignored.  Returns
    doc_id, item_id, score (1 for a full copy), question_overlap and answer_overlap, one row per row of ``docs`` and item.  The last two are
    shares of the question's three-word sequences and of the answer's words; case and punctuation do
    not count.  Null and empty texts match nothing, and a null doc_id is returned as null.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + size // INDEX_CHARS
    id_type, item_type = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (items, "item_id")))
    schema = f"doc_id {id_type}, item_id {item_type}, score double, question_overlap double, answer_overlap double"
    result = None
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).orderBy("item_id", "text").collect()
        shared = spark.sparkContext.broadcast(build_index([tuple(r) for r in rows], threshold))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                best: dict[tuple[int, object], tuple[float, float, float]] = {}
                for first, data, offsets in blocks(batch.column("text")):
                    words = word_hashes(data, offsets, NOT_ALPHANUMERIC)
                    for text, a, b, item, score in retrieve(index, words, threshold):
                        # An item in parts goes on beyond the passage.
                        reach = len(index.grams[item]) + len(index.answers[item])
                        a, b = max(int(words.first[text]), a - reach), min(int(words.first[text + 1]), b + reach)
                        near = words.hashes[a:b]
                        grams = shingle_hashes(Words(near, np.array([0, len(near)])), 3).hashes
                        q, r = _share(index.grams[item], grams), _share(index.answers[item], near)
                        key = (first + text, index.item_ids[item])
                        if q >= question and r >= answer and (score, q, r) > best.get(key, (0, 0, 0)):
                            best[key] = (score, q, r)
                ids = batch.column("doc_id").take(pa.array([i for i, _ in best], pa.int64()))
                columns = [pa.array([v[j] for v in best.values()], pa.float64()) for j in range(3)]
                item_ids = pa.array([i for _, i in best], item_arrow)
                yield pa.RecordBatch.from_arrays([ids, item_ids, *columns], names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        item_arrow = pa.string() if item_type == "string" else pa.int64() if item_type == "bigint" else pa.int32()
        found = docs.select("doc_id", "text").mapInArrow(search, schema)
        result = found if result is None else result.unionByName(found)
    return result
