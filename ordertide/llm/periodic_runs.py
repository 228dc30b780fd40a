"""Find words that repeat back to back, such as a phrase said ten times over, and leave one copy.

A run is a stretch of words with smallest period q (words q apart are equal) that no neighbouring word extends.

1. The suffixes of the texts are sorted by their words, by doubling the compared length.
2. Intervals of suffixes with a common beginning form a tree.  It is built from the longest beginnings up; each
   interval keeps its positions in order, each classed by the word to its left.
3. Where two intervals meet at ``depth`` common words, positions from different ones are a pair that cannot be
   extended to the right, and if their left words differ, not to the left either.  If their distance is small
   enough for the asked number of repetitions, the pair spans a whole run, so nothing needs to be extended.
   Such positions are neighbours in their interval: one in between would make the period smaller.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordertide.llm.words import blocks, word_hashes

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_SCHEMA = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def sorted_repeats(values: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose next ``least`` values occur elsewhere too, in suffix order, and their common lengths.

    The second array holds the length of the common beginning with the position before, or 0 where that is under ``least``.
    No suffix may be a beginning of another, so the sequence has to end with a value of its own.
    """
    n = len(values)
    order = np.argsort(values, kind="stable")
    new = np.concatenate([[True], values[order][1:] != values[order][:-1]])
    group = np.flatnonzero(new)[np.cumsum(new) - 1]
    rank = np.full(n + 1, -1, np.int64)
    rank[order] = group
    levels, size = [rank], 1
    found = active = order
    while True:
        # Groups with a single member are settled.
        alone = new & np.concatenate([new[1:], [True]])
        active = active[~alone]
        if size <= least:
            found = active
        if not len(active):
            break
        old, after = rank[active], rank[np.minimum(active + size, n)]
        order = np.argsort(old * (n + 1) + after, kind="stable")
        active, old, after = active[order], old[order], after[order]
        first = np.concatenate([[True], old[1:] != old[:-1]])
        new = first | np.concatenate([[True], after[1:] != after[:-1]])
        place = np.arange(len(active))
        group = old + place[new][np.cumsum(new) - 1] - place[first][np.cumsum(first) - 1]
        rank = rank.copy()
        rank[active] = group
        levels.append(rank)
        size *= 2
    found = found[np.argsort(rank[found], kind="stable")]
    if not len(found):
        return found, found
    left, right, common = found[:-1].copy(), found[1:].copy(), np.zeros(len(found), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        same = levels[level][np.minimum(left, n)] == levels[level][np.minimum(right, n)]
        step = np.where(same, 1 << level, 0)
        left, right = left + step, right + step
        common[1:] += step
    common[common < least] = 0
    return found, common


def runs_of_interval(positions: list[int], common: list[int], left: np.ndarray, least_words: int, repeats: int) -> set[tuple[int, int, int]]:
    """Runs (start, length, period) among suffixes that share a beginning, given in suffix order."""
    found = set()

    def join(a: list[int], b: list[int], depth: int) -> list[int]:
        if len(a) < len(b):
            a, b = b, a
        reach, last = depth // (repeats - 1), len(a) - 1
        for x in b:
            i = bisect_left(a, x)
            for y in (a[i - 1] if i else None, a[i] if i <= last else None):
                if y is not None and (period := abs(x - y)) <= reach and depth + period >= least_words and left[x] != left[y]:
                    found.add((min(x, y), depth + period, period))
        if len(b) == 1:
            insort(a, b[0])
        else:
            a += b
            a.sort()
        return a

    open_: list[tuple[int, list[int]]] = []
    now = [positions[0]]
    for position, depth in zip(positions[1:], common[1:], strict=True):
        while open_ and open_[-1][0] >= depth:
            at, before = open_.pop()
            now = join(before, now, at)
        open_.append((depth, now))
        now = [position]
    while open_:
        at, before = open_.pop()
        now = join(before, now, at)
    return found


def find_runs(hashes: np.ndarray, first: np.ndarray, least_words: int, repeats: int) -> list[list[tuple[int, int, int]]]:
    """Runs (start, length, period) of each text, sorted; text ``t`` has the words ``first[t]:first[t + 1]``."""
    texts = len(first) - 1
    out: list[list[tuple[int, int, int]]] = [[] for _ in range(texts)]
    least = min(max(least_words - q, (repeats - 1) * q) for q in range(1, least_words + 1))
    # Every text is followed by a value of its own, so nothing matches across texts.
    total = len(hashes) + texts
    ends = first[1:] + np.arange(texts)
    _, ranks = np.unique(hashes, return_inverse=True)
    values = np.empty(total, np.int64)
    word = np.ones(total, bool)
    word[ends] = False
    values[word], values[ends] = ranks + texts, np.arange(texts)
    positions, common = sorted_repeats(values, least)
    if not len(positions):
        return out
    left = np.concatenate([[-1], values[:-1]])
    begins = np.flatnonzero(common == 0)
    stops = np.append(begins[1:], len(positions))
    # A run needs two positions close to each other for the length they share.
    group = np.repeat(np.arange(len(begins)), stops - begins)
    by_place = np.lexsort([positions, group])
    gaps = np.diff(positions[by_place], prepend=-total)
    gaps[begins] = total
    close = np.minimum.reduceat(gaps, begins) * (repeats - 1) <= np.maximum.reduceat(common, begins)
    starts = ends - np.diff(first)
    for a, b in zip(begins[close].tolist(), stops[close].tolist(), strict=True):
        for start, length, period in runs_of_interval(positions[a:b].tolist(), common[a:b].tolist(), left, least_words, repeats):
            text = int(np.searchsorted(ends, start))
            out[text].append((start - int(starts[text]), length, period))
    # A run also shows up with multiples of its period.
    for text, runs in enumerate(out):
        if runs:
            least_period: dict[tuple[int, int], int] = {}
            for start, length, period in runs:
                least_period[start, length] = min(period, least_period.get((start, length), period))
            out[text] = sorted((start, length, period) for (start, length), period in least_period.items())
    return out


def periodic_runs(docs: DataFrame, least_words: int = 6, repeats: int = 4) -> DataFrame:
    """Runs of at least ``least_words`` words and ``repeats`` periods: (doc_id, n_words, runs, collapsed).

    Words are separated by ASCII white space and compared exactly.  ``runs`` is sorted by start and period, and ``collapsed``
    is the text with one space between words and without those after the first period of a run.  One row per
    row of ``docs``, null and repeated ids included; a null text is empty, and other columns are ignored.
    """
    ids = docs.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in blocks(batch.column("text")):
                words = word_hashes(data, offsets, fold=False)
                found = find_runs(words.hashes, words.first, least_words, repeats)
                keep = np.ones(len(words.hashes), bool)
                for text, runs in enumerate(found):
                    for start, length, period in runs:
                        keep[words.first[text] + start + period : words.first[text] + start + length] = False
                sizes = (words.ends - words.begins)[keep]
                kept = np.concatenate([[0], np.cumsum(keep)])[words.first]
                # Each kept word takes its bytes and a space; the last space of a text is left out.
                after = np.concatenate([[0], np.cumsum(sizes + 1)])
                source = np.arange(after[-1]) + np.repeat(words.begins[keep] - after[:-1], sizes + 1)
                out = np.append(data, 32)[np.minimum(source, len(data))].astype(np.uint8)
                out[after[1:] - 1] = 32
                last = after[kept[1:]][np.diff(kept) > 0] - 1
                out = np.delete(out, last)
                ends = after[kept] - np.concatenate([[0], np.cumsum(np.diff(kept) > 0)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(at, len(found)),
                        pa.array(np.diff(words.first), pa.int64()),
                        pa.array([[{"start": s, "length": n, "period": q} for s, n, q in runs] for runs in found], pa.list_(_RUN)),
                        pa.LargeStringArray.from_buffers(len(found), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(out)).cast(pa.string()),
                    ],
                    names=["doc_id", "n_words", "runs", "collapsed"],
                )

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {ids}, {_SCHEMA}")
