"""A hidden Markov language model: how likely is a text, word by word in its order?

Hidden states follow each other and speak words, each with its own taste; here they come to stand for languages and kinds
of text.  The model is learned by Baum-Welch: every task sums the expected transitions and words of its texts, Spark adds up the
tasks' sums, and the new probabilities go out to the next pass.

The most common words have a probability of their own in each state.  All others share one entry there, which is split by
their counts over the whole corpus; the table of these counts grows with the corpus and is never collected.
A word that training never met gets what one count of 0.1 is worth, as in the plain word model that ``base_score`` reports.

Words are separated by ASCII white space and equal in either ASCII case; a text ends with an end token.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.scratch import materialize
from ordertide.llm.words import blocks, word_hashes

STATES = 8
#: Words with a probability of their own in each state.
SPOKEN_WORDS = 20_000
#: Every task knows the counts of words that make up at least one in so many tokens, so of no more words than that.
#: The counts of rarer words are joined.
KNOWN_SHARE = 1_000_000
#: Texts are cut into stretches of so many words, which are worked on side by side.
STRETCH = 128
#: Words after which the forward recursion is scaled; the product of so many probabilities is far above the least double.
RESCALE = 8
#: Stretches are dealt out to so many parts.
PARTS = 16
#: How many parts each pass of training reads.  The first passes only find out what the states stand for.
PASSES = (1,) * 8 + (PARTS, PARTS)

_END = np.uint64(0x5851F42D4C957F2D)
_UNSEEN = 0.1


class SequenceModel(NamedTuple):
    """``words`` and ``counts`` are the known words, sorted by hash, and ``spoken`` their rows in ``emits`` (the last row is for all others).

    ``table`` has the counts of all words: (word, n).
    """

    table: DataFrame
    tokens: int
    distinct: int
    words: np.ndarray
    counts: np.ndarray
    spoken: np.ndarray
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray
    shared: float


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a block with the end token after each text, and where each text begins."""
    words = word_hashes(data, offsets)
    return np.insert(words.hashes, words.first[1:], _END), words.first + np.arange(len(words.first))


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word, and the end token, occurs: (word, n), words being hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in blocks(batch.column("text")):
                hashes, n = np.unique(_tokens(data, offsets)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _known(model: SequenceModel, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row in ``emits`` and count of each word; the count of a word that tasks do not know is 0."""
    if not len(model.words):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(model.words, hashes), len(model.words) - 1)
    known = model.words[at] == hashes
    return np.where(known, model.spoken[at], len(model.emits) - 1), np.where(known, model.counts[at], 0)


def _stretches(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and length of the stretches that the texts are cut into."""
    sizes = np.diff(first)
    parts = -(-sizes // STRETCH)
    text = np.repeat(np.arange(len(sizes)), parts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
    return text, first[text] + nth * STRETCH, np.minimum(STRETCH, sizes[text] - nth * STRETCH)


def _expect(spoken: np.ndarray, begin: np.ndarray, size: np.ndarray, model: SequenceModel, sums: dict[str, np.ndarray]) -> None:
    """Add the expected starts, moves and words of some stretches to ``sums`` (forward-backward, scaled at every word)."""
    order = np.argsort(-size, kind="stable")
    begin, size = begin[order], size[order]
    steps, states = int(size[0]), len(model.start)
    active = np.searchsorted(-size, -np.arange(1, steps + 1), "right")
    said = [spoken[begin[:n] + t] for t, n in enumerate(active)]
    speak = [model.emits[s] for s in said]
    forward, scale = [], []
    now = np.broadcast_to(model.start, (len(begin), states))
    for n, e in zip(active, speak, strict=True):
        now = (now[:n] @ model.moves) * e
        scale.append(now.sum(1, keepdims=True))
        now = now / scale[-1]
        forward.append(now)
    after, share = np.ones((len(begin), states)), [None] * steps
    for t in range(steps - 1, -1, -1):
        n = active[t]
        share[t] = forward[t] * after[:n]
        onward = speak[t] * after[:n] / scale[t]
        before = forward[t - 1][:n] if t else np.broadcast_to(model.start, (n, states))
        sums["moves"] += before.T @ onward * model.moves
        after[:n] = onward @ model.moves.T
    sums["start"] += (after * model.start).sum(0)
    said, share = np.concatenate(said), np.concatenate(share)
    for k in range(states):
        sums["emits"][:, k] += np.bincount(said, share[:, k], len(model.emits))


def train(docs: DataFrame, states: int = STATES, passes: tuple[int, ...] = PASSES) -> SequenceModel:
    """Learn from all texts of ``docs``; only column ``text`` is used, and a null text is empty.

    Without any rows the model takes every word for new.
    """
    table = materialize(count_words(docs), "word-counts")
    total = table.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    common = table.where(F.col("n") * KNOWN_SHARE >= total["n"]).toPandas().sort_values(["n", "word"], ascending=[False, True])
    words, counts = common["word"].to_numpy(np.int64).view(np.uint64), common["n"].to_numpy(np.int64)
    spoken = np.minimum(np.arange(len(words)), SPOKEN_WORDS)
    own = min(len(words), SPOKEN_WORDS)
    everything = total["n"] + _UNSEEN * (total["v"] + 1)
    shared = total["n"] - counts[:own].sum() + _UNSEEN * (total["v"] - own + 1)
    plain = np.append(counts[:own] + _UNSEEN, shared) / everything

    rng = np.random.default_rng(11)
    emits = plain[:, None] * np.exp(rng.normal(size=(own + 1, states)))
    order = np.argsort(words)
    model = SequenceModel(
        table, total["n"], total["v"], words[order], counts[order], spoken[order], np.full(states, 1 / states),
        np.full((states, states), 0.1 / states) + 0.9 * np.eye(states), emits / emits.sum(0), float(shared),
    )

    fixed = model._replace(table=None)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in blocks(batch.column("text")):
                hashes, first = _tokens(data, offsets)
                spoken = _known(fixed, hashes)[0].astype(np.int32)
                _, begin, size = _stretches(first)
                for part in range(min(PARTS, len(size))):
                    n, at = size[part::PARTS], begin[part::PARTS]
                    mine = spoken[np.arange(n.sum()) + np.repeat(at - (np.cumsum(n) - n), n)]
                    columns = [pa.array([part]), pa.array([n.astype(np.int32).tobytes()]), pa.array([mine.tobytes()])]
                    yield pa.RecordBatch.from_arrays(columns, names=["part", "size", "spoken"])

    coded = materialize(docs.select("text").mapInArrow(encode, "part long, size binary, spoken binary"), "coded-texts")
    columns = [f"s{k}" for k in range(states)]
    for number, parts in enumerate(passes):
        some = coded.where(F.pmod(F.col("part") - number, F.lit(PARTS)) < parts)
        found = _add_up(some, model._replace(table=None, words=None, counts=None, spoken=None), columns)
        if not found["emits"].sum():
            continue
        # One count per word is spread like the corpus, so that each state can say every word.
        extra = len(plain)
        spoken_words = (found["emits"] + extra * plain[:, None]) / (found["emits"].sum(0) + extra)
        moves, start = found["moves"] + 1 / states, found["start"] + 1
        model = model._replace(emits=spoken_words, moves=moves / moves.sum(1, keepdims=True), start=start / start.sum())
    return model


def _add_up(coded: DataFrame, model: SequenceModel, columns: list[str]) -> dict[str, np.ndarray]:
    """One pass: the expected counts of coded stretches, summed over all tasks."""
    shapes = {"emits": model.emits.shape, "moves": model.moves.shape, "start": (1, len(columns))}

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {name: np.zeros(shape) for name, shape in shapes.items()}
        for batch in batches:
            # Some rows at once, so that each step of the recursion has enough to do.
            for at in range(0, batch.num_rows, PARTS):
                sizes, spoken = (np.frombuffer(b"".join(batch.column(c).slice(at, PARTS).to_pylist()), np.int32) for c in ("size", "spoken"))
                _expect(spoken, np.cumsum(sizes) - sizes, sizes, model, sums)
        rows = np.concatenate([sums[name] for name in shapes])
        some = np.flatnonzero(rows.sum(1))
        yield pa.RecordBatch.from_arrays([pa.array(some), *[pa.array(rows[some, k]) for k in range(len(columns))]], names=["row", *columns])

    sums = coded.select("size", "spoken").mapInArrow(expect, ", ".join(["row long", *[f"{c} double" for c in columns]]))
    found = sums.groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()  # a row per spoken word and state
    rows = np.zeros((sum(s[0] for s in shapes.values()), len(columns)))
    rows[found["row"].to_numpy(np.int64)] = found[columns].to_numpy()
    emits, moves, start = np.split(rows, np.cumsum([s[0] for s in shapes.values()])[:-1])
    return {"emits": emits, "moves": moves, "start": start[0]}


def _likelihood(spoken: np.ndarray, first: np.ndarray, model: SequenceModel) -> np.ndarray:
    """Log10 likelihood of each text by the scaled forward recursion.

    All stretches go forward side by side from every possible state; then each text's stretches are chained.
    """
    text, begin, size = _stretches(first)
    order = np.argsort(-size, kind="stable")
    states = len(model.start)
    way, scale = np.broadcast_to(np.eye(states), (len(text), states, states)).copy(), np.zeros(len(text))
    active = np.searchsorted(-size[order], -np.arange(1, size.max() + 1), "right")
    for t, n in enumerate(active):
        on = order[:n]
        now = (way[:n] @ model.moves) * model.emits[spoken[begin[on] + t]][:, None, :]
        way[:n] = now
        if t % RESCALE == RESCALE - 1:
            total = now.sum((1, 2))
            way[:n] /= total[:, None, None]
            scale[on] += np.log10(total)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    out = np.bincount(text, scale, len(first) - 1)
    starts = np.searchsorted(text, np.arange(len(first) - 1))
    parts = np.diff(np.append(starts, len(text)))
    longest = np.argsort(-parts, kind="stable")
    state = np.broadcast_to(model.start, (len(parts), states)).copy()
    for nth in range(parts.max()):
        on = longest[: np.searchsorted(-parts[longest], -nth, "left")]
        now = np.einsum("ti,tij->tj", state[on], way[place[starts[on] + nth]])
        total = now.sum(1)
        state[on] = now / total[:, None]
        out[on] += np.log10(total)
    return out


def score_texts(docs: DataFrame, model: SequenceModel) -> DataFrame:
    """Log10 probability of every text: (doc_id, n_tokens, n_known, base_score, score), one row per row of ``docs``.

    ``n_tokens`` counts the words and the end token, ``n_known`` those that training met.  ``base_score`` takes each word by
    itself, ``score`` is the model's.  Null and repeated ids are kept as they are; a null text is empty.
    """
    ids = docs.schema["doc_id"].dataType.simpleString()
    fixed = model._replace(table=None)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at, data, offsets in blocks(batch.column("text")):
                hashes, first = _tokens(data, offsets)
                spoken, counts = _known(fixed, hashes)
                n = len(offsets) - 1
                text = np.repeat(np.arange(n), np.diff(first))
                logs = np.where(counts > 0, np.log10(counts + _UNSEEN), 0)
                rest = spoken == len(fixed.emits) - 1
                inside = np.bincount(text, np.where(rest, logs - np.log10(fixed.shared), 0), n)
                unknown = counts == 0
                missing = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(np.bincount(text[unknown], minlength=n))]), pa.int32()), pa.array(hashes[unknown].view(np.int64)))
                columns = [
                    np.arange(row, row + n), np.diff(first), np.bincount(text, ~unknown, n).astype(np.int64),
                    np.bincount(text, logs, n), _likelihood(spoken, first, fixed) + inside,
                ]
                row += n
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, n), *map(pa.array, columns), missing],
                    names=["doc_id", "row", "n_tokens", "n_known", "base", "model", "missing"])

    scored = materialize(docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {ids}, row long, n_tokens long, n_known long, base double, model double, missing array<long>"), "scored-texts")
    asked = scored.select("row", F.explode("missing").alias("word")).groupBy("row", "word").agg(F.count(F.lit(1)).alias("times"))
    met = F.coalesce("n", F.lit(0))
    rare = asked.join(model.table, "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(met + _UNSEEN)).alias("logs"), F.sum(F.when(met > 0, F.col("times")).otherwise(0)).alias("met"))
    logs = F.coalesce("logs", F.lit(0.0))
    everything = float(np.log10(model.tokens + _UNSEEN * (model.distinct + 1)))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("met", F.lit(0))).alias("n_known"),
        (F.col("base") + logs - F.col("n_tokens") * everything).alias("base_score"), (F.col("model") + logs).alias("score"))
