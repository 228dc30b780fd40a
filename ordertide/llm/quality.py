"""Quality classifier learned from trusted good documents and unlabelled web text.

No document has to be labelled as bad.  The share of good documents among the unlabelled ones (the
class prior) is estimated first; then a small network minimises the non-negative unbiased risk: the
error on good documents, plus the error that the unlabelled ones make as bad documents, less the part
that the good documents among them account for, which is never let below zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.words import blocks, distinct, word_hashes

#: Classes of bytes: other control, line end, space, digits, capitals, small letters, sentence marks,
#: quotes and brackets, other symbols, bytes of non-ASCII letters.
_CLASSES = 10
#: Most documents of either kind that the model is fitted on.
SAMPLE = 20_000


def _byte_classes() -> np.ndarray:
    out = np.zeros(256, np.int64)
    out[10], out[32] = 1, 2
    out[48:58], out[65:91], out[97:123] = 3, 4, 5
    for group, chars in ((6, b".,;:?!"), (7, b"\"'()[]-"), (8, b"#$%&*+/<=>@\\^_`{|}~")):
        out[list(chars)] = group
    out[128:] = 9
    return out


N_FEATURES = _CLASSES * _CLASSES + _CLASSES + 6


def features(texts: pa.Array) -> np.ndarray:
    """Per text: shares of byte classes and of their pairs, and measures of length and repetition."""
    out, classes = [], _byte_classes()
    for _, data, offsets in blocks(texts):
        n = len(offsets) - 1
        sizes = np.diff(offsets)
        row = np.repeat(np.arange(n), sizes)
        kind = classes[data]
        single = np.bincount(row * _CLASSES + kind, minlength=n * _CLASSES).reshape(n, _CLASSES)
        inner = row[1:] == row[:-1] if len(row) else np.zeros(0, bool)
        pair = (row[1:] * _CLASSES + kind[:-1]) * _CLASSES + kind[1:] if len(row) else np.zeros(0, np.int64)
        double = np.bincount(pair[inner], minlength=n * _CLASSES**2).reshape(n, _CLASSES**2)
        words = word_hashes(data, offsets)
        first = words.first.tolist()
        n_words = np.diff(words.first)
        kinds_of_words = np.array([len(distinct(words.hashes[a:b])) for a, b in zip(first[:-1], first[1:], strict=True)])
        per_word = np.maximum(n_words, 1)
        more = [
            np.log1p(sizes) / 10,
            np.log1p(n_words) / 10,
            kinds_of_words / per_word,
            np.log(np.maximum(kinds_of_words, 1)) / np.log(per_word + 1),
            np.minimum(sizes / per_word, 50) / 10,
            n_words == 0,
        ]
        share = np.maximum(sizes, 1)[:, None]
        out.append(np.hstack([np.sqrt(single / share), np.sqrt(double / share), np.column_stack(more)]))
    return np.concatenate(out).astype(np.float32) if out else np.zeros((0, N_FEATURES), np.float32)


class Model:
    """A network with one hidden layer; ``score`` gives the probability that a text is good."""

    def __init__(self, n: int, hidden: int = 32, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = np.zeros(n, np.float32), np.ones(n, np.float32)
        self.weights = [
            rng.normal(0, np.sqrt(2 / n), (n, hidden)).astype(np.float32), np.zeros(hidden, np.float32),
            rng.normal(0, np.sqrt(1 / hidden), hidden).astype(np.float32), np.zeros(1, np.float32),
        ]

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w, b, v, c = self.weights
        hidden = np.maximum(x @ w + b, 0)
        return hidden, hidden @ v + c

    def normal(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8)

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.forward(self.normal(x))[1].astype(np.float64), -40, 40)))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def fit(good: np.ndarray, web: np.ndarray, prior: float, steps: int = 1500, batch: int = 512, seed: int = 5) -> Model:
    """Minimise the non-negative unbiased risk of good and unlabelled rows by stochastic gradient steps."""
    model, rng = Model(good.shape[1], seed=seed), np.random.default_rng(seed)
    model.mean, model.scale = web.mean(0), web.std(0) + 0.02
    good, web = model.normal(good), model.normal(web)
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in model.weights]
    for step in range(1, steps + 1):
        x = np.concatenate([good[rng.integers(0, len(good), batch)], web[rng.integers(0, len(web), batch)]])
        hidden, z = model.forward(x)
        p = _sigmoid(z)
        # Logistic losses: log(1 + e^-z) for "good", log(1 + e^z) for "bad".
        as_bad = np.logaddexp(0, z)
        bad_risk = as_bad[batch:].mean() - prior * as_bad[:batch].mean()
        slope = np.empty_like(z)
        if bad_risk >= 0:
            slope[:batch] = prior * (p[:batch] - 1) - prior * p[:batch]
            slope[batch:] = p[batch:]
        else:  # undo the overfit part only
            slope[:batch] = prior * p[:batch]
            slope[batch:] = -p[batch:]
        slope /= batch
        back = np.outer(slope, model.weights[2]) * (hidden > 0)
        grads = [x.T @ back, back.sum(0), hidden.T @ slope, slope.sum(keepdims=True)]
        rate = 0.003 * (1 - 0.9 * step / steps)
        for i, (w, g, (m, v)) in enumerate(zip(model.weights, grads, moments, strict=True)):
            g = g + 1e-4 * w * (i in (0, 2))
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return model


def class_prior(good: np.ndarray, web: np.ndarray) -> float:
    """Estimate the share of good rows in ``web``.

    A ranking of good against unlabelled rows is learned on one half.  On the other half, the share of
    unlabelled rows above a score, over that of good rows, is at least the prior for every score; the
    smallest ratio, with a margin for chance, is the estimate.
    """
    ranking = fit(good[::2], web[::2], prior=0.5, steps=600)
    g, w = np.sort(ranking.score(good[1::2])), np.sort(ranking.score(web[1::2]))
    cuts = np.quantile(g, np.linspace(0, 0.9, 91))
    above_g = 1 - np.searchsorted(g, cuts) / len(g)
    above_w = 1 - np.searchsorted(w, cuts) / len(w)
    margin = np.sqrt(1 / len(g)) + np.sqrt(1 / len(w))
    best = np.argmin((above_w + margin) / above_g)
    return float(np.clip(above_w[best] / above_g[best], 0.05, 0.98))


def _sampled(docs: DataFrame, most: int) -> np.ndarray:
    """Features of about ``most`` rows at most, chosen by a hash of id and text, so that copies of a text count by their number."""
    n = docs.count()
    rows = docs.where(F.pmod(F.xxhash64("doc_id", "text", F.lit(3)), F.lit(1 << 20)) < int((1 << 20) * min(1.0, most / max(n, 1)))) if n > most else docs

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in x], pa.binary())], names=["x"])

    found = rows.select("text").mapInArrow(measure, "x binary").toArrow().column("x").to_pylist()
    return np.frombuffer(b"".join(found), np.float32).reshape(-1, N_FEATURES)


def train(good: DataFrame, web: DataFrame, sample: int = SAMPLE) -> Model | None:
    """Fit the classifier on trusted good documents and unlabelled ones (doc_id, text).

    About ``sample`` rows of each at most are used.  Without rows of either kind there is no model (None).
    """
    x_good, x_web = _sampled(good, sample), _sampled(web, sample)
    if len(x_good) < 2 or len(x_web) < 2:
        return None
    return fit(x_good, x_web, class_prior(x_good, x_web))


def score_quality(docs: DataFrame, model: Model | None) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to every row; all other columns stay.

    A null text counts as empty.  Without a model every text scores 1.  A column ``score`` of ``docs`` is replaced.
    """
    docs = docs.drop("score")

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.ones(batch.num_rows) if model is None else model.score(features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(rate, f"{fields}, score double")
