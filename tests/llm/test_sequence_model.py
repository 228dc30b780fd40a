"""The hidden Markov model against a plain forward recursion, and on held-out texts.  All texts are made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from ordertide.llm import sequence_model
from ordertide.llm.sequence_model import score_texts, train

DOCS = "doc_id long, text string, row string, word string"


def text(rng, n=None):
    """Words of one of two made-up languages, which take turns with a third kind of word."""
    words = [f"{rng.choice('ab') if n is None else 'a'}{k}" for k in range(30)]
    return " ".join(rng.choice(words) if i % 2 else f"c{rng.randrange(5)}" for i in range(n or rng.randrange(1, 60)))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in texts], DOCS)


@pytest.fixture(params=[(5000, 10**6), (20, 100)])
def sizes(request, monkeypatch):
    monkeypatch.setattr(sequence_model, "SPOKEN_WORDS", request.param[0])
    monkeypatch.setattr(sequence_model, "KNOWN_SHARE", request.param[1])
    monkeypatch.setattr(sequence_model, "STRETCH", 16)


def test_scores_are_exact_likelihoods(spark, sizes):
    rng = random.Random(2)
    learned = [(i, text(rng)) for i in range(80)]
    asked = [*learned[:20], (100, "New words C1 c1"), (101, None), (102, ""), (102, " "), (None, "c1"), (103, text(rng, 500))]
    model = train(table(spark, learned), states=3, passes=(16, 16, 16))
    counts = Counter(w for _, t in learned for w in [*t.lower().split(), "</s>"])
    total = counts.total() + 0.1 * (len(counts) + 1)
    rows = {w: n for w, n in zip(*spoken_rows(model, counts))}
    got = score_texts(table(spark, asked), model).collect()
    want = []
    for i, t in asked:
        words = [*(t or "").lower().split(), "</s>"]
        base = sum(math.log10((counts[w] + 0.1) / total) for w in words)
        state, score = model.start, 0
        for w in words:
            row = rows.get(w, len(model.emits) - 1)
            spoken = model.emits[row] * (1 if row < len(model.emits) - 1 else (counts[w] + 0.1) / model.shared)
            state = state @ model.moves * spoken
            score += math.log10(state.sum())
            state = state / state.sum()
        want.append((str(i), len(words), sum(w in counts for w in words), round(base, 6), round(score, 6)))
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in got) == sorted(want)
    # With the share of words never met, every state's words add up to one.
    assert np.allclose(model.emits.sum(0), 1) and np.allclose(model.moves.sum(1), 1)


def spoken_rows(model, counts):
    """The row of each word that has its own."""
    words = [w for w in counts]
    hashes = [sequence_model._tokens(np.frombuffer(w.encode(), np.uint8), np.array([0, len(w)]))[0][0] if w != "</s>" else sequence_model._END for w in words]
    return words, [int(r) for r in sequence_model._known(model, np.array(hashes, np.uint64))[0]]


def test_kinds_of_text_are_learned(spark):
    rng = random.Random(3)
    texts = [(i, text(rng, 60) if i % 2 else text(rng, 60).replace("a", "b")) for i in range(400)]
    model = train(table(spark, texts[:300]), states=4, passes=(16,) * 12)
    scored = score_texts(table(spark, texts[300:]), model).collect()
    assert all(r.score > r.base_score + 7 for r in scored)


def test_no_texts(spark):
    empty = table(spark, [])
    model = train(empty)
    assert score_texts(empty, model).collect() == []
    assert [(r.n_tokens, r.n_known, r.base_score, r.score) for r in score_texts(table(spark, [(1, "a b")]), model).collect()] == [(3, 0, 0.0, 0.0)]
