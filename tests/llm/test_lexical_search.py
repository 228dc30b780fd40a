"""Lexical search against a brute-force ranking.  All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

from ordertide.llm import lexical_search
from ordertide.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def ranking(docs, items, top):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    sizes = [c.total() for _, c in counts]
    n_docs, n_terms = sum(n > 0 for n in sizes), sum(sizes)
    out = []
    for item, text in items:
        scores = []
        for (doc, count), n in zip(counts, sizes):
            score = 0
            for t in set(terms(text)) & set(count):
                df = sum(t in c for _, c in counts)
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += w * (10**9 * count[t] // (1000 * count[t] + 8 * (10 + 90 * n * n_docs // n_terms)))
            if score > 0:
                scores.append((-score, doc))
        out += [(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:top])]
    return out


def test_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SLICE_DOCUMENTS", 50)
    monkeypatch.setattr(lexical_search, "BUNDLE_ITEMS", 7)
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)] + ["Été", "ÉTÉ", "a1b2", "the", "The"]
    weights = [1 / (i + 1) for i in range(len(words))]

    def text(n):
        return rng.choice([" ", ", ", "\n-"]).join(rng.choices(words, weights, k=n))

    docs = [(1000 - i, text(rng.randrange(80))) for i in range(400)]
    docs += [(2000 + i, docs[3][1]) for i in range(30)] + [(5, None), (6, ""), (7, text(5000))]
    items = [(i, text(rng.randrange(1, 30))) for i in range(40)] + [(90, None), (91, "unheard of"), (92, "!")]
    found = search(
        spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(3),
        spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, term int"), 10)
    assert sorted(map(tuple, found.collect())) == ranking(docs, items, 10)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "c")], "item_id long, text string")
    assert [(r.item_id, r.rank, r.doc_id) for r in search(docs, items).orderBy("rank").collect()] == [(1, 1, 1), (1, 2, 1)]
    assert search(docs.limit(0), items).collect() == search(docs, items.limit(0)).collect() == []
