"""Runs of repeated words against a brute-force search.  All texts are made up for the tests."""

import random

from ordertide.llm.periodic_runs import periodic_runs

DOCS = "doc_id long, text string, runs string, collapsed string"


def brute_force(words, least_words=6, repeats=4):
    runs, drop = set(), set()
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            if j > i and length >= max(least_words, repeats * q) and not any((i, length, p) in runs for p in range(1, q)):
                runs.add((i, length, q))
                drop |= set(range(i + q, i + length))
            i = j + 1
    return sorted(runs), " ".join(w for k, w in enumerate(words) if k not in drop)


def texts():
    rng = random.Random(5)
    out = []
    for n in range(400):
        words = [rng.choice("ab" if n % 3 else "abcde") for _ in range(rng.randrange(60))]
        if n % 4 == 0:
            at, period = rng.randrange(len(words) + 1), [rng.choice("abcAé") for _ in range(rng.randint(1, 7))]
            words[at:at] = (period * 9)[: rng.randint(1, 50)]
        out.append(words)
    out.append(["x"] * 3000 + ["y"] + ["x", "z"] * 500)
    return out


def test_runs_match_brute_force(spark):
    made = texts()
    docs = spark.createDataFrame([(i, " \n".join(w), "x", "y") for i, w in enumerate(made)], DOCS)
    got = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()}
    assert got == {i: (len(w), *brute_force(w)) for i, w in enumerate(made)}


def test_odd_rows(spark):
    rows = [(None, "a a a a a a a"), (1, None), (1, ""), (2, " \t\n "), (3, "A a A a A a a"), (4, "é"), (4, "é")]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS)
    got = sorted((str(r.doc_id), r.collapsed, len(r.runs)) for r in periodic_runs(docs).collect())
    assert got == [("1", "", 0), ("1", "", 0), ("2", "", 0), ("3", "A a A a A a a", 0), ("4", "é", 0), ("4", "é", 0), ("None", "a", 1)]
    assert periodic_runs(docs.limit(0)).collect() == []
