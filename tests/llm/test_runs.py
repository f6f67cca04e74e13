"""Runs of repeated words against a plain search through all starts and periods."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import runs


def plain_runs(words):
    found = {}
    n = len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            if end - start >= period:
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_match_a_plain_search():
    rng = random.Random(7)
    cases = [[], [0], [0] * 50, [0, 1] * 20, [0, 0, 1] * 9 + [0, 0], list(range(30)) * 2]
    fibonacci = [[0], [0, 1]]
    for _ in range(8):
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    cases.append(fibonacci[-1])
    cases += [[rng.randrange(rng.choice((1, 2, 3, 9))) for _ in range(rng.randrange(1, 60))] for _ in range(400)]
    for words in cases:
        symbols = np.unique(words, return_inverse=True)[1] if words else np.zeros(0, np.int64)
        assert sorted(zip(*(x.tolist() for x in runs.maximal_runs(symbols)))) == plain_runs(words), words


def test_large_parts_are_tested_in_steps(monkeypatch):
    monkeypatch.setattr(runs, "TESTED", 3)
    words = [0, 1, 1, 0, 1, 1, 0, 1, 1, 1, 1] * 5
    assert sorted(zip(*(x.tolist() for x in runs.maximal_runs(np.array(words))))) == plain_runs(words)


def test_report_of_odd_texts(spark):
    # Made-up texts.
    texts = [(1, "say it again again again again again again now"), (2, None), (3, " \n"), (4, "Again again " * 4),
             (4, "Again again " * 4), (None, "la\tla la la la"), (5, "a b c " * 40_000), (6, "x" * 100_000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("runs", F.lit("a clashing name"))
    expected = []
    for doc_id, text in texts:
        words = (text or "").split()
        found = [(0, 120_000, 3)] if doc_id == 5 else plain_runs(words)
        found = [r for r in found if r[1] >= max(6, 4 * r[2])]
        dropped = {i for start, length, period in found for i in range(start + period, start + length)}
        best = min(found, key=lambda r: (-r[1], r[0], r[2]), default=None)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (
            "".join("%d,%d,%d\n" % r for r in sorted(found, key=lambda r: (r[0], r[2]))),
            " ".join(w for i, w in enumerate(words) if i not in dropped))]
        expected.append((doc_id, len(found), *(best or [None] * 3), best and 1000 * best[1] // best[2], *digests))
    assert sorted(map(tuple, runs.run_report(docs).collect()), key=str) == sorted(expected, key=str)
    assert runs.run_report(docs.limit(0)).count() == 0
