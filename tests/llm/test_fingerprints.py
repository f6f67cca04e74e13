"""Fingerprints against a plain computation, and their groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from quarry.llm import fingerprints
from quarry.llm.components import connected_components
from tests.llm.conftest import SPACE, lower

DOCS = "doc_id long, text string"


def plain_fingerprint(text, n):
    words = re.findall(SPACE, lower(text))
    grams = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, distance):
    """The least index reachable from each value."""
    group = list(range(len(values)))
    for _ in values:
        for i, x in enumerate(values):
            for j, y in enumerate(values):
                if (x ^ y).bit_count() <= distance:
                    group[i] = group[j] = min(group[i], group[j])
    return group


def test_groups_match_a_comparison_of_all_pairs(spark, texts):
    docs = spark.createDataFrame(texts, DOCS).withColumn("fingerprint", F.lit("a clashing name"))
    rows = [(i, t) for i, t in texts if i is not None]
    found = [plain_fingerprint(t, 4) for _, t in rows]
    group = components(found, 4)
    expected = [(i, f"{x:016x}", min(j for (j, _), h in zip(rows, group) if h == g))
                for (i, _), x, g in zip(rows, found, group)]
    expected.append((None, f"{plain_fingerprint(texts[10][1], 4):016x}", None))
    got = fingerprints.similar_fingerprint_groups(docs, 4).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert fingerprints.similar_fingerprint_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_links_connect_all_near_fingerprints(spark, distance, monkeypatch):
    rng = random.Random(distance)
    values = {0, (1 << 64) - 1}
    for size in (1, 1, 2, 40):  # chains of near copies around made-up centres, the last one crowded
        value = rng.getrandbits(64)
        for _ in range(size):
            values.add(value)
            for bit in rng.sample(range(64), rng.randint(1, distance + 2)):
                value ^= 1 << bit
    values = sorted(values)
    known = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fingerprint long")
    expected = components(values, distance)
    for crowd in (None, 3):  # with the usual limit of candidates, and with one that makes most of them crowded
        if crowd:
            monkeypatch.setattr(fingerprints, "_ball", lambda bits, radius, ball=fingerprints._ball:
                                crowd if bits == 64 else ball(bits, radius))
        links = fingerprints.linked_fingerprints(known, distance)
        assert all(((r.a ^ r.b) % (1 << 64)).bit_count() <= distance for r in links.collect())
        group = {r.node % (1 << 64): r.component for r in connected_components(links).collect()}
        got = [group.get(v, v - (1 << 64) if v >> 63 else v) for v in values]
        assert [[a == b for b in got] for a in got] == [[a == b for b in expected] for a in expected]


def test_thresholds_add_up_and_avoid_costly_partitions():
    share = np.full((64, 64), 0.25)
    np.fill_diagonal(share, 0.5)
    share[:32, :32] = 0.001  # rarely set bits tell fingerprints apart badly
    for known in (10, 10**6, 10**9):
        plan = fingerprints.plan_partitions(share, known, 4)
        assert sum(t + 1 for _, t in plan) == 5
    by_bits = sorted((min(bits), t) for bits, t in plan)
    assert by_bits[0][1] <= by_bits[-1][1]
