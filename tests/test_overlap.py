"""Shared rows of collections against comparing every pair."""

import random
from collections import Counter
from itertools import combinations

from rostra.operators.overlap import containing_pairs


def test_pairs_equal_brute_force(spark):
    # Made up for the test: parts of each other, with repeats, and rows that all hold.
    rng = random.Random(4)
    collections = {}
    for k in range(90):
        base = list(collections[rng.randrange(k)].elements()) if k and rng.random() < 0.7 else [f"r{rng.randrange(400)}" for _ in range(rng.randrange(1, 40))]
        kept = [x for x in base if rng.random() < 0.9] + ["common"] * rng.randrange(3) + [f"r{rng.randrange(400)}" for _ in range(rng.randrange(4))]
        collections[k] = Counter(kept or base)
    counts = spark.createDataFrame([(k, row, n, sum(c.values())) for k, c in collections.items() for row, n in c.items()],
                                   "collection int, row string, n long, size long")
    for share in (0.5, 0.8, 1.0):
        expected = set()
        for a, b in combinations(collections, 2):
            x, y = collections[a], collections[b]
            if (shared := sum((x & y).values())) / min(sum(x.values()), sum(y.values())) >= share:
                expected.add((a, b, shared))
        got = [tuple(r) for r in containing_pairs(counts, share).collect()]
        assert len(got) == len(set(got)) and set(got) == expected and expected
