"""Fingerprints against the exact similarity of sets of word runs."""

import random

import numpy as np
from pyspark.sql import functions as F

from rostra.llm.fingerprints import BINS, add_fingerprint, likeness


def runs(text, n=5):
    words = text.lower().split()
    return {tuple(words[k : k + n]) for k in range(max(len(words) - n + 1, 1))} if words else set()


def test_likeness_estimates_jaccard_similarity(spark):
    # Made up for the test: pairs that share a part of their words, short and long.
    rng = random.Random(3)
    rows = []
    for k in range(600):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([12, 60, 400, 3000]))]
        cut = int(len(words) * rng.random())
        rows.append((k, " ".join(words), " ".join(words[:cut] + [f"v{rng.randrange(5000)}" for _ in words[cut:]])))
    df = spark.createDataFrame(rows, "id long, a string, b string")
    df = add_fingerprint(add_fingerprint(df, text="a", into="fa"), text="b", into="fb")
    found = {r.id: r.x for r in df.select("id", likeness("fa", "fb").alias("x")).collect()}
    errors = np.array([found[k] - len(runs(a) & runs(b)) / len(runs(a) | runs(b)) for k, a, b in rows])
    assert abs(errors.mean()) < 0.005 and np.sqrt((errors**2).mean()) < 0.03


def test_odd_texts(spark):
    # Made up for the test.
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "ONE"), (6, "a b c d"), (7, "a b c d e"), (8, "long text of words " * 30000), (8, "long text of words " * 30000), (None, "é")]
    docs = spark.createDataFrame(rows, "id long, text string").withColumn("fingerprint", F.lit(7))
    found = [r.fingerprint for r in add_fingerprint(docs).collect()]
    assert found[:3] == ["", "", ""] and found[3] == found[4] and found[7] == found[8]
    assert all(len(f) == BINS for f in found[3:]) and len(set(found[3:])) == 5
    pairs = spark.createDataFrame([(found[0], found[1]), (found[0], found[3]), (found[3], found[4]), (None, found[3]), (found[6], found[7])], "a string, b string")
    assert [round(r[0], 1) for r in pairs.select(likeness("a", "b")).collect()] == [1, 0, 1, 0, 0]
    assert add_fingerprint(docs.limit(0)).count() == 0
