"""Groups of similar documents against comparing every pair."""

import random
import re

import pytest

from rostra.llm.similarity import groups_report, keep_one, similar_groups


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def expected(rows):
    """Smallest id that links lead to, by comparing all pairs."""
    sets = [(i, shingles(t)) for i, t in rows]
    root = list(range(len(sets)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and min(len(a), len(b)) * 4 >= 3 * max(len(a), len(b)) and 100 * len(a & b) >= 75 * len(a | b):
                root[max(find(i), find(j))] = min(find(i), find(j))
    least = {}
    for k, (i, _) in enumerate(sets):
        least[find(k)] = min(i, least.get(find(k), i))
    return {i: (len(s), least[find(k)]) for k, (i, s) in enumerate(sets)}


def test_report_equals_all_pairs(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in groups_report(spark, sf001).collect()}
    assert got == expected(rows) and any(i != c for i, (_, c) in got.items())


@pytest.mark.parametrize("seed", [1, 2])
def test_graded_copies(spark, seed):
    """Made-up copies with more and more changed words, around the threshold."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    base, rows = [[word() for _ in range(90)] for _ in range(3)], []
    for i in range(240):
        w = list(base[i % 3]) + [word() for _ in range(rng.choice([0, 0, 5, 20]))]
        for _ in range(rng.randrange(7)):
            w[rng.randrange(len(w))] = word()
        rows.append((1000 - i, " ".join(w)))
    got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(rows)


def test_odd_rows(spark):
    # Made up for the test: nulls, repeats, short texts, a null key.
    docs = spark.createDataFrame([(5, None, 1), (6, "", 1), (7, "A b", 1), (3, "a  b", 1), (3, "a  b", 1), (8, "b a", 1), (None, "b a", 1), (None, "zz", 1), (9, "q " * 50000, 1)],
                                 "id long, text string, s int")
    rows = {(r.id, r.n_shingles, r.component_id) for r in similar_groups(docs, key="id").collect()}
    assert rows == {(5, 0, 5), (6, 0, 6), (7, 1, 3), (3, 1, 3), (8, 1, 8), (None, 1, 8), (None, 1, None), (9, 1, 9)}
    kept = keep_one(docs, key="id")
    assert kept.columns == docs.columns and kept.count() == 6
    assert similar_groups(docs.limit(0), key="id").count() == 0
