"""Ranked documents against scores worked out one by one with Python integers."""

import math
import re
from collections import Counter

from rostra.llm import ranking
from rostra.llm.ranking import rank_documents, ranking_report

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def expected(docs, items, k=20):
    counts = [(key, Counter(terms(text))) for key, text in docs]
    sizes = [sum(c.values()) for _, c in counts]
    n_docs, length = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        found = []
        for (key, c), n in zip(counts, sizes):
            m = 75 + 25 * n * n_docs // max(length, 1)
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if s > 0 and key is not None:
                found.append((-s, key))
        out += [(item, rank, key, -s) for rank, (s, key) in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=str)


def test_report_equals_plain_scores(spark, sf0001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()]
    assert sorted(map(tuple, ranking_report(spark, sf0001).collect()), key=str) == expected(docs, items)


def test_odd_rows_ties_and_blocks(spark, monkeypatch):
    # Made up for the test: nulls, ties, repeated and empty texts, names that clash.
    docs = [(1, "Red fox"), (2, "red FOX"), (2, "red FOX"), (3, None), (4, ""), (None, "red fox jumps"), (5, "fox, fox; fox é"), (6, "wide " * 50000 + "red"),
            *((k, f"hen {k % 7} ox") for k in range(10, 60))]
    items = [("a", "fox fox red"), ("b", "É é hen"), ("c", None), ("d", "..."), (None, "jumps ox 3"), ("a", "fox fox red")]
    frame = spark.createDataFrame([(k, t, 0) for k, t in docs], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame(items, "item_id string, text string")
    want = expected(docs, items[:5], 4)
    for block_words, pairs in ((1, 1), (1000, 1 << 20)):
        monkeypatch.setattr(ranking, "PAIRS", pairs)
        assert sorted(map(tuple, rank_documents(frame, asked, k=4, block_words=block_words).collect()), key=str) == want
    assert rank_documents(frame, asked.limit(0)).count() == rank_documents(frame.limit(0), asked).count() == 0
