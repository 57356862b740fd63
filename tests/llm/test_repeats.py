"""Repeated passages against counting every window in a dictionary."""

import hashlib
import re
from collections import Counter

from rostra.llm.repeats import add_kept, repeats_report


def expected(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    count = Counter(tuple(w[k : k + window]) for w in words for k in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {i for k in range(len(w) - window + 1) if count[tuple(w[k : k + window])] > 1 for i in range(k, k + window)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def test_report_equals_plain_count(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").collect()
    want = expected([d.text for d in docs], 35)
    rows = repeats_report(spark, sf001).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_removed, r.kept_sha256) for r in rows] == [(n, k, hashlib.sha256(t.encode()).hexdigest()) for n, k, t in want]
    assert any(0 < r.n_removed < r.n_words for r in rows)


def test_odd_rows(spark):
    # Made up for the test: nulls, repeats inside a text, the same key with other texts.
    texts = [None, "", "a b c d e", "x  a b\tc d\n\ne y", "1 2 3 4 1 2 3 4 5", "a a a a a a", "é ü é ü é ü ß", "é ü é ü", "one two three"]
    rows = [(None if i == 3 else i % 4, t, i) for i, t in enumerate(texts + texts[-1:])]
    docs = spark.createDataFrame(rows, "id long, text string, windows int")
    for frequent in (0, 2):
        got = add_kept(docs, key="id", window=4, group=2, frequent=frequent).orderBy("windows").collect()
        assert [(r.kept.n_words, r.kept.n_removed, r.kept.text) for r in got] == expected([r[1] for r in rows], 4)
    assert add_kept(docs.limit(0), key="id").count() == 0
