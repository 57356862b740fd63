"""The mix against targets worked out in rounds, and its bounds for each document."""

import re
from collections import Counter

import pytest

from rostra.llm.mixing import keep_taken, mix, mix_report, mixed_texts, taken


def targets(sizes):
    """Share by weight; give what lies above three times a size to the others; repeat."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    out, open_, left = {s: 0.0 for s in names}, set(names), float(sum(sizes.values()))
    while open_ and left > 1e-9:
        share = left / sum(weight[s] for s in open_)
        left = 0.0
        for s in sorted(open_, key=str):
            out[s] += share * weight[s]
            if out[s] >= 3 * sizes[s]:
                left += out[s] - 3 * sizes[s]
                out[s] = 3.0 * sizes[s]
                open_.discard(s)
    return out


def check(docs, rows):
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes, got = Counter(), Counter()
    for d in docs:
        sizes[d.source] += size(d.text)
    want, source = targets(sizes), {d.doc_id: d for d in docs}
    for r in rows:
        d = source[r.doc_id]
        assert (r.size, r.source_size) == (size(d.text), sizes[d.source]) and r.target == pytest.approx(want[d.source]) and 0 <= r.taken <= 3 * r.size
        got[d.source] += r.taken
    for s, n in want.items():
        assert abs(got[s] - n) <= 0.04 * n + 2


def test_report(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").collect()
    rows = mix_report(spark, odd).collect()
    assert len(rows) == len(docs) and sorted(rows) == sorted(mix_report(spark, odd).collect())
    check(docs, rows)


def test_odd_rows(spark):
    # Made up for the test: tiny, empty, null and repeated documents, a clashing column.
    rows = [(1, "a b c", "x", 0), (2, None, "y", 0), (3, "", None, 0), (4, "w " * 5000, None, 0), (5, "q r", "é", 0), (5, "q r", "é", 0), (None, "k " * 300, "z", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken int")
    got = taken(docs)
    assert got.count() == 7 and got.where("taken > 3 * size").count() == 0 and got.where("size = 0 and taken > 0").count() == 0
    places, pieces = mix(docs)
    assert pieces.where("from_word >= to_word").count() == 0
    kept = keep_taken(docs)
    assert kept.columns == docs.columns and kept.where("taken is null or taken = 0").count() == 0
    assert taken(docs.limit(0)).count() == 0 and taken(docs.where("doc_id in (2, 3)")).agg({"taken": "sum"}).first()[0] == 0


def test_written_words_are_those_taken(spark):
    # Made up for the test: repeated rows, texts without words, a long one and a null source.
    docs = [(k, " ".join(f"{k}.{i}" for i in range(k * 7 % 90)), "ab"[k % 2]) for k in range(40)] + [(5, "5 twice", "b"), (5, "5 twice", "b"), (90, None, "a"), (91, " \t", "a"),
            (92, "\n".join(f"92.{i}" for i in range(6000)), None), (None, "no key", "a")]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string")
    rows = mixed_texts(df, block_words=16).collect()
    assert [r.slot for r in rows] == sorted(r.slot for r in rows)
    known = Counter()
    for r in taken(df, block_words=16).collect():
        known[r.id, r.source] += r.taken
    written = Counter()
    for r in rows:
        written[r.doc_id, r.source] += len(r.text.split(" "))
        assert any(r.text in " ".join((text or "").split()) for key, text, source in docs if (key, source) == (r.doc_id, r.source))
    assert written == +known
