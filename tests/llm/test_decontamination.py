"""Benchmark overlap against a plain search over lists of words."""

import hashlib
import re

import numpy as np
import pyarrow as pa

from rostra.llm import decontamination
from rostra.llm.decontamination import Index, Windows, add_overlap, overlap_report
from rostra.llm.words import NOT_ALPHANUMERIC, Words


def words_of(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def expected(text, items, window=10):
    words, hit, found = words_of(text), set(), set()
    for item, body in items:
        own = words_of(body)
        size = min(window, len(own))
        wanted = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else set()
        for at in range(len(words) - size + 1 if own else 0):
            if tuple(words[at : at + size]) in wanted:
                hit.update(range(at, at + size))
                found.add(item)
    return len(words), len(hit), found


def test_report_equals_plain_search(spark, sf001):
    items = [tuple(r) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = overlap_report(spark, sf001).collect()
    assert len(rows) == len(texts) and any(r.contaminated for r in rows)
    for r in rows:
        n, hit, found = expected(texts[r.doc_id], items)
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (n, hit, len(found), digest, hit > 0)


def test_odd_rows_blocks_and_near_matches(spark):
    # Made up for the test: nulls, empty and repeated rows, a clashing column.
    phrase = "Alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    docs = spark.createDataFrame(
        [(1, None, "x"), (2, "", "x"), (3, f"so {phrase.upper()}, yes", "x"), (3, f"so {phrase.upper()}, yes", "x"),
         (None, "Tiny Item!", None), (5, "beta alpha gamma epsilon delta zeta eta iota theta kappa", "x"), (6, "tiny " * 5000 + "item", "x")],
        "doc_id long, text string, overlap string")
    items = spark.createDataFrame([(7, phrase), (8, "tiny item"), (9, None), (None, phrase), (10, "..."), (7, phrase)], "item_id long, text string")
    for block_words in (1, 1000):
        rows = [(r.doc_id, r.overlap.n_hit, sorted(r.overlap["items"]), sorted(r.overlap.near_items))
                for r in add_overlap(docs, items, block_words=block_words).collect()]
        assert sorted(rows, key=str) == sorted(
            [(1, 0, [], []), (2, 0, [], []), (3, 11, [7], [7]), (3, 11, [7], [7]), (None, 2, [8], [8]), (5, 0, [], [7]), (6, 2, [8], [8])], key=str)
    assert add_overlap(docs, items.limit(0)).where("overlap.n_hit > 0").count() == 0
    assert add_overlap(docs.limit(0), items).count() == 0


def test_places_are_looked_at_in_bounded_steps(monkeypatch):
    # Made up for the test: few different words, so that each window has many possible places.
    rng = np.random.default_rng(1)
    text = lambda n: " ".join(rng.choice(list("abcdef"), n))
    w = Windows([1, 2], [text(60), "a b c"], 4)
    index = Index(Words(pa.array([text(900), None, text(300)]), NOT_ALPHANUMERIC), w.terms)
    whole, = index.starts_from_rarest(w)
    monkeypatch.setattr(decontamination, "PAIRS", 500)
    steps = list(index.starts_from_rarest(w))
    assert len(steps) > 10 and max(len(window) for window, *_ in steps) <= 500
    for k in (0, 1):
        assert np.array_equal(np.concatenate([s[k] for s in steps]), whole[k])
