"""Rearranged texts against slices of Python strings."""

import hashlib

from rostra.llm import infilling
from rostra.llm.infilling import fill_in_middle, infilling_report, restored

from pyspark.sql import functions as F


def expected(key, text):
    text, n = text or "", len(text or "")
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", a, b - a, f"<P>{p}<S>{s}<M>{m}"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_report_equals_plain_slices(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = infilling_report(spark, sf001).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        *parts, output = expected(r.doc_id, texts[r.doc_id])
        assert [*r][1:5] == parts
        assert (r.output_sha256, r.restored_sha256) == (sha(output), sha(texts[r.doc_id] or ""))


def test_odd_texts_come_back(spark):
    # Made up for the test: markers at any place, wide characters, long and repeated texts.
    texts = [None, "", "a", "é", "<", "<P>", "x<S", "ab<M>cd", "<" * 9000, "𝄞é" * 9000, "long text " * 20000, "y" * 8191 + "<P>" + "z" * 99,
             "y" * 8190 + "<S>", "same", "same", *("n" * k + "<M>" for k in range(8185, 8195))]
    rows = [(k // 2 if k > 12 else k, t, "kept", 1) for k, t in enumerate(texts)] + [(None, "no key", "kept", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, infilling string, _drawn_by int")
    found = fill_in_middle(docs).withColumn("back", restored(F.col("infilling.output"), F.col("infilling.form"))).collect()
    assert [tuple(r.infilling) for r in found] == [expected(k, t) for k, t, *_ in rows]
    assert [r.back for r in found] == [t or "" for _, t, *_ in rows] and {r._drawn_by for r in found} == {1}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_shared_passages_give_the_same_chunks():
    seen = []
    passage = bytes(range(32, 127)) * 7 + b"".join(b"%d, " % (k * k) for k in range(4000))
    for before in (b"", b"something else first. " * 40):
        data = memoryview(before + passage)
        chunks = set()
        infilling.Chunked(data, 0, len(data), infilling._cut_points(infilling.np.frombuffer(data, "u1")),
                          lambda c: chunks.add(c) or infilling._summary(c))
        seen.append(chunks)
    assert len(seen[0] & seen[1]) > 0.8 * len(seen[0])
