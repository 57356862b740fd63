"""Top-k search against scoring every row in whole numbers."""

import math

from rostra.llm.neighbours import neighbours_report, top_k


def expected(rows, queries, k=10):
    ok = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in ok:
        if q in queries:
            scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in ok if i != q and len(a) == len(b))
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:k])]
    return sorted(out)


def test_report_equals_scoring_all(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
        assert sorted(map(tuple, neighbours_report(spark, folder).collect())) == expected(rows, {i for i, _ in rows if i % 100 == 0})


def test_odd_vectors(spark):
    # Made up for the test: ties, nulls, other lengths, numbers beyond exact doubles.
    rows = [(i, [float(i % 3), 1.0]) for i in range(40)] + [(50, None), (51, [None, 1.0]), (52, [math.nan, 1.0]), (53, [math.inf, 0.0]), (54, []), (None, [1.0, 1.0]),
                                                             (55, [1.0, 2.0, 3.0]), (56, [2.0, 2.0, 3.0]), (57, [1e6, -3e5]), (57, [1e6, -3e5])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    queries = {0, 1, 50, 51, 54, 55}
    for block_rows in (1, 100):
        got = top_k(vectors, vectors.where(vectors.vec_id.isin(queries)), k=4, block_rows=block_rows)
        assert sorted(map(tuple, got.collect())) == expected(rows, queries, 4)
    assert top_k(vectors.limit(0), vectors.limit(0)).count() == 0
