"""Model fitting on aggregated features: k-means refined to a fixed point, and
least-squares fits from aggregated normal equations.

Data stays in Spark; only k x d centres or a few sums of products travel to the
driver between passes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _nearest(features: list[str], centres: list[list[float]]) -> tuple[Column, Column]:
    dists = [
        sum((F.col(f) - F.lit(float(c[i]))) ** 2 for i, f in enumerate(features))
        for c in centres
    ]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    cluster = None
    for j, d in enumerate(dists):
        cluster = F.when(d == best, F.lit(j)) if cluster is None else cluster.when(d == best, F.lit(j))
    return cluster, best


def kmeans(points: DataFrame, features: list[str], k: int, seed: int = 7) -> DataFrame:
    """Assign every point a cluster 0..k-1 such that it is nearest (Euclidean) to
    its own cluster's mean and no cluster is empty.  Without points there are no rows.

    Starts from Spark ML's k-means|| centres, then runs Lloyd rounds until the
    means stop moving; an empty cluster is re-seeded with the point farthest from
    its centre."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    pts = points.checkpoint()
    if pts.isEmpty():
        return pts.withColumn("cluster", F.lit(None).cast("int"))
    vec = VectorAssembler(inputCols=features, outputCol="_features").transform(pts)
    model = KMeans(k=k, seed=seed, featuresCol="_features", maxIter=50).fit(vec)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    while len(centres) < k:
        centres.append(list(centres[-1]))
    while True:
        cluster, dist = _nearest(features, centres)
        assigned = pts.withColumn("cluster", cluster).withColumn("_dist", dist)
        means = {r["cluster"]: [r[f] for f in features]
                 for r in assigned.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in features]).collect()}
        new = []
        for j in range(k):
            if j in means:
                new.append(means[j])
            else:
                far = assigned.orderBy(F.col("_dist").desc()).select(*features).first()
                new.append([float(far[f]) for f in features])
        if all(np.allclose(a, b, rtol=1e-12, atol=1e-12) for a, b in zip(new, centres)):
            break
        centres = new
    cluster, _ = _nearest(features, centres)
    return pts.withColumn("cluster", cluster.cast("int"))


def least_squares(df: DataFrame, target: str, inputs: list[str]) -> np.ndarray:
    """Coefficients ``[intercept, *inputs]`` minimising squared error, from one
    aggregation of the normal equations."""
    cols = [F.lit(1.0)] + [F.col(c).cast("double") for c in inputs]
    y = F.col(target).cast("double")
    aggs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j >= i:
                aggs.append(F.sum(a * b).alias(f"x{i}_{j}"))
        aggs.append(F.sum(a * y).alias(f"y{i}"))
    r = df.agg(*aggs).first()
    n = len(cols)
    xtx = np.zeros((n, n))
    xty = np.zeros(n)
    for i in range(n):
        for j in range(i, n):
            xtx[i, j] = xtx[j, i] = r[f"x{i}_{j}"] or 0.0
        xty[i] = r[f"y{i}"] or 0.0
    return np.linalg.lstsq(xtx, xty, rcond=None)[0]
