"""Exact Jaccard join of documents on word n-grams, grouped into components.

The index holds, for each document, only the rarest of its n-grams: two similar
documents share one of them.  Two relations between sets keep the lists short work.

* Within a list, entries lie in blocks by set size and know how many shared n-grams
  follow them; blocks and entries that leave too little overlap are skipped.
* A set that is similar to the pivot of its lists takes over the pivot's answers: it
  joins that component, and pairs within a component are never looked at.

Documents with equal sets are one class from the start, and a class most of whose
n-grams occur nowhere else leaves before the index is built.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostra.llm.words import Words, mix, slices
from rostra.operators.graph import connected_nodes
from rostra.sources.tables import read
from rostra.storage import discard, publish

PORTIONS = 4


def _sets(words: Words, n: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each row; fewer than n words are one n-gram."""
    at, h = words.runs(n)
    ends = np.searchsorted(at, words.first)
    out = [np.unique(h[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
    counts = words.counts
    for size in range(1, n):
        short = np.flatnonzero(counts == size)
        if len(short):
            at, h = words.runs(size)
            for r, k in zip(short.tolist(), np.searchsorted(at, words.first[short]).tolist()):
                out[r] = h[k : k + 1]
    return out


def _name(s: np.ndarray) -> int:
    """A 64-bit name of a set."""
    return int(mix(np.array([mix(s + np.uint64(len(s))).sum(dtype=np.uint64)], np.uint64)).view(np.int64)[0]) if len(s) else 0


class Threshold:
    """Jaccard similarity of at least percent / 100, in whole numbers."""

    def __init__(self, percent: int):
        self.percent = percent

    def holds(self, common: Column, a: Column, b: Column) -> Column:
        return common * (100 + self.percent) >= (a + b) * self.percent

    def missing(self, size: Column) -> Column:
        """The most n-grams of a set that a similar one can lack."""
        return F.floor(size * (100 - self.percent) / 100)

    def block(self, size: Column) -> Column:
        """Similar sets lie in the same block of sizes or in neighbouring ones."""
        return F.floor(F.log(size.cast("double")) / float(np.log(100 / self.percent)) + 1e-9).cast("int")


def similar_groups(docs: DataFrame, *, key: str = "doc_id", text: str = "text", ngram: int = 5, percent: int = 75) -> DataFrame:
    """Per row of ``docs``: ``key``, ``version`` (a hash of the text), ``n_shingles``, the
    size of its set, and ``component_id``, the smallest key that similar documents lead to.

    Two documents are linked if the Jaccard similarity of their sets of distinct word
    n-grams is at least ``percent`` / 100.  Words are separated by ASCII white space
    and lower-cased in ASCII; fewer than ``ngram`` words are one n-gram.  Documents
    without words, null ones included, are linked with nothing.  Rows may repeat and
    keys may be null; a component without any key has a null id.
    """
    spark, at_least = docs.sparkSession, Threshold(percent)
    texts = docs.select(F.col(key).alias("id"), F.hash(text).alias("version"), F.col(text).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    def each_set(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                yield part, _sets(Words(part.column("text"), lower=True), ngram)

    def name_sets(batches):
        for part, sets in each_set(batches):
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("version"), pa.array([_name(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64())],
                                             names=["id", "version", "s", "n"])

    def low_ngrams(batches):
        """Of each set, the least n-grams by hash, some more than a similar set can lack."""
        for _, sets in each_set(batches):
            some = [s[: len(s) * (100 - percent) // 100 + 2 + len(s) // 20] for s in sets]
            sizes = [len(s) for s in some]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(some).view(np.int64) if some else [], pa.int64()), pa.array(np.repeat(np.array([_name(s) for s in sets], np.int64), sizes))],
                                             names=["g", "s"])

    def whole_sets(batches):
        for _, sets in each_set(batches):
            yield pa.RecordBatch.from_arrays([pa.array([_name(s) for s in sets], pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                                             names=["s", "grams"])

    members, _ = publish(texts.mapInArrow(name_sets, f"id {id_type}, version int, s long, n long"), spark, "similar-members")
    classes = members.where("n > 0").groupBy("s", "n").agg(F.min(F.struct("id", "version")).alias("first"))
    alone = (texts.select("text").mapInArrow(low_ngrams, "g long, s long").groupBy("g").agg(F.min("s").alias("s"), F.max("s").alias("t"))
             .where("s = t").groupBy("s").agg(F.count("*").alias("alone")))
    linkable, linkable_path = publish(classes.join(alone, "s", "left").where(F.coalesce("alone", F.lit(0)) <= at_least.missing(F.col("n")))
                .select(F.col("first.id").alias("first_id"), F.col("first.version").alias("first_version")), spark, "similar-linkable")

    def chosen_sets(some: DataFrame) -> DataFrame:
        chosen = some.join(linkable, some["id"].eqNullSafe(linkable["first_id"]) & some["version"].eqNullSafe(linkable["first_version"]), "left_semi")
        return chosen.select("text").mapInArrow(whole_sets, "s long, grams array<long>").dropDuplicates(["s"])

    sets, stored = _in_portions(texts, "version", chosen_sets)
    links, path = _links(sets, at_least)
    discard(spark, linkable_path, *stored)
    roots = connected_nodes(links, "a", "b")
    discard(spark, path)
    found = members.join(roots, F.col("s") == F.col("node"), "left").withColumn("root", F.when(F.col("n") > 0, F.coalesce("root", "s")))
    least = found.where("n > 0").groupBy("root").agg(F.min("id").alias("least"))
    return (found.join(least, "root", "left")
            .select(F.col("id").alias(key), "version", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("id")).alias("component_id")))


def _in_portions(rows: DataFrame, by: str, step: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, list[str]]:
    """``step`` of all ``rows``, and the folders that store it.  Rows with the same hash ``by`` are in one portion;
    portions run one after the other, and each one's shuffle files go before the next."""
    spark = rows.sparkSession
    parts = [publish(step(rows.where(F.pmod(by, F.lit(PORTIONS)) == k)), spark, "similar-portion") for k in range(PORTIONS)]
    paths = [path for _, path in parts]
    return spark.read.schema(parts[0][0].schema).parquet(*paths), paths


def _links(sets: DataFrame, at_least: Threshold) -> tuple[DataFrame, str]:
    """Pairs of similar sets that connect all that are connected, and where they are stored."""
    spark = sets.sparkSession

    def shared(grams: DataFrame) -> DataFrame:
        return grams.join(grams.groupBy("g").agg(F.count("*").alias("df")).where("df > 1"), "g")

    def index(grams: DataFrame) -> DataFrame:
        ordered = grams.groupBy("s", "n").agg(F.array_sort(F.collect_list(F.struct("df", "g"))).alias("own"))
        # n-grams of one set only are the rarest: they fill the first places of the prefix.
        length = at_least.missing(F.col("n")) + 1 - (F.col("n") - F.size("own"))
        return (ordered.where(length > 0).select("s", "n", F.size("own").alias("common"), F.posexplode(F.slice("own", 1, length.cast("int"))).alias("at", "x"))
                .select("s", "n", F.col("x.g").alias("g"), (F.col("common") - F.col("at")).alias("left"), at_least.block(F.col("n")).alias("block")))

    grams = sets.select("s", F.size("grams").alias("n"), F.explode("grams").alias("g"))
    repeated, repeated_paths = _in_portions(grams, "g", shared)
    entries, entries_paths = _in_portions(repeated, "s", index)
    discard(spark, *repeated_paths)

    pivots = entries.groupBy("g").agg(F.max(F.struct(F.col("left") / F.col("n"), "s", "n", "left")).alias("p"), F.count("*").alias("df")).where("df > 1")
    near = (entries.join(pivots, "g").where("s != p.s").groupBy("s", F.col("p.s").alias("pivot")).agg(F.count("*").alias("lists"))
            .groupBy("s").agg(F.max(F.struct("lists", "pivot")).alias("best")).select(F.col("s").alias("a"), F.col("best.pivot").alias("b")))
    first, first_path = publish(_similar(near, sets, at_least), spark, "similar-links")

    roots = connected_nodes(first, "a", "b")
    entries = entries.join(roots, F.col("s") == F.col("node"), "left").withColumn("root", F.coalesce("root", "s")).drop("node")
    sizes = entries.groupBy("g", "root").agg(F.count("*").alias("size"), F.min("n").alias("least"))
    lists = sizes.groupBy("g").agg(F.max(F.struct("size", "root")).alias("main"), F.count("*").alias("roots"), F.min("least").alias("least")).where("roots > 1")
    others = (entries.join(lists.select("g", F.col("main.root").alias("main"), "least"), "g")
              .where((F.col("root") != F.col("main")) & at_least.holds(F.col("left"), F.col("n"), F.col("least")))
              .select("g", F.col("s").alias("b"), F.col("n").alias("m"), F.col("left").alias("left_b"), F.col("root").alias("root_b"), "main",
                      F.explode(F.array(*(F.col("block") + k for k in (-1, 0, 1)))).alias("block")))
    pairs = (entries.join(others, ["g", "block"])
             .where((F.col("root") != F.col("root_b")) & at_least.holds(F.least("left", "left_b"), F.col("n"), F.col("m")) & ((F.col("root") == F.col("main")) | (F.col("s") < F.col("b"))))
             .select(F.least("s", "b").alias("a"), F.greatest("s", "b").alias("b")).distinct())
    links, path = publish(first.union(_similar(pairs, sets, at_least)), spark, "similar-links")
    discard(spark, first_path, *entries_paths)
    return links, path


def _similar(pairs: DataFrame, sets: DataFrame, at_least: Threshold) -> DataFrame:
    left, right = sets.select(F.col("s").alias("a"), F.col("grams").alias("x")), sets.select(F.col("s").alias("b"), F.col("grams").alias("y"))
    return (pairs.join(left, "a").join(right, "b")
            .where(at_least.holds(F.size(F.array_intersect("x", "y")), F.size("x"), F.size("y"))).select("a", "b"))


def keep_one(docs: DataFrame, *, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of similar ones, that with the smallest
    key; documents without words all stay, but for rows equal in key and text."""
    groups = similar_groups(docs, key=key, text=text, **options)
    one = (groups.where("n_shingles > 0").groupBy("component_id").agg(F.min(F.struct(F.col(key).alias("id"), "version")).alias("one")).select("one.*")
           .union(groups.where("n_shingles = 0").select(key, "version"))).distinct()
    version = F.hash(docs[text])
    return docs.join(one, docs[key].eqNullSafe(one["id"]) & version.eqNullSafe(one["version"]), "left_semi").dropDuplicates([key, text])


def groups_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the size of its set of 5-word shingles, and its group."""
    return similar_groups(read(spark, folder, "documents").select("doc_id", "text")).drop("version")
