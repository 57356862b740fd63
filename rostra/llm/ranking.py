"""Rank documents for text items the other way round: the documents come to the queries.

The items are few, so an inverted index of their terms goes to every task.  Each document
streams through it once: its term counts add up to a score for every item that shares a
term with it.  A task keeps the best documents of each item and passes by those that score
less; the tasks' lists are merged in the end.  No index of the documents is built.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rostra.llm.words import NOT_ALPHANUMERIC, Words, slices
from rostra.sources.tables import read

#: Pairs of a document's term and an item that holds it, weighed at once.
PAIRS = 1 << 20
#: Scores of documents for items held at once.
SCORES = 1 << 21


class Terms:
    """The different terms of some items, by hash, with the items that hold each."""

    def __init__(self, texts: list[str]):
        words = Words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC, lower=True)
        self.items = len(texts)
        self.hash, term = np.unique(words.hash, return_inverse=True)
        held, self.repeats = np.unique(term * max(self.items, 1) + words.row, return_counts=True)
        self.item = held % max(self.items, 1)
        self.begin = np.searchsorted(held // max(self.items, 1), np.arange(len(self.hash) + 1))

    def counts(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, number and count of each of these terms in each text."""
        if not len(self.hash):
            return (np.empty(0, np.int64),) * 3
        at = np.minimum(np.searchsorted(self.hash, words.hash), len(self.hash) - 1)
        known = np.flatnonzero(self.hash[at] == words.hash)
        held, n = np.unique(words.row[known] * len(self.hash) + at[known], return_counts=True)
        return held // len(self.hash), held % len(self.hash), n


class Best:
    """The k highest scores of each item so far, ties by the smaller document."""

    def __init__(self, items: int, k: int):
        self.k, self.found, self.floor = k, np.empty((3, 0), np.int64), np.ones(items, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` has a row for each document and a column for each item."""
        row, item = np.nonzero(scores >= self.floor)
        found = np.concatenate([self.found, [item, scores[row, item], ids[row]]], axis=1)
        item, score, _ = found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        nth = np.arange(len(item)) - np.searchsorted(item, np.arange(len(self.floor)))[item]
        self.found = found[:, nth < self.k]
        last = nth == self.k - 1
        self.floor[item[last]] = score[last]


def _statistics(docs: DataFrame, terms: Terms) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and how many hold each of ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches):
        terms = shared.value
        holding, documents, length = np.zeros(len(terms.hash), np.int64), 0, 0
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"), NOT_ALPHANUMERIC, lower=True)
                holding += np.bincount(terms.counts(words)[1], minlength=len(holding))
                documents += int(np.count_nonzero(words.counts))
                length += len(words)
        seen = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([[-2, -1], seen])), pa.array(np.concatenate([[documents, length], holding[seen]]))], names=["term", "n"])

    total = {r.term: r.n for r in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return total.get(-2, 0), total.get(-1, 0), np.array([total.get(k, 0) for k in range(len(terms.hash))], np.int64)


def _scores(terms: Terms, weight: np.ndarray, words: Words, documents: int, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Scores of all items for some consecutive texts at a time, with the first one's row."""
    row, term, n = terms.counts(words)
    longer = 75 + 25 * words.counts * documents // max(length, 1)
    value = weight[term] * (1_000_000_000 * n // (1000 * n + 12 * longer[row]))
    holders = np.diff(terms.begin)[term]
    pairs = np.concatenate([[0], np.cumsum(holders)])
    first, most = 0, max(SCORES // max(terms.items, 1), 1)
    starts = np.searchsorted(row, np.arange(len(words.counts) + 1))
    while first < len(words.counts):
        fit = int(np.searchsorted(pairs[starts], pairs[starts[first]] + PAIRS, side="right")) - 1
        to = min(max(fit, first + 1), first + most, len(words.counts))
        a, b = starts[first], starts[to]
        own = np.repeat(np.arange(a, b), holders[a:b])
        at = terms.begin[term[own]] + np.arange(len(own)) - (pairs[own] - pairs[a])
        scores = np.zeros((to - first) * terms.items, np.int64)
        np.add.at(scores, (row[own] - first) * terms.items + terms.item[at], value[own] * terms.repeats[at])
        yield first, scores.reshape(to - first, terms.items)
        first = to


def _blocks(items: DataFrame, words: int) -> Iterator[list]:
    block, size = [], 0
    for r in items.toLocalIterator():
        block.append(r)
        size += len(r.text) // 2 + 1
        if size >= words:
            yield block
            block, size = [], 0
    if block:
        yield block


def rank_documents(docs: DataFrame, items: DataFrame, *, key: str = "doc_id", text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", k: int = 20, block_words: int = 1_000_000) -> DataFrame:
    """``item_id``, ``rank`` from 1, ``key`` and ``score`` of the ``k`` documents with the
    highest scores above 0 for each item; ties go to the smaller key.

    Terms are runs of letters, digits and non-ASCII characters, lower-cased in ASCII.  The
    score adds up, over the item's terms with repeats, the term's rarity among documents
    times its saturating frequency in the document, less for long documents (BM25, in
    whole numbers).  Null texts have no terms.  Keys are whole numbers; a document without
    one counts in the statistics but is never an answer.  Repeated documents are each an
    answer.  Items equal in id and text count once; others that share an id are ranked one
    by one.  Items are read in blocks of at most about ``block_words`` words, each sent to
    all tasks and answered by a pass of its own, so their number is not bounded by memory.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    asked = items.where(F.col(item_text).isNotNull()).select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).distinct()
    kind = asked.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item long, item_id {kind}, score long, id long")
    for number, block in enumerate(_blocks(asked, block_words)):
        terms = Terms([r.text for r in block])
        documents, length, holding = _statistics(texts, terms)
        weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        shared = spark.sparkContext.broadcast((terms, weight))

        def rank(batches, shared=shared, documents=documents, length=length):
            terms, weight = shared.value
            best = Best(terms.items, k)
            for batch in batches:
                for part in slices(batch, "text"):
                    ids = part.column("id").to_numpy()
                    for first, scores in _scores(terms, weight, Words(part.column("text"), NOT_ALPHANUMERIC, lower=True), documents, length):
                        best.add(ids[first : first + len(scores)], scores)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in best.found], names=["item", "score", "id"])

        ids = spark.createDataFrame([(n, r.item_id) for n, r in enumerate(block)], f"item long, item_id {kind}")
        answers = texts.where("id is not null").mapInArrow(rank, "item long, score long, id long").join(F.broadcast(ids), "item")
        found = found.union(answers.select((F.col("item") + (number << 32)).alias("item"), "item_id", "score", "id"))
    nth = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", nth).where(F.col("rank") <= k).select("item_id", "rank", F.col("id").alias(key), "score")


def ranking_report(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty best documents for each benchmark item."""
    return rank_documents(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"))
