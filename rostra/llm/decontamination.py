"""Find benchmark passages in documents with a positional inverted index.

Tasks index the words of their own documents: for each term of the benchmark, the
list of its positions.  A window of consecutive item words is looked up from its
rarest term.  That term's positions, less its offset in the window, are the
possible starts; the lists of the other terms, adjusted likewise, narrow them down.
Documents never leave their task, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostra.llm.columns import add_from_text
from rostra.llm.words import NOT_ALPHANUMERIC, Words
from rostra.sources.tables import read

#: Possible places of windows that a task looks at together.
PAIRS = 1 << 20


class Windows:
    """Windows of items as rows of term numbers; -1 fills up windows of short items."""

    def __init__(self, ids: list[int], texts: list[str], size: int):
        words = Words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC, lower=True)
        self.terms, term = np.unique(words.hash, return_inverse=True)
        rows, items = [], []
        for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
            for at in range(a, max(b - size, a) + 1) if b > a else ():
                own = term[at : min(at + size, b)]
                rows.append(np.pad(own, (0, size - len(own)), constant_values=-1))
                items.append(ids[i])
        self.grid = np.array(rows, np.int64).reshape(-1, size)
        self.items = np.array(items, np.int64)
        self.length = (self.grid >= 0).sum(axis=1)


class Index:
    """Positions of the benchmark's terms in some documents."""

    def __init__(self, words: Words, terms: np.ndarray):
        at = np.minimum(np.searchsorted(terms, words.hash), len(terms) - 1)
        known = np.flatnonzero(terms[at] == words.hash)
        self.term = np.full(len(words), -2)
        self.term[known] = at[known]
        order = np.argsort(at[known], kind="stable")
        self.positions = known[order]
        self.count = np.bincount(at[known], minlength=len(terms))
        self.begin = np.concatenate([[0], np.cumsum(self.count)])
        self.row = words.row
        self.keys = np.append(np.repeat(np.arange(len(terms)), self.count) * (len(words) + 1) + self.positions, -1)

    def starts_from_rarest(self, w: Windows) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Each window with each start that its rarest term allows, about ``PAIRS`` of them
        at a time, and the order of the windows' terms from the rarest."""
        count = np.where(w.grid >= 0, np.append(self.count, 0)[w.grid], np.iinfo(np.int64).max)
        order = np.argsort(count, axis=1, kind="stable")
        least = count[np.arange(len(count)), order[:, 0]]
        possible = np.flatnonzero(least)
        ends = np.cumsum(least[possible])
        done = 0
        while done < len(possible):
            before = ends[done - 1] if done else 0
            to = max(done + 1, int(np.searchsorted(ends, before + PAIRS, side="right")))
            some = possible[done:to]
            window = np.repeat(some, least[some])
            offset = order[window, 0]
            nth = np.arange(len(window)) - np.repeat(ends[done:to] - least[some] - before, least[some])
            yield window, self.positions[self.begin[w.grid[window, offset]] + nth] - offset, order
            done = to

    def phrases(self, w: Windows, window, start, order) -> tuple[np.ndarray, np.ndarray]:
        """Windows and starts where all terms stand in a row."""
        last = start + w.length[window] - 1
        keep = (start >= 0) & (last < len(self.row))
        window, start, last = window[keep], start[keep], last[keep]
        keep = self.row[start] == self.row[last]
        window, start = window[keep], start[keep]
        for k in range(1, w.grid.shape[1]):
            offset = order[window, k]
            term = w.grid[window, offset]
            keep = (term < 0) | (self.term[np.minimum(start + offset, len(self.row) - 1)] == term)
            window, start = window[keep], start[keep]
        return window, start

    def near(self, w: Windows, window, start, order, slack: int) -> tuple[np.ndarray, np.ndarray]:
        """Windows and documents where each term stands within ``slack`` words of its
        place beside the rarest one, whatever the order."""
        rarest = start + order[window, 0]
        n, keys = len(self.row) + 1, self.keys
        for k in range(1, w.grid.shape[1]):
            offset = order[window, k]
            term = w.grid[window, offset]
            from_ = np.maximum(start + offset - slack, 0)
            found = keys[np.searchsorted(keys[:-1], term * n + from_)] - term * n
            ok = (found >= 0) & (found <= start + offset + slack) & (found < n - 1)
            ok[ok] = self.row[found[ok]] == self.row[rarest[ok]]
            keep = (term < 0) | ok
            window, start, rarest = window[keep], start[keep], rarest[keep]
        return window, self.row[rarest]


def _pairs(row: np.ndarray, item: np.ndarray) -> np.ndarray:
    return np.unique(np.stack([row, item]), axis=1) if len(row) else np.empty((2, 0), np.int64)


def _items_by_row(found: list[np.ndarray], n: int) -> pa.Array:
    pairs = _pairs(*np.concatenate([np.empty((2, 0), np.int64), *found], axis=1))
    ends = np.searchsorted(pairs[0], np.arange(n + 1))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(pairs[1], pa.int64()))


def _blocks(items: DataFrame, item_id: str, text: str, size: int, block_words: int) -> Iterator[Windows]:
    ids, texts, words = [], [], 0
    for item, body in items.where(F.col(text).isNotNull() & F.col(item_id).isNotNull()).select(item_id, text).toLocalIterator():
        ids.append(item)
        texts.append(body)
        words += body.count(" ") + 1
        if words >= block_words:
            yield Windows(ids, texts, size)
            ids, texts, words = [], [], 0
    if ids:
        yield Windows(ids, texts, size)


def add_overlap(docs: DataFrame, items: DataFrame, *, text: str = "text", item_id: str = "item_id", item_text: str = "text",
                into: str = "overlap", window: int = 10, slack: int = 3, block_words: int = 1_000_000) -> DataFrame:
    """``docs`` with a struct of the words that also stand in the items.

    ``n_words`` and ``n_hit`` count the document's words and those inside an
    occurrence of an item's window; ``items`` lists the items with such windows and
    ``near_items`` those with a window whose words all stand close together, in any
    order.  Words are runs of letters, digits and non-ASCII characters, lower-cased
    in ASCII.  An item of fewer than ``window`` words is one window.

    A null text has no words; null items and items without words match nothing.
    Repeated documents each get their own result.  The items are read in blocks of
    about ``block_words`` words, each sent to all tasks and matched in a pass of
    its own, so their number is not bounded by memory.
    """
    found = None
    for w in _blocks(items, item_id, item_text, window, block_words):
        found = _match(docs if found is None else found.checkpoint(), text, into, w, slack, merge=found is not None)
    return _match(docs, text, into, Windows([], [], window), slack, merge=False) if found is None else found


def _match(docs: DataFrame, text: str, into: str, w: Windows, slack: int, merge: bool) -> DataFrame:
    before = f"{into}_before"
    kind = "struct<n_words: bigint, hits: array<int>, items: array<bigint>, near_items: array<bigint>>"
    shared = docs.sparkSession.sparkContext.broadcast(w)

    def make():
        w = shared.value

        def values(texts: pa.Array) -> pa.Array:
            words = Words(texts, NOT_ALPHANUMERIC, lower=True)
            n = len(texts)
            row = words.row
            change = np.zeros(len(words) + 1, np.int64)
            found, near = [], []
            if len(words) and len(w.grid):
                index = Index(words, w.terms)
                for possible in index.starts_from_rarest(w):
                    window, start = index.phrases(w, *possible)
                    np.add.at(change, start, 1)
                    np.add.at(change, start + w.length[window], -1)
                    found.append(_pairs(row[start], w.items[window]))
                    window, near_row = index.near(w, *possible, slack)
                    near.append(_pairs(near_row, w.items[window]))
            hit = np.flatnonzero(np.cumsum(change)[:-1] > 0)
            ends = np.searchsorted(row[hit], np.arange(n + 1))
            hits = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hit - words.first[row[hit]], pa.int32()))
            columns = [pa.array(words.counts, pa.int64()), hits, _items_by_row(found, n), _items_by_row(near, n)]
            return pa.StructArray.from_arrays(columns, names=["n_words", "hits", "items", "near_items"])

        return values

    if merge:
        docs = docs.withColumnRenamed(into, before)
    out = add_from_text(docs, text, into, kind, make)
    hits = F.col(f"{into}.hits")
    items, near = F.col(f"{into}.items"), F.col(f"{into}.near_items")
    if merge:
        hits = F.array_union(hits, f"{before}.hits")
        items, near = F.array_union(items, f"{before}.items"), F.array_union(near, f"{before}.near_items")
    return out.withColumn(into, F.struct(F.col(f"{into}.n_words").alias("n_words"), F.size(hits).cast("long").alias("n_hit"),
                                         hits.alias("hits"), items.alias("items"), near.alias("near_items"))).drop(before)


def overlap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the items."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = F.col("overlap")
    names = F.array_sort(F.transform(found["items"], lambda x: x.cast("string")))
    return add_overlap(docs, read(spark, folder, "benchmark")).select(
        "doc_id", found["n_words"].alias("n_words"), found["n_hit"].alias("n_hit"), F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"), (found["n_hit"] > 0).alias("contaminated"),
        found["near_items"].alias("near_items"))
