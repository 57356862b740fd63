"""Remove word passages that occur more than once, found by super-k-mer partitioning.

A window is a fixed number of consecutive words.  Its minimiser is the least of the
short word groups in it, by hash.  Neighbouring windows mostly share their minimiser,
so they travel to its bucket together, packed into one string.  Equal windows have
equal minimisers and meet there, where sorting counts them exactly.

Word groups that are frequent in the whole corpus come last in the order.  So a
passage that half of all documents share keys only the windows inside it, whose
packed strings are equal and are combined before the shuffle; the windows across its
ends go to other buckets.
"""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostra.llm.columns import add_from_text
from rostra.llm.words import Words, slices
from rostra.sources.tables import read
from rostra.storage import publish

LAST = np.uint64(1 << 63)
RESOLVE_BYTES = 8 << 20


def _frequent_groups(texts: DataFrame, text: str, size: int, most: int) -> np.ndarray:
    """Hashes of up to ``most`` word groups that are frequent in some task and overall.

    They only steer the order of minimisers; any set gives the same windows."""

    def run(batches):
        known, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            for part in slices(batch, text):
                own, n = np.unique(Words(part.column(0)).runs(size)[1], return_counts=True)
                known, back = np.unique(np.concatenate([known, own[n > 1]]), return_inverse=True)
                counts = np.bincount(back, np.concatenate([counts, n[n > 1]]), len(known)).astype(np.int64)
                top = np.argsort(-counts, kind="stable")[: 4 * most]
                known, counts = known[top], counts[top]
        yield pa.RecordBatch.from_arrays([pa.array(known[:most].view(np.int64)), pa.array(counts[:most])], names=["g", "n"])

    found = texts.select(text).mapInArrow(run, "g long, n long").groupBy("g").agg(F.sum("n").alias("n"))
    rows = found.orderBy(F.desc("n"), "g").limit(most).select("g").collect()
    return np.sort(np.array([r.g for r in rows], np.int64).view(np.uint64))


def _joined(words: Words) -> tuple[bytes, np.ndarray]:
    """The words joined by one space each, and where each begins."""
    size = words.end - words.start + 1
    begin = np.cumsum(size) - size
    at = np.repeat(words.start - begin, size) + np.arange(size.sum())
    out = np.append(words.data, np.uint8(0))[at]
    out[begin + size - 1] = 32
    return out.tobytes(), np.append(begin, len(out))


def _packed(words: Words, window: int, group: int, frequent: np.ndarray) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Minimiser, packed string and first word of each run of neighbouring windows."""
    n = len(words) - window + 1
    if n < 1:
        return np.empty(0, np.uint64), [], np.empty(0, np.int64)
    at, h = words.runs(group)
    least = np.full(len(words), np.iinfo(np.uint64).max, np.uint64)
    common = frequent[np.minimum(np.searchsorted(frequent, h), len(frequent) - 1)] == h if len(frequent) else np.zeros(len(h), bool)
    least[at] = (h >> np.uint64(1)) | np.where(common, LAST, np.uint64(0))
    span, width = 1, window - group + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[: len(least) - step], least[step:])
        span += step
    row = words.row
    start = np.flatnonzero(row[:n] == row[window - 1 :])
    if not len(start):
        return np.empty(0, np.uint64), [], start
    least = least[start]
    new = np.ones(len(start), bool)
    new[1:] = (least[1:] != least[:-1]) | (start[1:] != start[:-1] + 1) | (row[start[1:]] != row[start[:-1]])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    whole, begin = _joined(words)
    strings = [whole[a:b] for a, b in zip(begin[start[first]].tolist(), (begin[start[last] + window] - 1).tolist())]
    return least[first], strings, start[first]


def _key(packed: bytes) -> bytes:
    return hashlib.blake2b(packed, digest_size=12).digest()


def _repeated(strings: list[bytes], weight: np.ndarray, window: int) -> list[list[int]]:
    """For each packed string, the first words of its windows that occur again."""
    words = Words(pa.array(strings, pa.binary()).cast(pa.large_binary()).view(pa.large_string()))
    at, h = words.runs(window)
    row = words.row[at]
    ordered = np.sort(h)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    seen_again = again[np.minimum(np.searchsorted(again, h), len(again) - 1)] == h if len(again) else False
    likely = np.flatnonzero((weight[row] > 1) | seen_again)
    begin, end = words.start[at[likely]], words.end[at[likely] + window - 1]
    whole = words.data.tobytes()
    texts = [whole[a:b] for a, b in zip(begin.tolist(), end.tolist())]
    count: Counter[bytes] = Counter()
    for x, n in zip(texts, weight[row[likely]].tolist()):
        count[x] += n
    out: list[list[int]] = [[] for _ in strings]
    for x, r, k in zip(texts, row[likely].tolist(), (at[likely] - words.first[row[likely]]).tolist()):
        if count[x] > 1:
            out[r].append(k)
    return out


def add_kept(docs: DataFrame, *, key: str = "doc_id", text: str = "text", into: str = "kept", window: int = 35, group: int = 4,
             frequent: int = 5000) -> DataFrame:
    """``docs`` with a struct of ``text``, the words left, joined by one space, and the
    counts ``n_words`` and ``n_removed``.

    A word is removed if a window that covers it occurs again anywhere, in the same
    document or another; all copies go.  Words are separated by ASCII white space and
    compared unchanged.  A null text has no words, and texts shorter than a window
    are left whole.  Repeated rows count as repeats, whatever their ``key``, which may
    be null.
    """
    texts = docs.select(F.col(key).alias("id"), F.hash(text).alias("version"), F.col(text).alias("text")).where("text is not null")
    common = _frequent_groups(texts, "text", group, frequent)
    id_type = texts.schema["id"].dataType.simpleString()

    def pack(batches):
        """Strings for the buckets, equal ones of a slice as one."""
        for batch in batches:
            for part in slices(batch, "text"):
                least, strings, _ = _packed(Words(part.column("text")), window, group, common)
                count = Counter(strings)
                by = dict(zip(strings, least.view(np.int64).tolist()))
                yield pa.RecordBatch.from_arrays([pa.array(by.values(), pa.int64()), pa.array(by, pa.binary()), pa.array([count[x] for x in by], pa.int64())],
                                                 names=["minimiser", "packed", "n"])

    def places(batches):
        """Where each string stands."""
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"))
                _, strings, at = _packed(words, window, group, common)
                row = words.row[at]
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(row)), part.column("version").take(pa.array(row)),
                                                  pa.array([_key(x) for x in strings], pa.binary()), pa.array(at - words.first[row], pa.int32())],
                                                 names=["id", "version", "key", "at"])

    def count(batches):
        """Minimisers come sorted; whole buckets are resolved, some MB at a time."""
        strings, weight, size, last = [], [], 0, None

        def resolved():
            found = [(_key(x), k) for x, k in dict(zip(strings, _repeated(strings, np.array(weight), window))).items() if k]
            return pa.RecordBatch.from_arrays([pa.array([x for x, _ in found], pa.binary()), pa.array([k for _, k in found], pa.list_(pa.int32()))],
                                              names=["key", "windows"])

        for batch in batches:
            for least, packed, n in zip(*(c.to_pylist() for c in batch.columns)):
                if size > RESOLVE_BYTES and least != last:
                    yield resolved()
                    strings, weight, size = [], [], 0
                strings.append(packed)
                weight.append(n)
                size, last = size + len(packed), least
        if strings:
            yield resolved()

    buckets = texts.select("text").mapInArrow(pack, "minimiser long, packed binary, n long").repartition("minimiser").sortWithinPartitions("minimiser")
    repeated, _ = publish(buckets.mapInArrow(count, "key binary, windows array<int>"), docs.sparkSession, "repeated-windows")
    found, _ = publish(texts.mapInArrow(places, f"id {id_type}, version int, key binary, at int").join(repeated, "key")
             .groupBy(F.col("id").alias("repeat_id"), F.col("version").alias("repeat_version"))
             .agg(F.flatten(F.collect_list(F.transform("windows", lambda k: k + F.col("at")))).alias("repeat_windows")), docs.sparkSession, "repeats")

    def make():
        def values(texts: pa.Array, windows: pa.Array) -> pa.Array:
            words = Words(texts)
            windows = windows.fill_null([]) if windows.null_count else windows
            change = np.zeros(len(words) + window + 1, np.int64)
            row = np.repeat(np.arange(len(windows)), np.asarray(windows.value_lengths()))
            start = np.asarray(windows.flatten()).astype(np.int64) + words.first[row]
            np.add.at(change, start, 1)
            np.add.at(change, start + window, -1)
            removed = np.cumsum(change)[: len(words)] > 0
            left = np.concatenate([[0], np.cumsum(~removed)])[words.first]
            words.start, words.end = words.start[~removed], words.end[~removed]
            whole, begin = _joined(words)
            kept = [whole[a : max(a, b - 1)].decode() for a, b in zip(begin[left[:-1]].tolist(), begin[left[1:]].tolist())]
            n = words.counts
            return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(n, pa.int64()), pa.array(n - np.diff(left), pa.int64())],
                                              names=["text", "n_words", "n_removed"])

        return values

    same = docs[key].eqNullSafe(found["repeat_id"]) & (F.hash(docs[text]) == found["repeat_version"])
    joined = docs.join(found, same, "left").drop("repeat_id", "repeat_version")
    return add_from_text(joined, text, into, "struct<text: string, n_words: bigint, n_removed: bigint>", make, also="repeat_windows")


def repeats_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those in repeated passages, and a digest of the rest."""
    kept = F.col("kept")
    return add_kept(read(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", kept["n_words"].alias("n_words"), kept["n_removed"].alias("n_removed"), F.sha2(kept["text"], 256).alias("kept_sha256"))
