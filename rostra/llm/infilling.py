"""Rearrange documents so that a model learns to fill in their middle.

A rolling hash of the bytes cuts texts into chunks, so passages that documents share
give the same chunks.  Of each chunk a summary is kept: its characters, whether it
holds a marker, and the bytes at its edges.  A task makes a summary once and then finds
it by the chunk's whole content.  The summaries of a document add up to its length, and
lead to the chunk in which a cut lies; only that chunk is searched for the character.
"""

from __future__ import annotations

import hashlib
import struct
from bisect import bisect_left, bisect_right
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostra.llm.columns import add_from_text
from rostra.sources.tables import read

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKERS = (PREFIX, SUFFIX, MIDDLE)
OUTPUT = "struct<n: bigint, form: string, prefix_chars: bigint, middle_chars: bigint, output: string>"

#: Bytes in a chunk: at least, on average beyond that, and at most.
LEAST, MEAN_BITS, MOST = 256, 10, 8192
#: Summaries that a task keeps, those used last.
KEPT = 1 << 14
_CODES = np.random.default_rng(11).integers(1, 1 << 32, 256, dtype=np.uint32)


def _cut_points(data: np.ndarray) -> list[int]:
    """Where a chunk may end: after 32 bytes whose hash starts with ``MEAN_BITS`` zeros."""
    h = _CODES[data]
    for size in (1, 2, 4, 8, 16):
        longer = h.copy()
        longer[size:] += h[:-size] * np.uint32(pow(0x9E3779B1, size, 1 << 32))
        h = longer
    return (np.flatnonzero(h >> np.uint32(32 - MEAN_BITS) == 0) + 1).tolist()


def _first_bytes(chunk: bytes) -> np.ndarray:
    """Which bytes start a character."""
    return np.frombuffer(chunk, np.int8) >= -64


def _summary(chunk: bytes) -> tuple[int, bool, bytes, bytes]:
    return int(np.count_nonzero(_first_bytes(chunk))), any(m in chunk for m in MARKERS), chunk[:2], chunk[-2:]


class Chunked:
    """A text as chunks: the end of each and the characters up to there."""

    def __init__(self, data: memoryview, begin: int, end: int, points: list[int], summary):
        self.data, self.begin, self.end = data, begin, end
        self.stops, self.chars, self.marked = [begin], [0], False
        edge = b""
        while begin < end:
            k = bisect_left(points, begin + LEAST)
            stop = min(points[k] if k < len(points) else end, begin + MOST, end)
            chars, marked, head, tail = summary(bytes(data[begin:stop]))
            self.marked = self.marked or marked or any(m in edge + head for m in MARKERS)
            self.stops.append(stop)
            self.chars.append(self.chars[-1] + chars)
            edge, begin = tail, stop

    @property
    def length(self) -> int:
        return self.chars[-1]

    def place(self, char: int) -> int:
        """Where the character of this number begins, or the text ends."""
        if char >= self.length:
            return self.end
        k = bisect_right(self.chars, char)
        begin, stop, inside = self.stops[k - 1], self.stops[k], char - self.chars[k - 1]
        if stop - begin == self.chars[k] - self.chars[k - 1]:
            return begin + inside
        return begin + int(np.flatnonzero(_first_bytes(bytes(self.data[begin:stop])))[inside])


def fill_in_middle(docs: DataFrame, *, key: str = "doc_id", text: str = "text", into: str = "infilling", seed: str = "1",
                   plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """``docs`` with a struct of each text's length ``n`` in characters, its ``form``, the
    lengths of its prefix and middle, and the ``output`` to train on.

    Two cuts part a text in three.  The form ``psm`` puts the middle last; ``spm`` also
    puts the suffix first, for ``suffix_first_percent`` of the rearranged texts; ``plain``
    leaves a text as it is.  Plain are ``plain_percent`` of all, those that hold a marker
    and empty ones, null included; they have no lengths of parts.  Cuts and forms follow
    from ``seed`` and the row's key, null being the empty one, so reruns agree and rows
    with equal keys and texts come out equal.
    """
    drawn = "_drawn_by"
    while drawn in docs.columns:
        drawn += "_"

    def make():
        summary = lru_cache(KEPT)(_summary)

        def values(texts: pa.Array, keys: pa.Array) -> pa.Array:
            texts = texts.cast(pa.large_string()).fill_null("")
            ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
            data = memoryview(texts.buffers()[2] or b"")[int(ends[0]):int(ends[-1])]
            points = _cut_points(np.frombuffer(data, np.uint8)) if len(data) else []
            rows = []
            for begin, end, by in zip((ends[:-1] - ends[0]).tolist(), (ends[1:] - ends[0]).tolist(), keys.to_pylist()):
                whole = Chunked(data, begin, end, points, summary)
                n = whole.length
                one, two, plain, order = struct.unpack(">4I", hashlib.sha256(f"{seed}:{by or ''}".encode()).digest()[:16])
                if not n or whole.marked or plain % 100 >= 100 - plain_percent:
                    rows.append((n, "plain", None, None, bytes(data[begin:end])))
                    continue
                a, b = sorted((one % (n + 1), two % (n + 1)))
                low, high = whole.place(a), whole.place(b)
                prefix, middle, suffix = data[begin:low], data[low:high], data[high:end]
                if order % 100 < suffix_first_percent:
                    rows.append((n, "spm", a, b - a, b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))))
                else:
                    rows.append((n, "psm", a, b - a, b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))))
            n, form, prefix, middle, output = zip(*rows) if rows else [()] * 5
            columns = [pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
                       pa.array(output, pa.binary()).cast(pa.string())]
            return pa.StructArray.from_arrays(columns, names=["n", "form", "prefix_chars", "middle_chars", "output"])

        return values

    return add_from_text(docs.withColumn(drawn, F.col(key).cast("string")), text, into, OUTPUT, make, also=drawn)


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made of."""
    part = F.split(output, "<[PSM]>", -1)
    in_order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    text = F.when(form == "plain", output)
    for name, places in in_order.items():
        text = text.when(form == name, F.concat(*(F.get(part, F.lit(k)) for k in places)))
    return text


def infilling_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how it was rearranged, and digests of the output and of the text
    restored from it."""
    docs = fill_in_middle(read(spark, folder, "documents").select("doc_id", "text"))
    output, form = F.col("infilling.output"), F.col("infilling.form")
    return docs.select("doc_id", "infilling.n", "infilling.form", "infilling.prefix_chars", "infilling.middle_chars",
                       F.sha2(output, 256).alias("output_sha256"), F.sha2(restored(output, form), 256).alias("restored_sha256"))
