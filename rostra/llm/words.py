"""Words of many texts at once, as numpy arrays over the bytes of an Arrow column.

A word is found by its byte positions and named by a 64-bit hash of its bytes, so
shingles, windows and lookups need no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

HASH_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Everything in ASCII but digits and lower-case letters.
NOT_ALPHANUMERIC = np.ones(256, bool)
NOT_ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


@lru_cache(maxsize=2)
def _block_powers(base: int) -> np.ndarray:
    return _powers(base, 2 * HASH_BLOCK)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        step = min(done, n - done)
        out[done : done + step] = out[:step] * np.uint64(pow(base, done, 1 << 64))
        done += step
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all the others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Words:
    """The words of a column of texts, in order; a null text has none.

    ``start`` and ``end`` are byte positions in ``data``, ``hash`` names the word,
    and the words of row i are those from ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray = SPACE, lower: bool = False):
        texts = texts.cast(pa.large_string()).fill_null("")
        self.offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
        base, stop = int(self.offsets[0]), int(self.offsets[-1])
        data = np.frombuffer(texts.buffers()[2], np.uint8, stop - base, base) if stop > base else np.empty(0, np.uint8)
        if lower:
            data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
        self.data, self.offsets = data, self.offsets - base
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = ~separators[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[self.offsets] = True
        before = np.concatenate([[False], inside[:-1]])
        self.start = np.flatnonzero(inside & (~before | cut))
        self.end = np.flatnonzero(before & (~inside | cut))
        self.first = np.searchsorted(self.start, self.offsets)
        self.hash = self._hashes()

    def _hashes(self) -> np.ndarray:
        """A polynomial over the bytes of each word, from differences of running sums."""
        out = np.empty(len(self.start), np.uint64)
        k = 0
        while k < len(out):
            low = self.start[k]
            to = max(k + 1, int(np.searchsorted(self.end, low + HASH_BLOCK)))
            n = int(self.end[to - 1] - low)
            up, down = ((_block_powers(b) if n <= 2 * HASH_BLOCK else _powers(b, n))[:n] for b in (_BASE, _INVERSE))
            sums = np.zeros(n + 1, np.uint64)
            np.cumsum(_BYTE_CODES[self.data[low : low + n]] * up, out=sums[1:])
            s, e = self.start[k:to] - low, self.end[k:to] - low
            out[k:to] = mix((sums[e] - sums[s]) * down[s])
            k = to
        return out

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        """Words of each row."""
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` consecutive words within a row.

        Hashes of 1, 2, 4 and more words are each made of two shorter ones, and those
        that add up to ``n`` are chained."""
        if len(self) < n:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        count = len(self) - n + 1
        h, done, block, size = np.zeros(count, np.uint64), 0, self.hash, 1
        while True:
            if n & size:
                h = (mix(h) if done else h) + block[done : done + count]
                done += size
            if done == n:
                break
            block = mix(block[:-size]) + block[size:]
            size *= 2
        row = self.row
        at = np.flatnonzero(row[: len(h)] == row[n - 1 :])
        return at, mix(h[at])

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Row and hash of every run of ``n`` words, in order of rows; a row of fewer
        words, but not none, is one run."""
        at, h = self.runs(n)
        rows, hashes = [self.row[at]], [h]
        for size in np.unique(self.counts[(self.counts > 0) & (self.counts < n)]).tolist():
            short = np.flatnonzero(self.counts == size)
            at, h = self.runs(size)
            rows.append(short)
            hashes.append(h[np.searchsorted(at, self.first[short])])
        row = np.concatenate(rows)
        order = np.argsort(row, kind="stable")
        return row[order], np.concatenate(hashes)[order]


def slices(batch: pa.RecordBatch, column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with about ``limit`` bytes of text together, one row at least."""
    texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    k = 0
    while k < len(texts):
        to = max(k + 1, int(np.searchsorted(ends, ends[k] + limit, side="right")) - 1)
        yield batch.slice(k, min(to, len(texts)) - k)
        k = to
