"""Fingerprints of texts whose agreement estimates how alike the texts are.

Every run of words is hashed once.  The hash picks one of ``BINS`` bins, which keeps its
least hash (one-permutation MinHash).  An empty bin borrows from a full one, the first in
an order of its own; as these orders are random and the same for all texts, equal bins of
two texts stay as frequent as their runs are shared (optimal densification).  Each bin is
hashed once more with its number, so that a run in many bins looks different in each, and
only the lowest ``BITS`` bits are stored, as one hexadecimal digit.  Bins of different
texts then agree by chance once in ``2 ** BITS`` times, which :func:`likeness` takes off.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from rostra.llm.columns import add_from_text
from rostra.llm.words import Words, mix

BINS, BITS = 512, 4
#: Texts whose bins are filled at once.
ROWS = 2048
EMPTY = np.uint64((1 << 64) - 1)
_PLACE = np.arange(BINS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)


def _orders() -> np.ndarray:
    """For each bin, the rank of every bin to borrow from."""
    return np.random.default_rng(12).permuted(np.tile(np.arange(BINS, dtype=np.uint16), (BINS, 1)), axis=1)


def _fill(bins: np.ndarray, orders: np.ndarray) -> None:
    full = np.flatnonzero(bins != EMPTY)
    empty = np.flatnonzero(bins == EMPTY)
    if len(full) and len(empty):
        bins[empty] = bins[full[orders[np.ix_(empty, full)].argmin(axis=1)]]


def _fingerprints(texts: pa.Array, ngram: int, orders: np.ndarray) -> list[str]:
    row, h = Words(texts, lower=True).shingles(ngram)
    out = []
    for first in range(0, len(texts), ROWS):
        n = min(ROWS, len(texts) - first)
        a, b = np.searchsorted(row, [first, first + n])
        bins = np.full(n * BINS, EMPTY)
        np.minimum.at(bins, (row[a:b] - first) * BINS + (h[a:b] >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64), h[a:b])
        bins = bins.reshape(n, BINS)
        for own in bins:
            _fill(own, orders)
        digits = _DIGITS[(mix(bins + _PLACE) & np.uint64((1 << BITS) - 1)).astype(np.int64)]
        has_words = bins[:, 0] != EMPTY
        out += [d.tobytes().decode() if some else "" for d, some in zip(digits, has_words)]
    return out


def add_fingerprint(docs: DataFrame, *, text: str = "text", into: str = "fingerprint", ngram: int = 5) -> DataFrame:
    """``docs`` with the fingerprint of each whole text, ``BINS`` hexadecimal digits.

    It depends on the set of runs of ``ngram`` words alone, so equal texts, and repeated
    rows, have equal fingerprints.  Words are separated by ASCII white space and lower-cased
    in ASCII; a text of fewer words is one run.  Texts without words, null ones included,
    have the empty fingerprint.  A column named ``into`` is replaced, all others stay.
    """

    def make():
        orders = _orders()
        return lambda texts: pa.array(_fingerprints(texts, ngram, orders), pa.string())

    return add_from_text(docs, text, into, "string", make)


@F.pandas_udf(DoubleType())
def _agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    out = (a == b).astype(float)
    both = np.flatnonzero((a.str.len() == BINS) & (b.str.len() == BINS))
    if len(both):
        x, y = (np.frombuffer("".join(s.iloc[both]).encode(), np.uint8).reshape(-1, BINS) for s in (a, b))
        out.iloc[both] = (x == y).mean(axis=1)
    return out


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated Jaccard similarity, from 0 to 1, of the runs of words behind two
    fingerprints.  The standard error is at most 0.024.  Two texts without words are
    alike (1); such a text and any other are not (0), nor is a missing fingerprint."""
    chance = 2.0 ** -BITS
    return F.greatest(F.lit(0.0), (F.coalesce(_agreement(a, b), F.lit(0.0)) - chance) / (1 - chance))
