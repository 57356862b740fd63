"""Language identification with a bidirectional gated recurrent network over bytes.

The network is trained here, by backpropagation through time, on short excerpts of
a bounded number of labelled documents.  It gives every byte of a text a
probability of each language; a document's score is the mean over all its bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostra.llm.columns import add_from_text
from rostra.sources.tables import read

UNKNOWN = "und"


class ByteNetwork:
    """Two gated recurrent layers, one for each direction, and a softmax over both.

    For the state h and the byte x, with w and u split into gate and candidate:
    g = (1 + s(w_g[x] + u_g h)) / 2, c = s(w_c[x] + u_c h), and h moves to h + g (c - h),
    where s(a) = a / (1 + |a|), which costs a fifth of a hyperbolic tangent.
    Arrays have the texts of a batch in their last axis.
    """

    def __init__(self, languages: list[str], hidden: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        normal = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        self.weights = {"bias": np.zeros((len(languages), 1), np.float32)}
        for way in ("forward", "backward"):
            self.weights |= {f"{way}_w": normal(2 * hidden, 256), f"{way}_u": normal(2 * hidden, hidden), f"{way}_out": normal(len(languages), hidden)}

    def states(self, x: np.ndarray, way: str, length: np.ndarray | None = None):
        """At each position of the byte grid ``x`` (positions, texts), in reading order:
        the position, the state before, the gate, the candidate and the state after.  A text
        of less than the grid's ``length`` is read backward from its own end."""
        w, u, n = self.weights[f"{way}_w"], self.weights[f"{way}_u"], self.hidden
        h = np.zeros((n, x.shape[1]), w.dtype)
        shortest = len(x) if length is None else length.min()
        for t in range(len(x)) if way == "forward" else range(len(x) - 1, -1, -1):
            both = u @ h
            both += np.take(w, x[t], axis=1, mode="clip")
            both /= np.abs(both) + 1
            gate, new = both[:n], both[n:]
            gate *= 0.5
            gate += 0.5
            before, h = h, new - h
            h *= gate
            h += before
            if length is not None and t >= shortest:
                h *= t < length
            yield t, before, gate, new, h

    def scores(self, x: np.ndarray, length: np.ndarray | None = None) -> np.ndarray:
        """Of each language at each position, before the softmax."""
        out = np.empty((len(x), len(self.languages), x.shape[1]), self.weights["bias"].dtype)
        out[:] = self.weights["bias"]
        for way in ("forward", "backward"):
            for t, _, _, _, h in self.states(x, way, length):
                out[t] += self.weights[f"{way}_out"] @ h
        return out

    def probabilities(self, x: np.ndarray, length: np.ndarray | None = None) -> np.ndarray:
        e = self.scores(x, length)
        e -= e.max(axis=1, keepdims=True)
        np.exp(e, out=e)
        e /= e.sum(axis=1, keepdims=True)
        return e

    def gradients(self, x: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over all positions, back through time."""
        n = self.hidden
        error = self.probabilities(x)
        error[:, label, np.arange(x.shape[1])] -= 1
        error /= x.size
        out = {"bias": error.sum(axis=(0, 2))[:, None]}
        for way in ("forward", "backward"):
            u, to_scores = self.weights[f"{way}_u"], self.weights[f"{way}_out"]
            dw, du, d_out = np.zeros((256, 2 * n), u.dtype), np.zeros_like(u), np.zeros_like(to_scores)
            dh = np.zeros((n, x.shape[1]), u.dtype)
            for t, before, gate, new, after in reversed(list(self.states(x, way))):
                d_out += error[t] @ after.T
                dh = dh + to_scores.T @ error[t]
                slope = lambda y: (1 - np.abs(y)) ** 2
                both = np.concatenate([dh * (new - before) * slope(2 * gate - 1) / 2, dh * gate * slope(new)])
                du += both @ before.T
                np.add.at(dw, x[t], both.T)
                dh = dh * (1 - gate) + u.T @ both
            out |= {f"{way}_w": dw.T, f"{way}_u": du, f"{way}_out": d_out}
        return out

    def train(self, x: np.ndarray, label: np.ndarray, steps: int, batch: int = 128, rate: float = 0.02, seed: int = 0) -> None:
        """Adam over random batches of the excerpts, the columns of ``x``."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            pick = rng.integers(0, x.shape[1], batch)
            for k, g in self.gradients(x[:, pick], label[pick]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                scale = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                self.weights[k] -= (scale * mean[k] / (np.sqrt(square[k]) + 1e-6)).astype(np.float32)

    def pooled(self, texts: pa.Array, width: int = 128, columns: int = 1024) -> np.ndarray:
        """Mean probability of each language over all bytes of each text.

        Texts are cut into pieces of ``width`` bytes that run side by side."""
        texts = texts.cast(pa.large_string()).fill_null("")
        ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
        size = np.diff(ends)
        total = np.zeros((len(texts), len(self.languages)))
        if not size.sum():
            return total
        data = np.frombuffer(texts.buffers()[2], np.uint8)
        pieces = -(-size // width)
        row = np.repeat(np.arange(len(texts)), pieces)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = ends[row] + nth * width
        length = np.minimum(ends[row + 1] - begin, width)
        for k in range(0, len(row), columns):
            at = begin[k : k + columns] + np.arange(width)[:, None]
            inside = np.arange(width)[:, None] < length[k : k + columns]
            x = np.where(inside, data[np.minimum(at, len(data) - 1)], 32)
            p = np.einsum("tkb,tb->bk", self.probabilities(x, length[k : k + columns]), inside.astype(np.float32))
            np.add.at(total, row[k : k + columns], p)
        return total / np.maximum(size, 1)[:, None]


def train_on(labelled: DataFrame, *, text: str = "text", language: str = "lang", excerpts: int = 4000, width: int = 96,
             hidden: int = 8, steps: int = 400) -> ByteNetwork | None:
    """A network for the languages of ``labelled``; None if no row has text and language.

    It learns from at most ``excerpts`` excerpts of ``width`` characters, one of each
    different text, dealt evenly over the languages.  Texts and places are picked by a
    hash of the text, so a rerun learns the same.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).where("language is not null and length(text) > 0")
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) + 1
    place = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - width, F.lit(1))) + 1
    # Only excerpts are compared, joined and sorted, never whole texts; copies have equal hashes.
    cut = rows.select("language", draw.alias("draw"), F.xxhash64("text", F.lit(2)).alias("tie"), F.substring("text", place, F.lit(width)).alias("text")).distinct()
    known = cut.groupBy("language").agg(F.count("*").alias("n"))
    sample = cut.join(known, "language").orderBy(F.col("draw") * F.col("n"), "language", "tie").limit(excerpts).select("language", "text").collect()
    if not sample:
        return None
    languages = sorted({r.language for r in sample})
    x = np.full((width, len(sample)), 32, np.uint8)
    for k, r in enumerate(sample):
        own = np.frombuffer(r.text.encode()[:width], np.uint8)
        x[: len(own), k] = own
    network = ByteNetwork(languages, hidden)
    network.train(x, np.array([languages.index(r.language) for r in sample]), steps)
    return network


def add_language(docs: DataFrame, network: ByteNetwork | None, *, text: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with a struct of the predicted ``code`` and its ``score`` from 0 to 1.

    A text that is null, empty or without any letter is ``und`` with score 0, and so
    is every text if there is no network.  Only the text is looked at, all of it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def make():
        network = shared.value

        def values(texts: pa.Array) -> pa.Array:
            if network is None:
                code, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
            else:
                p = network.pooled(texts)
                best, score = p.argmax(axis=1), p.max(axis=1)
                code = np.array(network.languages, object)[best]
            return pa.StructArray.from_arrays([pa.array(code, pa.string()), pa.array(score, pa.float64())], names=["code", "score"])

        return values

    found = add_from_text(docs, text, into, "struct<code: string, score: double>", make)
    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    unknown = F.struct(F.lit(UNKNOWN).alias("code"), F.lit(0.0).alias("score"))
    return found.withColumn(into, F.when(letters, F.struct(F.col(f"{into}.code").alias("code"), F.least(F.col(f"{into}.score"), F.lit(1.0)).alias("score"))).otherwise(unknown))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from four fifths of the labelled ones."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    network = train_on(docs.where(~held_out))
    found = F.col("language")
    return add_language(docs.select("doc_id", "text"), network).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), found["code"].alias("lang_pred"), found["score"].alias("score"))
