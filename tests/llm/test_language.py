"""The byte network: gradients, accuracy on documents kept from training, odd texts."""

import numpy as np
import pyarrow as pa

from pyspark.sql import functions as F

from rostra.llm.language import ByteNetwork, add_language, language_report, train_on


def test_gradients_match_differences():
    network = ByteNetwork(["a", "b", "c"], 3, seed=1)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    rng = np.random.default_rng(2)
    x, label = rng.integers(0, 256, (6, 4)), np.array([0, 1, 2, 1])

    def loss():
        return -np.log(network.probabilities(x)[:, label, np.arange(4)]).mean()

    for name, g in network.gradients(x, label).items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        old = network.weights[name][at]
        network.weights[name][at] = old + 1e-2
        up = loss()
        network.weights[name][at] = old - 1e-2
        down = loss()
        network.weights[name][at] = old
        assert abs((up - down) / 2e-2 - g[at]) < 1e-3, name


def test_held_out_accuracy(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = [r for r in language_report(spark, sf001).collect() if r.held_out]
    assert len(rows) > 100 and np.mean([truth[r.doc_id] == r.lang_pred for r in rows]) > 0.98


def test_odd_texts(spark):
    # Made up for the test: the same words in many orders, as one order alone teaches little.
    rng = np.random.default_rng(6)
    words = {"de": ["der", "die", "und", "das"], "en": ["the", "and", "of", "with"]}
    known = spark.createDataFrame([(" ".join(rng.choice(own, 36)), lang) for lang, own in words.items() for _ in range(60)] + [(None, "en"), ("x", None)], "text string, lang string")
    network = train_on(known, steps=60)
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "12 !?", 0), (4, "the and of " * 20000, 0), (5, "und das der die und", 0), (5, "und das der die und", 0)],
                                 "id long, text string, language int")
    rows = {r.id: r.language for r in add_language(docs, network).collect()}
    assert [rows[k].code for k in (1, 2, 3, 4, 5)] == ["und", "und", "und", "en", "de"]
    assert rows[1].score == 0 and 0.5 < rows[4].score <= 1
    assert train_on(known.limit(0)) is None and add_language(docs, None).where("language.code != 'und'").count() == 0
    assert network.pooled(pa.array([None, "é"])).shape == (2, 2)


def test_short_texts_are_read_from_their_own_end():
    network = ByteNetwork(["a", "b", "c"], 4, seed=3)
    short, long = "short", "a text that is longer than the other"
    both = network.pooled(pa.array([short, long]))
    for k, text in enumerate((short, long)):
        alone = network.probabilities(np.frombuffer(text.encode(), np.uint8)[:, None])[:, :, 0].mean(axis=0)
        assert np.allclose(both[k], alone, atol=1e-5)


def test_copies_count_once(spark):
    # Made up for the test: the copied text is one whose hash puts it first.
    first = spark.range(1 << 20).selectExpr("concat('text ', id) AS text").orderBy(F.expr("pmod(xxhash64(text), 1 << 20)")).first().text
    rows = [(first, "aa")] * 200 + [(f"other {i}", "bb") for i in range(30)]
    assert train_on(spark.createDataFrame(rows, "text string, lang string"), excerpts=20, steps=1).languages == ["aa", "bb"]
