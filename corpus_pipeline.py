"""Prepare a training corpus: each stage is an operator applied to what the last one kept.

Stages take the session, the documents and the data folder.  Each result is written to
the shared folder and read again, so a lost executor never sets back more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostra.llm import credentials, decontamination, language, mixing, similarity
from rostra.sources.tables import read
from rostra.storage import publish


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and those that look like no language of the corpus."""
    network = language.train_on(docs)
    found = language.add_language(docs, network, into="_language")
    return found.where((F.col("_language.code") != language.UNKNOWN) & (F.col("_language.score") >= 0.4)).drop("_language")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return similarity.keep_one(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    found = decontamination.add_overlap(docs, read(spark, folder, "benchmark"), into="_overlap")
    return found.where("_overlap.n_hit = 0").drop("_overlap")


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets in the texts."""
    return credentials.mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The words that the mix takes, piece by piece in the order of the mix."""
    return mixing.mixed_texts(docs)


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("mix", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus made of the folder's documents."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs, _ = publish(stage(spark, docs, folder), spark, f"corpus-{name.replace(' ', '-')}")
    return docs
