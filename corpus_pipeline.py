"""From raw documents to training ids: quality, near duplicates, languages, pieces.

Each stage takes the documents that the one before it kept and is written out
before the next begins, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leasekit.llm import mixing, quality, simhash, unigram
from leasekit.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.good_documents(spark, docs, sf_dir)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs, shingle_words=4, max_bits=4)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, and those of rare languages as often as the target shares ask for."""
    labels = mixing.language_labels(spark, docs, sf_dir)
    mix, _ = mixing.fit_mixture(docs, labels, mixing.LANGUAGE_TARGETS, least_rate=1.0)
    return mixing.mixed_documents(docs, mix)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document."""
    return unigram.encode_pieces(docs, unigram.default_model(), ranked=True)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("language mixture", mix_languages),
    ("piece ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
