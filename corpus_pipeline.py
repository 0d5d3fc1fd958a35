"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir), works on all that the one before kept
and returns a DataFrame; all but the last return the columns of ``documents``.
``run`` writes every stage's rows as Parquet and reads them again for the next,
so that an executor lost in a later stage never brings an earlier one back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlet.llm import decontamination, language, ngram_join, packing, personal_data
from martlet.sources.store import new_location

#: A document whose main language has a smaller share than this of its letters and certainty is too mixed to have one.
LEAST_LANGUAGE_SCORE = 0.2


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those in no language that the labelled documents have."""
    return language.with_language(docs, language.fit(docs), LEAST_LANGUAGE_SCORE)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares most of its word shingles."""
    return ngram_join.one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts tags in place of personal data."""
    return personal_data.without_personal_data(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 1024 tokens."""
    return packing.pack(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("personal data", masked),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_location(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
