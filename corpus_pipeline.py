"""Prepare a corpus for training: the stages a table of documents goes through, in order.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. All but the
last return the columns of ``docs``; ``run`` writes each result and reads it
again, so a stage never repeats the work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from bibliotheca.llm.decontamination import contamination
from bibliotheca.llm.jobs import is_contaminated
from bibliotheca.llm.language import UNDETERMINED, fit_languages, identify_language
from bibliotheca.llm.mixing import mixed_documents
from bibliotheca.llm.near_duplicates import without_near_duplicates
from bibliotheca.llm.sharding import shuffled_shards
from bibliotheca.session import work_dir

#: Below this share of words that fit the text's own language best, it is in none.
LEAST_LANGUAGE_SCORE = 0.25
SHARDS = 40


def in_a_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those whose words fit no language in particular.

    Without any labelled document there is nothing to learn from, and all stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs
    found = identify_language(docs, model)
    return (found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
            .select(*docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more is part of benchmark items."""
    found = contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return (found.where(~is_contaminated("contamination.n_hit", "contamination.n_words")).select(*docs.columns))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents so that sources have their target weights."""
    return mixed_documents(docs)


def in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shuffle into shards of equal counts: adds ``shard`` and ``slot``."""
    return shuffled_shards(docs, SHARDS)


STAGES = [
    ("language identification", in_a_known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark_items),
    ("source mixing", mixed_to_weights),
    ("sharding", in_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of an extract folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        written = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
