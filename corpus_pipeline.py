"""From raw documents to a tokenised training set, stage by stage.

Documents in no known language go, then near duplicates and copies of benchmark
items; what is left is mixed to the sources' weights and written as token ids.
Each stage reads what the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm.components import stored
from feedrank.llm.decontaminate import without_benchmark_copies
from feedrank.llm.jobs import stored_tokens
from feedrank.llm.language import fit_language_model, language
from feedrank.llm.mixing import Mix
from feedrank.llm.near_duplicates import keep_one_of_each
from feedrank.session import ship_package
from feedrank.sources.tables import read_table

#: Probability that some language must reach.  One held-out labelled document in a thousand stays below it.
LEAST_LIKELY = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects documents whose language can't be told: those without letters, and
    those that the network finds no language likely for, mostly single words and junk.
    Without labelled documents to learn languages from, those with letters stay as well."""
    ship_package(spark)
    model = fit_language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language(F.col("text"), model)["score"] >= LEAST_LIKELY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return keep_one_of_each(docs, shingle_words=3, most_bits=3)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects documents that hold a copy of a benchmark item."""
    return without_benchmark_copies(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that sources have their target weights."""
    mixed = Mix(docs).documents(docs)
    return mixed.withColumn("n_chars", F.char_length("text").cast("bigint")) if "n_chars" in docs.columns else mixed


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the training set as token ids; returns each document's place in it."""
    return stored_tokens(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mixing", mix_sources),
    ("token output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
