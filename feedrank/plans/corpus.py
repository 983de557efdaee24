"""Corpus ingest jobs over a stored binary-file listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.functions.text import clean_category as _clean
from feedrank.plans.common import Tables, write_table
from feedrank.session import new_run_dir, output_folder
from feedrank.sources import corpus

# A narrower fallback list, under which undecodable files are quarantined.
STRICT_ENCODINGS = ("utf-8", "gbk")


def corpus_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Files directly inside listed corpus folders, with their raw label."""
    t = Tables(spark, folder)
    return corpus.corpus_listing(t.corpus_files, t.corpus_folders)


def corpus_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every corpus file decoded by the fallback encodings, with the one used."""
    files = Tables(spark, folder).corpus_files
    return corpus.decode_files(files.select("path", "content")).select("path", "encoding", "content")


def corpus_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Files no encoding of the strict list decodes; the accepted ones are
    written on as decoded text."""
    run = new_run_dir(spark, "corpus_quarantine")
    files = Tables(spark, folder).corpus_files.select("path", "length", "content")
    decoded = write_table(corpus.decode_files(files, STRICT_ENCODINGS), f"{run}/decoded")
    accepted, rejected = corpus.quarantine_split(decoded)
    write_table(accepted, f"{run}/accepted")
    return write_table(rejected, f"{run}/quarantine")


def clean_category(spark: SparkSession, folder: str) -> DataFrame:
    """Every folder label with its digits removed."""
    folders = Tables(spark, folder).corpus_folders
    return folders.select("folder", _clean(F.col("folder")).alias("category"))


def assign_news_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Dense new article ids in path order after the largest existing id."""
    t = Tables(spark, folder)
    return corpus.assign_ids(t.corpus_files.select("path"), "path", start=corpus.max_news_id(t.news))


def corpus_encoding_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Files, bytes and empty files per folder and detected encoding."""
    return corpus.encoding_summary(Tables(spark, folder).corpus_files)


def ingest_corpus(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Listed corpus files loaded as new articles.  Files are decoded once.
    Below ``store``, a folder that must be new, ``quarantine`` gets the
    undecodable files, ``ingested`` the new articles, which are returned, and
    ``news`` all articles, stored and new."""
    t = Tables(spark, folder)
    run = output_folder(spark, "ingest_corpus", store)
    decoded = write_table(corpus.decode_listed(t.corpus_files, t.corpus_folders), f"{run}/decoded")
    articles, rejected = corpus.new_articles(decoded, t.news)
    write_table(rejected, f"{run}/quarantine")
    written = write_table(articles, f"{run}/ingested")
    write_table(t.news.select("news_id", "category", "content", "click_count"), f"{run}/news")
    corpus.append_articles(written, f"{run}/news")
    return written
