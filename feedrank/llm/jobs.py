"""Table-level jobs of the training-data operators, with production settings.

Every job reads whole tables from a folder of Parquet files and returns a row
for each document (or match).  Models learn from four fifths of the documents,
by a checksum of their id; ``held_out`` marks the others, on which accuracy can
be measured.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm.alignment import aligned, score_links
from feedrank.llm.decontaminate import benchmark_copies
from feedrank.llm.language import fit_language_model, language
from feedrank.llm.mixing import Mix
from feedrank.llm.near_duplicates import near_duplicate_groups
from feedrank.llm.piece_encoding import piece_ids, piece_texts
from feedrank.llm.secrets import find_secrets
from feedrank.llm.token_store import read_documents, write_tokens
from feedrank.llm.tokenizers import share_vocabulary, token_counts
from feedrank.llm.toxicity import fit_toxicity, toxicity
from feedrank.session import new_run_dir, ship_package
from feedrank.sources.tables import read_table

END_ID = 1
CONTEXT_TOKENS = 2048


def word_vocabulary() -> str:
    """The word-end vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: how many of each common form, a digest of
    where those stand, and all spans as kind:start:end."""
    ship_package(spark)
    spans = read_table(spark, folder, "documents").select("doc_id", find_secrets(F.col("text")).alias("found"))

    def listed(found: str) -> Column:
        return F.expr(f"array_join(transform({found}, s -> concat_ws(':', s.kind, s.start, s.stop)), ',')")

    common = "filter(found, s -> s.kind != 'novel')"
    counts = [F.expr(f"cast(size(filter(found, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}")
              for kind in ("assign", "access", "hex", "novel")]
    return spans.select("doc_id", *counts[:3], F.sha2(listed(common).cast("binary"), 256).alias("base_sha256"),
                        listed("found").alias("spans"), counts[3])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    ship_package(spark)
    docs = read_table(spark, folder, "documents")
    model = fit_language_model(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), language(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a copy of a benchmark item, exact or edited."""
    found = benchmark_copies(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes of every document."""
    return Mix(read_table(spark, folder, "documents")).report()


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of 2,048 tokens."""
    ship_package(spark)
    count = token_counts(share_vocabulary(spark, word_vocabulary()))
    docs = read_table(spark, folder, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                          count(F.col("text")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    ship_package(spark)
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def binary_token_output(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token ids in binary shards and reads them back:
    position, length and checksum of every document."""
    return stored_tokens(read_table(spark, folder, "documents"))


def stored_tokens(docs: DataFrame) -> DataFrame:
    path = new_run_dir(docs.sparkSession, "tokens")
    write_tokens(docs, path, word_vocabulary(), END_ID)
    return read_documents(docs.sparkSession, path)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    found = near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=3, most_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document with a SentencePiece vocabulary and decodes it
    again: number of tokens, and digests of the ids and of the decoded text."""
    ship_package(spark)
    vocabulary = share_vocabulary(spark, vocabulary_path("piece_bpe_32k.model"))
    ids = read_table(spark, folder, "documents").select("doc_id", piece_ids(vocabulary)(F.col("text")).alias("ids"))
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return ids.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
                      F.sha2(piece_texts(vocabulary)(F.col("ids")).cast("binary"), 256).alias("decoded_sha256"))


def vocabulary_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Aligns the tokens of a byte-level vocabulary with those of a
    SentencePiece vocabulary in every document: groups that both cut alike, and
    how usual the links between tokens are in the whole corpus."""
    ship_package(spark)
    names = [share_vocabulary(spark, vocabulary_path(n)) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    texts = read_table(spark, folder, "documents").select("doc_id", aligned(*names)(F.col("text")).alias("found"))
    numbers = [F.coalesce(f"found.{n}", F.lit(0).cast("bigint")).alias(n) for n in ("n_a", "n_b", "n_groups")]
    digest = F.coalesce(F.sha2(F.col("found.groups").cast("binary"), 256), F.lit("")).alias("groups_sha256")
    return score_links(texts.select("doc_id", *numbers, digest, "found.links", "found.link_counts")).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
