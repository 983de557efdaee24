"""The labelled text corpus: listing, decoding, quarantine, ids and ingest.

A corpus is a folder of label folders (``<root>/<label><digits>/<file>``).
It arrives as a binary-file listing ``(path, modified_at, length, content)``,
either from :func:`scan_corpus` (Spark's ``binaryFile`` source) or from a
stored listing table.  File content never reaches the driver: valid UTF-8 is
decoded in the JVM, and only the other files' bytes go to an Arrow-batched
Python decoder that tries the fallback encodings in order.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedrank.functions.text import clean_category, normalize_newlines, parent_folder
from feedrank.session import shared_root, ship_package

# The fallback order for decoding corpus files: the first strict success wins.
DEFAULT_ENCODINGS = ("utf-8", "gbk", "latin1", "gb18030", "big5")

_DECODED = T.StructType([
    T.StructField("encoding", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("error", T.StringType()),
])


def scan_corpus(spark: SparkSession, root: str, folders: list[str] | None = None) -> DataFrame:
    """Files directly inside the chosen label folders of ``root`` (all when
    ``folders`` is None), read by the ``binaryFile`` source.  Only the chosen
    folders are listed.  Spark's file source skips empty files and names
    starting with '.' or '_'."""
    paths = [f"{root.rstrip('/')}/{f}/*" for f in folders] if folders else [f"{root.rstrip('/')}/*/*"]
    return spark.read.format("binaryFile").load(paths).select(
        "path", F.col("modificationTime").alias("modified_at"), "length", "content"
    )


def in_listed_folder(folders: DataFrame):
    """A filter keeping files whose parent folder is a listed label folder.

    The listed labels (one row per top-level folder) become one array through
    a scalar subquery, so the file table is filtered where it is read: no
    join, and no file content is shuffled."""
    listed = folders.filter(F.col("listed")).agg(F.collect_set("folder")).scalar()
    return F.array_contains(listed, parent_folder(F.col("path")))


def corpus_listing(files: DataFrame, folders: DataFrame) -> DataFrame:
    """``(path, raw_category, length)`` for files directly inside a listed folder."""
    return files.filter(in_listed_folder(folders)).select(
        "path", parent_folder(F.col("path")).alias("raw_category"), "length"
    )


def _decoder(encodings: tuple[str, ...]):
    names = ", ".join(encodings)

    @F.pandas_udf(_DECODED)
    def decode(data: pd.Series) -> pd.DataFrame:
        enc, text, err = [], [], []
        for raw in data:
            if raw is None:
                enc.append(None)
                text.append(None)
                err.append(None)
                continue
            raw = bytes(raw)
            for name in encodings:
                try:
                    decoded = raw.decode(name)
                except (UnicodeDecodeError, LookupError):
                    continue
                enc.append(name)
                text.append(decoded)
                err.append(None)
                break
            else:
                enc.append(None)
                text.append(None)
                err.append(f"not decodable as any of {names}")
        return pd.DataFrame({"encoding": enc, "content": text, "error": err})

    return decode


def decode_files(files: DataFrame, encodings: tuple[str, ...] = DEFAULT_ENCODINGS) -> DataFrame:
    """Adds ``encoding``, ``content`` and ``error`` to a file listing.

    ``encoding`` is the first of ``encodings`` that decodes all bytes
    strictly, ``content`` that text with CRLF and lone CR turned into LF (a
    byte-order mark stays as U+FEFF), ``error`` a message when none does.
    When UTF-8 comes first, valid UTF-8 is decoded in the JVM and its bytes
    are not sent to Python at all; the other files reach Python in Arrow
    batches that Spark caps in bytes (``spark.sql.execution.arrow.maxBytesPerBatch``),
    so long files do not inflate a batch."""
    ship_package(files.sparkSession)
    utf8_first = encodings[0].replace("_", "-").lower() in ("utf-8", "utf8")
    if utf8_first:
        fast = F.is_valid_utf8(F.col("content"))
        to_python = F.when(fast, F.lit(None).cast("binary")).otherwise(F.col("content"))
    else:
        fast = F.lit(False)
        to_python = F.col("content")
    slow = _decoder(tuple(encodings))(to_python)
    with_slow = files.withColumn("_fast", fast).withColumn("_slow", slow)
    encoding = F.when(F.col("_fast"), F.lit(encodings[0])).otherwise(F.col("_slow.encoding"))
    text = F.when(F.col("_fast"), F.col("content").cast("string")).otherwise(F.col("_slow.content"))
    return with_slow.select(
        *[c for c in files.columns if c != "content"],
        encoding.alias("encoding"),
        normalize_newlines(text).alias("content"),
        F.when(F.col("_fast"), F.lit(None)).otherwise(F.col("_slow.error")).alias("error"),
    )


def quarantine_split(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``: rejected rows keep ``path``, ``length`` and
    ``error``; the load goes on with the accepted ones."""
    accepted = decoded.filter(F.col("error").isNull()).drop("error")
    rejected = decoded.filter(F.col("error").isNotNull()).select(
        "path", "length", F.concat(F.lit("cannot decode "), F.col("path"), F.lit(": "), F.col("error")).alias("error")
    )
    return accepted, rejected


def assign_ids(df: DataFrame, order_col: str, start: object = 0, id_col: str = "news_id") -> DataFrame:
    """Dense ids ``start + 1, start + 2, ...`` in ascending ``order_col``.

    The rows are range-partitioned and sorted on ``order_col``; each
    partition's row count gives its offset (a table with one row per
    partition), so no task ever sees more than its own range and the ids do
    not depend on how the input was split.  ``start`` may be a number or a
    scalar column (such as the largest existing id).  ``order_col`` values
    must be unique."""
    shared_root(df.sparkSession)
    # checkpointed so the size table and the rows read one fixed partition layout
    ranged = (
        df.repartitionByRange(order_col)
        .sortWithinPartitions(order_col)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id puts the partition index in the upper 31 bits
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(_whole_table_window()) - F.col("_n")).alias("_offset"),
    )
    start_col = start if not isinstance(start, (int, float)) else F.lit(start)
    return ranged.join(F.broadcast(offsets), "_part").select(
        *df.columns,
        (start_col + F.col("_offset") + local + 1).cast("bigint").alias(id_col),
    )


def _whole_table_window():
    # runs over the per-partition size table only: one row per partition
    return Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def max_news_id(news: DataFrame):
    """The largest existing article id as a scalar column, 0 for no articles."""
    return news.select(F.coalesce(F.max("news_id"), F.lit(0)).cast("bigint")).scalar()


def ingest_corpus(files: DataFrame, folders: DataFrame, news: DataFrame,
                  encodings: tuple[str, ...] = DEFAULT_ENCODINGS) -> tuple[DataFrame, DataFrame]:
    """``(articles, rejected)``: listed files decoded into new articles
    ``(news_id, path, category, content, encoding)`` with ids after the
    largest existing one, and the undecodable files with their error."""
    return new_articles(decode_listed(files, folders, encodings), news)


def decode_listed(files: DataFrame, folders: DataFrame,
                  encodings: tuple[str, ...] = DEFAULT_ENCODINGS) -> DataFrame:
    """The decoded files of all listed folders."""
    return decode_files(files.select("path", "length", "content").filter(in_listed_folder(folders)), encodings)


def new_articles(decoded: DataFrame, news: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New articles and rejects of decoded files.  Ids are dealt to the paths
    alone; the texts are joined to them afterwards."""
    accepted, rejected = quarantine_split(decoded)
    articles = accepted.select(
        "path",
        clean_category(parent_folder(F.col("path"))).alias("category"),
        "content",
        "encoding",
    )
    with_ids = assign_ids(accepted.select("path"), "path", start=max_news_id(news)).join(articles, "path")
    return with_ids.select("news_id", "path", "category", "content", "encoding"), rejected


def append_articles(articles: DataFrame, table_path: str) -> None:
    """Appends new articles to a Parquet news table (``content`` and
    ``category``, with their ids and a zero click counter)."""
    articles.select(
        "news_id", "category", "content", F.lit(0).cast("bigint").alias("click_count")
    ).write.mode("append").parquet(table_path)


def encoding_summary(files: DataFrame, encodings: tuple[str, ...] = DEFAULT_ENCODINGS) -> DataFrame:
    """Per folder and detected encoding: files, bytes and empty files."""
    decoded = decode_files(files.select("path", "length", "content"), encodings)
    return decoded.groupBy(parent_folder(F.col("path")).alias("folder"), "encoding").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").cast("bigint").alias("bytes"),
        F.count_if(F.col("length") == 0).alias("empty_files"),
    )
