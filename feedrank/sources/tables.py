"""Reading the service's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "corpus_folders", "corpus_files", "news", "users", "interactions",
    "feedback", "feed_requests", "detail_requests", "page_views",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def _path(spark: SparkSession, path: str):
    """A path and the file system that holds it, whichever the cluster uses."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching the pattern in which a Spark job has finished writing."""
    marker, store = _path(spark, f"{pattern}/_SUCCESS")
    return sorted(status.getPath().getParent().toString() for status in store.globStatus(marker) or ())


def read_stream_table(spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """A table read as a file stream: files that are added to it arrive in
    later micro-batches of at most ``files_per_batch`` files.  A table stored
    as a single file is one batch."""
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    place, store = _path(spark, path)
    if store.getFileStatus(place).isDirectory():
        return stream.parquet(path)
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
