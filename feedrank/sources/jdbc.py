"""Reading and appending the service's tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """A table read in parallel: with a numeric ``partition_column`` and its
    bounds, Spark issues ``num_partitions`` range queries instead of one.
    Filters and column selections are pushed into the queries."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
        numPartitions=num_partitions, properties=properties,
    )


def jdbc_append(articles: DataFrame, url: str, table: str, properties: dict) -> None:
    """Appends new articles' ``content`` and ``category``; the store assigns
    ids, so a rerun appends the rows again."""
    articles.select("content", "category").write.jdbc(url, table, mode="append", properties=properties)
