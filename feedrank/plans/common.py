"""Shared plumbing for the table-level jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedrank.sources.tables import read_table


class Tables:
    """Lazy access to the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Writes ``df`` as Parquet and returns the written table, which also cuts
    the lineage for later stages."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql() -> dict[str, str]:
    """DuckDB SQL stating the exact result of the jobs that SQL can express,
    by job name, over the tables registered as views under their names.  The
    tests compare each job with it."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
