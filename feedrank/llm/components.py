"""Connected components of a graph of any size, and tables kept between steps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrank.session import new_run_dir


def stored(table: DataFrame, job: str) -> DataFrame:
    """Writes the table to the shared folder and reads it again, so that later
    steps neither compute it twice nor depend on the executors that made it."""
    path = new_run_dir(table.sparkSession, job)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replaces links by at most one for each node, to the smallest node that
    the links connect it with."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[:len(left)], ends[len(left):]
    label = np.arange(len(nodes))
    while True:
        lowest = np.minimum(label[a], label[b])
        moved = label.copy()
        for side in (a, b, label[a], label[b]):
            np.minimum.at(moved, side, lowest)
        moved = moved[moved]
        if np.array_equal(moved, label):
            break
        label = moved
    child = label != np.arange(len(nodes))
    return nodes[child], nodes[label[child]]


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for every node that
    isn't its component's smallest, from links with columns ``a`` and ``b``.

    Each round hangs all larger neighbours of a node, then all smaller ones,
    on its smallest neighbour.  A node's neighbours are never gathered: only
    their minimum is, with partial sums, and then joined to the links.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "components")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
        links = stored(small.select("link.*").where("a != b").distinct(), "components")
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
