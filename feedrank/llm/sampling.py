"""Bounded samples of labelled rows, for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: How many times the wanted keys are looked at, as their number is estimated and hashes are only roughly even.
SPARE = 4
#: Labels that are looked at, the most frequent ones.
MOST_GROUPS = 1000


def even_sample(rows: DataFrame, group: str, key: str, most: int) -> DataFrame:
    """``group``, ``key`` and ``turn`` (from 1) of at most ``most`` distinct
    keys for each of the ``MOST_GROUPS`` largest groups, those with the
    smallest hashes.

    Only hashes under a bound that follows from the group's number of distinct
    keys go on to be sorted, so the task that picks a group's rows gets about
    ``SPARE * most`` of them however large the table is and however many of its
    rows are copies.
    """
    sizes = (rows.groupBy(group).agg(F.count("*").alias("_size"), F.approx_count_distinct(key).alias("_keys"))
             .orderBy(F.desc("_size"), group).limit(MOST_GROUPS))
    share = F.xxhash64(key) / F.lit(2.0 ** 64) + 0.5
    few = rows.join(F.broadcast(sizes), group).where(share * F.col("_keys") <= SPARE * most).select(group, key).distinct()
    turn = F.row_number().over(Window.partitionBy(group).orderBy(F.xxhash64(key), key))
    return few.withColumn("turn", turn).where(F.col("turn") <= most)
