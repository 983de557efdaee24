"""Articles that the same users like.

Two articles are related if users like both.  Each user's likes are cut into
parts of a bounded size, and every pair of parts is a row of its own.  A very
active account is thus spread over many tasks, and pairs of articles are summed
where they arise, before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrank.functions.reactions import is_react

PART_LIKES = 500


def like_parts(likes: DataFrame, part_likes: int = PART_LIKES) -> DataFrame:
    """``(user_id, low, high, lists)``: for every two parts of a user's likes a
    row with both lists of articles, and for every part a row with its own."""
    busy = likes.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / part_likes).cast("int").alias("parts")).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    lists = likes.join(busy, "user_id", "left").groupBy(
        "user_id", parts.alias("parts"), F.pmod(F.xxhash64("news_id"), parts).cast("int").alias("part")).agg(
        F.collect_list("news_id").alias("articles"))
    sent = lists.select("user_id", "part", "articles", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    return sent.groupBy("user_id", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")).agg(
        F.collect_list("articles").alias("lists"))


def common_likes(likes: DataFrame, part_likes: int = PART_LIKES) -> DataFrame:
    """``(a, b, common)``: users who like both articles, for ``a < b`` with at
    least one.  ``likes`` has distinct pairs of ``user_id`` and ``news_id``."""
    one, two = F.element_at("lists", 1), F.element_at("lists", -1)
    pairs = like_parts(likes, part_likes).where((F.size("lists") == 2) | (F.col("low") == F.col("high"))).select(
        "low", "high", F.explode(one).alias("one"), two.alias("others")).select(
        "low", "high", "one", F.explode("others").alias("two")).where("low < high OR one < two")
    return pairs.groupBy(F.least("one", "two").alias("a"), F.greatest("one", "two").alias("b")).agg(
        F.count(F.lit(1)).alias("common"))


def also_liked(news: DataFrame, interactions: DataFrame, k: int = 10, part_likes: int = PART_LIKES) -> DataFrame:
    """``(news_id, other_id, common, score, rank)``: each stored article's ``k``
    others most often liked by the same users, for their number of likes:
    ``common / sqrt(likes of one * likes of the other)``."""
    likes = interactions.filter(is_react(F.col("react"), "like")).select("user_id", "news_id").join(
        news.select("news_id"), "news_id", "left_semi").distinct()
    totals = likes.groupBy("news_id").agg(F.count(F.lit(1)).alias("likes"))
    pairs = common_likes(likes, part_likes)
    for side in ("a", "b"):
        pairs = pairs.join(totals.select(F.col("news_id").alias(side), F.col("likes").alias(f"likes_{side}")), side)
    score = F.round(F.col("common") / F.sqrt((F.col("likes_a") * F.col("likes_b")).cast("double")), 6)
    ways = F.array(*(F.struct(F.col(x).alias("news_id"), F.col(y).alias("other_id")) for x, y in ("ab", "ba")))
    both = pairs.select(F.explode(ways).alias("way"), "common", score.alias("score")).select("way.*", "common", "score")
    best = Window.partitionBy("news_id").orderBy(F.desc("score"), "other_id")
    return both.withColumn("rank", F.row_number().over(best).cast("int")).filter(F.col("rank") <= k)
