"""Popularity scores, the global and per-category top lists, and the popular
recommender for every user."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrank.operators.feedback import reaction_tallies

TOP_POPULAR = 50


def popularity_scores(news: DataFrame, interactions: DataFrame,
                      w_click: float = 0.5, w_like: float = 0.5) -> DataFrame:
    """``(news_id, click_count, like_count, popularity)`` for every news row.

    ``click_count`` is the stored counter (NULL as 0) and ``like_count`` the
    users currently liking the article; hates and age play no part."""
    likes = reaction_tallies(interactions).select("news_id", "like_count")
    return (
        news.select("news_id", F.coalesce("click_count", F.lit(0)).cast("bigint").alias("click_count"))
        .join(likes, "news_id", "left")
        .select(
            "news_id",
            "click_count",
            F.coalesce("like_count", F.lit(0)).cast("bigint").alias("like_count"),
        )
        .withColumn(
            "popularity",
            (F.lit(w_click) * F.col("click_count") + F.lit(w_like) * F.col("like_count")).cast("double"),
        )
    )


def top_popular(scores: DataFrame, n: int = TOP_POPULAR) -> DataFrame:
    """``(rank, news_id, popularity)``: the global top ``n``, ties by id.

    Planned as one ``TakeOrderedAndProject``: every task keeps its own top
    ``n`` and only those reach the final merge, so the rank window runs over
    at most ``n`` rows."""
    top = scores.select("news_id", "popularity").orderBy(F.desc("popularity"), "news_id").limit(n)
    w = Window.orderBy(F.desc("popularity"), "news_id")
    return top.select(F.row_number().over(w).alias("rank"), "news_id", "popularity")


def top_popular_per_category(news: DataFrame, scores: DataFrame, n: int = 10) -> DataFrame:
    """``(category, rank, news_id, popularity)``: the top ``n`` of each category.

    The filtered ``row_number`` becomes a ``WindowGroupLimit`` that cuts each
    category to ``n`` rows on the map side, so a huge category is not
    shuffled whole."""
    scored = news.filter(F.col("category").isNotNull()).select("news_id", "category").join(
        scores.select("news_id", "popularity"), "news_id"
    )
    w = Window.partitionBy("category").orderBy(F.desc("popularity"), "news_id")
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("category", "rank", "news_id", "popularity")
    )


def recommend_popular(users: DataFrame, top: DataFrame, history: DataFrame) -> DataFrame:
    """``(user_id, news_id, score, rank)``: the top list minus what each user
    has seen, renumbered; lists are cut before the exclusion and not refilled.

    The top list (at most ``n`` rows by construction) becomes one array value
    through a scalar subquery, evaluated once.  History is cut to the listed
    articles by that array (no join), so each user's seen part of the list
    has at most ``n`` ids; those sets are joined to the users (one row per
    user each, instead of ``n`` candidate rows per user), the seen ids are
    dropped inside each row, and the rest is exploded with its position as
    the new rank.  Any further columns of ``top`` (card fields, say) ride
    along in the array and come out on every user's rows.  Users are spread over
    all tasks before that: their table is small, their lists are fifty times it."""
    extra = [c for c in top.columns if c not in ("rank", "news_id", "popularity")]
    items = top.agg(
        F.sort_array(F.collect_list(F.struct("rank", "news_id", "popularity", *extra))).alias("items")
    ).scalar()
    listed_ids = top.agg(F.collect_list("news_id")).scalar()
    seen = (
        history.select("user_id", "news_id")
        .filter(F.array_contains(listed_ids, F.col("news_id")))
        .groupBy("user_id")
        .agg(F.collect_set("news_id").alias("seen"))
    )
    remaining = F.filter(
        "items", lambda x: ~F.coalesce(F.array_contains(F.col("seen"), x["news_id"]), F.lit(False))
    )
    per_user = (
        users.select("user_id").filter(F.col("user_id").isNotNull())
        .join(seen, "user_id", "left")
        .repartition(int(users.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        .withColumn("items", items)
        .select("user_id", F.posexplode(remaining).alias("pos", "item"))
    )
    return per_user.select(
        "user_id",
        F.col("item.news_id").alias("news_id"),
        F.col("item.popularity").alias("score"),
        (F.col("pos") + 1).cast("int").alias("rank"),
        *[F.col(f"item.{c}").alias(c) for c in extra],
    )
