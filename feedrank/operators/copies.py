"""Merging articles that repeated ingests have stored more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrank.functions.reactions import react_priority
from feedrank.operators.reports import duplicate_articles


def replaced_ids(news: DataFrame) -> DataFrame:
    """``(news_id, canonical_id)`` for every article that repeats the text of
    one with a lower id."""
    return duplicate_articles(news).filter("news_id != canonical_id").select("news_id", "canonical_id")


def merged_news(news: DataFrame, replaced: DataFrame) -> DataFrame:
    """The news table without the replaced articles, whose clicks go to the
    article kept, with ``copies``, the number of rows that each one stands for."""
    moved = news.select("news_id", "click_count").join(replaced, "news_id").groupBy(F.col("canonical_id").alias("news_id")).agg(
        F.sum("click_count").alias("moved"), F.count(F.lit(1)).alias("removed"))
    clicks = F.coalesce("click_count", F.lit(0)) + F.coalesce("moved", F.lit(0))
    kept = news.join(replaced.select("news_id"), "news_id", "left_anti").join(moved, "news_id", "left")
    return kept.select(*[c for c in news.columns if c != "click_count"], clicks.cast("bigint").alias("click_count"),
                       (F.coalesce("removed", F.lit(0)) + 1).cast("bigint").alias("copies"))


def moved_reactions(interactions: DataFrame, replaced: DataFrame) -> DataFrame:
    """The reaction table with every reaction to a replaced article moved to
    the one kept.  Of a user's reactions to several copies the one of highest
    priority stays, among equals that to the highest id."""
    moved = interactions.select("user_id", "news_id", "react").join(replaced, "news_id", "left")
    target = F.coalesce("canonical_id", "news_id")
    order = F.struct(react_priority(F.col("react")).alias("priority"), "news_id")
    return moved.groupBy("user_id", target.alias("target")).agg(F.max_by("react", order).alias("react")).select(
        "user_id", F.col("target").alias("news_id"), "react")
