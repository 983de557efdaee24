"""Users, histories and the article cards a feed or detail view shows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrank.functions.reactions import is_react
from feedrank.functions.text import preview
from feedrank.operators.feedback import reaction_tallies


def user_history(interactions: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """``(user_id, news_id)``: every pair with any stored row, whatever react
    says; only users present in ``users`` when given."""
    pairs = interactions.select("user_id", "news_id")
    if users is not None:
        pairs = pairs.join(users.select("user_id"), "user_id", "left_semi")
    return pairs.distinct()


def exclude_seen(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Drops candidate rows whose (user_id, news_id) has any stored row,
    hates and 'none' included; a shuffle (or broadcast) anti join on the pair."""
    return candidates.join(history.select("user_id", "news_id"), ["user_id", "news_id"], "left_anti")


def resolve_users(names: DataFrame, users: DataFrame) -> DataFrame:
    """``(username, user_id, found)`` for the distinct non-NULL names given.

    Exact match, lowest id; the name index is one aggregate over users."""
    index = users.filter(F.col("username").isNotNull()).groupBy("username").agg(
        F.min("user_id").alias("user_id")
    )
    return (
        names.select("username").filter(F.col("username").isNotNull()).distinct()
        .join(index, "username", "left")
        .select("username", "user_id", F.col("user_id").isNotNull().alias("found"))
    )


def article_facts(news: DataFrame, interactions: DataFrame, preview_chars: int | None = 100) -> DataFrame:
    """Per article: category, preview or content, stored clicks (NULL as 0)
    and current like and hate counts."""
    text = (
        preview(F.col("content"), preview_chars).alias("preview")
        if preview_chars is not None else F.col("content")
    )
    base = news.select(
        "news_id", "category", text,
        F.coalesce("click_count", F.lit(0)).cast("bigint").alias("click_count"),
    )
    return base.join(reaction_tallies(interactions), "news_id", "left").select(
        *[c for c in base.columns],
        F.coalesce("like_count", F.lit(0)).cast("bigint").alias("like_count"),
        F.coalesce("hate_count", F.lit(0)).cast("bigint").alias("hate_count"),
    )


def viewer_flags(pairs: DataFrame, interactions: DataFrame) -> DataFrame:
    """Adds ``liked`` and ``hated`` for each (user_id, news_id) row; false for
    a NULL viewer or a pair without a stored row."""
    own = interactions.select(
        "user_id", "news_id",
        is_react(F.col("react"), "like").alias("liked"),
        is_react(F.col("react"), "hate").alias("hated"),
    )
    return pairs.join(own, ["user_id", "news_id"], "left").withColumn(
        "liked", F.coalesce("liked", F.lit(False))
    ).withColumn("hated", F.coalesce("hated", F.lit(False)))


def news_cards(pairs: DataFrame, news: DataFrame, interactions: DataFrame,
               preview_chars: int = 100) -> DataFrame:
    """Cards for (user_id, news_id, ...) rows: article facts, live counters
    and the viewer's own flags.  Article text is joined last, after the rows
    are cut to what is shown."""
    facts = article_facts(news, interactions, preview_chars)
    # a left join: a recommended id missing from news keeps its slot, with NULL card fields
    return viewer_flags(pairs.join(facts, "news_id", "left"), interactions)


def news_detail(requests: DataFrame, news: DataFrame, interactions: DataFrame) -> DataFrame:
    """One detail card per request: ``found``, ``title`` (the category), text,
    counters (NULL when not found) and the viewer's flags."""
    facts = article_facts(news, interactions, preview_chars=None).withColumn("found", F.lit(True))
    # flags first, on the narrow request rows, so the article text is shuffled once
    flags = viewer_flags(requests.select("request_id", "user_id", "news_id"), interactions)
    flagged = flags.join(facts, "news_id", "left")
    return flagged.select(
        "request_id", "news_id",
        F.coalesce("found", F.lit(False)).alias("found"),
        F.col("category").alias("title"),
        "category", "content", "click_count", "like_count", "hate_count",
        (F.col("found").isNotNull() & F.col("liked")).alias("liked"),
        (F.col("found").isNotNull() & F.col("hated")).alias("hated"),
    )


def fetch_news(ids: DataFrame, news: DataFrame) -> DataFrame:
    """Stored articles whose id occurs in ``ids``; unknown ids vanish.  A much
    requested id is reduced to one row before the join."""
    return news.join(ids.select("news_id").distinct(), "news_id", "left_semi")
