"""Report and audit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedrank.operators import cards
from feedrank.operators import reports as rp
from feedrank.operators import trends, views
from feedrank.plans.common import Tables, write_table
from feedrank.session import output_folder


def category_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Articles, stored clicks, current likes and hates, and reacting users per category."""
    t = Tables(spark, folder)
    return rp.category_engagement(t.news, t.interactions)


def user_reaction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's stored reactions counted by value, odd values apart."""
    t = Tables(spark, folder)
    return rp.user_reaction_summary(t.users, t.interactions)


def daily_feedback_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events, active users and touched articles per day and action."""
    return rp.daily_feedback_activity(Tables(spark, folder).feedback)


def daily_category_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events per day, article category and action."""
    t = Tables(spark, folder)
    return rp.daily_category_activity(t.feedback, t.news)


def duplicate_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Articles whose text repeats another's, with the group's lowest id."""
    return rp.duplicate_articles(Tables(spark, folder).news)


def duplicate_corpus_files(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus files whose bytes repeat another file's, with the group's first path."""
    return rp.duplicate_corpus_files(Tables(spark, folder).corpus_files)


def user_category_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's liked articles per category and their share."""
    t = Tables(spark, folder)
    return rp.user_category_profile(t.news, t.interactions)


def content_length_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Text lengths per category, with missing and blank texts counted."""
    return rp.content_length_by_category(Tables(spark, folder).news)


def detail_view_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Views, signed-in viewers and anonymous views per requested article."""
    t = Tables(spark, folder)
    return rp.detail_view_counts(t.detail_requests, t.news)


def orphan_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events that point at a missing user or article."""
    t = Tables(spark, folder)
    return rp.orphan_feedback(t.feedback, t.users, t.news)


def audit_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored reactions with an odd value or a dangling reference."""
    t = Tables(spark, folder)
    return rp.audit_interactions(t.interactions, t.users, t.news)


def news_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Articles missing a category, text or click counter, or with blank text."""
    return rp.news_quality_audit(Tables(spark, folder).news)


def duplicate_usernames(spark: SparkSession, folder: str) -> DataFrame:
    """Login names held by several ids, with the id a login picks."""
    return rp.duplicate_usernames(Tables(spark, folder).users)


def ambiguous_usernames(spark: SparkSession, folder: str) -> DataFrame:
    """Login names a lenient match (trim, NFC, case folding) would confuse."""
    return rp.ambiguous_usernames(Tables(spark, folder).users)


def resolve_usernames(spark: SparkSession, folder: str) -> DataFrame:
    """Each requested login name mapped to the lowest id holding it exactly."""
    t = Tables(spark, folder)
    return cards.resolve_users(t.feed_requests, t.users)


def unresolved_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Feed requests per day whose name resolves to nobody or whose page is invalid."""
    t = Tables(spark, folder)
    return rp.unresolved_logins(t.feed_requests, cards.resolve_users(t.feed_requests, t.users))


def approx_heavy_hitter_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Articles drawing at least 1% of all valid clicks."""
    return rp.heavy_hitter_articles(Tables(spark, folder).feedback)


def approx_distinct_readers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per article, from HyperLogLog sketches."""
    return rp.approx_distinct_readers(Tables(spark, folder).feedback)


def feedback_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of feedback delay per day."""
    return rp.feedback_lag_quantiles(Tables(spark, folder).feedback)


def feed_page_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Feed requests and distinct users per day and requested page."""
    t = Tables(spark, folder)
    return rp.feed_page_depth(t.feed_requests, cards.resolve_users(t.feed_requests, t.users))


def user_feedback_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's valid feedback by action, with first and last receipt."""
    return rp.user_feedback_summary(Tables(spark, folder).feedback)


def trending_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's ten articles whose clicks rose most above their usual level."""
    t = Tables(spark, folder)
    return trends.trending_articles(t.news, t.feedback)


def session_reading(spark: SparkSession, folder: str) -> DataFrame:
    """How much each browser session's visitor reads, and how long a feed page lasts."""
    return views.session_reading(Tables(spark, folder).page_views)


def reader_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the readers who started in a week come back in later weeks."""
    t = Tables(spark, folder)
    return views.reader_retention(t.feedback, t.page_views)


def attribute_reactions(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Every valid event with the page it was made from.  Below ``store``, a
    folder that must be new, ``events`` gets these rows and ``pages`` the number
    of events per kind of page, feed page and action."""
    t = Tables(spark, folder)
    run = output_folder(spark, "attribute_reactions", store)
    events = write_table(views.attribute_reactions(t.feedback, t.page_views), f"{run}/events")
    write_table(events.groupBy("kind", "page", "action").count().withColumnRenamed("count", "events"), f"{run}/pages")
    return events
