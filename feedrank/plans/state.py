"""Jobs over the feedback log and the stored reaction state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.operators import cards, collaborative, history
from feedrank.operators import feedback as fb
from feedrank.plans.common import Tables, write_table
from feedrank.session import new_run_dir, output_folder


def write_verdicts(feedback: DataFrame, path: str) -> DataFrame:
    """Deduplicates and validates the log once and writes it below ``path``
    in one folder per status: ``status=rejected`` is the quarantine (with the
    reason), ``status=valid`` the events the state jobs consume."""
    checked = fb.dedupe_feedback(fb.with_reason(feedback)).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    )
    checked.write.partitionBy("status").parquet(path)
    return feedback.sparkSession.read.schema(checked.schema).parquet(path)


def validate_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct event with its verdict; rejected events land in the
    quarantine folder of the written verdicts."""
    t = Tables(spark, folder)
    run = new_run_dir(spark, "validate_feedback")
    verdicts = write_verdicts(t.feedback, f"{run}/checked")
    return verdicts.select("event_id", (F.col("status") == "valid").alias("valid"), "reason")


def dedupe_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """The feedback log with redelivered copies removed."""
    return fb.dedupe_feedback(Tables(spark, folder).feedback)


def merge_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored reaction state with every valid event folded in."""
    t = Tables(spark, folder)
    return fb.merge_interactions(t.interactions, t.feedback)


def upsert_reactions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored state with valid likes and hates applied, latest wins."""
    t = Tables(spark, folder)
    return fb.upsert_reactions(t.interactions, t.feedback)


def record_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Stored state with valid clicks applied: insert 'click' or upgrade 'none'."""
    t = Tables(spark, folder)
    return fb.record_clicks(t.interactions, t.feedback)


def click_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stored click counters plus every distinct valid click event."""
    t = Tables(spark, folder)
    return fb.click_totals(t.news, t.feedback)


def reaction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Users currently liking and hating each article."""
    t = Tables(spark, folder)
    return fb.reaction_counts(t.news, t.interactions)


def apply_feedback_batch(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Batch job: quarantine rejected events, write the new reaction state and
    the news table with new click totals, and report each article's counters.

    The raw log is scanned and deduplicated once: the verdicts are written
    (valid events and the quarantine side by side), and the state and click
    totals are derived from the written valid events.  Every output is a full
    overwrite derived only from the input tables, so a rerun or a retried
    task rewrites the same rows and counts nothing twice.  The tables are
    written below ``store``, a folder that must be new."""
    t = Tables(spark, folder)
    run = output_folder(spark, "apply_feedback_batch", store)
    verdicts = write_verdicts(t.feedback, f"{run}/checked")
    valid = verdicts.filter(F.col("status") == "valid").drop("status", "reason")
    state = write_table(fb.merge_state(t.interactions, valid).drop(fb.STATE_KEY), f"{run}/interactions")
    clicks = valid.filter(F.col("action") == "click").groupBy("news_id").agg(
        F.count(F.lit(1)).alias("new_clicks")
    )
    news = write_table(
        t.news.join(clicks, "news_id", "left").select(
            *[c for c in t.news.columns if c != "click_count"],
            (F.coalesce("click_count", F.lit(0)) + F.coalesce("new_clicks", F.lit(0))).cast("bigint").alias("click_count"),
        ),
        f"{run}/news",
    )
    return news.select("news_id", "click_count").join(
        fb.reaction_counts(news, state), "news_id", "left"
    ).select("news_id", "click_count", "like_count", "hate_count")


def interaction_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The change set the feedback log makes to stored state; it is also
    upserted into a copy of the state table."""
    t = Tables(spark, folder)
    run = new_run_dir(spark, "interaction_changes")
    changes = write_table(fb.interaction_changes(t.interactions, t.feedback), f"{run}/changes")
    write_table(fb.apply_changes(t.interactions, changes), f"{run}/interactions")
    return changes


def reaction_flips(spark: SparkSession, folder: str) -> DataFrame:
    """Like-to-hate and hate-to-like switches per article."""
    return fb.reaction_flips(Tables(spark, folder).feedback)


def reaction_history(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Every reaction with the time it held, written to ``store``, a folder that
    must be new.  ``history.state_as_of`` restores a past state from it."""
    t = Tables(spark, folder)
    run = output_folder(spark, "reaction_history", store)
    return write_table(history.reaction_history(t.interactions, t.feedback), run)


def weighted_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored reaction as a rating for collaborative filtering."""
    return collaborative.weighted_ratings(Tables(spark, folder).interactions)


def user_history(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of known users and the articles they have any stored row for."""
    t = Tables(spark, folder)
    return cards.user_history(t.interactions, t.users)


def history_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored reaction on a known article with the article's category."""
    from feedrank.operators.content import history_with_category

    t = Tables(spark, folder)
    return history_with_category(t.interactions, t.news)


def fetch_requested_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Stored articles that detail requests asked for."""
    t = Tables(spark, folder)
    return cards.fetch_news(t.detail_requests, t.news).select(
        "news_id", "category", "content", F.col("click_count")
    )
