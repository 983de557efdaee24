"""Jobs that keep the service's tables in order: scheduled feedback runs and
the merging of articles that were stored more than once."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.operators import copies
from feedrank.operators import feedback as fb
from feedrank.plans.common import Tables, write_table
from feedrank.session import new_run_dir, output_folder
from feedrank.streaming.feedback_stream import BatchStore, FeedbackStateJob

_RUN = ("month date, events bigint, rejected bigint, changed_pairs bigint, "
        "click_count bigint, like_count bigint, hate_count bigint")


def run_month(job: FeedbackStateJob, feedback: DataFrame, month: date) -> None:
    """Applies one month's feedback to the store, unless that has been done.

    Every table of the run gets a folder of its own, which counts once it is
    complete, and the run's record is written last.  A run stopped anywhere is
    simply repeated: what is complete stays, and nothing is added twice."""
    records = BatchStore(job.spark, job.root, "runs")
    number = 12 * month.year + month.month
    if number in records.batches():
        return
    following = date(month.year + month.month // 12, month.month % 12 + 1, 1)
    received = F.col("received_at")
    events = feedback.filter((received >= F.lit(month).cast("timestamp")) & (received < F.lit(following).cast("timestamp")))
    checked = fb.with_reason(fb.dedupe_feedback(events)).persist()
    job.apply(checked, number)
    counts = checked.agg(F.count_if(F.col("reason").isNull()), F.count_if(F.col("reason").isNotNull())).first()
    checked.unpersist()
    totals = job.final_counters().agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("click_count", "like_count", "hate_count"))).first()
    records.write(job.spark.createDataFrame([(month, *counts, job.changed_pairs(number), *totals)], _RUN), number)


def resume_feedback_runs(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """One run for every calendar month of feedback, each continuing from what
    the last one left in ``store``, and a row about each: distinct valid and
    rejected events, pairs whose reaction it added or changed, and the totals
    over all articles after it.

    A later call with the same store runs only the months since.  A month is
    applied once, so call the job after a month's last feedback has arrived.
    Below ``store`` lie the reaction state (``base_state``), the rejected events
    (``quarantine``) and the news table with its new clicks (``news``)."""
    t = Tables(spark, folder)
    root = store or new_run_dir(spark, "resume_feedback_runs")
    job = FeedbackStateJob(spark, root, t.news, t.interactions, compact_every=1)
    job.start()
    months = t.feedback.select(F.to_date(F.date_trunc("month", "received_at")).alias("month")).distinct().collect()
    for month in sorted(row.month for row in months):
        run_month(job, t.feedback, month)
    written, last = BatchStore(spark, root, "news"), job.last_batch()
    if last is not None and last not in written.batches():
        clicks = job.final_counters().select("news_id", "click_count")
        written.write(t.news.drop("click_count").join(clicks, "news_id"), last)
    return BatchStore(spark, root, "runs").read(_RUN).drop("batch_id")


def merge_article_copies(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Keeps one article of each text and gives it the clicks and reactions of
    all its copies.  Writes below ``store``, a folder that must be new, which id
    replaces each removed one (``replaced``), the news table without the copies
    (``news``) and the reaction table with moved reactions (``interactions``)."""
    t = Tables(spark, folder)
    run = output_folder(spark, "merge_article_copies", store)
    replaced = write_table(copies.replaced_ids(t.news), f"{run}/replaced")
    news = write_table(copies.merged_news(t.news, replaced), f"{run}/news")
    state = write_table(copies.moved_reactions(t.interactions, replaced), f"{run}/interactions")
    return news.select("news_id", "copies", "category", "click_count").join(fb.reaction_counts(news, state), "news_id")
