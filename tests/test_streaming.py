"""Streaming jobs end where the batch jobs end: over micro-batches, with
redelivered copies in later batches, and across a stop and restart."""

from __future__ import annotations

import os
import tempfile

import pyspark.sql.functions as F
import pytest

from feedrank.operators import feedback as fb
from feedrank.operators import popularity
from feedrank.plans.common import Tables
from feedrank.streaming import feedback_stream as fs

from .compare import assert_same_rows, spark_rows
from .conftest import data_dir


def _split_log(spark, folder: str, parts: int) -> str:
    """Writes the feedback log as ``parts`` files in arrival order; the last
    part also repeats some earlier events, as a redelivery would."""
    target = tempfile.mkdtemp(prefix="feedrank-stream-")
    log = Tables(spark, folder).feedback.orderBy("received_at", "event_id").toPandas()
    chunk = (len(log) + parts - 1) // parts
    for i in range(parts):
        piece = log.iloc[i * chunk:(i + 1) * chunk]
        if i == parts - 1:
            piece = piece._append(log.iloc[: min(50, chunk)])
        spark.createDataFrame(piece, schema=Tables(spark, folder).feedback.schema).coalesce(1).write.parquet(
            os.path.join(target, f"part-{i:03d}")
        )
    return target


def _stream(spark, folder: str, source: str):
    schema = Tables(spark, folder).feedback.schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true"
    ).parquet(source)


@pytest.fixture(scope="module")
def split_source(spark):
    return _split_log(spark, data_dir("odd"), 3)


def _job(spark, folder, root):
    t = Tables(spark, folder)
    return fs.FeedbackStateJob(spark, root, t.news, t.interactions, users=t.users)


def test_state_and_counters_equal_batch(spark, split_source):
    folder = data_dir("odd")
    t = Tables(spark, folder)
    root = tempfile.mkdtemp(prefix="feedrank-run-")
    job = _job(spark, folder, root)
    job.run(_stream(spark, folder, split_source))
    assert job.last_batch() == 2
    assert_same_rows(spark_rows(job.final_state()),
                     spark_rows(fb.merge_interactions(t.interactions, t.feedback)), "state")
    state = fb.merge_interactions(t.interactions, t.feedback)
    batch_counters = fb.article_counters(t.news, state, t.feedback)
    assert_same_rows(spark_rows(job.final_counters().select(*batch_counters.columns)),
                     spark_rows(batch_counters), "counters")
    scores = batch_counters.select(
        "news_id", (0.5 * F.col("click_count") + 0.5 * F.col("like_count")).alias("popularity"))
    assert_same_rows(spark_rows(job.final_top()), spark_rows(popularity.top_popular(scores)), "top")


def test_restart_resumes_without_double_counting(spark):
    folder = data_dir("odd")
    t = Tables(spark, folder)
    source = tempfile.mkdtemp(prefix="feedrank-growing-")
    full = _split_log(spark, folder, 4)
    root = tempfile.mkdtemp(prefix="feedrank-run-")
    parts = sorted(os.listdir(full))
    for name in parts[:2]:
        os.symlink(os.path.join(full, name), os.path.join(source, name))
    _job(spark, folder, root).run(_stream(spark, folder, source))
    for name in parts[2:]:
        os.symlink(os.path.join(full, name), os.path.join(source, name))
    job = _job(spark, folder, root)
    job.run(_stream(spark, folder, source))
    state = fb.merge_interactions(t.interactions, t.feedback)
    want = fb.article_counters(t.news, state, t.feedback)
    assert_same_rows(spark_rows(job.final_counters().select(*want.columns)), spark_rows(want), "counters")
    assert_same_rows(spark_rows(job.final_state()), spark_rows(state), "state")


def test_validation_stream_equals_batch(spark, split_source):
    folder = data_dir("odd")
    root = tempfile.mkdtemp(prefix="feedrank-run-")
    fs.validate_stream(_stream(spark, folder, split_source), root)
    got = fs.read_verdicts(spark, root)
    assert got.count() == got.select("event_id").distinct().count()
    want = fb.validate_feedback(Tables(spark, folder).feedback)
    assert_same_rows(spark_rows(got), spark_rows(want), "verdicts")


def test_hourly_activity_equals_batch(spark, split_source):
    folder = data_dir("odd")
    root = tempfile.mkdtemp(prefix="feedrank-run-")
    fs.hourly_activity_stream(_stream(spark, folder, split_source), root)
    got = fs.read_hourly_activity(spark, root)
    ev = fb.valid_events(Tables(spark, folder).feedback).filter(F.col("ts").isNotNull())
    want = ev.groupBy(F.window("ts", "1 hour").start.alias("window_start"), "news_id", "action").agg(
        F.count(F.lit(1)).alias("events"))
    assert_same_rows(spark_rows(got.select(*want.columns)), spark_rows(want), "hourly")


def features_for(spark, t):
    from feedrank.operators import features
    from feedrank.plans.common import write_table

    return write_table(features.tfidf_table(t.news), tempfile.mkdtemp(prefix="feedrank-run-") + "/f")
