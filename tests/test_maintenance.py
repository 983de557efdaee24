"""Scheduled feedback runs, merged copies and offline evaluation."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedrank.operators import co_likes, copies
from feedrank.operators import feedback as fb
from feedrank.plans import maintenance
from feedrank.plans.common import Tables
from feedrank.streaming.feedback_stream import BatchStore

from .compare import assert_same_rows, spark_rows
from .conftest import data_dir


def _plain_runs(t) -> dict:
    """Every month's events replayed one by one."""
    priority = {"none": 0, "click": 1, "like": 3, "hate": 3}
    state = {(r.user_id, r.news_id): (priority.get(r.react, 2), r.react) for r in t.interactions.collect()}
    news = {r.news_id: r.click_count or 0 for r in t.news.collect()}
    months, found = defaultdict(dict), {}
    for r in t.feedback.collect():
        months[r.received_at.date().replace(day=1)][r.event_id] = r
    for month, events in sorted(months.items()):
        before, valid = dict(state), 0
        for r in sorted(events.values(), key=lambda r: (r.received_at, r.event_id)):
            if r.user_id is None or r.news_id is None or r.news_id < 0 or r.action not in ("click", "like", "hate"):
                continue
            valid += 1
            pair = r.user_id, r.news_id
            if (priority[r.action], 1) >= (state.get(pair, (-1,))[0], 0):
                state[pair] = priority[r.action], r.action
            if r.action == "click" and r.news_id in news:
                news[r.news_id] += 1
        changed = sum(pair not in before or before[pair][1] != react for pair, (_, react) in state.items())
        reacts = Counter(react for (_, article), (_, react) in state.items() if article in news)
        found[month] = (valid, len(events) - valid, changed, sum(news.values()), reacts["like"], reacts["hate"])
    return found


def test_runs_equal_a_plain_replay_and_the_batch_jobs(spark, tmp_path):
    t = Tables(spark, data_dir("odd"))
    got = {r.month: tuple(r)[1:] for r in maintenance.resume_feedback_runs(spark, data_dir("odd"), store=f"{tmp_path}/store").collect()}
    assert got == _plain_runs(t) and len(got) > 1
    news = BatchStore(spark, f"{tmp_path}/store", "news").read(
        "news_id bigint, category string, content string, click_count bigint")
    assert_same_rows(spark_rows(news.select("news_id", "click_count")),
                     spark_rows(fb.click_totals(t.news, t.feedback).select("news_id", "click_count")), "news")


@pytest.mark.parametrize("stop_at", ["changes", "deltas", "base_totals", "runs"])
def test_stopped_and_repeated_runs_count_nothing_twice(spark, tmp_path, monkeypatch, stop_at):
    write, stopped, store = BatchStore.write, [], f"{tmp_path}/store"

    def stopping(self, df, batch_id):
        if self.name == stop_at and batch_id >= 0 and len(self.batches()) == (2 if stop_at == "base_totals" else 1) and not stopped:
            stopped.append(batch_id)
            raise RuntimeError("stopped for the test")
        return write(self, df, batch_id)

    monkeypatch.setattr(BatchStore, "write", stopping)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        maintenance.resume_feedback_runs(spark, data_dir("odd"), store=store)
    expected = _plain_runs(Tables(spark, data_dir("odd")))
    for _ in range(2):
        got = {r.month: tuple(r)[1:] for r in maintenance.resume_feedback_runs(spark, data_dir("odd"), store=store).collect()}
        assert got == expected
    assert stopped


def test_latest_state_is_found_without_sorting(spark):
    """Later changes win, and a reaction outside the known ones keeps its text."""
    columns = "user_id bigint, news_id bigint, react string"
    stored = fb.state_table(spark.createDataFrame([(1, 1, "like"), (1, 2, "saved"), (2, 1, None), (2, 2, "none")], columns))
    events = spark.sql("SELECT 7L AS event_id, timestamp '2026-03-02' AS received_at, 1L AS user_id, 1L AS news_id, 'hate' AS action")
    changes = fb.merge_state(stored.filter("user_id = 1"), events)
    latest = fb.latest_state(stored.union(changes))
    assert {(r.user_id, r.news_id): r.react for r in latest.collect()} == {(1, 1): "hate", (1, 2): "saved", (2, 1): None, (2, 2): "none"}
    assert latest.count() == 4
    assert "SortAggregate" not in latest._jdf.queryExecution().executedPlan().toString()


def test_merged_copies_keep_all_clicks_and_users(spark, tmp_path):
    t, store = Tables(spark, data_dir("odd")), f"{tmp_path}/merged"
    merged = maintenance.merge_article_copies(spark, data_dir("odd"), store=store)
    assert merged.agg(F.sum("click_count"), F.sum("copies")).first() == t.news.agg(F.sum("click_count"), F.count("*")).first()
    replaced, news, state = (spark.read.parquet(f"{store}/{name}") for name in ("replaced", "news", "interactions"))
    assert replaced.count() > 0 and news.count() == t.news.count() - replaced.count()
    assert state.join(replaced, "news_id").isEmpty()
    assert state.count() == state.select("user_id", "news_id").distinct().count()
    assert copies.replaced_ids(news).isEmpty()


@pytest.mark.parametrize("part_likes", [500, 3])
def test_likes_of_busy_users_are_split(spark, part_likes):
    """Every pair counts once, and no row holds more than two parts."""
    likes = {(u, n) for u in range(20) for n in range(60) if u == 0 or (u * n) % 7 == 1}
    table = spark.createDataFrame(sorted(likes), "user_id bigint, news_id bigint")
    by_user = defaultdict(set)
    for user, article in likes:
        by_user[user].add(article)
    expected = Counter((a, b) for own in by_user.values() for a in own for b in own if a < b)
    assert {(r.a, r.b): r.common for r in co_likes.common_likes(table, part_likes).collect()} == expected
    sizes = co_likes.like_parts(table, part_likes).select(F.aggregate("lists", F.lit(0), lambda n, part: n + F.size(part)).alias("n"))
    assert sizes.agg(F.max("n")).first()[0] <= (60 if part_likes == 500 else 12 * part_likes)
