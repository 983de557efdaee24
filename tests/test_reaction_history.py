"""The history of reactions against a replay, event by event."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from feedrank.operators import feedback as fb
from feedrank.operators import history
from feedrank.plans import state
from feedrank.plans.common import Tables

from .compare import assert_same_rows, spark_rows
from .conftest import data_dir

PRIORITY = {"none": 0, "click": 1, "like": 3, "hate": 3}


def _replay(interactions, feedback) -> list[tuple]:
    """``(user_id, news_id, version, react, since, until)`` from plain Python."""
    held = {(r.user_id, r.news_id): [(r.react, None)] for r in interactions.collect()}
    events = {r.event_id: r for r in fb.valid_events(feedback).collect()}
    for r in sorted(events.values(), key=lambda r: (r.received_at, r.event_id)):
        versions = held.setdefault((r.user_id, r.news_id), [])
        if not versions or (versions[-1][0] != r.action and PRIORITY[r.action] >= PRIORITY.get(versions[-1][0], 2)):
            versions.append((r.action, r.received_at))
    return [(*pair, number + 1, react, since, versions[number + 1][1] if number + 1 < len(versions) else None)
            for pair, versions in held.items() for number, (react, since) in enumerate(versions)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_equals_a_replay(spark, folder):
    t = Tables(spark, data_dir(folder))
    got = state.reaction_history(spark, data_dir(folder))
    assert {tuple(r) for r in got.collect()} == set(_replay(t.interactions, t.feedback))
    assert_same_rows(spark_rows(got.filter("until IS NULL").select("user_id", "news_id", "react")),
                     spark_rows(fb.merge_interactions(t.interactions, t.feedback)), "current state")
    when = datetime(2026, 4, 10, 12)
    assert_same_rows(spark_rows(history.state_as_of(got, when)),
                     spark_rows(fb.merge_interactions(t.interactions, t.feedback.filter(F.col("received_at") <= when))), "past state")


def test_flips_within_and_across_hours(spark):
    start = datetime(2026, 3, 1, 10, 50)
    actions = ["click", "click", "like", "like", "hate", "click", "like", "hate", "hate", "like"]
    events = [(n, start + timedelta(minutes=7 * n), start, user, 5, action) for user in (1, 2) for n, action in enumerate(actions, 100 * user)]
    feedback = spark.createDataFrame(events * 2, "event_id bigint, received_at timestamp, ts timestamp, user_id bigint, news_id bigint, action string")
    stored = spark.createDataFrame([(1, 5, None), (3, 5, "LIKE")], "user_id bigint, news_id bigint, react string")
    got = history.reaction_history(stored, feedback)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, _replay(stored, feedback)))
    assert [r.react for r in got.filter("user_id = 1").orderBy("version").collect()] == [None, "like", "hate", "like", "hate", "like"]
