"""Laws of the collaborative model, the blended feed and page serving, plus
the worked examples of feedback folding, popularity and blending."""

from __future__ import annotations

import numpy as np
import pyspark.sql.functions as F
import pytest

from feedrank.operators import  feedback, popularity
from feedrank.plans import recommend
from feedrank.plans.common import Tables

from .conftest import data_dir


def test_feed_laws(spark):
    path = data_dir("odd")
    t = Tables(spark, path)
    feed_rows = recommend.recommend_feed_all_users(spark, path).toPandas()
    seen = {(r.user_id, r.news_id) for r in t.interactions.collect()}
    assert not any((u, n) in seen for u, n in zip(feed_rows.user_id, feed_rows.news_id))
    assert not feed_rows.duplicated(["user_id", "news_id"]).any()
    stored = {r.news_id for r in t.news.collect()}
    named = recommend.recommend_als(spark, path).toPandas()
    absent = named[~named.news_id.isin(stored)].groupby("user_id").size()
    assert set(feed_rows.news_id) <= stored
    for user, grp in feed_rows.groupby("user_id"):
        # only articles that aren't stored leave a gap in the positions
        assert grp.position.is_unique and grp.position.min() >= 1
        assert grp.position.max() - len(grp) <= absent.get(user, 0)
        assert (grp.page == (grp.position - 1) // 6 + 1).all()
    assert not feed_rows.liked.any() and not feed_rows.hated.any()
    popular = recommend.recommend_popular(spark, path).toPandas()
    content = recommend.recommend_content(spark, path).toPandas()
    union = set(zip(popular.user_id, popular.news_id)) | set(zip(content.user_id, content.news_id))
    got = set(zip(feed_rows.user_id, feed_rows.news_id))
    assert union <= got
    als_rows = feed_rows[feed_rows.source == "als"]
    assert got - union <= set(zip(als_rows.user_id, als_rows.news_id))
    assert (als_rows.groupby("user_id").size() <= 10).all()
    history_users = {u for u, _ in seen}
    no_history = [u for u in t.users.toPandas().user_id if u not in history_users]
    for u in no_history[:20]:
        assert set(feed_rows[feed_rows.user_id == u].news_id) == set(popular[popular.user_id == u].news_id)


def test_serve_pages_answers_requests_from_one_feed(spark):
    path = data_dir("odd")
    t = Tables(spark, path)
    served = recommend.serve_feed_pages(spark, path).toPandas()
    assert len(served) and not served.duplicated(["request_id", "news_id"]).any()
    assert (served.groupby("request_id").page.nunique() == 1).all()
    requests = t.feed_requests.toPandas().set_index("request_id")
    for rid, grp in served.groupby("request_id"):
        page = requests.loc[rid, "page"]
        assert grp.page.iloc[0] == (1 if np.isnan(page) else page)
    assert (served.page >= 1).all()


def test_worked_feedback_example(spark):
    # made-up events and state for the test
    state = spark.createDataFrame([(2, 3, "none"), (2, 4, "none")], "user_id long, news_id long, react string")
    events = spark.createDataFrame([
        (1, "2026-03-01 00:00:01", 1, 1, "click"), (2, "2026-03-01 00:00:02", 1, 1, "click"),
        (3, "2026-03-01 00:00:03", 1, 1, "like"), (4, "2026-03-01 00:00:04", 1, 1, "click"),
        (5, "2026-03-01 00:00:05", 1, 2, "like"), (6, "2026-03-01 00:00:06", 1, 2, "hate"),
        (7, "2026-03-01 00:00:07", 2, 1, "like"), (8, "2026-03-01 00:00:08", 2, 3, "click"),
        (9, "2026-03-01 00:00:09", 2, 2, "love"), (6, "2026-03-01 00:00:06", 1, 2, "hate"),
    ], "event_id long, received_at string, user_id long, news_id long, action string").withColumn(
        "received_at", F.to_timestamp("received_at"))
    merged = {(r.user_id, r.news_id): r.react for r in feedback.merge_interactions(state, events).collect()}
    assert merged == {(1, 1): "like", (1, 2): "hate", (2, 1): "like", (2, 3): "click", (2, 4): "none"}
    news = spark.createDataFrame([(i, None) for i in range(1, 5)], "news_id long, click_count long")
    totals = {r.news_id: r.click_count for r in feedback.click_totals(news, events).collect()}
    assert totals == {1: 3, 2: 0, 3: 1, 4: 0}
    new_state = feedback.merge_interactions(state, events)
    news2 = news.drop("click_count").join(feedback.click_totals(news, events), "news_id")
    scores = {r.news_id: r.popularity for r in popularity.popularity_scores(news2, new_state).collect()}
    assert scores == {1: 2.5, 2: 0.0, 3: 0.5, 4: 0.0}
    users = spark.createDataFrame([(1,), (2,), (3,)], "user_id long")
    top = popularity.top_popular(popularity.popularity_scores(news2, new_state), n=3)
    recs = popularity.recommend_popular(users, top, new_state).collect()
    lists = {}
    for r in sorted(recs, key=lambda r: (r.user_id, r.rank)):
        lists.setdefault(r.user_id, []).append(r.news_id)
    assert lists == {1: [3], 2: [2], 3: [1, 3, 2]}


def test_blend_pages_and_coverage_match_python(spark):
    path = data_dir("odd")
    popular = recommend.recommend_popular(spark, path).toPandas()
    content_rows = recommend.recommend_content(spark, path).toPandas()
    slots = {}
    for priority, (name, df) in enumerate([("content", content_rows), ("popular", popular)]):
        for r in df.itertuples():
            key = (r.user_id, r.news_id)
            slot = (r.rank, priority, name)
            if key not in slots or slot < slots[key]:
                slots[key] = slot
    per_user = {}
    for (u, n), slot in slots.items():
        per_user.setdefault(u, []).append((slot, n))
    want = {}
    for u, items in per_user.items():
        for pos, (slot, n) in enumerate(sorted(items), start=1):
            want[(u, n)] = (slot[2], pos)
    got = {(r.user_id, r.news_id): (r.source, r.position) for r in recommend.blend_candidates(spark, path).collect()}
    assert got == want
    pages = {(r.user_id, r.news_id): r.page for r in recommend.paginate_feed(spark, path).collect()}
    assert pages == {k: (pos - 1) // 6 + 1 for k, (_, pos) in want.items()}
    coverage = {r.source: (r.rows, r.users, r.articles) for r in recommend.feed_source_coverage(spark, path).collect()}
    expect = {}
    for src in ("content", "popular"):
        keys = [k for k, (s, _) in want.items() if s == src]
        if keys:
            expect[src] = (len(keys), len({u for u, _ in keys}), len({n for _, n in keys}))
    assert coverage == expect


def test_feed_card_fields_are_exact(spark):
    path = data_dir("odd")
    t = Tables(spark, path)
    news = {r.news_id: r for r in t.news.collect()}
    likes, hates = {}, {}
    for r in t.interactions.collect():
        if r.react == "like":
            likes[r.news_id] = likes.get(r.news_id, 0) + 1
        elif r.react == "hate":
            hates[r.news_id] = hates.get(r.news_id, 0) + 1
    for r in recommend.recommend_feed_all_users(spark, path).collect():
        a = news[r.news_id]
        text = a.content or ""
        assert r.category == a.category
        assert r.preview == (text[:100] + "..." if len(text) > 100 else text)
        assert r.click_count == (a.click_count or 0)
        assert (r.like_count, r.hate_count) == (likes.get(r.news_id, 0), hates.get(r.news_id, 0))
