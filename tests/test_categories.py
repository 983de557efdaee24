"""The category model against one fitted anew for every article."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from feedrank.operators import categories, features
from feedrank.plans.common import Tables

from .conftest import data_dir


def _plain(rows: list) -> dict:
    """Trains on all other articles for each one, as a dictionary of counts."""
    found = {}
    for row in rows:
        train = [r for r in rows if r.category is not None and r.news_id != row.news_id]
        best = None
        for category in sorted({r.category for r in train}):
            own = [r for r in train if r.category == category]
            total = Counter()
            for r in own:
                total.update(dict(zip(r.indices, r.counts)))
            size = sum(total.values()) + features.NUM_FEATURES
            score = math.log(len(own) / len(train)) + sum(n * math.log((total[b] + 1) / size) for b, n in zip(row.indices, row.counts))
            if best is None or round(score, 4) > best[1]:
                best = category, round(score, 4)
        found[row.news_id] = best or (None, None)
    return found


@pytest.mark.parametrize("sent_categories", [2_000, 2])
def test_articles_are_judged_by_all_others(spark, sent_categories):
    """Also with the categories in several passes."""
    news = Tables(spark, data_dir("odd")).news.where("news_id % 3 = 0").orderBy("news_id").limit(150).cache()
    rows = news.select("news_id", "category").join(features.hashing_tf(news), "news_id").collect()
    expected = _plain(rows)
    got = categories.classify_articles(news, sent_categories).collect()
    assert len(got) == len(expected) > 50
    for row in got:
        assert row.score == pytest.approx(expected[row.news_id][1], abs=2e-4)
    assert sum(row.predicted == expected[row.news_id][0] for row in got) >= len(got) - 1


def test_without_categories_nothing_is_predicted(spark):
    schema = "news_id bigint, category string, content string, click_count bigint"
    news = spark.createDataFrame([(1, None, "some words", 0), (2, None, None, None)], schema)
    judged = categories.classify_articles(news)
    assert {tuple(r) for r in judged.collect()} == {(1, None, None, None), (2, None, None, None)}
    one = spark.createDataFrame([(1, None, "some words", 0), (2, "b", None, None)], schema)
    judged = categories.classify_articles(one)
    assert {r.news_id: r.predicted for r in judged.collect()} == {1: "b", 2: None}
    assert {r.news_id: r.category for r in categories.with_missing_categories(one, judged).collect()} == {1: "b", 2: "b"}
