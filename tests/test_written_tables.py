"""Tables that jobs write, and jobs over tables without rows."""

from __future__ import annotations

import os

import pytest

from feedrank.plans import corpus, recommend, state
from feedrank.plans.common import Tables

from .conftest import data_dir


def test_ingest_keeps_stored_articles(spark, tmp_path):
    store = f"{tmp_path}/store"
    t = Tables(spark, data_dir("odd"))
    new = corpus.ingest_corpus(spark, data_dir("odd"), store=store)
    ids = [r.news_id for r in spark.read.parquet(f"{store}/news").select("news_id").collect()]
    stored = [r.news_id for r in t.news.select("news_id").collect()]
    assert sorted(ids) == sorted(stored + [r.news_id for r in new.select("news_id").collect()])
    with pytest.raises(FileExistsError):
        corpus.ingest_corpus(spark, data_dir("odd"), store=store)


def _without_rows(spark, tmp_path, empty: str) -> str:
    folder = str(tmp_path)
    for name in ("news", "interactions", "feedback", "users"):
        path = os.path.join(data_dir("sf0.001"), f"{name}.parquet")
        if name == empty:
            spark.read.parquet(path).limit(0).write.parquet(f"{folder}/{name}.parquet")
        else:
            os.symlink(path, f"{folder}/{name}.parquet")
    return folder


def test_without_feedback(spark, tmp_path):
    folder = _without_rows(spark, tmp_path, "feedback")
    assert state.validate_feedback(spark, folder).count() == 0
    assert state.apply_feedback_batch(spark, folder).count() == Tables(spark, folder).news.count()


def test_without_ratings(spark, tmp_path):
    folder = _without_rows(spark, tmp_path, "interactions")
    assert recommend.als_fit(spark, folder).count() == recommend.als_top_k(spark, folder).count() == 0
