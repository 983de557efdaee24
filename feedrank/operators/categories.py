"""Telling an article's category from its words.

A naive Bayes model over hashed term counts.  Every labelled article is judged
by a model of all others: its own counts are taken off the totals of its
category, so one pass over the articles fits the models of all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrank.operators.features import NUM_FEATURES, hashing_tf
from feedrank.session import ship_package

#: So many categories are sent to the tasks at once (some 16 MB); more take several passes.
SENT_CATEGORIES = 2_000
CHUNK_ROWS = 1_000
_JUDGED = "news_id bigint, predicted string, score double"


def category_totals(counts: DataFrame, parts: int) -> DataFrame:
    """``(part, category, articles, buckets)`` for every category that an
    article has: its number of articles and their total count in each bucket.
    ``part`` spreads the categories over passes."""
    labelled = counts.filter(F.col("category").isNotNull())
    part = F.pmod(F.xxhash64("category"), F.lit(parts)).cast("int").alias("part")
    articles = labelled.groupBy("category").agg(F.count(F.lit(1)).alias("articles"))
    terms = labelled.select("category", F.explode(F.arrays_zip("indices", "counts")).alias("term")).groupBy(
        "category", F.col("term.indices").alias("bucket")).agg(F.sum("term.counts").alias("total"))
    buckets = terms.groupBy("category").agg(F.collect_list(F.struct("bucket", "total")).alias("buckets"))
    return articles.join(buckets, "category", "left").select(part, "category", "articles", "buckets")


class CategoryModel:
    """Judges articles by the totals of some categories; ``labelled`` is the
    number of articles that have any category."""

    def __init__(self, categories: list[str], articles: np.ndarray, totals: np.ndarray, labelled: int):
        self.names, self.articles, self.totals, self.labelled = np.array(categories, object), articles, totals, labelled
        self.place = {name: k for k, name in enumerate(categories)}
        self.logs = np.log((totals + 1) / (totals.sum(axis=1, keepdims=True) + NUM_FEATURES)).T

    def judge(self, counts: np.ndarray, categories: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Place and score of each article's best category, ties to the first."""
        own = np.array([self.place.get(c, -1) for c in categories])
        others = self.labelled - np.array([c is not None for c in categories])
        known = np.flatnonzero(own >= 0)
        articles = np.repeat(self.articles[None, :].astype(float), len(counts), axis=0)
        articles[known, own[known]] -= 1
        scores = counts @ self.logs
        left = self.totals[own[known]] - counts[known]
        scores[known, own[known]] = (counts[known] * np.log((left + 1) / (left.sum(axis=1, keepdims=True) + NUM_FEATURES))).sum(axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            scores = np.round(scores + np.log(articles / others[:, None]), 4)
        scores[articles == 0] = -np.inf
        best = scores.argmax(axis=1)
        return best, scores[np.arange(len(scores)), best]


def classify_articles(news: DataFrame, sent_categories: int = SENT_CATEGORIES) -> DataFrame:
    """``(news_id, category, predicted, score)``: each article's most likely
    category by all other articles that have one, and the logarithm of its
    likelihood; null if there is none."""
    ship_package(news.sparkSession)
    counts = news.select("news_id", "category").join(hashing_tf(news), "news_id")
    sizes = news.agg(F.count("category"), F.count_distinct("category")).first()
    parts = max(1, -(-sizes[1] // sent_categories))
    totals, judged = category_totals(counts, parts), None
    for part in range(parts):
        rows = sorted(totals.filter(F.col("part") == part).collect(), key=lambda r: r.category)
        if not rows:
            continue
        dense = np.zeros((len(rows), NUM_FEATURES))
        for k, row in enumerate(rows):
            for bucket, total in row.buckets or ():
                dense[k, bucket] = total
        model = CategoryModel([r.category for r in rows], np.array([r.articles for r in rows]), dense, sizes[0])

        def judge(batches: Iterator[pa.RecordBatch], model=model) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in (whole.slice(k, CHUNK_ROWS) for k in range(0, len(whole), CHUNK_ROWS)):
                    lengths = pc.list_value_length(batch["indices"]).to_numpy(zero_copy_only=False)
                    table = np.zeros((len(batch), NUM_FEATURES))
                    table[np.repeat(np.arange(len(batch)), lengths), batch["indices"].flatten()] = batch["counts"].flatten()
                    best, score = model.judge(table, batch["category"].to_pylist())
                    found = np.isfinite(score)
                    yield pa.record_batch({"news_id": batch["news_id"], "predicted": pa.array(np.where(found, model.names[best], None), pa.string()),
                                           "score": pa.array(score, mask=~found)})

        found = counts.mapInArrow(judge, _JUDGED)
        judged = found if judged is None else judged.union(found)
    if judged is None:
        return news.select("news_id", "category", F.lit(None).cast("string").alias("predicted"), F.lit(None).cast("double").alias("score"))
    if parts > 1:
        best = F.min(F.struct((-F.col("score")).alias("rank"), "predicted"))
        judged = judged.filter(F.col("score").isNotNull()).groupBy("news_id").agg(best.alias("best")).select(
            "news_id", "best.predicted", (-F.col("best.rank")).alias("score"))
    return news.select("news_id", "category").join(judged, "news_id", "left")


def with_missing_categories(news: DataFrame, judged: DataFrame) -> DataFrame:
    """The news table with the predicted category where there is none."""
    found = news.join(judged.select("news_id", "predicted"), "news_id", "left")
    return found.withColumn("category", F.coalesce("category", "predicted")).select(*news.columns)
