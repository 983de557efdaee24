"""Recommendation jobs: popularity, content, collaborative filtering and the
blended feed with its cards and page serving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.operators import cards, co_likes, collaborative, content, features, feed, popularity
from feedrank.operators.reports import feed_source_coverage as _coverage
from feedrank.plans.common import Tables, write_table
from feedrank.session import new_run_dir

FEED_COLUMNS = [
    "user_id", "news_id", "source", "position", "page", "category", "preview",
    "click_count", "like_count", "hate_count", "liked", "hated",
]


def popularity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Popularity of every article from stored clicks and current likes."""
    t = Tables(spark, folder)
    return popularity.popularity_scores(t.news, t.interactions)


def top_popular(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty most popular articles, ties by id."""
    t = Tables(spark, folder)
    return popularity.top_popular(popularity.popularity_scores(t.news, t.interactions))


def top_popular_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most popular articles of each category."""
    t = Tables(spark, folder)
    scores = popularity.popularity_scores(t.news, t.interactions)
    return popularity.top_popular_per_category(t.news, scores)


def recommend_popular(spark: SparkSession, folder: str) -> DataFrame:
    """The top fifty minus each user's seen articles."""
    t = Tables(spark, folder)
    return popular_lists(t.users, t.news, t.interactions)


def popular_first_page_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Cards of each user's first six unseen popular articles.

    Card fields depend only on the article, so they are joined to the fifty
    listed articles once and travel with the list to every user; no user row
    is joined to the article table.  The viewer flags are false by
    construction: a listed article the user has any row for is removed."""
    t = Tables(spark, folder)
    top = popularity.top_popular(popularity.popularity_scores(t.news, t.interactions))
    facts = cards.article_facts(t.news, t.interactions).join(top.select("news_id"), "news_id", "left_semi")
    listed = top.join(facts, "news_id")
    lists = popularity.recommend_popular(t.users, listed, t.interactions)
    return lists.filter(F.col("rank") <= feed.PER_PAGE).select(
        "user_id", "rank", "news_id", "category", "preview", "click_count", "like_count", "hate_count",
        F.lit(False).alias("liked"), F.lit(False).alias("hated"),
    )


def also_liked_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Each article's ten others most often liked by the same users."""
    t = Tables(spark, folder)
    return co_likes.also_liked(t.news, t.interactions)


def content_previews(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The short preview of each article shown on feed cards."""
    from feedrank.functions.text import preview

    news = Tables(spark, folder).news
    return news.select("news_id", preview(F.col("content"), n).alias("preview"))


def _features(t: Tables, run: str | None = None) -> DataFrame:
    """TF-IDF arrays of every article; materialised under ``run`` when given,
    since the content jobs read them several times."""
    feats = features.tfidf_table(t.news)
    return write_table(feats, f"{run}/features") if run else feats


def history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored reaction on a known article with its category and TF-IDF arrays."""
    t = Tables(spark, folder)
    return content.history_with_features(t.interactions, t.news, features.tfidf_features(t.news))


def user_content_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's content profile: the sum of unit vectors of liked articles."""
    t = Tables(spark, folder)
    return content.user_profiles(t.users, t.interactions, _features(t))


def content_lists(users: DataFrame, interactions: DataFrame, feats: DataFrame, run: str) -> DataFrame:
    """Content recommendations for every user from materialised features;
    the profiles are written under ``run`` first, since the scorer reads
    them twice (to size its blocks and to score)."""
    profiles = write_table(content.user_profiles(users, interactions, feats), f"{run}/profiles")
    return content.recommend_content(profiles, feats, interactions)


def recommend_content(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's ten unseen articles closest to their content profile."""
    t = Tables(spark, folder)
    run = new_run_dir(spark, "recommend_content")
    return content_lists(t.users, t.interactions, _features(t, run), run)


def _ratings(t: Tables) -> DataFrame:
    return collaborative.weighted_ratings(t.interactions)


_TOP = "user_id bigint, news_id bigint, score float, rank int"


def als_fit(spark: SparkSession, folder: str) -> DataFrame:
    """ALS predictions for every stored reaction."""
    t = Tables(spark, folder)
    ratings = _ratings(t)
    if ratings.isEmpty():
        return spark.createDataFrame([], "user_id bigint, news_id bigint, rating float, prediction float")
    model = collaborative.als_fit(ratings)
    return collaborative.als_predictions(model, ratings)


def als_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Each rated user's ten best articles by ALS score."""
    top = fit_als_top(Tables(spark, folder).interactions)
    return spark.createDataFrame([], _TOP) if top is None else top


def fit_als_top(interactions: DataFrame) -> DataFrame | None:
    """Each rated user's top-k from one ALS fit; None when there are no ratings."""
    ratings = collaborative.weighted_ratings(interactions)
    if ratings.isEmpty():
        return None
    return collaborative.als_top_k(collaborative.als_fit(ratings))


def recommend_als(spark: SparkSession, folder: str) -> DataFrame:
    """ALS top lists without the articles each user has seen."""
    t = Tables(spark, folder)
    top = fit_als_top(t.interactions)
    if top is None:
        return spark.createDataFrame([], _TOP)
    return collaborative.recommend_als(top, t.users, t.interactions)


def popular_lists(users: DataFrame, news: DataFrame, interactions: DataFrame) -> DataFrame:
    """The popular recommender over given frames: top fifty, seen ones removed."""
    top = popularity.top_popular(popularity.popularity_scores(news, interactions))
    return popularity.recommend_popular(users, top, interactions)


def blend_sources(users: DataFrame, news: DataFrame, interactions: DataFrame, feats: DataFrame,
                  run: str, als_top: DataFrame | None) -> DataFrame:
    """The blended feed of one state: collaborative lists (when a top-k
    table is given; seen articles are judged on ``interactions`` even if the
    model is older), content lists and popular lists.  The two model-based
    lists are materialised under ``run`` before blending."""
    sources = []
    if als_top is not None:
        als = collaborative.recommend_als(als_top, users, interactions)
        sources.append(("als", write_table(als, f"{run}/als")))
    sources.append(("content", write_table(content_lists(users, interactions, feats, run), f"{run}/content")))
    sources.append(("popular", popular_lists(users, news, interactions)))
    return feed.blend_candidates(sources)


def feed_table(users: DataFrame, news: DataFrame, interactions: DataFrame, feats: DataFrame,
               run: str, als_top: DataFrame | None) -> DataFrame:
    """Blended, paged and carded feed of every user, written to ``run/feed``."""
    paged = feed.paginate(blend_sources(users, news, interactions, feats, run, als_top))
    listed = popularity.top_popular(popularity.popularity_scores(news, interactions)).select("news_id")
    carded = feed.feed_cards(paged, news, interactions, listed=listed)
    return write_table(carded.select(*FEED_COLUMNS), f"{run}/feed")


def _blend(t: Tables, run: str, with_als: bool) -> DataFrame:
    als_top = fit_als_top(t.interactions) if with_als else None
    return blend_sources(t.users, t.news, t.interactions, _features(t, run), run, als_top)


def blend_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Content and popularity lists merged into one ordered feed per user."""
    t = Tables(spark, folder)
    return _blend(t, new_run_dir(spark, "blend_candidates"), with_als=False)


def paginate_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The content-and-popular feed with the 1-based page of every entry."""
    t = Tables(spark, folder)
    blended = _blend(t, new_run_dir(spark, "paginate_feed"), with_als=False)
    return feed.paginate(blended).select("user_id", "news_id", "position", "page")


def feed_source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, users and distinct articles each source contributes to the feed."""
    t = Tables(spark, folder)
    return _coverage(_blend(t, new_run_dir(spark, "feed_source_coverage"), with_als=False))


def build_feed(t: Tables, run: str) -> DataFrame:
    """The whole feed job: each model fitted once, all users scored in one
    pass, blended, paged and turned into cards; written to ``run/feed``."""
    return feed_table(t.users, t.news, t.interactions, _features(t, run), run, fit_als_top(t.interactions))


def recommend_feed_all_users(spark: SparkSession, folder: str) -> DataFrame:
    """The whole feed job for every user, written as one table."""
    t = Tables(spark, folder)
    return build_feed(t, new_run_dir(spark, "recommend_feed_all_users"))


def serve_feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged page request answered from one precomputed feed table;
    rejected requests are written with their reason."""
    t = Tables(spark, folder)
    run = new_run_dir(spark, "serve_feed_pages")
    table = build_feed(t, run)
    resolved = cards.resolve_users(t.feed_requests, t.users)
    served, rejected = feed.serve_pages(t.feed_requests, resolved, table)
    write_table(rejected, f"{run}/rejected_requests")
    return served


def serve_news_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The detail card answering every logged article view."""
    t = Tables(spark, folder)
    return cards.news_detail(t.detail_requests, t.news, t.interactions)
