"""Engagement reports, data-quality audits and approximate log statistics.

All of these are single aggregates or joins that Spark combines on the map
side before shuffling, so the viral article and the busy account are summed
on every task first.  Calendar days are computed from epoch seconds, so they
are UTC days whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedrank.functions.reactions import STORED_REACTS, is_react
from feedrank.functions.text import fold_name, is_blank
from feedrank.operators.feedback import valid_events
from feedrank.session import ship_package


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts.cast("timestamp")) / 86400).cast("int"))


def _flag(df: DataFrame, name: str) -> DataFrame:
    return df.withColumn(name, F.lit(True))


def category_engagement(news: DataFrame, interactions: DataFrame) -> DataFrame:
    """Per category (NULL its own group): articles, stored clicks, current
    likes and hates, and distinct reacting users."""
    articles = news.select("news_id", "category", F.coalesce("click_count", F.lit(0)).alias("clicks"))
    per_article = articles.groupBy("category").agg(
        F.count(F.lit(1)).alias("articles"), F.sum("clicks").cast("bigint").alias("clicks")
    )
    reacted = interactions.select("user_id", "news_id", "react").join(
        articles.select("news_id", "category"), "news_id"
    ).groupBy("category").agg(
        F.count_if(is_react(F.col("react"), "like")).alias("likes"),
        F.count_if(is_react(F.col("react"), "hate")).alias("hates"),
        F.count_distinct("user_id").alias("users"),
    ).withColumnRenamed("category", "r_category")
    joined = per_article.join(reacted, per_article["category"].eqNullSafe(reacted["r_category"]), "left")
    return joined.select(
        "category", "articles", "clicks",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("likes", "hates", "users")],
    )


def user_reaction_summary(users: DataFrame, interactions: DataFrame) -> DataFrame:
    """Per users row: counts of its stored reactions by exact value, plus ``other``."""
    kinds = {"likes": "like", "hates": "hate", "clicks": "click", "nones": "none"}
    per_user = interactions.groupBy("user_id").agg(
        *[F.count_if(is_react(F.col("react"), v)).alias(k) for k, v in kinds.items()],
        F.count_if(~F.coalesce(F.col("react").isin(*STORED_REACTS), F.lit(False))).alias("other"),
    )
    cols = list(kinds) + ["other"]
    return users.select("user_id").join(per_user, "user_id", "left").select(
        "user_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols]
    )


def daily_feedback_activity(feedback: DataFrame) -> DataFrame:
    """Per UTC day of ``ts`` and action: valid events, active users, touched articles."""
    ev = valid_events(feedback, columns=["ts", "user_id", "news_id", "action"]).filter(F.col("ts").isNotNull())
    return ev.groupBy(utc_day(F.col("ts")).alias("day"), "action").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("news_id").alias("articles"),
    )


def daily_category_activity(feedback: DataFrame, news: DataFrame) -> DataFrame:
    """Per UTC day, article category (NULL its own group) and action."""
    ev = valid_events(feedback, columns=["ts", "user_id", "news_id", "action"]).filter(
        F.col("ts").isNotNull()).join(news.select("news_id", "category"), "news_id")
    return ev.groupBy(utc_day(F.col("ts")).alias("day"), "category", "action").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("news_id").alias("articles"),
    )


def _copy_groups(df: DataFrame, key: str, fingerprint: Column, canonical: Column) -> DataFrame:
    """``key`` values whose fingerprint is shared with another row, with the
    group's canonical value and size.  Only the key and the fingerprint move
    (never the text or bytes); the group statistics are one partially
    aggregated row per group, joined back to the members, so a very large
    copy group is never gathered into one task."""
    keyed = df.select(key, fingerprint.alias("_fp")).filter(F.col("_fp").isNotNull())
    groups = keyed.groupBy("_fp").agg(
        canonical.alias("canonical"), F.count(F.lit(1)).alias("copies")
    ).filter(F.col("copies") >= 2)
    return keyed.join(groups, "_fp").drop("_fp")


def duplicate_articles(news: DataFrame) -> DataFrame:
    """``(news_id, canonical_id, copies)`` for articles whose non-blank text
    exactly repeats another's; texts are compared by SHA-256 and length."""
    eligible = news.filter(F.col("content").isNotNull() & ~is_blank(F.col("content")))
    fp = F.concat_ws(":", F.sha2(F.col("content"), 256), F.length("content").cast("string"))
    return _copy_groups(eligible, "news_id", fp, F.min("news_id")).select(
        "news_id", F.col("canonical").alias("canonical_id"), "copies"
    )


def duplicate_corpus_files(files: DataFrame) -> DataFrame:
    """``(path, canonical_path, copies)`` for non-empty files whose bytes
    repeat another file's; bytes are compared by SHA-256 and length."""
    eligible = files.filter(F.col("length") > 0).select("path", "content", "length")
    fp = F.concat_ws(":", F.sha2(F.col("content"), 256), F.col("length").cast("string"))
    return _copy_groups(eligible, "path", fp, F.min("path")).select(
        "path", F.col("canonical").alias("canonical_path"), "copies"
    )


def user_category_profile(news: DataFrame, interactions: DataFrame) -> DataFrame:
    """Per user and category: liked articles and their share of the user's likes."""
    likes = interactions.filter(is_react(F.col("react"), "like")).select("user_id", "news_id").join(
        news.filter(F.col("category").isNotNull()).select("news_id", "category"), "news_id"
    )
    per_cat = likes.groupBy("user_id", "category").agg(F.count(F.lit(1)).alias("liked"))
    total = F.sum("liked").over(Window.partitionBy("user_id"))
    return per_cat.select("user_id", "category", "liked", (F.col("liked") / total).cast("double").alias("share"))


def content_length_by_category(news: DataFrame) -> DataFrame:
    """Per category: articles, NULL and blank texts, and code-point lengths."""
    n = F.length("content")
    return news.groupBy("category").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_if(F.col("content").isNull()).alias("null_contents"),
        F.count_if(F.coalesce(is_blank(F.col("content")), F.lit(False))).alias("blank_contents"),
        F.min(n).cast("bigint").alias("min_chars"),
        F.max(n).cast("bigint").alias("max_chars"),
        F.avg(n).cast("double").alias("avg_chars"),
    )


def detail_view_counts(requests: DataFrame, news: DataFrame) -> DataFrame:
    """Per requested article: views, distinct signed-in viewers, anonymous
    views, and whether the article exists."""
    counts = requests.groupBy("news_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("user_id").alias("viewers"),
        F.count_if(F.col("user_id").isNull()).alias("anonymous"),
    )
    known = _flag(news.select("news_id").distinct(), "known")
    return counts.join(known, "news_id", "left").select(
        "news_id", "views", "viewers", "anonymous", F.coalesce("known", F.lit(False)).alias("known")
    )


def _with_membership(df: DataFrame, key: str, ref: DataFrame, ref_key: str, flag: str) -> DataFrame:
    present = _flag(ref.select(F.col(ref_key).alias(key)).distinct(), "_present")
    return df.join(present, key, "left").withColumn(flag, F.col("_present").isNull()).drop("_present")


def orphan_feedback(feedback: DataFrame, users: DataFrame, news: DataFrame) -> DataFrame:
    """Valid events whose user or article does not exist."""
    ev = valid_events(feedback, columns=["user_id", "news_id", "action"])
    ev = _with_membership(ev, "user_id", users, "user_id", "unknown_user")
    ev = _with_membership(ev, "news_id", news, "news_id", "unknown_news")
    return ev.filter(F.col("unknown_user") | F.col("unknown_news")).select(
        "event_id", "user_id", "news_id", "action", "unknown_user", "unknown_news"
    )


def audit_interactions(interactions: DataFrame, users: DataFrame, news: DataFrame) -> DataFrame:
    """Stored rows with an unexpected react value or a dangling reference."""
    rows = interactions.select(
        "user_id", "news_id", "react",
        (~F.coalesce(F.col("react").isin(*STORED_REACTS), F.lit(False))).alias("bad_react"),
    )
    rows = _with_membership(rows, "user_id", users, "user_id", "unknown_user")
    rows = _with_membership(rows, "news_id", news, "news_id", "unknown_news")
    return rows.filter(F.col("bad_react") | F.col("unknown_user") | F.col("unknown_news")).select(
        "user_id", "news_id", "react", "bad_react", "unknown_user", "unknown_news"
    )


def news_quality_audit(news: DataFrame) -> DataFrame:
    """Articles with a missing category, missing or blank text, or no click counter."""
    flags = news.select(
        "news_id",
        F.col("category").isNull().alias("no_category"),
        F.col("content").isNull().alias("no_content"),
        F.coalesce(is_blank(F.col("content")), F.lit(False)).alias("blank_content"),
        F.col("click_count").isNull().alias("no_click_count"),
    )
    return flags.filter(
        F.col("no_category") | F.col("no_content") | F.col("blank_content") | F.col("no_click_count")
    )


def duplicate_usernames(users: DataFrame) -> DataFrame:
    """Exact login names held by two or more user ids, with the id a login picks."""
    return (
        users.filter(F.col("username").isNotNull())
        .groupBy("username")
        .agg(F.count(F.lit(1)).alias("holders"), F.min("user_id").alias("chosen_id"))
        .filter(F.col("holders") >= 2)
    )


def ambiguous_usernames(users: DataFrame) -> DataFrame:
    """Folded login forms (trimmed, NFC, case-folded) shared by two or more
    distinct exact names.  Folding runs once per distinct name."""
    ship_package(users.sparkSession)
    names = users.filter(F.col("username").isNotNull()).groupBy("username").agg(
        F.count(F.lit(1)).alias("holders")
    )
    folded = names.withColumn("folded", fold_name(F.col("username")))
    return (
        folded.groupBy("folded")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("holders").cast("bigint").alias("holders"))
        .filter(F.col("variants") >= 2)
    )


def unresolved_logins(requests: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per UTC day: feed requests, those whose name resolves to no user, and
    those asking for a page below 1 (NULL means page 1)."""
    req = requests.join(resolved.select("username", "found"), "username", "left")
    return req.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~F.coalesce(F.col("found"), F.lit(False))).alias("unresolved"),
        F.count_if(F.coalesce(F.col("page"), F.lit(1)) < 1).alias("bad_page"),
    )


def feed_source_coverage(blended: DataFrame) -> DataFrame:
    """Per feed source: rows credited to it, distinct users and distinct articles."""
    return blended.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("news_id").alias("articles"),
    )


def heavy_hitter_articles(feedback: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Articles with at least ``min_share`` of all valid clicks.

    One pass: clicks are counted per article with map-side combining
    (distinct event ids, so redelivered copies count once); the total is a
    scalar subquery over the same counts, never a join."""
    clicks = valid_events(feedback, actions=("click",), dedupe=False)
    per_article = clicks.groupBy("news_id").agg(F.count_distinct("event_id").alias("clicks"))
    total = per_article.select(F.sum("clicks")).scalar()
    return per_article.withColumn("share", (F.col("clicks") / total).cast("double")).filter(
        F.col("share") >= min_share
    )


def approx_distinct_readers(feedback: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per article: estimated distinct users with any valid event.

    HyperLogLog sketches merge on the map side, so an article read by
    everyone costs one 16 KB sketch per task; below a few hundred distinct
    users the sketch keeps its exact coupon list."""
    ev = valid_events(feedback, dedupe=False)
    return ev.groupBy("news_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("readers")
    )


def feedback_lag_quantiles(feedback: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC day of receipt: events and approximate 50th, 90th and 99th
    percentiles of the delay between action and receipt, in seconds."""
    ev = valid_events(feedback, columns=["received_at", "ts"]).filter(F.col("ts").isNotNull())
    lag = (F.unix_micros(F.col("received_at").cast("timestamp")) - F.unix_micros(F.col("ts").cast("timestamp"))) / 1e6
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return ev.groupBy(utc_day(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"), q.alias("q")
    ).select(
        "day", "events",
        F.col("q")[0].cast("double").alias("p50_s"),
        F.col("q")[1].cast("double").alias("p90_s"),
        F.col("q")[2].cast("double").alias("p99_s"),
    )


def feed_page_depth(requests: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per UTC day and requested page (NULL read as page 1): requests and
    distinct resolved users, showing how deep readers page into the feed."""
    req = requests.join(resolved.select("username", "user_id"), "username", "left")
    return req.groupBy(
        utc_day(F.col("ts")).alias("day"), F.coalesce(F.col("page"), F.lit(1)).cast("int").alias("page")
    ).agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("user_id").alias("users"))


def user_feedback_summary(feedback: DataFrame) -> DataFrame:
    """Per user with valid feedback: events by action, distinct articles and
    the first and last receipt time; one partial aggregate per user, so even
    an account with a large share of the log is summed on every task first."""
    ev = valid_events(feedback, columns=["user_id", "news_id", "action", "received_at"])
    return ev.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("action") == "click").alias("clicks"),
        F.count_if(F.col("action") == "like").alias("likes"),
        F.count_if(F.col("action") == "hate").alias("hates"),
        F.count_distinct("news_id").alias("articles"),
        F.min(F.col("received_at").cast("timestamp")).alias("first_seen"),
        F.max(F.col("received_at").cast("timestamp")).alias("last_seen"),
    )
