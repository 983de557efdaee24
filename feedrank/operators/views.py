"""Reading behaviour from the page view log: sessions, returning readers, and
the pages that reactions were made from.

One session or account can hold a large part of the log.  So no task orders all
rows of one: rows are ordered within an hour, and what an hour has to know of
the ones before it comes from a table with one row per hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedrank.operators.feedback import valid_events

HOUR = 3_600_000_000  # microseconds


def _micros(name: str) -> Column:
    return F.unix_micros(F.col(name).cast("timestamp"))


def _hour(at: Column) -> Column:
    return F.floor(at / HOUR)


def feed_gaps(views: DataFrame) -> DataFrame:
    """``(session_id, gap)``: the microseconds from each feed view of a session
    to its next one."""
    feed = views.filter((F.col("kind") == "feed") & F.col("session_id").isNotNull()).select(
        "session_id", _micros("ts").alias("at"), _hour(_micros("ts")).alias("hour"))
    within = Window.partitionBy("session_id", "hour").orderBy("at")
    across = Window.partitionBy("session_id").orderBy("hour")
    hours = feed.groupBy("session_id", "hour").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    inner = feed.select("session_id", (F.col("at") - F.lag("at").over(within)).alias("gap"))
    between = hours.select("session_id", (F.col("first") - F.lag("last").over(across)).alias("gap"))
    return inner.union(between).filter(F.col("gap").isNotNull())


def median_gaps(gaps: DataFrame) -> DataFrame:
    """``(session_id, feed_gap_s)``: the exact median of each session's gaps.

    Counts per whole second show in which seconds the middle gaps lie, and only
    the different gaps of these seconds are put in order."""
    values = gaps.groupBy("session_id", "gap").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "second", F.floor(F.col("gap") / 1_000_000))
    session = Window.partitionBy("session_id")
    to_here = session.orderBy("second").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seconds = values.groupBy("session_id", "second").agg(F.sum("n").alias("held")).select(
        "session_id", "second", (F.sum("held").over(to_here) - F.col("held")).alias("before"), "held",
        F.sum("held").over(session).alias("total"))
    lower, upper = F.expr("(total + 1) div 2"), F.expr("total div 2 + 1")
    middle = seconds.filter((F.col("before") + F.col("held") >= lower) & (F.col("before") < upper)).drop("held")
    in_second = Window.partitionBy("session_id", "second").orderBy("gap").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = values.join(middle, ["session_id", "second"]).withColumn("rank", F.col("before") + F.sum("n").over(in_second))
    ends = (F.min(F.when(F.col("rank") >= end, F.col("gap"))) for end in (lower, upper))
    return ranked.groupBy("session_id").agg((sum(ends) / 2_000_000).alias("feed_gap_s"))


def session_reading(views: DataFrame) -> DataFrame:
    """One row per browser session: its first device, start and length, feed
    pages fetched, different articles read, and the median time from one feed
    page to the next (NULL with fewer than two)."""
    views = views.filter(F.col("session_id").isNotNull())
    sessions = views.groupBy("session_id").agg(
        F.min_by("device", F.struct("ts", "view_id")).alias("device"),
        F.min("ts").alias("started_at"),
        ((F.max(_micros("ts")) - F.min(_micros("ts"))) / 1_000_000).alias("duration_s"),
        F.count_if(F.col("kind") == "feed").alias("feed_pages"),
        F.count_distinct(F.when(F.col("kind") == "detail", F.col("news_id"))).alias("reads"),
    )
    return sessions.withColumn("device", F.nullif(F.lower("device"), F.lit(""))).join(
        median_gaps(feed_gaps(views)), "session_id", "left")


def reader_retention(feedback: DataFrame, views: DataFrame) -> DataFrame:
    """``(start_week, weeks_later, readers, active, share)``: of the readers
    first active in a calendar week, how many were active in each week since.

    A valid event or a page view makes its user active.  Only one row per user
    and week is kept before users are followed over time."""
    week = F.to_date(F.date_trunc("week", F.col("ts").cast("timestamp"))).alias("week")
    events = valid_events(feedback, dedupe=False)
    weeks = events.select("user_id", week).union(views.select("user_id", week)).dropna().distinct()
    first = F.min("week").over(Window.partitionBy("user_id"))
    counts = weeks.withColumn("start_week", first).groupBy("start_week", "week").agg(F.count(F.lit(1)).alias("active"))
    latest = counts.agg(F.max("week")).scalar()
    starts = counts.filter(F.col("week") == F.col("start_week")).select("start_week", F.col("active").alias("readers"))
    every_week = starts.withColumn("week", F.explode(F.sequence("start_week", latest, F.expr("INTERVAL 7 DAYS"))))
    active = F.coalesce("active", F.lit(0))
    return every_week.join(counts, ["start_week", "week"], "left").select(
        "start_week", (F.date_diff("week", "start_week") / 7).cast("int").alias("weeks_later"),
        "readers", active.alias("active"), (active / F.col("readers")).alias("share"))


def attribute_reactions(feedback: DataFrame, views: DataFrame) -> DataFrame:
    """``(event_id, action, view_id, viewed_at, kind, page)``: every valid event
    with the page its user had open when they acted, which is their latest view
    up to then, however old; NULL without one.

    Views and events of a user's hour are ordered together, after the latest
    view of any earlier hour."""
    at = _micros("ts")
    events = valid_events(feedback, columns=["user_id", "ts", "action"]).filter(F.col("ts").isNotNull()).select(
        "user_id", at.alias("at"), _hour(at).alias("hour"), "event_id", "action")
    view = F.struct(at.alias("at"), "view_id", F.col("ts").alias("viewed_at"), "kind", "page")
    shown = views.filter(F.col("user_id").isNotNull()).select(
        "user_id", at.alias("at"), _hour(at).alias("hour"), view.alias("view"))
    rows = shown.unionByName(events, allowMissingColumns=True)
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("user_id", "hour").agg(F.max("view").alias("view")).withColumn(
        "view", F.max("view").over(earlier)).filter(F.col("view").isNotNull()).withColumn("at", F.col("view.at"))
    so_far = Window.partitionBy("user_id", "hour").orderBy("at", F.col("action").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (
        rows.unionByName(carried, allowMissingColumns=True)
        .withColumn("view", F.max("view").over(so_far))
        .filter(F.col("action").isNotNull())
        .select("event_id", "action", "view.view_id", "view.viewed_at", "view.kind", "view.page")
    )
