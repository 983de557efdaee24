"""Articles whose clicks rise above their usual level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrank.operators.feedback import valid_events

USUAL_DAYS = 7


def daily_clicks(news: DataFrame, feedback: DataFrame) -> DataFrame:
    """``(news_id, day, clicks)``: distinct valid clicks on stored articles per
    calendar day on which they were made."""
    clicks = valid_events(feedback, actions=("click",), dedupe=False).filter(F.col("ts").isNotNull())
    counts = clicks.groupBy("news_id", F.to_date(F.col("ts").cast("timestamp")).alias("day")).agg(
        F.count_distinct("event_id").alias("clicks"))
    return counts.join(news.select("news_id"), "news_id", "left_semi")


def trending_articles(news: DataFrame, feedback: DataFrame, k: int = 10) -> DataFrame:
    """``(day, rank, news_id, clicks, usual, rise)``: for each day the ``k``
    articles with the most clicks above their mean of the seven days before,
    on which days without clicks count as 0.  Rises are compared as whole
    numbers (seven times as large), so equal ones are equal."""
    week = Window.partitionBy("news_id").orderBy("day_number").rangeBetween(-USUAL_DAYS, -1)
    before = F.coalesce(F.sum("clicks").over(week), F.lit(0))
    daily = daily_clicks(news, feedback).withColumn("day_number", F.unix_date("day")).withColumn("before", before)
    daily = daily.withColumn("rise_7", USUAL_DAYS * F.col("clicks") - F.col("before")).filter(F.col("rise_7") > 0)
    order = Window.partitionBy("day").orderBy(F.desc("rise_7"), "news_id")
    return daily.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k).select(
        "day", "rank", "news_id", "clicks", (F.col("before") / USUAL_DAYS).alias("usual"), (F.col("rise_7") / USUAL_DAYS).alias("rise"))
