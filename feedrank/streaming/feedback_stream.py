"""Structured Streaming jobs over the feedback event stream.

Delivery is at least once, so every job first drops redelivered events with
Spark's stateful ``dropDuplicates`` on ``event_id`` (RocksDB state, no
watermark: a copy arriving days later is still recognised).  Nothing that was
written is ever overwritten: a micro-batch adds the pairs it changed and its
counter changes in folders of its own, a folder counts once Spark has marked it
complete, and now and then everything so far is summed up in a new base.  A job
stopped anywhere continues from the complete folders; what a lost attempt left
is ignored and may be deleted, like anything older than the latest base.
Nothing expires: late events are merged by the same
``(priority, received_at, event_id)`` maximum as the batch jobs.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.operators import feedback as fb
from feedrank.operators import popularity
from feedrank.sources.tables import complete_folders

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keeps streaming state in RocksDB (on local disk, checkpointed to the
    shared folder) unless the session chose another provider."""
    current = spark.conf.get(_PROVIDER_KEY, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_PROVIDER_KEY, ROCKSDB)


@dataclass
class BatchStore:
    """One table below ``root`` with a folder for every micro-batch and attempt."""

    spark: SparkSession
    root: str
    name: str

    def batches(self) -> dict[int, str]:
        """The first complete folder of every batch."""
        found: dict[int, str] = {}
        for path in complete_folders(self.spark, f"{self.root}/{self.name}/batch_id=*/attempt=*"):
            found.setdefault(int(path.split("/batch_id=")[1].split("/")[0]), path)
        return found

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Writes the batch's table, unless an earlier attempt has completed it.
        A repeated batch is still read to its end, as the stream's own
        deduplication state is stored only then."""
        path = self.batches().get(batch_id)
        if path is None:
            path = f"{self.root}/{self.name}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
            df.write.parquet(path)
        else:
            df.write.format("noop").mode("overwrite").save()
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, schema: str, after: int = -2, before: int | None = None) -> DataFrame:
        """The rows of all complete batches in between, with their ``batch_id``."""
        paths = [p for k, p in self.batches().items() if k > after and (before is None or k < before)]
        if not paths:
            return self.spark.createDataFrame([], f"{schema}, batch_id bigint")
        found = self.spark.read.schema(f"{schema}, batch_id bigint, attempt string")
        return found.option("basePath", f"{self.root}/{self.name}").parquet(*paths).drop("attempt")


def deduplicated(events: DataFrame) -> DataFrame:
    """The stream with redelivered copies dropped, across batches and restarts."""
    return events.dropDuplicates(["event_id"])


def run_available(stream_writer, checkpoint: str) -> None:
    """Processes everything available now, then stops; a later call with the
    same checkpoint resumes after the last committed batch."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# -- validation ---------------------------------------------------------------

def validate_stream(events: DataFrame, root: str) -> None:
    """Validates arriving events once each; verdicts, valid events and the
    quarantine (rejects with their reason) are written per batch."""
    spark = events.sparkSession
    verdicts, valid_out, quarantine = (BatchStore(spark, root, name) for name in ("verdicts", "valid", "quarantine"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        checked = fb.with_reason(batch).persist()
        verdicts.write(checked.select("event_id", F.col("reason").isNull().alias("valid"), "reason"), batch_id)
        valid_out.write(checked.filter(F.col("reason").isNull()).drop("reason"), batch_id)
        quarantine.write(checked.filter(F.col("reason").isNotNull()), batch_id)
        checked.unpersist()

    run_available(deduplicated(events).writeStream.foreachBatch(per_batch), f"{root}/_checkpoint")


def read_verdicts(spark: SparkSession, root: str) -> DataFrame:
    return BatchStore(spark, root, "verdicts").read("event_id bigint, valid boolean, reason string").drop("batch_id")


# -- reaction state and counters ----------------------------------------------

def batch_deltas(before: DataFrame, after: DataFrame, valid: DataFrame) -> DataFrame:
    """Per-article counter changes of one batch: its click events, and like
    and hate counts of the pairs whose reaction changed (a like turned into a
    hate is -1 like, +1 hate)."""
    def flag(col, value):
        return F.coalesce(F.col(col) == value, F.lit(False)).cast("int")

    moved = after.select("user_id", "news_id", F.col("react").alias("new")).join(
        before.select("user_id", "news_id", F.col("react").alias("old")), fb.PAIR, "left"
    ).filter(~F.col("old").eqNullSafe(F.col("new")))
    reactions = moved.groupBy("news_id").agg(
        F.sum(flag("new", "like") - flag("old", "like")).alias("likes"),
        F.sum(flag("new", "hate") - flag("old", "hate")).alias("hates"),
    )
    clicks = valid.filter(F.col("action") == "click").groupBy("news_id").agg(F.count(F.lit(1)).alias("clicks"))
    return clicks.join(reactions, "news_id", "full").select(
        "news_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("clicks", "likes", "hates")],
    )


_STATE = f"user_id bigint, news_id bigint, react string, {fb.STATE_KEY} decimal(38,0)"
_DELTAS = "news_id bigint, clicks bigint, likes bigint, hates bigint"


class FeedbackStateJob:
    """Keeps reaction state, article counters, the top-popular list and,
    optionally, every user's feed current as feedback arrives.

    What a micro-batch writes follows the batch: the new state of the pairs it
    touched and its counter changes.  Current state is the latest base with the
    changes of later batches; every ``compact_every`` batches it becomes a new
    base.  A batch counts once both of its tables are complete, and a replayed
    batch finds them there, so nothing is added twice and nothing is lost,
    wherever the job is stopped.

    Counts are kept for every article id that feedback names.  The stored
    clicks of ``news`` are added when counters are read, so articles that are
    ingested later have all their clicks from the first one on."""

    def __init__(self, spark: SparkSession, root: str, news: DataFrame, interactions: DataFrame,
                 users: DataFrame | None = None, feed_builder=None, refit_every: int = 1,
                 compact_every: int = 20):
        self.spark = spark
        self.root = root
        self.news = news
        self.interactions = interactions
        self.users = users
        self.feed_builder = feed_builder
        self.refit_every = max(1, refit_every)
        self.compact_every = max(1, compact_every)
        self.base_state, self.base_totals, self.changes, self.deltas, self.top, self.quarantine, self.feeds = (
            BatchStore(spark, root, name) for name in (
                "base_state", "base_totals", "changes", "deltas", "top_popular", "quarantine", "feed"))

    def _base(self, before: int | None = None) -> int:
        """The batch up to which the latest complete base goes; -1 is the stored state."""
        both = self.base_state.batches().keys() & self.base_totals.batches().keys()
        return max(k for k in both if before is None or k < before)

    def _state(self, before: int | None = None) -> DataFrame:
        """Current state of every pair, or that before a batch."""
        base = self._base(before)
        rows = self.base_state.read(_STATE, base - 1, base + 1).union(self.changes.read(_STATE, base, before))
        return fb.latest_state(rows)

    def _totals(self) -> DataFrame:
        """Clicks, likes and hates of every article id that feedback or the stored state names."""
        base = self._base()
        rows = self.base_totals.read(_DELTAS, base - 1, base + 1).union(self.deltas.read(_DELTAS, base))
        return rows.groupBy("news_id").agg(*[F.sum(c).alias(c) for c in ("clicks", "likes", "hates")])

    def _counters(self) -> DataFrame:
        stored = self.news.select("news_id", F.col("click_count").alias("stored"))
        clicks, likes, hates = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("clicks", "likes", "hates"))
        return stored.join(self._totals(), "news_id", "left").select(
            "news_id", (F.coalesce("stored", F.lit(0)) + clicks).cast("bigint").alias("click_count"),
            likes.alias("like_count"), hates.alias("hate_count"))

    # -- one micro-batch -----------------------------------------------------------
    def per_batch(self, batch: DataFrame, batch_id: int) -> None:
        checked = fb.with_reason(batch).persist()
        self.apply(checked, batch_id)
        checked.unpersist()

    def apply(self, checked: DataFrame, batch_id: int) -> None:
        """Applies distinct events that carry the ``reason`` why they are rejected.
        They are read several times, so the caller should keep them."""
        self.quarantine.write(checked.filter(F.col("reason").isNotNull()), batch_id)
        valid = checked.filter(F.col("reason").isNull()).drop("reason")
        if batch_id not in self.deltas.batches():
            before = self._state(batch_id).join(valid.select(*fb.PAIR).distinct(), fb.PAIR, "left_semi").persist()
            merged = self.changes.write(fb.merge_state(before, valid), batch_id)
            self.deltas.write(batch_deltas(before, merged, valid), batch_id)
            before.unpersist()
        if batch_id - self._base() >= self.compact_every:
            self.base_state.write(self._state(), batch_id)
            self.base_totals.write(self._totals(), batch_id)
        self.top.write(self.final_top(), batch_id)
        if self.feed_builder is not None:
            self._refresh_feed(batch_id)

    def _refresh_feed(self, batch_id: int) -> None:
        refit = batch_id % self.refit_every == 0
        news_now = self.news.drop("click_count").join(
            self._counters().select("news_id", "click_count"), "news_id", "left"
        )
        feed = self.feed_builder(
            self.users, news_now, self.final_state(), f"{self.root}/feed_work/batch_id={batch_id}",
            refit, f"{self.root}/feed_work/als_batch_id={batch_id - batch_id % self.refit_every}",
        )
        self.feeds.write(feed, batch_id)

    def start(self) -> None:
        """Makes the stored state the first base, unless the folder has one."""
        self.base_state.write(fb.state_table(self.interactions), -1)
        self.base_totals.write(fb.reaction_tallies(self.interactions).select(
            "news_id", F.lit(0).cast("bigint").alias("clicks"), F.col("like_count").alias("likes"),
            F.col("hate_count").alias("hates")), -1)

    def run(self, events: DataFrame) -> None:
        self.start()
        run_available(deduplicated(events).writeStream.foreachBatch(self.per_batch), f"{self.root}/_checkpoint")

    # -- results -------------------------------------------------------------------
    def last_batch(self) -> int | None:
        return max(self.deltas.batches(), default=None)

    def changed_pairs(self, batch_id: int) -> int:
        """Pairs of user and article whose reaction a batch added or changed."""
        before = self._state(batch_id).select(*fb.PAIR, F.col("react").alias("old"), F.lit(True).alias("known"))
        after = self.changes.read(_STATE, batch_id - 1, batch_id + 1).join(before, fb.PAIR, "left")
        return after.filter(F.col("known").isNull() | ~F.col("old").eqNullSafe(F.col("react"))).count()

    def final_state(self) -> DataFrame:
        return self._state().drop(fb.STATE_KEY)

    def final_counters(self) -> DataFrame:
        return self._counters()

    def final_top(self) -> DataFrame:
        scores = self._counters().select(
            "news_id",
            (0.5 * F.col("click_count") + 0.5 * F.col("like_count")).cast("double").alias("popularity"),
        )
        return popularity.top_popular(scores)

    def final_feed(self) -> DataFrame:
        """The feed after the last batch."""
        feeds = self.feeds.batches()
        if not feeds:
            raise RuntimeError("no feedback has been processed yet")
        return self.spark.read.parquet(feeds[max(feeds)])


# -- hourly activity ------------------------------------------------------------

def hourly_activity_stream(events: DataFrame, root: str) -> None:
    """Valid events per hour of event time, article and action, kept by
    Spark's windowed aggregation in update mode without a watermark, so late
    events update their own window however late they come.  Each batch's
    updated counts are written under its batch id."""
    valid = fb.with_reason(deduplicated(events)).filter(
        F.col("reason").isNull() & F.col("ts").isNotNull()
    )
    counts = valid.groupBy(F.window(F.col("ts").cast("timestamp"), "1 hour"), "news_id", "action").agg(
        F.count(F.lit(1)).alias("events")
    ).select(F.col("window.start").alias("window_start"), "news_id", "action", "events")
    updates = BatchStore(events.sparkSession, root, "updates")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        updates.write(batch, batch_id)

    run_available(counts.writeStream.outputMode("update").foreachBatch(per_batch), f"{root}/_checkpoint")


def read_hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    """The latest count of every (hour, article, action) over all batches."""
    updates = BatchStore(spark, root, "updates").read(
        "window_start timestamp, news_id bigint, action string, events bigint")
    return updates.groupBy("window_start", "news_id", "action").agg(
        F.max_by("events", "batch_id").cast("bigint").alias("events")
    )
