"""Folding the feedback log into reaction state and article counters.

Every event is a candidate reaction for its (user, article) pair, and so is
the stored row.  The current reaction is the maximum candidate by
``(priority, is_event, received_at, event_id)``: a like or hate overwrites
anything and the latest wins, a click only inserts 'click' or upgrades
'none'.  A maximum ignores input order and duplicates, so the same aggregate
serves batch runs, incremental upserts and every micro-batch of a stream, and
Spark computes it as a hash aggregate with map-side partial aggregation, so a
viral article or a busy account never lands whole in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedrank.functions.reactions import is_react, react_priority, rejection_reason

STATE_KEY = "state_key"
PAIR = ["user_id", "news_id"]


def with_reason(feedback: DataFrame) -> DataFrame:
    """Adds ``reason``: NULL for a valid event, else why it is rejected."""
    return feedback.withColumn(
        "reason", rejection_reason(F.col("user_id"), F.col("news_id"), F.col("action"))
    )


def validate_feedback(feedback: DataFrame) -> DataFrame:
    """``(event_id, valid, reason)``, one row per distinct event id.

    Redelivered copies are identical, so the verdict is computed per row and
    the narrow three-column result is deduplicated (one shuffle)."""
    checked = with_reason(feedback).select(
        "event_id", F.col("reason").isNull().alias("valid"), "reason"
    )
    return checked.distinct()


def split_feedback(feedback: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)`` events, each event id once; rejected rows carry ``reason``."""
    checked = dedupe_feedback(with_reason(feedback))
    valid = checked.filter(F.col("reason").isNull()).drop("reason")
    rejected = checked.filter(F.col("reason").isNotNull())
    return valid, rejected


def valid_events(feedback: DataFrame, actions: tuple[str, ...] | None = None,
                 dedupe: bool = True, columns: list[str] | None = None) -> DataFrame:
    """Valid events, optionally only some actions and only ``columns`` (with
    ``event_id``).

    Copies of an event are identical, so dropping repeated rows of the
    projected columns still keeps each event once, and the scan reads only
    those columns.  ``dedupe=False`` skips that shuffle for consumers that
    are idempotent under repeats (maxima, distinct counts)."""
    events = with_reason(feedback).filter(F.col("reason").isNull()).drop("reason")
    if actions is not None:
        events = events.filter(F.col("action").isin(*actions))
    if columns is not None:
        events = events.select("event_id", *[c for c in columns if c != "event_id"])
    return dedupe_feedback(events) if dedupe else events


def dedupe_feedback(feedback: DataFrame) -> DataFrame:
    """One row per event id, all columns unchanged, nothing else filtered.

    Redelivered copies repeat the whole row, so dropping repeated rows is
    dropping repeated event ids; as a distinct over the row it plans as a
    hash aggregate (the columns are grouping keys), where keeping the first
    row per id would need a sort-based aggregate over the whole log."""
    return feedback.distinct()


# The fold key packs (priority, is_event, received_at, event_id, reaction)
# into one unsigned integer below 2**124, held as decimal(38, 0) so that the
# fold is a plain hash aggregate (a max over a fixed-width value) rather than
# a sort-based one.  From the high bits down:
#   3 bits   priority * 2 + is_event
#   54 bits  microseconds since the epoch + 2**53 (0 for a stored row)
#   64 bits  event_id + 2**63 (0 for a stored row)
#   3 bits   reaction code: none 0, click 1, like 2, hate 3, any other stored value 4
REACT_CODES = {"none": 0, "click": 1, "like": 2, "hate": 3}
OTHER_CODE = 4
_KEY_TYPE = "decimal(38,0)"
_RANK_UNIT = Decimal(2 ** 121)
_TIME_UNIT = Decimal(2 ** 67)
_TIME_OFFSET = 2 ** 53
_ID_OFFSET = Decimal(2 ** 63)


def _react_code(react: Column) -> Column:
    code = F.lit(OTHER_CODE)
    for value, number in REACT_CODES.items():
        code = F.when(react == value, F.lit(number)).otherwise(code)
    return code


def _fold_key(priority: Column, is_event: int, micros: Column, event_id: Column, code: Column) -> Column:
    rank = (priority * 2 + F.lit(is_event)).cast(_KEY_TYPE)
    return (
        rank * F.lit(_RANK_UNIT)
        + micros.cast(_KEY_TYPE) * F.lit(_TIME_UNIT)
        + event_id.cast(_KEY_TYPE) * F.lit(Decimal(8))
        + code.cast(_KEY_TYPE)
    )


def _key_code(key: Column) -> Column:
    return (key % F.lit(Decimal(8))).cast("int")


def _decoded_react(key: Column) -> Column:
    """The reaction of a fold key, NULL for an odd one.  Keys are wide decimals, so
    the code is taken out once instead of being compared with every reaction."""
    return F.get(F.array(*map(F.lit, REACT_CODES)), _key_code(key))


def _stored_candidates(interactions: DataFrame, priority: Column | None = None) -> DataFrame:
    """Stored rows as candidates; a row that already carries its fold key
    (a state table written by :func:`merge_state`) keeps it."""
    if STATE_KEY in interactions.columns:
        return interactions.select("user_id", "news_id", "react", STATE_KEY)
    priority = react_priority(F.col("react")) if priority is None else priority
    key = _fold_key(priority, 0, F.lit(0), F.lit(0), _react_code(F.col("react")))
    return interactions.select("user_id", "news_id", "react", key.alias(STATE_KEY))


def _event_candidates(events: DataFrame) -> DataFrame:
    micros = F.unix_micros(F.col("received_at").cast("timestamp")) + F.lit(_TIME_OFFSET)
    event_id = F.col("event_id").cast(_KEY_TYPE) + F.lit(_ID_OFFSET)
    key = _fold_key(react_priority(F.col("action")), 1, micros, event_id, _react_code(F.col("action")))
    return events.select("user_id", "news_id", key.alias(STATE_KEY))


def _fold(stored: DataFrame, events: DataFrame) -> DataFrame:
    """``(user_id, news_id, react, state_key)``: the greatest candidate per pair.

    Only a stored value outside the four known reactions needs its text
    back: the result, already hash-partitioned by the pair, is left-joined to
    the stored rows holding such values (so only those few rows move), and
    every other row decodes its reaction from the key."""
    best = (
        stored.select(*PAIR, STATE_KEY)
        .unionByName(_event_candidates(events))
        .groupBy(*PAIR)
        .agg(F.max(STATE_KEY).alias(STATE_KEY))
    )
    return _with_react(best, _odd_rows(stored))


def _odd_rows(stored: DataFrame) -> DataFrame:
    """The stored rows whose reaction isn't in their fold key."""
    return stored.filter(_react_code(F.col("react")) == OTHER_CODE).select(
        *PAIR, F.col("react").alias("stored_react"))


def _with_react(best: DataFrame, odd_rows: DataFrame) -> DataFrame:
    return best.join(odd_rows, PAIR, "left").select(
        *PAIR, F.coalesce(_decoded_react(F.col(STATE_KEY)), "stored_react").alias("react"), STATE_KEY)


def latest_state(rows: DataFrame) -> DataFrame:
    """The greatest row per pair of a state table that holds some pairs several
    times, as one with later changes added to it does.

    Reactions are read from the fold keys: keeping the text beside the greatest
    key would sort the whole table."""
    best = rows.groupBy(*PAIR).agg(F.max(STATE_KEY).alias(STATE_KEY))
    return _with_react(best, _odd_rows(rows).distinct())


def state_table(interactions: DataFrame) -> DataFrame:
    """Stored rows as a state table carrying their fold key."""
    return _stored_candidates(interactions).select(*PAIR, "react", STATE_KEY)


def merge_state(interactions: DataFrame, events: DataFrame) -> DataFrame:
    """New state with its fold key: ``(user_id, news_id, react, state_key)``.

    ``events`` must already be valid; repeats are harmless.  Feeding the
    result back in as ``interactions`` continues the fold exactly, which is
    how the streaming jobs carry state between micro-batches."""
    return _fold(_stored_candidates(interactions), events)


def merge_interactions(interactions: DataFrame, feedback: DataFrame) -> DataFrame:
    """All valid events folded into the stored state: ``(user_id, news_id, react)``."""
    events = valid_events(feedback, dedupe=False)
    return merge_state(interactions, events).drop(STATE_KEY)


def upsert_reactions(interactions: DataFrame, feedback: DataFrame) -> DataFrame:
    """Valid like and hate events only: insert or overwrite, the latest wins.
    Every stored value ranks below any event, so it stays only without one."""
    events = valid_events(feedback, actions=("like", "hate"), dedupe=False)
    stored = _stored_candidates(interactions.select(*PAIR, "react"), priority=F.lit(0))
    return _fold(stored, events).drop(STATE_KEY)


def record_clicks(interactions: DataFrame, feedback: DataFrame) -> DataFrame:
    """Valid click events only: insert 'click' or upgrade 'none', nothing else."""
    events = valid_events(feedback, actions=("click",), dedupe=False)
    return merge_state(interactions, events).drop(STATE_KEY)


def click_events_per_article(feedback: DataFrame) -> DataFrame:
    """``(news_id, new_clicks)``: distinct valid click events per article.

    Counting distinct event ids lets Spark plan a two-level aggregate (by
    article and event id, then by article), so redelivered copies count once
    and the viral article is pre-aggregated on every map task."""
    clicks = valid_events(feedback, actions=("click",), dedupe=False)
    return clicks.groupBy("news_id").agg(F.count_distinct("event_id").alias("new_clicks"))


def click_totals(news: DataFrame, feedback: DataFrame) -> DataFrame:
    """``(news_id, new_clicks, click_count)`` for every news row."""
    counts = click_events_per_article(feedback)
    return (
        news.select("news_id", F.coalesce("click_count", F.lit(0)).alias("stored"))
        .join(counts, "news_id", "left")
        .select(
            "news_id",
            F.coalesce("new_clicks", F.lit(0)).cast("bigint").alias("new_clicks"),
            (F.col("stored") + F.coalesce("new_clicks", F.lit(0))).cast("bigint").alias("click_count"),
        )
    )


def reaction_tallies(interactions: DataFrame) -> DataFrame:
    """``(news_id, like_count, hate_count)`` for articles with any state row."""
    return interactions.groupBy("news_id").agg(
        F.count_if(is_react(F.col("react"), "like")).alias("like_count"),
        F.count_if(is_react(F.col("react"), "hate")).alias("hate_count"),
    )


def reaction_counts(news: DataFrame, interactions: DataFrame) -> DataFrame:
    """Users currently liking and hating each news row; 0 when there are none."""
    return (
        news.select("news_id")
        .join(reaction_tallies(interactions), "news_id", "left")
        .select(
            "news_id",
            F.coalesce("like_count", F.lit(0)).cast("bigint").alias("like_count"),
            F.coalesce("hate_count", F.lit(0)).cast("bigint").alias("hate_count"),
        )
    )


def article_counters(news: DataFrame, state: DataFrame, feedback: DataFrame) -> DataFrame:
    """New click totals plus like and hate counts from the new state."""
    clicks = click_totals(news, feedback).select("news_id", "click_count")
    return clicks.join(reaction_counts(news, state), "news_id", "left").select(
        "news_id", "click_count", "like_count", "hate_count"
    )


def interaction_changes(interactions: DataFrame, feedback: DataFrame) -> DataFrame:
    """Pairs whose react the feedback log changes or inserts.

    ``(user_id, news_id, inserted, old_react, new_react)``; pairs that end
    unchanged are absent even if events touched them."""
    new_state = merge_interactions(interactions, feedback).withColumnRenamed("react", "new_react")
    stored = interactions.select(*PAIR, F.col("react").alias("old_react"), F.lit(True).alias("stored"))
    joined = new_state.join(stored, PAIR, "left")
    return joined.filter(
        F.col("stored").isNull() | ~F.col("old_react").eqNullSafe(F.col("new_react"))
    ).select(
        *PAIR,
        F.col("stored").isNull().alias("inserted"),
        "old_react",
        "new_react",
    )


def apply_changes(interactions: DataFrame, changes: DataFrame) -> DataFrame:
    """Upserts a change set into a state table: untouched rows plus new values."""
    kept = interactions.join(changes.select(*PAIR), PAIR, "left_anti")
    return kept.select(*PAIR, "react").unionByName(
        changes.select(*PAIR, F.col("new_react").alias("react"))
    )


def reaction_flips(feedback: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """``(news_id, like_to_hate, hate_to_like)``: switches between consecutive
    like and hate events of the same user and article, in arrival order.

    The sequence of a pair is cut into time buckets: flips inside a bucket
    come from a window over ``(pair, bucket)``, flips across buckets from the
    last reaction of one non-empty bucket and the first of the next.  A pair
    with a huge history is therefore spread over many tasks instead of one."""
    ev = valid_events(feedback, actions=("like", "hate"), columns=[*PAIR, "received_at", "action"]).select(
        *PAIR, "received_at", "event_id", "action",
        F.floor(F.unix_micros(F.col("received_at").cast("timestamp")) / (bucket_seconds * 1_000_000)).alias("bucket"),
    )
    order = F.struct(F.col("received_at").cast("timestamp"), F.col("event_id"))
    w = Window.partitionBy(*PAIR, "bucket").orderBy("received_at", "event_id")
    prev = F.lag("action").over(w)
    inner = ev.withColumn("prev", prev).groupBy(*PAIR, "bucket").agg(
        F.count_if((F.col("prev") == "like") & (F.col("action") == "hate")).alias("lh"),
        F.count_if((F.col("prev") == "hate") & (F.col("action") == "like")).alias("hl"),
        F.min_by("action", order).alias("first"),
        F.max_by("action", order).alias("last"),
    )
    wb = Window.partitionBy(*PAIR).orderBy("bucket")
    across = inner.withColumn("prev_last", F.lag("last").over(wb))
    per_bucket = across.select(
        "news_id",
        (F.col("lh") + F.when((F.col("prev_last") == "like") & (F.col("first") == "hate"), 1).otherwise(0)).alias("lh"),
        (F.col("hl") + F.when((F.col("prev_last") == "hate") & (F.col("first") == "like"), 1).otherwise(0)).alias("hl"),
    )
    return (
        per_bucket.groupBy("news_id")
        .agg(F.sum("lh").cast("bigint").alias("like_to_hate"), F.sum("hl").cast("bigint").alias("hate_to_like"))
        .filter((F.col("like_to_hate") > 0) | (F.col("hate_to_like") > 0))
    )
