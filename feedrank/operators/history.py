"""Every reaction with the time it held, so that past states can be restored."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrank.functions.reactions import react_priority
from feedrank.operators.feedback import PAIR, valid_events

PART = [*PAIR, "hour"]


def _changes(interactions: DataFrame, feedback: DataFrame) -> DataFrame:
    """``(user_id, news_id, hour, since, event_id, react)``: the stored rows, and
    the events that gave their pair another reaction.

    The reaction after an event is that of the greatest candidate so far, by
    priority and then arrival.  Events are ordered within an hour, after the
    greatest candidate of all earlier hours, so a pair with a long history is
    spread over many tasks."""
    stored = interactions.select(
        *PAIR, F.lit(None).cast("timestamp").alias("since"), F.lit(None).cast("bigint").alias("event_id"), "react")
    events = valid_events(feedback, columns=[*PAIR, "received_at", "action"]).select(
        *PAIR, F.col("received_at").cast("timestamp").alias("since"), "event_id", F.col("action").alias("react"))
    # NULL sorts first: a stored row comes before all events and loses to those of its priority
    rows = stored.union(events).withColumn("hour", F.floor(F.unix_seconds("since") / 3600)).withColumn(
        "best", F.struct(react_priority(F.col("react")).alias("priority"), "since", "event_id", "react"))
    earlier = Window.partitionBy(*PAIR).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*PART).agg(F.max("best").alias("best")).withColumn(
        "best", F.max("best").over(earlier)).filter(F.col("best").isNotNull()).withColumn("carried", F.lit(True))
    order = Window.partitionBy(*PART).orderBy(F.desc("carried"), "since", "event_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = rows.withColumn("carried", F.lit(False)).unionByName(carried, allowMissingColumns=True).withColumn(
        "state", F.max("best").over(so_far)).withColumn("last", F.lag("state").over(order))
    changed = F.col("last").isNull() | ~F.col("last.react").eqNullSafe(F.col("state.react"))
    return states.filter(~F.col("carried") & changed).select(*PART, "since", "event_id", "state.react")


def reaction_history(interactions: DataFrame, feedback: DataFrame) -> DataFrame:
    """``(user_id, news_id, version, react, since, until)``: the values each
    pair held in turn.  ``since`` is NULL for a stored row, ``until`` for the
    current value."""
    changes = _changes(interactions, feedback)
    hours = Window.partitionBy(*PAIR).orderBy("hour")
    spans = changes.groupBy(*PART).agg(F.count(F.lit(1)).alias("n"), F.min("since").alias("first")).select(
        *(F.col(c).alias(f"span_{c}") for c in PART),
        F.coalesce(F.sum("n").over(hours.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.lead("first").over(hours).alias("next"))
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"span_{c}")) for c in PART))
    order = Window.partitionBy(*PART).orderBy("since", "event_id")
    return changes.join(spans, same).select(
        *PAIR, (F.col("before") + F.row_number().over(order)).cast("int").alias("version"), "react", "since",
        F.coalesce(F.lead("since").over(order), F.col("next")).alias("until"))


def state_as_of(history: DataFrame, when: datetime) -> DataFrame:
    """``(user_id, news_id, react)`` as it was at ``when``."""
    began = F.col("since").isNull() | (F.col("since") <= F.lit(when))
    return history.filter(began & (F.col("until").isNull() | (F.col("until") > F.lit(when)))).select(*PAIR, "react")
