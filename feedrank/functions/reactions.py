"""Feedback validation, reaction priorities and ratings as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three actions a feedback event may carry, matched exactly (no trimming, no case folding).
EVENT_ACTIONS = ("click", "like", "hate")
# The four reaction values the stored state is meant to hold; 'none' means seen without a reaction.
STORED_REACTS = ("like", "hate", "click", "none")
# Ratings handed to collaborative filtering; any other stored value rates 0.0.
RATING_BY_REACT = {"like": 1.0, "hate": -1.0, "click": 0.5}

# Priority of a candidate reaction when stored state and events are folded:
# 'none' 0, 'click' 1, any other stored value 2, 'like' or 'hate' 3.
PRIORITY_NONE, PRIORITY_CLICK, PRIORITY_OTHER, PRIORITY_REACTION = 0, 1, 2, 3


def rejection_reason(user_id: Column, news_id: Column, action: Column) -> Column:
    """NULL for a valid event, else the first failing check."""
    return (
        F.when(user_id.isNull(), F.lit("missing_user"))
        .when(news_id.isNull() | (news_id < 0), F.lit("bad_news_id"))
        .when(action.isNull() | ~action.isin(*EVENT_ACTIONS), F.lit("bad_action"))
    )


def react_priority(react: Column) -> Column:
    """Priority of a stored or incoming reaction value."""
    return (
        F.when(react.isin("like", "hate"), F.lit(PRIORITY_REACTION))
        .when(react == "click", F.lit(PRIORITY_CLICK))
        .when(react == "none", F.lit(PRIORITY_NONE))
        .otherwise(F.lit(PRIORITY_OTHER))
    )


def rating(react: Column) -> Column:
    """like 1.0, hate -1.0, click 0.5, anything else (NULL too) 0.0, as float."""
    expr = F.lit(0.0)
    for value, score in RATING_BY_REACT.items():
        expr = F.when(react == value, F.lit(score)).otherwise(expr)
    return expr.cast("float")


def is_react(react: Column, value: str) -> Column:
    """True when ``react`` is exactly ``value``; NULL-safe, never NULL."""
    return F.coalesce(react == value, F.lit(False))
