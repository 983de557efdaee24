"""The reaction fold equals replaying the events one by one, in arrival
order, through the reaction state machine."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedrank.operators import feedback

STORED = st.sampled_from(["like", "hate", "click", "none", None, "", "LIKE", "dislike"])
ACTIONS = st.sampled_from(["click", "like", "hate"])
EVENT_IDS = st.sampled_from([-(2 ** 63), -5, 0, 1, 2, 3, 7, 2 ** 40, 2 ** 63 - 1])
TIMES = st.sampled_from([
    dt.datetime(1969, 12, 31, 23, 59, 59), dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 1, 0, 0, 1),
    dt.datetime(2026, 6, 1, 12), dt.datetime(2099, 1, 1),
])
PAIRS = st.tuples(st.integers(1, 3), st.integers(1, 3))


def replay(stored: dict, events: list) -> dict:
    state = dict(stored)
    for _, _, pair, action in sorted(events, key=lambda e: (e[0], e[1])):
        if action in ("like", "hate"):
            state[pair] = action
        elif pair not in state or state[pair] == "none":
            state[pair] = "click"
    return state


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored=st.dictionaries(PAIRS, STORED, max_size=6),
       events=st.lists(st.tuples(TIMES, EVENT_IDS, PAIRS, ACTIONS), max_size=12,
                       unique_by=lambda e: e[1]))
def test_fold_equals_replay(spark, stored, events):
    # made-up state and events for the test
    state_df = spark.createDataFrame(
        [(u, n, r) for (u, n), r in stored.items()], "user_id long, news_id long, react string")
    log = spark.createDataFrame(
        [(eid, ts, u, n, a) for ts, eid, (u, n), a in events],
        "event_id long, received_at timestamp, user_id long, news_id long, action string")
    got = {(r.user_id, r.news_id): r.react for r in feedback.merge_interactions(state_df, log).collect()}
    assert got == replay(stored, events)
