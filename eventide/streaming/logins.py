"""Alerts on failed logins, as the logins stream in."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from eventide.plans.sequences import FAIL, LOGIN_ALERT, LOGIN_STATES, LOGIN_TRANSITIONS
from eventide.streaming.keyed import Step, in_time_order


def _timed(logins: DataFrame) -> DataFrame:
    return logins.withColumn("time", F.timestamp_millis("ts_ms"))


def login_fail_stream(logins: DataFrame, delay: str = "30 seconds") -> DataFrame:
    """Three adjacent failed logins by one user, as ``login_fail_alerts`` reports them."""

    def step(memory: tuple | None, login: Row, now: int) -> Step:
        if login["event_type"] != FAIL:
            return Step()
        last = (login["seq"], login["ts_ms"])
        if memory is None:
            return Step((None, None, *last))
        first, second = memory[:2], memory[2:]
        return Step((*second, *last), ((*first, second[1], last[1]),) if first[0] is not None else ())

    return in_time_order(
        _timed(logins), "user_id", "time", ["seq"], ["seq", "event_type", "ts_ms"], step, "first_seq long, first_ts_ms long, last_seq long, last_ts_ms long",
        "first_seq long, first_ts_ms long, second_ts_ms long, third_ts_ms long", delay,
    )


def login_machine_stream(
    logins: DataFrame, transitions: Mapping[tuple[str, str], str] = LOGIN_TRANSITIONS, alerts: Collection[tuple[str, str]] = (LOGIN_ALERT,),
    initial: str = LOGIN_STATES[0], delay: str = "30 seconds",
) -> DataFrame:
    """Each user's logins through a state machine; ``user_id, seq, ts_ms`` of every alert.

    ``transitions`` gives the next state for a state and an event, ``initial`` if it has none.
    """

    def step(memory: tuple | None, login: Row, now: int) -> Step:
        at = (memory[0] if memory else initial, login["event_type"])
        state = transitions.get(at, initial)
        return Step((state,) if state != initial else None, ((login["seq"], login["ts_ms"]),) if at in alerts else ())

    return in_time_order(_timed(logins), "user_id", "time", ["seq"], ["seq", "event_type", "ts_ms"], step, "state string", "seq long, ts_ms long", delay)
