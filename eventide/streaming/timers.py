"""Timers and expiring state for each user, as clicks stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from eventide.streaming.keyed import Step, in_time_order


def follow_up_stream(clicks: DataFrame, time: str, wait_ms: int = 10_000, delay: str = "30 seconds") -> DataFrame:
    """``user_id, kind, at, seq``: each click, and a follow-up ``wait_ms`` later, one for clicks at the same time.

    ``time`` is the column of timestamps that counts: event time or arrival.
    """

    def step(memory: tuple | None, click: Row | None, now: int) -> Step:
        waiting = [int(t) for t in memory[0].split()] if memory else []
        if click is None:
            found = (("timer", now, None),)
            waiting = waiting[1:]
        else:
            found = (("arrival", now, click["seq"]),)
            if now + wait_ms * 1000 not in waiting[-1:]:
                waiting.append(now + wait_ms * 1000)
        return Step((" ".join(map(str, waiting)),), found, waiting[0]) if waiting else Step(None, found)

    found = in_time_order(clicks, "user_id", time, ["seq"], ["seq"], step, "waiting string", "kind string, at long, seq long", delay)
    return found.withColumn("at", F.timestamp_micros("at"))


def periodic_views_stream(clicks: DataFrame, period_ms: int = 10_000, delay: str = "30 seconds") -> DataFrame:
    """``user_id, tick_ms, pv``: every ``period_ms`` from a user's first click, the views so far, also of idle users."""

    def step(memory: tuple | None, click: Row | None, now: int) -> Step:
        views, tick = memory or (0, now + period_ms * 1000)
        if click is not None:
            return Step((views + 1, tick), (), tick)
        tick += period_ms * 1000
        return Step((views, tick), ((now // 1000, views),), tick)

    timed = clicks.withColumn("time", F.timestamp_millis("ts_ms"))
    return in_time_order(timed, "user_id", "time", ["seq"], ["seq"], step, "views long, tick long", "tick_ms long, pv long", delay)


def expiring_count_stream(clicks: DataFrame, keep_seconds: int = 3600, delay: str = "0 seconds") -> DataFrame:
    """``user_id, seq, cnt``: each user's running count by arrival; ``keep_seconds`` after the last click its state is gone."""
    keep = keep_seconds * 1_000_000

    def step(memory: tuple | None, click: Row | None, now: int) -> Step:
        if click is None:
            return Step()
        count = memory[0] + 1 if memory and now < memory[1] else 1
        return Step((count, now + keep), ((click["seq"], count),), now + keep)

    return in_time_order(clicks, "user_id", "arrival_ts", ["seq"], ["seq"], step, "count long, until long", "seq long, cnt long", delay)
