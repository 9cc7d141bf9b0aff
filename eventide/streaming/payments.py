"""Payments reported by the shop's apps, matched with the providers' notices as both stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from eventide.streaming.keyed import Step, in_time_order

OUTPUT = "status string, app_ts_ms long, provider_ts_ms long, provider_status string"


def payment_stream(app: DataFrame, provider: DataFrame, wait_ms: int = 5_000, delay: str = "10 seconds") -> DataFrame:
    """Every report and notice once: matched, ``app_only`` or ``provider_only``, as in ``reconcile_payments``.

    A report waits ``wait_ms`` of event time for its notice. The oldest one that waits takes
    the next notice. Rows more than ``delay`` late are settled as soon as they come, with
    what still waits.
    """
    reports = app.select("order_id", "channel", F.lit(None).cast("string").alias("status"), "ts_ms", F.lit(0).alias("side"))
    both = reports.unionByName(provider.select("order_id", "channel", "status", "ts_ms", F.lit(1).alias("side")))

    def step(memory: tuple | None, row: Row | None, now: int) -> Step:
        waiting = [int(t) for t in memory[0].split()] if memory else []
        found = [("app_only", t, None, None) for t in waiting if (t + wait_ms) * 1000 < now or row is None and (t + wait_ms) * 1000 <= now]
        waiting = waiting[len(found) :]
        if row and row["side"] == 0:
            waiting = sorted([*waiting, row["ts_ms"]])
        elif row and waiting and waiting[0] <= row["ts_ms"]:
            found.append(("matched", waiting.pop(0), row["ts_ms"], row["status"]))
        elif row:
            found.append(("provider_only", None, row["ts_ms"], row["status"]))
        if not waiting:
            return Step(None, tuple(found))
        return Step((" ".join(map(str, waiting)),), tuple(found), (waiting[0] + wait_ms) * 1000)

    timed = both.withColumn("time", F.timestamp_millis("ts_ms"))
    columns = ["ts_ms", "side", "status", "channel"]
    return in_time_order(timed, "order_id", "time", columns[1:], columns, step, "waiting string", OUTPUT, delay, repeats=True)
