"""Behaviour rules that may change while user actions stream in."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.plans.joins import match_rules
from eventide.streaming.keyed import Step, in_time_order, start_table


def _with_previous(memory: tuple | None, action: Row, now: int) -> Step:
    last = (action["seq"], action["action"])
    return Step(last, ((action["seq"], action["ts_ms"], *memory, action["action"]),) if memory else ())


def start_rule_alerts(
    actions: DataFrame, read_rules: Callable[[], DataFrame], folder: str, delay: str = "30 seconds", trigger: dict | None = None
) -> StreamingQuery:
    """Alert when a user's last two actions are those of the rule in force, as ``broadcast_rule_match`` does.

    ``read_rules`` is called for every micro-batch. A rule that is added later takes effect
    from its start time, or from the actions that are not yet settled if that has passed.
    """

    def write(pairs: DataFrame, batch_id: int) -> None:
        match_rules(pairs, read_rules()).write.mode("overwrite").parquet(f"{folder}/alerts/batch={batch_id}")

    pairs = in_time_order(
        actions.withColumn("time", F.timestamp_millis("ts_ms")), "user_id", "time", ["seq"], ["seq", "action", "ts_ms"], _with_previous,
        "prev_seq long, prev_action string", "seq long, ts_ms long, prev_seq long, action1 string, action2 string", delay,
    )
    return start_table(pairs, folder, trigger, write)


def rule_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """``seq, user_id, prev_seq, rule_id`` of all alerts so far."""
    return spark.read.parquet(f"{folder}/alerts").drop("batch")
