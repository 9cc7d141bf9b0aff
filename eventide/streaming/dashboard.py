"""The day's dashboard kept up to date from streams of clicks and order events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.plans.dashboard import first_hours, hour_marks
from eventide.sources.sinks import read_hash, upsert_hash


def start_day_so_far(clicks: DataFrame, orders: DataFrame, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the first hour of each visitor and order, and the views by hour, in a keyed store in ``folder``.

    A late row may move a first hour forward or add a view; its micro-batch then replaces
    that entry, so all later marks change with it. A batch that runs again after a stop
    writes the same entries. Clicks without a time are left out; replays count once.
    """

    def upsert(changed: DataFrame, batch_id: int) -> None:
        entries = changed.select("id", F.struct("day", "kind").alias("field"), F.struct("hour", "n").alias("first"), F.lit(batch_id).alias("batch"))
        upsert_hash(entries, f"{folder}/store", "id", "field", "first", ["batch"], batch_id)

    firsts = first_hours(clicks.where("ts_ms is not null").dropDuplicates(["seq"]), orders)
    writer = firsts.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(upsert)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def day_so_far(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard as of the last finished micro-batch."""
    return hour_marks(read_hash(spark, f"{folder}/store").select(F.col("key").alias("id"), "field.*", "value.*"))
