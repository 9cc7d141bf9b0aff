"""Streaming form of the windowed click jobs.

The stream decides for each click, once, in which windows it counts, by the same rule as
the batch jobs, and stores it with those windows. The reports in ``eventide.plans.windowed``
(``top_items``, ``url_counts``, ``visitor_counts``, ...) then run on the stored clicks and
equal the batch jobs' results, whatever the sizes of the micro-batches.

Clicks must reach the stream in order of ``(arrival_ts, seq)`` from one micro-batch to the
next; inside a micro-batch any order will do. Replayed copies may come at any time: those
of clicks that arrived long ago are told by their arrival time, so that only the ``seq`` of the
last second is kept as state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.windows import ARRIVAL, SLOT, closing_grid, first_arrivals, window_closings, windows_on_arrival
from eventide.plans.lateness import WINDOW_MS, label_clicks
from eventide.streaming.turns import leave, left_before

BOUNDS = ["url", "window_start_ms", "window_end_ms"]


def _once(stream: DataFrame) -> DataFrame:
    return stream.where(F.col("ts_ms").isNotNull()).withWatermark("arrival_ts", "1 second").dropDuplicates(["seq", "arrival_ts"])


def _arrivals(batch: DataFrame, folder: str, batch_id: int, step: int) -> DataFrame:
    """The first arrival in each time slot of the batch, and in the latest slot of all batches before.

    All earlier clicks arrived before this batch, so which windows they closed depends on the latest slot alone.
    """
    path, first = f"{folder}/clock", first_arrivals(batch, "ts_ms", step)
    earlier = left_before(batch.sparkSession, path, batch_id)
    known = first if earlier is None else first.unionByName(earlier).groupBy(SLOT).agg(F.min("_first").alias("_first"))
    leave(known.orderBy(F.desc(SLOT)).limit(1), path, batch_id)
    return known


def start_counted_clicks(stream: DataFrame, folder: str, size_ms: int, slide_ms: int | None = None,
                         allowed_ms: int = 0, trigger: dict | None = None) -> StreamingQuery:
    """Store every click of ``stream`` once for each window that was still open when it arrived.

    ``folder`` receives the stream's checkpoint, its clock and the clicks, in one subfolder per
    micro-batch. After a stop, an unfinished micro-batch runs again and overwrites its own,
    so no click is lost or counted twice.
    """
    slide_ms = slide_ms or size_ms
    step = closing_grid(size_ms, slide_ms, allowed_ms)

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        closings = window_closings(_arrivals(batch, folder, batch_id, step), size_ms, slide_ms, allowed_ms)
        placed = windows_on_arrival(batch, closings, "ts_ms", step).where("_open").drop("_open")
        placed.write.mode("overwrite").parquet(f"{folder}/clicks/batch={batch_id}")
        batch.unpersist()

    writer = _once(stream).writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(store)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def stored_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """The clicks that ``start_counted_clicks`` has stored so far, with their windows."""
    return spark.read.parquet(f"{folder}/clicks").drop("batch")


def start_late_counts(stream: DataFrame, folder: str, delay_ms: int = 2_000, grace_ms: int = 60_000, trigger: dict | None = None) -> StreamingQuery:
    """Ten-second URL counts as a changelog: one row when a window closes, and one for each late update.

    Rows go to ``folder/changes`` and clicks that come after the grace period to
    ``folder/dropped``. A window's counts are kept until that period is over.
    """
    step = closing_grid(WINDOW_MS, delay_ms, grace_ms)

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        known = _arrivals(batch, folder, batch_id, step)
        latest = known.agg(F.max(SLOT)).first()[0] or 0
        placed = label_clicks(batch.where(F.col("url").isNotNull()), known, delay_ms, grace_ms).persist()
        placed.where("status = 'dropped'").select("seq", "user_id", "url", "ts_ms", "window_end_ms").write.mode("overwrite").parquet(f"{folder}/dropped/batch={batch_id}")

        late = F.col("status") == "late_update"
        counts = placed.where("status != 'dropped'").groupBy(*BOUNDS).agg(
            F.count_if(~late).alias("on_time"), F.count_if(late).alias("late"), F.lit(0).cast("long").alias("late_before"), F.lit(False).alias("shown")
        )
        kept = left_before(batch.sparkSession, f"{folder}/counts", batch_id)
        if kept is not None:
            counts = counts.unionByName(kept.withColumn("late_before", F.col("late"))).groupBy(*BOUNDS).agg(
                *[F.sum(c).alias(c) for c in ("on_time", "late", "late_before")], F.max("shown").alias("shown")
            )
        closed = F.col("window_end_ms") + delay_ms <= latest
        results = counts.where(closed & ~F.col("shown") & (F.col("on_time") > 0)).select(*BOUNDS, F.col("on_time").alias("cnt"), F.lit(0).cast("long").alias("late_updates"))
        nth = F.row_number().over(Window.partitionBy(*BOUNDS).orderBy(*ARRIVAL)) + F.col("late_before")
        updates = placed.where(late).join(counts, BOUNDS).select(*BOUNDS, (F.col("on_time") + nth).alias("cnt"), nth.alias("late_updates"))
        results.unionByName(updates).write.mode("overwrite").parquet(f"{folder}/changes/batch={batch_id}")
        open_still = counts.where(F.col("window_end_ms") + delay_ms + grace_ms > latest)
        leave(open_still.select(*BOUNDS, "on_time", "late", closed.alias("shown")), f"{folder}/counts", batch_id)
        placed.unpersist()
        batch.unpersist()

    writer = _once(stream).writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(store)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def late_count_changes(spark: SparkSession, folder: str) -> DataFrame:
    """``batch, url, window_start_ms, window_end_ms, cnt, late_updates``: every count given so far. A window's largest is its last."""
    return spark.read.parquet(f"{folder}/changes").select("batch", *BOUNDS, "cnt", "late_updates")
