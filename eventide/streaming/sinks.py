"""Streams of page clicks into sinks: counts by key, grouped writes and text archives.

Each stream drops replayed copies by ``seq``, keeps its progress in a checkpoint and can be
stopped and started again at any point.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.text import format_event
from eventide.sources.sinks import read_hash, upsert_hash

AVAILABLE_NOW = {"availableNow": True}


def start_user_counts(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep each user's current number of clicks in the keyed store at ``path``.

    A micro-batch writes only the users whose count changed. Its id is the version of what
    it writes, so a batch that runs again after a stop changes nothing.
    """

    def upsert(changed: DataFrame, batch_id: int) -> None:
        entries = changed.withColumn("field", F.lit("clicks")).withColumn("batch", F.lit(batch_id))
        upsert_hash(entries, path, "user_id", "field", "cnt", ["batch"], batch_id)

    counts = stream.dropDuplicates(["seq"]).groupBy("user_id").agg(F.count(F.lit(1)).alias("cnt"))
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def read_user_counts(spark: SparkSession, path: str) -> DataFrame:
    """Each user's latest count in the store."""
    return read_hash(spark, path).select(F.col("key").alias("user_id"), F.col("value").alias("cnt"))


def start_latest_urls(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the URL of each user's last click by event time in the keyed store at ``path``.

    Entries carry the click's time and number, so neither replays nor late clicks replace a newer one.
    """

    def upsert(clicks: DataFrame, batch_id: int) -> None:
        upsert_hash(clicks.withColumn("field", F.lit("clicks")), path, "user_id", "field", "url", ["ts_ms", "seq"], batch_id)

    writer = stream.where("ts_ms is not null and url is not null").writeStream.option("checkpointLocation", checkpoint)
    return writer.foreachBatch(upsert).trigger(**(trigger or AVAILABLE_NOW)).start()


def start_leading_users(stream: DataFrame, folder: str, n: int = 2, trigger: dict | None = None) -> StreamingQuery:
    """Write the ``n`` users with the most clicks on a URL after each micro-batch.

    Counts only grow, so the new leaders are among the old ones and the users whose count
    changed; no other count is read. A revision is one folder ``batch=<id>``.
    """

    def revise(changed: DataFrame, batch_id: int) -> None:
        if batch_id:
            changed = changed.unionByName(changed.sparkSession.read.parquet(f"{folder}/revisions/batch={batch_id - 1}").drop("rank"))
        top = changed.groupBy("user_id").agg(F.max("cnt").alias("cnt")).orderBy(F.desc("cnt"), "user_id").limit(n)
        rank = F.row_number().over(Window.orderBy(F.desc("cnt"), "user_id"))
        top.select(rank.alias("rank"), "user_id", "cnt").write.mode("overwrite").parquet(f"{folder}/revisions/batch={batch_id}")

    counts = stream.where("ts_ms is not null and url is not null").dropDuplicates(["seq"]).groupBy("user_id").agg(F.count("url").alias("cnt"))
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(revise)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def leading_users(spark: SparkSession, folder: str) -> DataFrame:
    """All revisions: ``batch, rank, user_id, cnt``."""
    return spark.read.parquet(f"{folder}/revisions").select("batch", "rank", "user_id", "cnt")


def start_grouped_writes(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
                         size: int = 10, trigger: dict | None = None) -> StreamingQuery:
    """Hand clicks to ``write(groups, batch_id)`` in groups of at most ``size``.

    ``groups`` has one row per group: ``clicks``, an array of structs, for sinks that take
    several records in one request. A micro-batch is marked done only after all its groups,
    the last partial ones included, are written. After a stop it runs again, so the
    sink may get a group twice but misses none; ``batch_id`` lets it tell.
    """

    def write_groups(batch: DataFrame, batch_id: int) -> None:
        group = F.expr(f"monotonically_increasing_id() div {int(size)}")
        rows = batch.select(group.alias("_group"), F.struct(*batch.columns).alias("_click"))
        write(rows.groupBy("_group").agg(F.collect_list("_click").alias("clicks")).select("clicks"), batch_id)

    unique = stream.where(F.col("ts_ms").isNotNull()).dropDuplicates(["seq"])
    writer = unique.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_groups)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def _numbered_by_size(limit: int):
    """Add the number of the file that each line goes to, so that no file of a task exceeds ``limit`` bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, used = 0, 0
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch["value"]).to_numpy(zero_copy_only=False) + 1)
            files, k = np.zeros(len(ends), np.int64), 0
            while k < len(ends):
                before = ends[k - 1] if k else 0
                end = int(np.searchsorted(ends, before + limit - used, "right"))
                if end <= k and used:  # full
                    file, used = file + 1, 0
                    continue
                end = max(end, k + 1)  # a line longer than the limit has a file of its own
                files[k:end] = file
                used += int(ends[end - 1] - before)
                k = end
            yield pa.RecordBatch.from_arrays([batch["value"], pa.array(files)], ["value", "file"])

    return run


def start_text_archive(stream: DataFrame, path: str, checkpoint: str, file_bytes: int = 1 << 30, trigger: dict | None = None) -> StreamingQuery:
    """Archive each click as one line of UTF-8 text, in files of at most ``file_bytes``.

    Every micro-batch closes its files, so with ``{"processingTime": "5 minutes"}`` no file
    stays open longer than that, idle or not. A micro-batch has a subfolder, which it
    overwrites if it runs again.
    """

    def write(lines: DataFrame, batch_id: int) -> None:
        numbered = lines.mapInArrow(_numbered_by_size(file_bytes), "value string, file long")
        numbered.write.mode("overwrite").partitionBy("file").text(f"{path}/batch={batch_id}")

    unique = stream.where(F.col("ts_ms").isNotNull()).dropDuplicates(["seq"])
    writer = unique.select(format_event("user_id", "url", "ts_ms").alias("value")).writeStream.foreachBatch(write)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()


def read_text_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived lines."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("text"))
