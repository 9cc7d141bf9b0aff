"""The click topic as a stream: into a table of typed clicks, and on to another topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.sources.topic import republish_messages, topic_clicks, topic_rejects

AVAILABLE_NOW = {"availableNow": True}


def start_topic_ingest(records: DataFrame, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Write valid records as typed clicks and set the others aside, each once, also over restarts.

    ``records`` comes from the topic's earliest offset, with ``partition``, ``offset`` and
    ``value``. Each micro-batch has a subfolder in both tables, which it overwrites if it
    runs again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        topic_clicks(batch).write.mode("overwrite").parquet(f"{folder}/clicks/batch={batch_id}")
        topic_rejects(batch).write.mode("overwrite").parquet(f"{folder}/rejects/batch={batch_id}")
        batch.unpersist()

    writer = records.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(write)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def ingested_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """The typed clicks."""
    return spark.read.parquet(f"{folder}/clicks").drop("batch")


def ingested_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The records set aside, with the reason."""
    return spark.read.parquet(f"{folder}/rejects").drop("batch")


def start_republish(records: DataFrame, checkpoint: str, sink: str, options: dict[str, str], trigger: dict | None = None) -> StreamingQuery:
    """Publish each valid record's click as text under its user, at least once.

    ``sink`` and ``options`` name the output, such as ``kafka`` with its servers and topic.
    A message has ``key`` and ``value``; the place of its record goes along where the sink
    keeps further columns.
    """
    messages = republish_messages(records).withColumn("value", F.encode("text", "UTF-8")).drop("text")
    writer = messages.writeStream.format(sink).options(**options).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()
