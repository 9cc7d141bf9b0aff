"""A running count of each word over lines that arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.plans.words import running_word_counts
from eventide.streaming.turns import leave, left_before


def start_word_counts(lines: DataFrame, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Store, for every word of ``lines (file_name, line_no, value)``, how often it has occurred so far.

    Lines must arrive in order from one micro-batch to the next; inside one any order will do.
    Besides its own lines, a micro-batch reads one total per word.
    """

    def count(batch: DataFrame, batch_id: int) -> None:
        spark, rows = batch.sparkSession, f"{folder}/rows/batch={batch_id}"
        counted, totals = running_word_counts(batch), left_before(batch.sparkSession, f"{folder}/totals", batch_id)
        if totals is not None:
            so_far = (F.col("cnt") + F.coalesce("total", F.lit(0))).alias("cnt")
            counted = counted.join(totals, "word", "left").select("file_name", "line_no", "pos", "word", so_far)
        counted.write.mode("overwrite").parquet(rows)
        new = spark.read.schema(counted.schema).parquet(rows).select("word", F.col("cnt").alias("total"))
        leave((new if totals is None else new.unionByName(totals)).groupBy("word").agg(F.max("total").alias("total")), f"{folder}/totals", batch_id)

    writer = lines.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(count)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def counted_words(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, line_no, pos, word, cnt`` of every word so far."""
    return spark.read.parquet(f"{folder}/rows").drop("batch")
