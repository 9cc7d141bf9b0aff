"""Cut a corpus into shards of near-equal size by range partitioning on sampled splitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import work_dir

#: Splitters come in two levels of this many, so that finding a row's range takes few comparisons.
FAN = 48


def _splitters(keys: DataFrame, total: int, sample_rows: int) -> list[list[int]]:
    """FAN lists of FAN quantile boundaries of the key, each row weighted by its size.

    A row enters the sample with a chance in proportion to its size, decided by a hash of
    its number, so that copies are drawn one by one. About ``sample_rows``
    keys reach the Spark driver, whatever the size of the corpus.
    """
    chance = F.lit(sample_rows / max(1, total)) * F.col("size")
    draw = F.pmod(F.xxhash64("row", F.lit("draw")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    drawn = sorted(r[0] for r in keys.where(draw < chance).select("key").collect())
    cuts = [drawn[len(drawn) * k // FAN**2] for k in range(1, FAN**2)] if drawn else []
    cuts = [*cuts, *[(1 << 63) - 1] * (FAN**2 - len(cuts))]
    return [cuts[k : k + FAN] for k in range(0, FAN**2, FAN)]


def shard_documents(docs: DataFrame, shards: int = 16, doc_id: str = "doc_id", text: str = "text", sample_rows: int = 40_000) -> DataFrame:
    """Deal all rows into ``shards`` shards of near-equal bytes.

    Returns ``doc_id, size, text_crc32, shard, slot``: size is the text's UTF-8 bytes plus
    one (null text: one), slot counts from 0 without gaps inside a shard. The key is a
    hash of the text, so copies of a text lie together. Ranges end at sampled quantiles
    of size; a range that is still too large is subdivided between texts. Only a text whose
    copies fill over a 25th of a shard, and more than the largest row, is subdivided itself,
    row by row. Whole ranges then fill the shards in order. Rows are numbered and written once, without their texts.
    """
    plain = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(plain) + 1).cast("long").alias("size"),
        F.crc32(plain.cast("binary")).alias("text_crc32"), F.xxhash64(plain).alias("key"),
        F.monotonically_increasing_id().alias("row"),
    )
    folder = work_dir(docs.sparkSession, "sized-rows")
    rows.write.parquet(folder)
    rows = docs.sparkSession.read.schema(rows.schema).parquet(folder)
    total, largest = (n or 0 for n in rows.agg(F.sum("size"), F.max("size")).first())
    cuts = _splitters(rows, total, sample_rows)
    first = F.array(*[F.lit(x[-1]) for x in cuts[:-1]])
    second = F.array(*[F.array(*map(F.lit, x)) for x in cuts])
    below = lambda xs: F.size(F.filter(xs, lambda x: x < F.col("key")))
    rows = rows.withColumn("upper", below(first))
    rows = rows.withColumn("cuts", F.get(second, F.col("upper"))).withColumn("part", F.col("upper") * FAN + below(F.col("cuts"))).drop("cuts", "upper")

    goal = max(1, total // FAN**2)
    copies = rows.groupBy("key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > max(goal, total // (25 * shards), largest))
    copies = copies.select("key", F.ceil(F.col("bytes") / goal).alias("copy_pieces"))
    rows = rows.join(F.broadcast(copies), "key", "left")  # at most FAN * FAN texts are that large
    held = rows.where("copy_pieces is null").groupBy("part").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > 2 * goal)
    pieces = held.select("part", F.ceil(F.col("bytes") / goal).alias("pieces"))
    rows = rows.join(F.broadcast(pieces), "part", "left")  # at most FAN * FAN rows
    rows = rows.withColumn("alone", F.when(F.col("copy_pieces").isNotNull(), F.col("key")).otherwise(0)).withColumn("piece", F.coalesce(
        F.pmod(F.xxhash64("row", F.lit("piece")), "copy_pieces"), F.pmod(F.xxhash64("key", F.lit("piece")), "pieces"), F.lit(0)
    )).drop("pieces", "copy_pieces")

    whole = rows.groupBy("part", "alone", "piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = Window.orderBy("part", "alone", "piece").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.coalesce(F.sum("bytes").over(before), F.lit(0)) + F.col("bytes") / 2
    placed = whole.withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / F.lit(max(1, total)))).cast("int"))
    inside = Window.partitionBy("shard").orderBy("part", "alone", "piece").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.select("part", "alone", "piece", "shard", F.coalesce(F.sum("rows").over(inside), F.lit(0)).alias("first_slot"))
    order = Window.partitionBy("part", "alone", "piece").orderBy("key", "doc_id", "row")
    return rows.withColumn("nth", F.row_number().over(order)).join(placed, ["part", "alone", "piece"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("nth") - 1).alias("slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    placed = shard_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
