"""A table that each micro-batch of a stream reads and replaces.

Two folders take turns: a batch reads what the batch before it left and writes the other
one. So it finds the same table when it runs again after a stop, and storage does not grow
with the number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def left_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What the batch before ``batch_id`` left at ``path``, or nothing for the first one."""
    return spark.read.parquet(f"{path}/turn={(batch_id - 1) % 2}") if batch_id else None


def leave(table: DataFrame, path: str, batch_id: int) -> None:
    """Leave ``table`` for the batch after ``batch_id``."""
    table.write.mode("overwrite").parquet(f"{path}/turn={batch_id % 2}")
