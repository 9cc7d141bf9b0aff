"""Exact percentiles of whole numbers for each group, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import Running, running_in_time


def exact_percentiles(df: DataFrame, keys: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """``keys`` and a column for each of ``percents``: the smallest value that this share of the group's values does not exceed.

    Equal values are counted first, so a group's work depends on its different values, and
    the running count over them is cut into slices of 60,000. Null values and keys are left out.
    """
    counts = df.dropna(subset=[*keys, value]).groupBy(*keys, value).agg(F.count("*").alias("_n"))
    totals = counts.groupBy(*keys).agg(F.sum("_n").alias("_total"))
    placed = running_in_time(counts, [value], [Running("_upto", "sum", F.col("_n"))], keys=keys).join(totals, keys)
    return placed.groupBy(*keys).agg(*[F.min(F.when(100 * F.col("_upto") >= p * F.col("_total"), F.col(value))).alias(name) for name, p in percents.items()])
