"""Join each row with the latest row of another table at or before its time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import Running, running_in_time


def with_latest(left: DataFrame, right: DataFrame, keys: list[str], fields: list[str], name: str, time: str = "ts_ms", tie: str = "seq") -> DataFrame:
    """Add ``name``: ``fields`` of the last row of ``right`` with the same ``keys`` whose ``time`` is not later, else null.

    Of rows at the same time the one with the largest ``tie`` is last. Both tables go through
    one ordered scan, so a hot key is spread over its time and no pairs are formed; rows of
    either table may lie any time apart. ``keys`` and ``time`` must not be null, and ``tie`` is
    unique in each table.
    """
    row = F.struct(*left.columns)
    both = right.select(*keys, time, tie, F.lit(0).alias("_side"), F.struct(time, tie, *[F.col(f).alias(f"_{f}") for f in fields]).alias("_found"), F.lit(None).cast(left.select(row.alias("r")).schema["r"].dataType).alias("_row"))
    both = both.unionByName(left.select(*keys, time, tie, F.lit(1).alias("_side"), F.lit(None).cast(both.schema["_found"].dataType).alias("_found"), row.alias("_row")))
    latest = running_in_time(both, [time, "_side", tie], [Running("_latest", "max", F.col("_found"))], keys=keys).where("_side = 1")
    found = F.when(F.col("_latest").isNotNull(), F.struct(*[F.col(f"_latest._{f}").alias(f) for f in fields]))
    return latest.select("_row.*", found.alias(name))
