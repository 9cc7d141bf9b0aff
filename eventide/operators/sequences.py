"""Sequence detection on keyed, ordered event tables.

Patterns such as "three adjacent failures" or "a create followed by its next pay" are
restated as positions and counts in each key's order:

* ``pos`` is a row's 1-based position within its key;
* a run of qualifying rows is found from the position of the last row that broke it;
* "the next B after A" is the B whose count of earlier B's equals A's count of earlier
  B's, which turns a search into an equi-join on ``(key, count)``.

Positions, counts and the rows just before a row come from ``eventide.operators.ordered``,
which keeps a hot key spread over many tasks; nothing collects a key's rows into one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import Running, running_in_time


def runs_of(df: DataFrame, keys: list[str], order: list[str], cond: Column) -> DataFrame:
    """Add ``pos`` and ``run`` (index within the current run of rows meeting ``cond``, else 0).

    Two scans: positions first, then the running maximum of the positions of rows that
    break the run.
    """
    flagged = df.withColumn("_hit", F.coalesce(cond, F.lit(False)))
    with_pos = running_in_time(flagged, order, [Running("pos", "count")], keys=keys)
    broke = running_in_time(
        with_pos, order, [Running("_last_miss", "max", F.when(~F.col("_hit"), F.col("pos")))], keys=keys
    )
    run = F.when(F.col("_hit"), F.col("pos") - F.coalesce(F.col("_last_miss"), F.lit(0))).otherwise(F.lit(0))
    return broke.withColumn("run", run).drop("_hit", "_last_miss")
