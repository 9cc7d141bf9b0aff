"""Top-N rankings per group, the two-stage way: count first, then rank inside each group.

Ranking uses ``row_number`` over a window partitioned by the group (for example the
event-time window). Spark plans this with a ``WindowGroupLimit`` that keeps only the
top ``n`` per group on the map side, so the shuffle carries at most ``n`` rows per group
and partition instead of every item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    counts: DataFrame,
    group: list[str],
    item: str,
    n: int,
    value: str = "cnt",
    rank: str = "rank",
) -> DataFrame:
    """Up to ``n`` rows per group: highest ``value`` first, ties broken by ``item`` ascending.

    Strings compare by code point (Spark compares UTF-8 bytes, which orders the same way).
    """
    w = Window.partitionBy(*group).orderBy(F.col(value).desc(), F.col(item).asc())
    return counts.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= n)


def number_rows(df: DataFrame, value: str, item: str, name: str = "rn") -> DataFrame:
    """Number every row 1..N by ``value`` descending, then ``item`` ascending.

    A global numbering needs one total order. It is computed with a range-partitioned
    sort plus per-slice offsets (see ``eventide.operators.ordered.positions``), so no
    single task ever holds all rows.
    """
    from eventide.operators.ordered import positions

    keyed = df.withColumn("_neg", -F.col(value))
    out = positions(keyed, ["_neg", item], name=name)
    return out.drop("_neg")
