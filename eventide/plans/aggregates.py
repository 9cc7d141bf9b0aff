"""Grouped aggregates, rankings and registered aggregate functions over clicks.

All aggregates here are decomposable (count, min, max, sum), so Spark computes them as a
map-side partial aggregate plus a final aggregate: a hot user costs one partial row per
task, not a task of its own.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from eventide.operators.ranking import number_rows
from eventide.operators.windows import assign_windows
from eventide.sources.tables import clicks

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CLICKS_VIEW = "clicks"


def group_count(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per user, as a SQL query over a named view of the clicks."""
    clicks(spark, root, ["seq", "user_id", "ts_ms"]).createOrReplaceTempView(CLICKS_VIEW)
    return spark.sql(f"SELECT user_id, count(*) AS cnt FROM {CLICKS_VIEW} GROUP BY user_id")


GROUP_COUNT_SQL = """
SELECT user_id, count(*) AS cnt FROM (SELECT DISTINCT seq, user_id FROM page_clicks WHERE ts_ms IS NOT NULL) GROUP BY 1
"""


def group_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per user: count, min, max and exact sum of event times, and their integer mean."""
    rows = clicks(spark, root, ["seq", "user_id", "ts_ms"])
    agg = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.min("ts_ms").alias("min_ts_ms"),
        F.max("ts_ms").alias("max_ts_ms"),
        F.sum(F.col("ts_ms").cast("decimal(38,0)")).cast("decimal(38,0)").alias("sum_ts"),
    )
    return agg.withColumn("avg_ts_ms", F.expr("CAST(sum_ts div cnt AS BIGINT)"))


GROUP_STATS_SQL = """
WITH c AS (SELECT DISTINCT seq, user_id, ts_ms FROM page_clicks WHERE ts_ms IS NOT NULL)
SELECT user_id, count(*) AS cnt, min(ts_ms) AS min_ts_ms, max(ts_ms) AS max_ts_ms,
       CAST(sum(ts_ms) AS DECIMAL(38,0)) AS sum_ts, CAST(trunc(sum(CAST(ts_ms AS HUGEINT)) / count(*)) AS BIGINT) AS avg_ts_ms
FROM c GROUP BY 1
"""


def _url_counts(spark: SparkSession, root: str) -> DataFrame:
    rows = clicks(spark, root, ["seq", "user_id", "url", "ts_ms"])
    return rows.groupBy("user_id").agg(F.count("url").alias("cnt"))


def rank_rows(spark: SparkSession, root: str) -> DataFrame:
    """Number every user 1..N by clicks with a URL, descending, ties by user id.

    The numbering is a global order; it runs as a balanced prefix scan, not as a window
    without partitioning (which would put every user into one task).
    """
    return number_rows(_url_counts(spark, root), "cnt", "user_id", "rn").select("user_id", "cnt", "rn")


RANK_ROWS_SQL = """
WITH c AS (SELECT DISTINCT seq, user_id, url FROM page_clicks WHERE ts_ms IS NOT NULL),
n AS (SELECT user_id, count(url) AS cnt FROM c GROUP BY 1)
SELECT user_id, cnt, row_number() OVER (ORDER BY cnt DESC, user_id) AS rn FROM n
"""


def global_top_users(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """All-time top ``n`` users by clicks with a URL, ranked 1..n.

    ``orderBy(...).limit(n)`` plans as a take-ordered: every task keeps its own top ``n``
    and only those reach the final step.
    """
    top = _url_counts(spark, root).orderBy(F.col("cnt").desc(), F.col("user_id").asc()).limit(n)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("cnt").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "cnt")


GLOBAL_TOP_USERS_SQL = """
WITH c AS (SELECT DISTINCT seq, user_id, url FROM page_clicks WHERE ts_ms IS NOT NULL),
n AS (SELECT user_id, count(url) AS cnt FROM c GROUP BY 1)
SELECT CAST(rank AS INTEGER) AS rank, user_id, cnt FROM (
  SELECT *, row_number() OVER (ORDER BY cnt DESC, user_id) AS rank FROM n) WHERE rank <= 2
"""


def weighted_average(value: Column | str, weight: Column | str) -> Column:
    """Integer weighted mean ``sum(v * w) div sum(w)``; rows with a null argument are skipped,
    and the result is null when the weights sum to 0. Exact: sums are decimal."""
    v = F.col(value) if isinstance(value, str) else value
    w = F.col(weight) if isinstance(weight, str) else weight
    both = v.isNotNull() & w.isNotNull()
    num = F.sum(F.when(both, v.cast("decimal(38,0)") * w.cast("decimal(38,0)")))
    den = F.sum(F.when(both, w.cast("decimal(38,0)")))
    # Integer division truncates toward zero and, unlike /, rounds nothing on the way.
    return F.when(den != 0, F.call_function("div", num, den))


WEIGHTED_AVERAGE_FUNCTION = "w_avg"


def _w_avg(values: pd.Series, weights: pd.Series) -> int | None:
    ok = values.notna() & weights.notna()
    v = values[ok].astype(object)
    w = weights[ok].astype(object)
    den = int(sum(w))
    if den == 0:
        return None
    num = int(sum(a * b for a, b in zip(v, w)))
    q = abs(num) // abs(den)
    return q if (num >= 0) == (den > 0) else -q


def register_weighted_average(spark: SparkSession, name: str = WEIGHTED_AVERAGE_FUNCTION) -> str:
    """Register the weighted mean as a SQL aggregate ``name(value, weight)``.

    The registered form is a grouped pandas aggregate, which receives each group whole;
    jobs over large groups should use ``weighted_average``, which Spark aggregates in parts.
    """
    spark.udf.register(name, pandas_udf(_w_avg, "bigint"))
    return name


def udaf_weighted_average(spark: SparkSession, root: str) -> DataFrame:
    """Per user, the weighted mean of event time with weight 1 (the integer mean time).

    The aggregate is also registered for SQL (``w_avg``); the job itself uses the
    expression form so that a hot user is aggregated in parts on every task.
    """
    register_weighted_average(spark)
    rows = clicks(spark, root, ["seq", "user_id", "ts_ms"])
    return rows.groupBy("user_id").agg(weighted_average(F.col("ts_ms"), F.lit(1)).alias("w_avg"))


UDAF_WEIGHTED_AVERAGE_SQL = """
WITH c AS (SELECT DISTINCT seq, user_id, ts_ms FROM page_clicks WHERE ts_ms IS NOT NULL)
SELECT user_id, CAST(trunc(sum(CAST(ts_ms AS HUGEINT)) / count(*)) AS BIGINT) AS w_avg FROM c GROUP BY 1
"""


def window_reduce(df: DataFrame, keys: list[str], time_col: str, size_ms: int, reducers: dict[str, Column]) -> DataFrame:
    """Reduce each key's rows per tumbling window with the given aggregate columns.

    ``reducers`` maps output names to Spark aggregate expressions (``F.sum``, ``F.max``,
    ``F.max_by``...): associative reductions that Spark evaluates partially on every task.
    """
    windows = assign_windows(df, time_col, size_ms)
    return windows.groupBy(*keys, "window_start_ms", "window_end_ms").agg(
        *[expr.alias(name) for name, expr in reducers.items()]
    )


def user_window_reduce(spark: SparkSession, root: str) -> DataFrame:
    """Per user and 10 s window: clicks, the latest event time and the URL clicked last."""
    rows = clicks(spark, root, ["seq", "user_id", "url", "ts_ms"])
    return window_reduce(
        rows, ["user_id"], "ts_ms", 10_000,
        {
            "clicks": F.count(F.lit(1)),
            "last_ts_ms": F.max("ts_ms"),
            "last_url": F.max_by("url", F.struct("ts_ms", "seq")),
        },
    )


USER_WINDOW_REDUCE_SQL = """
WITH c AS (SELECT DISTINCT seq, user_id, url, ts_ms FROM page_clicks WHERE ts_ms IS NOT NULL)
SELECT user_id, ts_ms - ts_ms % 10000 AS window_start_ms, ts_ms - ts_ms % 10000 + 10000 AS window_end_ms,
       count(*) AS clicks, max(ts_ms) AS last_ts_ms, arg_max_null(url, (ts_ms, seq)) AS last_url
FROM c GROUP BY 1, 2, 3
"""
