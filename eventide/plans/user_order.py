"""Per-user metrics over each user's clicks in event-time order ``(ts_ms, seq)``.

Moving averages, count windows and sessions all depend on a click's place among the user's
clicks. ``eventide.operators.ordered`` finds it in slices of a minute, so a hot user
spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ordered import Running, rows_before, running_in_time
from eventide.sources.tables import clicks

ORDER = ["ts_ms", "seq"]
USER = ["user_id"]


def _positioned(spark: SparkSession, root: str) -> DataFrame:
    return running_in_time(clicks(spark, root, ["seq", "user_id", "ts_ms"]), ORDER, [Running("pos", "count")], keys=USER)


def moving_average(spark: SparkSession, root: str, before: int = 3) -> DataFrame:
    """Per click, the integer mean event time of it and up to ``before`` clicks of the user before it."""
    rows = rows_before(clicks(spark, root, ["seq", "user_id", "ts_ms"]), ORDER, ["ts_ms"], before, USER, "_before")
    total = F.aggregate("_before.ts_ms", F.col("ts_ms").cast("decimal(38,0)"), lambda a, t: (a + t).cast("decimal(38,0)"))
    rows = rows.select("seq", "user_id", total.alias("_sum"), (F.size("_before") + 1).alias("_n"))
    return rows.select("seq", "user_id", F.expr("CAST(_sum div _n AS BIGINT)").alias("avg_ts_ms"))


MOVING_AVERAGE_SQL = """
WITH c AS (SELECT DISTINCT seq, user_id, ts_ms FROM page_clicks WHERE ts_ms IS NOT NULL)
SELECT seq, user_id, CAST(trunc(sum(CAST(ts_ms AS HUGEINT)) OVER w / count(*) OVER w) AS BIGINT) AS avg_ts_ms
FROM c WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
"""


def sliding_count_window(spark: SparkSession, root: str, size: int = 10, every: int = 2) -> DataFrame:
    """At every ``every``-th click of a user, the count and time range of its last ``size`` clicks.

    Clicks are in event-time order, so the frame's earliest time is that of the click
    ``size - 1`` places back (joined on position) and its latest is the current click's.
    """
    rows = _positioned(spark, root)
    due = rows.where(F.col("pos") % every == 0).withColumn(
        "_from", F.greatest(F.lit(1).cast("bigint"), F.col("pos") - F.lit(size - 1))
    )
    starts = rows.select("user_id", F.col("pos").alias("_from"), F.col("ts_ms").alias("min_ts_ms"))
    out = due.join(starts, ["user_id", "_from"], "left")
    return out.select(
        "user_id", F.col("pos").alias("k"), (F.col("pos") - F.col("_from") + 1).alias("cnt"),
        "min_ts_ms", F.col("ts_ms").alias("max_ts_ms"),
    )


SLIDING_COUNT_WINDOW_SQL = """
WITH c AS (SELECT DISTINCT seq, user_id, ts_ms FROM page_clicks WHERE ts_ms IS NOT NULL),
w AS (SELECT user_id, row_number() OVER o AS k, count(*) OVER f AS cnt, min(ts_ms) OVER f AS min_ts_ms, max(ts_ms) OVER f AS max_ts_ms
      FROM c WINDOW o AS (PARTITION BY user_id ORDER BY ts_ms, seq),
                    f AS (PARTITION BY user_id ORDER BY ts_ms, seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT user_id, k, cnt, min_ts_ms, max_ts_ms FROM w WHERE k % 2 = 0
"""


def count_window_average(spark: SparkSession, root: str, size: int = 5) -> DataFrame:
    """Integer mean event time of each complete group of ``size`` consecutive clicks of a user."""
    rows = _positioned(spark, root)
    grouped = rows.groupBy("user_id", (F.floor((F.col("pos") - 1) / size) + 1).cast("bigint").alias("group_no")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("ts_ms").cast("decimal(38,0)")).alias("_s")
    )
    full = grouped.where(F.col("_n") == size)
    return full.select("user_id", "group_no", F.expr(f"CAST(_s div {size} AS BIGINT)").alias("avg_ts_ms"))


COUNT_WINDOW_AVERAGE_SQL = """
WITH c AS (SELECT DISTINCT seq, user_id, ts_ms FROM page_clicks WHERE ts_ms IS NOT NULL),
p AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts_ms, seq) AS pos FROM c)
SELECT user_id, (pos - 1) // 5 + 1 AS group_no, CAST(trunc(sum(CAST(ts_ms AS HUGEINT)) / 5) AS BIGINT) AS avg_ts_ms
FROM p GROUP BY 1, 2 HAVING count(*) = 5
"""


def session_count(spark: SparkSession, root: str, gap_ms: int = 10_000) -> DataFrame:
    """Clicks per user session; a session ends after more than ``gap_ms`` without a click.

    Scan 1 gives each click the previous click's time; a click more than the gap after it
    starts a session. Scan 2 carries the start time of the current session, and the
    sessions are then an ordinary aggregation.
    """
    base = clicks(spark, root, ["seq", "user_id", "ts_ms"])
    prev = running_in_time(base, ORDER, [Running("_prev", "last", F.col("ts_ms"))], keys=USER, inclusive=False)
    marked = prev.withColumn(
        "_starts", F.col("_prev").isNull() | (F.col("ts_ms") - F.col("_prev") > F.lit(gap_ms))
    )
    started = running_in_time(
        marked.select("seq", "user_id", "ts_ms", "_starts"),
        ORDER, [Running("_session", "max", F.when(F.col("_starts"), F.col("ts_ms")))], keys=USER,
    )
    return started.groupBy("user_id", F.col("_session").alias("session_start_ms")).agg(
        (F.max("ts_ms") + F.lit(gap_ms)).alias("session_end_ms"), F.count(F.lit(1)).alias("cnt")
    )


SESSION_COUNT_SQL = """
WITH c AS (SELECT DISTINCT seq, user_id, ts_ms FROM page_clicks WHERE ts_ms IS NOT NULL),
p AS (SELECT *, lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms, seq) AS prev FROM c),
s AS (SELECT *, max(CASE WHEN prev IS NULL OR ts_ms - prev > 10000 THEN ts_ms END)
                  OVER (PARTITION BY user_id ORDER BY ts_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st FROM p)
SELECT user_id, st AS session_start_ms, max(ts_ms) + 10000 AS session_end_ms, count(*) AS cnt FROM s GROUP BY 1, 2
"""
