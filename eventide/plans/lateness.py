"""Late data: the watermark each click met on arrival, late updates and dropped clicks.

A stream with bounded disorder ``d`` holds the watermark ``max event time so far - d - 1``.
The batch forms label every click exactly as the stream would, and every click is either
counted (on time or as a late update) or dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ordered import max_before
from eventide.operators.windows import SLOT, closing_grid, first_arrivals, window_closings, windows_on_arrival
from eventide.plans.windowed import arrivals
from eventide.sources.tables import clicks

WINDOW_MS = 10_000


def lateness_audit(spark: SparkSession, root: str, delay_ms: int = 2_000) -> DataFrame:
    """Each click with the watermark in force when it arrived, and whether it was late."""
    rows = clicks(spark, root, ["seq", "ts_ms", "arrival_ts"])
    seen = max_before(rows, "ts_ms", ["arrival_ts", "seq"], "_seen_max_ts")
    wm = F.col("_seen_max_ts") - F.lit(delay_ms + 1)
    return seen.select(
        "seq", "ts_ms", wm.alias("watermark_ms"), F.coalesce(F.col("ts_ms") <= wm, F.lit(False)).alias("late")
    )


LATENESS_AUDIT_SQL = """
WITH c AS (SELECT DISTINCT seq, ts_ms, arrival_ts FROM page_clicks WHERE ts_ms IS NOT NULL),
s AS (SELECT *, max(ts_ms) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm FROM c)
SELECT seq, ts_ms, wm AS watermark_ms, coalesce(ts_ms <= wm, false) AS late FROM s
"""


def label_clicks(rows: DataFrame, first: DataFrame, delay_ms: int, grace_ms: int) -> DataFrame:
    """Add each click's tumbling window and a ``status``: on_time, late_update or dropped.

    A window closes ``delay_ms`` after its end: clicks until then are on time. For another
    ``grace_ms`` they update it, and after that they are dropped. ``first`` has the first arrival
    of each time slot, on the grid of these times.
    """
    ends = window_closings(first, WINDOW_MS, WINDOW_MS, delay_ms)
    dropping = window_closings(first, WINDOW_MS, WINDOW_MS, delay_ms + grace_ms)
    both = ends.join(dropping.withColumnRenamed("_closed", "_dropping"), [SLOT, "window_start_ms", "window_end_ms"])
    placed = windows_on_arrival(rows, both, "ts_ms", closing_grid(WINDOW_MS, delay_ms, grace_ms))
    kept = F.col("_dropping").isNull() | (F.struct("arrival_ts", "seq") <= F.col("_dropping"))
    status = F.when(F.col("_open"), "on_time").when(kept, "late_update").otherwise("dropped")
    return placed.withColumn("status", status)


def labelled_clicks(spark: SparkSession, root: str, delay_ms: int = 2_000, grace_ms: int = 60_000) -> DataFrame:
    """Clicks with a URL and their ``status`` on arrival."""
    first = first_arrivals(arrivals(spark, root), "ts_ms", closing_grid(WINDOW_MS, delay_ms, grace_ms))
    rows = clicks(spark, root, ["seq", "user_id", "url", "ts_ms", "arrival_ts"]).where(F.col("url").isNotNull())
    return label_clicks(rows, first, delay_ms, grace_ms)


def late_data_windows(spark: SparkSession, root: str) -> DataFrame:
    """Ten-second URL counts with 2 s disorder and a minute of allowed lateness.

    Late updates count into their window (and are counted separately); dropped clicks
    are the side output ``late_dropped_clicks``.
    """
    rows = labelled_clicks(spark, root).where(F.col("status") != "dropped")
    return rows.groupBy("url", "window_start_ms", "window_end_ms").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.count(F.when(F.col("status") == "late_update", F.lit(1))).alias("late_updates"),
    )


_LABEL_CTE = """
c AS (SELECT DISTINCT seq, user_id, url, ts_ms, arrival_ts FROM page_clicks WHERE ts_ms IS NOT NULL),
s AS (SELECT *, max(ts_ms) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm,
             ts_ms - ts_ms % 10000 + 10000 AS window_end_ms FROM c),
l AS (SELECT *, CASE WHEN wm IS NULL OR wm < window_end_ms - 1 THEN 'on_time'
                     WHEN wm >= window_end_ms + 59999 THEN 'dropped' ELSE 'late_update' END AS status FROM s)"""

LATE_DATA_WINDOWS_SQL = f"""
WITH {_LABEL_CTE}
SELECT url, window_end_ms - 10000 AS window_start_ms, window_end_ms, count(*) AS cnt,
       count(*) FILTER (WHERE status = 'late_update') AS late_updates
FROM l WHERE url IS NOT NULL AND status <> 'dropped' GROUP BY 1, 2, 3
"""


def late_dropped_clicks(spark: SparkSession, root: str) -> DataFrame:
    """The side output of ``late_data_windows``: clicks past their window's allowed lateness."""
    rows = labelled_clicks(spark, root).where(F.col("status") == "dropped")
    return rows.select("seq", "user_id", "url", "ts_ms", "window_end_ms")


LATE_DROPPED_CLICKS_SQL = f"""
WITH {_LABEL_CTE}
SELECT seq, user_id, url, ts_ms, window_end_ms FROM l WHERE url IS NOT NULL AND status = 'dropped'
"""
