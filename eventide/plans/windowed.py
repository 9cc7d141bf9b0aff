"""Windowed click metrics: counts, unique visitors, top-N, and the lateness rule of a stream.

Each job reads the clicks (page_clicks rows with an event time, one per seq), puts every
click into the windows that were still open when it arrived, and aggregates. The functions
that aggregate take any table of such clicks, so the stream in
``eventide.streaming.windows`` ends in the same reports as the batch jobs.

The ``*_SQL`` constants state the same results in plain SQL over the raw tables; the
tests run them in DuckDB against these jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ranking import top_n
from eventide.operators.windows import assign_windows, counted_windows, open_windows, to_second, views_and_visitors
from eventide.sources.tables import clicks, one_per_seq, table

SECOND = 1000
TEN_SECONDS = 10_000
HOUR = 3_600_000


def arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Event time and arrival of every click; they move the stream's clock, whatever their URL."""
    return table(spark, root, "page_clicks", ["seq", "ts_ms", "arrival_ts"]).where(F.col("ts_ms").isNotNull())


def counted_clicks(spark: SparkSession, root: str, columns: list[str], size_ms: int = TEN_SECONDS,
                   slide_ms: int | None = None, allowed_ms: int = 2_000) -> DataFrame:
    """Clicks with ``columns``, once for each window that was still open when they arrived."""
    rows = clicks(spark, root, ["seq", "ts_ms", "arrival_ts", *columns])
    return counted_windows(rows, arrivals(spark, root), size_ms, slide_ms, allowed_ms)


# --- top-N per sliding window ------------------------------------------------------------

def top_items(counted: DataFrame, item: str, n: int = 2) -> DataFrame:
    """The ``n`` items (``url`` or ``user_id``) with most clicks per window; null items do not count."""
    counts = counted.where(F.col(item).isNotNull()).groupBy("window_start_ms", "window_end_ms", item).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return top_n(counts, ["window_start_ms"], item, n).select("window_start_ms", "window_end_ms", "rank", item, "cnt")


def sliding_top_urls(spark: SparkSession, root: str) -> DataFrame:
    """The two most viewed URLs in each 10 s window sliding by 5 s, as the stream emits them."""
    return top_items(counted_clicks(spark, root, ["url"], slide_ms=5_000, allowed_ms=0), "url")


def sliding_top_users(spark: SparkSession, root: str) -> DataFrame:
    """The two most active users in each 10 s window sliding by 5 s."""
    return top_items(counted_clicks(spark, root, ["user_id"], slide_ms=5_000, allowed_ms=0), "user_id")


_CLICKS_CTE = """
clicks AS (SELECT DISTINCT seq, user_id, url, ts_ms, arrival_ts FROM page_clicks WHERE ts_ms IS NOT NULL),
seen AS (SELECT *, max(ts_ms) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
         FROM clicks)"""

SLIDING_TOP_URLS_SQL = f"""
WITH {_CLICKS_CTE},
win AS (SELECT s.*, s.ts_ms - s.ts_ms % 5000 - k.k * 5000 AS window_start_ms
        FROM seen s CROSS JOIN range(0, 2) AS k(k) WHERE s.url IS NOT NULL),
cnt AS (SELECT window_start_ms, window_start_ms + 10000 AS window_end_ms, url, count(*) AS cnt
        FROM win WHERE seen IS NULL OR seen < window_start_ms + 10000 GROUP BY 1, 2, 3)
SELECT window_start_ms, window_end_ms, CAST(rank AS INTEGER) AS rank, url, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start_ms ORDER BY cnt DESC, url) AS rank FROM cnt)
WHERE rank <= 2
"""

SLIDING_TOP_USERS_SQL = f"""
WITH {_CLICKS_CTE},
win AS (SELECT s.*, s.ts_ms - s.ts_ms % 5000 - k.k * 5000 AS window_start_ms
        FROM seen s CROSS JOIN range(0, 2) AS k(k)),
cnt AS (SELECT window_start_ms, window_start_ms + 10000 AS window_end_ms, user_id, count(*) AS cnt
        FROM win WHERE seen IS NULL OR seen < window_start_ms + 10000 GROUP BY 1, 2, 3)
SELECT window_start_ms, window_end_ms, CAST(rank AS INTEGER) AS rank, user_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start_ms ORDER BY cnt DESC, user_id) AS rank FROM cnt)
WHERE rank <= 2
"""


# --- tumbling and sliding window aggregates with a 2 s watermark delay ---------------------

def url_counts(counted: DataFrame) -> DataFrame:
    """Views per URL and window."""
    return counted.where(F.col("url").isNotNull()).groupBy("url", "window_start_ms", "window_end_ms").agg(
        F.count(F.lit(1)).alias("cnt")
    )


def url_window_count(spark: SparkSession, root: str) -> DataFrame:
    """Views per URL per 10 s tumbling window, with the window bounds."""
    return url_counts(counted_clicks(spark, root, ["url"]))


URL_WINDOW_COUNT_SQL = f"""
WITH {_CLICKS_CTE}
SELECT url, ts_ms - ts_ms % 10000 AS window_start_ms, ts_ms - ts_ms % 10000 + 10000 AS window_end_ms, count(*) AS cnt
FROM seen WHERE url IS NOT NULL AND (seen IS NULL OR seen < ts_ms - ts_ms % 10000 + 12000)
GROUP BY 1, 2, 3
"""


def visitor_counts(counted: DataFrame) -> DataFrame:
    """Exact distinct users per window.

    Distinct users are found by grouping on (window, user) first, which Spark partially
    aggregates map-side, and then counting per window; no per-window set is built.
    """
    pairs = counted.select("window_start_ms", "window_end_ms", "user_id").distinct()
    return pairs.groupBy("window_start_ms", "window_end_ms").agg(F.count(F.lit(1)).alias("uv"))


def window_unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct users per 10 s tumbling window."""
    return visitor_counts(counted_clicks(spark, root, ["user_id"]))


WINDOW_UNIQUE_VISITORS_SQL = f"""
WITH {_CLICKS_CTE}
SELECT ts_ms - ts_ms % 10000 AS window_start_ms, ts_ms - ts_ms % 10000 + 10000 AS window_end_ms,
       count(DISTINCT user_id) AS uv
FROM seen WHERE seen IS NULL OR seen < ts_ms - ts_ms % 10000 + 12000
GROUP BY 1, 2
"""


def views_per_visitor(counted: DataFrame) -> DataFrame:
    """Page views, unique visitors and their ratio per window."""
    per_user = counted.groupBy("window_start_ms", "window_end_ms", "user_id").agg(F.count(F.lit(1)).alias("c"))
    out = per_user.groupBy("window_start_ms", "window_end_ms").agg(
        F.sum("c").cast("bigint").alias("pv"), F.count(F.lit(1)).alias("uv")
    )
    return out.withColumn("ratio", F.col("pv").cast("double") / F.col("uv").cast("double"))


def window_pv_per_uv(spark: SparkSession, root: str, slide_ms: int = 2_000) -> DataFrame:
    """Page views per unique visitor in 10 s windows sliding by 2 s."""
    rows = clicks(spark, root, ["seq", "user_id", "ts_ms", "arrival_ts"])
    ranged = open_windows(rows, arrivals(spark, root), TEN_SECONDS, slide_ms, allowed_ms=2_000)
    counts = views_and_visitors(ranged, "user_id", TEN_SECONDS, slide_ms)
    return counts.select(
        "window_start_ms", (F.col("window_start_ms") + F.lit(TEN_SECONDS)).alias("window_end_ms"), "pv", "uv",
        (F.col("pv").cast("double") / F.col("uv").cast("double")).alias("ratio"),
    )


WINDOW_PV_PER_UV_SQL = f"""
WITH {_CLICKS_CTE},
win AS (SELECT s.*, s.ts_ms - s.ts_ms % 2000 - k.k * 2000 AS window_start_ms
        FROM seen s CROSS JOIN range(0, 5) AS k(k))
SELECT window_start_ms, window_start_ms + 10000 AS window_end_ms, count(*) AS pv, count(DISTINCT user_id) AS uv,
       CAST(count(*) AS DOUBLE) / count(DISTINCT user_id) AS ratio
FROM win WHERE seen IS NULL OR seen < window_start_ms + 12000
GROUP BY 1, 2
"""


def mean_times(counted: DataFrame) -> DataFrame:
    """Integer mean event time per user and window (exact decimal sum)."""
    agg = counted.groupBy("user_id", "window_start_ms", "window_end_ms").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum(F.col("ts_ms").cast("decimal(38,0)")).alias("_sum")
    )
    avg = F.expr("CAST(_sum div cnt AS BIGINT)")
    return agg.select("user_id", "window_start_ms", "window_end_ms", "cnt", avg.alias("avg_ts_ms"))


def window_avg_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Integer mean event time per user per 10 s tumbling window."""
    return mean_times(counted_clicks(spark, root, ["user_id"]))


WINDOW_AVG_TIMESTAMP_SQL = f"""
WITH {_CLICKS_CTE}
SELECT user_id, ts_ms - ts_ms % 10000 AS window_start_ms, ts_ms - ts_ms % 10000 + 10000 AS window_end_ms,
       count(*) AS cnt, CAST(trunc(sum(CAST(ts_ms AS HUGEINT)) / count(*)) AS BIGINT) AS avg_ts_ms
FROM seen WHERE seen IS NULL OR seen < ts_ms - ts_ms % 10000 + 12000
GROUP BY 1, 2, 3
"""


def window_apply(spark: SparkSession, root: str) -> DataFrame:
    """All counted clicks of one user and 10 s window at once: their count and distinct URLs.

    The per-window work is an aggregate over the whole group (count, sorted set of URLs),
    so Spark keeps it as a partial plus final aggregation instead of shipping every row of
    a group to one Python worker.
    """
    counted = counted_clicks(spark, root, ["user_id", "url"])
    return counted.groupBy("user_id", "window_start_ms", "window_end_ms").agg(
        F.count(F.lit(1)).alias("cnt"), F.array_sort(F.collect_set("url")).alias("urls")
    )


WINDOW_APPLY_SQL = f"""
WITH {_CLICKS_CTE}
SELECT user_id, ts_ms - ts_ms % 10000 AS window_start_ms, ts_ms - ts_ms % 10000 + 10000 AS window_end_ms,
       count(*) AS cnt, coalesce(list_sort(list_distinct(list(url) FILTER (WHERE url IS NOT NULL))), []) AS urls
FROM seen WHERE seen IS NULL OR seen < ts_ms - ts_ms % 10000 + 12000
GROUP BY 1, 2, 3
"""


# --- second-precision event time (the table jobs) ------------------------------------------

# Window bounds and the 1 s delay are whole seconds, so a click's windows, and the clicks
# that close them, are the same for its exact time and for its time cut to the second.

def user_counts(counted: DataFrame) -> DataFrame:
    """Clicks per user and window."""
    return counted.groupBy("user_id", "window_start_ms", "window_end_ms").agg(F.count(F.lit(1)).alias("cnt"))


def tumble_count(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per user per 10 s tumbling window on second-precision time, 1 s watermark."""
    return user_counts(counted_clicks(spark, root, ["user_id"], allowed_ms=SECOND))


_SECOND_CTE = f"""{_CLICKS_CTE},
sec AS (SELECT *, ts_ms - ts_ms % 1000 AS et_ms, seen - seen % 1000 AS seen_et FROM seen)"""

TUMBLE_COUNT_SQL = f"""
WITH {_SECOND_CTE}
SELECT user_id, et_ms - et_ms % 10000 AS window_start_ms, et_ms - et_ms % 10000 + 10000 AS window_end_ms, count(*) AS cnt
FROM sec WHERE seen_et IS NULL OR seen_et < et_ms - et_ms % 10000 + 11000
GROUP BY 1, 2, 3
"""


def hop_count(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per user in 10 s windows sliding by 5 s, on second-precision time."""
    return user_counts(counted_clicks(spark, root, ["user_id"], slide_ms=5_000, allowed_ms=SECOND))


HOP_COUNT_SQL = f"""
WITH {_SECOND_CTE},
win AS (SELECT s.*, s.et_ms - s.et_ms % 5000 - k.k * 5000 AS window_start_ms FROM sec s CROSS JOIN range(0, 2) AS k(k))
SELECT user_id, window_start_ms, window_start_ms + 10000 AS window_end_ms, count(*) AS cnt
FROM win WHERE seen_et IS NULL OR seen_et < window_start_ms + 11000
GROUP BY 1, 2, 3
"""


def top_viewers(counted: DataFrame) -> DataFrame:
    """The two users with most page views (clicks with a URL) per window."""
    counts = counted.groupBy("window_start_ms", "window_end_ms", "user_id").agg(F.count("url").alias("cnt"))
    ranked = top_n(counts, ["window_start_ms"], "user_id", 2)
    return ranked.select("window_start_ms", "window_end_ms", "rank", "user_id", "cnt")


def tumbling_top_users(spark: SparkSession, root: str) -> DataFrame:
    """The two most active users per 10 s tumbling window on second-precision time."""
    return top_viewers(counted_clicks(spark, root, ["user_id", "url"], allowed_ms=SECOND))


TUMBLING_TOP_USERS_SQL = f"""
WITH {_SECOND_CTE},
cnt AS (SELECT et_ms - et_ms % 10000 AS window_start_ms, et_ms - et_ms % 10000 + 10000 AS window_end_ms,
               user_id, count(url) AS cnt
        FROM sec WHERE seen_et IS NULL OR seen_et < et_ms - et_ms % 10000 + 11000 GROUP BY 1, 2, 3)
SELECT window_start_ms, window_end_ms, CAST(rank AS INTEGER) AS rank, user_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start_ms ORDER BY cnt DESC, user_id) AS rank FROM cnt)
WHERE rank <= 2
"""


def cumulate_count(spark: SparkSession, root: str, step_ms: int = 5_000, size_ms: int = TEN_SECONDS) -> DataFrame:
    """Clicks per user in windows sharing a start and growing by ``step_ms`` up to ``size_ms``.

    Counts are taken once per step, then each step's count is added to every window of
    its period that ends at or after the step: the expansion is per step, not per click.
    """
    if size_ms % step_ms:
        raise ValueError("size must be a multiple of step")
    base = clicks(spark, root, ["seq", "user_id", "ts_ms"]).withColumn("et_ms", to_second("ts_ms"))
    steps = assign_windows(base, "et_ms", step_ms).groupBy("user_id", "window_start_ms").agg(
        F.count(F.lit(1)).alias("c")
    )
    steps = steps.withColumn("period_start", F.col("window_start_ms") - F.pmod("window_start_ms", F.lit(size_ms)))
    ends = F.sequence(F.col("window_start_ms") + F.lit(step_ms), F.col("period_start") + F.lit(size_ms), F.lit(step_ms))
    grown = steps.select("user_id", "period_start", "c", F.explode(ends).alias("window_end_ms"))
    return grown.groupBy("user_id", F.col("period_start").alias("window_start_ms"), "window_end_ms").agg(
        F.sum("c").cast("bigint").alias("cnt")
    )


CUMULATE_COUNT_SQL = """
WITH clicks AS (SELECT DISTINCT seq, user_id, ts_ms FROM page_clicks WHERE ts_ms IS NOT NULL),
sec AS (SELECT user_id, ts_ms - ts_ms % 1000 AS et FROM clicks),
win AS (SELECT user_id, et - et % 10000 AS window_start_ms, et - et % 10000 + 5000 AS window_end_ms FROM sec
        WHERE et % 10000 < 5000
        UNION ALL
        SELECT user_id, et - et % 10000, et - et % 10000 + 10000 FROM sec)
SELECT user_id, window_start_ms, window_end_ms, count(*) AS cnt FROM win GROUP BY 1, 2, 3
"""


def table_aggregate_top2(spark: SparkSession, root: str) -> DataFrame:
    """The two largest per-user click counts of each 10 s window, with ranks 1 and 2."""
    rows = table(spark, root, "page_clicks", ["seq", "user_id", "ts_ms"]).where(F.col("ts_ms").isNotNull())
    base = one_per_seq(assign_windows(rows, "ts_ms", TEN_SECONDS), ("window_end_ms", "user_id"))
    counts = base.groupBy("window_end_ms", "user_id").agg(F.count(F.lit(1)).alias("value"))
    ranked = top_n(counts, ["window_end_ms"], "user_id", 2, value="value")
    return ranked.select("window_end_ms", "value", "rank")


TABLE_AGGREGATE_TOP2_SQL = """
WITH clicks AS (SELECT DISTINCT seq, user_id, ts_ms FROM page_clicks WHERE ts_ms IS NOT NULL),
cnt AS (SELECT ts_ms - ts_ms % 10000 + 10000 AS window_end_ms, user_id, count(*) AS value FROM clicks GROUP BY 1, 2)
SELECT window_end_ms, value, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY value DESC, user_id) AS rank FROM cnt)
WHERE rank <= 2
"""


# --- hourly dashboards ---------------------------------------------------------------------

def url_hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Per URL and hour: page views, exact unique visitors and the most active visitor."""
    base = clicks(spark, root, ["seq", "user_id", "url", "ts_ms"]).where(F.col("url").isNotNull())
    per_user = assign_windows(base, "ts_ms", HOUR).groupBy("url", "window_start_ms", "user_id").agg(
        F.count(F.lit(1)).alias("c")
    )
    return per_user.groupBy("url", "window_start_ms").agg(
        F.sum("c").cast("bigint").alias("pv"),
        F.count(F.lit(1)).alias("uv"),
        F.min_by("user_id", F.struct(-F.col("c"), F.col("user_id"))).alias("top_user"),
    )


URL_HOURLY_TRAFFIC_SQL = """
WITH clicks AS (SELECT DISTINCT seq, user_id, url, ts_ms FROM page_clicks WHERE ts_ms IS NOT NULL AND url IS NOT NULL),
pu AS (SELECT url, ts_ms - ts_ms % 3600000 AS window_start_ms, user_id, count(*) AS c FROM clicks GROUP BY 1, 2, 3)
SELECT url, window_start_ms, sum(c)::BIGINT AS pv, count(*) AS uv, arg_min(user_id, (-c, user_id)) AS top_user
FROM pu GROUP BY 1, 2
"""


def approx_window_unique_visitors(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per hour with HyperLogLog++ sketches (relative error ``rsd``).

    Sketches merge map-side, so each task ships one small sketch per window whatever the
    number of users.
    """
    base = clicks(spark, root, ["seq", "user_id", "ts_ms"])
    return assign_windows(base, "ts_ms", HOUR).groupBy("window_start_ms", "window_end_ms").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("uv_approx")
    )
