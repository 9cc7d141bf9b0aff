"""Visits: how they move from page to page, and how far they get towards a payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.ordered import Running, running_in_time
from eventide.operators.windows import floor_to
from eventide.sources.tables import actions, clicks

HOUR_MS = 3_600_000
ORDER = ["ts_ms", "seq"]


def visit_funnel_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Visits per hour, and those that reach a cart, then an order, then a payment.

    A visit begins with a login and lasts until the user's next one. Scan 1 carries the last
    login and cart to each action. An order counts if a cart came after the login; scan 2
    carries the last such order, which a payment needs.
    """
    at = F.struct(*ORDER)
    steps = actions(spark, root).where(F.col("action").isin("login", "cart", "order", "pay"))
    when = lambda action: F.when(F.col("action") == action, at)
    seen = running_in_time(steps, ORDER, [Running("_login", "max", when("login")), Running("_cart", "max", when("cart"))], keys=["user_id"])
    inside = seen.withColumn("_carted", F.coalesce(F.col("_cart") > F.col("_login"), F.lit(False)))
    ordered = running_in_time(inside, ORDER, [Running("_order", "max", F.when((F.col("action") == "order") & F.col("_carted"), at))], keys=["user_id"])
    has_order = F.coalesce(F.col("_order") > F.col("_login"), F.lit(False))
    visits = ordered.where(F.col("_login").isNotNull()).groupBy("user_id", "_login").agg(
        F.max(F.col("_carted").cast("int")).alias("carted"), F.max(has_order.cast("int")).alias("ordered"),
        F.max((has_order & (F.col("action") == "pay")).cast("int")).alias("paid"),
    )
    return visits.groupBy(floor_to("_login.ts_ms", HOUR_MS).alias("hour_start_ms")).agg(
        F.count("*").alias("visits"), *[F.sum(c).alias(c) for c in ("carted", "ordered", "paid")]
    )


VISIT_FUNNEL_HOURLY_SQL = """
WITH a AS (SELECT DISTINCT seq, user_id, action, ts_ms FROM user_actions),
v AS (SELECT *, count(*) FILTER (WHERE action = 'login') OVER w AS visit FROM a WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq)),
n AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts_ms, seq) AS pos FROM v WHERE visit > 0),
c AS (SELECT user_id, visit, min(ts_ms) AS ts_ms, min(pos) FILTER (WHERE action = 'cart') AS cart FROM n GROUP BY 1, 2),
o AS (SELECT c.*, (SELECT min(pos) FROM n WHERE n.user_id = c.user_id AND n.visit = c.visit AND action = 'order' AND pos > cart) AS ordered FROM c),
p AS (SELECT o.*, (SELECT min(pos) FROM n WHERE n.user_id = o.user_id AND n.visit = o.visit AND action = 'pay' AND pos > ordered) AS paid FROM o)
SELECT ts_ms - ts_ms % 3600000 AS hour_start_ms, count(*) AS visits, count(cart) AS carted, count(ordered) AS ordered, count(paid) AS paid FROM p GROUP BY 1
"""


def page_flow(spark: SparkSession, root: str, gap_ms: int = 10_000) -> DataFrame:
    """Moves from page to page, with a null page before the first and after the last click of a visit.

    A click more than ``gap_ms`` after the user's previous one begins a new visit. A user's
    clicks are cut into slices of time, so a hot user spreads over many tasks. A click less than
    ``gap_ms`` from the border is shown to the slice beyond it too, which then has all it needs.
    """
    slice_ms = 30 * gap_ms
    viewed = clicks(spark, root, ["seq", "user_id", "url", "ts_ms"]).where(F.col("url").isNotNull())
    slices = F.array_distinct(F.array(*[floor_to(F.col("ts_ms") + F.lit(d), slice_ms) for d in (-gap_ms, 0, gap_ms)]))
    by_user = Window.partitionBy("user_id", "_slice").orderBy(*ORDER)
    placed = viewed.withColumn("_slice", F.explode(slices)).select(
        "user_id", "url", "ts_ms", "_slice", F.lag(F.struct("ts_ms", "url")).over(by_user).alias("_before"), F.lead("ts_ms").over(by_user).alias("_next")
    ).where(F.col("_slice") == floor_to("ts_ms", slice_ms))
    came_from = F.when(F.col("ts_ms") - F.col("_before.ts_ms") <= gap_ms, F.col("_before.url"))
    goes_on = F.coalesce(F.col("_next") - F.col("ts_ms") <= gap_ms, F.lit(False))
    move = lambda a, b: F.struct(a.alias("url"), b.alias("next_url"))
    arrival, end = move(came_from, F.col("url")), move(F.col("url"), F.lit(None).cast("string"))
    moves = placed.select("user_id", F.inline(F.when(goes_on, F.array(arrival)).otherwise(F.array(arrival, end))))
    users = moves.groupBy("url", "next_url", "user_id").agg(F.count("*").alias("moves"))
    return users.groupBy("url", "next_url").agg(F.sum("moves").alias("moves"), F.count("*").alias("users"))


PAGE_FLOW_SQL = """
WITH c AS (SELECT DISTINCT seq, user_id, url, ts_ms FROM page_clicks WHERE ts_ms IS NOT NULL AND url IS NOT NULL),
n AS (SELECT user_id, url, ts_ms, lag(ts_ms) OVER w AS before, lag(url) OVER w AS came_from, lead(ts_ms) OVER w AS after
      FROM c WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq)),
m AS (SELECT user_id, CASE WHEN ts_ms - before <= 10000 THEN came_from END AS url, url AS next_url FROM n
      UNION ALL SELECT user_id, url, NULL FROM n WHERE after IS NULL OR after - ts_ms > 10000)
SELECT url, next_url, count(*) AS moves, count(DISTINCT user_id) AS users FROM m GROUP BY 1, 2
"""
