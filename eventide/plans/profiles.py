"""One profile per user, from clicks, logins, orders and actions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.windows import floor_to
from eventide.sources.tables import actions, logins, order_events, page_rows

DAY_MS = 86_400_000
COUNTS = ["clicks", "failed_logins", "orders", "paid_orders", "carts"]


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each user's clicks, failed logins, orders and carts, the top URL, and the active time.

    Each table is first reduced to a row per user, day and detail. Clicks are dealt by user and
    URL, so a hot user spreads over the URLs and the days of a URL are summed in place.
    """
    day = floor_to("ts_ms", DAY_MS).alias("day")
    span = [F.min("ts_ms").alias("first"), F.max("ts_ms").alias("last")]
    is_a = lambda column, value: F.coalesce(F.col(column) == value, F.lit(False))

    viewed = page_rows(spark, root, ["seq", "user_id", "url", "ts_ms"]).repartition("user_id", "url")
    viewed = viewed.groupBy("user_id", "url", day).agg(F.count("*").alias("clicks"), *span)
    views = F.sum("clicks").over(Window.partitionBy("user_id", "url"))
    viewed = viewed.withColumn("top", F.when(F.col("url").isNotNull(), F.struct((-views).alias("n"), "url"))).drop("url")

    tried = logins(spark, root).groupBy("user_id", day).agg(F.count_if(is_a("event_type", "fail")).alias("failed_logins"), *span)
    acted = actions(spark, root).groupBy("user_id", day).agg(F.count_if(is_a("action", "cart")).alias("carts"), *span)

    order = Window.partitionBy("user_id", "order_id")
    first = F.row_number().over(order.orderBy("seq")) == 1
    created, paid = (F.max(is_a("event_type", kind)).over(order) for kind in ("create", "pay"))
    bought = order_events(spark, root).select("user_id", "ts_ms", (first & created).alias("order"), (first & created & paid).alias("paid"))
    bought = bought.groupBy("user_id", day).agg(F.count_if("order").alias("orders"), F.count_if("paid").alias("paid_orders"), *span)

    days = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [viewed, tried, acted, bought])
    days = days.groupBy("user_id", "day").agg(*[F.sum(c).alias(c) for c in COUNTS], F.min("top").alias("top"), F.min("first").alias("first"), F.max("last").alias("last"))
    total = {c: F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS}
    return days.groupBy("user_id").agg(
        total.pop("clicks"), F.min("top")["url"].alias("top_url"), *total.values(),
        F.min("first").alias("first_ts_ms"), F.max("last").alias("last_ts_ms"), F.count("day").alias("active_days"),
    )


USER_PROFILES_SQL = """
WITH c AS (SELECT DISTINCT seq, user_id, url, ts_ms FROM page_clicks),
l AS (SELECT DISTINCT seq, user_id, event_type, ts_ms FROM login_events),
a AS (SELECT DISTINCT seq, user_id, action, ts_ms FROM user_actions),
r AS (SELECT user_id, ts_ms, 'click' AS what FROM c
      UNION ALL SELECT user_id, ts_ms, CASE WHEN event_type = 'fail' THEN 'fail' END FROM l
      UNION ALL SELECT user_id, ts_ms, CASE WHEN action = 'cart' THEN 'cart' END FROM a
      UNION ALL SELECT user_id, ts_ms, NULL FROM order_events),
u AS (SELECT user_id, url, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, url) AS place FROM c WHERE url IS NOT NULL GROUP BY 1, 2),
o AS (SELECT user_id, count(DISTINCT order_id) AS orders,
             count(DISTINCT order_id) FILTER (WHERE (user_id, order_id) IN (SELECT (user_id, order_id) FROM order_events WHERE event_type = 'pay')) AS paid_orders
      FROM order_events WHERE event_type = 'create' GROUP BY 1)
SELECT r.user_id, count(*) FILTER (WHERE what = 'click') AS clicks, any_value(u.url) AS top_url, count(*) FILTER (WHERE what = 'fail') AS failed_logins,
       coalesce(any_value(orders), 0) AS orders, coalesce(any_value(paid_orders), 0) AS paid_orders, count(*) FILTER (WHERE what = 'cart') AS carts,
       min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms, count(DISTINCT ts_ms // 86400000) AS active_days
FROM r LEFT JOIN u ON u.user_id = r.user_id AND place = 1 LEFT JOIN o ON o.user_id = r.user_id GROUP BY r.user_id
"""
