"""What came before an order: the page that its user viewed last, and the login it was made under."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.asof import with_latest
from eventide.operators.ordered import Running, running_in_time
from eventide.plans.sequences import FAIL, order_paid_matches
from eventide.sources.tables import clicks, created_orders, logins, order_events


def order_attribution_by_page(spark: SparkSession, root: str) -> DataFrame:
    """Views, orders and orders paid within 15 minutes of each page.

    An order is credited to the page that its user viewed last, however long before. Orders
    without such a view are credited to a null page, so all orders are counted.
    """
    views = clicks(spark, root, ["seq", "user_id", "url", "ts_ms"]).where(F.col("url").isNotNull())
    credited = with_latest(created_orders(spark, root), views, ["user_id"], ["url"], "view")
    paid = order_paid_matches(spark, root).select(F.col("create_seq").alias("seq"), F.lit(1).alias("paid"))
    credited = credited.join(paid, "seq", "left").select(F.col("view.url").alias("url"), F.lit(0).alias("view"), F.lit(1).alias("order"), F.coalesce("paid", F.lit(0)).alias("paid"))
    both = credited.unionByName(views.select("url", F.lit(1).alias("view"), F.lit(0).alias("order"), F.lit(0).alias("paid")))
    return both.groupBy("url").agg(F.sum("view").alias("views"), F.sum("order").alias("orders"), F.sum("paid").alias("paid_orders"))


ORDER_ATTRIBUTION_BY_PAGE_SQL = """
WITH v AS (SELECT DISTINCT seq, user_id, url, ts_ms FROM page_clicks WHERE ts_ms IS NOT NULL AND url IS NOT NULL),
o AS (SELECT * FROM order_events WHERE event_type = 'create'),
credited AS (SELECT o.seq, arg_max(v.url, (v.ts_ms, v.seq)) AS url
             FROM o LEFT JOIN v ON v.user_id = o.user_id AND v.ts_ms <= o.ts_ms GROUP BY o.seq),
next_pay AS (SELECT o.seq, min(p.ts_ms) - any_value(o.ts_ms) AS after
             FROM o JOIN order_events p ON p.order_id = o.order_id AND p.event_type = 'pay' AND (p.ts_ms, p.seq) > (o.ts_ms, o.seq) GROUP BY o.seq),
r AS (SELECT url, 0 AS v, 1 AS o, coalesce(after < 900000, false)::INTEGER AS p FROM credited LEFT JOIN next_pay USING (seq)
      UNION ALL SELECT url, 1, 0, 0 FROM v)
SELECT url, sum(v)::BIGINT AS views, sum(o)::BIGINT AS orders, sum(p)::BIGINT AS paid_orders FROM r GROUP BY url
"""


def takeover_order_alerts(spark: SparkSession, root: str, min_fails: int = 3) -> DataFrame:
    """Orders under a login that succeeded only after ``min_fails`` or more failures in a row.

    The login of an order is its user's last successful one, however long before. ``paid``
    tells whether the order was paid at any time after its creation.
    """
    order = ["ts_ms", "seq"]
    placed = running_in_time(logins(spark, root), order, [Running("_pos", "count")], keys=["user_id"])
    other = F.when(~F.coalesce(F.col("event_type") == FAIL, F.lit(False)), F.col("_pos"))
    counted = running_in_time(placed, order, [Running("_other", "max", other)], keys=["user_id"], inclusive=False)
    fails = (F.col("_pos") - 1 - F.coalesce("_other", F.lit(0))).alias("fails")
    entered = counted.where("event_type = 'success'").select("user_id", *order, "ip", F.col("seq").alias("login_seq"), F.col("ts_ms").alias("login_ts_ms"), fails)
    under = with_latest(created_orders(spark, root), entered, ["user_id"], ["login_seq", "login_ts_ms", "ip", "fails"], "login").where(F.col("login.fails") >= min_fails)
    pays = order_events(spark, root).where("event_type = 'pay'").groupBy("order_id").agg(F.max(F.struct(*order)).alias("_last_pay"))
    return under.join(pays, "order_id", "left").select(
        F.col("seq").alias("order_seq"), "order_id", "user_id", F.col("ts_ms").alias("order_ts_ms"), "login.login_seq", "login.login_ts_ms",
        F.col("login.ip").alias("login_ip"), "login.fails", F.coalesce(F.col("_last_pay") > F.struct(*order), F.lit(False)).alias("paid"),
    )


TAKEOVER_ORDER_ALERTS_SQL = """
WITH l AS (SELECT DISTINCT seq, user_id, ip, event_type, ts_ms FROM login_events),
p AS (SELECT *, row_number() OVER w AS pos FROM l WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq)),
f AS (SELECT *, pos - 1 - coalesce(max(CASE WHEN event_type = 'fail' THEN NULL ELSE pos END) OVER (
             PARTITION BY user_id ORDER BY ts_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS fails FROM p),
o AS (SELECT * FROM order_events WHERE event_type = 'create'),
u AS (SELECT o.seq AS order_seq, arg_max(f.seq, (f.ts_ms, f.seq)) AS login_seq
      FROM o JOIN f ON f.user_id = o.user_id AND f.event_type = 'success' AND f.ts_ms <= o.ts_ms GROUP BY o.seq)
SELECT o.seq AS order_seq, o.order_id, o.user_id, o.ts_ms AS order_ts_ms, f.seq AS login_seq, f.ts_ms AS login_ts_ms, f.ip AS login_ip, f.fails,
       EXISTS (SELECT 1 FROM order_events p WHERE p.order_id = o.order_id AND p.event_type = 'pay' AND (p.ts_ms, p.seq) > (o.ts_ms, o.seq)) AS paid
FROM u JOIN o ON o.seq = u.order_seq JOIN f ON f.seq = u.login_seq WHERE f.fails >= 3
"""
