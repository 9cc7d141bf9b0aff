"""Joins of clicks, orders and payments: windowed, interval, co-group, history, reconciliation.

Time-bounded joins are equi-joins on (key, time bucket) plus a filter, so no pair outside
the bound is ever formed and a hot key is spread over its buckets; adaptive execution
splits any bucket that is still skewed. Only tables with a proven size bound are
broadcast.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.ordered import Running, running_in_time
from eventide.operators.windows import assign_windows
from eventide.plans.sequences import order_paid_matches
from eventide.sources.tables import actions, clicks, created_orders, table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIVE_SECONDS = 5_000


def _orders_and_clicks(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    orders = created_orders(spark, root).select(
        F.col("seq").alias("order_seq"), "order_id", "user_id", F.col("ts_ms").alias("order_ts_ms")
    )
    cl = clicks(spark, root, ["seq", "user_id", "ts_ms"]).select(
        F.col("seq").alias("click_seq"), "user_id", F.col("ts_ms").alias("click_ts_ms")
    )
    return orders, cl


def window_join(spark: SparkSession, root: str, size_ms: int = FIVE_SECONDS) -> DataFrame:
    """Each order paired with the same user's clicks in the same tumbling window."""
    orders, cl = _orders_and_clicks(spark, root)
    o = assign_windows(orders, "order_ts_ms", size_ms).drop("window_end_ms")
    c = assign_windows(cl, "click_ts_ms", size_ms).drop("window_end_ms")
    joined = o.join(c, ["user_id", "window_start_ms"])
    return joined.select("order_seq", "click_seq", "user_id", "window_start_ms", "order_ts_ms", "click_ts_ms")


WINDOW_JOIN_SQL = """
WITH o AS (SELECT * FROM order_events WHERE event_type = 'create'),
c AS (SELECT DISTINCT seq, user_id, ts_ms FROM page_clicks WHERE ts_ms IS NOT NULL)
SELECT o.seq AS order_seq, c.seq AS click_seq, o.user_id, o.ts_ms - o.ts_ms % 5000 AS window_start_ms,
       o.ts_ms AS order_ts_ms, c.ts_ms AS click_ts_ms
FROM o JOIN c ON o.user_id = c.user_id AND o.ts_ms - o.ts_ms % 5000 = c.ts_ms - c.ts_ms % 5000
"""


def interval_join(spark: SparkSession, root: str, lower_ms: int = -5_000, upper_ms: int = 10_000) -> DataFrame:
    """Each order paired with the user's clicks from ``lower_ms`` to ``upper_ms`` around it.

    Clicks are bucketed by ``upper - lower``; an order's range touches at most two
    buckets, so the order is sent to those and joined on (user, bucket).
    """
    width = upper_ms - lower_ms
    orders, cl = _orders_and_clicks(spark, root)
    lo = F.floor((F.col("order_ts_ms") + F.lit(lower_ms)) / width).cast("bigint")
    hi = F.floor((F.col("order_ts_ms") + F.lit(upper_ms)) / width).cast("bigint")
    o = orders.withColumn("_b", F.explode(F.sequence(lo, hi)))
    c = cl.withColumn("_b", F.floor(F.col("click_ts_ms") / width).cast("bigint"))
    joined = o.join(c, ["user_id", "_b"]).where(
        F.col("click_ts_ms").between(F.col("order_ts_ms") + F.lit(lower_ms), F.col("order_ts_ms") + F.lit(upper_ms))
    )
    return joined.select("order_seq", "order_id", "click_seq", "user_id", "order_ts_ms", "click_ts_ms")


INTERVAL_JOIN_SQL = """
WITH o AS (SELECT * FROM order_events WHERE event_type = 'create'),
c AS (SELECT DISTINCT seq, user_id, ts_ms FROM page_clicks WHERE ts_ms IS NOT NULL)
SELECT o.seq AS order_seq, o.order_id, c.seq AS click_seq, o.user_id, o.ts_ms AS order_ts_ms, c.ts_ms AS click_ts_ms
FROM o JOIN c ON o.user_id = c.user_id AND c.ts_ms BETWEEN o.ts_ms - 5000 AND o.ts_ms + 10000
"""


def window_cogroup(spark: SparkSession, root: str, size_ms: int = FIVE_SECONDS) -> DataFrame:
    """Per user and window, the sorted event times of its orders and of its clicks.

    A tagged union grouped once by (user, window); each side's list is collected from
    its own rows, so either list may be empty.
    """
    orders, cl = _orders_and_clicks(spark, root)
    tagged = orders.select("user_id", F.col("order_ts_ms").alias("ts"), F.lit(True).alias("_o")).unionByName(
        cl.select("user_id", F.col("click_ts_ms").alias("ts"), F.lit(False).alias("_o"))
    )
    win = assign_windows(tagged, "ts", size_ms)
    return win.groupBy("user_id", "window_start_ms").agg(
        F.array_sort(F.collect_list(F.when(F.col("_o"), F.col("ts")))).alias("order_ts"),
        F.array_sort(F.collect_list(F.when(~F.col("_o"), F.col("ts")))).alias("click_ts"),
    )


WINDOW_COGROUP_SQL = """
WITH o AS (SELECT user_id, ts_ms FROM order_events WHERE event_type = 'create'),
c AS (SELECT DISTINCT seq, user_id, ts_ms FROM page_clicks WHERE ts_ms IS NOT NULL),
u AS (SELECT user_id, ts_ms, true AS is_order FROM o UNION ALL SELECT user_id, ts_ms, false FROM c)
SELECT user_id, ts_ms - ts_ms % 5000 AS window_start_ms,
       coalesce(list_sort(list(ts_ms) FILTER (WHERE is_order)), []) AS order_ts,
       coalesce(list_sort(list(ts_ms) FILTER (WHERE NOT is_order)), []) AS click_ts
FROM u GROUP BY 1, 2
"""


def _payments(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    app = table(spark, root, "app_payments", ["order_id", "channel", "ts_ms"])
    provider = table(spark, root, "provider_payments", ["order_id", "channel", "status", "ts_ms"])
    return app, provider


def history_join(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of app and provider records of one order, over all history."""
    app, provider = _payments(spark, root)
    a = app.select("order_id", F.col("channel").alias("app_channel"), F.col("ts_ms").alias("app_ts_ms"))
    p = provider.select(
        "order_id", F.col("channel").alias("provider_channel"), F.col("status").alias("provider_status"),
        F.col("ts_ms").alias("provider_ts_ms"),
    )
    return a.join(p, "order_id")


HISTORY_JOIN_SQL = """
SELECT a.order_id, a.channel AS app_channel, a.ts_ms AS app_ts_ms, p.channel AS provider_channel,
       p.status AS provider_status, p.ts_ms AS provider_ts_ms
FROM app_payments a JOIN provider_payments p USING (order_id)
"""


RECONCILE_SCHEMA = "order_id string, status string, app_ts_ms bigint, provider_ts_ms bigint, provider_status string"


def _match_order(pdf: pd.DataFrame, wait_ms: int) -> pd.DataFrame:
    """Greedy one-to-one matching of one order's app and provider records."""
    order_id = pdf["order_id"].iloc[0]
    app = pdf[pdf["_side"] == 0].sort_values(["ts_ms", "channel"], kind="stable")
    prov = pdf[pdf["_side"] == 1].copy()
    prov["_null_status"] = prov["status"].isna()
    prov = prov.sort_values(["ts_ms", "_null_status", "status", "channel"], kind="stable")
    p_ts = prov["ts_ms"].tolist()
    p_status = prov["status"].tolist()
    used = [False] * len(p_ts)
    out = []
    for a_ts in app["ts_ms"].tolist():
        hit = None
        for i, t in enumerate(p_ts):
            if not used[i] and 0 <= t - a_ts <= wait_ms:
                hit = i
                break
        if hit is None:
            out.append((order_id, "app_only", a_ts, None, None))
        else:
            used[hit] = True
            out.append((order_id, "matched", a_ts, p_ts[hit], p_status[hit]))
    for i, t in enumerate(p_ts):
        if not used[i]:
            out.append((order_id, "provider_only", None, t, p_status[i]))
    return pd.DataFrame(out, columns=["order_id", "status", "app_ts_ms", "provider_ts_ms", "provider_status"])


def reconcile_payments(spark: SparkSession, root: str, wait_ms: int = 5_000) -> DataFrame:
    """Match app payment reports with provider notices per order; report every record.

    Orders with at most one record on each side, the common case, are settled by one
    aggregation. Orders with repeated records need the greedy one-to-one pairing (app
    records oldest first, each taking the first unused notice in time) and go to a grouped
    pandas function; those groups hold one order's repeated reports.
    """
    app, provider = _payments(spark, root)
    tagged = app.select("order_id", "channel", F.lit(None).cast("string").alias("status"), "ts_ms", F.lit(0).alias("_side")).unionByName(
        provider.select("order_id", "channel", "status", "ts_ms", F.lit(1).alias("_side"))
    )
    is_app, is_notice = F.col("_side") == 0, F.col("_side") == 1
    orders = tagged.groupBy("order_id").agg(
        F.greatest(F.count(F.when(is_app, 1)), F.count(F.when(is_notice, 1))).alias("_most"),
        F.min(F.when(is_app, F.col("ts_ms"))).alias("_app"),
        F.min(F.when(is_notice, F.col("ts_ms"))).alias("_notice"),
        F.max("status").alias("_status"),
    )

    def result(status: str, *values: Column) -> Column:
        names = ("app_ts_ms", "provider_ts_ms", "provider_status")
        return F.struct(F.lit(status).alias("status"), *[v.alias(n) for n, v in zip(names, values, strict=True)])

    no_time, no_status = F.lit(None).cast("bigint"), F.lit(None).cast("string")
    matched = F.array(result("matched", F.col("_app"), F.col("_notice"), F.col("_status")))
    apart = F.array(
        F.when(F.col("_app").isNotNull(), result("app_only", F.col("_app"), no_time, no_status)),
        F.when(F.col("_notice").isNotNull(), result("provider_only", no_time, F.col("_notice"), F.col("_status"))),
    )
    in_time = (F.col("_notice") - F.col("_app")).between(0, wait_ms)
    single = orders.where(F.col("_most") == 1).select("order_id", F.inline(F.array_compact(F.when(in_time, matched).otherwise(apart))))
    repeated = tagged.join(orders.where(F.col("_most") > 1).select("order_id"), "order_id", "left_semi")
    greedy = repeated.groupBy("order_id").applyInPandas(lambda pdf: _match_order(pdf, wait_ms), RECONCILE_SCHEMA)
    return single.unionByName(greedy)


def _rules_in_force(rules: DataFrame) -> DataFrame:
    """Each rule with the interval it is in force: from its start to the next rule's start."""
    w = Window.orderBy("effective_from_ms", "rule_id")
    return rules.select(
        "rule_id", "action1", "action2", "effective_from_ms",
        F.lead("effective_from_ms").over(w).alias("_until"),
    )


def broadcast_rule_match(spark: SparkSession, root: str) -> DataFrame:
    """Alert when a user's previous and current actions equal the rule in force.

    The previous action comes from a keyed scan. Spark broadcasts
    the rules while they are small; the match is an equi-join on both actions, then a
    check that the rule was the one in force at the current action's time.
    """
    rows = running_in_time(
        actions(spark, root),
        ["ts_ms", "seq"],
        [Running("_prev", "last", F.struct(F.col("seq").alias("seq"), F.col("action").alias("action")))],
        keys=["user_id"],
        inclusive=False,
    ).where(F.col("_prev").isNotNull())
    cand = rows.select("seq", "user_id", "ts_ms", F.col("_prev.seq").alias("prev_seq"),
                       F.col("_prev.action").alias("action1"), F.col("action").alias("action2"))
    return match_rules(cand, table(spark, root, "action_rules"))


def match_rules(pairs: DataFrame, rules: DataFrame) -> DataFrame:
    """``seq, user_id, prev_seq, rule_id`` of the pairs of actions that the rule in force at their time names."""
    joined = pairs.join(_rules_in_force(rules), ["action1", "action2"]).where(
        (F.col("effective_from_ms") <= F.col("ts_ms")) & (F.col("_until").isNull() | (F.col("ts_ms") < F.col("_until")))
    )
    return joined.select("seq", "user_id", "prev_seq", "rule_id")


BROADCAST_RULE_MATCH_SQL = """
WITH a AS (SELECT DISTINCT seq, user_id, action, ts_ms FROM user_actions),
p AS (SELECT *, lag(action) OVER w AS prev_action, lag(seq) OVER w AS prev_seq, row_number() OVER w AS rn
      FROM a WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq)),
r AS (SELECT p.seq, p.user_id, p.prev_seq, p.prev_action, p.action,
             (SELECT rule_id FROM action_rules ar WHERE ar.effective_from_ms <= p.ts_ms
              ORDER BY effective_from_ms DESC, rule_id DESC LIMIT 1) AS rid FROM p WHERE rn > 1)
SELECT r.seq, r.user_id, r.prev_seq, r.rid AS rule_id FROM r JOIN action_rules ar ON ar.rule_id = r.rid
WHERE ar.action1 = r.prev_action AND ar.action2 = r.action
"""


def order_payment_audit(spark: SparkSession, root: str, wait_ms: int = 5_000) -> DataFrame:
    """One audit row per order id seen in the order events or either payment table."""
    events = table(spark, root, "order_events", ["order_id", "event_type"])
    life = events.groupBy("order_id").agg(F.max(F.col("event_type") == "create").alias("has_create"))
    paid = order_paid_matches(spark, root).select("order_id").distinct().withColumn("paid_in_time", F.lit(True))
    app, provider = _payments(spark, root)
    reports = app.groupBy("order_id").agg(F.count(F.lit(1)).alias("app_reports"))
    success = provider.groupBy("order_id").agg(F.count(F.when(F.col("status") == "success", 1)).alias("provider_success"))
    bucket = F.floor(F.col("ts_ms") / wait_ms).cast("bigint")
    a = app.select("order_id", F.col("ts_ms").alias("a_ts"), F.explode(F.array(bucket, bucket + 1)).alias("_b"))
    p = provider.select("order_id", F.col("ts_ms").alias("p_ts"), bucket.alias("_b"))
    pairs = a.join(p, ["order_id", "_b"]).where((F.col("p_ts") - F.col("a_ts")).between(0, wait_ms))
    matched = pairs.select("order_id").distinct().withColumn("matched", F.lit(True))
    ids = (
        events.select("order_id").unionByName(app.select("order_id")).unionByName(provider.select("order_id")).distinct()
    )
    out = ids.join(life, "order_id", "left").join(paid, "order_id", "left").join(reports, "order_id", "left")
    out = out.join(success, "order_id", "left").join(matched, "order_id", "left")
    return out.select(
        "order_id",
        F.coalesce("has_create", F.lit(False)).alias("has_create"),
        F.coalesce("paid_in_time", F.lit(False)).alias("paid_in_time"),
        F.coalesce("app_reports", F.lit(0)).cast("bigint").alias("app_reports"),
        F.coalesce("provider_success", F.lit(0)).cast("bigint").alias("provider_success"),
        F.coalesce("matched", F.lit(False)).alias("matched"),
    )


ORDER_PAYMENT_AUDIT_SQL = """
WITH c AS (SELECT *, coalesce(sum(CASE WHEN event_type = 'pay' THEN 1 ELSE 0 END) OVER (PARTITION BY order_id ORDER BY ts_ms, seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pays FROM order_events),
paid AS (SELECT DISTINCT cr.order_id FROM c cr JOIN c py ON cr.order_id = py.order_id AND cr.pays = py.pays
         WHERE cr.event_type = 'create' AND py.event_type = 'pay' AND py.ts_ms - cr.ts_ms < 900000),
ids AS (SELECT order_id FROM order_events UNION SELECT order_id FROM app_payments UNION SELECT order_id FROM provider_payments),
life AS (SELECT order_id, bool_or(coalesce(event_type = 'create', false)) AS has_create FROM order_events GROUP BY 1),
rep AS (SELECT order_id, count(*) AS n FROM app_payments GROUP BY 1),
suc AS (SELECT order_id, count(*) FILTER (WHERE status = 'success') AS n FROM provider_payments GROUP BY 1),
mat AS (SELECT DISTINCT a.order_id FROM app_payments a JOIN provider_payments p
        ON a.order_id = p.order_id AND p.ts_ms - a.ts_ms BETWEEN 0 AND 5000)
SELECT ids.order_id, coalesce(life.has_create, false) AS has_create, paid.order_id IS NOT NULL AS paid_in_time,
       coalesce(rep.n, 0) AS app_reports, coalesce(suc.n, 0) AS provider_success, mat.order_id IS NOT NULL AS matched
FROM ids LEFT JOIN life USING (order_id) LEFT JOIN paid USING (order_id) LEFT JOIN rep USING (order_id)
LEFT JOIN suc USING (order_id) LEFT JOIN mat USING (order_id)
"""
