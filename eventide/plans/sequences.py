"""Sequence alerts on logins, user actions and orders.

Logins and actions are taken one per distinct seq and ordered per user by
``(ts_ms, seq)``; orders are grouped by order id. Event types and actions match exactly
(case matters; null matches nothing). See ``eventide.operators.sequences`` for how each
pattern becomes positions, counts and equi-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ordered import Running, rows_before, running_in_time
from eventide.operators.sequences import runs_of
from eventide.sources.tables import actions, logins, order_events

ORDER = ["ts_ms", "seq"]
USER = ["user_id"]
FAIL = "fail"


def _is_fail() -> F.Column:
    return F.coalesce(F.col("event_type") == FAIL, F.lit(False))


def _login_triples(spark: SparkSession, root: str) -> DataFrame:
    """Every login with the two logins before it, when all three are failures."""
    rows = rows_before(logins(spark, root).withColumn("_fail", _is_fail()), ORDER, ["_fail", "seq", "ts_ms"], 2, USER, "_before")
    return rows.where(F.col("_fail") & (F.size("_before") == 2) & F.forall("_before", lambda b: b["_fail"])).select(
        "*", F.col("_before")[0].alias("_one"), F.col("_before")[1].alias("_two")
    )


def login_fail_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Three adjacent failed logins by one user, with all three times; matches overlap."""
    t = _login_triples(spark, root)
    return t.select(
        "user_id", F.col("_one.seq").alias("first_seq"), F.col("_one.ts_ms").alias("first_ts_ms"),
        F.col("_two.ts_ms").alias("second_ts_ms"), F.col("ts_ms").alias("third_ts_ms"),
    )


_LOGINS_CTE = """
l AS (SELECT DISTINCT seq, user_id, ip, event_type, ts_ms FROM login_events),
o AS (SELECT *, coalesce(event_type = 'fail', false) AS f,
             lag(coalesce(event_type = 'fail', false), 1) OVER w AS f1, lag(coalesce(event_type = 'fail', false), 2) OVER w AS f2,
             lag(seq, 2) OVER w AS s2, lag(ts_ms, 1) OVER w AS t1, lag(ts_ms, 2) OVER w AS t2
      FROM l WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq))"""

LOGIN_FAIL_ALERTS_SQL = f"""
WITH {_LOGINS_CTE}
SELECT user_id, s2 AS first_seq, t2 AS first_ts_ms, t1 AS second_ts_ms, ts_ms AS third_ts_ms FROM o WHERE f AND f1 AND f2
"""


def login_fail_repeats(spark: SparkSession, root: str) -> DataFrame:
    """The same matches as one stage repeated three times: the third's seq and all times."""
    t = _login_triples(spark, root)
    return t.select(
        "user_id", F.col("seq").alias("last_seq"),
        F.array("_one.ts_ms", "_two.ts_ms", "ts_ms").alias("fail_ts"),
    )


LOGIN_FAIL_REPEATS_SQL = f"""
WITH {_LOGINS_CTE}
SELECT user_id, seq AS last_seq, [t2, t1, ts_ms] AS fail_ts FROM o WHERE f AND f1 AND f2
"""


# The failure-counting machine: states and, per event, the next state. "fail" advances
# and, in the last state, raises an alert; every other event (null included) resets.
LOGIN_STATES = ("initial", "one", "two")
LOGIN_TRANSITIONS = {
    ("initial", "fail"): "one",
    ("one", "fail"): "two",
    ("two", "fail"): "two",
}
LOGIN_ALERT = ("two", "fail")


def login_state_machine_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Each user's logins through the failure-counting machine; one row per alert."""
    from eventide.operators.machine import run_machine

    rows = logins(spark, root).select("seq", "user_id", "event_type", "ts_ms")
    alerts = run_machine(
        rows, USER, ORDER, "event_type", LOGIN_STATES, LOGIN_TRANSITIONS, "initial", [LOGIN_ALERT]
    )
    return alerts.select("user_id", "seq", "ts_ms")


LOGIN_STATE_MACHINE_ALERTS_SQL = f"""
WITH {_LOGINS_CTE}
SELECT user_id, seq, ts_ms FROM o WHERE f AND f1 AND f2
"""


def match_skipping(spark: SparkSession, root: str) -> DataFrame:
    """Three-failure matches without overlap: each run of k failures gives floor(k/3)."""
    rows = runs_of(logins(spark, root), USER, ORDER, _is_fail())
    ends = rows.where((F.col("run") >= 3) & (F.col("run") % 3 == 0))
    src = rows.select(*USER, (F.col("pos") + F.lit(2)).alias("pos"), F.col("seq").alias("first_seq"))
    out = ends.join(src, [*USER, "pos"], "left")
    return out.select("user_id", "first_seq", F.col("seq").alias("last_seq"))


MATCH_SKIPPING_SQL = """
WITH l AS (SELECT DISTINCT seq, user_id, event_type, ts_ms FROM login_events),
p AS (SELECT *, coalesce(event_type = 'fail', false) AS f, row_number() OVER w AS pos, lag(seq, 2) OVER w AS s2
      FROM l WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq)),
r AS (SELECT *, pos - coalesce(max(CASE WHEN NOT f THEN pos END) OVER (PARTITION BY user_id ORDER BY ts_ms, seq
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS run FROM p)
SELECT user_id, s2 AS first_seq, seq AS last_seq FROM r WHERE f AND run >= 3 AND run % 3 = 0
"""


def quantified_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Three failures of a user with other logins allowed in between; matches overlap."""
    rows = rows_before(logins(spark, root).where(_is_fail()), ORDER, ["seq", "ts_ms"], 2, USER, "_before")
    return rows.where(F.size("_before") == 2).select(
        "user_id", F.col("_before")[0]["seq"].alias("first_seq"), F.concat("_before.ts_ms", F.array("ts_ms")).alias("fail_ts")
    )


QUANTIFIED_SEQUENCE_SQL = """
WITH l AS (SELECT DISTINCT seq, user_id, event_type, ts_ms FROM login_events WHERE event_type = 'fail'),
o AS (SELECT *, lead(ts_ms, 1) OVER w AS t2, lead(ts_ms, 2) OVER w AS t3 FROM l
      WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq))
SELECT user_id, seq AS first_seq, [ts_ms, t2, t3] AS fail_ts FROM o WHERE t3 IS NOT NULL
"""


def conditional_sequence(spark: SparkSession, root: str, min_fails: int = 3) -> DataFrame:
    """Runs of failed logins from one address, ended by a success or a different address.

    Only failures and successes take part; other event types are skipped. A failure with
    a non-null address continues the run when the previous relevant login was a failure
    from the same address, and otherwise starts a new run. Scan 1 finds each relevant
    login's predecessor; scan 2 carries the start of the current run.
    """
    rel = logins(spark, root).where(F.col("event_type").isin(FAIL, "success"))
    rel = rel.withColumn("_f", F.col("event_type") == FAIL)
    previous = [Running("_n", "count"), Running("_prev", "last", F.struct("_f", "ip"))]
    rows = running_in_time(rel, ORDER, previous, USER, inclusive=False).withColumn("rpos", F.col("_n") + 1)
    in_run = F.col("_f") & F.col("ip").isNotNull()
    cont = in_run & F.coalesce(F.col("_prev._f"), F.lit(False)) & (F.col("_prev.ip") == F.col("ip"))
    marked = rows.withColumn("_in", in_run).withColumn("_start", in_run & ~F.coalesce(cont, F.lit(False)))
    started = running_in_time(
        marked.select("seq", "user_id", "ip", "ts_ms", "rpos", "_in", "_start"),
        ORDER, [Running("_run", "max", F.when(F.col("_start"), F.col("rpos")))], keys=USER,
    )
    runs = started.where(F.col("_in")).groupBy("user_id", "_run").agg(
        F.first("ip").alias("ip"),
        F.min_by("seq", F.col("rpos")).alias("first_seq"),
        F.max_by("seq", F.col("rpos")).alias("last_seq"),
        F.count(F.lit(1)).alias("fails"),
    )
    return runs.where(F.col("fails") >= min_fails).select("user_id", "ip", "first_seq", "last_seq", "fails")


CONDITIONAL_SEQUENCE_SQL = """
WITH l AS (SELECT DISTINCT seq, user_id, ip, event_type, ts_ms FROM login_events WHERE event_type IN ('fail', 'success')),
p AS (SELECT *, event_type = 'fail' AS f, row_number() OVER w AS rpos,
             lag(event_type = 'fail') OVER w AS pf, lag(ip) OVER w AS pip
      FROM l WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq)),
m AS (SELECT *, f AND ip IS NOT NULL AS inrun,
             f AND ip IS NOT NULL AND NOT coalesce(pf AND pip = ip, false) AS st FROM p),
r AS (SELECT *, max(CASE WHEN st THEN rpos END) OVER (PARTITION BY user_id ORDER BY ts_ms, seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM m)
SELECT user_id, any_value(ip) AS ip, arg_min(seq, rpos) AS first_seq, arg_max(seq, rpos) AS last_seq, count(*) AS fails
FROM r WHERE inrun GROUP BY user_id, run HAVING count(*) >= 3
"""


def any_follower_sequence(spark: SparkSession, root: str, within_ms: int = 600_000) -> DataFrame:
    """Every pay that follows a user's cart action within ``within_ms``, not just the next.

    An equi-join on (user, time bucket): a cart in bucket b can only pair with pays in
    buckets b and b + 1, so no pair outside the time bound is ever formed.
    """
    rows = actions(spark, root)
    bucket = F.floor(F.col("ts_ms") / F.lit(within_ms)).cast("bigint")
    carts = rows.where(F.col("action") == "cart").select(
        "user_id", F.col("seq").alias("cart_seq"), F.col("ts_ms").alias("cart_ts"),
        F.explode(F.array(bucket, bucket + 1)).alias("_b"),
    )
    pays = rows.where(F.col("action") == "pay").select(
        "user_id", F.col("seq").alias("pay_seq"), F.col("ts_ms").alias("pay_ts"), bucket.alias("_b")
    )
    pairs = carts.join(pays, ["user_id", "_b"])
    later = (F.col("pay_ts") > F.col("cart_ts")) | ((F.col("pay_ts") == F.col("cart_ts")) & (F.col("pay_seq") > F.col("cart_seq")))
    return pairs.where(later & (F.col("pay_ts") - F.col("cart_ts") <= within_ms)).select("user_id", "cart_seq", "pay_seq")


ANY_FOLLOWER_SEQUENCE_SQL = """
WITH a AS (SELECT DISTINCT seq, user_id, action, ts_ms FROM user_actions)
SELECT c.user_id, c.seq AS cart_seq, p.seq AS pay_seq
FROM a c JOIN a p ON c.user_id = p.user_id AND c.action = 'cart' AND p.action = 'pay'
 AND (p.ts_ms > c.ts_ms OR (p.ts_ms = c.ts_ms AND p.seq > c.seq)) AND p.ts_ms - c.ts_ms <= 600000
"""


def negated_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Logins followed by a logout with no pay in between (several logins may share one).

    One scan counts, for every action, the logouts and pays strictly before it. A login's
    logout is the logout with the same count of earlier logouts, and no pay lies between
    them exactly when both have the same count of earlier pays.
    """
    rows = running_in_time(
        actions(spark, root),
        ORDER,
        [
            Running("_outs", "sum", F.when(F.col("action") == "logout", F.lit(1)).otherwise(F.lit(0))),
            Running("_pays", "sum", F.when(F.col("action") == "pay", F.lit(1)).otherwise(F.lit(0))),
        ],
        keys=USER,
        inclusive=False,
    ).fillna(0, ["_outs", "_pays"])
    ins = rows.where(F.col("action") == "login").select("user_id", F.col("seq").alias("login_seq"), "_outs", "_pays")
    outs = rows.where(F.col("action") == "logout").select("user_id", F.col("seq").alias("logout_seq"), "_outs", "_pays")
    return ins.join(outs, ["user_id", "_outs", "_pays"]).select("user_id", "login_seq", "logout_seq")


NEGATED_SEQUENCE_SQL = """
WITH a AS (SELECT DISTINCT seq, user_id, action, ts_ms FROM user_actions),
c AS (SELECT *, coalesce(sum(CASE WHEN action = 'logout' THEN 1 ELSE 0 END) OVER w, 0) AS outs,
             coalesce(sum(CASE WHEN action = 'pay' THEN 1 ELSE 0 END) OVER w, 0) AS pays
      FROM a WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT i.user_id, i.seq AS login_seq, o.seq AS logout_seq
FROM c i JOIN c o ON i.user_id = o.user_id AND i.outs = o.outs AND i.pays = o.pays
WHERE i.action = 'login' AND o.action = 'logout'
"""


def _order_pairs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Creates and pays of each order with the number of pays strictly before them."""
    rows = running_in_time(
        order_events(spark, root),
        ORDER,
        [Running("_pays", "sum", F.when(F.col("event_type") == "pay", F.lit(1)).otherwise(F.lit(0)))],
        keys=["order_id"],
        inclusive=False,
    ).fillna(0, ["_pays"])
    creates = rows.where(F.col("event_type") == "create").select(
        "order_id", "user_id", F.col("seq").alias("create_seq"), F.col("ts_ms").alias("create_ts_ms"), "_pays"
    )
    pays = rows.where(F.col("event_type") == "pay").select(
        "order_id", F.col("seq").alias("pay_seq"), F.col("ts_ms").alias("pay_ts_ms"), "_pays"
    )
    return creates, pays


def order_paid_matches(spark: SparkSession, root: str, within_ms: int = 900_000) -> DataFrame:
    """Each order creation with its next payment, when that comes within ``within_ms``."""
    creates, pays = _order_pairs(spark, root)
    paired = creates.join(pays, ["order_id", "_pays"])
    return paired.where(F.col("pay_ts_ms") - F.col("create_ts_ms") < within_ms).select(
        "order_id", "user_id", "create_seq", "create_ts_ms", "pay_seq", "pay_ts_ms"
    )


_ORDERS_CTE = """
c AS (SELECT *, coalesce(sum(CASE WHEN event_type = 'pay' THEN 1 ELSE 0 END) OVER (PARTITION BY order_id ORDER BY ts_ms, seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pays FROM order_events),
cr AS (SELECT * FROM c WHERE event_type = 'create'),
py AS (SELECT * FROM c WHERE event_type = 'pay')"""

ORDER_PAID_MATCHES_SQL = f"""
WITH {_ORDERS_CTE}
SELECT cr.order_id, cr.user_id, cr.seq AS create_seq, cr.ts_ms AS create_ts_ms, py.seq AS pay_seq, py.ts_ms AS pay_ts_ms
FROM cr JOIN py ON cr.order_id = py.order_id AND cr.pays = py.pays WHERE py.ts_ms - cr.ts_ms < 900000
"""


def order_timeouts(spark: SparkSession, root: str, within_ms: int = 900_000) -> DataFrame:
    """Creations not paid within ``within_ms``; the end of input times out the rest."""
    creates, pays = _order_pairs(spark, root)
    paired = creates.join(pays, ["order_id", "_pays"], "left")
    late = F.col("pay_ts_ms").isNull() | (F.col("pay_ts_ms") - F.col("create_ts_ms") >= within_ms)
    return paired.where(late).select(
        "order_id", "user_id", "create_seq", "create_ts_ms", (F.col("create_ts_ms") + F.lit(within_ms)).alias("timeout_ms")
    )


ORDER_TIMEOUTS_SQL = f"""
WITH {_ORDERS_CTE}
SELECT cr.order_id, cr.user_id, cr.seq AS create_seq, cr.ts_ms AS create_ts_ms, cr.ts_ms + 900000 AS timeout_ms
FROM cr LEFT JOIN py ON cr.order_id = py.order_id AND cr.pays = py.pays
WHERE py.seq IS NULL OR py.ts_ms - cr.ts_ms >= 900000
"""
