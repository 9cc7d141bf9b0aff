"""Health of the click feed and of payment providers, and addresses that guess passwords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ordered import rows_before
from eventide.operators.percentiles import exact_percentiles
from eventide.operators.windows import floor_to
from eventide.plans.sequences import FAIL
from eventide.sources.tables import logins, table

HOUR_MS = 3_600_000
DELAYS = {"p50_delay_ms": 50, "p99_delay_ms": 99}


def click_feed_health(spark: SparkSession, root: str) -> DataFrame:
    """Per hour of arrival: rows, replays, missing fields, and how late clicks arrive after their event time."""
    arrived = F.unix_millis("arrival_ts")
    rows = table(spark, root, "page_clicks", ["seq", "url", "ts_ms", "arrival_ts"]).select(
        "seq", floor_to(arrived, HOUR_MS).alias("hour_start_ms"), F.col("url").isNull().alias("no_url"), F.col("ts_ms").isNull().alias("no_time"), (arrived - F.col("ts_ms")).alias("delay_ms")
    )
    once = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    hours = once.groupBy("hour_start_ms").agg(
        F.sum("copies").alias("received"), (F.sum("copies") - F.count("*")).alias("replays"), F.count_if("no_time").alias("no_time"),
        F.count_if("no_url").alias("no_url"), F.max("delay_ms").alias("max_delay_ms"),
    )
    delays = exact_percentiles(once, ["hour_start_ms"], "delay_ms", DELAYS)
    return hours.join(delays, "hour_start_ms", "left").select("hour_start_ms", "received", "replays", "no_time", "no_url", *DELAYS, "max_delay_ms")


CLICK_FEED_HEALTH_SQL = """
WITH r AS (SELECT *, epoch_us(arrival_ts) // 3600000000 * 3600000 AS h FROM page_clicks),
u AS (SELECT DISTINCT h, seq, url, ts_ms, epoch_us(arrival_ts) // 1000 - ts_ms AS d FROM r),
n AS (SELECT h, count(*) AS received FROM r GROUP BY h),
c AS (SELECT h, d, row_number() OVER (PARTITION BY h ORDER BY d) AS k, count(*) OVER (PARTITION BY h) AS t FROM u WHERE d IS NOT NULL),
p AS (SELECT h, min(d) FILTER (WHERE 100 * k >= 50 * t) AS p50, min(d) FILTER (WHERE 100 * k >= 99 * t) AS p99 FROM c GROUP BY h)
SELECT h AS hour_start_ms, any_value(received) AS received, any_value(received) - count(*) AS replays, count(*) FILTER (WHERE ts_ms IS NULL) AS no_time,
       count(*) FILTER (WHERE url IS NULL) AS no_url, any_value(p50) AS p50_delay_ms, any_value(p99) AS p99_delay_ms, max(d) AS max_delay_ms
FROM u JOIN n USING (h) LEFT JOIN p USING (h) GROUP BY h
"""


def payment_provider_health(spark: SparkSession, root: str, in_time_ms: int = 5_000) -> DataFrame:
    """Per provider and hour: notices, those failed, without a report by an app or in time, and their delay after the first report."""
    reports = table(spark, root, "app_payments", ["order_id", "ts_ms"]).groupBy("order_id").agg(F.min("ts_ms").alias("reported"))
    notices = table(spark, root, "provider_payments").join(reports, "order_id", "left").select(
        "channel", floor_to("ts_ms", HOUR_MS).alias("hour_start_ms"), "status", (F.col("ts_ms") - F.col("reported")).alias("delay_ms")
    )
    keys = ["channel", "hour_start_ms"]
    hours = notices.groupBy(*keys).agg(
        F.count("*").alias("notices"), F.count_if(F.col("status") == "failed").alias("failed"), F.count_if(F.col("delay_ms").isNull()).alias("unreported"),
        F.count_if(F.col("delay_ms").between(0, in_time_ms)).alias("in_time"),
    )
    return hours.join(exact_percentiles(notices, keys, "delay_ms", DELAYS), keys, "left")


PAYMENT_PROVIDER_HEALTH_SQL = """
WITH a AS (SELECT order_id, min(ts_ms) AS reported FROM app_payments GROUP BY 1),
n AS (SELECT channel, ts_ms - ts_ms % 3600000 AS h, status, ts_ms - reported AS d FROM provider_payments LEFT JOIN a USING (order_id)),
c AS (SELECT channel, h, d, row_number() OVER (PARTITION BY channel, h ORDER BY d) AS k, count(*) OVER (PARTITION BY channel, h) AS t FROM n WHERE d IS NOT NULL),
p AS (SELECT channel, h, min(d) FILTER (WHERE 100 * k >= 50 * t) AS p50, min(d) FILTER (WHERE 100 * k >= 99 * t) AS p99 FROM c GROUP BY 1, 2)
SELECT channel, h AS hour_start_ms, count(*) AS notices, count(*) FILTER (WHERE status = 'failed') AS failed, count(*) FILTER (WHERE d IS NULL) AS unreported,
       count(*) FILTER (WHERE d BETWEEN 0 AND 5000) AS in_time, any_value(p50) AS p50_delay_ms, any_value(p99) AS p99_delay_ms
FROM n LEFT JOIN p USING (channel, h) GROUP BY 1, 2
"""


def attacking_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Addresses from which a user's logins failed three times in a row, with the accounts attacked and then entered."""
    at = F.struct("ts_ms", "seq")
    rows = logins(spark, root).where(F.col("ip").isNotNull()).withColumn("_fail", F.coalesce(F.col("event_type") == FAIL, F.lit(False)))
    near = rows_before(rows, ["ts_ms", "seq"], ["_fail"], 2, ["ip", "user_id"], "_before")
    third = F.col("_fail") & (F.size("_before") == 2) & F.forall("_before", lambda b: b["_fail"])
    users = near.groupBy("ip", "user_id").agg(
        F.min(F.when(third, at)).alias("attack"), F.max(F.when(F.col("event_type") == "success", at)).alias("success"),
        F.min(F.when(F.col("_fail"), F.col("ts_ms"))).alias("first"), F.max(F.when(F.col("_fail"), F.col("ts_ms"))).alias("last"),
    )
    addresses = users.groupBy("ip").agg(
        F.count("*").alias("users"), F.count("attack").alias("attacked_users"), F.count_if(F.col("success") > F.col("attack")).alias("entered_users"),
        F.min("first").alias("first_ts_ms"), F.max("last").alias("last_ts_ms"),
    )
    return addresses.where("attacked_users > 0")


ATTACKING_ADDRESSES_SQL = """
WITH l AS (SELECT DISTINCT seq, user_id, ip, event_type, ts_ms, coalesce(event_type = 'fail', false) AS f FROM login_events WHERE ip IS NOT NULL),
o AS (SELECT *, f AND coalesce(lag(f, 1) OVER w, false) AND coalesce(lag(f, 2) OVER w, false) AS third FROM l
      WINDOW w AS (PARTITION BY ip, user_id ORDER BY ts_ms, seq)),
e AS (SELECT *, bool_or(third) OVER (PARTITION BY ip, user_id ORDER BY ts_ms, seq) AND event_type = 'success' AS entered FROM o)
SELECT ip, count(DISTINCT user_id) AS users, count(DISTINCT user_id) FILTER (WHERE third) AS attacked_users,
       count(DISTINCT user_id) FILTER (WHERE entered) AS entered_users, min(ts_ms) FILTER (WHERE f) AS first_ts_ms, max(ts_ms) FILTER (WHERE f) AS last_ts_ms
FROM e GROUP BY ip HAVING bool_or(third)
"""
