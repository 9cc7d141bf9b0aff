"""The day so far: views, visitors and orders since midnight, hour by hour.

Every visitor and order counts from the first hour of the day in which it appears. A table
of these first hours is all that the report needs; ``eventide.streaming.dashboard`` keeps it
up to date as rows arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.windows import floor_to
from eventide.sources.tables import clicks, order_events

HOUR_MS, DAY_MS = 3_600_000, 86_400_000
COUNTS = ["views", "visitors", "orders", "paid_orders"]


def _facts(rows: DataFrame, *facts: tuple[str, Column]) -> DataFrame:
    """``day, hour, kind, id`` for each fact of a row that has an id."""
    day, hour = floor_to("ts_ms", DAY_MS).alias("day"), F.pmod(F.expr(f"ts_ms div {HOUR_MS}"), F.lit(24)).alias("hour")
    each = F.array(*[F.struct(F.lit(kind).alias("kind"), i.cast("string").alias("id")) for kind, i in facts])
    return rows.select(day, hour, F.inline(each)).where(F.col("id").isNotNull())


def first_hours(views: DataFrame, orders: DataFrame) -> DataFrame:
    """``day, kind, id, hour, n``: first hour of each visitor and order in a day; rows and views by hour. Also for streams."""
    this_hour = F.expr(f"ts_ms div {HOUR_MS}")
    facts = _facts(views, ("views", this_hour), ("visitors", F.col("user_id"))).unionByName(_facts(
        orders, ("rows", this_hour), ("orders", F.when(F.col("event_type") == "create", F.col("order_id"))),
        ("paid_orders", F.when(F.col("event_type") == "pay", F.col("order_id"))),
    ))
    return facts.groupBy("day", "kind", "id").agg(F.min("hour").alias("hour"), F.count("*").alias("n"))


def hour_marks(firsts: DataFrame) -> DataFrame:
    """The counts from midnight to each full hour, from the first hour with a row to the day's end."""
    n = lambda kind: F.when(F.col("kind") == kind, F.col("n") if kind == "views" else F.lit(1)).otherwise(0)
    hours = firsts.groupBy("day", "hour").agg(*[F.sum(n(c)).alias(c) for c in COUNTS])
    marks = hours.withColumn("mark", F.explode(F.sequence(F.col("hour") + 1, F.lit(24).cast("long"))))  # at most 24 rows an hour
    return marks.groupBy(F.col("day").alias("day_start_ms"), (F.col("day") + F.col("mark") * HOUR_MS).alias("until_ms")).agg(*[F.sum(c).alias(c) for c in COUNTS])


def day_so_far(spark: SparkSession, root: str) -> DataFrame:
    """Per day and full hour: views, distinct visitors, orders and paid orders since midnight."""
    return hour_marks(first_hours(clicks(spark, root, ["seq", "user_id", "ts_ms"]), order_events(spark, root)))


DAY_SO_FAR_SQL = """
WITH r AS (SELECT ts_ms, 'click' AS what, user_id AS id FROM (SELECT DISTINCT seq, user_id, ts_ms FROM page_clicks WHERE ts_ms IS NOT NULL)
           UNION ALL SELECT ts_ms, event_type, order_id FROM order_events),
d AS (SELECT DISTINCT ts_ms - ts_ms % 86400000 AS day FROM r),
m AS (SELECT day, day + h * 3600000 AS mark FROM d, range(1, 25) t(h))
SELECT day AS day_start_ms, mark AS until_ms, count(*) FILTER (WHERE what = 'click') AS views, count(DISTINCT id) FILTER (WHERE what = 'click') AS visitors,
       count(DISTINCT id) FILTER (WHERE what = 'create') AS orders, count(DISTINCT id) FILTER (WHERE what = 'pay') AS paid_orders
FROM m JOIN r ON ts_ms >= day AND ts_ms < mark GROUP BY 1, 2
"""
