"""Readers for the shop's raw tables and the cleaned views most jobs start from.

Every reader takes the folder that holds the tables as an argument. Column lists are
given explicitly so the Parquet scan reads only what a job needs, and filters are plain
column predicates so Spark pushes them into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import slice_count, use_utc

#: Rows that a task de-duplicates at once, about.
TASK_ROWS = 500_000


def table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """One raw table, ``<root>/<name>.parquet``, optionally narrowed to ``columns``."""
    use_utc(spark)
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def one_per_seq(df: DataFrame, together: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Drop replayed copies: rows sharing a ``seq`` are identical, so keep one of each.

    Copies are whole-row duplicates, so this is ``distinct`` over the selected columns: a
    hash aggregation without a sort (keeping "any one row per seq" would need a sort-based
    aggregate for string columns). Its memory grows with the rows of a task, so a large table
    is dealt to more tasks. There the rows with equal values in ``together`` share a task, and
    a count by these columns needs no further shuffle. They must be the same for all copies.
    """
    tasks = df.count() // TASK_ROWS + 1
    if tasks > 1:
        df = df.repartition(max(tasks, slice_count(df.sparkSession)), *together)
    return df.distinct()


def page_rows(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """page_clicks, one row per distinct seq, whatever its event time."""
    cols = columns or ["seq", "user_id", "url", "ts_ms", "arrival_ts"]
    if "seq" not in cols:
        cols = ["seq", *cols]
    return one_per_seq(table(spark, root, "page_clicks", cols))


def clicks(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Clicks for event-time jobs: page_clicks rows with an event time, one per distinct seq.

    Rows without ``ts_ms`` are rejects for event-time work; the filter reaches the scan.
    """
    cols = columns or ["seq", "user_id", "url", "ts_ms", "arrival_ts"]
    if "seq" not in cols:
        cols = ["seq", *cols]
    if "ts_ms" not in cols:
        cols = [*cols, "ts_ms"]
    raw = table(spark, root, "page_clicks", cols).where(F.col("ts_ms").isNotNull())
    return one_per_seq(raw)


def logins(spark: SparkSession, root: str) -> DataFrame:
    """login_events, one row per distinct seq."""
    return one_per_seq(table(spark, root, "login_events", ["seq", "user_id", "ip", "event_type", "ts_ms"]))


def actions(spark: SparkSession, root: str) -> DataFrame:
    """user_actions, one row per distinct seq."""
    return one_per_seq(table(spark, root, "user_actions", ["seq", "user_id", "action", "ts_ms"]))


def order_events(spark: SparkSession, root: str) -> DataFrame:
    """order_events as they come; seq is unique there."""
    return table(spark, root, "order_events", ["seq", "user_id", "order_id", "event_type", "ts_ms"])


def created_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order creations: order_events rows whose type is exactly ``create``."""
    return order_events(spark, root).where(F.col("event_type") == "create")
