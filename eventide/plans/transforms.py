"""Row-level jobs: projections, filters, flat maps, routing, placement and rendering.

These are narrow transformations: no shuffle except where a job is about placement
(``rebalance_events``, ``partition_by_rule``).
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import (
    code_point_length,
    format_event,
    register_split_url,
    register_string_hash,
    utf16_length,
)
from eventide.session import work_dir
from eventide.sources.tables import clicks, table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PROBE_USER = "svc_probe"
FIRST_USER = "u000000001"
PAGE_COLUMNS = ["seq", "user_id", "url", "ts_ms", "arrival_ts"]


def _pages(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return table(spark, root, "page_clicks", columns or PAGE_COLUMNS)


def project_events(spark: SparkSession, root: str) -> DataFrame:
    """Each click reduced to its user (replays included)."""
    return _pages(spark, root, ["seq", "user_id"])


PROJECT_EVENTS_SQL = "SELECT seq, user_id FROM page_clicks"


def filter_events(spark: SparkSession, root: str, user: str = PROBE_USER) -> DataFrame:
    """The clicks of one user, by exact match; the predicate is pushed into the scan."""
    return _pages(spark, root).where(F.col("user_id") == F.lit(user))


FILTER_EVENTS_SQL = "SELECT seq, user_id, url, ts_ms, arrival_ts FROM page_clicks WHERE user_id = 'svc_probe'"


def flatten_fields(spark: SparkSession, root: str) -> DataFrame:
    """Three text rows per click: user (1), URL (2) and time in decimal digits (3)."""
    rows = _pages(spark, root, ["seq", "user_id", "url", "ts_ms"])
    fields = F.array(
        F.struct(F.lit(1).alias("n"), F.col("user_id").alias("v")),
        F.struct(F.lit(2).alias("n"), F.col("url").alias("v")),
        F.struct(F.lit(3).alias("n"), F.col("ts_ms").cast("string").alias("v")),
    )
    out = rows.select("seq", F.inline(fields))
    return out.select("seq", F.col("n").cast("int").alias("field_no"), F.col("v").alias("value"))


FLATTEN_FIELDS_SQL = """
SELECT seq, 1 AS field_no, user_id AS value FROM page_clicks
UNION ALL SELECT seq, 2, url FROM page_clicks
UNION ALL SELECT seq, 3, CAST(ts_ms AS VARCHAR) FROM page_clicks
"""


def conditional_flat_map(spark: SparkSession, root: str, user_a: str = PROBE_USER, user_b: str = FIRST_USER) -> DataFrame:
    """Zero, one or three text rows per click depending on its user."""
    rows = _pages(spark, root, ["seq", "user_id", "url", "ts_ms"])
    values = (
        F.when(F.col("user_id") == user_a, F.array(F.col("url")))
        .when(F.col("user_id") == user_b, F.array(F.col("user_id"), F.col("url"), F.col("ts_ms").cast("string")))
    )
    # A null array gives no rows: other users emit nothing.
    return rows.select("seq", F.explode(values).alias("value"))


CONDITIONAL_FLAT_MAP_SQL = """
SELECT seq, url AS value FROM page_clicks WHERE user_id = 'svc_probe'
UNION ALL SELECT seq, user_id FROM page_clicks WHERE user_id = 'u000000001'
UNION ALL SELECT seq, url FROM page_clicks WHERE user_id = 'u000000001'
UNION ALL SELECT seq, CAST(ts_ms AS VARCHAR) FROM page_clicks WHERE user_id = 'u000000001'
"""


def multi_emit(spark: SparkSession, root: str, user_a: str = PROBE_USER, user_b: str = FIRST_USER) -> DataFrame:
    """Every click as formatted text, preceded by extra rows for two given users."""
    rows = _pages(spark, root, ["seq", "user_id", "url", "ts_ms"]).where(F.col("ts_ms").isNotNull())
    extras = (
        F.when(
            F.col("user_id") == user_a,
            F.array(F.concat(F.col("user_id"), F.lit(" clicks "), F.coalesce(F.col("url"), F.lit("null")))),
        )
        .when(F.col("user_id") == user_b, F.array(F.col("user_id"), F.col("user_id")))
        .otherwise(F.array().cast("array<string>"))
    )
    texts = F.concat(extras, F.array(format_event("user_id", "url", "ts_ms")))
    out = rows.select("seq", F.posexplode(texts).alias("n", "text"))
    return out.select("seq", (F.col("n") + 1).cast("int").alias("n"), "text")


_EVENT_TEXT = (
    "'Event{user=''' || user_id || ''', url=''' || coalesce(url, 'null') || ''', timestamp=' || "
    "strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d %H:%M:%S.%g') || '}'"
)

MULTI_EMIT_SQL = f"""
WITH p AS (SELECT * FROM page_clicks WHERE ts_ms IS NOT NULL)
SELECT seq, 1 AS n, user_id || ' clicks ' || coalesce(url, 'null') AS text FROM p WHERE user_id = 'svc_probe'
UNION ALL SELECT seq, 1, user_id FROM p WHERE user_id = 'u000000001'
UNION ALL SELECT seq, 2, user_id FROM p WHERE user_id = 'u000000001'
UNION ALL SELECT seq, CASE WHEN user_id = 'svc_probe' THEN 2 WHEN user_id = 'u000000001' THEN 3 ELSE 1 END,
                 {_EVENT_TEXT} FROM p
"""


def with_route(clicks: DataFrame) -> DataFrame:
    """Add each click's ``route``: ``probe``, ``search`` or ``main`` (first match wins)."""
    route = (
        F.when(F.col("user_id") == PROBE_USER, F.lit("probe"))
        .when(F.coalesce(F.col("url").startswith("/search"), F.lit(False)), F.lit("search"))
        .otherwise(F.lit("main"))
    )
    return clicks.withColumn("route", route)


def write_routes(routed: DataFrame, path: str) -> None:
    """Deliver each route as its own output folder (``route=<name>``) in one pass."""
    routed.write.mode("overwrite").partitionBy("route").parquet(path)


def split_stream(spark: SparkSession, root: str) -> DataFrame:
    """Deliver every click to exactly one of three outputs, and return what these hold."""
    path = work_dir(spark, "click-routes")
    write_routes(with_route(_pages(spark, root, ["seq", "user_id", "url"])), path)
    return spark.read.parquet(path).select("seq", "user_id", "url", "route")


SPLIT_STREAM_SQL = """
SELECT seq, user_id, url, CASE WHEN user_id = 'svc_probe' THEN 'probe'
                               WHEN starts_with(url, '/search') THEN 'search' ELSE 'main' END AS route
FROM page_clicks
"""


def rebalance_events(spark: SparkSession, root: str, n: int = 8) -> DataFrame:
    """Spread rows evenly over ``n`` partitions whatever the skew of users.

    Each row gets a global index: its position inside its input partition (from
    ``monotonically_increasing_id``, contiguous within a partition) plus the number of
    rows in earlier input partitions (a running sum over a table with one row per input
    partition). Row ``i`` goes to partition ``i mod n``, so sizes differ by at most one.
    """
    return deal_rows(_pages(spark, root, ["seq", "user_id", "url", "ts_ms"]), n)


def deal_rows(df: DataFrame, n: int, name: str = "part_id") -> DataFrame:
    """Place the rows of ``df`` round-robin over ``n`` partitions by a global row index.

    ``df`` must read the same rows in the same order when evaluated twice (a file scan
    does); the per-partition counts and the rows are read in two passes.
    """
    from pyspark.sql import Window

    local_bits = (1 << 33) - 1
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per input partition: a bounded side, broadcast.
    indexed = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        "_index", F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(local_bits))
    )
    placed = indexed.withColumn(name, F.pmod(F.col("_index"), F.lit(n)).cast("int")).repartitionById(n, name)
    return placed.select(*df.columns, name)


def partition_by_rule(spark: SparkSession, root: str, parts: int = 4) -> DataFrame:
    """Place each login in partition ``seq mod 2`` of ``parts`` partitions (2 and 3 stay empty)."""
    rows = table(spark, root, "login_events", ["seq", "user_id"])
    rule = F.pmod(F.col("seq"), F.lit(2)).cast("int")
    placed = rows.withColumn("partition_id", rule).repartitionById(parts, "partition_id")
    return placed.select("seq", "user_id", "partition_id")


PARTITION_BY_RULE_SQL = "SELECT seq, user_id, CAST(seq % 2 AS INTEGER) AS partition_id FROM login_events"


def connect_map(spark: SparkSession, root: str) -> DataFrame:
    """Logins and order events mapped to one row type and merged (duplicates kept)."""
    def typed(df: DataFrame, source: str) -> DataFrame:
        text = F.concat(F.lit(f"{source}: "), F.col("user_id"), F.lit(" "), F.coalesce(F.col("event_type"), F.lit("null")))
        return df.select(F.lit(source).alias("source"), "seq", "user_id", "event_type", "ts_ms", text.alias("text"))

    a = typed(table(spark, root, "login_events", ["seq", "user_id", "event_type", "ts_ms"]), "login")
    b = typed(table(spark, root, "order_events", ["seq", "user_id", "event_type", "ts_ms"]), "order")
    return a.unionByName(b)


CONNECT_MAP_SQL = """
SELECT 'login' AS source, seq, user_id, event_type, ts_ms, 'login: ' || user_id || ' ' || coalesce(event_type, 'null') AS text
FROM login_events
UNION ALL
SELECT 'order', seq, user_id, event_type, ts_ms, 'order: ' || user_id || ' ' || coalesce(event_type, 'null') FROM order_events
"""


def url_length(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct URL with its length in UTF-16 code units and in code points."""
    urls = _pages(spark, root, ["url"]).where(F.col("url").isNotNull()).distinct()
    return urls.select("url", utf16_length("url").alias("len_utf16"), code_point_length("url").alias("len_chars"))


URL_LENGTH_SQL = """
SELECT url, CAST(length(url) + length(regexp_replace(url, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) AS INTEGER) AS len_utf16,
       CAST(length(url) AS INTEGER) AS len_chars
FROM (SELECT DISTINCT url FROM page_clicks WHERE url IS NOT NULL)
"""


def derive_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Event time from epoch milliseconds: cut to the second (``et``) and exact (``et_ms``)."""
    rows = clicks(spark, root, ["seq", "ts_ms"])
    return rows.select(
        "seq", "ts_ms",
        F.timestamp_seconds(F.floor(F.col("ts_ms") / 1000)).alias("et"),
        F.timestamp_millis("ts_ms").alias("et_ms"),
    )


DERIVE_EVENT_TIME_SQL = """
SELECT DISTINCT seq, ts_ms, to_timestamp(floor(ts_ms / 1000)) AS et, make_timestamp(ts_ms * 1000) AS et_ms
FROM page_clicks WHERE ts_ms IS NOT NULL
"""


def format_events(spark: SparkSession, root: str) -> DataFrame:
    """Clicks rendered as ``Event{user='U', url='L', timestamp=T}`` text lines."""
    rows = clicks(spark, root, ["seq", "user_id", "url", "ts_ms"])
    return rows.select("seq", format_event("user_id", "url", "ts_ms").alias("text"))


FORMAT_EVENTS_SQL = f"""
SELECT DISTINCT seq, {_EVENT_TEXT} AS text FROM page_clicks WHERE ts_ms IS NOT NULL
"""


def scalar_expressions(spark: SparkSession, root: str) -> DataFrame:
    """One column per family of built-in scalar functions, over every click.

    Comparison, logic, arithmetic, string and time functions are all Spark built-ins, so
    the whole projection compiles into one generated stage next to the scan.
    """
    rows = clicks(spark, root, ["seq", "user_id", "url", "ts_ms", "arrival_ts"])
    et = F.timestamp_millis("ts_ms")
    return rows.select(
        "seq",
        (F.col("ts_ms") > F.unix_millis("arrival_ts")).alias("ahead_of_arrival"),
        (F.col("url").isNotNull() & ~F.col("user_id").startswith("svc_")).alias("human_with_url"),
        (F.col("ts_ms") % 1000).alias("millis_part"),
        ((F.unix_millis("arrival_ts") - F.col("ts_ms")) / 1000.0).alias("delay_s"),
        F.upper(F.substring_index(F.coalesce("url", F.lit("")), "?", 1)).alias("path_upper"),
        F.concat_ws("|", "user_id", F.coalesce("url", F.lit("-"))).alias("joined"),
        F.date_format(et, "yyyy-MM-dd").alias("event_date"),
        F.hour(et).alias("event_hour"),
        F.dayofweek(et).alias("event_dow"),
    )


def udf_string_hash(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct user id with its JVM string hash, through a SQL-registered function."""
    name = register_string_hash(spark)
    users = _pages(spark, root, ["user_id"]).distinct()
    return users.select("user_id", F.call_function(name, F.col("user_id")).alias("h"))


UDTF_SPLIT_URL_SQL = r"""
WITH c AS (SELECT DISTINCT seq, url FROM page_clicks WHERE ts_ms IS NOT NULL AND url IS NOT NULL),
p AS (SELECT seq, CASE WHEN url = '' THEN [''] WHEN rtrim(url, '?') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(url, '?'), '?') END AS parts FROM c),
e AS (SELECT seq, parts, unnest(range(1, len(parts) + 1)) AS i FROM p)
SELECT seq, CAST(i - 1 AS INTEGER) AS pos, parts[i] AS part,
       CAST(length(parts[i]) + length(regexp_replace(parts[i], '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER) AS len
FROM e
"""


def udtf_split_url(spark: SparkSession, root: str) -> DataFrame:
    """Every '?'-separated part of each click's URL with its length, via a lateral SQL table function."""
    name = register_split_url(spark)
    view = clicks(spark, root, ["seq", "url", "ts_ms"]).where(F.col("url").isNotNull())
    view.createOrReplaceTempView("url_clicks")
    return spark.sql(f"SELECT c.seq, p.pos, p.part, p.len FROM url_clicks AS c, LATERAL {name}(c.url) AS p")


def map_with_resource(
    df: DataFrame,
    set_up: Callable[[int], Any],
    work: Callable[[Any, pd.DataFrame], pd.DataFrame],
    tear_down: Callable[[Any], None],
    schema: str,
) -> DataFrame:
    """Map batches of rows with a resource that each task opens once, such as a connection.

    ``set_up`` gets the task's index and runs before the task's first batch; ``tear_down``
    runs after its last one, also when ``work`` fails.
    """

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = set_up(TaskContext.get().partitionId())
        try:
            for batch in batches:
                yield work(resource, batch)
        finally:
            tear_down(resource)

    return df.mapInPandas(per_task, schema)


class TaskLog:
    """Logs when a task starts and how many rows it has handled at its end."""

    def __init__(self, index: int):
        self.index, self.rows = index, 0
        logging.getLogger("eventide").info("task %d starts", index)

    def stamp(self, batch: pd.DataFrame) -> pd.DataFrame:
        self.rows += len(batch)
        return batch.assign(task_index=self.index)

    def close(self) -> None:
        logging.getLogger("eventide").info("task %d ends after %d rows", self.index, self.rows)


def partition_lifecycle_map(spark: SparkSession, root: str) -> DataFrame:
    """Each click's URL length (UTF-16 units) and the task that handled it, with a log per task."""
    rows = _pages(spark, root, ["seq", "url"]).select("seq", utf16_length("url").cast("int").alias("url_len"))
    return map_with_resource(rows, TaskLog, TaskLog.stamp, TaskLog.close, "seq bigint, url_len int, task_index int")
