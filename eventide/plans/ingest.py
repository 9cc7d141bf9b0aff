"""Ingest jobs: the click topic, click text files, and merged click streams.

The topic is read with a declared schema; every record is either a typed click or a
quarantined reject with a reason, never both. The same parsing serves batch reads of the
stored records and streaming reads of the topic (see ``eventide.streaming.topic``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ordered import Running, running
from eventide.sources.tables import clicks, table
from eventide.sources.topic import parse_click_lines, republish_messages, topic_clicks, topic_rejects

TOPIC_COLUMNS = ["partition", "offset", "timestamp", "value"]


def topic_records(spark: SparkSession, root: str) -> DataFrame:
    """The stored records of the click topic."""
    return table(spark, root, "click_topic", TOPIC_COLUMNS)


def click_topic_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed clicks of the topic: one row per valid record, repeats at later offsets included."""
    return topic_clicks(topic_records(spark, root))


def click_topic_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Records that are not valid clicks, with the raw bytes and the reason."""
    return topic_rejects(topic_records(spark, root))


def click_topic_republish(spark: SparkSession, root: str) -> DataFrame:
    """Messages the topic-to-topic job publishes: key = user id bytes, text = rendered event."""
    return republish_messages(topic_records(spark, root))


_TOPIC_PARSE_CTE = r"""
rec AS (SELECT partition, "offset", value, "timestamp", try_cast(try(decode(value)) AS VARCHAR) AS txt FROM click_topic),
f AS (SELECT *, string_split(txt, ',') AS parts FROM rec),
p AS (SELECT *, len(parts) AS nf,
        regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t3 FROM f),
q AS (SELECT *, CASE WHEN txt IS NULL THEN 'not_utf8'
                     WHEN nf < 3 THEN 'too_few_fields'
                     WHEN NOT regexp_full_match(t3, '-?[0-9]+') OR try_cast(t3 AS BIGINT) IS NULL THEN 'bad_time'
                END AS reason FROM p)"""

CLICK_TOPIC_INGEST_SQL = f"""
WITH {_TOPIC_PARSE_CTE}
SELECT partition, "offset",
       regexp_replace(parts[1], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS user_id,
       regexp_replace(parts[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS url,
       CAST(t3 AS BIGINT) AS ts_ms
FROM q WHERE reason IS NULL
"""

CLICK_TOPIC_REJECTS_SQL = f"""
WITH {_TOPIC_PARSE_CTE}
SELECT partition, "offset", value, reason FROM q WHERE reason IS NOT NULL
"""


def union_streams(spark: SparkSession, root: str) -> DataFrame:
    """Two click streams of one type merged, duplicates kept: page_clicks and the topic."""
    pages = table(spark, root, "page_clicks", ["user_id", "url", "ts_ms"]).select(
        F.lit("page").alias("source"), "user_id", "url", "ts_ms"
    )
    topic = click_topic_ingest(spark, root).select(F.lit("topic").alias("source"), "user_id", "url", "ts_ms")
    return pages.unionByName(topic)


UNION_STREAMS_SQL = f"""
WITH {_TOPIC_PARSE_CTE}
SELECT 'page' AS source, user_id, url, ts_ms FROM page_clicks
UNION ALL
SELECT 'topic', regexp_replace(parts[1], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),
       regexp_replace(parts[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), CAST(t3 AS BIGINT)
FROM q WHERE reason IS NULL
"""


def union_watermark(spark: SparkSession, root: str, page_delay_ms: int = 2_000, topic_delay_ms: int = 5_000) -> DataFrame:
    """The merged watermark of two click streams at each merged row: the slower side's.

    Rows merge by arrival time (page rows first on a tie, then seq, partition, offset). Each
    side's watermark before a row is the largest event time of its earlier rows minus its
    delay minus 1 ms; the merged one is the smaller of the two, null until both sides have
    delivered a row. Both running maxima come from one balanced prefix scan.
    """
    pages = clicks(spark, root, ["seq", "ts_ms", "arrival_ts"]).select(
        F.lit("page").alias("source"), F.lit(0).alias("_side"), "seq",
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"),
        "ts_ms", F.col("arrival_ts").alias("_arrival"),
    )
    topic = topic_records(spark, root)
    parsed = topic_clicks(topic).join(topic.select("partition", "offset", "timestamp"), ["partition", "offset"])
    topic_rows = parsed.select(
        F.lit("topic").alias("source"), F.lit(1).alias("_side"), F.lit(None).cast("bigint").alias("seq"),
        "partition", "offset", "ts_ms", F.col("timestamp").alias("_arrival"),
    )
    merged = pages.unionByName(topic_rows)
    scanned = running(
        merged,
        ["_arrival", "_side", "seq", "partition", "offset"],
        [
            Running("_page_max", "max", F.when(F.col("_side") == 0, F.col("ts_ms"))),
            Running("_topic_max", "max", F.when(F.col("_side") == 1, F.col("ts_ms"))),
        ],
        inclusive=False,
    )
    wm = F.least(
        F.col("_page_max") - F.lit(page_delay_ms + 1), F.col("_topic_max") - F.lit(topic_delay_ms + 1)
    )
    both = F.col("_page_max").isNotNull() & F.col("_topic_max").isNotNull()
    return scanned.select(
        "source", "seq", "partition", "offset", "ts_ms", F.when(both, wm).alias("union_wm_ms")
    )


UNION_WATERMARK_SQL = f"""
WITH {_TOPIC_PARSE_CTE},
a AS (SELECT DISTINCT seq, ts_ms, arrival_ts FROM page_clicks WHERE ts_ms IS NOT NULL),
m AS (SELECT 'page' AS source, 0 AS side, seq, NULL::INTEGER AS partition, NULL::BIGINT AS "offset", ts_ms, arrival_ts AS arr FROM a
      UNION ALL
      SELECT 'topic', 1, NULL, partition, "offset", CAST(t3 AS BIGINT), "timestamp" FROM q WHERE reason IS NULL),
s AS (SELECT *,
        max(CASE WHEN side = 0 THEN ts_ms END) OVER w AS pm,
        max(CASE WHEN side = 1 THEN ts_ms END) OVER w AS tm
      FROM m WINDOW w AS (ORDER BY arr, side, seq NULLS FIRST, partition NULLS FIRST, "offset" NULLS FIRST
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT source, seq, partition, "offset", ts_ms,
       CASE WHEN pm IS NOT NULL AND tm IS NOT NULL THEN least(pm - 2001, tm - 5001) END AS union_wm_ms
FROM s
"""


def load_click_lines(spark: SparkSession, path: str, rejects_path: str | None = None) -> DataFrame:
    """Load headerless comma-separated click text files into ``user_id, url, ts_ms``.

    Lines are read as text and parsed with the shop's rules (fields trimmed, the time a
    signed 64-bit integer, further fields ignored), so quoting conventions of a CSV
    dialect cannot change a value. A line ends at a line feed only. Lines that do not parse are written as text to
    ``rejects_path`` when given, and never reach the typed table.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    parsed = parse_click_lines(lines)
    if rejects_path:
        parsed.where(F.col("reason").isNotNull()).select("reason", "value").write.mode("overwrite").json(rejects_path)
    return parsed.where(F.col("reason").isNull()).select("user_id", "url", F.col("ts_ms").cast("bigint"))
