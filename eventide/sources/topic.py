"""The click topic: records whose value is a text line ``user_id, url, ts_ms``.

Parsing is a set of column expressions, so the same code serves a batch read of the
topic's stored records and a streaming read of the topic itself (any source with
``partition``, ``offset`` and a binary ``value``, such as Spark's Kafka source).

A record is a valid click when its value is valid UTF-8 and, split on ',', has at least
three fields whose third, trimmed, is a signed decimal integer in 64-bit range. Further
fields are ignored. Invalid records carry a reason: ``not_utf8``, ``too_few_fields`` or
``bad_time``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import format_event, trim_control

NOT_UTF8 = "not_utf8"
TOO_FEW_FIELDS = "too_few_fields"
BAD_TIME = "bad_time"


def _fields(text: Column) -> Column:
    return F.split(text, ",", -1)


def parse_click_text(text: Column) -> dict[str, Column]:
    """Column expressions for ``user_id``, ``url``, ``ts_ms`` and ``reason`` of one text line.

    ``reason`` is null for a valid line. ``text`` must already be known to be valid UTF-8.
    """
    fields = _fields(text)
    raw_time = trim_control(F.get(fields, 2))
    digits = raw_time.rlike(r"^-?[0-9]+$")
    ts = F.when(digits, raw_time.try_cast("bigint"))
    reason = (
        F.when(F.size(fields) < 3, F.lit(TOO_FEW_FIELDS))
        .when(ts.isNull(), F.lit(BAD_TIME))
    )
    return {
        "user_id": trim_control(F.get(fields, 0)),
        "url": trim_control(F.get(fields, 1)),
        "ts_ms": ts,
        "reason": reason,
    }


def parse_click_values(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``user_id``, ``url``, ``ts_ms`` and ``reason`` parsed from a binary ``value``.

    Invalid UTF-8 is detected on the raw bytes (``is_valid_utf8``) before any decoding, so
    no replacement characters sneak into a parsed click.
    """
    as_text = F.col(value).cast("string")
    valid_utf8 = F.call_function("is_valid_utf8", as_text)
    parsed = parse_click_text(as_text)
    reason = F.when(F.col(value).isNull() | ~valid_utf8, F.lit(NOT_UTF8)).otherwise(parsed["reason"])
    ok = reason.isNull()
    return df.select(
        "*",
        F.when(ok, parsed["user_id"]).alias("user_id"),
        F.when(ok, parsed["url"]).alias("url"),
        F.when(ok, parsed["ts_ms"]).alias("ts_ms"),
        reason.alias("reason"),
    )


def topic_clicks(records: DataFrame) -> DataFrame:
    """Valid clicks of the topic: ``partition, offset, user_id, url, ts_ms`` (batch or stream)."""
    parsed = parse_click_values(records.select("partition", "offset", "value"))
    return parsed.where(F.col("reason").isNull()).select("partition", "offset", "user_id", "url", "ts_ms")


def topic_rejects(records: DataFrame) -> DataFrame:
    """Quarantined records: ``partition, offset, value, reason`` for every invalid record."""
    parsed = parse_click_values(records.select("partition", "offset", "value"))
    return parsed.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")


def republish_messages(records: DataFrame) -> DataFrame:
    """Output-topic messages for valid clicks: the user id as key bytes, the event as text."""
    clicks = topic_clicks(records)
    return clicks.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.encode("user_id", "UTF-8").alias("key"),
        format_event("user_id", "url", "ts_ms").alias("text"),
    )


def parse_click_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Parse text lines (already decoded) into ``user_id, url, ts_ms`` plus ``reason``."""
    parsed = parse_click_text(F.col(value))
    ok = parsed["reason"].isNull()
    return lines.select(
        "*",
        F.when(ok, parsed["user_id"]).alias("user_id"),
        F.when(ok, parsed["url"]).alias("url"),
        F.when(ok, parsed["ts_ms"]).cast("bigint").alias("ts_ms"),
        parsed["reason"].alias("reason"),
    )
