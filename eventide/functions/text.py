"""Text functions as Spark column expressions (no Python on the data path).

The shop's older jobs ran on a JVM and their results depend on its string rules:
splitting drops trailing empty tokens, lengths count UTF-16 code units, trimming removes
every character up to U+0020, and the string hash is the 31-based polynomial over UTF-16
code units. These expressions reproduce those rules with Spark built-ins.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_dropping_trailing(text: Column | str, delimiter: str) -> Column:
    """Split on a one-character delimiter the way the JVM's ``String.split`` does.

    Leading and inner empty tokens stay, trailing empty tokens go; an empty string gives
    one empty token and a string of only delimiters gives none. Nothing is trimmed.
    """
    s = _col(text)
    d = re.escape(delimiter)
    stripped = F.regexp_replace(s, rf"{d}+\z", "")
    return (
        F.when(s.isNull(), F.lit(None))
        .when(s == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, d))
    )


def trim_control(text: Column | str) -> Column:
    """Remove every character up to U+0020 (spaces, tabs, control characters) at both ends."""
    return F.regexp_replace(_col(text), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def utf16_length(text: Column | str) -> Column:
    """Length in UTF-16 code units: characters outside the Basic Multilingual Plane count 2."""
    return (F.octet_length(F.encode(_col(text), "UTF-16BE")) / 2).cast("int")


def code_point_length(text: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(text)).cast("int")


def string_hash(text: Column | str) -> Column:
    """The JVM's 32-bit string hash: sum of c_i * 31^(n-1-i) over UTF-16 units, signed.

    The UTF-16 units come from the hex form of the UTF-16BE bytes, four hex digits per
    unit, and are folded with ``aggregate`` modulo 2^32; the empty string gives 0.
    """
    hexed = F.hex(F.encode(_col(text), "UTF-16BE"))
    units = F.transform(
        F.sequence(F.lit(0), (F.length(hexed) / 4 - 1).cast("int")),
        lambda i: F.conv(F.substring(hexed, i * 4 + 1, 4), 16, 10).cast("bigint"),
    )
    folded = F.aggregate(
        F.when(F.length(hexed) > 0, units).otherwise(F.array().cast("array<bigint>")),
        F.lit(0).cast("bigint"),
        lambda acc, u: F.pmod(acc * 31 + u, F.lit(4294967296)),
    )
    signed = F.when(folded >= 2147483648, folded - 4294967296).otherwise(folded).cast("int")
    return F.when(_col(text).isNull(), F.lit(None).cast("int")).otherwise(signed)


STRING_HASH_FUNCTION = "string_hash"


def register_string_hash(spark: SparkSession, name: str = STRING_HASH_FUNCTION) -> str:
    """Register the string hash as a SQL function ``name(s STRING) RETURNS INT``.

    It is a SQL function, so calls from SQL stay in the JVM like any built-in.
    """
    units = "hex(encode(s, 'UTF-16BE'))"
    fold = (
        f"aggregate(IF(length({units}) > 0, "
        f"transform(sequence(0, CAST(length({units}) / 4 - 1 AS INT)), "
        f"i -> CAST(conv(substring({units}, i * 4 + 1, 4), 16, 10) AS BIGINT)), "
        "CAST(array() AS ARRAY<BIGINT>)), CAST(0 AS BIGINT), (acc, u) -> pmod(acc * 31 + u, 4294967296))"
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN "
        f"CASE WHEN s IS NULL THEN NULL ELSE CAST("
        f"CASE WHEN {fold} >= 2147483648 THEN {fold} - 4294967296 ELSE {fold} END AS INT) END"
    )
    return name


SPLIT_URL_FUNCTION = "split_url"


def register_split_url(spark: SparkSession, name: str = SPLIT_URL_FUNCTION) -> str:
    """Register ``name(u STRING)`` as a SQL table function: each '?'-separated part of a URL.

    Returns ``pos`` (from 0), ``part`` and ``len`` (UTF-16 code units); trailing empty parts
    are dropped as the JVM's split does. Use it with ``LATERAL`` in a FROM clause.
    """
    parts = (
        "CASE WHEN u = '' THEN array('') "
        "WHEN regexp_replace(u, '\\\\?+\\\\z', '') = '' THEN CAST(array() AS ARRAY<STRING>) "
        "ELSE split(regexp_replace(u, '\\\\?+\\\\z', ''), '\\\\?') END"
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(u STRING) "
        "RETURNS TABLE (pos INT, part STRING, len INT) "
        f"RETURN SELECT CAST(p.pos AS INT), p.col, CAST(octet_length(encode(p.col, 'UTF-16BE')) / 2 AS INT) "
        f"FROM (SELECT posexplode({parts})) AS p"
    )
    return name


#: The largest epoch milliseconds that a timestamp in microseconds can hold.
LARGEST_MS = (2**63 - 1) // 1000


def format_event(user_id: Column | str, url: Column | str, ts_ms: Column | str) -> Column:
    """Render a click as ``Event{user='U', url='L', timestamp=T}``.

    T is the UTC time of the epoch milliseconds as ``yyyy-MM-dd HH:mm:ss.SSS``; a null URL
    is written as the four letters ``null``, and a time
    beyond the range of timestamps as its number. The session time zone must be UTC.
    """
    ms = _col(ts_ms)
    in_range = ms.between(-LARGEST_MS, LARGEST_MS)
    when = F.when(in_range, F.date_format(F.timestamp_millis(ms), "yyyy-MM-dd HH:mm:ss.SSS")).otherwise(ms.cast("string"))
    return F.concat(
        F.lit("Event{user='"),
        F.coalesce(_col(user_id), F.lit("null")),
        F.lit("', url='"),
        F.coalesce(_col(url), F.lit("null")),
        F.lit("', timestamp="),
        F.coalesce(when, F.lit("null")),
        F.lit("}"),
    )
