"""Jobs that write clicks to sinks and report what the sink holds afterwards.

Each job writes to a fresh folder under the session's checkpoint folder (the shared
folder a cluster names) and returns the stored content read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import work_dir
from eventide.sources.sinks import (
    index_documents,
    merge_by_key,
    read_csv_table,
    read_documents,
    read_hash,
    save_partitioned_table,
    upsert_hash,
    write_csv_table,
)
from eventide.sources.tables import clicks, page_rows, table

CLICK_TABLE = "eventide_clicks_by_date"


def user_click_counts_to_csv(spark: SparkSession, root: str) -> DataFrame:
    """Clicks with a URL per user, written as a headerless CSV folder and read back."""
    counts = page_rows(spark, root, ["seq", "user_id", "url"]).groupBy("user_id").agg(F.count("url").alias("cnt"))
    path = work_dir(spark, "user-click-counts")
    write_csv_table(counts, path)
    return read_csv_table(spark, path, "user_id string, cnt bigint")


USER_CLICK_COUNTS_TO_CSV_SQL = """
SELECT user_id, count(url) AS cnt FROM (SELECT DISTINCT seq, user_id, url FROM page_clicks) GROUP BY 1
"""


def latest_url_per_user(spark: SparkSession, root: str) -> DataFrame:
    """The hash ``clicks``: user -> URL of the user's last click by (ts_ms, seq), read back."""
    rows = clicks(spark, root, ["seq", "user_id", "url", "ts_ms"]).where(F.col("url").isNotNull())
    path = work_dir(spark, "latest-url")
    upsert_hash(rows.withColumn("_field", F.lit("clicks")), path, "user_id", "_field", "url", ["ts_ms", "seq"])
    stored = read_hash(spark, path).where(F.col("field") == "clicks")
    return stored.select(F.col("key").alias("user_id"), "value", F.col("version.ts_ms").alias("ts_ms")).withColumnRenamed(
        "value", "url"
    )


LATEST_URL_PER_USER_SQL = """
WITH c AS (SELECT DISTINCT seq, user_id, url, ts_ms FROM page_clicks WHERE ts_ms IS NOT NULL AND url IS NOT NULL)
SELECT user_id, arg_max(url, (ts_ms, seq)) AS url, max(ts_ms) AS ts_ms FROM c GROUP BY 1
"""


def click_search_documents(spark: SparkSession, root: str) -> DataFrame:
    """One search document per click with a URL: ``{"<user_id>": "<url>"}``, read back."""
    rows = page_rows(spark, root, ["seq", "user_id", "url"]).where(F.col("url").isNotNull())
    docs = rows.select("seq", F.to_json(F.create_map(F.col("user_id"), F.col("url"))).alias("doc"))
    path = work_dir(spark, "click-documents")
    index_documents(docs, path, "seq", "doc")
    return read_documents(spark, path).select(F.col("id").alias("seq"), "doc")


CLICK_SEARCH_DOCUMENTS_SQL = """
SELECT DISTINCT seq, CAST(json_object(user_id, url) AS VARCHAR) AS doc FROM page_clicks WHERE url IS NOT NULL
"""


def catalog_click_table(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """De-duplicated clicks stored in a catalog table partitioned by event date, counted by SQL.

    Without a ``name`` each call makes a table of its own, so earlier results stay valid.
    """
    name = name or f"{CLICK_TABLE}_{uuid.uuid4().hex[:12]}"
    rows = page_rows(spark, root).withColumn("event_date", F.to_date(F.timestamp_millis("ts_ms")))
    save_partitioned_table(spark, rows, name, "event_date", work_dir(spark, "click-table"))
    return spark.sql(f"SELECT event_date, count(*) AS cnt FROM {name} GROUP BY event_date")


CATALOG_CLICK_TABLE_SQL = """
SELECT CAST(make_timestamp(ts_ms * 1000) AS DATE) AS event_date, count(*) AS cnt
FROM (SELECT DISTINCT seq, ts_ms FROM page_clicks) GROUP BY 1
"""


def clicks_dedup_merge(spark: SparkSession, root: str) -> DataFrame:
    """All clicks merged twice into a table keyed by seq: the second merge adds nothing."""
    rows = table(spark, root, "page_clicks", ["seq", "user_id", "url", "ts_ms", "arrival_ts"])
    path = work_dir(spark, "clicks-by-seq")
    merge_by_key(spark, rows, path, "seq")
    merge_by_key(spark, rows, path, "seq")
    return spark.read.parquet(path).select("seq", "user_id", "url", "ts_ms", "arrival_ts")


CLICKS_DEDUP_MERGE_SQL = "SELECT DISTINCT seq, user_id, url, ts_ms, arrival_ts FROM page_clicks"
