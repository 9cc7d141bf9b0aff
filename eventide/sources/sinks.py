"""Sinks: CSV tables, a keyed hash store, search documents, catalog tables and keyed merges.

Each writer is a plain DataFrame write, so Spark distributes it; each has a reader that
returns what was stored, which is how the jobs report their results. Folders are taken
as arguments; on a cluster they must be shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headerless CSV folder, replacing what a previous run wrote."""
    df.write.mode("overwrite").options(header=False, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, escape='"').csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a headerless CSV folder with a declared schema (never inferred)."""
    return spark.read.schema(schema).options(header=False, mode="FAILFAST", multiLine=True, escape='"').csv(path)


#: Micro-batches that a hash store keeps apart before it merges them.
UNMERGED = 20


def upsert_hash(updates: DataFrame, path: str, key: str, field: str, value: str, order: list[str], batch_id: int | None = None) -> None:
    """Upsert ``key -> {field: value}`` entries into a folder-backed hash store.

    Each call appends one generation of entries, keeping the latest per (key, field) by
    ``order``; readers keep the newest generation of each entry.

    A streaming job calls this from ``foreachBatch`` with ``batch_id``. The store then has
    ``UNMERGED`` slots that batches fill in turn. When all are filled, their newest entries
    and those merged before go to one of two further slots, so the store's size depends on
    its number of keys and not of batches. A batch that runs again fills its slot again.
    """
    latest = updates.groupBy(key, field).agg(F.max_by(F.struct(value, *order), F.struct(*order)).alias("_v"))
    rows = latest.select(
        F.col(key).alias("key"), F.col(field).alias("field"), F.col(f"_v.{value}").alias("value"),
        F.struct(*[F.col(f"_v.{c}").alias(c) for c in order]).alias("version"),
    )
    if batch_id is None:
        rows.write.mode("append").parquet(path)
        return
    rows.write.mode("overwrite").parquet(f"{path}/slot={batch_id % UNMERGED}")
    merge, last = divmod(batch_id + 1, UNMERGED)
    if not last:
        merged = UNMERGED + merge % 2
        older = [UNMERGED + (merge - 1) % 2] if merge > 1 else []
        stored = updates.sparkSession.read.parquet(*[f"{path}/slot={k}" for k in [*range(UNMERGED), *older]])
        _newest(stored).write.mode("overwrite").parquet(f"{path}/slot={merged}")


def _newest(stored: DataFrame) -> DataFrame:
    return stored.groupBy("key", "field").agg(F.max_by("value", "version").alias("value"), F.max("version").alias("version"))


def read_hash(spark: SparkSession, path: str) -> DataFrame:
    """The store's content: the newest value of every (key, field)."""
    return _newest(spark.read.parquet(path))


def index_documents(docs: DataFrame, path: str, id_col: str, body_col: str) -> None:
    """Bulk-write search documents as JSON lines ``{"id": ..., "doc": ...}``.

    The lines are the bulk format a search index loads; the id makes a re-run overwrite
    documents instead of duplicating them.
    """
    docs.select(F.col(id_col).alias("id"), F.col(body_col).alias("doc")).write.mode("overwrite").json(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("id bigint, doc string").json(path)


def save_partitioned_table(spark: SparkSession, df: DataFrame, table: str, partition_col: str, location: str) -> None:
    """Create a catalog table partitioned by ``partition_col`` and insert ``df`` through SQL.

    A table that does not exist yet is created at ``location`` (shared storage).

    The insert overwrites the whole table (static partition overwrite), so a rerun
    replaces rather than duplicates what an earlier run stored.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet PARTITIONED BY ({partition_col}) LOCATION '{location}'"
    )
    df.createOrReplaceTempView("_incoming_rows")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    names = ", ".join(f"`{f.name}`" for f in df.schema.fields if f.name != partition_col)
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({partition_col}) SELECT {names}, {partition_col} FROM _incoming_rows")


def merge_by_key(spark: SparkSession, incoming: DataFrame, path: str, key: str) -> int:
    """Merge ``incoming`` into the keyed table at ``path``: rows whose key is new are added.

    Replays and reruns add nothing, since their keys are already stored; each merge is one
    atomic append job, so a restart after a failed merge simply merges again. Returns the
    number of keys added.
    """
    fresh = incoming.dropDuplicates([key])
    try:
        stored = spark.read.parquet(path).select(key)
        fresh = fresh.join(stored, key, "left_anti")
    except Exception as err:  # first merge: the table does not exist yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    fresh = fresh.cache()
    added = fresh.count()
    if added:
        fresh.write.mode("append").parquet(path)
    fresh.unpersist()
    return added


def append_new_rows_jdbc(spark: SparkSession, df: DataFrame, url: str, table: str, key: str, properties: dict) -> None:
    """Append rows to a relational table over JDBC, skipping keys it already holds.

    The stored keys are read back first, so a rerun or a retry after a failure does not
    insert a key twice.
    """
    try:
        stored = spark.read.jdbc(url, table, properties=properties).select(key)
        df = df.join(stored, key, "left_anti")
    except Exception as err:  # the table is created by the first append
        if "not exist" not in str(err).lower() and "not found" not in str(err).lower():
            raise
    df.write.jdbc(url, table, mode="append", properties=properties)
