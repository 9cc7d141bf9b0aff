"""Prepare a corpus for training: filter, deduplicate, decontaminate and pack its documents.

Each stage takes the documents that the stage before it kept. All but the last return
them with their columns unchanged; the last returns training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.decontaminate import benchmark_passages
from eventide.llm.near_duplicates import near_duplicate_groups
from eventide.llm.packing import packed_sequences
from eventide.llm.quality_rules import passing_documents
from eventide.llm.rows import numbered_rows
from eventide.llm.toxicity import fit_toxicity, held_out, without_toxic
from eventide.session import work_dir


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model fitted to the labels finds toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    return without_toxic(docs, fit_toxicity(docs, labels))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return passing_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, the one with the smallest ``doc_id``.

    Rows are told apart by number, so copies with the same id or none are dropped too. A
    row without an id stays only where no row of its group has one.
    """
    rows = numbered_rows(docs)
    groups = near_duplicate_groups(rows.select("row", "doc.text"), doc_id="row").select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row")
    members = groups.join(rows.select("row", "doc.doc_id"), "row")
    firsts = members.groupBy("component_id").agg(F.min(order)["row"].alias("first"), F.count("*").alias("n")).where("n > 1")
    dropped = groups.join(firsts, "component_id").where("row != first").select("row")
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, whether or not they have an id."""
    rows = numbered_rows(docs)
    passages = benchmark_passages(rows.select("row", "doc.text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), doc_id="row")
    found = passages.select(F.col("doc_id").alias("row")).distinct()
    return rows.join(found, "row", "left_anti").select("doc.*")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packed_sequences(docs)


STAGES = [
    ("toxicity", toxicity),
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``, each written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
