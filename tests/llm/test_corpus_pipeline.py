"""Stages of the corpus pipeline on rows with null and repeated ids."""

import random
from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string"
LONG = " ".join(f"word{k}" for k in range(60))
OTHER = " ".join(f"other{k}" for k in range(60))
THIRD = " ".join(f"third{k}" for k in range(60))


def test_one_row_of_each_near_duplicate_group_stays(spark):
    rows = [
        (7, LONG, "a"), (3, LONG + " more", "b"), (3, LONG + " more", "b"), (None, LONG, "c"),
        (None, OTHER, "a"), (None, OTHER, "a"), (None, OTHER + " more", "a"), (5, THIRD, "a"), (5, THIRD, "a"), (5, "unlike the others", "a"),
        (None, None, "a"), (8, "", None),
    ]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    kept = corpus_pipeline.near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = Counter((r["doc_id"], (r["text"] or "").split(" ")[0]) for r in kept.collect())
    assert found == Counter([(3, "word0"), (None, "other0"), (5, "third0"), (5, "unlike"), (None, ""), (8, "")])
    assert corpus_pipeline.near_duplicates(spark, docs.limit(0), "").isEmpty()


def test_documents_with_benchmark_items_go_also_without_an_id(spark, tmp_path):
    spark.createDataFrame([(1, OTHER)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, f"before {OTHER} after", "a"), (None, LONG, "a"), (4, OTHER, "a"), (4, THIRD, "a"), (None, None, "a")]
    kept = corpus_pipeline.decontamination(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter([(None, LONG), (4, THIRD), (None, None)])


def test_all_stages_run_over_a_folder(spark, tmp_path):
    # Made-up documents: prose, a near copy, one with a benchmark item, one without words, and labels without a toxic document.
    chance = random.Random(3)
    prose = lambda: " ".join("".join(chance.choices("abcdefghij", k=chance.randrange(2, 9))) for _ in range(80)) + "."
    texts = [prose() for _ in range(12)]
    rows = [*enumerate(texts), (12, texts[0] + " more"), (13, f"{texts[1]} {OTHER}"), (14, None)]
    docs = spark.createDataFrame([(k, t, "en", f"s{k}", len(t or "")) for k, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(20).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, 1, 0) for k in range(9)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, OTHER)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(k for r in packed for k in r["doc_ids"]) == list(range(12))
    assert sum(r["n_chars"] for r in packed) == sum(len(t) + 1 for t in texts)
