"""Streams that are stopped half-way end in the batch jobs' results."""

from __future__ import annotations

import pyarrow as pa
from conftest import data_root
from pyspark.sql import functions as F

from eventide.plans import ingest, lateness, windowed, words
from eventide.sources import sinks as stores
from eventide.sources.sinks import read_hash
from eventide.streaming import sinks, topic
from eventide.streaming.windows import late_count_changes, start_counted_clicks, start_late_counts, stored_clicks
from eventide.streaming.words import counted_words, start_word_counts


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _arrive(spark, folder, parts, start):
    """Add each part as one file in turn; the stream is stopped and started again after every second one."""
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("append").parquet(folder)
        if i % 2:
            stream = spark.readStream.schema(parts[0].schema).option("maxFilesPerTrigger", 1).parquet(folder)
            start(stream).awaitTermination()


def _click_parts(spark, root):
    """Clicks in four parts by arrival; the third also has copies of clicks from before the restart."""
    clicks = spark.read.parquet(f"{root}/page_clicks.parquet")
    cuts = clicks.select(F.unix_micros("arrival_ts").alias("t")).approxQuantile("t", [0.3, 0.5, 0.8], 0.0)
    at = F.unix_micros("arrival_ts")
    bounds = [None, *cuts, None]
    parts = [
        clicks.where((F.lit(True) if lo is None else at >= lo) & (F.lit(True) if hi is None else at < hi))
        for lo, hi in zip(bounds, bounds[1:])
    ]
    parts[2] = parts[2].unionByName(parts[0].limit(50))  # copies of clicks from before the restart
    return parts


def test_windows_with_late_and_replayed_clicks(spark, tmp_path):
    root = data_root("odd")
    parts = _click_parts(spark, root)
    for name, slide, allowed, report, job in [
        ("top", 5_000, 0, lambda c: windowed.top_items(c, "url"), windowed.sliding_top_urls),
        ("urls", 10_000, 2_000, windowed.url_counts, windowed.url_window_count),
    ]:
        out = str(tmp_path / name)
        _arrive(spark, out + "-in", parts, lambda s: start_counted_clicks(s, out, 10_000, slide, allowed))
        assert _rows(report(stored_clicks(spark, out))) == _rows(job(spark, root))


def test_each_late_click_revises_its_window(spark, tmp_path):
    root, out = data_root("sf0.001"), str(tmp_path)
    parts = _click_parts(spark, root)
    ahead = {"ts_ms": F.col("ts_ms") + 10 * 86_400_000, "arrival_ts": F.expr("arrival_ts + interval 10 days"), "url": F.lit(None).cast("string"), "seq": F.lit(-1).cast("long")}
    last = parts[3].orderBy(F.desc("arrival_ts")).where("ts_ms is not null").limit(1).withColumns(ahead)  # closes all windows
    _arrive(spark, out + "/in", [*parts, last, last], lambda s: start_late_counts(s, out))
    changes = late_count_changes(spark, out).drop("batch")
    want = lateness.late_data_windows(spark, root)
    window = ["url", "window_start_ms", "window_end_ms"]
    assert _rows(changes.groupBy(*window).agg(F.max("cnt"), F.max("late_updates"))) == _rows(want)
    given = want.agg(F.sum("late_updates"), F.count_if(F.col("cnt") > F.col("late_updates"))).first()
    assert given[0] > 0 and changes.count() == changes.distinct().count() == sum(given)
    assert _rows(spark.read.parquet(out + "/dropped").drop("batch")) == _rows(lateness.late_dropped_clicks(spark, root))


def test_words_are_counted_over_a_restart(spark, tmp_path):
    root, out = data_root("odd"), str(tmp_path)
    lines = spark.read.parquet(f"{root}/word_lines.parquet").orderBy("file_name", "line_no").collect()
    cuts = [0, 1, len(lines) // 3, len(lines) // 2, len(lines)]
    parts = [spark.createDataFrame(lines[a:b], "file_name string, line_no long, value string") for a, b in zip(cuts, cuts[1:])]
    _arrive(spark, out + "/in", parts, lambda s: start_word_counts(s, out))
    assert _rows(counted_words(spark, out)) == _rows(words.streaming_word_count(spark, root))


# Made-up clicks: a replay in each part, one across the restart, a null URL and one without a time.
CLICKS = [
    [(1, "a", "/x", 0), (1, "a", "/x", 0), (2, "b", None, 1)],
    [(3, "a", "/y", 2_000), *[(k, "c", "/z", k) for k in range(10, 35)]],
    [(1, "a", "/x", 0), (4, "a", "/y", None)],
    [(5, "d", "/é", 5)],
]


def _parts(spark):
    return [spark.createDataFrame(rows, "seq long, user_id string, url string, ts_ms long") for rows in CLICKS]


def test_user_counts_hold_the_latest_value(spark, tmp_path):
    out = str(tmp_path)
    _arrive(spark, out + "/in", _parts(spark), lambda s: sinks.start_user_counts(s, out + "/store", out + "/ck"))
    assert _rows(sinks.read_user_counts(spark, out + "/store")) == [("a", 3), ("b", 1), ("c", 25), ("d", 1)]


def test_grouped_writes_miss_no_click(spark, tmp_path):
    out, groups = str(tmp_path), []

    def write(df, batch_id):
        groups.extend((batch_id, [c["seq"] for c in r["clicks"]]) for r in df.collect())

    _arrive(spark, out + "/in", _parts(spark), lambda s: sinks.start_grouped_writes(s, write, out + "/ck"))
    assert max(len(seqs) for _, seqs in groups) <= 10
    assert sorted(k for _, seqs in groups for k in seqs) == [1, 2, 3, 5, *range(10, 35)]


def test_text_archive_has_one_line_per_click(spark, tmp_path):
    out = str(tmp_path)
    _arrive(spark, out + "/in", _parts(spark), lambda s: sinks.start_text_archive(s, out + "/text", out + "/ck", file_bytes=300))
    lines = [r["text"] for r in sinks.read_text_archive(spark, out + "/text").collect()]
    assert len(lines) == 29
    sizes = [f.stat().st_size for f in (tmp_path / "text").rglob("part-*")]
    assert max(sizes) <= 300 and len(sizes) > 5
    assert "Event{user='d', url='/é', timestamp=1970-01-01 00:00:00.005}" in lines
    assert "Event{user='b', url='null', timestamp=1970-01-01 00:00:00.001}" in lines


def test_latest_urls_keep_the_last_click_by_time(spark, tmp_path):
    out = str(tmp_path)
    _arrive(spark, out + "/in", _parts(spark), lambda s: sinks.start_latest_urls(s, out + "/store", out + "/ck"))
    stored = read_hash(spark, out + "/store").select("key", "value")
    assert _rows(stored) == [("a", "/y"), ("c", "/z"), ("d", "/é")]


def test_leaders_are_revised_after_each_batch(spark, tmp_path):
    out = str(tmp_path)
    _arrive(spark, out + "/in", _parts(spark), lambda s: sinks.start_leading_users(s, out))
    found = _rows(sinks.leading_users(spark, out))
    assert [r for r in found if r[0] == 0] == [(0, 1, "a", 1)]
    assert [r for r in found if r[0] == 3] == [(3, 1, "c", 25), (3, 2, "a", 2)]


def test_store_merges_its_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "UNMERGED", 3)
    path = tmp_path / "store"
    for batch in range(14):
        rows = [(f"k{batch}", "f", batch, batch), ("all", "f", batch, batch)]
        for _ in range(1 + batch % 2):  # some batches run again
            stores.upsert_hash(spark.createDataFrame(rows, "key string, field string, value long, n long"), str(path), "key", "field", "value", ["n"], batch)
        assert _rows(read_hash(spark, str(path)).select("key", "value")) == sorted([("all", batch), *[(f"k{k}", k) for k in range(batch + 1)]], key=str)
    assert len(list(path.glob("slot=*"))) == 5


def test_topic_is_read_as_a_stream(spark, tmp_path):
    root, out = data_root("odd"), str(tmp_path)
    records = ingest.topic_records(spark, root)
    parts = [records.where(F.pmod("offset", F.lit(4)) == k) for k in range(4)]

    def start(stream):
        topic.start_republish(stream, out + "/published-ck", "parquet", {"path": out + "/published"}).awaitTermination()
        return topic.start_topic_ingest(stream, out)

    _arrive(spark, out + "/in", parts, start)
    assert _rows(topic.ingested_clicks(spark, out)) == _rows(ingest.click_topic_ingest(spark, root))
    assert _rows(topic.ingested_rejects(spark, out)) == _rows(ingest.click_topic_rejects(spark, root))
    published = spark.read.parquet(out + "/published").withColumn("text", F.col("value").cast("string"))
    want = ingest.click_topic_republish(spark, root)
    assert _rows(published.select(want.columns)) == _rows(want)


def test_text_lines_end_at_line_feeds_only(spark, tmp_path):
    (tmp_path / "clicks.txt").write_bytes(b"u1\r, /a, 5\nu2, /b, 6\r\n")  # made-up lines with carriage returns
    assert _rows(ingest.load_click_lines(spark, str(tmp_path / "clicks.txt"))) == [("u1", "/a", 5), ("u2", "/b", 6)]


def test_files_are_cut_by_bytes():
    lines = ["é" * 3, "a" * 50, "", "bb", "c" * 12, "d" * 5, "e" * 6]  # with line ends 7, 51, 1, 3, 13, 6 and 7 bytes
    batches = [pa.RecordBatch.from_arrays([pa.array(part, pa.string())], ["value"]) for part in (lines[:4], [], lines[4:])]
    found = [f for b in sinks._numbered_by_size(17)(iter(batches)) for f in b["file"].to_pylist()]
    assert found == [0, 1, 2, 2, 2, 3, 3]
