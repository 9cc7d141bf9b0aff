"""Small inputs with results worked out by hand."""

import datetime

import pytest

from pyspark.sql import functions as F

from eventide.functions.text import format_event, register_split_url, split_dropping_trailing
from eventide.plans.aggregates import weighted_average
from eventide.plans.sinks import catalog_click_table
from eventide.plans.transforms import map_with_resource
from eventide.plans.words import count_words_in_files, read_text_lines
from eventide.sources.sinks import read_csv_table, write_csv_table

CLICK = "seq long, user_id string, url string, ts_ms long, arrival_ts timestamp"


def _clicks(spark, path, rows):
    at = datetime.datetime(2026, 3, 2)
    spark.createDataFrame([(k, u, "/a", ms, at) for k, (u, ms) in enumerate(rows)], CLICK).write.parquet(f"{path}/page_clicks.parquet")
    return str(path)


def test_catalog_results_of_two_folders_stay_apart(spark, tmp_path):
    one = catalog_click_table(spark, _clicks(spark, tmp_path / "one", [("a", 0)]))
    catalog_click_table(spark, _clicks(spark, tmp_path / "two", [("a", 0), ("b", 1)]))
    assert [r["cnt"] for r in one.collect()] == [1]


def test_time_beyond_timestamps_is_written_as_a_number(spark):
    row = spark.range(1).select(format_event(F.lit("u"), F.lit("/"), F.lit(2**63 - 1)).alias("e")).first()
    assert row["e"] == "Event{user='u', url='/', timestamp=9223372036854775807}"


def test_weighted_average_truncates(spark):
    rows = [(1001, 2_500_000), (1000, 1), (-7, 1), (-6, 1)]
    df = spark.createDataFrame(rows, "v long, w long")
    assert df.where("v > 0").select(weighted_average("v", "w")).first()[0] == 1000
    assert df.where("v < 0").select(weighted_average("v", "w")).first()[0] == -6


def test_line_ends_and_delimiters(spark, tmp_path):
    (tmp_path / "t").write_bytes(b"a\n\n")
    assert [r["value"] for r in read_text_lines(spark, str(tmp_path / "t")).collect()] == ["a", ""]
    assert spark.range(1).select(split_dropping_trailing(F.lit("foo bar \r"), " ").alias("x")).first()["x"] == ["foo", "bar", "\r"]
    register_split_url(spark, "split_url_test")
    assert spark.sql("SELECT part FROM split_url_test('/a?b??')").count() == 2
    assert spark.sql("SELECT part FROM split_url_test('/a?\n')").count() == 2


def test_task_resource_is_closed_also_after_a_failure(spark, tmp_path):
    def note(resource):
        (tmp_path / f"closed-{resource}").touch()

    def fail(resource, batch):
        raise ValueError("made to fail")

    rows = spark.range(0, 10, 1, 2)
    done = map_with_resource(rows, lambda i: i, lambda i, b: b.assign(task=i), note, "id long, task int").collect()
    assert {r["task"] for r in done} == {0, 1} and (tmp_path / "closed-0").exists() and (tmp_path / "closed-1").exists()
    with pytest.raises(Exception, match="made to fail"):
        map_with_resource(rows, lambda i: f"{i}-failed", fail, note, "id long").collect()
    assert list(tmp_path.glob("closed-*-failed"))


def test_words_of_text_files(spark, tmp_path):
    (tmp_path / "a.txt").write_text("b a  b \n\n")
    (tmp_path / "b.txt").write_text("a")
    assert sorted(map(tuple, count_words_in_files(spark, str(tmp_path)).collect())) == [("", 2), ("a", 2), ("b", 2)]


def test_csv_table_is_replaced_on_a_rerun(spark, tmp_path):
    for n in (1, 2):
        write_csv_table(spark.createDataFrame([("a", n)], "user_id string, cnt long"), str(tmp_path / "c"))
    assert [r["cnt"] for r in read_csv_table(spark, str(tmp_path / "c"), "user_id string, cnt bigint").collect()] == [2]


def test_csv_keeps_blanks_quotes_and_line_feeds(spark, tmp_path):
    rows = [(" pad ", 1), ("a\nb", 2), ('q"x,y', 3)]
    write_csv_table(spark.createDataFrame(rows, "user_id string, cnt long"), str(tmp_path / "c"))
    assert sorted(map(tuple, read_csv_table(spark, str(tmp_path / "c"), "user_id string, cnt bigint").collect())) == sorted(rows)
