"""Operator tests on small inputs built here, against sequential brute-force models."""

from __future__ import annotations

import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventide.functions.text import register_string_hash, split_dropping_trailing, string_hash, utf16_length
from eventide.operators.machine import run_machine
from eventide.operators import windows
from eventide.operators.ordered import Running, rows_before, running, running_in_time
from eventide.plans.windowed import table_aggregate_top2
from eventide.sources import tables


def _brute_running(rows, key, order):
    """Sequential model: per key in order, count, max and first value so far."""
    out = {}
    state = {}
    for r in sorted(rows, key=lambda r: (r[key], *[r[o] for o in order])):
        s = state.setdefault(r[key], {"count": 0, "max": None, "first": r["v"], "last": None})
        prev_last = s["last"]
        s["count"] += 1
        s["max"] = r["v"] if s["max"] is None else max(s["max"], r["v"])
        s["last"] = r["v"]
        out[r["id"]] = (s["count"], s["max"], s["first"], prev_last)
    return out


@pytest.mark.parametrize("slices", [1, 3, 7])
def test_running_matches_sequential_model_with_a_hot_key(spark, slices):
    rng = random.Random(slices)
    # Made-up rows: key "hot" holds most of them, so it spans several slices.
    rows = [
        {"id": i, "k": "hot" if rng.random() < 0.6 else f"k{rng.randint(0, 5)}", "t": rng.randint(0, 50), "v": rng.randint(-9, 9)}
        for i in range(400)
    ]
    df = spark.createDataFrame(pd.DataFrame(rows))
    got = running(
        df, ["t", "id"],
        [Running("c", "count"), Running("m", "max", F.col("v")), Running("f", "first", F.col("v"))],
        keys=["k"], slices=slices,
    ).collect()
    prev = running(df, ["t", "id"], [Running("p", "last", F.col("v"))], keys=["k"], inclusive=False, slices=slices).collect()
    want = _brute_running(rows, "k", ["t", "id"])
    for r in got:
        assert (r["c"], r["m"], r["f"]) == want[r["id"]][:3]
    for r in prev:
        assert r["p"] == want[r["id"]][3]


@pytest.mark.parametrize("slice_ms", [1, 7, 1000])
def test_time_slices_match_sequential_model_with_a_hot_key(spark, slice_ms):
    rng = random.Random(slice_ms)
    # Made-up rows: key "hot" holds most of them, and matches reach over several slices.
    rows = [(i, "hot" if rng.random() < 0.6 else f"k{rng.randint(0, 9)}", rng.randint(-50, 50), rng.randint(-9, 9)) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, k string, t long, v long")
    aggs = [Running("c", "count"), Running("m", "max", F.col("v")), Running("f", "first", F.col("v"))]
    got = {r["id"]: (r["c"], r["m"], r["f"]) for r in running_in_time(df, ["t", "id"], aggs, ["k"], slice_ms=slice_ms).collect()}
    want = _brute_running([dict(zip(("id", "k", "t", "v"), r)) for r in rows], "k", ["t", "id"])
    assert got == {i: w[:3] for i, w in want.items()}
    before = {r["id"]: [b["id"] for b in r["b"]] for r in rows_before(df, ["t", "id"], ["id"], 3, ["k"], "b", slice_ms).collect()}
    for key in {r[1] for r in rows}:
        ids = [r[0] for r in sorted(rows, key=lambda r: (r[2], r[0])) if r[1] == key]
        for n, i in enumerate(ids):
            assert before[i] == ids[max(0, n - 3) : n]


def test_global_running_max_without_keys(spark):
    rows = [(i, (i * 37) % 101) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, v long")
    got = {r["id"]: r["m"] for r in running(df, ["id"], [Running("m", "max", F.col("v"))], inclusive=False, slices=5).collect()}
    best = None
    for i, v in rows:
        assert got[i] == best
        best = v if best is None else max(best, v)


@pytest.mark.parametrize("size,slide,allowed", [(10, 5, 0), (10, 10, 3), (10, 4, 7), (6, 2, 20)])
def test_windows_close_as_in_a_stream(spark, monkeypatch, size, slide, allowed):
    monkeypatch.setattr(windows, "BLOCK_SLOTS", 4)
    rng = random.Random(size + allowed)
    # Made-up rows: times drift upwards out of order, some far back, and many arrive at the same moment.
    rows = [(i, rng.randint(0, 60), i // 2 + rng.randint(-30, 8) - 20) for i in range(300)]
    df = spark.createDataFrame(rows, "seq long, arrival_ts long, ts_ms long")
    got = windows.counted_windows(df, df, size, slide, allowed).select("seq", "window_start_ms").collect()
    want, latest = [], None
    for seq, _, ts in sorted(rows, key=lambda r: (r[1], r[0])):
        for start in range(ts // slide * slide, ts - size, -slide):
            if latest is None or latest < start + size + allowed:
                want.append((seq, start))
        latest = ts if latest is None else max(latest, ts)
    assert 0 < len(want) and sorted(map(tuple, got)) == sorted(want)


LOGIN_STATES = ("initial", "one", "two")
LOGIN_TABLE = {("initial", "fail"): "one", ("one", "fail"): "two", ("two", "fail"): "two"}


def _machine_model(events, table, initial, alerts):
    state, hits = initial, []
    for i, e in events:
        if (state, e) in alerts:
            hits.append(i)
        state = table.get((state, e), initial)
    return hits


@pytest.mark.parametrize("slices", [1, 4])
def test_state_machine_matches_model(spark, slices):
    rng = random.Random(7)
    types = ["fail", "fail", "success", "timeout", None, "FAIL"]
    rows = [(i, f"u{rng.randint(0, 3)}", rng.choice(types), i * 10) for i in range(500)]
    df = spark.createDataFrame(rows, "seq long, user_id string, event_type string, ts_ms long")
    got = run_machine(df, ["user_id"], ["ts_ms", "seq"], "event_type", LOGIN_STATES, LOGIN_TABLE, "initial",
                      [("two", "fail")], slices=slices)
    got_ids = sorted(r["seq"] for r in got.collect())
    want = []
    for u in {r[1] for r in rows}:
        evs = [(r[0], r[2]) for r in rows if r[1] == u]
        want += _machine_model(evs, LOGIN_TABLE, "initial", {("two", "fail")})
    assert got_ids == sorted(want)


def test_state_machine_fixture_four_failures_give_two_alerts(spark):
    rows = [(1, "a", "fail", 1), (2, "a", "fail", 2), (3, "a", "fail", 3), (4, "a", "fail", 4),
            (5, "b", "fail", 1), (6, "b", "fail", 2), (7, "b", "odd", 3), (8, "b", "fail", 4)]
    df = spark.createDataFrame(rows, "seq long, user_id string, event_type string, ts_ms long")
    got = run_machine(df, ["user_id"], ["ts_ms", "seq"], "event_type", LOGIN_STATES, LOGIN_TABLE, "initial", [("two", "fail")])
    assert sorted(r["seq"] for r in got.collect()) == [3, 4]


def test_text_rules(spark):
    df = spark.createDataFrame([("a  b  ",), ("",), ("  ",), ("\U0001F600",), ("polygenelubricants",), ("Mary",)], "s string")
    rows = df.select("s", split_dropping_trailing("s", " ").alias("t"), string_hash("s").alias("h"),
                     utf16_length("s").alias("n")).collect()
    got = {r["s"]: (r["t"], r["h"], r["n"]) for r in rows}
    assert got["a  b  "][0] == ["a", "", "b"]
    assert got[""] == ([""], 0, 0)
    assert got["  "][0] == []
    assert got["\U0001F600"][1:] == (1772899, 2)
    assert got["polygenelubricants"][1] == -2147483648
    assert got["Mary"][1] == 2390779
    name = register_string_hash(spark)
    assert spark.sql(f"SELECT {name}('Alice') AS h").first()["h"] == 63350368


def test_string_hash_matches_jvm_rule_on_random_text(spark):
    rng = random.Random(3)
    alphabet = "abé中\U0001F600 ,?"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(200)]

    def jvm_hash(s):
        h = 0
        units = s.encode("utf-16-be")
        for i in range(0, len(units), 2):
            h = (31 * h + int.from_bytes(units[i:i + 2], "big")) & 0xFFFFFFFF
        return h - (1 << 32) if h >= 1 << 31 else h

    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for r in df.select("s", string_hash("s").alias("h")).collect():
        assert r["h"] == jvm_hash(r["s"])


def test_a_large_table_is_counted_in_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 50)
    # Made-up clicks of two windows; each comes twice.
    clicks = [(k, f"u{k % (3 + k % 2)}", k * 40) for k in range(400)]
    spark.createDataFrame(clicks * 2, "seq long, user_id string, ts_ms long").write.parquet(str(tmp_path / "page_clicks.parquet"))
    users = Counter((ts // 10_000 * 10_000 + 10_000, user) for _, user, ts in clicks)
    want = [(end, n, k) for end in {e for e, _ in users} for k, n in enumerate(sorted((n for (e, _), n in users.items() if e == end), reverse=True)[:2], 1)]
    assert sorted(map(tuple, table_aggregate_top2(spark, str(tmp_path)).collect())) == sorted(want)
    assert tables.clicks(spark, str(tmp_path), ["seq", "user_id", "ts_ms"]).rdd.getNumPartitions() == 17
