"""Jobs without a SQL statement, checked against brute force, bounds or round trips."""

from __future__ import annotations

import datetime
import random
import re

import pandas as pd
from compare import assert_same, duck
from conftest import data_root

from eventide.plans import aggregates, joins, transforms, user_order, visits, windowed


def _reconcile_model(app: pd.DataFrame, prov: pd.DataFrame, wait: int = 5000) -> list[tuple]:
    out = []
    for oid in sorted(set(app.order_id) | set(prov.order_id)):
        a = app[app.order_id == oid].sort_values(["ts_ms", "channel"])
        p = prov[prov.order_id == oid].copy()
        p["_n"] = p.status.isna()
        p = p.sort_values(["ts_ms", "_n", "status", "channel"])
        used = set()
        for at in a.ts_ms:
            pick = None
            for idx, (pt, ps) in enumerate(zip(p.ts_ms, p.status)):
                if idx not in used and 0 <= pt - at <= wait:
                    pick = (idx, pt, ps)
                    break
            if pick is None:
                out.append((oid, "app_only", int(at), None, None))
            else:
                used.add(pick[0])
                out.append((oid, "matched", int(at), int(pick[1]), pick[2]))
        for idx, (pt, ps) in enumerate(zip(p.ts_ms, p.status)):
            if idx not in used:
                out.append((oid, "provider_only", None, int(pt), ps))
    return sorted(out, key=str)


def test_reconcile_payments_matches_greedy_model(spark):
    for scale in ["sf0.001", "odd"]:
        root = data_root(scale)
        got = sorted(
            [(r[0], r[1], r[2], r[3], r[4]) for r in joins.reconcile_payments(spark, root).collect()], key=str
        )
        app = duck(root, "SELECT * FROM app_payments")
        prov = duck(root, "SELECT * FROM provider_payments")
        prov["status"] = prov["status"].astype(object).where(prov["status"].notna(), None)
        assert got == _reconcile_model(app, prov)
        assert len(got) >= max(len(app), len(prov))


def test_approx_unique_visitors_within_bound(spark):
    root = data_root("sf0.01")
    got = {r["window_start_ms"]: r["uv_approx"] for r in windowed.approx_window_unique_visitors(spark, root).collect()}
    exact = duck(root, """SELECT ts_ms - ts_ms % 3600000 AS w, count(DISTINCT user_id) AS uv
                          FROM (SELECT DISTINCT seq, user_id, ts_ms FROM page_clicks WHERE ts_ms IS NOT NULL) GROUP BY 1""")
    assert set(got) == set(exact.w)
    for w, uv in zip(exact.w, exact.uv):
        assert abs(got[w] - uv) <= max(2, 0.05 * uv)


def test_rebalance_sizes_differ_by_at_most_one(spark):
    root = data_root("odd")
    df = transforms.rebalance_events(spark, root, n=8)
    sizes = [r["c"] for r in df.groupBy("part_id").count().withColumnRenamed("count", "c").collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 1
    assert sum(sizes) == duck(root, "SELECT count(*) AS n FROM page_clicks").n[0]
    placed = df.rdd.mapPartitionsWithIndex(lambda i, it: [all(r["part_id"] == i for r in it)]).collect()
    assert all(placed)


def test_partition_by_rule_places_rows_physically(spark):
    df = transforms.partition_by_rule(spark, data_root("sf0.001"))
    assert df.rdd.getNumPartitions() == 4
    per_part = df.rdd.mapPartitionsWithIndex(lambda i, it: [(i, r["partition_id"]) for r in it]).collect()
    assert all(i == p for i, p in per_part)
    assert {i for i, _ in per_part} <= {0, 1}


def test_partition_lifecycle_map_lengths(spark):
    root = data_root("odd")
    got = {r["seq"]: r["url_len"] for r in transforms.partition_lifecycle_map(spark, root).collect()}
    want = duck(root, "SELECT seq, url FROM page_clicks")
    for seq, url in zip(want.seq, want.url):
        expect = None if url is None or url is pd.NA else len(url.encode("utf-16-le")) // 2
        assert got[seq] == expect


def test_string_hash_job_matches_jvm_rule(spark):
    def jvm_hash(s):
        h = 0
        units = s.encode("utf-16-be")
        for i in range(0, len(units), 2):
            h = (31 * h + int.from_bytes(units[i:i + 2], "big")) & 0xFFFFFFFF
        return h - (1 << 32) if h >= 1 << 31 else h

    for r in transforms.udf_string_hash(spark, data_root("odd")).collect():
        assert r["h"] == jvm_hash(r["user_id"])


def test_registered_weighted_average_agrees_with_expression(spark):
    root = data_root("sf0.001")
    job = {r["user_id"]: r["w_avg"] for r in aggregates.udaf_weighted_average(spark, root).collect()}
    name = aggregates.register_weighted_average(spark)
    spark.createDataFrame([("a", -3, 1), ("a", -4, 1), ("b", 5, 0), ("b", None, 3)], "k string, v long, w long") \
        .createOrReplaceTempView("wavg_input")
    small = {r["k"]: r["x"] for r in spark.sql(f"SELECT k, {name}(v, w) AS x FROM wavg_input GROUP BY k").collect()}
    assert small == {"a": -3, "b": None}
    assert len(job) > 0


def test_scalar_expressions_run_on_every_click(spark):
    root = data_root("odd")
    n = duck(root, "SELECT count(DISTINCT seq) AS n FROM page_clicks WHERE ts_ms IS NOT NULL").n[0]
    assert transforms.scalar_expressions(spark, root).count() == n


def made_up_clicks(spark, folder, n=3_000):
    """Clicks of a few users, many of them late and some repeated; all made up for the test."""
    draw, start = random.Random(4), datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)
    rows = []
    for k in range(n):
        ms = draw.randrange(700_000)
        late = draw.choice([100, 100, 100, 3_000, 9_000, 40_000])
        rows.append((k, f"u{draw.randrange(6)}", draw.choice(["/a", "/b", "/c", None]), ms, start + datetime.timedelta(milliseconds=ms + late)))
    spark.createDataFrame(rows + rows[:50], "seq long, user_id string, url string, ts_ms long, arrival_ts timestamp").write.parquet(f"{folder}/page_clicks.parquet")
    return str(folder)


def test_visitors_are_counted_without_a_table_of_windows_and_users(spark, tmp_path, capsys):
    root = made_up_clicks(spark, tmp_path)
    for slide_ms in (2_000, 5_000, 10_000):
        by_pairs = windowed.views_per_visitor(windowed.counted_clicks(spark, root, ["user_id"], slide_ms=slide_ms))
        assert sorted(windowed.window_pv_per_uv(spark, root, slide_ms).collect()) == sorted(by_pairs.collect())
    windowed.window_pv_per_uv(spark, root).explain()
    assert not re.search(r"hashpartitioning\(window_start_ms[^)]*user_id", capsys.readouterr().out)


def test_page_flow_shuffles_the_clicks_once_after_their_copies_are_gone(spark, tmp_path, capsys):
    root = made_up_clicks(spark, tmp_path)
    assert_same(visits.page_flow(spark, root), root, visits.PAGE_FLOW_SQL)
    visits.page_flow(spark, root).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 4 and "Join" not in plan


def shuffles_run(df, capsys):
    """How many shuffles ``df`` ran, after reuse."""
    df.collect()
    capsys.readouterr()
    df.explain()
    final = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert "== Final Plan ==" in final
    return len(re.findall(r"(?<!Reused)Exchange hashpartitioning", final))
