"""Streams with state and timers end in the batch jobs' results, over late rows, replays and a restart."""

from __future__ import annotations

import pytest
from compare import assert_same
from conftest import data_root
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.plans import joins, sequences
from eventide.plans.dashboard import DAY_SO_FAR_SQL
from eventide.streaming import dashboard, keyed, logins, payments, rules, timers
from eventide.streaming.keyed import start_table

DAYS = 11 * 86_400_000


def stream_in_parts(spark, rows, time, folder, build, order=None, ahead_ms=DAYS, n=3):
    """Rows arrive as files in the order of a number, with a restart after each; the last one only moves time on."""
    placed = rows.withColumn("_at", (F.col(time) if order is None else order).cast("double"))
    cuts = placed.approxQuantile("_at", [k / n for k in range(1, n)], 0.0)
    parts = [placed.where((F.col("_at") >= lo) & (F.col("_at") < hi)).drop("_at") for lo, hi in zip([float("-inf"), *cuts], [*cuts, float("inf")])]
    if "seq" in rows.columns:  # replays from before the restart
        parts[1] = parts[1].unionByName(parts[0].limit(20))
    ahead = F.make_dt_interval(secs=F.lit(ahead_ms / 1000)) if time == "arrival_ts" else F.lit(ahead_ms)
    last = rows.agg(F.max(time).alias("last")).select((F.col("last") + ahead).alias("last"))
    parts.append(last.select(*[(F.col("last") if c == time else F.lit(None)).cast(rows.schema[c].dataType).alias(c) for c in rows.columns]))
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{folder}/in")
        stream = spark.readStream.schema(rows.schema).parquet(f"{folder}/in")
        started = build(stream)
        (start_table(started, folder) if isinstance(started, DataFrame) else started).awaitTermination()
    return spark.read.parquet(f"{folder}/rows") if isinstance(started, DataFrame) else None


@pytest.fixture(scope="module")
def root():
    return data_root("odd")


@pytest.mark.parametrize("build,sql,columns", [
    (logins.login_fail_stream, sequences.LOGIN_FAIL_ALERTS_SQL, ["user_id", "first_seq", "first_ts_ms", "second_ts_ms", "third_ts_ms"]),
    (logins.login_machine_stream, sequences.LOGIN_STATE_MACHINE_ALERTS_SQL, ["user_id", "seq", "ts_ms"]),
])
def test_login_alerts(spark, root, tmp_path, build, sql, columns):
    rows = spark.read.parquet(f"{root}/login_events.parquet")
    found = stream_in_parts(spark, rows, "ts_ms", str(tmp_path), lambda s: build(s, delay="2 days"), F.col("seq"))
    assert assert_same(found.select(*columns), root, sql)


def test_payments_wait_for_their_notice(spark, root, tmp_path):
    app = spark.read.parquet(f"{root}/app_payments.parquet").withColumn("side", F.lit(0))
    provider = spark.read.parquet(f"{root}/provider_payments.parquet").withColumn("side", F.lit(1))
    rows = app.unionByName(provider, allowMissingColumns=True)
    build = lambda s: payments.payment_stream(s.where("coalesce(side, 0) = 0"), s.where("side = 1"))
    late = F.col("ts_ms") + F.pmod(F.hash("order_id", "ts_ms"), F.lit(8_000))
    found = stream_in_parts(spark, rows, "ts_ms", str(tmp_path), build, late, n=5)
    want = joins.reconcile_payments(spark, root)
    assert sorted(map(tuple, found.select(*want.columns).collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_payments_that_come_too_late_are_reported_once(spark, tmp_path):
    rows = spark.createDataFrame([("a", "app", None, 0, 0, 1), ("b", "app", None, 100_000, 0, 1), ("a", "pay", "success", 1_000, 1, 2), ("b", "pay", "success", 101_000, 1, 2), ("a", "app", None, 2_000, 0, 2)], "order_id string, channel string, status string, ts_ms long, side int, part int")
    build = lambda s: payments.payment_stream(s.where("coalesce(side, 0) = 0"), s.where("side = 1"))
    found = stream_in_parts(spark, rows, "ts_ms", str(tmp_path), build, F.col("part"), n=2)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [("a", "app_only", 0, None, None), ("a", "provider_only", None, 1_000, "success"), ("a", "app_only", 2_000, None, None), ("b", "matched", 100_000, 101_000, "success")], key=str
    )


def test_many_orders_share_their_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "GROUPS", 3)
    # Made-up orders; every second one gets its notice, and a row without an order moves time on.
    app = [(f"o{k}", "app", None, 100_000 + 7 * k, 0) for k in range(200)]
    notices = [(f"o{k}", "pay", "success", 101_000 + 7 * k, 1) for k in range(0, 200, 2)]
    schema = "order_id string, channel string, status string, ts_ms long, side int"
    timers_set = 0
    for part in (app + notices, [(None, None, None, 900_000, 0)]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        rows = spark.readStream.schema(schema).parquet(str(tmp_path / "in"))
        query = start_table(payments.payment_stream(rows.where("side = 0"), rows.where("side = 1")), str(tmp_path))
        query.awaitTermination()
        timers_set += sum(p["stateOperators"][0]["customMetrics"]["numRegisteredTimers"] for p in query.recentProgress)
    want = [(f"o{k}", "app_only" if k % 2 else "matched", 100_000 + 7 * k, None if k % 2 else 101_000 + 7 * k, None if k % 2 else "success") for k in range(200)]
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "rows")).collect())) == sorted(want)
    assert 0 < timers_set < 20


def test_rules_in_force(spark, root, tmp_path):
    rows = spark.read.parquet(f"{root}/user_actions.parquet")
    read_rules = lambda: spark.read.parquet(f"{root}/action_rules.parquet")
    stream_in_parts(spark, rows, "ts_ms", str(tmp_path), lambda s: rules.start_rule_alerts(s, read_rules, str(tmp_path), "2 days"), F.col("seq"))
    assert assert_same(rules.rule_alerts(spark, str(tmp_path)), root, joins.BROADCAST_RULE_MATCH_SQL)


def test_a_rule_added_later_takes_effect_from_its_start(spark, tmp_path):
    # Made-up actions; the second rule is added when half of them have come.
    rows = spark.createDataFrame([(k, "u", ("cart", "pay")[k % 2], 1_000_000 * (k + 1)) for k in range(12)], "seq long, user_id string, action string, ts_ms long")
    first, second = (1, "cart", "pay", 0), (2, "pay", "cart", 8_500_000)

    def read_rules():
        batches = len(list((tmp_path / "alerts").glob("batch=*"))) if (tmp_path / "alerts").exists() else 0
        return spark.createDataFrame([first, second][: 1 + (batches > 1)], "rule_id long, action1 string, action2 string, effective_from_ms long")

    stream_in_parts(spark, rows, "ts_ms", str(tmp_path), lambda s: rules.start_rule_alerts(s, read_rules, str(tmp_path)), n=2)
    assert sorted(map(tuple, rules.rule_alerts(spark, str(tmp_path)).select("seq", "rule_id").collect())) == [(1, 1), (3, 1), (5, 1), (7, 1), (8, 2), (10, 2)]


def test_dashboard_is_revised_by_late_rows(spark, root, tmp_path):
    clicks = spark.read.parquet(f"{root}/page_clicks.parquet").select("seq", "user_id", "ts_ms")
    rows = spark.read.parquet(f"{root}/order_events.parquet").unionByName(clicks, allowMissingColumns=True).where("ts_ms is not null")
    build = lambda s: dashboard.start_day_so_far(s.where("order_id is null and seq is not null"), s.where("order_id is not null"), str(tmp_path))
    stream_in_parts(spark, rows, "ts_ms", str(tmp_path), build, -F.col("ts_ms"))  # the latest rows arrive first
    assert assert_same(dashboard.day_so_far(spark, str(tmp_path)), root, DAY_SO_FAR_SQL)
