"""Table writers and jobs: reruns are safe, chained days equal the one-shot build, joins plan as intended."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cumulus.jobs import daily_aggregate, match_tables, users_cumulated
from cumulus.operators import star
from cumulus.plans import actors, matches, players, web
from cumulus.sources import sinks
from cumulus.sources.sinks import insert_ignore, upsert, write_lookup_layout

D = dt.date


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_upsert_replaces_named_columns_even_with_null(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k int, v string, n int")
    updates = spark.createDataFrame([(2, None, 99), (3, "c", 30)], "k int, v string, n int")
    got = rows(upsert(target, updates, ["k"], ["v"]), "k", "v", "n")
    assert got == [(1, "a", 10), (2, None, 20), (3, "c", 30)]


def test_upsert_rejects_duplicate_update_keys(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    updates = spark.createDataFrame([(2, "x"), (2, "y")], "k int, v string")
    try:
        upsert(target, updates, ["k"]).collect()
    except Exception as e:
        assert "duplicate update key" in str(e)
    else:
        raise AssertionError("duplicate update keys were accepted")


def test_insert_ignore_keeps_stored_rows(spark):
    stored = spark.createDataFrame([(1, None, "old"), (2, "x", "old")], "k int, b string, v string")
    new = spark.createDataFrame([(1, None, "new"), (3, "y", "new"), (3, "y", "newer")], "k int, b string, v string")
    assert rows(insert_ignore(stored, new, ["k", "b"]), "k", "v") == [(1, "old"), (2, "old"), (3, "new")]


def test_users_cumulated_job_days_equal_snapshot_and_rerun(spark, sf001, scratch):
    table = os.path.join(scratch, "users_cumulated")
    ran = users_cumulated.backfill(spark, f"{sf001}/web_events.parquet", table, D(2025, 1, 1), D(2025, 1, 10))
    assert len(ran) == 10
    assert users_cumulated.backfill(spark, f"{sf001}/web_events.parquet", table, D(2025, 1, 1), D(2025, 1, 10)) == []
    users_cumulated.run_day(spark, f"{sf001}/web_events.parquet", table, D(2025, 1, 10), newest_first=True)
    stored = spark.read.parquet(table)
    assert stored.where("date = '2025-01-10'").count() == stored.where("date = '2025-01-10'").select("user_id").distinct().count()
    expected = web.users_cumulated_range_backfill(spark, sf001, "2025-01-01", "2025-01-10")
    assert rows(stored, "user_id", "date", "dates_active") == rows(expected, "user_id", "date", "dates_active")


def test_daily_aggregate_job_overwrites_only_its_month(spark, sf001, scratch):
    table = os.path.join(scratch, "array_metrics")
    ev = f"{sf001}/web_events.parquet"
    daily_aggregate.run_day(spark, ev, table, D(2025, 2, 2))
    daily_aggregate.run_day(spark, ev, table, D(2025, 1, 3))
    daily_aggregate.run_day(spark, ev, table, D(2025, 1, 3))
    t = spark.read.parquet(table)
    assert t.where("month_start = '2025-02-01'").count() > 0
    jan = t.where("month_start = '2025-01-01'")
    assert rows(jan, "user_id", "metric_array") == rows(web.daily_aggregate_job_rows(spark, sf001, "2025-01-03"), "user_id", "metric_array")
    for d in (4, 5, 5):
        daily_aggregate.run_day(spark, ev, table, D(2025, 1, d), step=True)
    lengths = spark.read.parquet(table).where("month_start = '2025-01-01'").select(F.size("metric_array")).distinct().collect()
    assert [r[0] for r in lengths] == [5]


def test_incremental_equals_rebuild(spark, sf001):
    a = players.players_scd_incremental(spark, sf001)
    b = players.players_scd_backfill(spark, sf001)
    cols = ["player_name", "scoring_class", "is_active", "start_season", "end_season", "current_season"]
    assert rows(a, *cols) == rows(b, *cols)
    a = actors.actors_history_scd_incremental(spark, sf001)
    b = actors.actors_history_scd_backfill(spark, sf001)
    cols = ["actorid", "actor", "quality_class", "is_active", "start_date", "end_date"]
    assert rows(a, *cols) == rows(b, *cols)
    step = players.players_cumulate_season(spark, sf001)
    full = players.players_cumulate_backfill(spark, sf001).where("current_season = 2024")
    assert sorted(map(str, step.collect())) == sorted(map(str, full.select(*step.columns).collect()))


def test_unnest_loses_nothing(spark, sf001):
    flat = players.players_unnest_history(spark, sf001)
    assert flat.count() == flat.select("player_name", "season").distinct().count()
    back = players._rows(spark, sf001).select("player_name", "season")
    assert rows(flat, "player_name", "season") == rows(back, "player_name", "season")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucketed_tables_join_without_exchange(spark, sf001, scratch):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        match_tables.load(spark, sf001, "match_db", 16, os.path.join(scratch, "tables"))
        t = {n: spark.table(f"match_db.{n}") for n in match_tables.BUCKETED}
        joined = star.match_medal_join(t["match_details"], t["matches"], t["medals_matches_players"])
        assert "Exchange" not in _plan(joined)
        assert joined.count() == matches.match_medal_join(spark, sf001).count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.requireAllClusterKeysForCoPartition")


def test_catalogs_are_broadcast_and_no_python_or_cartesian(spark, sf001):
    plan = _plan(matches.match_medal_enriched(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    for fn in (web.funnel_by_page, web.users_growth_accounting, web.retention_curve, matches.match_medal_enriched):
        p = _plan(fn(spark, sf001))
        assert "CartesianProduct" not in p and "BatchEvalPython" not in p and "BroadcastNestedLoopJoin" not in p


def test_scan_prunes_columns_and_pushes_time_filter(spark, sf001):
    plan = _plan(web.users_cumulated_daily(spark, sf001))
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(event_time)" in plan
    assert "ReadSchema: struct<user_id:bigint,event_time:timestamp>" in plan


def test_layout_compare_and_lookup_layout(spark, sf001, scratch):
    rep = {r.sort_columns: r for r in matches.match_layout_compare(spark, sf001, os.path.join(scratch, "layouts")).collect()}
    assert set(rep) == set(matches.LAYOUT_CANDIDATES)
    assert len({r.num_rows for r in rep.values()}) == 1 and all(r.total_bytes > 0 for r in rep.values())
    out = os.path.join(scratch, "by_host")
    write_lookup_layout(spark.read.parquet(f"{sf001}/web_events.parquet"), out, "host", 4)
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf001}/web_events.parquet").count()


def test_stored_tables_are_replaced_whole_or_not_at_all(spark, scratch):
    path = f"{scratch}/table"
    sinks.replace_table(spark.createDataFrame([(1, "old"), (None, "none")], "k int, v string"), path)
    new = spark.createDataFrame([(1, "new"), (2, "new"), (None, "new")], "k int, v string")
    sinks.insert_into_stored(spark, path, new, ["k"])
    expected = {(1, "old"), (None, "none"), (2, "new")}
    assert {tuple(r) for r in sinks.read_replaced(spark, path).collect()} == expected
    failing = F.when(F.col("k") == 2, F.raise_error(F.lit("broken off"))).otherwise(F.lit(0))
    with pytest.raises(Exception, match="broken off"):
        sinks.add_stored_column(spark, path, "n", failing)
    assert {tuple(r) for r in sinks.read_replaced(spark, path).collect()} == expected
    sinks.add_stored_column(spark, path, "n", F.length("v"))
    assert {tuple(r) for r in sinks.read_replaced(spark, path).collect()} == {(k, v, len(v)) for k, v in expected}
    with pytest.raises(FileNotFoundError):
        sinks.read_replaced(spark, f"{scratch}/absent")
