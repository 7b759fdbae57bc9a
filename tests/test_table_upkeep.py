"""Tables that grow, shrink or are read in part: pair graph, erasure, address cache, watched loads, newest-first reads."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from cumulus.jobs import match_tables, pair_graph, web_erasure, web_tables
from cumulus.jobs.periodic import newest_rows
from cumulus.operators.graph import cooccurrence_pairs
from cumulus.sources.sinks import read_replaced
from tests.test_stored_tables import bag, events_and_devices

D = dt.date


def test_pair_graph_pairs_only_new_games(spark, scratch):
    """Made-up games of three seasons: a renewed tie, a changed team, and a season without box scores."""
    games = spark.createDataFrame([(1, 2001), (1, 2003), (2, 2002), (3, 2003), (4, 2004), (5, None)], "game_id bigint, season int")
    box = [(1, 7, 1, "A", 5.0), (1, 8, 1, "A", None), (2, 7, 1, "A", 3.0), (2, 8, 2, "B", 4.0), (3, 7, 1, "A", 1.0), (3, 8, 1, "A", 2.0),
           (3, 8, 2, "B", 1.0), (3, 9, 1, None, 6.0), (5, 7, 1, "A", 9.0), (5, 9, 1, "A", 9.0)]
    details = spark.createDataFrame(box, "game_id bigint, player_id bigint, team_id bigint, team_abbreviation string, pts double")
    pair_graph.run(spark, games, details, scratch, last=2002)
    # Older games are not paired again: without them the later seasons come out the same.
    pair_graph.run(spark, games, details.where("game_id > 2"), scratch)
    pair_graph.run(spark, games, details, scratch)
    stored = spark.read.parquet(f"{scratch}/player_pairs").where("season = 2004")
    played = pair_graph.appearances(details, pair_graph.game_seasons(games))
    rebuilt = cooccurrence_pairs(played, "game_id", "player_id", "team_abbreviation", "pts")
    assert bag(stored, rebuilt.columns) == bag(rebuilt)
    assert (8, 7, "shares_team", 2, 2.0, 6.0) in bag(rebuilt)
    report = {tuple(r)[:2]: tuple(r)[2:] for r in pair_graph.season_report(spark, games, scratch).collect()}
    assert report[2003, "shares_team"] == (1, 0, 1, 1) and report[2003, "plays_against"] == (2, 2, 0, 3)
    assert report[2004, "plays_against"] == (0, 0, 0, 3) and len(report) == 8


def test_erased_tables_equal_a_rebuild_without_the_users(spark, scratch):
    events, devices = events_and_devices(spark)
    first, last = D(2025, 1, 31), D(2025, 2, 2)
    web_erasure.store(events, devices, scratch, first, last)
    users = spark.createDataFrame([(1,), (1,), (None,), (77,)], "user_id bigint")
    report = {tuple(r)[:2]: tuple(r)[2:] for r in web_erasure.erase(spark, events, devices, users, scratch, first, last).collect()}
    assert report["users_cumulated", last] == (3, 1, 0) and report["hosts_cumulated", first] == (1, 0, 0) and len(report) == 18
    others = events.where("user_id IS NULL OR user_id <> 1")
    for table, _ in web_tables.tables(others, devices):
        for day in (first, D(2025, 2, 1), last):
            built = table.build(day).withColumn("date", F.lit(day))
            stored = read_replaced(spark, f"{scratch}/{table.name}", built.schema).where(F.col("date") == F.lit(day))
            assert bag(stored, built.columns) == bag(built), (table.name, day)
    again = web_erasure.erase(spark, events, devices, users, scratch, first, last)
    assert again.where("num_deleted + num_changed > 0").isEmpty()


def test_a_longer_range_of_stored_days_reads_the_log_no_more_often(spark, scratch):
    events, devices = events_and_devices(spark)
    events.write.parquet(f"{scratch}/events")
    web_erasure.store(spark.read.parquet(f"{scratch}/events"), devices, scratch, D(2025, 2, 1), D(2025, 2, 4))
    for table, _ in web_tables.tables(spark.read.parquet(f"{scratch}/events"), devices):
        plan = table.span(D(2025, 2, 1), D(2025, 2, 4))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parquet") == 1, table.name
        stored = read_replaced(spark, f"{scratch}/{table.name}")
        for day in (D(2025, 2, 1), D(2025, 2, 4)):
            built = table.build(day)
            assert bag(stored.where(F.col("date") == F.lit(day)), built.columns) == bag(built), (table.name, day)


def test_loading_counts_unreadable_values_without_another_scan(spark, sf001, scratch):
    for _ in range(2):
        database = f"watched_{uuid.uuid4().hex}"
        match_tables.load(spark, sf001, database, location=f"{scratch}/{database}", checks=f"{scratch}/checks")
    report = spark.read.parquet(f"{scratch}/checks")
    assert report.count() == 10 and report.where("run_date IS NULL").isEmpty()
    for name, rules in match_tables.RULES.items():
        for rule, condition in rules.items():
            counted = {r.violations for r in report.where((F.col("table_name") == name) & (F.col("rule") == rule)).collect()}
            assert counted == {spark.table(f"{database}.{name}").where(condition).count()}, rule


def test_newest_rows_leave_older_days_unread(spark, scratch):
    rows = [(f"2025-01-{d:02d}", h, d) for d in range(1, 11) for h in ("a", "b")]
    hits = spark.createDataFrame(rows, "day string, host string, n int").withColumn("day", F.col("day").cast("date"))
    hits.write.partitionBy("day").parquet(f"{scratch}/hits")
    order = [F.col("day").desc(), F.col("host")]

    def stored():
        return spark.read.schema(hits.schema).parquet(f"{scratch}/hits")

    assert newest_rows(stored(), "day", order, 100).count() == 20
    for folder, _, files in os.walk(f"{scratch}/hits/day=2025-01-03"):
        for f in files:
            with open(f"{folder}/{f}", "w") as out:
                out.write("not a table")
    assert [tuple(r)[1:] for r in newest_rows(stored(), "day", order, 3).select("day", "host", "n").collect()] == [("a", 10), ("b", 10), ("a", 9)]
    assert [r.n for r in newest_rows(stored().where("host = 'b'"), "day", order, 3).collect()] == [10, 9, 8]
    with pytest.raises(Exception):
        newest_rows(stored(), "day", order, 100).collect()
