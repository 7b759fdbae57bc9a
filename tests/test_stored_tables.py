"""Jobs that advance stored tables: chained periods equal a rebuild, reruns change nothing, faults stop the run."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cumulus.jobs import dashboards, late_traffic, match_csv, player_tables, web_tables
from cumulus.operators import activity, graph
from cumulus.plans import players, refresh

D = dt.date


def bag(df, columns=None):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


def events_and_devices(spark):
    """Made-up visits over a month's end: a repeat, an idle day, an anonymous hit and an unknown device."""
    visits = [
        (1, 10, "a", "2025-01-30 08:00:00"), (1, 10, "a", "2025-01-30 08:00:00"), (2, 11, "a", "2025-01-30 23:59:59"),
        (1, 11, "b", "2025-02-01 00:00:00"), (None, 10, "b", "2025-02-01 05:00:00"), (3, 99, "c", "2025-02-02 09:00:00"),
        (1, 10, None, "2025-02-02 10:00:00"), (4, 10, "a", None),
    ]
    events = spark.createDataFrame(visits, "user_id bigint, device_id bigint, host string, t string").select(
        "user_id", "device_id", "host", F.to_timestamp("t").alias("event_time")
    )
    return events, spark.createDataFrame([(10, "Firefox"), (10, None), (11, None)], "device_id bigint, browser_type string")


def test_web_tables_catch_up_missed_days(spark, scratch):
    events, devices = events_and_devices(spark)
    web_tables.run(spark, events, devices, scratch, D(2025, 1, 30), D(2025, 1, 30))
    web_tables.run(spark, events, devices, scratch, D(2025, 1, 30), D(2025, 2, 2))
    for table, _ in web_tables.tables(events, devices):
        stored = spark.read.parquet(f"{scratch}/{table.name}")
        for day in (D(2025, 1, 30), D(2025, 1, 31), D(2025, 2, 1), D(2025, 2, 2)):
            built = table.build(day)
            assert bag(stored.where(F.col("date") == F.lit(day)), built.columns) == bag(built), (table.name, day)
    report = bag(web_tables.run_report(spark, scratch))
    assert ("users_cumulated", D(2025, 1, 31), 2, 0) in report and ("array_metrics", D(2025, 2, 1), 1, 1) in report
    assert ("host_activity_reduced", D(2025, 2, 2), 2, 1) in report and len(report) == 24
    web_tables.run(spark, events, devices, scratch, D(2025, 1, 30), D(2025, 2, 2))
    assert bag(web_tables.run_report(spark, scratch)) == report


def test_an_unreadable_table_stops_the_run(spark, scratch):
    events, devices = events_and_devices(spark)
    os.makedirs(f"{scratch}/users_cumulated/date=2025-01-30")
    with open(f"{scratch}/users_cumulated/date=2025-01-30/part-0.parquet", "w") as f:
        f.write("not a table")
    with pytest.raises(Exception):
        web_tables.run(spark, events, devices, scratch, D(2025, 1, 30), D(2025, 1, 31))


def test_device_chain_ignores_events_outside_its_range(spark, scratch):
    events, devices = events_and_devices(spark)
    rows = web_tables.chain_user_devices(spark, events, devices, scratch, D(2025, 1, 31), D(2025, 2, 2))
    first, second = D(2025, 2, 1), D(2025, 2, 2)
    assert bag(rows) == [(1, 10, "Firefox", [second], second), (1, 11, None, [first], first), (1, 11, None, [first], second)]


def test_player_tables_equal_their_rebuild(spark, sf001, scratch):
    seasons = spark.read.parquet(f"{sf001}/player_seasons.parquet")
    player_tables.run(spark, seasons, scratch, last=2003)
    player_tables.run(spark, seasons, scratch, last=2005)
    expected = players.players_scd_backfill(spark, sf001, 2005).drop("current_season")
    assert bag(player_tables.tier_history(spark, scratch)) == bag(expected)
    snapshots = players.players_cumulate_backfill(spark, sf001, 2005)
    assert bag(spark.read.parquet(f"{scratch}/players"), snapshots.columns) == bag(snapshots)
    report = player_tables.season_report(spark, scratch, last=2005).collect()
    started = {r.start_season: r["count"] for r in expected.groupBy("start_season").count().collect()}
    assert all(r.num_new + r.num_changed == started.get(r.season, 0) for r in report) and len(report) == 10


def test_graph_report_counts_edges_that_lead_nowhere(spark, sf001, scratch):
    v = spark.createDataFrame([("1", "player", "{}"), ("7", "game", "{}")], "identifier string, type string, properties string")
    e = spark.createDataFrame(
        [("1", "player", "7", "game", "plays_in", "{}"), ("1", "player", "8", "game", "plays_in", "{}")], graph.EDGE_COLUMNS
    )
    got = bag(graph.size_report(v, e, ["player", "game", "team"], ["plays_in"]))
    assert got == [("edge", "plays_in", 2, 1), ("vertex", "game", 1, 0), ("vertex", "player", 1, 0), ("vertex", "team", 0, 0)]
    first, second = (bag(refresh.graph_tables_build(spark, sf001, scratch)) for _ in range(2))
    assert first == second and len(first) == 7


def test_dashboard_grains_must_agree(spark, scratch):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "aggregation_level string, hits bigint")
    report = dashboards.refresh(spark, "board", rows, ["a", "b"], "hits", scratch)
    assert bag(report) == [("board", "a", 2, 3.0), ("board", "b", 1, 3.0)]
    with pytest.raises(ValueError, match="disagree"):
        dashboards.refresh(spark, "board", rows.where("hits <> 2"), ["a", "b"], "hits", scratch)


def test_degrees_follow_shared_groups(spark, scratch):
    casts = spark.createDataFrame([(1, "x"), (2, "x"), (2, "y"), (3, "y"), (4, "z"), (5, "z")], "actor int, film string")
    assert bag(graph.degrees_of_separation(spark, casts, "actor", "film", 1, f"{scratch}/d")) == [(1, 0), (2, 1), (3, 2)]
    assert bag(graph.degrees_of_separation(spark, casts, "actor", "film", None, f"{scratch}/none")) == []


def test_csv_values_survive_and_bad_ones_are_kept_apart(spark, scratch):
    """Made-up exports with awkward text and numbers that do not fit."""
    odd_text = ' "a", b\nc\\ é '
    tables = {t: [] for t in match_csv.EXPORT_COLUMNS}
    tables["maps"] = [("m1", odd_text, None), ("m2", "", "x")]
    tables["medals_matches_players"] = [("1", "p", "q", "+3"), ("1", "p", "q", "3"), ("2", "p", "q", "3.0"), ("2", "p", "q", " 4")]
    for t, rows in tables.items():
        df = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in match_csv.EXPORT_COLUMNS[t]))
        df.write.options(header=True, quoteAll=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(
            f"{scratch}/csv/{t}"
        )
    report = {(r.table_name, r.column_name): tuple(r)[2:] for r in match_csv.load(spark, f"{scratch}/csv", f"{scratch}/t").collect()}
    assert report["medals_matches_players", "count"] == (4, 0, 2, 1) and report["maps", "name"] == (2, 1, 0, 1)
    assert report["matches", "completion_date"] == (0, 0, 0, 0) and len(report) == 23
    assert odd_text in [r.name for r in spark.read.parquet(f"{scratch}/t/maps").collect()]
    assert spark.read.parquet(f"{scratch}/t/medals_matches_players_quarantine").count() == 2


def test_late_events_correct_only_their_windows(spark, scratch):
    def message(n, host, event, arrival):
        return (0, n, arrival, f'{{"host": "{host}", "event_time": "2025-01-05T{event}.000Z"}}')

    raw = spark.createDataFrame(
        [
            message(1, "a", "10:01:00", "2025-01-05 10:04:00"), message(2, "a", "10:02:00", "2025-01-05 10:05:15"),
            message(3, "a", "10:03:00", "2025-01-05 10:05:16"), message(4, "b", "10:03:00", "2025-01-05 10:03:01"),
        ],
        "kafka_partition int, kafka_offset bigint, t string, value string",
    ).withColumn("kafka_timestamp", F.to_timestamp("t"))
    hour, day = dt.datetime(2025, 1, 5, 10), D(2025, 1, 5)
    before = spark.createDataFrame(
        [(hour, "a", 2, day), (hour, "b", 1, day)], "event_hour timestamp, host string, num_hits bigint, event_date date"
    )
    before.write.partitionBy("event_date").parquet(f"{scratch}/counts")
    for _ in range(2):
        assert [tuple(r)[1:] for r in late_traffic.restate(spark, raw, f"{scratch}/counts").collect()] == [("a", 2, 1, 3)]
        assert bag(spark.read.parquet(f"{scratch}/counts"), ["host", "num_hits"]) == [("a", 3), ("b", 1)]


def test_months_come_from_stored_daily_sketches(spark, scratch):
    events, _ = events_and_devices(spark)
    for _ in range(2):
        activity.write_daily_sketches(events, f"{scratch}/s")
    got = bag(activity.sketch_rollup(spark.read.parquet(f"{scratch}/s")))
    assert ("month", D(2025, 1, 1), "a", 2.0, 3) in got and ("day", D(2025, 2, 1), "b", 1.0, 1) in got and len(got) == 6
