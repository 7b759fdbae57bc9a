"""Reports that are stored tables: each is written under ``root`` (by default a new folder) and read back.

A rerun with the same ``root`` replaces or extends the table and leaves no rows twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.dates import month_start, utc_date
from cumulus.jobs import match_tables, pair_graph, web_erasure
from cumulus.jobs.periodic import read_period, read_stored, write_period
from cumulus.operators import activity, star
from cumulus.operators.activity import as_date
from cumulus.plans import games, matches, quality, web
from cumulus.session import run_dir
from cumulus.sources import sinks
from cumulus.sources.tables import read_table


def fct_game_details(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The player-game fact table, one row per game, team and player."""
    path = f"{root or run_dir(spark, 'facts')}/fct_game_details"
    sinks.replace_table(games.fct_game_details_build(spark, base), path)
    return sinks.read_replaced(spark, path)


def game_points_dashboard_detailed(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The detailed points dashboard, a partition for each grain."""
    path = f"{root or run_dir(spark, 'dashboards')}/game_points_dashboard_detailed"
    rows = games.game_points_dashboard_detailed(spark, base)
    sinks.materialize(rows, path, ["aggregation_level"])
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)


def monthly_user_site_hits(spark: SparkSession, base: str, day="2025-02-28", root: str | None = None) -> DataFrame:
    """Month-to-date hit arrays as of ``day``, stored as that day's partition."""
    path = f"{root or run_dir(spark, 'monthly_hits')}/monthly_user_site_hits"
    rows = web.monthly_user_site_hits_backfill(spark, base, day)
    write_period(rows, path, "date_partition", as_date(day))
    return read_period(spark, path, "date_partition", as_date(day)).select(rows.columns)


def host_activity_reduced(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Hits and visitors per (month, host), upserted month by month."""
    path = f"{root or run_dir(spark, 'host_activity')}/host_activity_reduced_monthly"
    events = read_table(spark, base, "web_events").select("host", "user_id", "event_time")
    day = utc_date("event_time")
    months = [r[0] for r in events.where(F.col("user_id").isNotNull()).select(month_start(day)).distinct().collect() if r[0]]
    if not months:
        return web.host_activity_reduced_monthly(spark, base)
    for month in sorted(months):
        rows = activity.monthly_reduced(events.where(month_start(day) == F.lit(month)), "host", "user_id", "event_time")
        try:
            rows = sinks.upsert(sinks.read_replaced(spark, path), rows, ["month", "host"])
        except FileNotFoundError:
            pass  # the first month starts the table
        sinks.replace_table(rows, path)
    return sinks.read_replaced(spark, path)


def table_constraint_report(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Violations of each rule, appended to the history of reports with the date and id of the run."""
    path, run = f"{root or run_dir(spark, 'constraints')}/table_constraint_report", uuid.uuid4().hex
    report = quality.table_constraint_report(spark, base)
    stamped = report.withColumns({"run_date": F.current_date(), "run_id": F.lit(run)})
    stamped.coalesce(1).write.mode("append").parquet(path)
    return read_stored(spark, path).where(F.col("run_id") == run).select(report.columns)


def match_layout_sorted(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The enriched match rows, sorted within each file by map and playlist."""
    path = f"{root or run_dir(spark, 'match_layout')}/sorted"
    sinks.materialize(matches.match_layout_sorted(spark, base), path)
    return spark.read.parquet(path)


def _bucketed_matches(spark: SparkSession, base: str, location: str) -> Callable[[str], DataFrame]:
    """Write the match tables bucketed on the match, and return a function that reads one by name.

    Some joins also have the player as a key; the session is set to accept rows that
    are dealt by the match alone.
    """
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    database = f"matches_{uuid.uuid4().hex}"
    match_tables.load(spark, base, database, location=location)
    return lambda name: spark.table(f"{database}.{name}")


def match_medal_join(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """One row per medal type a player earned in a match, from tables bucketed on the match, so nothing is shuffled."""
    table = _bucketed_matches(spark, base, root or run_dir(spark, "match_tables"))
    return star.match_medal_join(*map(table, ("match_details", "matches", "medals_matches_players")))


def match_player_careers(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The stored career record of each player, built from the bucketed match tables."""
    root = root or run_dir(spark, "careers")
    table = _bucketed_matches(spark, base, f"{root}/tables/{uuid.uuid4().hex}")
    careers = star.player_careers(*map(table, ("match_details", "matches", "medals_matches_players", "maps")))
    sinks.replace_table(careers, f"{root}/player_careers")
    return sinks.read_replaced(spark, f"{root}/player_careers")


def player_graph_season_run(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Grow the stored graph of players who met season by season; new and renewed ties of each."""
    root = root or run_dir(spark, "player_pairs")
    played = read_table(spark, base, "games")
    pair_graph.run(spark, played, read_table(spark, base, "game_details"), root)
    return pair_graph.season_report(spark, played, root)


def web_user_erasure(
    spark: SparkSession, base: str, first="2025-01-29", last="2025-02-02", num_users: int = 100, root: str | None = None
) -> DataFrame:
    """Store the web activity tables of some days, then remove their busiest users; rows gone and changed per table and day."""
    root = root or run_dir(spark, "web_erasure")
    events, devices = read_table(spark, base, "web_events"), read_table(spark, base, "devices")
    web_erasure.store(events, devices, root, as_date(first), as_date(last))
    users = spark.createDataFrame(web_erasure.busiest_users(events, num_users).collect(), "user_id bigint")
    return web_erasure.erase(spark, events, devices, users, root, as_date(first), as_date(last))


# ---------------------------------------------------------------- reference SQL

PLAYER_GRAPH_SEASON_RUN_SQL = """
WITH gs AS (SELECT game_id, min(season) AS season FROM games WHERE game_id IS NOT NULL AND season IS NOT NULL GROUP BY 1),
     a AS (SELECT * FROM (SELECT d.game_id, d.player_id, d.team_abbreviation, gs.season,
                                 row_number() OVER (PARTITION BY d.player_id, d.game_id ORDER BY pts DESC NULLS LAST,
                                                    team_id NULLS LAST, team_abbreviation NULLS LAST) AS rn
                          FROM game_details d JOIN gs ON gs.game_id = d.game_id WHERE player_id IS NOT NULL) WHERE rn = 1),
     m AS (SELECT x.season, x.player_id AS s, y.player_id AS o, count(*) AS n,
                  CASE WHEN x.team_abbreviation = y.team_abbreviation THEN 'shares_team' ELSE 'plays_against' END AS edge_type
           FROM a x JOIN a y ON x.game_id = y.game_id AND x.player_id > y.player_id GROUP BY ALL),
     f AS (SELECT *, min(season) OVER (PARTITION BY s, o, edge_type) AS first FROM m),
     c AS (SELECT season, edge_type, sum(n) AS met, count(*) FILTER (season = first) AS new,
                  count(*) FILTER (season > first) AS renewed FROM f GROUP BY 1, 2)
SELECT k.season, t.edge_type, coalesce(met, 0) AS num_meetings, coalesce(new, 0) AS num_new, coalesce(renewed, 0) AS num_renewed,
       coalesce(sum(new) OVER (PARTITION BY t.edge_type ORDER BY k.season), 0) AS num_edges
FROM (SELECT DISTINCT season FROM gs) k CROSS JOIN (VALUES ('shares_team'), ('plays_against')) t(edge_type)
LEFT JOIN c ON c.season = k.season AND c.edge_type = t.edge_type
"""

_INTEGER = "CASE WHEN regexp_full_match({0}, '-?[0-9]+') THEN TRY_CAST({0} AS INTEGER) END"

MATCH_PLAYER_CAREERS_SQL = f"""
WITH m AS (SELECT match_id, min(mapid) AS mapid FROM matches WHERE match_id IS NOT NULL GROUP BY 1),
     d AS (SELECT match_id, player_gamertag AS p, max({_INTEGER.format("player_total_kills")}) AS k,
                  max({_INTEGER.format("player_total_deaths")}) AS x, bool_or(coalesce(did_win = '1', false)) AS won
           FROM match_details WHERE player_gamertag IS NOT NULL AND match_id IN (SELECT match_id FROM m) GROUP BY 1, 2),
     w AS (SELECT match_id, player_gamertag AS p, sum({_INTEGER.format('"count"')}) AS n
           FROM (SELECT DISTINCT * FROM medals_matches_players) GROUP BY 1, 2),
     t AS (SELECT p, mapid, row_number() OVER (PARTITION BY p ORDER BY count(*) DESC, mapid) AS rn
           FROM d JOIN m USING (match_id) WHERE mapid IS NOT NULL GROUP BY 1, 2),
     c AS (SELECT d.p, count(*) AS num_matches, count(*) FILTER (won) AS num_wins, coalesce(sum(k), 0) AS total_kills,
                  coalesce(sum(x), 0) AS total_deaths, coalesce(sum(w.n), 0) AS num_medals
           FROM d LEFT JOIN w ON w.match_id = d.match_id AND w.p = d.p GROUP BY 1)
SELECT c.p AS player_gamertag, num_matches, num_wins, total_kills, total_deaths,
       total_kills / nullif(total_deaths, 0) AS kills_per_death, num_medals, t.mapid AS top_mapid, maps.name AS top_map_name
FROM c LEFT JOIN t ON t.p = c.p AND t.rn = 1 LEFT JOIN maps ON maps.mapid = t.mapid
"""

WEB_USER_ERASURE_SQL = """
WITH u AS (SELECT user_id FROM web_events WHERE user_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, user_id LIMIT 100),
     days AS (SELECT CAST(range AS DATE) AS date FROM range(DATE '2025-01-29', DATE '2025-02-03', INTERVAL 1 DAY)),
     e AS (SELECT user_id, device_id, host, CAST(event_time AS DATE) AS day,
                  user_id IS NOT NULL AND user_id IN (SELECT user_id FROM u) AS gone FROM web_events),
     x AS (SELECT days.date, e.*, date_trunc('month', e.day) = date_trunc('month', days.date) AS this_month
           FROM days JOIN e ON e.day <= days.date),
     k AS (SELECT 'users_cumulated' AS table_name, date, user_id AS key, bool_and(gone) AS lost, false AS touched
           FROM x WHERE user_id IS NOT NULL GROUP BY 2, 3
           UNION ALL SELECT 'users_growth_accounting', date, user_id, bool_and(gone), false FROM x WHERE user_id IS NOT NULL GROUP BY 2, 3
           UNION ALL SELECT 'array_metrics', date, user_id, bool_and(gone), false
           FROM x WHERE user_id IS NOT NULL AND this_month GROUP BY 2, 3
           UNION ALL SELECT 'user_devices_cumulated', date, hash(user_id, device_id), bool_and(gone), false
           FROM x WHERE user_id IS NOT NULL AND device_id IN (SELECT device_id FROM devices) GROUP BY 2, 3
           UNION ALL SELECT 'hosts_cumulated', date, hash(host), bool_and(lost), bool_or(lost)
           FROM (SELECT date, host, day, bool_and(gone) AS lost FROM x WHERE host IS NOT NULL GROUP BY 1, 2, 3) GROUP BY 2, 3
           UNION ALL SELECT 'host_activity_reduced', date, hash(host), bool_and(gone), bool_or(gone)
           FROM x WHERE host IS NOT NULL AND this_month GROUP BY 2, 3),
     t AS (SELECT unnest(['users_cumulated', 'users_growth_accounting', 'array_metrics', 'user_devices_cumulated',
                          'hosts_cumulated', 'host_activity_reduced']) AS table_name)
SELECT t.table_name, days.date, count(k.key) AS num_before, count(*) FILTER (k.lost) AS num_deleted,
       count(*) FILTER (k.touched AND NOT k.lost) AS num_changed
FROM t CROSS JOIN days LEFT JOIN k ON k.table_name = t.table_name AND k.date = days.date GROUP BY 1, 2
"""
