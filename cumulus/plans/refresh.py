"""Reports that rebuild stored tables from the raw ones and describe what was written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.jobs import dashboards, player_tables
from cumulus.operators import facts, graph
from cumulus.plans import games, players, web
from cumulus.session import run_dir
from cumulus.sources.sinks import materialize
from cumulus.sources.tables import read_table


def dashboards_refresh(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Rebuild both stored dashboards; rows and total of each grain, read back one at a time."""
    root = root or run_dir(spark, "dashboards")
    hits = dashboards.refresh(
        spark, "device_hits_dashboard", web.device_hits_dashboard(spark, base), web.DEVICE_DASHBOARD_SETS, "number_of_hits", root
    )
    points = dashboards.refresh(
        spark, "game_points_dashboard", games.game_points_dashboard(spark, base), games.POINTS_DASHBOARD_SETS, "total_points", root
    )
    return hits.unionByName(points)


def player_tables_season_run(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Advance the stored player tables through all seasons and report what changed in each."""
    root = root or run_dir(spark, "player_tables")
    player_tables.run(spark, read_table(spark, base, "player_seasons"), root)
    return player_tables.season_report(spark, root)


def graph_tables_build(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Write the vertices and edges of the player graph; rows, and edges that lead nowhere, per type."""
    root = root or run_dir(spark, "player_graph")
    vertices = [
        games.graph_game_vertices(spark, base), games.graph_player_vertices(spark, base), games.graph_team_vertices(spark, base)
    ]
    edges = [
        games.graph_plays_in_edges(spark, base), games.plays_on_edges(spark, base), games.graph_player_pair_edges(spark, base)
    ]
    materialize(graph.union_all(vertices), f"{root}/vertices", ["type"])
    materialize(graph.union_all(edges), f"{root}/edges", ["edge_type"])
    return graph.size_report(
        spark.read.schema(vertices[0].schema).parquet(f"{root}/vertices"),
        spark.read.schema(edges[0].schema).parquet(f"{root}/edges"),
        ["game", "player", "team"],
        ["plays_in", "plays_on", "shares_team", "plays_against"],
    )


def points_by_tier_as_of_game(spark: SparkSession, base: str) -> DataFrame:
    """Box scores and mean points per season and the tier its player held in that season.

    Box scores are summed per player and season before they meet the stored
    history, so a busy player is one row for each season.
    """
    path = f"{run_dir(spark, 'tier_history')}/players_scd"
    materialize(players.players_scd_backfill(spark, base), path)
    history = spark.read.parquet(path)
    headers = facts.dedupe_games(read_table(spark, base, "games").where(F.col("game_id").isNotNull())).select("game_id", "season")
    scores = facts.dedupe_details(read_table(spark, base, "game_details")).select("game_id", "player_name", "pts")
    per_player = scores.join(headers, "game_id").groupBy("player_name", "season").agg(
        F.count(F.lit(1)).alias("n"), F.count("pts").alias("n_pts"), F.sum(F.col("pts").cast("double")).alias("pts")
    )
    s, h = per_player.alias("s"), history.alias("h")
    valid = (F.col("s.player_name") == F.col("h.player_name")) & F.col("s.season").between(F.col("h.start_season"), F.col("h.end_season"))
    return (
        s.join(h, valid, "left")
        .groupBy("s.season", F.coalesce("h.scoring_class", F.lit("unknown")).alias("scoring_class"), "h.is_active")
        .agg(F.sum("n").alias("num_box_scores"), F.try_divide(F.sum("pts"), F.sum("n_pts")).alias("avg_points"))
    )


# ---------------------------------------------------------------- reference SQL

POINTS_BY_TIER_SQL = """
WITH ps AS (SELECT player_name, season, max(pts) AS pts FROM player_seasons
            WHERE season BETWEEN 1996 AND 2024 AND player_name IS NOT NULL GROUP BY 1, 2),
     g AS (SELECT game_id, season FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY home_team_wins IS NULL,
                  pts_home DESC NULLS LAST, game_date_est NULLS LAST, game_status_text NULLS LAST, home_team_id NULLS LAST,
                  visitor_team_id NULLS LAST, season NULLS LAST) AS rn FROM games WHERE game_id IS NOT NULL) WHERE rn = 1),
     d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY pts DESC NULLS LAST,
                  min DESC NULLS LAST, team_abbreviation NULLS LAST, team_city NULLS LAST, player_name NULLS LAST) AS rn
                  FROM game_details) WHERE rn = 1),
     b AS (SELECT row_number() OVER () AS n, d.player_name, d.pts, g.season FROM d JOIN g ON d.game_id = g.game_id),
     t AS (SELECT b.n, arg_max(coalesce(ps.pts, 0), ps.season) AS pts, max(ps.season) = any_value(b.season) AS is_active
           FROM b JOIN ps ON ps.player_name = b.player_name AND ps.season <= b.season WHERE b.season <= 2024 GROUP BY b.n)
SELECT b.season,
       CASE WHEN t.n IS NULL THEN 'unknown' WHEN t.pts > 20 THEN 'star' WHEN t.pts > 15 THEN 'good'
            WHEN t.pts > 10 THEN 'average' ELSE 'bad' END AS scoring_class,
       t.is_active, count(*) AS num_box_scores, avg(b.pts) AS avg_points
FROM b LEFT JOIN t ON t.n = b.n GROUP BY 1, 2, 3
"""
