"""Reports over the basketball feed: box scores (``game_details``) and game headers (``games``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators import dashboards, facts, graph, sequences
from cumulus.operators.dedupe import dedupe, duplicate_keys
from cumulus.sources.tables import read_table


def _details(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "game_details")


def _games(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "games")


def game_details_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """Exactly one box-score row per (game, team, player)."""
    return facts.dedupe_details(_details(spark, base))


def game_details_duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Box-score keys that occur more than once, with their row counts."""
    return duplicate_keys(_details(spark, base), facts.DETAIL_KEYS)


def fct_game_details_build(spark: SparkSession, base: str) -> DataFrame:
    """The player-game fact table."""
    return facts.build_fact(_details(spark, base), _games(spark, base))


def player_dnp_rate(spark: SparkSession, base: str) -> DataFrame:
    """Per player and home or away: games, points, games not played and their share."""
    return facts.flag_rate(fct_game_details_build(spark, base))


# ---------------------------------------------------------------- graph


def _player_game_rows(spark: SparkSession, base: str) -> DataFrame:
    """One box-score row per (player, game): greatest pts (NULL lowest), then smallest team."""
    d = _details(spark, base).where(F.col("player_id").isNotNull() & F.col("game_id").isNotNull())
    return dedupe(d, ["player_id", "game_id"], [F.col("pts").desc_nulls_last(), F.col("team_id").asc_nulls_last()])


def graph_game_vertices(spark: SparkSession, base: str) -> DataFrame:
    """One vertex per game with both scores and the winning team."""
    g = facts.dedupe_games(_games(spark, base).where(F.col("game_id").isNotNull()))
    winner = F.when(F.col("home_team_wins") == 1, F.col("home_team_id")).otherwise(F.col("visitor_team_id"))
    return graph.row_vertices(
        g, "game_id", "game", {"pts_home": F.col("pts_home"), "pts_away": F.col("pts_away"), "winning_team": winner}
    )


def player_vertices(details: DataFrame) -> DataFrame:
    """One vertex per player: greatest name, rows, total points and distinct teams."""
    return graph.aggregate_vertices(
        details,
        "player_id",
        "player",
        {
            "player_name": F.max("player_name"),
            "number_of_games": F.count(F.lit(1)),
            "total_points": F.sum("pts"),
            "teams": F.sort_array(F.collect_set("team_id")),
        },
    )


def graph_player_vertices(spark: SparkSession, base: str) -> DataFrame:
    """One vertex per player from box scores, every row counted."""
    return player_vertices(_details(spark, base))


def graph_team_vertices(spark: SparkSession, base: str) -> DataFrame:
    """One vertex per team from the team columns repeated on box-score rows."""
    return graph.aggregate_vertices(
        _details(spark, base), "team_id", "team", {"abbreviation": F.max("team_abbreviation"), "city": F.max("team_city")}
    )


def graph_plays_in_edges(spark: SparkSession, base: str) -> DataFrame:
    """One plays_in edge from each player to each game played."""
    rows = _player_game_rows(spark, base)
    return graph.membership_edges(
        rows, "player_id", "player", "game_id", "game", "plays_in",
        {
            "start_position": F.col("start_position"),
            "pts": F.col("pts"),
            "team_id": F.col("team_id"),
            "team_abbreviation": F.col("team_abbreviation"),
        },
    )


def plays_on_edges(spark: SparkSession, base: str) -> DataFrame:
    """One plays_on edge from each player to each team played for, with the games and points there."""
    d = _details(spark, base).where(F.col("player_id").isNotNull() & F.col("team_id").isNotNull())
    per_game = d.groupBy("player_id", "team_id", "game_id").agg(F.max("pts").alias("pts"))
    per_team = per_game.groupBy("player_id", "team_id").agg(F.count("game_id").alias("num_games"), F.sum("pts").alias("points"))
    return graph.membership_edges(
        per_team, "player_id", "player", "team_id", "team", "plays_on", {"num_games": F.col("num_games"), "points": F.col("points")}
    )


def player_pair_edges(spark: SparkSession, base: str) -> DataFrame:
    rows = _player_game_rows(spark, base)
    pairs = graph.cooccurrence_pairs(rows, "game_id", "player_id", "team_abbreviation", "pts")
    return graph.pair_edges(pairs, "player")


def graph_player_pair_edges(spark: SparkSession, base: str) -> DataFrame:
    """Edges between every two players who met in a game, teammates or opponents."""
    return player_pair_edges(spark, base)


def player_pair_report(spark: SparkSession, base: str) -> DataFrame:
    """Each player's games per point beside the points and games of each pair edge."""
    return graph.vertex_edge_report(graph_player_vertices(spark, base), player_pair_edges(spark, base), "player")


# ---------------------------------------------------------------- dashboards


def _scored_rows(spark: SparkSession, base: str) -> DataFrame:
    """Box scores joined to the one header of their game, exact repeats once, with points and season defaults."""
    d = _details(spark, base).distinct()
    g = facts.dedupe_games(_games(spark, base).where(F.col("game_id").isNotNull())).select(
        "game_id", "season", "home_team_id", "visitor_team_id", "home_team_wins"
    )
    j = d.join(g, "game_id")
    return j.select(
        "game_id",
        "player_name",
        "team_abbreviation",
        "team_city",
        F.coalesce(F.col("season"), F.lit(0)).cast("int").alias("season"),
        F.coalesce(F.col("pts"), F.lit(0.0)).cast("double").alias("pts"),
        facts.team_won().alias("won"),
    )


DASHBOARD_COLUMNS = ["player_name", "team_abbreviation", "team_city", "season"]
POINTS_DASHBOARD_SETS = {
    "player_name__team_city": ["player_name", "team_city"],
    "player_name__season": ["player_name", "season"],
    "team_city__abbreviation": ["team_city", "team_abbreviation"],
}
# The detailed dashboard's grains with their original labels.
DETAILED_DASHBOARD_SETS = {
    "player_name__team_city__season": ["player_name", "team_abbreviation", "team_city", "season"],
    "player_name": ["player_name", "season"],
    "team_city": ["team_city", "team_abbreviation"],
}


def _points_aggs():
    return [
        F.sum("pts").cast("double").alias("total_points"),
        F.countDistinct(F.when(F.col("won"), F.col("game_id"))).alias("total_wins"),
    ]


def game_points_dashboard(spark: SparkSession, base: str) -> DataFrame:
    """Points and wins by (player, city), (player, season) and (city, abbreviation) in one table."""
    return dashboards.labelled_grouping_sets(
        _scored_rows(spark, base), POINTS_DASHBOARD_SETS, DASHBOARD_COLUMNS, _points_aggs()
    )


def game_points_dashboard_detailed(spark: SparkSession, base: str) -> DataFrame:
    """The detailed dashboard: (player, team, season), (player, season) and team grains."""
    return dashboards.labelled_grouping_sets(
        _scored_rows(spark, base), DETAILED_DASHBOARD_SETS, DASHBOARD_COLUMNS, _points_aggs()
    )


def top_scorer_for_one_team(spark: SparkSession, base: str) -> DataFrame:
    """The (player, team city) with the most points."""
    per = _scored_rows(spark, base).groupBy("player_name", "team_city").agg(F.sum("pts").alias("total_points"))
    return dashboards.top_k(
        per, [F.col("total_points").desc(), F.col("player_name").asc_nulls_last(), F.col("team_city").asc_nulls_last()]
    )


def top_scorer_in_one_season(spark: SparkSession, base: str) -> DataFrame:
    """The (player, season) with the most points."""
    per = _scored_rows(spark, base).groupBy("player_name", "season").agg(F.sum("pts").alias("total_points"))
    return dashboards.top_k(
        per, [F.col("total_points").desc(), F.col("player_name").asc_nulls_last(), F.col("season").asc_nulls_last()]
    )


def team_with_most_wins(spark: SparkSession, base: str) -> DataFrame:
    """The (city, abbreviation) team with the most distinct won games."""
    teams = _details(spark, base).select("game_id", "team_id", "team_abbreviation", "team_city").distinct()
    headers = _games(spark, base).select("game_id", "home_team_id", "visitor_team_id", "home_team_wins").distinct()
    per = teams.join(headers, "game_id").groupBy("team_abbreviation", "team_city").agg(
        F.countDistinct(F.when(facts.team_won(), F.col("game_id"))).alias("total_wins")
    )
    return dashboards.top_k(
        per,
        [F.col("total_wins").desc(), F.col("team_abbreviation").asc_nulls_last(), F.col("team_city").asc_nulls_last()],
    )


# ---------------------------------------------------------------- sequences


def _game_headers(spark: SparkSession, base: str) -> DataFrame:
    return facts.dedupe_games(_games(spark, base).where(F.col("game_id").isNotNull())).select(
        "game_id", "game_date_est", "home_team_id", "visitor_team_id", "home_team_wins"
    )


def team_best_90_game_stretch(spark: SparkSession, base: str, n: int = 90) -> DataFrame:
    """Each team's most wins in any ``n`` consecutive games it played."""
    tg = _details(spark, base).where(F.col("team_id").isNotNull()).select("team_id", "game_id").distinct()
    rows = tg.join(_game_headers(spark, base), "game_id")
    won = F.coalesce(facts.team_won(), F.lit(False))
    return sequences.best_rolling_window(rows, "team_id", ["game_date_est", "game_id"], won, n, slice_by=F.trunc("game_date_est", "year"))


def player_longest_scoring_streak(spark: SparkSession, base: str, threshold: float = 10.0) -> DataFrame:
    """Each player's longest run of consecutive games scoring more than ``threshold`` points."""
    d = _details(spark, base).where(F.col("player_id").isNotNull() & F.col("game_id").isNotNull())
    per = d.groupBy("player_id", "game_id").agg(F.max("pts").alias("pts"))
    rows = per.join(_game_headers(spark, base).select("game_id", "game_date_est"), "game_id")
    return sequences.longest_streak(rows, "player_id", ["game_date_est", "game_id"], F.col("pts") > threshold, F.trunc("game_date_est", "year"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables stating what several reports return.

GAME_DETAILS_DUPLICATE_KEYS_SQL = """
SELECT game_id, team_id, player_id, count(*) AS num_rows FROM game_details
GROUP BY game_id, team_id, player_id HAVING count(*) > 1
"""

_GAME_ROWS = """
WITH d AS (SELECT DISTINCT * FROM game_details),
     g AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY home_team_wins IS NULL,
                                pts_home DESC NULLS LAST, game_date_est NULLS LAST, game_status_text NULLS LAST,
                                home_team_id NULLS LAST, visitor_team_id NULLS LAST, season NULLS LAST) AS rn
                          FROM games WHERE game_id IS NOT NULL) WHERE rn = 1),
     r AS (SELECT d.game_id, d.player_name, d.team_abbreviation, d.team_city, coalesce(g.season, 0) AS season,
                  coalesce(CAST(d.pts AS DOUBLE), 0) AS pts,
                  (d.team_id = g.home_team_id AND g.home_team_wins = 1)
                  OR (d.team_id = g.visitor_team_id AND g.home_team_wins = 0) AS won
           FROM d JOIN g ON d.game_id = g.game_id)"""

GAME_POINTS_DASHBOARD_SQL = f"""
{_GAME_ROWS}
SELECT CASE WHEN grouping(player_name) = 0 AND grouping(team_city) = 0 THEN 'player_name__team_city'
            WHEN grouping(player_name) = 0 THEN 'player_name__season' ELSE 'team_city__abbreviation' END
           AS aggregation_level,
       CASE WHEN grouping(player_name) = 1 THEN '(overall)' ELSE player_name END AS player_name,
       CASE WHEN grouping(team_abbreviation) = 1 THEN '(overall)' ELSE team_abbreviation END AS team_abbreviation,
       CASE WHEN grouping(team_city) = 1 THEN '(overall)' ELSE team_city END AS team_city,
       CASE WHEN grouping(season) = 1 THEN NULL ELSE season END AS season,
       sum(pts) AS total_points, count(DISTINCT CASE WHEN won THEN game_id END) AS total_wins
FROM r GROUP BY GROUPING SETS ((player_name, team_city), (player_name, season), (team_city, team_abbreviation))
"""

TOP_SCORER_FOR_ONE_TEAM_SQL = f"""
{_GAME_ROWS}
SELECT player_name, team_city, sum(pts) AS total_points FROM r GROUP BY 1, 2
ORDER BY total_points DESC, player_name ASC NULLS LAST, team_city ASC NULLS LAST LIMIT 1
"""

TOP_SCORER_IN_ONE_SEASON_SQL = f"""
{_GAME_ROWS}
SELECT player_name, season, sum(pts) AS total_points FROM r GROUP BY 1, 2
ORDER BY total_points DESC, player_name ASC NULLS LAST, season ASC LIMIT 1
"""

TEAM_WITH_MOST_WINS_SQL = """
SELECT team_abbreviation, team_city,
       count(DISTINCT CASE WHEN (d.team_id = g.home_team_id AND g.home_team_wins = 1)
                             OR (d.team_id = g.visitor_team_id AND g.home_team_wins = 0) THEN d.game_id END) AS total_wins
FROM game_details d JOIN games g ON d.game_id = g.game_id
GROUP BY 1, 2 ORDER BY total_wins DESC, team_abbreviation ASC NULLS LAST, team_city ASC NULLS LAST LIMIT 1
"""

_ONE_GAME = """
     g AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY home_team_wins IS NULL,
                                pts_home DESC NULLS LAST, game_date_est NULLS LAST, home_team_id NULLS LAST,
                                visitor_team_id NULLS LAST) AS rn
                          FROM games WHERE game_id IS NOT NULL) WHERE rn = 1)"""

TEAM_BEST_90_GAME_STRETCH_SQL = f"""
WITH {_ONE_GAME},
     tg AS (SELECT DISTINCT team_id, game_id FROM game_details WHERE team_id IS NOT NULL),
     r AS (SELECT tg.team_id,
                  CASE WHEN (tg.team_id = g.home_team_id AND g.home_team_wins = 1)
                         OR (tg.team_id = g.visitor_team_id AND g.home_team_wins = 0) THEN 1 ELSE 0 END AS w,
                  row_number() OVER (PARTITION BY tg.team_id ORDER BY g.game_date_est, g.game_id) AS n
           FROM tg JOIN g ON tg.game_id = g.game_id),
     s AS (SELECT a.team_id, a.n, sum(b.w) AS wins FROM r a JOIN r b
           ON a.team_id = b.team_id AND b.n BETWEEN a.n AND a.n + 89 GROUP BY a.team_id, a.n)
SELECT team_id, count(*) AS games_played, max(wins) AS max_wins FROM s GROUP BY team_id
"""

PLAYER_LONGEST_SCORING_STREAK_SQL = f"""
WITH {_ONE_GAME},
     p AS (SELECT player_id, game_id, max(pts) AS pts FROM game_details
           WHERE player_id IS NOT NULL AND game_id IS NOT NULL GROUP BY 1, 2),
     r AS (SELECT p.player_id, coalesce(p.pts > 10, false) AS ok,
                  row_number() OVER (PARTITION BY p.player_id ORDER BY g.game_date_est, g.game_id) AS n
           FROM p JOIN g ON p.game_id = g.game_id),
     k AS (SELECT player_id, n - row_number() OVER (PARTITION BY player_id ORDER BY n) AS grp FROM r WHERE ok)
SELECT player_id, max(c) AS longest_streak FROM (SELECT player_id, grp, count(*) AS c FROM k GROUP BY 1, 2)
GROUP BY player_id
"""

GRAPH_TEAM_VERTICES_SQL = """
SELECT CAST(team_id AS VARCHAR) AS identifier, 'team' AS type,
       to_json({'abbreviation': max(team_abbreviation), 'city': max(team_city)}) AS properties
FROM game_details WHERE team_id IS NOT NULL GROUP BY team_id
"""

PLAYER_DNP_RATE_SQL = f"""
WITH {_ONE_GAME},
     d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id
                                ORDER BY pts DESC NULLS LAST, min DESC NULLS LAST) AS rn FROM game_details) WHERE rn = 1)
SELECT d.player_id, d.team_id = g.home_team_id AS is_playing_at_home, max(player_name) AS player_name, count(*) AS num_games,
       coalesce(sum(round_even(d.pts, 0)), 0) AS total_points, count(*) FILTER (contains(comment, 'DNP')) AS num_dnp,
       count(*) FILTER (contains(comment, 'DNP')) / count(*) AS dnp_share
FROM d JOIN g ON d.game_id = g.game_id WHERE d.player_id IS NOT NULL GROUP BY 1, 2
"""
