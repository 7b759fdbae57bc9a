"""Graph edges and vertices against join-form SQL, comparing parsed JSON properties."""

import pytest
from pyspark.sql import functions as F

from cumulus.plans import games
from tests.compare import diff, duck

PAIR_EDGES_SQL = """
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player_id, game_id
                                 ORDER BY pts DESC NULLS LAST, team_id ASC NULLS LAST, team_abbreviation ASC NULLS LAST) AS rn
                          FROM game_details WHERE player_id IS NOT NULL AND game_id IS NOT NULL) WHERE rn = 1),
     p AS (SELECT a.player_id AS s, b.player_id AS o,
                  CASE WHEN a.team_abbreviation = b.team_abbreviation THEN 'shares_team' ELSE 'plays_against' END AS t,
                  a.pts AS sp, b.pts AS op
           FROM r a JOIN r b ON a.game_id = b.game_id AND a.player_id > b.player_id)
SELECT CAST(s AS VARCHAR) AS subject_identifier, CAST(o AS VARCHAR) AS object_identifier, t AS edge_type,
       count(*) AS num_games, sum(sp) AS subject_points, sum(op) AS object_points
FROM p GROUP BY s, o, t
"""

PLAYER_VERTICES_SQL = """
SELECT CAST(player_id AS VARCHAR) AS identifier, max(player_name) AS player_name, count(*) AS number_of_games,
       sum(pts) AS total_points
FROM game_details WHERE player_id IS NOT NULL GROUP BY player_id
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pair_edges(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    e = games.graph_player_pair_edges(spark, base).select(
        "subject_identifier", "object_identifier", "edge_type",
        F.get_json_object("properties", "$.num_games").cast("bigint").alias("num_games"),
        F.get_json_object("properties", "$.subject_points").cast("double").alias("subject_points"),
        F.get_json_object("properties", "$.object_points").cast("double").alias("object_points"),
    )
    missing, extra, n, m = diff(e, duck(base), PAIR_EDGES_SQL)
    assert not missing and not extra, (n, m, missing, extra)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_player_vertices(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    v = games.graph_player_vertices(spark, base).select(
        "identifier",
        F.get_json_object("properties", "$.player_name").alias("player_name"),
        F.get_json_object("properties", "$.number_of_games").cast("bigint").alias("number_of_games"),
        F.get_json_object("properties", "$.total_points").cast("double").alias("total_points"),
    )
    missing, extra, n, m = diff(v, duck(base), PLAYER_VERTICES_SQL)
    assert not missing and not extra, (n, m, missing, extra)
