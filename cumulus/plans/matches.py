"""Reports over the online game's match export (matches, details, medals) and its catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators import star
from cumulus.session import run_dir
from cumulus.sources.sinks import sort_layout
from cumulus.sources.tables import read_table, typed_match_details, typed_matches, typed_medal_players

# Candidate sort orders compared for file size.
LAYOUT_CANDIDATES = ["none", "mapid", "mapid,playlist_id", "playlist_id,mapid", "medal_id,mapid"]
# Medal whose counts rank the maps.
KILLING_SPREE = "Killing Spree"


def typed_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The five match tables with typed columns (bad text becomes NULL)."""
    return {
        "matches": typed_matches(read_table(spark, base, "matches")),
        "match_details": typed_match_details(read_table(spark, base, "match_details")),
        "medals_matches_players": typed_medal_players(read_table(spark, base, "medals_matches_players")),
        "medals": read_table(spark, base, "medals"),
        "maps": read_table(spark, base, "maps"),
    }


def match_tables_load(spark: SparkSession, base: str) -> DataFrame:
    """Typed matches, one row per input row (the other tables load the same way)."""
    return typed_tables(spark, base)["matches"]


def _joined(spark: SparkSession, base: str) -> DataFrame:
    t = typed_tables(spark, base)
    return star.match_medal_join(t["match_details"], t["matches"], t["medals_matches_players"])


def match_medal_join(spark: SparkSession, base: str) -> DataFrame:
    """One row per medal type a player earned in a match."""
    return _joined(spark, base)


def match_medal_enriched(spark: SparkSession, base: str) -> DataFrame:
    """The match-medal join with map and medal names from broadcast catalogs."""
    t = typed_tables(spark, base)
    return star.broadcast_enrich(_joined(spark, base), t["maps"], t["medals"])


def top_player_avg_kills(spark: SparkSession, base: str) -> DataFrame:
    """Highest mean kills per match played, each (match, player) counted once."""
    t = typed_tables(spark, base)
    played = t["match_details"].join(t["matches"].select("match_id"), "match_id", "left_semi")
    per_match = played.groupBy("match_id", "player_gamertag").agg(F.max("player_total_kills").alias("kills"))
    return star.top_by_average(per_match.where(F.col("kills").isNotNull()), "player_gamertag", "kills")


def top_player_avg_kills_literal(spark: SparkSession, base: str) -> DataFrame:
    """Highest mean kills over the match-medal join rows, as originally computed."""
    return star.top_by_average(_joined(spark, base), "player_gamertag", "player_total_kills")


def top_playlist_by_matches(spark: SparkSession, base: str) -> DataFrame:
    """The playlist with the most distinct matches in the join."""
    return star.top_by_distinct(_joined(spark, base), ["playlist_id"], "match_id", "playlist_count")


def top_map_by_matches(spark: SparkSession, base: str) -> DataFrame:
    """The map, with its name, with the most distinct matches in the join."""
    return star.top_by_distinct(match_medal_enriched(spark, base), ["mapid", "map_name"], "match_id", "games_played")


def top_map_by_killing_spree(spark: SparkSession, base: str) -> DataFrame:
    """The map where players earned the most Killing Spree medals."""
    return star.top_by_filtered_sum(
        match_medal_enriched(spark, base),
        F.col("medal_name") == KILLING_SPREE,
        ["mapid", "map_name"],
        "medal_count",
        "killing_spree_count",
    )


def match_layout_sorted(spark: SparkSession, base: str) -> DataFrame:
    """The enriched rows sorted within each partition by map, then playlist (no global shuffle)."""
    return sort_layout(match_medal_enriched(spark, base), ["mapid", "playlist_id"])


def match_layout_compare(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Write the enriched rows once per candidate sort order and report each layout's size."""
    root = root or run_dir(spark, "match_layout_compare")
    return star.compare_layouts(match_medal_enriched(spark, base), LAYOUT_CANDIDATES, root)


# ---------------------------------------------------------------- reference SQL

_TYPED_JOIN = """
WITH j AS (SELECT d.match_id, d.player_gamertag, TRY_CAST(d.player_total_kills AS INT) AS player_total_kills,
                  TRY_CAST(d.player_total_deaths AS INT) AS player_total_deaths, m.mapid, m.playlist_id,
                  p.medal_id, TRY_CAST(p.count AS INT) AS medal_count
           FROM match_details d JOIN matches m ON d.match_id = m.match_id
           JOIN medals_matches_players p ON p.match_id = d.match_id AND p.player_gamertag = d.player_gamertag)"""

TOP_PLAYLIST_BY_MATCHES_SQL = f"""
{_TYPED_JOIN}
SELECT playlist_id, count(DISTINCT match_id) AS playlist_count FROM j GROUP BY 1
ORDER BY playlist_count DESC, playlist_id ASC NULLS LAST LIMIT 1
"""

TOP_MAP_BY_MATCHES_SQL = f"""
{_TYPED_JOIN}
SELECT j.mapid, mp.name AS map_name, count(DISTINCT j.match_id) AS games_played
FROM j LEFT JOIN maps mp ON mp.mapid = j.mapid GROUP BY 1, 2
ORDER BY games_played DESC, j.mapid ASC NULLS LAST LIMIT 1
"""

TOP_MAP_BY_KILLING_SPREE_SQL = f"""
{_TYPED_JOIN}
SELECT mapid, map_name, sum(medal_count) AS killing_spree_count FROM (
    SELECT DISTINCT j.*, mp.name AS map_name, md.name AS medal_name
    FROM j LEFT JOIN maps mp ON mp.mapid = j.mapid LEFT JOIN medals md ON md.medal_id = j.medal_id
    WHERE md.name = 'Killing Spree')
GROUP BY 1, 2 ORDER BY killing_spree_count DESC, mapid ASC NULLS LAST LIMIT 1
"""

TOP_PLAYER_AVG_KILLS_SQL = """
WITH p AS (SELECT d.match_id, d.player_gamertag, max(TRY_CAST(d.player_total_kills AS INT)) AS k
           FROM match_details d WHERE d.match_id IN (SELECT match_id FROM matches) GROUP BY 1, 2)
SELECT player_gamertag, avg(k) AS avg_kills FROM p WHERE k IS NOT NULL GROUP BY 1
ORDER BY avg_kills DESC, player_gamertag ASC NULLS LAST LIMIT 1
"""

TOP_PLAYER_AVG_KILLS_LITERAL_SQL = f"""
{_TYPED_JOIN}
SELECT player_gamertag, avg(player_total_kills) AS avg_kills FROM j GROUP BY 1
HAVING avg(player_total_kills) IS NOT NULL
ORDER BY avg_kills DESC, player_gamertag ASC NULLS LAST LIMIT 1
"""
