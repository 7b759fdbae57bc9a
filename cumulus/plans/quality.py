"""Checks of the raw tables against the keys, required columns and domains the models assume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators import quality
from cumulus.operators.dedupe import distinct_versions
from cumulus.sources.tables import read_table


def table_constraint_report(spark: SparkSession, base: str) -> DataFrame:
    """Nine rules over eight tables, one violation count per rule, always all nine rows."""
    def t(name: str) -> DataFrame:
        return read_table(spark, base, name)

    known = t("devices").where(F.col("device_id").isNotNull()).select("device_id").distinct().withColumn("_known", F.lit(True))
    # The log is reduced to its devices before it meets the catalog.
    per_device = t("web_events").groupBy("device_id", F.col("user_id").isNull().alias("anonymous")).agg(F.count(F.lit(1)).alias("n"))
    events = per_device.join(known, "device_id", "left")
    parts = [
        quality.count_rules(
            events,
            "web_events",
            {
                "user_id_not_null": F.col("anonymous"),
                "device_known": F.col("device_id").isNotNull() & F.col("_known").isNull(),
            },
            weight="n",
        ),
        quality.unique_rule(t("devices"), "devices", "device_id_unique", ["device_id"]),
        quality.unique_rule(t("games"), "games", "game_id_unique", ["game_id"]),
        quality.unique_rule(t("game_details"), "game_details", "game_team_player_unique", ["game_id", "team_id", "player_id"]),
        quality.unique_rule(t("player_seasons"), "player_seasons", "player_season_unique", ["player_name", "season"]),
        quality.unique_rule(t("actor_films"), "actor_films", "actor_film_unique", ["actorid", "filmid"]),
        quality.count_rules(t("matches"), "matches", {"is_team_game_domain": quality.not_in_domain("is_team_game", ["true", "false"])}),
        quality.count_rules(t("match_details"), "match_details", {"kills_integer": quality.not_integer_text("player_total_kills")}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def device_duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Device ids listed more than once, with how many distinct rows each has."""
    return distinct_versions(read_table(spark, base, "devices"), "device_id")


# ---------------------------------------------------------------- reference SQL

DEVICE_DUPLICATE_KEYS_SQL = """
SELECT device_id, count(*) AS num_rows, count(DISTINCT d) AS num_distinct_rows
FROM (SELECT device_id, devices AS d FROM devices) GROUP BY device_id HAVING count(*) > 1
"""

TABLE_CONSTRAINT_REPORT_SQL = """
SELECT 'web_events' AS table_name, 'user_id_not_null' AS rule, count(*) FILTER (WHERE user_id IS NULL) AS violations
FROM web_events
UNION ALL SELECT 'web_events', 'device_known', count(*) FROM web_events e
    WHERE e.device_id IS NOT NULL AND e.device_id NOT IN (SELECT device_id FROM devices WHERE device_id IS NOT NULL)
UNION ALL SELECT 'devices', 'device_id_unique', count(*) - count(DISTINCT coalesce(CAST(device_id AS VARCHAR), '<null>')) FROM devices
UNION ALL SELECT 'games', 'game_id_unique', count(*) - count(DISTINCT coalesce(CAST(game_id AS VARCHAR), '<null>')) FROM games
UNION ALL SELECT 'game_details', 'game_team_player_unique',
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT game_id, team_id, player_id FROM game_details)) FROM game_details
UNION ALL SELECT 'player_seasons', 'player_season_unique',
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT player_name, season FROM player_seasons)) FROM player_seasons
UNION ALL SELECT 'actor_films', 'actor_film_unique',
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT actorid, filmid FROM actor_films)) FROM actor_films
UNION ALL SELECT 'matches', 'is_team_game_domain',
    count(*) FILTER (WHERE is_team_game IS NULL OR is_team_game NOT IN ('true', 'false')) FROM matches
UNION ALL SELECT 'match_details', 'kills_integer',
    count(*) FILTER (WHERE player_total_kills IS NULL OR NOT regexp_full_match(player_total_kills, '-?[0-9]+'))
FROM match_details
"""
