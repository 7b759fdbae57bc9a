"""Fact tables: a player-game fact from box scores and game headers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.operators.dedupe import dedupe

DETAIL_KEYS = ["game_id", "team_id", "player_id"]
# Box-score measures stored as integers in the fact table, with their fact names.
FACT_MEASURES = {
    "fgm": "m_fgm", "fga": "m_fga", "fg3m": "m_fg3m", "fg3a": "m_fg3a", "ftm": "m_ftm", "fta": "m_fta",
    "oreb": "m_oreb", "dreb": "m_dreb", "reb": "m_reb", "ast": "m_ast", "stl": "m_stl", "blk": "m_blk",
    "to": "m_turnovers", "pf": "m_pf", "pts": "m_pts", "plus_minus": "m_plus_minus",
}
# Comment markers for players who did not play, did not dress, or were not with the team.
DID_NOT_PLAY, DID_NOT_DRESS, NOT_WITH_TEAM = "DNP", "DND", "NWT"


def dedupe_details(details: DataFrame) -> DataFrame:
    """One box-score row per (game, team, player): greatest pts, then greatest minutes text."""
    return dedupe(details, DETAIL_KEYS, [F.col("pts").desc_nulls_last(), F.col("min").desc_nulls_last()])


def dedupe_games(games: DataFrame) -> DataFrame:
    """One header row per game: a known winner first, then the greatest home score."""
    return dedupe(games, ["game_id"], [F.col("home_team_wins").isNull().asc(), F.col("pts_home").desc_nulls_last()])


def minutes_played(text: str = "min") -> Column:
    """``mm:ss`` (or ``mm``, or ``mm:ss:00``) as fractional minutes; a missing second field is 0."""
    t = F.col(text)
    first = F.split_part(t, F.lit(":"), F.lit(1)).try_cast("double")
    sec_text = F.split_part(t, F.lit(":"), F.lit(2))
    sec = F.when(sec_text == "", F.lit(0.0)).otherwise(sec_text.try_cast("double"))
    return (first + sec / 60).cast("float")


def flag(comment: str, marker: str) -> Column:
    """True when the comment contains the marker (case matters); NULL comment is false."""
    return F.coalesce(F.col(comment).contains(marker), F.lit(False))


def build_fact(details: DataFrame, games: DataFrame) -> DataFrame:
    """Player-game facts: game date and season, keys, home and absence flags, minutes, integer measures.

    Details and headers are deduplicated first; details without a header drop.
    Measures round half to even into integers.
    """
    d = dedupe_details(details)
    g = dedupe_games(games).select("game_id", "game_date_est", "season", "home_team_id")
    j = d.join(g, "game_id")
    return j.select(
        F.col("game_id").alias("dim_game_id"),
        F.col("game_date_est").alias("dim_game_date"),
        F.col("season").cast("int").alias("dim_season"),
        F.col("team_id").alias("dim_team_id"),
        F.col("player_id").alias("dim_player_id"),
        F.col("player_name").alias("dim_player_name"),
        F.col("start_position").alias("dim_start_position"),
        (F.col("team_id") == F.col("home_team_id")).alias("dim_is_playing_at_home"),
        flag("comment", DID_NOT_PLAY).alias("dim_did_not_play"),
        flag("comment", DID_NOT_DRESS).alias("dim_did_not_dress"),
        flag("comment", NOT_WITH_TEAM).alias("dim_not_with_team"),
        minutes_played("min").alias("m_minutes"),
        *[F.bround(F.col(src)).cast("int").alias(dst) for src, dst in FACT_MEASURES.items()],
    )


def flag_rate(fact: DataFrame) -> DataFrame:
    """Per (player, home or away): games, points, games not played and their share."""
    return (
        fact.where(F.col("dim_player_id").isNotNull())
        .groupBy(F.col("dim_player_id").alias("player_id"), F.col("dim_is_playing_at_home").alias("is_playing_at_home"))
        .agg(
            F.max("dim_player_name").alias("player_name"),
            F.count(F.lit(1)).alias("num_games"),
            F.coalesce(F.sum("m_pts"), F.lit(0)).cast("bigint").alias("total_points"),
            F.count_if("dim_did_not_play").alias("num_dnp"),
        )
        .withColumn("dnp_share", (F.col("num_dnp") / F.col("num_games")).cast("double"))
    )


def team_won(team: str = "team_id") -> Column:
    """The detail row's team won its game (home with home_team_wins 1, or visitor with 0)."""
    return (
        ((F.col(team) == F.col("home_team_id")) & (F.col("home_team_wins") == 1))
        | ((F.col(team) == F.col("visitor_team_id")) & (F.col("home_team_wins") == 0))
    )
