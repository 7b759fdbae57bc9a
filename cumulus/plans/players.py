"""Reports over player seasons (``player_seasons``): cumulative snapshots, tier history, lifecycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.jobs.player_tables import FIRST_SEASON, LAST_SEASON, TRACKED
from cumulus.operators import dimensions, growth, scd
from cumulus.sources.tables import read_table


def _rows(spark: SparkSession, base: str, last: int = LAST_SEASON) -> DataFrame:
    return dimensions.player_season_rows(read_table(spark, base, "player_seasons"), FIRST_SEASON, last)


def players_cumulate_season(spark: SparkSession, base: str, season: int = LAST_SEASON) -> DataFrame:
    """The snapshot of ``season``: the stored ``season - 1`` snapshot advanced by the season's rows."""
    rows = _rows(spark, base, season)
    prev = dimensions.players_as_of(rows, season - 1)
    return dimensions.players_step(prev, rows, season)


def players_cumulate_backfill(spark: SparkSession, base: str, last: int = LAST_SEASON) -> DataFrame:
    """Every season's snapshot from each player's first season to ``last``, in one run."""
    return dimensions.players_backfill(_rows(spark, base, last), last)


def player_improvement_ratio(spark: SparkSession, base: str, season: int = 2001) -> DataFrame:
    """For players whose newest season up to ``season`` scored over 20: newest pts over first pts."""
    return dimensions.history_ratio(_rows(spark, base, season), "player_name", "season", "pts", season)


def players_unnest_history(spark: SparkSession, base: str, season: int = LAST_SEASON) -> DataFrame:
    """The snapshot's season history flattened back to one row per player and season."""
    snap = dimensions.players_as_of(_rows(spark, base, season), season)
    return dimensions.unnest_history(snap, "player_name", "seasons")


def players_inactive(spark: SparkSession, base: str, season: int = LAST_SEASON) -> DataFrame:
    """Players with no row in ``season``, with their last season and idle years."""
    rows = read_table(spark, base, "player_seasons").where(F.col("season").between(FIRST_SEASON, season))
    return dimensions.inactive_entities(rows, "player_name", "season", season)


def _tier_states(rows: DataFrame, last: int) -> DataFrame:
    return dimensions.players_backfill(rows, last).select("player_name", "current_season", *TRACKED)


def _tier_history(rows: DataFrame, last: int) -> DataFrame:
    return scd.scd2_runs(_tier_states(rows, last), ["player_name"], "current_season", TRACKED)


def players_scd_backfill(spark: SparkSession, base: str, last: int = LAST_SEASON) -> DataFrame:
    """Runs of equal (scoring_class, is_active) per player up to ``last``."""
    runs = _tier_history(_rows(spark, base, last), last)
    return runs.select("player_name", *TRACKED, "start_season", "end_season", F.lit(last).alias("current_season"))


def players_scd_incremental(spark: SparkSession, base: str, season: int = LAST_SEASON) -> DataFrame:
    """The ``season - 1`` history advanced by the snapshot of ``season``."""
    rows = _rows(spark, base, season)
    history = _tier_history(rows, season - 1)
    snap = dimensions.players_as_of(rows, season).select("player_name", *TRACKED)
    runs = scd.scd2_step(history, snap, ["player_name"], TRACKED, season)
    return runs.select("player_name", *TRACKED, "start_season", "end_season", F.lit(season).alias("current_season"))


def _active_seasons(spark: SparkSession, base: str) -> DataFrame:
    ps = read_table(spark, base, "player_seasons")
    return ps.where(F.col("season").between(FIRST_SEASON, LAST_SEASON)).select("player_name", "season").distinct()


def players_growth_accounting(spark: SparkSession, base: str) -> DataFrame:
    """Yearly lifecycle state of every player from the first active season to 2024."""
    return growth.lifecycle_backfill(_active_seasons(spark, base), "player_name", "season", LAST_SEASON)


def players_growth_accounting_literal(spark: SparkSession, base: str) -> DataFrame:
    """Lifecycle states as originally labelled (only New, Continued Playing, Retired occur)."""
    return growth.lifecycle_backfill(_active_seasons(spark, base), "player_name", "season", LAST_SEASON, literal=True)


# ---------------------------------------------------------------- reference SQL

PLAYERS_INACTIVE_SQL = """
SELECT player_name, max(season) AS last_season, 2024 - max(season) AS years_since_last_active
FROM player_seasons WHERE season BETWEEN 1996 AND 2024
GROUP BY player_name HAVING count(*) FILTER (WHERE season = 2024) = 0
"""

PLAYERS_GROWTH_ACCOUNTING_SQL = """
WITH a AS (SELECT DISTINCT player_name, season FROM player_seasons WHERE season BETWEEN 1996 AND 2024),
     f AS (SELECT player_name, min(season) AS f FROM a GROUP BY 1),
     obs AS (SELECT player_name, f, unnest(range(f, 2025)) AS s FROM f),
     h AS (SELECT o.player_name, o.f, o.s, max(a.season) AS last, list_sort(list(a.season)) AS years_active,
                  bool_or(a.season = o.s) AS now, bool_or(a.season = o.s - 1) AS before
           FROM obs o JOIN a ON a.player_name = o.player_name AND a.season <= o.s GROUP BY 1, 2, 3)
SELECT player_name, f AS first_active_year, last AS last_active_year,
       CASE WHEN s = f THEN 'New' WHEN now AND before THEN 'Continued Playing'
            WHEN now THEN 'Returned from Retirement' WHEN before THEN 'Retired' ELSE 'Stayed Retired' END
           AS active_state,
       years_active, s AS current_season
FROM h
"""

PLAYER_IMPROVEMENT_RATIO_SQL = """
WITH r AS (SELECT player_name, season, pts, row_number() OVER (PARTITION BY player_name, season ORDER BY pts DESC NULLS LAST, gp DESC) AS rn
           FROM player_seasons WHERE season BETWEEN 1996 AND 2001),
     s AS (SELECT player_name, pts, row_number() OVER (PARTITION BY player_name ORDER BY season) AS n,
                  count(*) OVER (PARTITION BY player_name) AS total FROM r WHERE rn = 1)
SELECT b.player_name, b.pts / CASE WHEN a.pts = 0 THEN 1 ELSE a.pts END AS pts_ratio
FROM s b JOIN s a ON a.player_name = b.player_name AND a.n = 1 WHERE b.n = b.total AND b.pts > 20
"""
