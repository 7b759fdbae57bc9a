"""Grow the stored graph of players who met: ``python -m cumulus.jobs.pair_graph --games G --details D --root T``.

``player_pairs`` under ``--root`` holds, for each season, every edge as of that
season: two players, whether they were teammates or opponents, the games in which
they met and the points of both.  A season is made from the one before by pairing
only its own games and adding them to the stored edges.  A run goes on after the
newest stored season, so no game counts twice.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.jobs.periodic import PeriodicTable, catch_up, stored_periods
from cumulus.operators.dedupe import dedupe
from cumulus.operators.graph import cooccurrence_pairs
from cumulus.session import job_session, run_dir

TABLE, SEASON = "player_pairs", "season"
EDGE_TYPES = ("shares_team", "plays_against")
EDGE = ["s", "o", "edge_type"]


def game_seasons(games: DataFrame) -> DataFrame:
    """The season of each game: the smallest among its rows; games without one are left out."""
    known = games.where(F.col("game_id").isNotNull() & F.col("season").isNotNull())
    return known.groupBy("game_id").agg(F.min("season").cast("int").alias(SEASON))


def appearances(details: DataFrame, seasons: DataFrame) -> DataFrame:
    """One row per player and game of ``seasons``: greatest points, then smallest team."""
    rows = details.where(F.col("player_id").isNotNull() & F.col("game_id").isNotNull())
    rows = rows.select("game_id", "player_id", "team_id", "team_abbreviation", "pts")
    order = [F.col("pts").desc_nulls_last(), F.col("team_id").asc_nulls_last(), F.col("team_abbreviation").asc_nulls_last()]
    return dedupe(rows, ["player_id", "game_id"], order).join(seasons, "game_id")


def season_pairs(played: DataFrame, season: int) -> DataFrame:
    """Edges that arise from the games of one season alone."""
    met = cooccurrence_pairs(played.where(F.col(SEASON) == season), "game_id", "player_id", "team_abbreviation", "pts")
    return met.withColumns({"first_season": F.lit(season), "last_season": F.lit(season), "last_games": F.col("num_games")})


def add_pairs(stored: DataFrame, new: DataFrame, season: int) -> DataFrame:
    """Stored edges with the meetings of a later season added; ``last_games`` counts those of ``last_season``."""
    return stored.select(new.columns).unionByName(new).groupBy(EDGE).agg(
        *[F.sum(c).alias(c) for c in ("num_games", "subject_points", "object_points")],
        F.min("first_season").alias("first_season"),
        F.max("last_season").alias("last_season"),
        F.max_by("last_games", "last_season").alias("last_games"),
    )


def run(spark: SparkSession, games: DataFrame, details: DataFrame, root: str, last: int | None = None) -> None:
    """Add every season after the newest stored one, up to ``last`` (default: all).

    The appearances of these seasons are written once, so each season reads its own
    games only, however many seasons a run adds.
    """
    seasons = game_seasons(games)
    newest = max(stored_periods(spark, f"{root}/{TABLE}", SEASON), default=None)
    if newest is not None:
        seasons = seasons.where(F.col(SEASON) > newest)
    if last is not None:
        seasons = seasons.where(F.col(SEASON) <= last)
    todo = sorted(r[0] for r in seasons.select(SEASON).distinct().collect())
    if not todo:
        return
    staged = f"{run_dir(spark, 'pair_graph')}/appearances"
    rows = appearances(details, seasons)
    rows.repartition(SEASON, "game_id").write.partitionBy(SEASON).parquet(staged)
    played = spark.read.schema(rows.schema).parquet(staged)
    after = dict(zip([newest, *todo], [*todo, todo[-1] + 1]))
    table = PeriodicTable(
        TABLE,
        build=lambda s: season_pairs(played, s),
        step=lambda prev, s: add_pairs(prev, season_pairs(played, s), s),
        column=SEASON,
    )
    catch_up(spark, root, table, todo[0], todo[-1], after.get)


def season_report(spark: SparkSession, games: DataFrame, root: str) -> DataFrame:
    """Per season and edge type: meetings, new edges, edges renewed and edges stored after it."""
    types = spark.createDataFrame([(t,) for t in EDGE_TYPES], "edge_type string")
    wanted = game_seasons(games).select(SEASON).distinct().join(F.broadcast(types))
    if not stored_periods(spark, f"{root}/{TABLE}", SEASON):
        return wanted.select(SEASON, "edge_type", *[F.lit(0).cast("bigint").alias(c) for c in ("num_meetings", "num_new", "num_renewed", "num_edges")])
    met = F.col("last_season") == F.col(SEASON)
    counts = spark.read.parquet(f"{root}/{TABLE}").groupBy(SEASON, "edge_type").agg(
        F.sum(F.when(met, F.col("last_games")).otherwise(0)).alias("num_meetings"),
        F.count_if(F.col("first_season") == F.col(SEASON)).alias("num_new"),
        F.count_if(met & (F.col("first_season") < F.col(SEASON))).alias("num_renewed"),
        F.count(F.lit(1)).alias("num_edges"),
    )
    return wanted.join(counts, [SEASON, "edge_type"], "left").fillna(0)


def main(argv=None) -> None:
    p = argparse.ArgumentParser(description=__doc__)
    p.add_argument("--games", required=True, help="Parquet table of games")
    p.add_argument("--details", required=True, help="Parquet table of box scores")
    p.add_argument("--root", required=True, help="folder of the stored table")
    p.add_argument("--last", type=int, help="last season to add (default: all)")
    a = p.parse_args(argv)
    spark = job_session("pair_graph")
    games = spark.read.parquet(a.games)
    run(spark, games, spark.read.parquet(a.details), a.root, a.last)
    season_report(spark, games, a.root).orderBy(SEASON, "edge_type").show(100, truncate=False)


if __name__ == "__main__":
    main()
