"""Advance the stored player tables season by season: ``python -m cumulus.jobs.player_tables --seasons P --root T --last 2024``.

Three tables under ``--root`` move from their own newest stored season to
``--last``, each season made from the stored one before:

* ``players``: the cumulative snapshot, partitioned by ``current_season``;
* ``players_growth_accounting``: lifecycle states, partitioned likewise;
* ``players_scd``: versions of tier and activity.  Season S writes the versions
  still open in S and those it closed, so closed versions are never rewritten.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.jobs.periodic import PeriodicTable, catch_up, read_period
from cumulus.operators import dimensions, growth, scd
from cumulus.session import job_session

FIRST_SEASON, LAST_SEASON = 1996, 2024
TRACKED = ["scoring_class", "is_active"]
SEASON = "current_season"


def _next(season: int) -> int:
    return season + 1


def snapshot_table(rows: DataFrame) -> PeriodicTable:
    return PeriodicTable(
        "players",
        build=lambda s: dimensions.players_as_of(rows, s),
        step=lambda prev, s: dimensions.players_step(prev.drop(SEASON), rows, s),
        column=SEASON,
    )


def lifecycle_table(rows: DataFrame) -> PeriodicTable:
    active = rows.select("player_name", "season")
    return PeriodicTable(
        "players_growth_accounting",
        build=lambda s: growth.lifecycle_backfill(active, "player_name", "season", s).where(F.col(SEASON) == s),
        step=lambda prev, s: growth.lifecycle_step(prev, active.where(F.col("season") == s), "player_name", s),
        column=SEASON,
    )


def history_table(snapshot_of) -> PeriodicTable:
    """Versions with inclusive bounds; ``snapshot_of(season)`` gives the player snapshot of a season.

    The rows of season S are the versions open in S and the versions that ended
    in S - 1 because S differs.
    """

    def build(s):
        runs = scd.scd2_runs(snapshot_of(s), ["player_name"], SEASON, TRACKED)
        return runs.withColumn("is_open", F.lit(True))

    def step(prev, s):
        versions = prev.where("is_open").drop("is_open", SEASON)
        runs = scd.scd2_step(versions, snapshot_of(s), ["player_name"], TRACKED, s)
        return runs.withColumn("is_open", F.col("end_season") == s)

    return PeriodicTable("players_scd", build, step, column=SEASON)


def run(spark: SparkSession, seasons: DataFrame, root: str, first: int = FIRST_SEASON, last: int = LAST_SEASON) -> None:
    """Advance the three tables under ``root`` to season ``last``."""
    rows = dimensions.player_season_rows(seasons, first, last)
    catch_up(spark, root, snapshot_table(rows), first, last, _next)
    catch_up(spark, root, lifecycle_table(rows), first, last, _next)

    def snapshot_of(season):
        return read_period(spark, f"{root}/players", SEASON, season)

    catch_up(spark, root, history_table(snapshot_of), first, last, _next)


def tier_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions as of the newest stored season."""
    stored = spark.read.parquet(f"{root}/players_scd")
    newest = stored.agg(F.max(SEASON)).first()[0]
    return stored.where(~F.col("is_open") | (F.col(SEASON) == newest)).select(
        "player_name", *TRACKED, "start_season", "end_season"
    )


def season_report(spark: SparkSession, root: str, first: int = FIRST_SEASON, last: int = LAST_SEASON) -> DataFrame:
    """Per season: players known, active, new and returned, and known players whose tier or activity changed."""
    players = spark.read.parquet(f"{root}/players").groupBy(F.col(SEASON).alias("season")).agg(
        F.count(F.lit(1)).alias("num_players"), F.count_if("is_active").alias("num_active")
    )
    states = spark.read.parquet(f"{root}/players_growth_accounting").groupBy(F.col(SEASON).alias("season")).agg(
        F.count_if(F.col("active_state") == "New").alias("num_new"),
        F.count_if(F.col("active_state") == "Returned from Retirement").alias("num_returned"),
    )
    started = tier_history(spark, root).groupBy(F.col("start_season").alias("season")).agg(F.count(F.lit(1)).alias("started"))
    calendar = spark.range(first, last + 1).select(F.col("id").cast("int").alias("season"))
    joined = calendar.join(players, "season", "left").join(states, "season", "left").join(started, "season", "left").fillna(0)
    return joined.select(
        "season", "num_players", "num_active", "num_new", "num_returned", (F.col("started") - F.col("num_new")).alias("num_changed")
    )


def main(argv=None) -> None:
    p = argparse.ArgumentParser(description=__doc__)
    p.add_argument("--seasons", required=True, help="Parquet table of player seasons")
    p.add_argument("--root", required=True, help="folder of the stored tables")
    p.add_argument("--first", type=int, default=FIRST_SEASON)
    p.add_argument("--last", type=int, required=True)
    a = p.parse_args(argv)
    spark = job_session("player_tables")
    run(spark, spark.read.parquet(a.seasons), a.root, a.first, a.last)


if __name__ == "__main__":
    main()
