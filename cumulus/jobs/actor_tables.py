"""Advance the stored actor tables year by year: ``python -m cumulus.jobs.actor_tables --films P --root T --last 2024``.

Two tables under ``--root`` move from their own newest stored year to ``--last``:

* ``actors``: the cumulative snapshot, each year made from the one before and
  stored as its own partition ``current_year``;
* ``actors_history_scd``: versions of quality class and activity.  Year Y writes
  the versions still open in Y and those it closed, so closed ones are never
  rewritten.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.jobs.periodic import PeriodicTable, catch_up, read_period
from cumulus.operators import dimensions, scd
from cumulus.session import job_session

FIRST_YEAR, LAST_YEAR = 1970, 2024
TRACKED = ["quality_class", "is_active"]
YEAR = "current_year"
ACTORS, HISTORY = "actors", "actors_history_scd"


def snapshot_table(films: DataFrame) -> PeriodicTable:
    return PeriodicTable(
        ACTORS,
        build=lambda y: dimensions.actors_as_of(films, y),
        step=lambda prev, y: dimensions.actors_step(prev.drop(YEAR), films, y),
        column=YEAR,
    )


def history_table(films: DataFrame, snapshot_of) -> PeriodicTable:
    """Versions with inclusive years; ``snapshot_of(year)`` gives the stored snapshot of a year."""

    def build(y):
        states = dimensions.actors_backfill(films, y).select("actorid", YEAR, *TRACKED)
        runs = scd.scd2_runs(states, ["actorid"], YEAR, TRACKED, "start_year", "end_year")
        return runs.withColumn("is_open", F.col("end_year") == y)

    def step(prev, y):
        versions = prev.where("is_open").drop("is_open", YEAR)
        runs = scd.scd2_step(versions, snapshot_of(y), ["actorid"], TRACKED, y, "start_year", "end_year")
        return runs.withColumn("is_open", F.col("end_year") == y)

    return PeriodicTable(HISTORY, build, step, column=YEAR)


def run(spark: SparkSession, films: DataFrame, root: str, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> None:
    """Advance both tables under ``root`` to year ``last``; tables that do not exist yet start with ``first``."""
    known = films.where(F.col("year") <= last)
    catch_up(spark, root, snapshot_table(known), first, last, lambda y: y + 1)
    history = history_table(known, lambda y: read_period(spark, f"{root}/{ACTORS}", YEAR, y))
    catch_up(spark, root, history, first, last, lambda y: y + 1)


def versions(spark: SparkSession, root: str) -> DataFrame:
    """All versions as of the newest stored year."""
    stored = spark.read.parquet(f"{root}/{HISTORY}")
    newest = stored.agg(F.max(YEAR)).first()[0]
    return stored.where(~F.col("is_open") | (F.col(YEAR) == newest)).select("actorid", *TRACKED, "start_year", "end_year")


def year_report(spark: SparkSession, root: str, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Per year: actors, their credits, active ones, and the versions opened and closed."""
    actors = spark.read.parquet(f"{root}/{ACTORS}").groupBy(F.col(YEAR).alias("year")).agg(
        F.count(F.lit(1)).alias("num_actors"), F.sum(F.size("films")).alias("num_credits"), F.count_if("is_active").alias("num_active")
    )
    all_versions = versions(spark, root)
    opened = all_versions.groupBy(F.col("start_year").alias("year")).agg(F.count(F.lit(1)).alias("num_opened"))
    closed = all_versions.groupBy((F.col("end_year") + 1).alias("year")).agg(F.count(F.lit(1)).alias("num_closed"))
    report = spark.range(first, last + 1).select(F.col("id").cast("int").alias("year"))
    for part in (actors, opened, closed):
        report = report.join(part, "year", "left")
    return report.fillna(0)


def main(argv=None) -> None:
    p = argparse.ArgumentParser(description=__doc__)
    p.add_argument("--films", required=True, help="Parquet table of film credits")
    p.add_argument("--root", required=True, help="folder of the stored tables")
    p.add_argument("--first", type=int, default=FIRST_YEAR)
    p.add_argument("--last", type=int, required=True)
    a = p.parse_args(argv)
    spark = job_session("actor_tables")
    run(spark, spark.read.parquet(a.films), a.root, a.first, a.last)


if __name__ == "__main__":
    main()
