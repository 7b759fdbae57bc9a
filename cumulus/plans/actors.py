"""Reports over film credits (``actor_films``): cumulative actor snapshots and their type 2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.jobs import actor_tables
from cumulus.jobs.periodic import catch_up, read_period
from cumulus.operators import dimensions, graph, scd
from cumulus.session import run_dir
from cumulus.sources.tables import read_table

LAST_YEAR = 2024
TRACKED = ["quality_class", "is_active"]
HISTORY_COLUMNS = ["actorid", "actor", "quality_class", "is_active", "start_date", "end_date"]


def _films(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "actor_films").select("actor", "actorid", "film", "year", "votes", "rating", "filmid")


def actors_cumulate_year(spark: SparkSession, base: str, year: int = LAST_YEAR, root: str | None = None) -> DataFrame:
    """The snapshot of ``year`` as stored: the ``year - 1`` snapshot advanced by the year's credits."""
    root = root or run_dir(spark, "actors")
    films = _films(spark, base).where(F.col("year") <= year)
    catch_up(spark, root, actor_tables.snapshot_table(films), year - 1, year, lambda y: y + 1)
    return read_period(spark, f"{root}/{actor_tables.ACTORS}", actor_tables.YEAR, year)


def actor_tables_year_run(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Advance the stored actor tables through all years and report what changed in each."""
    root = root or run_dir(spark, "actor_tables")
    films = _films(spark, base).where(F.col("year").between(actor_tables.FIRST_YEAR, actor_tables.LAST_YEAR))
    actor_tables.run(spark, films, root)
    return actor_tables.year_report(spark, root)


def actors_cumulate_year_literal(spark: SparkSession, base: str, year: int = LAST_YEAR) -> DataFrame:
    """The snapshot as originally written: one credit (smallest filmid) per actor and year."""
    return dimensions.actors_as_of(_films(spark, base), year, literal=True)


def _names(films: DataFrame, year: int) -> DataFrame:
    return dimensions.actors_as_of(films, year).select("actorid", "actor")


def actors_history_scd_seed(spark: SparkSession, base: str, year: int = LAST_YEAR) -> DataFrame:
    """The history started from the ``year`` snapshot, every version open from 1998-01-01."""
    snap = dimensions.actors_as_of(_films(spark, base), year)
    return scd.scd2_seed(snap, ["actorid", "actor", "quality_class", "is_active"])


def _year_runs(films: DataFrame, last: int) -> DataFrame:
    states = dimensions.actors_backfill(films, last).select("actorid", "current_year", *TRACKED)
    return scd.scd2_runs(states, ["actorid"], "current_year", TRACKED, "start_year", "end_year")


def actors_history_scd_backfill(spark: SparkSession, base: str, year: int = LAST_YEAR) -> DataFrame:
    """Runs of equal (quality_class, is_active) per actor up to ``year``, with date bounds."""
    films = _films(spark, base).where(F.col("year") <= year)
    runs = scd.years_to_dates(_year_runs(films, year), year, "start_year", "end_year")
    return runs.join(_names(films, year), "actorid").select(*HISTORY_COLUMNS)


def actors_history_scd_incremental(spark: SparkSession, base: str, year: int = LAST_YEAR, root: str | None = None) -> DataFrame:
    """The stored history as of ``year - 1`` advanced by the actor states of ``year``."""
    root = root or run_dir(spark, "actors")
    films = _films(spark, base).where(F.col("year") <= year)
    actor_tables.run(spark, films, root, year - 1, year)
    dated = scd.years_to_dates(actor_tables.versions(spark, root), year, "start_year", "end_year")
    return dated.join(_names(films, year), "actorid").select(*HISTORY_COLUMNS)


def actor_degrees_of_separation(spark: SparkSession, base: str, start: str | None = None) -> DataFrame:
    """How many shared films separate each actor from ``start`` (default: the one with most credits); NULL if none do."""
    films = read_table(spark, base, "actor_films").where(F.col("actorid").isNotNull())
    credits = films.where(F.col("filmid").isNotNull()).select("actorid", "filmid").distinct()
    if start is None:
        most = credits.groupBy("actorid").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), "actorid").first()
        start = most and most.actorid
    degrees = graph.degrees_of_separation(spark, credits, "actorid", "filmid", start, run_dir(spark, "actor_degrees"))
    names = films.groupBy("actorid").agg(F.min("actor").alias("actor"))
    return names.join(degrees, "actorid", "left").select("actorid", "actor", "degrees")
