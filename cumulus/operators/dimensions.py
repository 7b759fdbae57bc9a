"""Cumulative dimensions: one row per entity and period holding all history so far.

Two forms give the same rows:

* the *step* advances the previous period's snapshot by one period's rows
  (a full outer join on the entity key), which is what a periodic job runs;
* the *as-of / backfill* form builds a period, or every period, in one plan
  from the per-entity history, without chaining joins.

Histories are collected per entity, so their size is bounded by the number
of periods an entity was active, not by the size of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.functions.tiers import POINT_TIERS, RATING_TIERS, classify_tiers
from cumulus.operators.dedupe import dedupe

# ---------------------------------------------------------------- players

PLAYER_ATTRS = ["height", "college", "country", "draft_year", "draft_round", "draft_number"]
SEASON_STATS = ["season", "gp", "pts", "reb", "ast"]
SEASON_TYPE = "array<struct<season:int,gp:int,pts:float,reb:float,ast:float>>"


def player_season_rows(player_seasons: DataFrame, first: int = 1996, last: int = 2024) -> DataFrame:
    """One row per (player_name, season) in ``first..last``.

    Exact repeats collapse; a pair that still repeats keeps the row with the
    greatest pts (NULL lowest), then the greatest gp.
    """
    ps = player_seasons.where(F.col("season").between(first, last))
    return dedupe(ps, ["player_name", "season"], [F.col("pts").desc_nulls_last(), F.col("gp").desc_nulls_last()])


def _season_record(prefix: str = "") -> Column:
    p = prefix
    return F.struct(
        F.col(f"{p}season").cast("int").alias("season"),
        F.bround(F.col(f"{p}gp")).cast("int").alias("gp"),
        F.col(f"{p}pts").cast("float").alias("pts"),
        F.col(f"{p}reb").cast("float").alias("reb"),
        F.col(f"{p}ast").cast("float").alias("ast"),
    )


def _player_history(rows: DataFrame) -> DataFrame:
    """Per player: every season record with its attributes, ascending by season."""
    rec = F.struct(_season_record().alias("r"), *[F.col(a) for a in PLAYER_ATTRS])
    return rows.groupBy("player_name").agg(
        F.array_sort(F.collect_list(F.struct(F.col("season").alias("s"), rec.alias("x")))).alias("_h"),
        F.min("season").alias("_first"),
    )


def _has_attr(a: str):
    return lambda e: e["x"][a].isNotNull()


def _player_state(period: Column) -> list[Column]:
    h = F.filter("_h", lambda e: e["s"] <= period)
    last = F.element_at(h, -1)
    attrs = [F.try_element_at(F.filter(h, _has_attr(a)), F.lit(-1))["x"][a].alias(a) for a in PLAYER_ATTRS]
    return [
        F.col("player_name"),
        *attrs,
        F.transform(h, lambda e: e["x"]["r"]).alias("seasons"),
        classify_tiers(last["x"]["r"]["pts"], POINT_TIERS).alias("scoring_class"),
        (period - last["s"]).cast("int").alias("years_since_last_active"),
        (last["s"] == period).alias("is_active"),
        period.cast("int").alias("current_season"),
    ]


def players_as_of(rows: DataFrame, season: int) -> DataFrame:
    """The cumulative player snapshot for one season, from deduplicated season rows."""
    hist = _player_history(rows.where(F.col("season") <= season))
    return hist.select(*_player_state(F.lit(season)))


def players_backfill(rows: DataFrame, last: int = 2024) -> DataFrame:
    """Every season's snapshot, from each player's first season to ``last``, gaps included."""
    hist = _player_history(rows.where(F.col("season") <= last))
    exploded = hist.select("player_name", "_h", F.explode(F.sequence("_first", F.lit(last))).alias("_p"))
    return exploded.select(*_player_state(F.col("_p")))


def players_step(prev: DataFrame, rows: DataFrame, season: int) -> DataFrame:
    """Advance the player snapshot from ``season - 1`` by the rows of ``season``.

    Active players append a season record, are re-tiered and have their idle
    count reset; absent players keep history and tier and age by one.
    Attributes take the newest non-NULL value.
    """
    cur = rows.where(F.col("season") == season).select(
        "player_name", *[F.col(a).alias(f"n_{a}") for a in PLAYER_ATTRS], _season_record().alias("n_rec")
    )
    j = prev.join(cur, "player_name", "full")
    active = F.col("n_rec").isNotNull()
    return j.select(
        "player_name",
        *[F.coalesce(F.col(f"n_{a}"), F.col(a)).alias(a) for a in PLAYER_ATTRS],
        F.when(active, F.concat(F.coalesce("seasons", F.array().cast(SEASON_TYPE)), F.array("n_rec")))
        .otherwise(F.col("seasons"))
        .alias("seasons"),
        F.when(active, classify_tiers(F.col("n_rec.pts"), POINT_TIERS)).otherwise(F.col("scoring_class")).alias("scoring_class"),
        F.when(active, F.lit(0)).otherwise(F.col("years_since_last_active") + 1).cast("int").alias("years_since_last_active"),
        active.alias("is_active"),
        F.lit(season).cast("int").alias("current_season"),
    )


def unnest_history(snapshot: DataFrame, key: str = "player_name", history: str = "seasons") -> DataFrame:
    """One flat row per history record (the inverse of collecting the history)."""
    return snapshot.select(key, F.inline(history))


def inactive_entities(rows: DataFrame, key: str, period_col: str, period: int) -> DataFrame:
    """Entities with rows before ``period`` but none in it, with their idle time."""
    per = rows.where(F.col(period_col) <= period).groupBy(key).agg(
        F.max(F.when(F.col(period_col) < period, F.col(period_col))).alias("last_season"),
        F.bool_or(F.col(period_col) == period).alias("_now"),
    )
    return per.where(~F.col("_now")).select(
        key, "last_season", (F.lit(period) - F.col("last_season")).cast("int").alias("years_since_last_active")
    )


def history_ratio(rows: DataFrame, key: str, period_col: str, value: str, period: int, threshold: float = 20.0) -> DataFrame:
    """Newest value over first value, for entities whose newest value exceeds ``threshold``.

    A first value of 0 counts as 1; a NULL first value gives NULL.
    """
    r = rows.where(F.col(period_col) <= period)
    per = r.groupBy(key).agg(
        F.max_by(F.col(value), F.col(period_col)).alias("_last"),
        F.min_by(F.col(value), F.col(period_col)).alias("_first"),
    )
    first = F.when(F.col("_first") == 0, F.lit(1.0)).otherwise(F.col("_first"))
    return per.where(F.col("_last") > threshold).select(key, (F.col("_last") / first).cast("double").alias("pts_ratio"))


# ---------------------------------------------------------------- actors

FILM_TYPE = "array<struct<film:string,votes:int,rating:float,filmid:string>>"


def _film_record() -> Column:
    return F.struct(
        F.col("film"), F.col("votes").cast("int").alias("votes"), F.col("rating").cast("float").alias("rating"), F.col("filmid")
    )


def actor_years(films: DataFrame, literal: bool = False) -> DataFrame:
    """Per (actorid, year): name, mean rating and the year's credits by filmid.

    ``literal=True`` keeps only the credit with the smallest filmid of each
    actor and year, as the original insert did, and rates the year by it.
    """
    if literal:
        films = dedupe(films, ["actorid", "year"], [F.col("filmid").asc()])
    return films.groupBy("actorid", "year").agg(
        F.min("actor").alias("actor"),
        F.avg("rating").alias("avg_rating"),
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("filmid").alias("k"), _film_record().alias("f")))),
            lambda e: e["f"],
        ).alias("films"),
    )


def _actor_history(years: DataFrame) -> DataFrame:
    return years.groupBy("actorid").agg(
        F.array_sort(F.collect_list(F.struct(F.col("year").alias("y"), "actor", "avg_rating", "films"))).alias("_h"),
        F.min("year").alias("_first"),
    )


def _actor_state(period: Column) -> list[Column]:
    h = F.filter("_h", lambda e: e["y"] <= period)
    last = F.element_at(h, -1)
    return [
        F.col("actorid"),
        last["actor"].alias("actor"),
        F.flatten(F.transform(h, lambda e: e["films"])).alias("films"),
        classify_tiers(last["avg_rating"], RATING_TIERS).alias("quality_class"),
        (last["y"] == period).alias("is_active"),
        period.cast("int").alias("current_year"),
    ]


def actors_as_of(films: DataFrame, year: int, literal: bool = False) -> DataFrame:
    """The cumulative actor snapshot for one year."""
    hist = _actor_history(actor_years(films.where(F.col("year") <= year), literal))
    return hist.select(*_actor_state(F.lit(year)))


def actors_backfill(films: DataFrame, last: int, literal: bool = False) -> DataFrame:
    """Every year's actor snapshot from each actor's first credit year to ``last``."""
    hist = _actor_history(actor_years(films.where(F.col("year") <= last), literal))
    exploded = hist.select("actorid", "_h", F.explode(F.sequence("_first", F.lit(last))).alias("_p"))
    return exploded.select(*_actor_state(F.col("_p")))


def actors_step(prev: DataFrame, films: DataFrame, year: int, literal: bool = False) -> DataFrame:
    """Advance the actor snapshot from ``year - 1`` by the credits of ``year``."""
    cur = actor_years(films.where(F.col("year") == year), literal).select(
        "actorid", F.col("actor").alias("n_actor"), F.col("avg_rating").alias("n_avg"), F.col("films").alias("n_films")
    )
    j = prev.join(cur, "actorid", "full")
    active = F.col("n_films").isNotNull()
    return j.select(
        "actorid",
        F.when(active, F.col("n_actor")).otherwise(F.col("actor")).alias("actor"),
        F.concat(F.coalesce("films", F.array().cast(FILM_TYPE)), F.coalesce("n_films", F.array().cast(FILM_TYPE))).alias("films"),
        F.when(active, classify_tiers(F.col("n_avg"), RATING_TIERS)).otherwise(F.col("quality_class")).alias("quality_class"),
        active.alias("is_active"),
        F.lit(year).cast("int").alias("current_year"),
    )
