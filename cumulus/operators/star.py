"""Star joins over the match export: bucketed fact joins, broadcast catalogs, top-k, layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.sources.sinks import sort_layout, stored_size

# Largest catalog sent whole to every task; anything larger is joined by shuffle.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after proving the table has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger table is returned
    unhinted, so the planner (and adaptive execution) picks a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


MATCH_MEDAL_COLUMNS = [
    "match_id", "player_gamertag", "player_total_kills", "player_total_deaths",
    "mapid", "playlist_id", "completion_date", "medal_id", "medal_count",
]


def match_medal_join(details: DataFrame, matches: DataFrame, medal_players: DataFrame) -> DataFrame:
    """One row per medal type a player earned in a match (all inner, every combination).

    On tables bucketed by ``match_id`` the first join needs no exchange; the
    second one, on (match_id, player_gamertag), also reuses the bucketing when
    ``spark.sql.requireAllClusterKeysForCoPartition`` is false.
    """
    m = matches.select("match_id", "mapid", "playlist_id", "completion_date")
    mp = medal_players.select("match_id", "player_gamertag", "medal_id", F.col("count").alias("medal_count"))
    d = details.select("match_id", "player_gamertag", "player_total_kills", "player_total_deaths")
    return d.join(m, "match_id").join(mp, ["match_id", "player_gamertag"]).select(*MATCH_MEDAL_COLUMNS)


def broadcast_enrich(fact: DataFrame, maps: DataFrame, medals: DataFrame) -> DataFrame:
    """Add map and medal names by left joins to the two small catalogs, sent whole to every task."""
    mp = broadcast_if_small(maps.select("mapid", F.col("name").alias("map_name")))
    md = broadcast_if_small(medals.select("medal_id", F.col("name").alias("medal_name")))
    return fact.join(mp, "mapid", "left").join(md, "medal_id", "left").select(
        *MATCH_MEDAL_COLUMNS, "map_name", "medal_name"
    )


def top_by_average(df: DataFrame, key: str, measure: str, k: int = 1) -> DataFrame:
    """Keys with the highest mean of ``measure``, ties to the smallest key."""
    per = df.groupBy(key).agg(F.avg(measure).cast("double").alias(f"avg_{measure.split('_')[-1]}"))
    avg_col = per.columns[-1]
    return per.where(F.col(avg_col).isNotNull()).orderBy(F.col(avg_col).desc(), F.col(key).asc_nulls_last()).limit(k)


def top_by_distinct(df: DataFrame, keys: Sequence[str], id_col: str, name: str, k: int = 1) -> DataFrame:
    """Groups with the most distinct ``id_col``, ties to the smallest first key."""
    per = df.groupBy(*keys).agg(F.countDistinct(id_col).alias(name))
    return per.orderBy(F.col(name).desc(), *[F.col(c).asc_nulls_last() for c in keys]).limit(k)


def top_by_filtered_sum(df: DataFrame, where: Column, keys: Sequence[str], measure: str, name: str, k: int = 1) -> DataFrame:
    """Keep matching rows, drop fully repeated rows, and find the groups with the largest sum."""
    per = df.where(where).distinct().groupBy(*keys).agg(F.sum(measure).cast("bigint").alias(name))
    return per.orderBy(F.col(name).desc(), *[F.col(c).asc_nulls_last() for c in keys]).limit(k)


def player_careers(details: DataFrame, matches: DataFrame, medal_players: DataFrame, maps: DataFrame) -> DataFrame:
    """One career record per player: matches, wins, kills, deaths, medals and the map played most.

    Every side is reduced to one row per match, or per match and player, before it is
    joined, so a match with several medal types counts its kills once.  On tables
    bucketed by ``match_id`` all of this needs no exchange (see :func:`match_medal_join`
    for the setting); players are then summed per map before they are brought together.
    """
    played = matches.where(F.col("match_id").isNotNull()).groupBy("match_id").agg(F.min("mapid").alias("mapid"))
    per_match = details.where(F.col("match_id").isNotNull() & F.col("player_gamertag").isNotNull())
    per_match = per_match.groupBy("match_id", "player_gamertag").agg(
        F.max("player_total_kills").alias("kills"),
        F.max("player_total_deaths").alias("deaths"),
        F.max(F.coalesce(F.col("did_win") == "1", F.lit(False)).cast("int")).alias("won"),
    )
    medals = medal_players.distinct().groupBy("match_id", "player_gamertag").agg(F.sum("count").alias("medals"))
    rows = per_match.join(played, "match_id").join(medals, ["match_id", "player_gamertag"], "left")
    sums = {"num_wins": "won", "total_kills": "kills", "total_deaths": "deaths", "num_medals": "medals"}
    per_map = rows.groupBy("player_gamertag", "mapid").agg(
        F.count(F.lit(1)).alias("num_matches"), *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(n) for n, c in sums.items()]
    )
    # The smallest of (-matches, map) is the map played most, ties to the smaller id.
    favourite = F.when(F.col("mapid").isNotNull(), F.struct((-F.col("num_matches")).alias("n"), "mapid"))
    careers = per_map.groupBy("player_gamertag").agg(
        F.sum("num_matches").alias("num_matches"), *[F.sum(n).alias(n) for n in sums], F.min(favourite)["mapid"].alias("top_mapid")
    )
    names = broadcast_if_small(maps.select(F.col("mapid").alias("top_mapid"), F.col("name").alias("top_map_name")))
    return careers.join(names, "top_mapid", "left").select(
        "player_gamertag", "num_matches", "num_wins", "total_kills", "total_deaths",
        F.try_divide(F.col("total_kills").cast("double"), F.col("total_deaths")).alias("kills_per_death"),
        "num_medals", "top_mapid", "top_map_name",
    )


def compare_layouts(df: DataFrame, candidates: Sequence[str], root: str) -> DataFrame:
    """Write ``df`` once per candidate sort order (sorted within files) and report rows and bytes.

    A candidate is a comma-separated column list, or ``"none"`` for no sort.  The
    rows are computed once; every candidate sorts the stored copy.
    """
    reports = []
    spark = df.sparkSession
    unsorted = f"{root.rstrip('/')}/rows"
    df.write.mode("overwrite").parquet(unsorted)
    df = spark.read.parquet(unsorted)
    for cand in candidates:
        cols = [] if cand == "none" else [c.strip() for c in cand.split(",")]
        path = f"{root.rstrip('/')}/{cand.replace(',', '__')}"
        (sort_layout(df, cols) if cols else df).write.mode("overwrite").parquet(path)
        reports.append(stored_size(spark, path).select(F.lit(cand).alias("sort_columns"), "num_rows", "total_bytes"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
