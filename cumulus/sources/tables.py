"""Reading raw tables and typing text exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan a Parquet table; projections and filters applied later reach the scan."""
    return spark.read.parquet(table_path(base, name))


def boolean_text(c) -> F.Column:
    """'true'/'false' in any case to a boolean; anything else is NULL."""
    low = F.lower(F.col(c) if isinstance(c, str) else c)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def cast_columns(df: DataFrame, casts: Mapping[str, str]) -> DataFrame:
    """Cast chosen columns; text that does not convert becomes NULL, never an error.

    ``casts`` maps a column to ``"boolean"``, ``"int"``, ``"bigint"``, ``"double"``
    or a timestamp pattern written ``"timestamp:<pattern>"``.
    """
    out = {}
    for name, kind in casts.items():
        col = F.col(name)
        if kind == "boolean":
            out[name] = boolean_text(col)
        elif kind.startswith("timestamp:"):
            out[name] = F.try_to_timestamp(col, F.lit(kind.split(":", 1)[1]))
        else:
            out[name] = col.try_cast(kind)
    return df.withColumns(out)


# Text layout of match completion times in the match export.
MATCH_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"


def typed_matches(raw: DataFrame) -> DataFrame:
    """Matches with a boolean team flag and a UTC completion instant."""
    return cast_columns(
        raw.select("match_id", "mapid", "is_team_game", "playlist_id", "completion_date"),
        {"is_team_game": "boolean", "completion_date": f"timestamp:{MATCH_TIME_PATTERN}"},
    )


def typed_match_details(raw: DataFrame) -> DataFrame:
    """Match details with integer kills and deaths."""
    return cast_columns(raw, {"player_total_kills": "int", "player_total_deaths": "int"})


def typed_medal_players(raw: DataFrame) -> DataFrame:
    """Per-player medal counts with an integer count."""
    return cast_columns(raw, {"count": "int"})
