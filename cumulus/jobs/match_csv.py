"""Load match exports from CSV: ``python -m cumulus.jobs.match_csv --exports C --tables T``.

Reads ``<exports>/<table>`` for the five match tables with declared columns,
writes typed tables, and keeps rows with unreadable values, as they were read,
in ``<table>_quarantine``.  An unreadable value loads as NULL.
"""

from __future__ import annotations

import argparse
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.session import job_session
from cumulus.sources.sinks import materialize
from cumulus.sources.tables import MATCH_TIME_PATTERN, boolean_text

# Columns of each export, in file order.
EXPORT_COLUMNS = {
    "matches": ["match_id", "mapid", "is_team_game", "playlist_id", "completion_date"],
    "match_details": ["match_id", "player_gamertag", "team_id", "did_win", "player_total_kills", "player_total_deaths"],
    "medals_matches_players": ["match_id", "player_gamertag", "medal_id", "count"],
    "medals": ["medal_id", "classification", "name", "description", "difficulty"],
    "maps": ["mapid", "name", "description"],
}
# Columns that are not text.
COLUMN_TYPES = {
    "is_team_game": "boolean",
    "completion_date": "timestamp",
    "player_total_kills": "int",
    "player_total_deaths": "int",
    "count": "int",
}
# Fields may hold commas, doubled quotes, line breaks and outer spaces.
CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "multiLine": True,
    "enforceSchema": False,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"
EXPORT_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}\+00:00\z"


def typed(name: str) -> Column:
    """The text of a column as its declared type; NULL if it does not fit exactly."""
    kind, text = COLUMN_TYPES.get(name), F.col(name)
    if kind == "boolean":
        return boolean_text(text)
    if kind == "timestamp":
        return F.when(text.rlike(EXPORT_TIME), F.try_to_timestamp(text, F.lit(MATCH_TIME_PATTERN)))
    if kind == "int":
        return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("int"))
    return text


def has_text(name: str) -> Column:
    return F.col(name).isNotNull() & (F.col(name) != "")


def unreadable(name: str) -> Column:
    return has_text(name) & typed(name).isNull()


def read_export(spark: SparkSession, path: str, columns) -> DataFrame:
    """A CSV export as text columns; a header with other names is an error."""
    return spark.read.options(**CSV_OPTIONS).schema(", ".join(f"`{c}` string" for c in columns)).csv(path)


def column_report(table: str, raw: DataFrame) -> DataFrame:
    """Per column: rows, empty values, unreadable values and distinct loaded values."""

    def entry(c):
        value = F.unix_micros(typed(c)) if COLUMN_TYPES.get(c) == "timestamp" else typed(c)
        return F.struct(
            F.lit(c).alias("column_name"),
            (~has_text(c)).alias("empty"),
            unreadable(c).alias("bad"),
            F.when(has_text(c), value.cast("string")).alias("value"),
        )

    values = raw.select(F.inline(F.array(*[entry(c) for c in raw.columns])))
    # One row per value first, so the distinct count needs no expansion of rows.
    per_value = values.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("empty").alias("empty"), F.count_if("bad").alias("bad")
    )
    return per_value.groupBy(F.lit(table).alias("table_name"), "column_name").agg(
        F.sum("n").alias("num_rows"),
        F.sum("empty").alias("num_empty"),
        F.sum("bad").alias("num_bad"),
        F.count("value").alias("num_distinct"),
    )


def load(spark: SparkSession, exports: str, root: str) -> DataFrame:
    """Write the typed tables and their quarantines under ``root``; return the report of all columns."""
    reports = []
    for table, columns in EXPORT_COLUMNS.items():
        raw = read_export(spark, f"{exports}/{table}", columns)
        materialize(raw.select(*[typed(c).alias(c) for c in columns]), f"{root}/{table}")
        materialize(raw.where(reduce(Column.__or__, [unreadable(c) for c in columns])), f"{root}/{table}_quarantine")
        reports.append(column_report(table, raw))
    declared = spark.createDataFrame([(t, c) for t, cs in EXPORT_COLUMNS.items() for c in cs], "table_name string, column_name string")
    return declared.join(reduce(DataFrame.unionByName, reports), ["table_name", "column_name"], "left").fillna(0)


def main(argv=None) -> None:
    p = argparse.ArgumentParser(description=__doc__)
    p.add_argument("--exports", required=True, help="folder with one folder or file per table")
    p.add_argument("--tables", required=True, help="folder of the typed tables")
    a = p.parse_args(argv)
    load(job_session("match_csv"), a.exports, a.tables).show(100, truncate=False)


if __name__ == "__main__":
    main()
