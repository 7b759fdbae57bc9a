"""Load the match export: ``python -m cumulus.jobs.match_tables --raw R --database DB [--buckets 16]``.

Types the raw text tables, writes matches, match_details and
medals_matches_players bucketed on match_id (so their joins need no
shuffle), and medals and maps as plain tables.  Tables are created when
absent, then appended to.  With ``--checks`` the load also counts the values that
could not be read and appends the counts, with the date of the run, to that table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cumulus.operators.quality import watch_rules
from cumulus.plans.matches import typed_tables
from cumulus.session import job_session
from cumulus.sources.sinks import append_table, write_bucketed

BUCKETED = ["matches", "match_details", "medals_matches_players"]
CATALOGS = ["medals", "maps"]


# Conditions that mark a row of the typed tables as faulty.
RULES = {
    "matches": {"match_id_missing": "match_id IS NULL", "is_team_game_unreadable": "is_team_game IS NULL"},
    "match_details": {"kills_unreadable": "player_total_kills IS NULL", "deaths_unreadable": "player_total_deaths IS NULL"},
    "medals_matches_players": {"count_unreadable": "count IS NULL"},
}


def load(
    spark: SparkSession,
    raw_base: str,
    database: str = "default",
    buckets: int = 16,
    location: str | None = None,
    checks: str | None = None,
) -> None:
    """Write the five tables; with ``checks``, append the violations of :data:`RULES` to the table at that path."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    tables = typed_tables(spark, raw_base)
    watched = {}
    for name in BUCKETED:
        path = f"{location}/{name}" if location else None
        rows = tables[name]
        if checks:
            rows, watched[name] = watch_rules(rows, RULES[name])
        write_bucketed(rows, f"{database}.{name}", "match_id", buckets, path)
    for name in CATALOGS:
        path = f"{location}/{name}" if location else None
        append_table(tables[name], f"{database}.{name}", path)
    if checks:
        counts = [(name, rule, n) for name, seen in watched.items() for rule, n in seen.get.items()]
        report = spark.createDataFrame(counts, "table_name string, rule string, violations bigint")
        report.withColumn("run_date", F.current_date()).coalesce(1).write.mode("append").parquet(checks)


def main(argv=None) -> None:
    p = argparse.ArgumentParser(description=__doc__)
    p.add_argument("--raw", required=True, help="folder of the raw Parquet exports")
    p.add_argument("--database", default="default")
    p.add_argument("--buckets", type=int, default=16)
    p.add_argument("--location", help="folder for the table files (default: the warehouse)")
    p.add_argument("--checks", help="table to which the counts of unreadable values are appended")
    a = p.parse_args(argv)
    load(job_session("match_tables"), a.raw, a.database, a.buckets, a.location, a.checks)


if __name__ == "__main__":
    main()
