"""Remove users from the stored web activity tables: ``python -m cumulus.jobs.web_erasure --events E --devices D --users U --root T --first D1 --last D2``.

The six tables of :mod:`cumulus.jobs.web_tables` are kept here by versions, with a
partition for each day.  Rows of forgotten users go; hosts that they visited are
rebuilt from the log without them, and all other rows are copied.  Each table gets a
full new version before readers are pointed to it, so a run that breaks off leaves
every table readable, and the next run finishes the work.

Older versions stay on disk for readers that have begun.  Whoever must not keep the
data at all deletes those folders, and the users' events, afterwards.
"""

from __future__ import annotations

import argparse
import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.jobs import web_tables
from cumulus.session import job_session, run_dir
from cumulus.sources.sinks import read_replaced, replace_table


def _keys(rows: DataFrame) -> list[str]:
    return [c for c in ("host", "user_id", "device_id") if c in rows.columns]


def store(events: DataFrame, devices: DataFrame, root: str, first: dt.date, last: dt.date) -> None:
    """Write the six tables under ``root`` for every day from ``first`` to ``last``."""
    for table, _ in web_tables.tables(events, devices):
        replace_table(table.span(first, last), f"{root}/{table.name}", ["date"])


def _changes(before: DataFrame, after: DataFrame, days: DataFrame) -> DataFrame:
    """Per day: rows before, rows that are gone, and rows that are left with other content.

    Rows are compared by a 64-bit hash of their content, so that no lists are shuffled.
    """
    keys = ["date", *_keys(before)]
    others = [c for c in before.columns if c not in keys]
    content = F.xxhash64(*others, *[F.col(c).isNull() for c in others])
    sides = before.select(*keys, content.alias("old")).join(after.select(*keys, content.alias("new")), keys, "left")
    counts = sides.groupBy("date").agg(
        F.count(F.lit(1)).alias("num_before"),
        F.count_if(F.col("new").isNull()).alias("num_deleted"),
        F.count_if(F.col("new").isNotNull() & (F.col("new") != F.col("old"))).alias("num_changed"),
    )
    return days.join(counts, "date", "left").fillna(0)


def erase(
    spark: SparkSession, events: DataFrame, devices: DataFrame, users: DataFrame, root: str, first: dt.date, last: dt.date
) -> DataFrame:
    """Rewrite every stored day without ``users`` (a table of ``user_id``); per table and day, what went and what changed.

    ``events`` may still hold the users' events or not; hosts are found by them, so
    erase the tables before the log.  A forgotten user found afterwards is an error.
    """
    gone = users.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    path = f"{run_dir(spark, 'erasure')}/visited"
    events.join(gone, "user_id", "left_semi").where(F.col("host").isNotNull()).select("host").distinct().write.parquet(path)
    visited = spark.read.parquet(path)
    others = events.join(gone, "user_id", "left_anti").join(visited, "host", "left_semi")
    calendar = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"))
    reports = []
    for table, _ in web_tables.tables(others, devices):
        path = f"{root}/{table.name}"
        rebuilt = table.span(first, last)
        before = read_replaced(spark, path, rebuilt.schema)
        if "host" in before.columns:
            kept = before.join(visited, "host", "left_anti").unionByName(rebuilt)
        else:
            kept = before.join(gone, "user_id", "left_anti")
        replace_table(kept.select(before.columns), path, ["date"])
        after = read_replaced(spark, path, rebuilt.schema)
        if "user_id" in after.columns and not after.join(gone, "user_id", "left_semi").isEmpty():
            raise ValueError(f"{table.name} still holds users that were to be forgotten")
        reports.append(_changes(before, after, calendar).select(F.lit(table.name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)


def busiest_users(events: DataFrame, n: int) -> DataFrame:
    """The ``n`` users with most events, ties to the smaller id."""
    counts = events.where(F.col("user_id").isNotNull()).groupBy("user_id").count()
    return counts.orderBy(F.col("count").desc(), "user_id").limit(n).select("user_id")


def main(argv=None) -> None:
    p = argparse.ArgumentParser(description=__doc__)
    p.add_argument("--events", required=True)
    p.add_argument("--devices", required=True)
    p.add_argument("--users", required=True, help="Parquet table with the user_id of everyone to forget")
    p.add_argument("--root", required=True, help="folder of the stored tables")
    p.add_argument("--first", required=True, type=dt.date.fromisoformat, help="first stored day")
    p.add_argument("--last", required=True, type=dt.date.fromisoformat, help="last stored day")
    a = p.parse_args(argv)
    spark = job_session("web_erasure")
    read = spark.read.parquet
    erase(spark, read(a.events), read(a.devices), read(a.users), a.root, a.first, a.last).show(100, truncate=False)


if __name__ == "__main__":
    main()
