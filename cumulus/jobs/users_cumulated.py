"""Daily user date-list job: ``python -m cumulus.jobs.users_cumulated --events E --table T --day D``.

Reads day D-1 of the target table, adds day D's active users and overwrites
only partition D.  Days skipped since the newest one stored before D are written
first, so no history is lost.  ``--newest-first`` keeps lists newest first; the default
keeps them oldest first with set semantics.  ``--until`` runs every day from
``--day`` to it in order and resumes after the last day already written.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cumulus.jobs.periodic import advance, stored_periods
from cumulus.operators import activity
from cumulus.session import job_session

SCHEMA = "user_id bigint, dates_active array<date>, date date"


def _write_day(spark: SparkSession, events_path: str, table: str, day: dt.date, newest_first: bool) -> None:
    today = activity.active_days(spark.read.parquet(events_path), "user_id", "event_time", day, day).select("user_id")
    advance(
        spark, table, "date", day - dt.timedelta(days=1), day, SCHEMA,
        lambda prev: activity.datelist_step(prev.drop("date"), today, "user_id", day, newest_first=newest_first),
    )


def run_day(spark: SparkSession, events_path: str, table: str, day: dt.date, newest_first: bool = False) -> None:
    """Write day ``day`` of the cumulative table, and before it any day missing since the last one stored."""
    last = max((d for d in stored_periods(spark, table, "date") if d < day), default=day - dt.timedelta(days=1))
    while last < day:
        last += dt.timedelta(days=1)
        _write_day(spark, events_path, table, last, newest_first)


def backfill(spark: SparkSession, events_path: str, table: str, start: dt.date, end: dt.date, newest_first: bool = True) -> list:
    """Run every day from ``start`` to ``end`` in order, skipping days already written."""
    done = {d for d in stored_periods(spark, table, "date") if start <= d <= end}
    d = start
    ran = []
    while d <= end:
        if d not in done:
            run_day(spark, events_path, table, d, newest_first)
            ran.append(d)
        d += dt.timedelta(days=1)
    return ran


def main(argv=None) -> None:
    p = argparse.ArgumentParser(description=__doc__)
    p.add_argument("--events", required=True, help="Parquet event log with user_id and event_time")
    p.add_argument("--table", required=True, help="target table folder, partitioned by date")
    p.add_argument("--day", required=True, type=dt.date.fromisoformat)
    p.add_argument("--until", type=dt.date.fromisoformat)
    p.add_argument("--newest-first", action="store_true")
    a = p.parse_args(argv)
    spark = job_session("users_cumulated")
    if a.until:
        backfill(spark, a.events, a.table, a.day, a.until, a.newest_first)
    else:
        run_day(spark, a.events, a.table, a.day, a.newest_first)


if __name__ == "__main__":
    main()
