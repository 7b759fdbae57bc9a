"""Bring the stored web activity tables up to date: ``python -m cumulus.jobs.web_tables --events E --devices D --root T --day D``.

Six tables under ``--root``, each partitioned by day and holding its rows as of
that day, advance from their own newest stored day to ``--day``, so days on
which no run took place are caught up.  A table that does not exist yet starts
with ``--first`` (default: ``--day``).  The run also writes ``run_report``: for
every table and day, the stored keys and those active on the day.

* ``users_cumulated``, ``user_devices_cumulated``, ``hosts_cumulated``: active dates, newest first;
* ``users_growth_accounting``: daily and weekly growth states;
* ``array_metrics``: hits per user and day of the month;
* ``host_activity_reduced``: hits, and distinct known visitors, per host and day of the month.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.dates import utc_date
from cumulus.jobs.periodic import PeriodicTable, catch_up
from cumulus.operators import activity, growth, metric_arrays
from cumulus.session import job_session
from cumulus.sources.sinks import overwrite_partitions

DEVICE_KEYS = ["user_id", "device_id", "browser_type"]
REPORT = "run_report"


def next_day(day: dt.date) -> dt.date:
    return day + dt.timedelta(days=1)


def device_browsers(devices: DataFrame, unknown: str | None = None) -> DataFrame:
    """One browser per device id: the smallest non-NULL browser_type of its catalog rows."""
    b = devices.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(F.min("browser_type").alias("browser_type"))
    if unknown is not None:
        b = b.select("device_id", F.coalesce("browser_type", F.lit(unknown)).alias("browser_type"))
    return b


def device_days(events: DataFrame, devices: DataFrame, since=None, until=None, unknown: str | None = None) -> DataFrame:
    """Distinct (user, device, browser, UTC date) for events on catalogued devices."""
    known = events.where(
        F.col("user_id").isNotNull() & F.col("device_id").isNotNull() & activity.time_range_filter("event_time", since, until)
    )
    days = known.select("user_id", "device_id", utc_date("event_time").alias("active_date")).distinct()
    return days.join(device_browsers(devices, unknown), "device_id")


def _date_list_table(name: str, keys, days, list_col: str) -> PeriodicTable:
    """A table of active dates; ``days(since, until)`` gives the distinct keys and dates of a range."""
    return PeriodicTable(
        name,
        build=lambda day: activity.datelist_snapshot(days(None, day), keys, day, list_col=list_col),
        step=lambda prev, day: activity.datelist_step(prev, days(day, day), keys, day, list_col=list_col),
        span=lambda first, last: activity.datelist_snapshots(days(None, last), keys, first, last, list_col),
    )


def user_devices_table(events: DataFrame, devices: DataFrame, since=None) -> PeriodicTable:
    """Active dates from ``since`` on for each user, device and browser."""
    return _date_list_table(
        "user_devices_cumulated",
        DEVICE_KEYS,
        lambda first, last: device_days(events, devices, first or since, last),
        "device_activity_datelist",
    )


def _growth_table(events: DataFrame) -> PeriodicTable:
    def days(since, until):
        return activity.active_days(events, "user_id", "event_time", since, until)

    def span(first, last):
        return growth.growth_backfill(days(None, last), "user_id", last, since=first)

    return PeriodicTable(
        "users_growth_accounting",
        build=lambda day: span(day, day),
        step=lambda prev, day: growth.growth_step(prev, days(day, day), "user_id", day),
        span=span,
    )


def _month_array_table(name: str, key: str, measures: dict[str, Column], events: DataFrame) -> PeriodicTable:
    """Month-to-date arrays of daily ``measures`` per key; a new month starts anew."""

    def per_day(since, until):
        return (
            events.where(F.col(key).isNotNull() & activity.time_range_filter("event_time", since, until))
            .groupBy(key, utc_date("event_time").alias("day"))
            .agg(*[m.alias(n) for n, m in measures.items()])
        )

    def build(day, since=None):
        daily = per_day(day.replace(day=1), day)
        return metric_arrays.month_to_date(daily, key, list(measures), day, since)

    def span(first, last):
        before = last.replace(day=1) - dt.timedelta(days=1)
        return build(last, first) if first > before else span(first, before).unionByName(build(last, next_day(before)))

    def step(prev, day):
        return build(day) if day.day == 1 else metric_arrays.month_to_date_step(prev, per_day(day, day), key, list(measures), day)

    return PeriodicTable(name, build, step, span=span)


def tables(events: DataFrame, devices: DataFrame) -> list[tuple[PeriodicTable, Column]]:
    """The stored tables, each with the condition that a row's key was active on the row's date."""

    def days_of(key):
        return lambda since, until: activity.active_days(events, key, "event_time", since, until)

    user_hits = {"site_hits": F.count(F.lit(1))}
    host_hits = {"hits": F.count(F.lit(1)), "unique_visitors": F.countDistinct("user_id")}
    today = F.col("date")
    return [
        (_date_list_table("users_cumulated", "user_id", days_of("user_id"), "dates_active"), F.col("dates_active")[0] == today),
        (user_devices_table(events, devices), F.col("device_activity_datelist")[0] == today),
        (
            _date_list_table("hosts_cumulated", "host", days_of("host"), "host_activity_datelist"),
            F.col("host_activity_datelist")[0] == today,
        ),
        (_growth_table(events), F.col("last_active_date") == today),
        (_month_array_table("array_metrics", "user_id", user_hits, events), F.element_at("site_hits", -1) > 0),
        (_month_array_table("host_activity_reduced", "host", host_hits, events), F.element_at("hits", -1) > 0),
    ]


def run(spark: SparkSession, events: DataFrame, devices: DataFrame, root: str, first: dt.date, last: dt.date) -> None:
    """Advance all tables under ``root`` to ``last`` and report every day written."""
    for table, active in tables(events, devices):
        written = catch_up(spark, root, table, first, last, next_day)
        if written:
            stored = spark.read.parquet(f"{root}/{table.name}").where(F.col("date").between(written[0], last))
            counts = stored.groupBy("date").agg(F.count(F.lit(1)).alias("num_rows"), F.count_if(active).alias("num_active"))
            days = spark.range(1).select(F.explode(F.sequence(F.lit(written[0]), F.lit(last))).alias("date"))
            report = days.join(counts, "date", "left").fillna(0).withColumn("table_name", F.lit(table.name))
            overwrite_partitions(report.coalesce(1), f"{root}/{REPORT}", ["table_name", "date"])


def run_report(spark: SparkSession, root: str) -> DataFrame:
    """Stored and active keys for every table and day written so far."""
    return spark.read.parquet(f"{root}/{REPORT}").select("table_name", "date", "num_rows", "num_active")


def chain_user_devices(
    spark: SparkSession, events: DataFrame, devices: DataFrame, root: str, first: dt.date, last: dt.date
) -> DataFrame:
    """Write the per-device date lists of every day of a range, each from the day before, and return them.

    Only events of the range count.  The last day is compared with its one-pass
    build; any difference is an error.
    """
    table = user_devices_table(events, devices, since=first)
    catch_up(spark, root, table, first, last, next_day)
    stored = spark.read.parquet(f"{root}/{table.name}")
    columns = [*DEVICE_KEYS, "device_activity_datelist", "date"]
    chained, built = stored.where(F.col("date") == F.lit(last)).select(columns), table.build(last).select(columns)
    sides = chained.withColumn("n", F.lit(1)).unionByName(built.withColumn("n", F.lit(-1)))
    if not sides.groupBy(columns).agg(F.sum("n").alias("n")).where("n <> 0").isEmpty():
        raise ValueError(f"{table.name}: the stored rows of {last} differ from a rebuild from the log")
    return stored.select(columns)


def main(argv=None) -> None:
    p = argparse.ArgumentParser(description=__doc__)
    p.add_argument("--events", required=True)
    p.add_argument("--devices", required=True)
    p.add_argument("--root", required=True, help="folder of the stored tables")
    p.add_argument("--day", required=True, type=dt.date.fromisoformat)
    p.add_argument("--first", type=dt.date.fromisoformat, help="first day of tables that do not exist yet")
    a = p.parse_args(argv)
    spark = job_session("web_tables")
    run(spark, spark.read.parquet(a.events), spark.read.parquet(a.devices), a.root, a.first or a.day, a.day)


if __name__ == "__main__":
    main()
