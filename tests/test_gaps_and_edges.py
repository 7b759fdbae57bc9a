"""Skipped days in the table jobs, malformed messages, and very active users in funnels."""

import datetime as dt
import os
import time

import pytest

from cumulus.jobs import daily_aggregate, users_cumulated
from cumulus.operators.funnels import later_same_day_counts

D = dt.date


def lists(table, columns):
    return sorted(tuple(map(repr, r)) for r in table.select(*columns).collect())


def test_date_lists_keep_history_over_skipped_days(spark, sf001, scratch):
    events = f"{sf001}/web_events.parquet"
    daily, gap = (os.path.join(scratch, n) for n in ("daily", "gap"))
    for day in range(3, 8):
        users_cumulated.run_day(spark, events, daily, D(2025, 1, day))
    for day in (3, 7):
        users_cumulated.run_day(spark, events, gap, D(2025, 1, day))
    columns = ["user_id", "dates_active", "date"]
    assert lists(spark.read.parquet(daily), columns) == lists(spark.read.parquet(gap), columns)


def test_metric_arrays_count_skipped_days(spark, sf001, scratch):
    events = f"{sf001}/web_events.parquet"
    daily, gap = (os.path.join(scratch, n) for n in ("daily", "gap"))
    for day in range(1, 7):
        daily_aggregate.run_day(spark, events, daily, D(2025, 1, day), step=True)
    for day in (3, 6):
        daily_aggregate.run_day(spark, events, gap, D(2025, 1, day), step=True)
    columns = ["user_id", "metric_array"]
    stored = lists(spark.read.parquet(gap), columns)
    assert stored == lists(spark.read.parquet(daily), columns)
    assert any(float(x) for _, a in stored for x in a.strip("[]").split(",")[:2])


def test_a_stored_table_without_its_columns_is_an_error(spark, sf001, scratch):
    table = os.path.join(scratch, "wrong")
    spark.range(3).write.parquet(table)
    with pytest.raises(Exception, match="date"):
        users_cumulated.run_day(spark, f"{sf001}/web_events.parquet", table, D(2025, 1, 3))


def test_later_events_of_a_crowded_minute_are_counted_in_one_pass(spark):
    n = 100_000
    events = spark.range(n).selectExpr(
        "1L as user_id", "if(id % 2 = 0, '/login', '/page') as url", "timestamp_micros(1735689600000000 + id * 500) as event_time"
    )
    started = time.monotonic()
    counted = later_same_day_counts(events, goal="/login").selectExpr("sum(later) as later", "sum(later_goals) as goals").first()
    assert counted["later"] == n * (n - 1) // 2
    assert counted["goals"] == sum(k // 2 for k in range(n))
    assert time.monotonic() - started < 60
