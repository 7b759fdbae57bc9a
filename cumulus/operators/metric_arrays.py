"""Reduced facts: month-to-date arrays with one slot per day.

Arrays are written by position (slot i is day i of the month), never by blind
appending, so a rerun of a day or a skipped day leaves every array aligned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.operators.activity import as_date, time_range_filter
from cumulus.functions.dates import month_start, utc_date


def daily_counts(events: DataFrame, key: str = "user_id", ts: str = "event_time", since=None, until=None) -> DataFrame:
    """Events per (key, UTC date); repeats count each, NULL keys and times are skipped."""
    return (
        events.where(F.col(key).isNotNull() & time_range_filter(ts, since, until))
        .groupBy(key, utc_date(ts).alias("day"))
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def month_arrays(counts: DataFrame, key: str, as_of, element_type: str = "float") -> DataFrame:
    """Month-to-date arrays as of a day from daily counts, in one pass.

    Slot i holds the count of day i of ``as_of``'s month (0 when idle); one row
    per key with a count in the month up to ``as_of``.  Also returns the first
    day with a count.
    """
    as_of = as_date(as_of)
    first = as_of.replace(day=1)
    n = as_of.day
    m = counts.where((F.col("day") >= F.lit(first)) & (F.col("day") <= F.lit(as_of)))
    per = m.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct(F.dayofmonth("day").alias("k"), F.col("hits").alias("v")))).alias("by_day"),
        F.min("day").alias("first_found_date"),
    )
    arr = F.transform(
        F.sequence(F.lit(1), F.lit(n)),
        lambda i: F.coalesce(F.col("by_day")[i], F.lit(0)).cast(element_type),
    )
    return per.select(key, arr.alias("metric_array"), F.lit(first).alias("month_start"), "first_found_date")


def metric_array_seed(counts_of_day: DataFrame, key: str, day, metric: str = "site_hits") -> DataFrame:
    """Day-of-month minus one zeros, then the day's count, for keys active on ``day``."""
    day = as_date(day)
    return counts_of_day.where(F.col("day") == F.lit(day)).select(
        key,
        F.lit(day.replace(day=1)).alias("month_start"),
        F.lit(metric).alias("metric_name"),
        F.concat(
            F.array_repeat(F.lit(0.0).cast("float"), day.day - 1),
            F.array(F.col("hits").cast("float")),
        ).alias("metric_array"),
    )


def metric_array_step(prev: DataFrame, counts_of_day: DataFrame, key: str, day, metric: str = "site_hits") -> DataFrame:
    """Write ``day``'s counts into the month arrays at the day's position.

    ``prev`` holds (key, month_start, metric_name, metric_array).  Rows of other
    months or metrics pass through untouched.  For the day's month and metric,
    the arrays become exactly ``day`` slots long: earlier slots come from the
    stored array (0 where missing), the day's slot from today's count (0 when
    idle).  Reruns and skipped days therefore leave arrays aligned.
    """
    day = as_date(day)
    ms = day.replace(day=1)
    n = day.day
    this = (F.col("month_start") == F.lit(ms)) & (F.col("metric_name") == F.lit(metric))
    keep = prev.where(~this)
    cur = prev.where(this).select(key, "metric_array")
    today = counts_of_day.where(F.col("day") == F.lit(day)).select(key, F.col("hits").cast("float").alias("today"))
    j = cur.join(today, key, "full")
    arr = F.transform(
        F.sequence(F.lit(1), F.lit(n)),
        lambda i: F.when(i == F.lit(n), F.coalesce(F.col("today"), F.lit(0.0).cast("float"))).otherwise(
            F.coalesce(F.try_element_at(F.col("metric_array"), i), F.lit(0.0).cast("float"))
        ),
    )
    upd = j.select(key, F.lit(ms).alias("month_start"), F.lit(metric).alias("metric_name"), arr.alias("metric_array"))
    return keep.select(key, "month_start", "metric_name", "metric_array").unionByName(upd)


def month_to_date(daily: DataFrame, key: str, measures, as_of, since=None) -> DataFrame:
    """Per key, one array for each of ``measures`` with a slot for every day of the month up to ``as_of``.

    ``daily`` holds one row per key and ``day`` of that month up to ``as_of``; idle days
    are 0.  With ``since``, an earlier day of the month, there are rows as of every
    day from then on, for the keys seen by that day.
    """
    as_of = as_date(as_of)
    since = as_of if since is None else as_date(since)
    slots = F.sequence(F.lit(1), F.dayofmonth("date"))
    entry = F.struct(F.dayofmonth("day").alias("k"), F.struct(*measures).alias("v"))
    per = daily.groupBy(key).agg(F.map_from_entries(F.collect_list(entry)).alias("by_day"), F.min("day").alias("seen"))
    rows = per.select(key, "by_day", F.explode(F.sequence(F.greatest("seen", F.lit(since)), F.lit(as_of))).alias("date"))

    def array_of(m):
        return F.transform(slots, lambda i: F.coalesce(F.col("by_day")[i][m], F.lit(0)).cast("bigint"))

    return rows.select(key, *[array_of(m).alias(m) for m in measures], "date")


def month_to_date_step(prev: DataFrame, today: DataFrame, key: str, measures, day) -> DataFrame:
    """Advance :func:`month_to_date` arrays from the day before; ``today`` holds the day's measures."""
    day = as_date(day)
    now = today.select(key, *[F.col(m).alias(f"now_{m}") for m in measures])
    idle = F.array_repeat(F.lit(0).cast("bigint"), day.day - 1)

    def grown(m):
        return F.array_append(F.coalesce(F.col(m), idle), F.coalesce(F.col(f"now_{m}"), F.lit(0)).cast("bigint"))

    return prev.select(key, *measures).join(now, key, "full").select(
        key, *[grown(m).alias(m) for m in measures], F.lit(day).alias("date")
    )


def metric_array_rollup(arrays: DataFrame, group_cols=("metric_name", "month_start")) -> DataFrame:
    """Sum arrays by position across keys and emit one value per metric and date.

    Arrays of any length are summed; position p of a month's array is the
    date ``month_start + p``.  The sum is a partial aggregate, so each task
    pre-sums its arrays before the shuffle.
    """
    g = list(group_cols)
    exploded = arrays.select(*g, F.posexplode("metric_array").alias("pos", "v"))
    return exploded.groupBy(*g, "pos").agg(F.sum("v").cast("double").alias("value")).select(
        "metric_name",
        F.date_add("month_start", F.col("pos").cast("int")).alias("metric_date"),
        "value",
    )


def array_length_audit(arrays: DataFrame, col: str = "metric_array") -> DataFrame:
    """Number of stored arrays per length; an aligned month has a single row."""
    return arrays.groupBy(F.size(col).cast("int").alias("array_length")).agg(F.count(F.lit(1)).alias("num_rows"))
