"""Activity date lists, bitmasks and reduced monthly facts from an event log.

The unit of work is the *active day*: one row per (entity, UTC date) with at
least one event.  Reducing the log to active days first collapses repeats and
hot entities (a monitoring user with millions of hits is at most one row per
day) before any per-entity array is built, so arrays are bounded by the number
of days, never by the number of events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.functions.dates import epoch_seconds, month_start, utc_date
from cumulus.sources.sinks import overwrite_partitions


def utc_midnight(d: dt.date) -> dt.datetime:
    """Midnight UTC of a date, as an aware datetime usable as a timestamp literal."""
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def time_range_filter(ts: str, since=None, until=None) -> Column:
    """Half-open instant range covering UTC dates ``since`` to ``until`` inclusive.

    Stated on the raw timestamp so that Parquet min/max statistics can skip
    row groups; a filter on a derived date could not be pushed to the scan.
    """
    cond = F.col(ts).isNotNull()
    if since is not None:
        cond = cond & (F.col(ts) >= F.lit(utc_midnight(as_date(since))))
    if until is not None:
        cond = cond & (F.col(ts) < F.lit(utc_midnight(as_date(until) + dt.timedelta(days=1))))
    return cond


def active_days(
    events: DataFrame,
    key: str = "user_id",
    ts: str = "event_time",
    since=None,
    until=None,
    date_col: str = "active_date",
) -> DataFrame:
    """Distinct (key, UTC date) pairs with an event; NULL keys and times are ignored."""
    return (
        events.where(F.col(key).isNotNull() & time_range_filter(ts, since, until))
        .select(key, utc_date(ts).alias(date_col))
        .distinct()
    )


def datelist_snapshot(
    days: DataFrame,
    keys,
    as_of,
    newest_first: bool = True,
    list_col: str = "dates_active",
    date_col: str = "active_date",
    out_date_col: str = "date",
) -> DataFrame:
    """Per key, the distinct active dates up to ``as_of`` and the as-of date.

    This is the one-shot form of the daily cumulative table; it equals chaining
    :func:`datelist_step` from the first day.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    as_of = as_date(as_of)
    return (
        days.where(F.col(date_col) <= F.lit(as_of))
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_set(date_col), asc=not newest_first).alias(list_col))
        .withColumn(out_date_col, F.lit(as_of))
    )


def datelist_snapshots(days: DataFrame, keys, first, last, list_col: str = "dates_active", date_col: str = "active_date") -> DataFrame:
    """:func:`datelist_snapshot`, newest dates first, of every day from ``first`` to ``last``.

    The dates of a key are collected once; each day's list is the part of them up to that day.
    """
    per = datelist_snapshot(days, keys, last, list_col="_all", date_col=date_col)
    since = F.greatest(F.element_at("_all", -1), F.lit(as_date(first)))
    rows = per.withColumn("date", F.explode(F.sequence(since, F.lit(as_date(last)))))
    keys = [keys] if isinstance(keys, str) else list(keys)
    return rows.select(*keys, F.filter("_all", lambda x: x <= F.col("date")).alias(list_col), "date")


def full_merge(prev: DataFrame, cur: DataFrame, keys) -> DataFrame:
    """Full outer join of two periods on ``keys`` with NULL equal to NULL, keys coalesced.

    Key columns may be NULL (a device without a browser type); a plain
    ``USING`` join would never merge such rows across periods.  A key of one
    column is never NULL in an activity table, so there the plain join serves,
    which keeps the partitioning of both sides.
    """
    if len(keys) == 1:
        return prev.join(cur, list(keys), "full")
    p, c = prev.alias("_p"), cur.alias("_c")
    cond = None
    for k in keys:
        e = F.col(f"_p.{k}").eqNullSafe(F.col(f"_c.{k}"))
        cond = e if cond is None else cond & e
    j = p.join(c, cond, "full")
    return j.select(
        *[F.coalesce(F.col(f"_p.{k}"), F.col(f"_c.{k}")).alias(k) for k in keys],
        *[F.col(f"_p.{x}") for x in prev.columns if x not in keys],
        *[F.col(f"_c.{x}") for x in cur.columns if x not in keys],
    )


def datelist_step(
    prev: DataFrame,
    today_keys: DataFrame,
    keys,
    day,
    newest_first: bool = True,
    list_col: str = "dates_active",
    out_date_col: str = "date",
) -> DataFrame:
    """Advance a cumulative date list by one day.

    ``prev`` holds the lists as of the day before; ``today_keys`` the keys active
    on ``day`` (repeats allowed).  Active keys get ``day`` added (in front when
    newest first, at the end with set semantics otherwise); idle keys carry their
    list forward; new keys start a list.  Adding a day already present is a
    no-op, so a rerun does not grow the list.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    day = as_date(day)
    today = today_keys.select(*keys).distinct().withColumn("_active", F.lit(True))
    j = full_merge(prev.select(*keys, list_col), today, keys)
    cur = F.coalesce(F.col(list_col), F.array().cast("array<date>"))
    d = F.lit(day)
    if newest_first:
        grown = F.when(F.array_contains(cur, d), cur).otherwise(F.concat(F.array(d), cur))
    else:
        grown = F.array_union(cur, F.array(d))
    return j.select(
        *keys,
        F.when(F.col("_active").isNotNull(), grown).otherwise(F.col(list_col)).alias(list_col),
        F.lit(day).alias(out_date_col),
    )


def datelist_to_epoch(list_col: str) -> Column:
    """Each date of a list as epoch seconds, in order; a NULL list gives []."""
    return F.coalesce(
        F.transform(F.col(list_col), lambda d: epoch_seconds(d)),
        F.array().cast("array<bigint>"),
    )


# Bit masks over a 32-bit activity word whose leftmost bit is the newest day.
DAILY_MASK = 0x80000000
WEEKLY_MASK = 0xFE000000
LOW_32_BITS = 0xFFFFFFFF


def datelist_bitmask(
    days: DataFrame,
    key: str,
    as_of,
    literal: bool = False,
    date_col: str = "active_date",
) -> DataFrame:
    """Pack the last 31 days of activity into 32 bits, newest day leftmost.

    Bit ``31 - age`` is set for an active day of age 0..30 (age = as_of - day).
    ``literal=True`` reproduces the original weighting ``2^(32 - age)`` truncated
    to 32 bits, where the as-of day falls off and bit 31 means yesterday.

    The word is an OR of bits, so repeated days do not matter and the fold is a
    plain aggregate with map-side combining; no calendar cross join is needed.
    Every key active on some day up to ``as_of`` gets a row (0 when idle lately).
    """
    as_of = as_date(as_of)
    age = F.datediff(F.lit(as_of), F.col(date_col))
    shift = (F.lit(32) if literal else F.lit(31)) - age
    bit = F.when((age >= 0) & (age <= 30), F.pow(F.lit(2), shift).cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    word = F.bit_or(bit).bitwiseAND(F.lit(LOW_32_BITS))
    return (
        days.where(F.col(date_col) <= F.lit(as_of))
        .groupBy(key)
        .agg(word.alias("datelist_int"))
        .select(
            key,
            "datelist_int",
            F.lpad(F.bin("datelist_int"), 32, "0").alias("bits"),
            (F.col("datelist_int") != 0).alias("monthly_active"),
            (F.col("datelist_int").bitwiseAND(F.lit(WEEKLY_MASK)) != 0).alias("weekly_active"),
            (F.col("datelist_int").bitwiseAND(F.lit(DAILY_MASK)) != 0).alias("daily_active"),
            F.lit(as_of).alias("date"),
        )
    )


def datelist_backfill(events: DataFrame, key: str = "host", ts: str = "event_time") -> DataFrame:
    """Per key, every UTC date with an event (ascending) and the latest one."""
    days = active_days(events, key, ts)
    return days.groupBy(key).agg(
        F.sort_array(F.collect_set("active_date")).alias("activity_datelist"),
        F.max("active_date").alias("date"),
    )


def monthly_reduced(
    events: DataFrame,
    key: str = "host",
    visitor: str = "user_id",
    ts: str = "event_time",
) -> DataFrame:
    """Per (month, key): hits by known visitors and the ascending set of visitors.

    Anonymous hits (NULL visitor) are not counted and not listed.  The visitor
    set is reduced to distinct (month, key, visitor) rows before it is
    collected, so repeated hits of a heavy visitor cost one row.
    """
    known = events.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    per_visitor = known.groupBy(month_start(utc_date(ts)).alias("month"), key, visitor).agg(F.count(visitor).alias("hits"))
    return per_visitor.groupBy("month", key).agg(
        F.sum("hits").alias("hit_array"), F.sort_array(F.collect_list(visitor)).alias("unique_visitors")
    )


# log2 of the sketch's register count: 2^14 registers give about 0.8% relative
# standard error, so a 5% error bound holds with a wide margin.
SKETCH_LG_K = 14


def distinct_sketches(df: DataFrame, group_cols, value: str, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Mergeable HyperLogLog sketches of distinct ``value`` per group.

    Sketches of parts of a log merge (:func:`merge_sketches`) into the sketch
    of the whole, so daily sketches roll up to months without rescanning.
    """
    return df.groupBy(*group_cols).agg(F.hll_sketch_agg(value, lg_k).alias("sketch"))


def merge_sketches(sketches: DataFrame, group_cols) -> DataFrame:
    """Union sketches per group."""
    return sketches.groupBy(*group_cols).agg(F.hll_union_agg("sketch").alias("sketch"))


def sketch_estimate(col: str = "sketch") -> Column:
    return F.hll_sketch_estimate(col).cast("double")


def write_daily_sketches(events: DataFrame, path: str, key: str = "host", visitor: str = "user_id", ts: str = "event_time") -> None:
    """Store one sketch of known visitors and the exact hits per key and UTC day, replacing the days in ``events``."""
    known = events.where(F.col(key).isNotNull() & F.col(ts).isNotNull() & F.col(visitor).isNotNull())
    daily = known.groupBy(utc_date(ts).alias("date"), key).agg(
        F.hll_sketch_agg(visitor, SKETCH_LG_K).alias("sketch"), F.count(F.lit(1)).alias("num_hits")
    )
    overwrite_partitions(daily.repartition("date"), path, ["date"])


def sketch_rollup(daily: DataFrame, key: str = "host") -> DataFrame:
    """Estimated visitors and hits by day and by month, both from stored daily sketches."""
    days = daily.select(F.lit("day").alias("grain"), F.col("date").alias("period_start"), key, "sketch", "num_hits")
    months = (
        daily.groupBy(month_start("date").alias("period_start"), key)
        .agg(F.hll_union_agg("sketch").alias("sketch"), F.sum("num_hits").alias("num_hits"))
        .select(F.lit("month").alias("grain"), "period_start", key, "sketch", "num_hits")
    )
    return days.unionByName(months).select(
        "grain", "period_start", key, sketch_estimate().alias("approx_visitors"), "num_hits"
    )


def approx_monthly_visitors(events: DataFrame, key: str = "host", visitor: str = "user_id", ts: str = "event_time") -> DataFrame:
    """Estimated distinct known visitors and exact known hits per (month, key)."""
    base = events.where(F.col(key).isNotNull() & F.col(ts).isNotNull() & F.col(visitor).isNotNull()).select(
        month_start(utc_date(ts)).alias("month"), key, visitor
    )
    return base.groupBy("month", key).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(visitor, SKETCH_LG_K)).cast("double").alias("approx_visitors"),
        F.count(F.lit(1)).alias("num_hits"),
    )


def approx_daily_active(events: DataFrame, key: str = "user_id", ts: str = "event_time") -> DataFrame:
    """Estimated distinct active keys per UTC date."""
    base = events.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(utc_date(ts).alias("date"), key)
    return base.groupBy("date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(key, SKETCH_LG_K)).cast("double").alias("approx_users")
    )


def date_bounds(events: DataFrame, ts: str = "event_time") -> DataFrame:
    """Earliest and latest UTC date of the log and the number of days between, inclusive."""
    b = events.where(F.col(ts).isNotNull()).agg(F.min(ts).alias("lo"), F.max(ts).alias("hi"))
    lo, hi = utc_date("lo"), utc_date("hi")
    return b.select(
        lo.alias("min_date"), hi.alias("max_date"), (F.datediff(hi, lo) + 1).cast("int").alias("num_days")
    )
