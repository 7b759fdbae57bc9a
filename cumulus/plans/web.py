"""Reports over the web event log (``web_events``) and device catalog (``devices``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.jobs import web_tables
from cumulus.operators import activity, dashboards, funnels, growth, metric_arrays
from cumulus.operators.activity import as_date
from cumulus.session import run_dir
from cumulus.sources.sinks import add_stored_column, insert_into_stored, read_replaced, replace_table
from cumulus.sources.tables import read_table

# Last day covered by the event log; growth states are reported up to it.
LOG_END = dt.date(2025, 2, 28)
USER = "user_id"


def _events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "web_events")


def _user_days(spark: SparkSession, base: str, since=None, until=None) -> DataFrame:
    return activity.active_days(_events(spark, base), USER, "event_time", since, until)


def _device_days(spark: SparkSession, base: str, until=None, unknown: str | None = None) -> DataFrame:
    """Distinct (user, device, browser, UTC date) for events on catalogued devices."""
    return web_tables.device_days(_events(spark, base), read_table(spark, base, "devices"), None, until, unknown)


# ---------------------------------------------------------------- date lists


def users_cumulated_daily(spark: SparkSession, base: str, day="2025-01-31") -> DataFrame:
    """Each user's active dates up to ``day``, newest first: day-1's table advanced by day's events."""
    day = as_date(day)
    days = _user_days(spark, base, until=day)
    prev = activity.datelist_snapshot(days, USER, day - dt.timedelta(days=1), newest_first=True)
    today = days.where(F.col("active_date") == F.lit(day)).select(USER)
    return activity.datelist_step(prev, today, USER, day, newest_first=True)


def users_cumulated_job_rows(spark: SparkSession, base: str, day="2025-01-31") -> DataFrame:
    """The batch job's rows for ``day``: active dates oldest first, each day once."""
    day = as_date(day)
    days = _user_days(spark, base, until=day)
    prev = activity.datelist_snapshot(days, USER, day - dt.timedelta(days=1), newest_first=False)
    today = days.where(F.col("active_date") == F.lit(day)).select(USER)
    return activity.datelist_step(prev, today, USER, day, newest_first=False)


DEVICE_KEYS = web_tables.DEVICE_KEYS


def user_devices_cumulated(spark: SparkSession, base: str, day="2025-01-31") -> DataFrame:
    """Per (user, device, browser) the active dates up to ``day``, newest first, upserted daily."""
    day = as_date(day)
    days = _device_days(spark, base, until=day)
    prev = activity.datelist_snapshot(
        days, DEVICE_KEYS, day - dt.timedelta(days=1), list_col="device_activity_datelist"
    )
    today = days.where(F.col("active_date") == F.lit(day)).select(*DEVICE_KEYS)
    return activity.datelist_step(prev, today, DEVICE_KEYS, day, list_col="device_activity_datelist")


def user_devices_datelist_epoch(spark: SparkSession, base: str, day="2025-01-31", root: str | None = None) -> DataFrame:
    """The stored per-device date lists after a parallel list of epoch seconds was added to the table."""
    path = f"{root or run_dir(spark, 'user_devices')}/user_devices_cumulated"
    replace_table(user_devices_cumulated(spark, base, day), path)
    add_stored_column(spark, path, "datelist_int", activity.datelist_to_epoch("device_activity_datelist"))
    return read_replaced(spark, path)


def user_devices_insert_ignore(spark: SparkSession, base: str, day="2025-01-31", root: str | None = None) -> DataFrame:
    """The stored day-before table after day ``day``'s per-device lists were inserted; stored rows win."""
    path = f"{root or run_dir(spark, 'user_devices')}/user_devices_cumulated"
    day = as_date(day)
    days = _device_days(spark, base, until=day)
    stored = activity.datelist_snapshot(
        days, DEVICE_KEYS, day - dt.timedelta(days=1), list_col="device_activity_datelist"
    )
    new = activity.datelist_snapshot(days, DEVICE_KEYS, day, list_col="device_activity_datelist")
    replace_table(stored, path)
    insert_into_stored(spark, path, new, DEVICE_KEYS)
    return read_replaced(spark, path)


def user_browser_datelist_map(spark: SparkSession, base: str) -> DataFrame:
    """One row per user: map from browser type to the user's active dates, ascending."""
    days = _device_days(spark, base, unknown="unknown")
    per = days.groupBy(USER, "browser_type").agg(F.sort_array(F.collect_set("active_date")).alias("dates"))
    return per.groupBy(USER).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("browser_type", "dates")))).alias("browser_dates")
    )


def hosts_cumulated_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Per host, every UTC date with traffic (ascending) and the latest one."""
    return activity.datelist_backfill(_events(spark, base), "host", "event_time").withColumnRenamed(
        "activity_datelist", "host_activity_datelist"
    )


def users_cumulated_range_backfill(spark: SparkSession, base: str, start="2025-01-01", end="2025-02-28") -> DataFrame:
    """The daily user date-list table for every day from ``start`` to ``end``, in one plan.

    Row (user, d) lists the user's active days from ``start`` to d, newest
    first.  It equals chaining the daily step from ``start``; the job form
    (:func:`cumulus.jobs.users_cumulated.backfill`) writes day by day.
    """
    start, end = as_date(start), as_date(end)
    days = _user_days(spark, base, since=start, until=end)
    per = days.groupBy(USER).agg(F.array_sort(F.collect_set("active_date")).alias("_all"))
    rows = per.select(USER, "_all", F.explode(F.sequence(F.col("_all")[0], F.lit(end))).alias("date"))
    return rows.select(
        USER,
        F.reverse(F.filter("_all", lambda x: x <= F.col("date"))).alias("dates_active"),
        "date",
    )


def web_tables_catch_up(spark: SparkSession, base: str, stored="2025-01-29", day="2025-02-02") -> DataFrame:
    """Advance six activity tables, built as of ``stored``, to ``day``; rows and active keys of each day after it."""
    stored, day = as_date(stored), as_date(day)
    events, devices = _events(spark, base), read_table(spark, base, "devices")
    root = run_dir(spark, "web_tables")
    web_tables.run(spark, events, devices, root, stored, stored)
    web_tables.run(spark, events, devices, root, stored, day)
    return web_tables.run_report(spark, root).where(F.col("date") > F.lit(stored))


def user_devices_step_chain(spark: SparkSession, base: str, start="2025-01-01", end="2025-02-28") -> DataFrame:
    """The per-device date lists of every day of a range, each written from the stored day before."""
    root = run_dir(spark, "user_devices_chain")
    devices = read_table(spark, base, "devices")
    return web_tables.chain_user_devices(spark, _events(spark, base), devices, root, as_date(start), as_date(end))


def host_visitor_sketches(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct visitors and exact hits per host, by day and, merged from the stored days, by month."""
    path = run_dir(spark, "host_visitor_sketches")
    activity.write_daily_sketches(_events(spark, base), path, "host", USER)
    return activity.sketch_rollup(spark.read.parquet(path), "host")


# ---------------------------------------------------------------- bitmasks


def user_datelist_bitmask(spark: SparkSession, base: str, day="2025-01-31") -> DataFrame:
    """Last 31 days of activity as 32 bits, newest leftmost, with activity flags."""
    return activity.datelist_bitmask(_user_days(spark, base, until=day), USER, day)


def user_datelist_bitmask_literal(spark: SparkSession, base: str, day="2025-01-31") -> DataFrame:
    """The bitmask with the original weights, where the as-of day falls off."""
    return activity.datelist_bitmask(_user_days(spark, base, until=day), USER, day, literal=True)


# ---------------------------------------------------------------- reduced facts


def host_activity_reduced_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Per (month, host): hits by known users and the ascending set of visitors."""
    return activity.monthly_reduced(_events(spark, base), "host", USER, "event_time")


def events_date_bounds(spark: SparkSession, base: str) -> DataFrame:
    """First and last UTC date of the log and the number of days, to size a backfill."""
    return activity.date_bounds(_events(spark, base))


def host_monthly_visitors_approx(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct known visitors per (month, host), from mergeable sketches."""
    return activity.approx_monthly_visitors(_events(spark, base), "host", USER, "event_time")


def daily_active_users_approx(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct active users per UTC date."""
    return activity.approx_daily_active(_events(spark, base), USER, "event_time")


# ---------------------------------------------------------------- metric arrays


def _hit_counts(spark: SparkSession, base: str, since, until) -> DataFrame:
    return metric_arrays.daily_counts(_events(spark, base), USER, "event_time", since, until)


def _month_site_hits(spark: SparkSession, base: str, day) -> DataFrame:
    day = as_date(day)
    counts = _hit_counts(spark, base, day.replace(day=1), day)
    return metric_arrays.month_arrays(counts, USER, day).select(
        USER, "month_start", F.lit("site_hits").alias("metric_name"), "metric_array"
    )


def array_metrics_daily_step(spark: SparkSession, base: str, day="2025-01-31") -> DataFrame:
    """Month-to-date daily hit arrays as of ``day``: the stored day-before arrays with day's slot written."""
    day = as_date(day)
    counts = _hit_counts(spark, base, day.replace(day=1), day)
    if day.day > 1:
        prev = metric_arrays.month_arrays(counts, USER, day - dt.timedelta(days=1)).select(
            USER, "month_start", F.lit("site_hits").alias("metric_name"), "metric_array"
        )
    else:
        prev = counts.limit(0).select(
            USER,
            F.lit(None).cast("date").alias("month_start"),
            F.lit(None).cast("string").alias("metric_name"),
            F.lit(None).cast("array<float>").alias("metric_array"),
        )
    return metric_arrays.metric_array_step(prev, counts, USER, day)


def daily_aggregate_job_rows(spark: SparkSession, base: str, day="2025-01-03") -> DataFrame:
    """The seeding job's rows: (day of month - 1) zeros then the day's hits, per user."""
    day = as_date(day)
    counts = _hit_counts(spark, base, day, day)
    return metric_arrays.metric_array_seed(counts, USER, day)


def array_metrics_rollup(spark: SparkSession, base: str, day="2025-01-31") -> DataFrame:
    """Total hits per metric and day, summed back out of the month's arrays."""
    return metric_arrays.metric_array_rollup(_month_site_hits(spark, base, day))


def array_length_audit(spark: SparkSession, base: str, day="2025-01-31") -> DataFrame:
    """Stored month arrays per length; one row when aligned."""
    return metric_arrays.array_length_audit(_month_site_hits(spark, base, day))


def monthly_user_site_hits_backfill(spark: SparkSession, base: str, day="2025-02-28") -> DataFrame:
    """Month-to-date daily hit array of every user in one pass, with the first hit date."""
    day = as_date(day)
    counts = _hit_counts(spark, base, day.replace(day=1), day)
    arr = metric_arrays.month_arrays(counts, USER, day, element_type="bigint")
    return arr.select(
        USER, F.col("metric_array").alias("hit_array"), "month_start", "first_found_date", F.lit(day).alias("date_partition")
    )


# ---------------------------------------------------------------- growth and retention


def users_growth_accounting(spark: SparkSession, base: str, end=LOG_END) -> DataFrame:
    """Daily and weekly growth state of every user on every day up to ``end``."""
    return growth.growth_backfill(_user_days(spark, base, until=end), USER, end)


def users_growth_accounting_literal(spark: SparkSession, base: str, end=LOG_END) -> DataFrame:
    """Growth states with the original weekly labelling (weekly Churned never occurs)."""
    return growth.growth_backfill(_user_days(spark, base, until=end), USER, end, literal=True)


def growth_state_counts(spark: SparkSession, base: str, end=LOG_END) -> DataFrame:
    """Users per (date, daily growth state)."""
    return growth.state_counts(_user_days(spark, base, until=end), USER, end)


def users_dormant_since(spark: SparkSession, base: str, as_of=LOG_END, last_active="2025-02-01") -> DataFrame:
    """Users whose last activity up to ``as_of`` fell on ``last_active``."""
    return growth.dormant_since(_user_days(spark, base, until=as_of), USER, as_of, last_active)


def cohort_retention(spark: SparkSession, base: str, cohort="2025-01-01", end=LOG_END) -> DataFrame:
    """Cohort size and active share per day for users first seen on ``cohort``."""
    return growth.cohort_retention(_user_days(spark, base, until=end), USER, cohort, end)


def retention_curve(spark: SparkSession, base: str, end=LOG_END) -> DataFrame:
    """Active share by days since first activity, over all cohorts."""
    return growth.retention_curve(_user_days(spark, base, until=end), USER, end)


# ---------------------------------------------------------------- funnels


def funnel_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Share of sign-ups followed by a login later the same day."""
    return funnels.funnel_conversion(_events(spark, base))


def funnel_by_page(spark: SparkSession, base: str, min_hits: int = 500) -> DataFrame:
    """Per page: later same-day visits, how many are the login goal, by how many users."""
    return funnels.funnel_by_page(_events(spark, base), min_hits=min_hits)


# ---------------------------------------------------------------- dashboards


def device_types(devices: DataFrame) -> DataFrame:
    """One catalog row per device id: smallest browser, then device, then OS type (NULL last)."""
    key = F.struct(
        F.col("browser_type").isNull(), F.col("browser_type"),
        F.col("device_type").isNull(), F.col("device_type"),
        F.col("os_type").isNull(), F.col("os_type"),
    )
    best = F.min(F.struct(key.alias("k"), F.struct("browser_type", "device_type", "os_type").alias("v")))
    return (
        devices.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(best.alias("b"))
        .select("device_id", "b.v.browser_type", "b.v.device_type", "b.v.os_type")
    )


DEVICE_DASHBOARD_SETS = {
    "os_type__device_type__browser": ["os_type", "device_type", "browser_type"],
    "browser_type": ["browser_type"],
    "device_type": ["device_type"],
    "os_type": ["os_type"],
}


def device_hits_dashboard(spark: SparkSession, base: str) -> DataFrame:
    """Hits by OS, device type and browser together and each alone, labelled by grain."""
    per_device = _events(spark, base).groupBy("device_id").agg(F.count(F.lit(1)).alias("hits"))
    dev = device_types(read_table(spark, base, "devices"))
    joined = per_device.join(dev, "device_id").select(
        "hits",
        *[F.coalesce(c, F.lit("unknown")).alias(c) for c in ("os_type", "device_type", "browser_type")],
    )
    return dashboards.labelled_grouping_sets(
        joined,
        DEVICE_DASHBOARD_SETS,
        ["os_type", "device_type", "browser_type"],
        [F.sum("hits").alias("number_of_hits")],
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (registered as views of their names)
# stating what several reports return.  They use the direct join and
# expansion forms, so they check the rewrites above independently.

_UTC_DAYS = """
    d AS (SELECT DISTINCT user_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS d
          FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL)"""

USERS_CUMULATED_DAILY_SQL = f"""
WITH {_UTC_DAYS}
SELECT user_id, list_sort(list(d), 'DESC') AS dates_active, DATE '2025-01-31' AS date
FROM d WHERE d <= DATE '2025-01-31' GROUP BY user_id
"""

USERS_CUMULATED_JOB_SQL = f"""
WITH {_UTC_DAYS}
SELECT user_id, list_sort(list(d)) AS dates_active, DATE '2025-01-31' AS date
FROM d WHERE d <= DATE '2025-01-31' GROUP BY user_id
"""

USER_DEVICES_CUMULATED_SQL = """
WITH b AS (SELECT device_id, min(browser_type) AS browser_type FROM devices
           WHERE device_id IS NOT NULL GROUP BY device_id),
     d AS (SELECT DISTINCT e.user_id, e.device_id, b.browser_type,
                  CAST(e.event_time AT TIME ZONE 'UTC' AS DATE) AS d
           FROM web_events e JOIN b ON e.device_id = b.device_id
           WHERE e.user_id IS NOT NULL AND e.event_time IS NOT NULL)
SELECT user_id, device_id, browser_type, list_sort(list(d), 'DESC') AS device_activity_datelist,
       DATE '2025-01-31' AS date
FROM d WHERE d <= DATE '2025-01-31' GROUP BY user_id, device_id, browser_type
"""

HOSTS_CUMULATED_BACKFILL_SQL = """
WITH d AS (SELECT DISTINCT host, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS d
           FROM web_events WHERE host IS NOT NULL AND event_time IS NOT NULL)
SELECT host, list_sort(list(d)) AS host_activity_datelist, max(d) AS date FROM d GROUP BY host
"""

USER_DATELIST_BITMASK_SQL = f"""
WITH {_UTC_DAYS},
     cal AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-01-31', INTERVAL 1 DAY)) AS DATE) AS day),
     u AS (SELECT d.user_id,
                  sum(CASE WHEN cal.day IS NOT NULL
                           THEN CAST(pow(2, 31 - (DATE '2025-01-31' - d.d)) AS BIGINT) ELSE 0 END) AS m
           FROM d LEFT JOIN cal ON cal.day = d.d
           WHERE d.d <= DATE '2025-01-31' GROUP BY d.user_id)
SELECT user_id, m AS datelist_int, lpad(bin(m), 32, '0') AS bits, m <> 0 AS monthly_active,
       (m & 4261412864) <> 0 AS weekly_active, (m & 2147483648) <> 0 AS daily_active,
       DATE '2025-01-31' AS date
FROM u
"""

USER_DATELIST_BITMASK_LITERAL_SQL = f"""
WITH {_UTC_DAYS},
     cal AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-01-31', INTERVAL 1 DAY)) AS DATE) AS day),
     u AS (SELECT d.user_id,
                  CAST(sum(CASE WHEN cal.day IS NOT NULL
                                THEN CAST(pow(2, 32 - (DATE '2025-01-31' - d.d)) AS BIGINT) ELSE 0 END)
                       % 4294967296 AS BIGINT) AS m
           FROM d LEFT JOIN cal ON cal.day = d.d
           WHERE d.d <= DATE '2025-01-31' GROUP BY d.user_id)
SELECT user_id, m AS datelist_int, lpad(bin(m), 32, '0') AS bits, m <> 0 AS monthly_active,
       (m & 4261412864) <> 0 AS weekly_active, (m & 2147483648) <> 0 AS daily_active,
       DATE '2025-01-31' AS date
FROM u
"""

HOST_ACTIVITY_REDUCED_MONTHLY_SQL = """
SELECT CAST(date_trunc('month', event_time AT TIME ZONE 'UTC') AS DATE) AS month, host,
       count(user_id) AS hit_array,
       coalesce(list_sort(list(DISTINCT user_id) FILTER (WHERE user_id IS NOT NULL)), CAST([] AS BIGINT[]))
           AS unique_visitors
FROM web_events WHERE host IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
"""

EVENTS_DATE_BOUNDS_SQL = """
SELECT min(CAST(event_time AT TIME ZONE 'UTC' AS DATE)) AS min_date,
       max(CAST(event_time AT TIME ZONE 'UTC' AS DATE)) AS max_date,
       CAST(max(CAST(event_time AT TIME ZONE 'UTC' AS DATE)) - min(CAST(event_time AT TIME ZONE 'UTC' AS DATE)) + 1 AS INT)
           AS num_days
FROM web_events WHERE event_time IS NOT NULL
"""

_OBSERVED = f"""
WITH {_UTC_DAYS},
     f AS (SELECT user_id, min(d) AS f FROM d WHERE d <= DATE '2025-02-28' GROUP BY user_id),
     obs AS (SELECT user_id, f,
                    CAST(unnest(generate_series(f, DATE '2025-02-28', INTERVAL 1 DAY)) AS DATE) AS day FROM f)"""

RETENTION_CURVE_SQL = f"""
{_OBSERVED}
SELECT CAST(o.day - o.f AS INT) AS days_since_first, count(*) AS num_users, count(d.d) AS num_active,
       count(d.d) / count(*) AS pct_active
FROM obs o LEFT JOIN d ON d.user_id = o.user_id AND d.d = o.day GROUP BY 1
"""

COHORT_RETENTION_SQL = f"""
{_OBSERVED},
     c AS (SELECT user_id FROM f WHERE f = DATE '2025-01-01'),
     cal AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-02-28', INTERVAL 1 DAY)) AS DATE) AS date),
     s AS (SELECT count(*) AS n FROM c),
     a AS (SELECT d.user_id, d.d FROM d JOIN c USING (user_id))
SELECT cal.date, s.n AS cohort_size, count(a.user_id) AS num_active, count(a.user_id) / s.n AS pct_active
FROM cal CROSS JOIN s LEFT JOIN a ON a.d = cal.date WHERE s.n > 0 GROUP BY cal.date, s.n
"""

USERS_DORMANT_SINCE_SQL = f"""
WITH {_UTC_DAYS}
SELECT user_id, min(d) AS first_active_date, max(d) AS last_active_date
FROM d WHERE d <= DATE '2025-02-28' GROUP BY user_id HAVING max(d) = DATE '2025-02-01'
"""

GROWTH_STATE_COUNTS_SQL = f"""
{_OBSERVED},
     st AS (SELECT o.day AS date,
                   CASE WHEN o.day = o.f THEN 'New'
                        WHEN t.d IS NOT NULL AND y.d IS NOT NULL THEN 'Retained'
                        WHEN t.d IS NOT NULL THEN 'Resurrected'
                        WHEN y.d IS NOT NULL THEN 'Churned' ELSE 'Stale' END AS s
            FROM obs o LEFT JOIN d t ON t.user_id = o.user_id AND t.d = o.day
                       LEFT JOIN d y ON y.user_id = o.user_id AND y.d = o.day - 1)
SELECT date, s AS daily_active_state, count(*) AS num_users FROM st GROUP BY 1, 2
"""

_GROWTH = f"""
{_OBSERVED},
     h AS (SELECT o.user_id, o.f, o.day, max(d.d) AS last, max(d.d) FILTER (WHERE d.d < o.day) AS prev,
                  list_sort(list(d.d)) AS dates_active
           FROM obs o JOIN d ON d.user_id = o.user_id AND d.d <= o.day GROUP BY o.user_id, o.f, o.day)"""

USERS_GROWTH_ACCOUNTING_SQL = f"""
{_GROWTH}
SELECT user_id, f AS first_active_date, last AS last_active_date,
       CASE WHEN day = f THEN 'New' WHEN last = day AND day - prev = 1 THEN 'Retained'
            WHEN last = day THEN 'Resurrected' WHEN day - prev = 1 THEN 'Churned' ELSE 'Stale' END
           AS daily_active_state,
       CASE WHEN day = f THEN 'New' WHEN day - prev <= 7 THEN 'Retained' WHEN last = day THEN 'Resurrected'
            WHEN day - prev = 8 THEN 'Churned' ELSE 'Stale' END AS weekly_active_state,
       dates_active, day AS date
FROM h
"""

FUNNEL_CONVERSION_SQL = """
WITH e AS (SELECT DISTINCT user_id, url, event_time FROM web_events
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND url IN ('/signup', '/api/v1/login')),
     s AS (SELECT count(DISTINCT user_id) AS n FROM e WHERE url = '/signup'),
     p AS (SELECT a.user_id, max(CASE WHEN b.url = '/api/v1/login' THEN 1 ELSE 0 END) AS conv
           FROM e a JOIN e b ON a.user_id = b.user_id
                AND CAST(a.event_time AT TIME ZONE 'UTC' AS DATE) = CAST(b.event_time AT TIME ZONE 'UTC' AS DATE)
                AND b.event_time > a.event_time
           WHERE a.url = '/signup' GROUP BY a.user_id)
SELECT s.n AS num_starters, count(p.user_id) AS num_with_followup, coalesce(sum(p.conv), 0) AS num_converted,
       CASE WHEN count(p.user_id) > 0 THEN coalesce(sum(p.conv), 0) / count(p.user_id) END AS pct_converted,
       CASE WHEN s.n > 0 THEN coalesce(sum(p.conv), 0) / s.n END AS pct_converted_all
FROM s LEFT JOIN p ON TRUE GROUP BY s.n
"""

FUNNEL_BY_PAGE_SQL = """
WITH e AS (SELECT DISTINCT user_id, url, event_time FROM web_events
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
     p AS (SELECT a.url, a.user_id, b.url = '/api/v1/login' AS g
           FROM e a JOIN e b ON a.user_id = b.user_id
                AND CAST(a.event_time AT TIME ZONE 'UTC' AS DATE) = CAST(b.event_time AT TIME ZONE 'UTC' AS DATE)
                AND b.event_time > a.event_time)
SELECT url, count(*) AS num_hits, count(*) FILTER (WHERE g) AS num_converted, count(DISTINCT user_id) AS num_users,
       count(*) FILTER (WHERE g) / count(DISTINCT user_id) AS pct_converted,
       count(*) FILTER (WHERE g) / count(*) AS pair_conversion_rate
FROM p GROUP BY url HAVING count(*) > 500
"""

DEVICE_HITS_DASHBOARD_SQL = """
WITH dv AS (SELECT device_id, browser_type, device_type, os_type FROM (
              SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY browser_type NULLS LAST,
                                           device_type NULLS LAST, os_type NULLS LAST) AS rn
              FROM devices WHERE device_id IS NOT NULL) WHERE rn = 1),
     j AS (SELECT coalesce(dv.os_type, 'unknown') AS os_type, coalesce(dv.device_type, 'unknown') AS device_type,
                  coalesce(dv.browser_type, 'unknown') AS browser_type
           FROM web_events e JOIN dv ON e.device_id = dv.device_id)
SELECT CASE WHEN grouping(os_type) + grouping(device_type) + grouping(browser_type) = 0
            THEN 'os_type__device_type__browser'
            WHEN grouping(browser_type) = 0 THEN 'browser_type'
            WHEN grouping(device_type) = 0 THEN 'device_type' ELSE 'os_type' END AS aggregation_level,
       CASE WHEN grouping(os_type) = 1 THEN '(overall)' ELSE os_type END AS os_type,
       CASE WHEN grouping(device_type) = 1 THEN '(overall)' ELSE device_type END AS device_type,
       CASE WHEN grouping(browser_type) = 1 THEN '(overall)' ELSE browser_type END AS browser_type,
       count(*) AS number_of_hits
FROM j GROUP BY GROUPING SETS ((os_type, device_type, browser_type), (browser_type), (device_type), (os_type))
"""

ARRAY_METRICS_ROLLUP_SQL = """
SELECT 'site_hits' AS metric_name, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS metric_date,
       CAST(count(*) AS DOUBLE) AS value
FROM web_events
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
  AND CAST(event_time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'
GROUP BY 1, 2
"""

MONTHLY_USER_SITE_HITS_BACKFILL_SQL = """
WITH c AS (SELECT user_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS d, count(*) AS n FROM web_events
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2),
     m AS (SELECT * FROM c WHERE d BETWEEN DATE '2025-02-01' AND DATE '2025-02-28'),
     g AS (SELECT u.user_id, s.i FROM (SELECT DISTINCT user_id FROM m) u, range(1, 29) s(i))
SELECT g.user_id, list(coalesce(m.n, 0) ORDER BY g.i) AS hit_array, DATE '2025-02-01' AS month_start,
       min(m.d) AS first_found_date, DATE '2025-02-28' AS date_partition
FROM g LEFT JOIN m ON m.user_id = g.user_id AND extract(day FROM m.d) = g.i GROUP BY g.user_id
"""

DAILY_AGGREGATE_JOB_SQL = """
SELECT user_id, DATE '2025-01-01' AS month_start, 'site_hits' AS metric_name,
       [CAST(0 AS FLOAT), CAST(0 AS FLOAT), CAST(count(*) AS FLOAT)] AS metric_array
FROM web_events
WHERE user_id IS NOT NULL AND CAST(event_time AT TIME ZONE 'UTC' AS DATE) = DATE '2025-01-03'
GROUP BY user_id
"""

ARRAY_LENGTH_AUDIT_SQL = """
SELECT 31 AS array_length, count(DISTINCT user_id) AS num_rows FROM web_events
WHERE CAST(event_time AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' HAVING count(user_id) > 0
"""
