"""Funnels: what follows an event later on the same day.

Both operators avoid the self-join in time, which is quadratic in the events
of a user and day.  Conversion needs only per-(user, day) minima and maxima;
page pairs need, per event, the number of later events, which is a suffix
count.  The suffix count is split by minute so that a hot user-day (a bot with
millions of hits) is spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cumulus.functions.dates import utc_date

# Funnel steps used by the web reports: sign-up page and login call (exact text).
SIGNUP_URL = "/signup"
LOGIN_URL = "/api/v1/login"


def funnel_conversion(
    events: DataFrame,
    user: str = "user_id",
    step: str = "url",
    ts: str = "event_time",
    start: str = SIGNUP_URL,
    goal: str = LOGIN_URL,
) -> DataFrame:
    """Share of starters followed, strictly later the same UTC day, by a goal.

    A user has a follow-up when some start event is followed later that day by
    a start or goal event; converted when such a later event is a goal.
    ``pct_converted`` divides by users with a follow-up (the original
    denominator), ``pct_converted_all`` by all starters.
    """
    e = events.where(
        F.col(user).isNotNull() & F.col(ts).isNotNull() & F.col(step).isin(start, goal)
    ).select(user, utc_date(ts).alias("day"), F.unix_micros(ts).alias("t"), (F.col(step) == goal).alias("g"))
    per_day = e.groupBy(user, "day").agg(
        F.min(F.when(~F.col("g"), F.col("t"))).alias("first_start"),
        F.max("t").alias("last_any"),
        F.max(F.when(F.col("g"), F.col("t"))).alias("last_goal"),
    )
    per_user = per_day.groupBy(user).agg(
        F.bool_or(F.col("first_start").isNotNull()).alias("started"),
        F.bool_or(F.col("first_start") < F.col("last_any")).alias("followed"),
        F.bool_or(F.col("first_start") < F.col("last_goal")).alias("converted"),
    )
    agg = per_user.agg(
        F.count_if("started").alias("num_starters"),
        F.count_if(F.col("started") & F.col("followed")).alias("num_with_followup"),
        F.count_if(F.col("started") & F.col("converted")).alias("num_converted"),
    )
    return agg.select(
        "num_starters",
        "num_with_followup",
        "num_converted",
        F.try_divide(F.col("num_converted"), F.col("num_with_followup")).cast("double").alias("pct_converted"),
        F.try_divide(F.col("num_converted"), F.col("num_starters")).cast("double").alias("pct_converted_all"),
    )


def later_same_day_counts(
    events: DataFrame,
    user: str = "user_id",
    step: str = "url",
    ts: str = "event_time",
    goal: str = LOGIN_URL,
) -> DataFrame:
    """Per distinct (user, step, time) event: later events and later goal events that day.

    Counts are a running sum over the day from its end, so each row is added once.  The day is cut into minutes: within
    a minute a window counts strictly later events; whole later minutes come
    from per-minute totals (at most 1440 rows per user-day).
    """
    e = (
        events.where(F.col(user).isNotNull() & F.col(ts).isNotNull())
        .select(user, step, ts)
        .distinct()
        .select(
            user,
            step,
            utc_date(ts).alias("day"),
            F.unix_micros(ts).alias("t"),
            (F.col(step) == goal).cast("int").alias("g"),
        )
        .withColumn("minute", F.floor(F.col("t") / F.lit(60_000_000)))
    )
    later = Window.partitionBy(user, "day", "minute").orderBy(F.desc("t")).rangeBetween(Window.unboundedPreceding, -1)
    within = e.select(
        user, step, "day", "minute",
        F.count(F.lit(1)).over(later).alias("n_in"),
        F.coalesce(F.sum("g").over(later), F.lit(0)).alias("g_in"),
    )
    minutes = e.groupBy(user, "day", "minute").agg(F.count(F.lit(1)).alias("n"), F.sum("g").alias("gs"))
    after = Window.partitionBy(user, "day").orderBy(F.desc("minute")).rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.select(
        user, "day", "minute",
        F.coalesce(F.sum("n").over(after), F.lit(0)).alias("n_after"),
        F.coalesce(F.sum("gs").over(after), F.lit(0)).alias("g_after"),
    )
    return within.join(minutes, [user, "day", "minute"]).select(
        user,
        step,
        "day",
        (F.col("n_in") + F.col("n_after")).alias("later"),
        (F.col("g_in") + F.col("g_after")).alias("later_goals"),
    )


def funnel_by_page(
    events: DataFrame,
    user: str = "user_id",
    step: str = "url",
    ts: str = "event_time",
    goal: str = LOGIN_URL,
    min_hits: int = 500,
) -> DataFrame:
    """Per page: pairs (event, strictly later same-day event), goal pairs, users with a pair.

    ``pct_converted`` = goal pairs / users (the original ratio, may exceed 1);
    ``pair_conversion_rate`` = goal pairs / pairs.  Pages with more than
    ``min_hits`` pairs are kept.
    """
    c = later_same_day_counts(events, user, step, ts, goal)
    per = c.groupBy(step).agg(
        F.sum("later").cast("bigint").alias("num_hits"),
        F.sum("later_goals").cast("bigint").alias("num_converted"),
        F.countDistinct(F.when(F.col("later") > 0, F.col(user))).alias("num_users"),
    )
    return per.where(F.col("num_hits") > F.lit(min_hits)).select(
        step,
        "num_hits",
        "num_converted",
        "num_users",
        F.try_divide(F.col("num_converted"), F.col("num_users")).cast("double").alias("pct_converted"),
        F.try_divide(F.col("num_converted"), F.col("num_hits")).cast("double").alias("pair_conversion_rate"),
    )
