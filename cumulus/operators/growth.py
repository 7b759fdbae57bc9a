"""Growth accounting, lifecycle states and retention.

States compare the current period with the last active period before it
(``g`` = current - last).  The backfill form builds every period in one plan by
expanding each entity's span; the step form advances a stored table by one
period and is what a daily job runs.  Both give the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cumulus.operators.activity import as_date


def _daily_state(is_first: Column, active: Column, g: Column) -> Column:
    return (
        F.when(is_first, "New")
        .when(active & (g == 1), "Retained")
        .when(active, "Resurrected")
        .when(g == 1, "Churned")
        .otherwise("Stale")
    )


def _weekly_state(is_first: Column, active: Column, g: Column, literal: bool) -> Column:
    if literal:
        # As originally written: the Retained test runs first and covers g = 8,
        # so weekly Churned can never occur.
        return (
            F.when(is_first, "New")
            .when(g <= 8, "Retained")
            .when(active, "Resurrected")
            .otherwise("Stale")
        )
    return (
        F.when(is_first, "New")
        .when(g <= 7, "Retained")
        .when(active, "Resurrected")
        .when(g == 8, "Churned")
        .otherwise("Stale")
    )


def growth_backfill(
    days: DataFrame, key: str, end, literal: bool = False, date_col: str = "active_date", since=None
) -> DataFrame:
    """Daily and weekly growth state of every key on every day from its first active day, or ``since``, to ``end``.

    ``days`` holds distinct (key, active date).  Per key the sorted active days
    are collected once (bounded by the calendar), then expanded over the span.
    """
    end = as_date(end)
    per = (
        days.where(F.col(date_col) <= F.lit(end))
        .groupBy(key)
        .agg(F.array_sort(F.collect_set(date_col)).alias("_all"))
        .withColumn("first_active_date", F.col("_all")[0])
    )
    start = F.col("first_active_date") if since is None else F.greatest("first_active_date", F.lit(as_date(since)))
    rows = per.select(
        key, "_all", "first_active_date",
        F.explode(F.sequence(start, F.lit(end))).alias("date"),
    )
    upto = F.filter("_all", lambda x: x <= F.col("date"))
    before = F.filter("_all", lambda x: x < F.col("date"))
    rows = rows.select(
        key, "first_active_date", "date",
        upto.alias("dates_active"),
        F.try_element_at(before, F.lit(-1)).alias("_prev"),
    )
    last = F.element_at("dates_active", -1)
    active = last == F.col("date")
    g = F.datediff("date", "_prev")
    is_first = F.col("date") == F.col("first_active_date")
    return rows.select(
        key,
        "first_active_date",
        last.alias("last_active_date"),
        _daily_state(is_first, active, g).alias("daily_active_state"),
        _weekly_state(is_first, active, g, literal).alias("weekly_active_state"),
        "dates_active",
        "date",
    )


def growth_step(prev: DataFrame, today_keys: DataFrame, key: str, day, literal: bool = False) -> DataFrame:
    """Advance the growth table by one day from the previous day's rows.

    ``prev`` has one row per key as of the day before (any columns of
    :func:`growth_backfill`); ``today_keys`` the keys active on ``day``.
    """
    day = as_date(day)
    t = today_keys.select(key).distinct().withColumn("_active", F.lit(True))
    y = prev.select(key, "first_active_date", "last_active_date", "dates_active")
    j = y.join(t, key, "full")
    active = F.col("_active").isNotNull()
    is_first = F.col("first_active_date").isNull()
    g = F.datediff(F.lit(day), F.col("last_active_date"))
    dates = F.when(
        active, F.array_append(F.coalesce("dates_active", F.array().cast("array<date>")), F.lit(day))
    ).otherwise(F.col("dates_active"))
    return j.select(
        key,
        F.coalesce("first_active_date", F.lit(day)).alias("first_active_date"),
        F.when(active, F.lit(day)).otherwise(F.col("last_active_date")).alias("last_active_date"),
        _daily_state(is_first, active, g).alias("daily_active_state"),
        _weekly_state(is_first, active, g, literal).alias("weekly_active_state"),
        dates.alias("dates_active"),
        F.lit(day).alias("date"),
    )


def state_counts(days: DataFrame, key: str, end, date_col: str = "active_date") -> DataFrame:
    """Keys per (date, daily growth state), computed from transitions only.

    New, Retained and Resurrected are read off each active day and the one
    before it; Churned is the day after an active day that is not followed by
    activity; Stale is what remains of the keys seen so far.  The table is
    never expanded to keys x days.
    """
    end = as_date(end)
    d = days.where(F.col(date_col) <= F.lit(end)).select(key, F.col(date_col).alias("d"))
    w = Window.partitionBy(key).orderBy("d")
    d = d.select(key, "d", F.lag("d").over(w).alias("p"), F.lead("d").over(w).alias("n"))
    active_state = (
        F.when(F.col("p").isNull(), "New")
        .when(F.datediff("d", "p") == 1, "Retained")
        .otherwise("Resurrected")
    )
    on_active = d.select(F.col("d").alias("date"), active_state.alias("daily_active_state"))
    churn_day = F.date_add("d", 1)
    churned = d.where(
        (churn_day <= F.lit(end)) & (F.col("n").isNull() | (F.col("n") > churn_day))
    ).select(churn_day.alias("date"), F.lit("Churned").alias("daily_active_state"))
    counted = on_active.unionByName(churned).groupBy("date", "daily_active_state").agg(
        F.count(F.lit(1)).alias("num_users")
    )
    # Keys seen so far per date: a running sum over the calendar, which has one
    # row per day and so is bounded by the span, not by the data.
    firsts = counted.where(F.col("daily_active_state") == "New").select("date", F.col("num_users").alias("new"))
    span = firsts.agg(F.min("date").alias("lo")).select(F.explode(F.sequence("lo", F.lit(end))).alias("date"))
    seen = (
        span.join(firsts, "date", "left")
        .select("date", F.sum(F.coalesce("new", F.lit(0))).over(Window.orderBy("date")).alias("seen"))
    )
    others = counted.groupBy("date").agg(F.sum("num_users").alias("busy"))
    stale = (
        seen.join(others, "date", "left")
        .select(
            "date",
            F.lit("Stale").alias("daily_active_state"),
            (F.col("seen") - F.coalesce("busy", F.lit(0))).cast("bigint").alias("num_users"),
        )
        .where(F.col("num_users") > 0)
    )
    return counted.unionByName(stale)


def dormant_since(days: DataFrame, key: str, as_of, last_active, date_col: str = "active_date") -> DataFrame:
    """Keys whose latest active day up to ``as_of`` is ``last_active``."""
    as_of, last_active = as_date(as_of), as_date(last_active)
    per = days.where(F.col(date_col) <= F.lit(as_of)).groupBy(key).agg(
        F.min(date_col).alias("first_active_date"), F.max(date_col).alias("last_active_date")
    )
    return per.where(F.col("last_active_date") == F.lit(last_active))


def cohort_retention(days: DataFrame, key: str, cohort, end, date_col: str = "active_date") -> DataFrame:
    """For keys first active on ``cohort``: cohort size and active share per date up to ``end``."""
    cohort, end = as_date(cohort), as_date(end)
    first = F.min(date_col).over(Window.partitionBy(key))
    tagged = days.where(F.col(date_col) <= F.lit(end)).select(key, date_col, first.alias("_first"))
    members = tagged.where(F.col("_first") == F.lit(cohort))
    size = members.select(key).distinct().agg(F.count(F.lit(1)).alias("cohort_size"))
    calendar = size.where(F.col("cohort_size") > 0).select(
        "cohort_size", F.explode(F.sequence(F.lit(cohort), F.lit(end))).alias("date")
    )
    active = members.groupBy(F.col(date_col).alias("date")).agg(F.countDistinct(key).alias("num_active"))
    return calendar.join(active, "date", "left").select(
        "date",
        "cohort_size",
        F.coalesce("num_active", F.lit(0)).cast("bigint").alias("num_active"),
        (F.coalesce("num_active", F.lit(0)) / F.col("cohort_size")).cast("double").alias("pct_active"),
    )


def retention_curve(days: DataFrame, key: str, end, date_col: str = "active_date") -> DataFrame:
    """Active share by days since first activity, over all cohorts, observed up to ``end``.

    A key first active on F is observed at ages 0 .. end - F.  Observed counts
    per age come from a running sum over the spans (one row per possible age),
    so keys are never expanded to one row per day.
    """
    end = as_date(end)
    first = F.min(date_col).over(Window.partitionBy(key))
    tagged = days.where(F.col(date_col) <= F.lit(end)).select(key, date_col, first.alias("_first"))
    active = tagged.groupBy(F.datediff(date_col, "_first").alias("days_since_first")).agg(
        F.count(F.lit(1)).alias("num_active")
    )
    spans = (
        tagged.where(F.col(date_col) == F.col("_first"))
        .groupBy(F.datediff(F.lit(end), "_first").alias("span"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ages = spans.agg(F.max("span").alias("m")).select(F.explode(F.sequence(F.lit(0), "m")).alias("days_since_first"))
    observed = ages.join(spans, ages["days_since_first"] == spans["span"], "left").select(
        "days_since_first",
        F.sum(F.coalesce("n", F.lit(0))).over(
            Window.orderBy(F.col("days_since_first").desc()).rowsBetween(Window.unboundedPreceding, 0)
        ).alias("num_users"),
    )
    return observed.join(active, "days_since_first", "left").select(
        F.col("days_since_first").cast("int").alias("days_since_first"),
        F.col("num_users").cast("bigint").alias("num_users"),
        F.coalesce("num_active", F.lit(0)).cast("bigint").alias("num_active"),
        (F.coalesce("num_active", F.lit(0)) / F.col("num_users")).cast("double").alias("pct_active"),
    )


def lifecycle_backfill(years: DataFrame, key: str, period: str, end, literal: bool = False) -> DataFrame:
    """Yearly lifecycle state per key from its first active period to ``end``.

    States: New; Continued Playing (active now and before); Returned from
    Retirement (active now, not before); Retired (active before, not now);
    Stayed Retired (neither).  ``literal=True`` gives the original labelling,
    where the first three tests cover every row: New, Continued Playing when
    active, else Retired.
    """
    per = (
        years.where(F.col(period) <= F.lit(end))
        .groupBy(key)
        .agg(F.array_sort(F.collect_set(period)).alias("_all"))
        .withColumn("first_active_year", F.col("_all")[0])
    )
    rows = per.select(
        key, "_all", "first_active_year",
        F.explode(F.sequence(F.col("first_active_year"), F.lit(end))).alias("current_season"),
    )
    upto = F.filter("_all", lambda x: x <= F.col("current_season"))
    rows = rows.select(key, "first_active_year", "current_season", "_all", upto.alias("years_active"))
    now = F.array_contains("_all", F.col("current_season"))
    before = F.array_contains("_all", F.col("current_season") - 1)
    first = F.col("current_season") == F.col("first_active_year")
    if literal:
        state = F.when(first, "New").when(now, "Continued Playing").otherwise("Retired")
    else:
        state = (
            F.when(first, "New")
            .when(now & before, "Continued Playing")
            .when(now, "Returned from Retirement")
            .when(before, "Retired")
            .otherwise("Stayed Retired")
        )
    return rows.select(
        key,
        "first_active_year",
        F.element_at("years_active", -1).alias("last_active_year"),
        state.alias("active_state"),
        "years_active",
        "current_season",
    )


def lifecycle_step(prev: DataFrame, active_keys: DataFrame, key: str, period) -> DataFrame:
    """Advance the yearly lifecycle table by one period from the previous period's rows."""
    t = active_keys.select(key).distinct().withColumn("_active", F.lit(True))
    y = prev.select(key, "first_active_year", "last_active_year", "years_active")
    j = y.join(t, key, "full")
    now = F.col("_active").isNotNull()
    before = F.col("last_active_year") == F.lit(period - 1)
    state = (
        F.when(F.col("first_active_year").isNull(), "New")
        .when(now & before, "Continued Playing")
        .when(now, "Returned from Retirement")
        .when(before, "Retired")
        .otherwise("Stayed Retired")
    )
    return j.select(
        key,
        F.coalesce("first_active_year", F.lit(period)).alias("first_active_year"),
        F.when(now, F.lit(period)).otherwise(F.col("last_active_year")).alias("last_active_year"),
        state.alias("active_state"),
        F.when(now, F.array_append(F.coalesce("years_active", F.array().cast("array<int>")), F.lit(period))).otherwise(
            F.col("years_active")
        ).alias("years_active"),
        F.lit(period).alias("current_season"),
    )
