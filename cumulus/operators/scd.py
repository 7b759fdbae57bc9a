"""Type 2 slowly changing dimensions: one row per unbroken run of equal values.

Runs are found with the gaps-and-islands pattern (a change flag from ``lag``
and its running sum as the run id) over each entity's periods, which are few,
so every window partition is small.  Changes compare NULL-safe, so a value
going to or from NULL starts a new run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

OPEN_END = dt.date(9999, 12, 31)


def _same(cols: Sequence[str], left: str, right: str) -> Column:
    cond = None
    for c in cols:
        e = F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
        cond = e if cond is None else cond & e
    return cond


def scd2_runs(
    states: DataFrame,
    keys: Sequence[str],
    period: str,
    tracked: Sequence[str],
    start_col: str = "start_season",
    end_col: str = "end_season",
) -> DataFrame:
    """Collapse one row per (entity, period) into maximal runs of equal tracked values.

    A missing period does not break a run; start and end are inclusive.
    """
    keys, tracked = list(keys), list(tracked)
    w = Window.partitionBy(*keys).orderBy(period)
    prev = [F.lag(c).over(w).alias(f"_p_{c}") for c in tracked]
    s = states.select(*keys, period, *tracked, *prev, F.lag(period).over(w).alias("_pp"))
    changed = F.when(F.col("_pp").isNull(), F.lit(1)).when(_same(tracked, "", "_p_"), F.lit(0)).otherwise(F.lit(1))
    s = s.withColumn("_run", F.sum(changed).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return s.groupBy(*keys, "_run", *tracked).agg(
        F.min(period).alias(start_col), F.max(period).alias(end_col)
    ).drop("_run")


def scd2_step(
    history: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    period: int,
    start_col: str = "start_season",
    end_col: str = "end_season",
) -> DataFrame:
    """Advance a run history (integer periods) from ``period - 1`` to ``period``.

    Runs that ended before ``period - 1`` pass unchanged.  A run open at
    ``period - 1`` extends when the snapshot's values still match; otherwise it
    stays closed and a new run opens at ``period``.  Keys new in the snapshot
    open a run; keys missing from it keep their run unextended.  Only the open
    rows meet the snapshot in the join.
    """
    keys, tracked = list(keys), list(tracked)
    closed = history.where(F.col(end_col) < period - 1).select(*keys, *tracked, start_col, end_col)
    open_rows = history.where(F.col(end_col) >= period - 1).select(*keys, *tracked, start_col, end_col)
    snap = snapshot.select(*keys, *[F.col(c).alias(f"_n_{c}") for c in tracked]).withColumn("_in", F.lit(True))
    j = open_rows.withColumn("_had", F.lit(True)).join(snap, keys, "full")
    had, new_in = F.col("_had").isNotNull(), F.col("_in").isNotNull()

    def rec(values_prefix: str, start, end) -> Column:
        return F.struct(
            *[F.col(f"{values_prefix}{c}").alias(c) for c in tracked],
            start.cast("int").alias(start_col),
            end.cast("int").alias(end_col),
        )

    old_unextended = rec("", F.col(start_col), F.col(end_col))
    extended = rec("", F.col(start_col), F.lit(period))
    closed_old = rec("", F.col(start_col), F.lit(period - 1))
    opened = rec("_n_", F.lit(period), F.lit(period))
    out = (
        F.when(had & new_in & _same(tracked, "", "_n_"), F.array(extended))
        .when(had & new_in, F.array(closed_old, opened))
        .when(had, F.array(old_unextended))
        .otherwise(F.array(opened))
    )
    advanced = j.select(*keys, F.inline(out))
    return closed.unionByName(advanced)


def years_to_dates(runs: DataFrame, last_year: int, start_col: str, end_col: str) -> DataFrame:
    """Year runs as date bounds: January 1 to December 31, the run reaching ``last_year`` open-ended."""
    return runs.withColumns(
        {
            "start_date": F.make_date(F.col(start_col), F.lit(1), F.lit(1)),
            "end_date": F.when(F.col(end_col) >= last_year, F.lit(OPEN_END)).otherwise(
                F.make_date(F.col(end_col), F.lit(12), F.lit(31))
            ),
        }
    ).drop(start_col, end_col)


def dates_to_years(history: DataFrame, as_of_year: int) -> DataFrame:
    """Date-bounded history as year runs; the open version ends at ``as_of_year``."""
    return history.withColumns(
        {
            "start_year": F.year("start_date"),
            "end_year": F.when(F.col("end_date") == F.lit(OPEN_END), F.lit(as_of_year)).otherwise(F.year("end_date")),
        }
    ).drop("start_date", "end_date")


def scd2_seed(snapshot: DataFrame, cols: Sequence[str], start: dt.date = dt.date(1998, 1, 1), end: dt.date = OPEN_END) -> DataFrame:
    """Start a date-bounded history from one snapshot, every version open with constant bounds."""
    return snapshot.select(*cols, F.lit(start).alias("start_date"), F.lit(end).alias("end_date"))
