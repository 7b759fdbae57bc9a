"""Runs and stretches over ordered rows per entity.

A key with very many rows is not sorted in one task.  Its rows are cut into
slices by an expression that never falls along the order, such as the month of a
date; totals of whole slices, which are few, then tell each slice what came before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Rows of a key that one task looks at, in stretches.
STRETCH_ROWS = 20_000


def _running_total(df: DataFrame, key: str, order_by: Sequence[str], slice_by: Column, value: Column) -> DataFrame:
    """``df`` with ``_total``: the sum of ``value`` over the key's rows up to each row."""
    rows = df.withColumn("_slice", slice_by).withColumn("_value", value)
    in_slice = Window.partitionBy(key, "_slice").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("_key").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy(F.col(key).alias("_key"), F.col("_slice").alias("_at")).agg(F.sum("_value").alias("_sum"))
    slices = slices.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum")
    same = F.col(key).eqNullSafe(F.col("_key")) & F.col("_slice").eqNullSafe(F.col("_at"))
    numbered = rows.withColumn("_total", F.sum("_value").over(in_slice)).join(slices, same)
    return numbered.withColumn("_total", F.col("_total") + F.col("_before")).drop("_slice", "_value", "_key", "_at", "_before")


def best_rolling_window(
    df: DataFrame, key: str, order_by: Sequence[str], flag: Column, n: int = 90, slice_by: Column | None = None
) -> DataFrame:
    """Per key: rows, and the most flagged rows in any ``n`` consecutive rows.

    Each row starts a stretch of itself and the next ``n - 1`` rows, shorter at
    the end, so a key with fewer than ``n`` rows still counts.  A sliding frame
    replaces the band self-join, which would copy every row ``n`` times.  Rows are
    numbered and cut into ranges; the first ``n - 1`` rows of a range are also sent
    to the range before it, where stretches reach into them.
    """
    rows = _running_total(df.withColumn("_flag", flag.cast("int")), key, order_by, slice_by if slice_by is not None else F.lit(0), F.lit(1))
    size = max(STRETCH_ROWS, n)
    own = F.floor((F.col("_total") - 1) / size)
    reaches = ((F.col("_total") - 1) % size < n - 1) & (own > 0)
    cut = rows.select(key, "_flag", "_total", own.alias("_own"), F.explode(F.when(reaches, F.array(own - 1, own)).otherwise(F.array(own))).alias("_range"))
    w = Window.partitionBy(key, "_range").orderBy("_total").rowsBetween(0, n - 1)
    s = cut.select(key, F.sum("_flag").over(w).alias("_wins"), (F.col("_own") == F.col("_range")).alias("_starts")).where("_starts")
    return s.groupBy(key).agg(
        F.count(F.lit(1)).alias("games_played"), F.max("_wins").cast("bigint").alias("max_wins")
    )


def longest_streak(df: DataFrame, key: str, order_by: Sequence[str], predicate: Column, slice_by: Column | None = None) -> DataFrame:
    """Per key: the longest run of consecutive rows meeting ``predicate``.

    A NULL predicate breaks a run.  The run id is the running count of rows
    that fail, so rows of one run share it, also across slices; keys with no
    qualifying row are absent.
    """
    rows = df.withColumn("_ok", F.coalesce(predicate, F.lit(False)))
    counted = _running_total(rows, key, order_by, slice_by if slice_by is not None else F.lit(0), (~F.col("_ok")).cast("int"))
    runs = counted.where("_ok").groupBy(key, "_total").agg(F.count(F.lit(1)).alias("_len"))
    return runs.groupBy(key).agg(F.max("_len").cast("bigint").alias("longest_streak"))
