"""Choosing one row per key, and finding keys that repeat."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def dedupe(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order_by``, completed to a total order.

    The remaining columns, ascending with NULL last, break any tie, so the
    survivor never depends on input order.  Keys group NULL with NULL.  The
    filter on ``row_number() = 1`` is planned with a partial group limit before
    the shuffle, so a key repeated millions of times ships one row per task.
    """
    keys = list(keys)
    order = list(order_by) + [F.col(c).asc_nulls_last() for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "num_rows") -> DataFrame:
    """Keys that occur in more than one row, with their row counts (NULL equals NULL)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def count_extra_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows beyond the first per key, as one row ``violations`` (NULL equals NULL)."""
    per = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("violations"))


def distinct_versions(df: DataFrame, key: str) -> DataFrame:
    """Per key with several rows: its rows and its distinct rows (all columns, NULL equal)."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy(key)
        .agg(F.sum("_n").cast("bigint").alias("num_rows"), F.count(F.lit(1)).alias("num_distinct_rows"))
        .where(F.col("num_rows") > 1)
    )
