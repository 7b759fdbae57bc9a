"""Labelled multi-grain aggregates (grouping sets) and reads of one grain."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLLED_UP = "(overall)"


def labelled_grouping_sets(
    df: DataFrame,
    sets: Mapping[str, Sequence[str]],
    columns: Sequence[str],
    aggs: Sequence[Column],
    rolled_text: str = ROLLED_UP,
    level_col: str = "aggregation_level",
) -> DataFrame:
    """Aggregate several grains in one pass and label each row with its grain.

    ``sets`` maps a label to the columns of its grain.  A column outside a
    grain shows ``rolled_text`` when it is text and NULL otherwise; a real NULL
    inside a grain stays NULL, because the marker is decided by ``grouping()``
    and not by the value.  No grand total is produced unless asked for.
    """
    columns = list(columns)
    gsets = [[F.col(c) for c in cols] for cols in sets.values()]
    gid_of = {}
    for label, cols in sets.items():
        gid = 0
        for i, c in enumerate(columns):
            if c not in cols:
                gid |= 1 << (len(columns) - 1 - i)
        gid_of[gid] = label
    grouped = df.groupingSets(gsets, *columns).agg(
        *aggs, F.grouping_id(*columns).alias("_gid"), *[F.grouping(c).alias(f"_g_{c}") for c in columns]
    )
    label = None
    for gid, name in gid_of.items():
        cond = F.col("_gid") == gid
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    types = dict(df.dtypes)
    shown = []
    for c in columns:
        if types[c] == "string":
            shown.append(F.when(F.col(f"_g_{c}") == 1, F.lit(rolled_text)).otherwise(F.col(c)).alias(c))
        else:
            shown.append(F.when(F.col(f"_g_{c}") == 1, F.lit(None)).otherwise(F.col(c)).alias(c))
    agg_names = [n for n in grouped.columns if n not in columns and not n.startswith("_g")]
    return grouped.select(label.alias(level_col), *shown, *agg_names)


def dashboard_level(dashboard: DataFrame, level: str, level_col: str = "aggregation_level") -> DataFrame:
    """Rows of one grain of a stored dashboard (a partition read when stored by level)."""
    return dashboard.where(F.col(level_col) == F.lit(level))


def top_k(df: DataFrame, order: Sequence[Column], k: int = 1) -> DataFrame:
    """The first ``k`` rows under a total order (planned as a bounded top-k, not a full sort)."""
    return df.orderBy(*order).limit(k)
