"""Tier labels by strict thresholds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scoring tiers for points per game: star above 20, good above 15, average above 10.
POINT_TIERS = (("star", 20.0), ("good", 15.0), ("average", 10.0))
# Quality tiers for film ratings: star above 8, good above 7, average above 6.
RATING_TIERS = (("star", 8.0), ("good", 7.0), ("average", 6.0))


def classify_tiers(value, cuts=POINT_TIERS, default: str = "bad") -> Column:
    """First label whose cut the value exceeds (strict ``>``); NULL gets ``default``."""
    v = F.col(value) if isinstance(value, str) else value
    expr = None
    for label, cut in cuts:
        cond = v > F.lit(cut)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))
