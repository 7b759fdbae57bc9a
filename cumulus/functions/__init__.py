"""Column expressions shared by the operators."""

from cumulus.functions.dates import (
    epoch_seconds,
    month_start,
    strict_utc_timestamp,
    utc_date,
)
from cumulus.functions.tiers import classify_tiers, POINT_TIERS, RATING_TIERS
from cumulus.functions.props import json_props

__all__ = [
    "epoch_seconds",
    "month_start",
    "strict_utc_timestamp",
    "utc_date",
    "classify_tiers",
    "POINT_TIERS",
    "RATING_TIERS",
    "json_props",
]
