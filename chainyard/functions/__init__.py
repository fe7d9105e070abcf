"""Scalar column functions, all built from Spark's own expressions."""

from chainyard.functions.calendar import (
    day_of_month,
    days_between,
    iso_week,
    iso_year,
    month_of_year,
    promotion_flag,
    to_day,
)
from chainyard.functions.geo import haversine_km

__all__ = [
    "day_of_month",
    "days_between",
    "haversine_km",
    "iso_week",
    "iso_year",
    "month_of_year",
    "promotion_flag",
    "to_day",
]
