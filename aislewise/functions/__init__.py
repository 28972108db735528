"""Column expressions shared by the operators; all are built-in Spark functions (JVM side)."""

from aislewise.functions.dates import week_ending, week_start_sunday_before, date_as_midnight
from aislewise.functions.geo import haversine_m, EARTH_RADIUS_M
from aislewise.functions.hashing import md5_unit, md5_key
from aislewise.functions.stats import pearson, ols_slope, ols_intercept, clamp_unit

__all__ = [
    "week_ending", "week_start_sunday_before", "date_as_midnight",
    "haversine_m", "EARTH_RADIUS_M", "md5_unit", "md5_key",
    "pearson", "ols_slope", "ols_intercept", "clamp_unit",
]
