"""Column-level helpers built from Spark's JVM-side expressions (no Python UDFs)."""

from ridestar.functions.numeric import round_half_up, round_money
from ridestar.functions.text import lower_trim, trim_ws, upper_trim
from ridestar.functions.time import (
    days_between,
    minutes_between,
    standardize_timestamp,
    utc_date,
)

__all__ = [
    "days_between",
    "lower_trim",
    "minutes_between",
    "round_half_up",
    "round_money",
    "standardize_timestamp",
    "trim_ws",
    "upper_trim",
    "utc_date",
]
