"""Time intervals cut at the borders of equal periods (hours, days).

Once cut, everything that happens within one period of a key can be computed
from the rows of that period alone, so a key with very many intervals is
spread over as many tasks as it has periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS = 1_000_000
HOUR = 3600
DAY = 24 * HOUR


def period_start(micros: Column, seconds: int) -> Column:
    """Start of the period that holds a time; both in microseconds since the epoch."""
    return micros - F.pmod(micros, F.lit(seconds * MICROS))


def split_by_period(df: DataFrame, start: str, end: str, seconds: int) -> DataFrame:
    """One row per period that the interval from ``start`` to ``end`` (exclusive) has time in.

    Adds ``period_us``, the start of the period, and ``from_us`` and ``to_us``,
    the part of the interval within it, in microseconds since the epoch.
    Intervals without length, or with a NULL end, give no row.
    """
    first, last = F.unix_micros(start), F.unix_micros(end)
    step = F.lit(seconds * MICROS)
    cut = df.where(F.col(start) < F.col(end)).withColumn(
        "period_us", F.explode(F.sequence(period_start(first, seconds), period_start(last - 1, seconds), step)))
    return cut.withColumns({"from_us": F.greatest(first, "period_us"), "to_us": F.least(last, F.col("period_us") + step)})
