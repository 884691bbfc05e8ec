"""Rounding with halves away from zero, done in decimal arithmetic.

Rounding a double directly depends on its binary expansion (1.005 is stored
as 1.00499...), so quotients and means are first fixed to nine decimal places
and then rounded half away from zero.  Money stays decimal throughout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c: Column, places: int) -> Column:
    """Round a numeric column to ``places`` decimals, halves away from zero; double result."""
    return F.round(c.cast("decimal(28,9)"), places).cast("double")


def round_money(c: Column, places: int = 2, precision: int = 38) -> Column:
    """Round a decimal amount to ``places`` decimals (halves away from zero), keeping a decimal."""
    return F.round(c, places).cast(f"decimal({precision},{places})")
