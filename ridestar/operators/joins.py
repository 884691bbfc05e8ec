"""Join helpers: broadcast only behind a size check, and split hot keys.

``broadcast_if_small`` counts at most ``max_rows + 1`` rows of the candidate
side (a bounded job) and hints a broadcast only when the side is proven
small; otherwise Spark plans a shuffle join, with adaptive execution free to
split skewed partitions.

``skew_safe_join`` is an equi-join with an optional extra (range) condition in
which keys of the large side that hold more than ``hot_rows`` rows are salted:
their rows are spread over ``ceil(count / hot_rows)`` sub-keys and the small
side's rows of that key are copied to each sub-key.  No task ever receives
more than about ``hot_rows`` rows of one key, whatever the skew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_HOT_ROWS = 2_000_000


def is_small(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it is proven to hold at most ``max_rows`` rows."""
    return F.broadcast(df) if is_small(df, max_rows) else df


_SALT = "__salt"
_NSALT = "__salts"


def skew_safe_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "left",
    extra: Callable[[DataFrame, DataFrame], Column] | None = None,
    spread_by: str | None = None,
    hot_rows: int = DEFAULT_HOT_ROWS,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` to ``small`` on ``key`` (plus ``extra(big, small)``), robust to hot keys.

    ``how`` is ``inner`` or ``left`` (all rows of ``big`` kept).  ``spread_by``
    names a column of ``big`` used to spread a hot key's rows (default: a hash
    of all columns).  The small side's key column is renamed so the result
    keeps ``big``'s columns plus ``small``'s non-key columns.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    small_key = f"__{key}_r"
    s = small.withColumnRenamed(key, small_key)

    def cond(b: DataFrame, r: DataFrame, salted: bool) -> Column:
        c = b[key] == r[small_key]
        if salted:
            c = c & (b[_SALT] == r[_SALT])
        if extra is not None:
            c = c & extra(b, r)
        return c

    if is_small(s, broadcast_rows):
        r = F.broadcast(s)
        return big.join(r, cond(big, r, False), how).drop(small_key)

    # Pre-aggregated key counts: partial aggregation bounds the shuffle even for a hot key.
    hot = (
        big.where(F.col(key).isNotNull()).groupBy(key).count()
        .where(F.col("count") > hot_rows)
        .select(F.col(key).alias(small_key), F.ceil(F.col("count") / hot_rows).cast("int").alias(_NSALT))
    )
    # At most rows(big) / hot_rows keys qualify; check before broadcasting.
    hot = broadcast_if_small(hot, broadcast_rows)
    spread = F.col(spread_by) if spread_by else F.xxhash64(*[F.col(c) for c in big.columns])
    b = (
        big.join(hot, big[key] == hot[small_key], "left").drop(small_key)
        .withColumn(_SALT, F.when(F.col(_NSALT).isNull(), F.lit(0))
                    .otherwise(F.pmod(F.xxhash64(spread), F.col(_NSALT))).cast("int"))
        .drop(_NSALT)
    )
    r = (
        s.join(hot, small_key, "left")
        .withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_NSALT), F.lit(1)) - 1)))
        .drop(_NSALT)
    )
    return b.join(r, cond(b, r, True), how).drop(small_key, _SALT)
