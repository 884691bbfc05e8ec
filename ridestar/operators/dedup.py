"""Keep the latest version of every key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RN = "__version_rank"


def latest_per_key(df: DataFrame, key: str | Sequence[str], version: str,
                   tie_break: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``version``; NULL versions sort lowest.

    Ties on the version are broken by the remaining columns (ascending, NULLs
    first) so that reruns keep the same row.  NULL keys form one group.

    Spark plans the ``row_number() = 1`` filter as a window group limit: a
    partial limit runs before the shuffle, so a key with many versions or
    replays sends one row per map task across the network, not all of them.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if tie_break is None:
        tie_break = [c for c in df.columns if c not in keys and c != version]
    order = [F.col(version).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in tie_break]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)
