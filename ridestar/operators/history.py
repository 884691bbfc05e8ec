"""Type 2 history (validity intervals) and point-in-time lookups.

A history row is one version of an entity, valid from ``valid_from``
(inclusive) to ``valid_to`` (exclusive, NULL while open).  Versions change
only when a strictly newer version time arrives ("timestamp strategy"): an
equal or older time never changes history, even with other attributes, and a
key missing from the input stays open.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestar.operators.dedup import latest_per_key
from ridestar.operators.joins import skew_safe_join
from ridestar.operators.sequence import with_next_time

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


def scd2_merge(history: DataFrame | None, changes: DataFrame, key: str, updated_at: str,
               bucket_seconds: int = 30 * 86400) -> DataFrame:
    """Merge entity versions into a type 2 history.

    ``changes`` holds the entity's columns and may carry one version per key
    (a regular snapshot run of the current table) or many (a backfill from a
    change feed).  For every key, versions strictly newer than its open
    version are appended in time order: the open version is closed at the
    first of them and each new one is closed by the next.  A key seen only
    with a NULL version time gets a single open row with NULL ``valid_from``,
    which the first real version later replaces.  Merging the same input
    again changes nothing.
    """
    cols = changes.columns
    versions = latest_per_key(changes, [key, updated_at], updated_at)
    if history is None:
        history = versions.limit(0).withColumn(VALID_FROM, F.col(updated_at)).withColumn(
            VALID_TO, F.col(updated_at))
    open_ = history.where(F.col(VALID_TO).isNull())
    closed = history.where(F.col(VALID_TO).isNotNull())
    open_from = open_.select(F.col(key), F.col(VALID_FROM).alias("__open_from"), F.lit(True).alias("__has_open"))

    cand = skew_safe_join(versions, open_from, key, how="left")
    timed_new = cand.where(
        F.col(updated_at).isNotNull()
        & (F.col("__open_from").isNull() | (F.col(updated_at) > F.col("__open_from")))
    ).select(*cols)
    # NULL-time placeholder only for keys never seen before and without any timed version.
    timed_keys = versions.where(F.col(updated_at).isNotNull()).select(key).distinct()
    placeholders = (
        cand.where(F.col(updated_at).isNull() & F.col("__has_open").isNull())
        .select(*cols)
        .join(timed_keys, key, "left_anti")
    )
    placeholders = latest_per_key(placeholders, key, updated_at)

    new_rows = with_next_time(timed_new, [key], updated_at, VALID_TO, bucket_seconds=bucket_seconds)
    new_rows = new_rows.withColumn(VALID_FROM, F.col(updated_at)).select(*cols, VALID_FROM, VALID_TO)
    placeholders = placeholders.select(*cols, F.col(updated_at).alias(VALID_FROM),
                                       F.lit(None).cast("timestamp").alias(VALID_TO))

    first_new = timed_new.groupBy(key).agg(F.min(updated_at).alias("__first_new"))
    reopened = (
        open_.join(first_new, key, "left")
        # A NULL-time placeholder is superseded by the first real version.
        .where(~(F.col(VALID_FROM).isNull() & F.col("__first_new").isNotNull()))
        .withColumn(VALID_TO, F.coalesce(F.col("__first_new"), F.col(VALID_TO)))
        .drop("__first_new")
    )
    out_cols = [*cols, VALID_FROM, VALID_TO]
    return (
        closed.select(*out_cols)
        .unionByName(reopened.select(*out_cols))
        .unionByName(new_rows)
        .unionByName(placeholders)
    )


def as_of(history: DataFrame, ts) -> DataFrame:
    """The version of every entity valid at ``ts``; entities without one are absent."""
    t = F.lit(ts).cast("timestamp")
    return history.where(
        (F.col(VALID_FROM) <= t) & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) > t))
    )


def point_in_time_join(facts: DataFrame, history: DataFrame, key: str, ts: str,
                       columns: Sequence[str], spread_by: str | None = None) -> DataFrame:
    """Attach to every fact row the ``columns`` of the version valid at its ``ts``.

    All fact rows are kept; the columns are NULL where no version matches.
    Hot keys on the fact side are split (see :func:`skew_safe_join`).
    """
    h = history.select(F.col(key), F.col(VALID_FROM).alias("__vf"), F.col(VALID_TO).alias("__vt"),
                       *[F.col(c) for c in columns])

    def in_range(b: DataFrame, r: DataFrame):
        return (r["__vf"] <= b[ts]) & (r["__vt"].isNull() | (r["__vt"] > b[ts]))

    joined = skew_safe_join(facts, h, key, how="left", extra=in_range, spread_by=spread_by)
    return joined.drop("__vf", "__vt")
