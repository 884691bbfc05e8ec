"""Next event of the same key, without putting a whole key into one task.

A plain ``lead()`` over ``Window.partitionBy(key)`` sends every row of a key
to one task, so one very active key (a fleet account) becomes a straggler or
exhausts memory.  Here each key's timeline is cut into fixed time buckets:

1. ``lead()`` within ``(key, bucket)`` finds the next row for all rows but the
   last of each bucket, which also learns the first time of its bucket;
2. ``lead()`` over these last rows of a key gives each of them the first time of
   the key's next non-empty bucket; they are bounded by the number of buckets
   spanned, not by the number of rows.

Both kinds of rows come from the same shuffle.

Rows with a NULL time are not sequenced and are returned with a NULL next
time; NULL keys form one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__bucket"
_FIRST = "__bucket_first"


def with_next_time(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    out: str,
    tie_break: Sequence[str] = (),
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Add ``out``: the ``ts`` of the next row of the same keys, ordered by ``ts`` then ``tie_break``.

    The last row of a key gets NULL.  ``bucket_seconds`` bounds how many rows of
    one key a single task sequences (the rows of one key in one bucket).
    """
    keys = list(keys)
    timed = df.where(F.col(ts).isNotNull()).withColumn(
        _BUCKET, F.floor(F.unix_seconds(F.col(ts)) / bucket_seconds).cast("bigint")
    )
    untimed = df.where(F.col(ts).isNull()).withColumn(out, F.lit(None).cast("timestamp"))

    w = Window.partitionBy(*keys, _BUCKET).orderBy(F.col(ts), *[F.col(c) for c in tie_break])
    seq = timed.withColumns({out: F.lead(ts).over(w), _FIRST: F.min(ts).over(w)})
    inner = seq.where(F.col(out).isNotNull())
    last = seq.where(F.col(out).isNull()).withColumn(out, F.lead(_FIRST).over(Window.partitionBy(*keys).orderBy(_BUCKET)))
    return inner.unionByName(last).drop(_BUCKET, _FIRST).unionByName(untimed)


def with_running_sums(df: DataFrame, key: str, ts: str, sums: dict[str, str], bucket_seconds: int = 86400) -> DataFrame:
    """Add, for every ``name: column`` of ``sums``, the sum of ``column`` over the key's rows up to and including ``ts``.

    ``df`` holds one row per key and time, neither of them NULL.  As above, rows are
    ordered within time buckets, and one row per bucket carries the sums across them.
    """
    rows = df.withColumn(_BUCKET, F.floor(F.unix_seconds(F.col(ts)) / bucket_seconds).cast("bigint"))
    buckets = rows.groupBy(key, _BUCKET).agg(*[F.sum(c).alias(name) for name, c in sums.items()])
    earlier = Window.partitionBy(key).orderBy(_BUCKET)
    buckets = buckets.select(key, _BUCKET, *[(F.sum(name).over(earlier) - F.col(name)).alias(f"__{name}") for name in sums])
    within = Window.partitionBy(key, _BUCKET).orderBy(ts)
    return (rows.select("*", *[F.sum(c).over(within).alias(name) for name, c in sums.items()]).join(buckets, [key, _BUCKET])
            .withColumns({name: F.col(name) + F.col(f"__{name}") for name in sums}).select(*df.columns, *sums))
