"""Exact ranks over many tasks, without ordering all values in one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 200


def with_rows_upto(counts: DataFrame, value: str, n: str = "n") -> DataFrame:
    """Add ``upto`` (rows whose value is at most this one) and ``total`` to rows of distinct values and their counts.

    Values are cut into ranges at approximate quantiles.  Each range is ordered
    on its own, and one row for each range carries the sums across them, so the
    result is exact however rough the cuts are.  ``counts`` is read twice: store
    it first if it is costly to compute.
    """
    cuts = counts.agg(F.percentile_approx(value, [i / RANGES for i in range(1, RANGES)], 10 * RANGES)).first()[0] or []
    kind = counts.schema[value].dataType
    edges = F.array(*[F.lit(c).cast(kind) for c in sorted(set(cuts))]).cast(f"array<{kind.simpleString()}>")
    rows = counts.withColumn("__range", F.size(F.filter(edges, lambda e: e < F.col(value))))
    ranges = rows.groupBy("__range").agg(F.sum(n).alias("__n"))
    before = F.sum("__n").over(Window.orderBy("__range")) - F.col("__n")
    ranges = ranges.select("__range", before.alias("__before"), F.sum("__n").over(Window.partitionBy()).alias("total"))
    within = F.sum(n).over(Window.partitionBy("__range").orderBy(value))
    return (rows.withColumn("__within", within).join(F.broadcast(ranges), "__range")
            .select(*counts.columns, (F.col("__before") + F.col("__within")).alias("upto"), "total"))
