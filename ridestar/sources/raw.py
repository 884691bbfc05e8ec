"""Reading the landed raw tables.

Each raw table lives at ``<root>/<name>.parquet`` (a file or a folder of
parts).  Tables are always read with their declared schema so that a drifting
file never changes column types silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.sources.schemas import RAW_SCHEMAS


def raw_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(root, name))


def read_raw_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_raw(spark, root, n) for n in (names or RAW_SCHEMAS)}


def with_landing_position(spark: SparkSession, root: str, name: str, col: str = "landing_pos") -> DataFrame:
    """Raw rows with their landing position: file order, then row order in the file.

    The position is ``file_offset + row_index`` where ``file_offset`` is the
    number of rows in all earlier files (files sorted by path).  Only the
    per-file row counts (one row per file) reach the driver, so this stays
    distributed however large the table is.
    """
    df = read_raw(spark, root, name).select("*", F.col("_metadata.file_path").alias("_file"),
                                            F.col("_metadata.row_index").alias("_row"))
    counts = df.groupBy("_file").count().orderBy("_file").collect()
    offsets, total = [], 0
    for r in counts:
        offsets.append((r["_file"], total))
        total += r["count"]
    offs = spark.createDataFrame(offsets, "_file string, _offset bigint")
    return (
        df.join(F.broadcast(offs), "_file")
        .withColumn(col, F.col("_offset") + F.col("_row"))
        .drop("_file", "_row", "_offset")
    )
