"""Continuous staging of raw tables with Structured Streaming.

Raw files are read as a stream with the declared schema.  Every micro-batch
is cleaned, reduced to the latest row per key and added to the staged table as
a part; the latest row of a key counts, whatever the arrival order.  Unlike
cursor-based loading, rows landing late with old times are not lost.

Exactly-once effect: every write carries the name of its stream and
micro-batch.  Spark's checkpoint records which micro-batches committed; one that
is replayed after a failure finds its name on a committed version and so never
applies twice.  Version numbers stay free, so a stream can continue a table that
batch jobs have loaded.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession

from ridestar.operators.dedup import latest_per_key
from ridestar.plans.loads import staged_name
from ridestar.plans.staging import CLEANERS
from ridestar.sources.schemas import KEYS, RAW_SCHEMAS
from ridestar.sources.store import TableStore, new_run_folder


def raw_stream(spark: SparkSession, raw_root: str, table: str, max_bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """The raw table as a stream of newly landed files (declared schema, oldest files first).

    Every micro-batch updates tables, which costs much the same however few rows
    it brings.  So micro-batches are bounded by size, not by a number of files: a
    backlog of many small files takes few of them.

    The path is given as a one-name glob, which the file source accepts
    whether the table is a single file or a folder of parts.
    """
    return (spark.readStream.schema(RAW_SCHEMAS[table])
            .option("maxBytesPerTrigger", max_bytes_per_trigger)
            .option("latestFirst", "false")
            .parquet(f"{raw_root.rstrip('/')}/{{{table}.parquet}}"))


def step_name(checkpoint: str, batch_id: int) -> str:
    """Names a micro-batch of the stream that keeps its progress in ``checkpoint``."""
    return f"{zlib.crc32(checkpoint.encode()):08x}-{batch_id}"


def upsert_micro_batch(store: TableStore, table: str, batch: DataFrame, step: str) -> None:
    """Apply one micro-batch of raw rows to the staged table."""
    key, version = KEYS[table]
    store.append(staged_name(table), latest_per_key(CLEANERS[table](batch), key, version), key, version, step)


def stage_stream(spark: SparkSession, raw_root: str, table: str, store: TableStore, checkpoint: str,
                 available_now: bool = True):
    """Start the staging stream of ``table``; returns the running query."""
    writer = (raw_stream(spark, raw_root, table).writeStream
              .foreachBatch(lambda df, bid: upsert_micro_batch(store, table, df, step_name(checkpoint, bid)))
              .option("checkpointLocation", checkpoint)
              .queryName(f"stage_{table}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _run(spark: SparkSession, raw_root: str, table: str, store: TableStore | None, checkpoint: str | None) -> DataFrame:
    root = new_run_folder(spark, f"stream_{table}")
    store = store or TableStore(spark, f"{root}/tables")
    q = stage_stream(spark, raw_root, table, store, checkpoint or f"{root}/checkpoint")
    q.awaitTermination()
    return store.read(staged_name(table))


def run_stream_stage_trips(spark: SparkSession, raw_root: str, store: TableStore | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Process all landed trip files through the staging stream and return the staged table.

    A given ``store`` and ``checkpoint`` are continued where the last run left them.
    """
    return _run(spark, raw_root, "trips", store, checkpoint)


def run_stream_stage_payments(spark: SparkSession, raw_root: str, store: TableStore | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """The same for payments."""
    return _run(spark, raw_root, "payments", store, checkpoint)


def run_stream_stage_driver_events(spark: SparkSession, raw_root: str, store: TableStore | None = None,
                                   checkpoint: str | None = None) -> DataFrame:
    """The same for driver status events."""
    return _run(spark, raw_root, "driver_status_events", store, checkpoint)
