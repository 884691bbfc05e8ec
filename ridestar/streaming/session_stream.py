"""Driver online sessions maintained from a stream of status events, late events included.

Each micro-batch:

1. upserts its events into the staged events table (version guard; replays
   and older versions change nothing);
2. finds, per touched driver, the earliest time the batch touches (new event
   times and the old times of events it replaced) and the cut: the driver's
   latest stored event strictly before that time;
3. recomputes that driver's sessions from the staged events at or after the
   cut, and replaces the stored sessions starting at or after the cut.

Sessions starting before the cut end at or before it and cannot change, so
the revision is exact; for an in-order stream it touches only each driver's
most recent events, however active the driver.  Exactly-once effect follows
from version-pinned writes, as in :mod:`ridestar.streaming.staging_stream`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.operators.dedup import latest_per_key
from ridestar.operators.joins import broadcast_if_small
from ridestar.plans.drivers import online_sessions
from ridestar.plans.loads import staged_name
from ridestar.plans.staging import clean_driver_status_events
from ridestar.sources.store import TableStore, new_run_folder
from ridestar.streaming.staging_stream import raw_stream, step_name

EVENTS = staged_name("driver_status_events")
SESSIONS = "driver_sessions"
SESSION_SCHEMA = "driver_id bigint, online_at timestamp, offline_at timestamp, session_duration_minutes bigint"


def _null_safe(a: DataFrame, b: DataFrame, col: str):
    return a[col].eqNullSafe(b[col])


def apply_event_batch(store: TableStore, batch: DataFrame, step: str) -> None:
    """Fold one micro-batch of events into the stored events and revise the sessions that it touches."""
    staged = latest_per_key(clean_driver_status_events(batch), "event_id", "event_timestamp")
    old_events = store.read(EVENTS, before=step)
    staged = store.append(EVENTS, staged, "event_id", "event_timestamp", step)
    events = store.read(EVENTS)
    if store.read(SESSIONS, before=step) is None:
        # The events may have been loaded by other jobs before this stream began.
        store.write(SESSIONS, online_sessions(events), step=step)
        return

    touched = staged.select("driver_id", "event_timestamp")
    if old_events is not None:
        replaced = old_events.join(staged.select("event_id"), "event_id", "left_semi")
        touched = touched.unionByName(replaced.select("driver_id", "event_timestamp"))
    first_touch = (touched.where(F.col("event_timestamp").isNotNull())
                   .groupBy("driver_id").agg(F.min("event_timestamp").alias("__touch")))
    # One row per touched driver: broadcast (after a size check) so stored events are
    # never shuffled by driver, however many events a hot driver has.
    first_touch = broadcast_if_small(first_touch)
    if old_events is None:
        cuts = first_touch.withColumnRenamed("__touch", "__cut")
    else:
        before = old_events.join(first_touch, _null_safe(old_events, first_touch, "driver_id")) \
            .where(F.col("event_timestamp") < F.col("__touch")) \
            .groupBy(old_events["driver_id"]).agg(F.max("event_timestamp").alias("__prev"))
        cuts = first_touch.join(before, _null_safe(first_touch, before, "driver_id"), "left").select(
            first_touch["driver_id"], F.coalesce(F.col("__prev"), F.col("__touch")).alias("__cut"))
    cuts = broadcast_if_small(store.write("session_cuts", cuts, step=step))

    tail = events.join(cuts, _null_safe(events, cuts, "driver_id")) \
        .where(F.col("event_timestamp") >= F.col("__cut")).select(events["*"])
    fresh = online_sessions(tail)
    old_sessions = store.read(SESSIONS, before=step)
    kept = old_sessions.join(cuts, _null_safe(old_sessions, cuts, "driver_id"), "left") \
        .where(F.col("__cut").isNull() | (F.col("online_at") < F.col("__cut"))).select(old_sessions["*"])
    store.write(SESSIONS, kept.unionByName(fresh), step=step)


def session_stream(spark: SparkSession, raw_root: str, store: TableStore, checkpoint: str,
                   available_now: bool = True):
    writer = (raw_stream(spark, raw_root, "driver_status_events").writeStream
              .foreachBatch(lambda df, bid: apply_event_batch(store, df, step_name(checkpoint, bid)))
              .option("checkpointLocation", checkpoint)
              .queryName("driver_sessions"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_stream_driver_sessions(spark: SparkSession, raw_root: str, store: TableStore | None = None,
                               checkpoint: str | None = None) -> DataFrame:
    """Process all landed status-event files through the session stream and return the sessions."""
    root = new_run_folder(spark, "stream_sessions")
    store = store or TableStore(spark, f"{root}/tables")
    session_stream(spark, raw_root, store, checkpoint or f"{root}/checkpoint").awaitTermination()
    out = store.read(SESSIONS)
    return out if out is not None else spark.createDataFrame([], SESSION_SCHEMA)
