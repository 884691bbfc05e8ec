"""The trip fact kept current from streams of raw trips and payments.

Both raw tables are read as streams and merged into one stream (rows tagged
with their source), so one checkpoint tracks progress and one micro-batch
function updates the staged tables and the fact together with
:func:`ridestar.plans.pipeline.apply_trip_changes`: late payments update
their trip's revenue and fraud columns, newer trip versions replace older
ones, and every extreme-surge flag is recomputed when p99 moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.plans.models import RawModels
from ridestar.plans.pipeline import FACT, apply_trip_changes
from ridestar.sources.raw import read_raw
from ridestar.sources.schemas import PAYMENTS, TRIPS
from ridestar.sources.store import TableStore, new_run_folder
from ridestar.streaming.staging_stream import raw_stream, step_name

_SRC = "__source"


def apply_batch(store: TableStore, raw_cities: DataFrame, batch: DataFrame, step: str) -> None:
    trips = batch.where(F.col(_SRC) == "trips").select(*TRIPS.fieldNames())
    payments = batch.where(F.col(_SRC) == "payments").select(*PAYMENTS.fieldNames())
    apply_trip_changes(store, trips, payments, raw_cities, step)


def fact_stream(spark: SparkSession, raw_root: str, store: TableStore, checkpoint: str,
                available_now: bool = True):
    trips = raw_stream(spark, raw_root, "trips").withColumn(_SRC, F.lit("trips"))
    payments = raw_stream(spark, raw_root, "payments").withColumn(_SRC, F.lit("payments"))
    merged = trips.unionByName(payments, allowMissingColumns=True)
    cities = read_raw(spark, raw_root, "cities")
    writer = (merged.writeStream
              .foreachBatch(lambda df, bid: apply_batch(store, cities, df, step_name(checkpoint, bid)))
              .option("checkpointLocation", checkpoint)
              .queryName("fct_trips"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_stream_fct_trips(spark: SparkSession, raw_root: str, store: TableStore | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Process all landed trip and payment files through the fact stream and return the fact."""
    root = new_run_folder(spark, "stream_fct")
    store = store or TableStore(spark, f"{root}/tables")
    fact_stream(spark, raw_root, store, checkpoint or f"{root}/checkpoint").awaitTermination()
    fact = store.read(FACT)
    return fact if fact is not None else RawModels(spark, raw_root).fct_trips.limit(0)
