"""Jobs that build models and reports straight from the raw tables.

Each ``run_*`` function takes a Spark session and the folder holding the raw
tables and returns the model as a DataFrame (lazily; nothing is collected).
:class:`RawModels` wires the layers together the same way for every job, so a
report and the model it reads are always computed identically.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ridestar.plans import drivers, marts, reports, riders, staging, trips
from ridestar.sources.raw import read_raw
from ridestar.sources.store import TableStore, new_run_folder


def fact_models(spark: SparkSession, raw_root: str, as_of: dt.date | str | None = None) -> RawModels:
    """Models whose staged trips are stored once under the shared work folder."""
    return RawModels(spark, raw_root, as_of, TableStore(spark, new_run_folder(spark, "staged")))


class RawModels:
    """The model layers computed from the raw tables of one folder.

    With ``store`` the staged trips are written there once and read back:
    the trip fact reads staged trips twice (the trips themselves and the
    global surge percentiles), and Spark does not share that deduplication
    shuffle between the two branches, so storing it replaces a second full
    shuffle of the largest table by one columnar write and read, and cuts
    the lineage.
    """

    def __init__(self, spark: SparkSession, raw_root: str, as_of: dt.date | str | None = None,
                 store: TableStore | None = None):
        self.spark = spark
        self.raw_root = raw_root
        self.as_of = as_of
        self.store = store

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.raw_root, name)

    def _kept(self, name: str, df: DataFrame) -> DataFrame:
        return df if self.store is None else self.store.write(name, df)

    @cached_property
    def staged_trips(self) -> DataFrame:
        return self._kept("staged_trips", staging.stage_trips(self.raw("trips")))

    @cached_property
    def staged_payments(self) -> DataFrame:
        return staging.stage_payments(self.raw("payments"))

    @cached_property
    def staged_cities(self) -> DataFrame:
        return staging.stage_cities(self.raw("cities"))

    @cached_property
    def staged_drivers(self) -> DataFrame:
        return staging.stage_drivers(self.raw("drivers"))

    @cached_property
    def staged_riders(self) -> DataFrame:
        return staging.stage_riders(self.raw("riders"))

    @cached_property
    def staged_events(self) -> DataFrame:
        return staging.stage_driver_status_events(self.raw("driver_status_events"))

    @cached_property
    def enriched(self) -> DataFrame:
        return trips.enrich_trips(self.staged_trips, self.staged_cities)

    @cached_property
    def thresholds_exact(self) -> DataFrame:
        return trips.surge_thresholds(self.staged_trips, exact=True)

    @cached_property
    def fct_trips(self) -> DataFrame:
        return trips.fct_trips(self.enriched, self.staged_payments, self.thresholds_exact)

    @cached_property
    def unflagged_trips(self) -> DataFrame:
        return trips.fct_trips_without_flags(self.enriched, self.staged_payments)

    @cached_property
    def sessions(self) -> DataFrame:
        return drivers.online_sessions(self.staged_events)

    @cached_property
    def driver_summary(self) -> DataFrame:
        return drivers.driver_trip_summary(self.enriched, self.as_of)

    @cached_property
    def driver_activity(self) -> DataFrame:
        return drivers.driver_activity(self.sessions)

    @cached_property
    def rider_ltv(self) -> DataFrame:
        return riders.rider_lifetime_value(self.enriched, self.staged_riders, self.as_of)

    @cached_property
    def dim_drivers(self) -> DataFrame:
        return marts.dim_drivers(self.staged_drivers, self.driver_summary, self.driver_activity)

    @cached_property
    def dim_riders(self) -> DataFrame:
        return marts.dim_riders(self.rider_ltv)

    @cached_property
    def dim_cities(self) -> DataFrame:
        return marts.dim_cities(self.staged_cities)


# -- intermediate models ------------------------------------------------------

def run_collapse_payments(spark: SparkSession, raw_root: str) -> DataFrame:
    """Staged payments reduced to one row per trip."""
    return trips.collapse_payments(RawModels(spark, raw_root).staged_payments)


def run_trips_enriched(spark: SparkSession, raw_root: str) -> DataFrame:
    """Staged trips with city, duration and surge breakdown."""
    return RawModels(spark, raw_root).enriched


def run_surge_thresholds(spark: SparkSession, raw_root: str) -> DataFrame:
    """One row of surge statistics with approximate percentiles."""
    return trips.surge_thresholds(RawModels(spark, raw_root).staged_trips)


def run_surge_thresholds_exact(spark: SparkSession, raw_root: str) -> DataFrame:
    """One row of surge statistics with exact discrete percentiles."""
    return RawModels(spark, raw_root).thresholds_exact


def run_trips_flagged(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per trip fraud signals, score and tier (thresholds from the exact percentiles)."""
    m = fact_models(spark, raw_root)
    return trips.flag_trips(m.enriched, m.staged_payments, m.thresholds_exact)


def run_trips_revenue(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per trip revenue from fare and collapsed payments."""
    m = RawModels(spark, raw_root)
    return trips.trips_revenue(m.enriched, m.staged_payments)


def run_driver_trip_summary(spark: SparkSession, raw_root: str, as_of=None) -> DataFrame:
    """Per driver lifetime trip metrics, recency and churn."""
    return RawModels(spark, raw_root, as_of).driver_summary


def run_online_sessions(spark: SparkSession, raw_root: str) -> DataFrame:
    """Driver online sessions from the staged status events."""
    return RawModels(spark, raw_root).sessions


def run_driver_activity(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per driver online hours and sessions."""
    return RawModels(spark, raw_root).driver_activity


def run_rider_lifetime_value(spark: SparkSession, raw_root: str, as_of=None) -> DataFrame:
    """Per registered rider lifetime value."""
    return RawModels(spark, raw_root, as_of).rider_ltv


def run_driver_city_performance(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per driver and city trip metrics."""
    return drivers.driver_city_performance(RawModels(spark, raw_root).enriched)


# -- reports ------------------------------------------------------------------

def run_daily_city_revenue(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.daily_city_revenue(RawModels(spark, raw_root).unflagged_trips)


def run_revenue_split(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.revenue_split(RawModels(spark, raw_root).unflagged_trips)


def run_payment_failure_rate(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.payment_failure_rate(RawModels(spark, raw_root).unflagged_trips)


def run_surge_impact(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.surge_impact(RawModels(spark, raw_root).unflagged_trips)


def run_fraud_monitor(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.fraud_monitor(fact_models(spark, raw_root).fct_trips)


def run_top_drivers(spark: SparkSession, raw_root: str, as_of=None) -> DataFrame:
    return reports.top_drivers(RawModels(spark, raw_root, as_of).dim_drivers)


def run_driver_churn(spark: SparkSession, raw_root: str, as_of=None) -> DataFrame:
    return reports.driver_churn(RawModels(spark, raw_root, as_of).dim_drivers)


def run_rider_value(spark: SparkSession, raw_root: str, as_of=None) -> DataFrame:
    return reports.rider_value(RawModels(spark, raw_root, as_of).dim_riders)
