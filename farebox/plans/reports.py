"""Reporting jobs over the tables stored under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import common, fares, forecast, network, performance, retention, revenue, riders
from farebox.session import scratch_path, stored
from farebox.sources import sinks
from farebox.sources.tables import Tables


def user_count(spark: SparkSession, base: str) -> DataFrame:
    return riders.user_count(Tables(spark, base).users)


def active_user_count(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return riders.active_user_count(t.users, t.cards)


def latest_user(spark: SparkSession, base: str) -> DataFrame:
    return riders.latest_user(Tables(spark, base).users)


def users_without_cards(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return riders.users_without_cards(t.users, t.cards)


def card_balance(spark: SparkSession, base: str) -> DataFrame:
    return riders.card_balance(Tables(spark, base).cards)


def recharge_history(spark: SparkSession, base: str) -> DataFrame:
    return riders.recharge_history(Tables(spark, base).recharges)


def card_trips(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return riders.card_trips(t.trips, t.cards, t.stations, t.fares)


def sample_funded_cards(spark: SparkSession, base: str) -> DataFrame:
    return riders.sample_funded_cards(Tables(spark, base).cards)


def card_activity_summary(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return riders.card_activity_summary(t.cards, t.trips, t.recharges)


def inactive_card_balances(spark: SparkSession, base: str) -> DataFrame:
    return riders.inactive_card_balances(Tables(spark, base).cards)


def blocked_cards(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return riders.blocked_cards(t.cards, t.trips)


def card_ledger(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return riders.card_ledger(t.cards, t.recharges, t.trips, t.fares)


def total_revenue(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return revenue.total_revenue(t.trips, t.fares)


def revenue_by_locality(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return revenue.revenue_by_locality(t.trips, t.fares, t.stations, t.locations)


def trip_totals(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return revenue.trip_totals(t.trips, t.fares)


def trips_by_locality(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return revenue.trips_by_locality(t.trips, t.fares, t.stations, t.locations)


def daily_trip_totals(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return revenue.daily_trip_totals(t.trips, t.fares)


def route_ridership(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return revenue.route_ridership(t.trips, t.fares, t.routes)


def revenue_by_fare_type(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return revenue.revenue_by_fare_type(t.trips, t.fares)


def revenue_by_concessionaire(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return revenue.revenue_by_concessionaire(t.trips, t.routes, t.fares)


def daily_recharge_totals(spark: SparkSession, base: str) -> DataFrame:
    return revenue.daily_recharge_totals(Tables(spark, base).recharges)


def approx_daily_riders(spark: SparkSession, base: str) -> DataFrame:
    return revenue.approx_daily_riders(Tables(spark, base).trips)


def approx_route_riders(spark: SparkSession, base: str) -> DataFrame:
    return revenue.approx_route_riders(Tables(spark, base).trips)


def station_boardings(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return revenue.station_boardings(t.trips, t.stations)


def hourly_boardings(spark: SparkSession, base: str) -> DataFrame:
    return revenue.hourly_boardings(Tables(spark, base).trips)


def list_stations(spark: SparkSession, base: str) -> DataFrame:
    return network.list_stations(Tables(spark, base).stations)


def station_identifiers(spark: SparkSession, base: str) -> DataFrame:
    return network.station_identifiers(Tables(spark, base).stations)


def station_details(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return network.station_details(t.stations, t.routes, t.intermediate_stations)


def route_codes(spark: SparkSession, base: str) -> DataFrame:
    return network.route_codes(Tables(spark, base).routes)


def route_details(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return network.route_details(t.routes, t.intermediate_stations, t.stations)


def route_stations(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return network.route_stations(t.routes, t.intermediate_stations, t.stations)


def route_membership(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return network.route_membership(t.routes, t.intermediate_stations)


def serviceable_routes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return network.serviceable_routes(t.routes, t.intermediate_stations, t.stations)


def trips_route_check(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return network.trips_route_check(t.trips, t.routes, t.intermediate_stations)


def station_alerts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return network.station_alerts(t.alerts, t.stations)


def next_arrivals(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return network.next_arrivals(t.arrivals, t.stations)


def line_punctuality(spark: SparkSession, base: str) -> DataFrame:
    return network.line_punctuality(Tables(spark, base).arrivals)


def route_alerts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return network.route_alerts(t.routes, t.intermediate_stations, t.alerts)


def locality_mismatches(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return network.locality_mismatches(t.stations, t.locations)


def resolve_trip_fares(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return fares.resolve_trip_fares(t.trips, t.routes, t.fares)


def detect_transfers(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return fares.detect_transfers(t.trips, t.routes)


def transfer_groups(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return fares.transfer_groups(t.trips, t.routes)


def journey_summary(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return fares.journey_summary(t.trips, t.routes, t.fares)


def fare_discrepancies(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return fares.fare_discrepancies(t.trips, t.routes, t.fares)


def transfer_rate_by_locality(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return fares.transfer_rate_by_locality(t.trips, t.routes, t.stations, t.locations)


def export_route_details_json(spark: SparkSession, base: str) -> DataFrame:
    """Route details as one JSON document per active route (nulls kept, stops nested)."""
    t = Tables(spark, base)
    details = network.route_details(t.routes, t.intermediate_stations, t.stations)
    return sinks.as_json(details, ["route_code", "route_name", "route_type", "stations"]) \
        .select("route_code", "json")


def write_route_details_json(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write the route-detail documents as JSON lines files under ``out``."""
    docs = export_route_details_json(spark, base)
    docs.select("json").write.mode("overwrite").text(out)
    return docs


def refresh_locality_totals(spark: SparkSession, base: str, out: str | None = None,
                            cutoff: str = "2024-03-01") -> DataFrame:
    """Refresh a stored trips-by-locality summary with the trips boarded from ``cutoff`` on.

    The summary of trips before ``cutoff`` stands for the stored version
    (written as ``version=0``); only localities the newer trips touch are
    recomputed, and the refreshed summary is written as ``version=1``.
    """
    t = Tables(spark, base)
    out = out or scratch_path(spark, "locality-totals")
    before = F.col("boarding_time") < F.to_timestamp_ntz(F.lit(f"{cutoff} 00:00:00"))
    stored_path, refreshed_path = f"{out}/version=0", f"{out}/version=1"
    revenue.trips_by_locality(t.trips.filter(before), t.fares, t.stations, t.locations) \
        .write.mode("overwrite").parquet(stored_path)
    stored = spark.read.parquet(stored_path)
    changes = revenue.trips_by_locality(t.trips.filter(~before), t.fares, t.stations, t.locations)
    refreshed = common.refresh_summary(stored, changes, ["locality"],
                                       ["total_trips", "completed_trips", "active_trips", "total_revenue"])
    refreshed.write.mode("overwrite").parquet(refreshed_path)
    return spark.read.parquet(refreshed_path).orderBy(F.desc("total_trips"), F.asc("locality"))


def forecast_station_demand(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return forecast.forecast_station_demand(t.trips, t.stations)


def route_load_profile(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return network.route_load_profile(t.trips, t.routes, t.intermediate_stations)


def card_balance_history(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return riders.card_balance_history(t.cards, t.recharges, t.trips, t.fares)


def journey_fare_audit(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return fares.journey_fare_audit(t.trips, t.routes, t.fares)


def origin_destination_flows(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return fares.origin_destination_flows(t.trips, t.routes)


def station_documents(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return network.station_documents(t.stations, t.routes, t.intermediate_stations, t.alerts, t.arrivals).drop("station_code")


def write_station_documents(spark: SparkSession, base: str, out: str) -> None:
    """Write the station documents under ``out``, ordered by code, for :func:`station_document`."""
    t = Tables(spark, base)
    pages = network.station_documents(t.stations, t.routes, t.intermediate_stations, t.alerts, t.arrivals)
    pages.repartitionByRange("station_code").sortWithinPartitions("station_code").write.mode("overwrite").parquet(out)


def station_document(spark: SparkSession, out: str, station_code: str) -> DataFrame:
    """The written documents of the stations with this code (codes are mostly unique)."""
    return spark.read.schema("station_id bigint, station_code string, json string").parquet(out).filter(F.col("station_code") == station_code)


def card_documents(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return riders.card_documents(t.cards, t.recharges, t.trips, t.stations, t.fares)


def write_card_documents(spark: SparkSession, base: str, out: str) -> None:
    """Write the card documents under ``out``, ordered by card, for :func:`card_document`."""
    card_documents(spark, base).repartitionByRange("card_id").sortWithinPartitions("card_id").write.mode("overwrite").parquet(out)


def card_document(spark: SparkSession, out: str, card_id: int) -> DataFrame:
    """The written document of one card, or no row; files and row groups of other cards are skipped."""
    return spark.read.schema("card_id bigint, json string").parquet(out).filter(F.col("card_id") == card_id)


def operator_clearing(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return fares.operator_clearing(t.trips, t.routes, t.fares)


def cloned_cards(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return riders.cloned_cards(t.trips, t.stations)


def station_performance(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return performance.station_performance(t.stations, t.trips, t.alerts)


def route_documents(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return network.route_documents(t.routes, t.intermediate_stations, t.stations, t.alerts, t.arrivals)


def write_route_documents(spark: SparkSession, base: str, out: str) -> None:
    """Write the route documents under ``out``, ordered by code, for :func:`route_document`."""
    route_documents(spark, base).repartitionByRange("route_code").sortWithinPartitions("route_code").write.mode("overwrite").parquet(out)


def route_document(spark: SparkSession, out: str, route_code: str) -> DataFrame:
    """The written documents of all routes with this code; files and row groups of other codes are skipped."""
    return spark.read.schema("route_id bigint, route_code string, json string").parquet(out).filter(F.col("route_code") == route_code)


def revenue_forecast(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return forecast.revenue_forecast(t.trips, t.fares)


def card_return_scores(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return retention.card_return_scores(t.cards, t.trips, t.recharges)


def rider_segments(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return retention.rider_segments(stored(retention.rider_profiles(t.trips, t.recharges), "rider-profiles"))
