"""Small hand-built cases for the stated rules (empty tables, ties, edge times, odd rows)."""

from __future__ import annotations

import datetime as dt
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farebox.operators import fares, forecast, network, revenue, riders, settlement
from farebox.schemas import SCHEMAS
from farebox.session import stored
from farebox.sources import commands as cmd

T0 = dt.datetime(2024, 1, 20, 12, 0, 0)


def table(spark, name, rows):
    """A table with its declared schema; rows give the leading columns, the rest are NULL."""
    schema = SCHEMAS[name]
    width = len(schema.fields)
    return spark.createDataFrame([tuple(r) + (None,) * (width - len(r)) for r in rows], schema)


def D(x):
    return Decimal(str(x)).quantize(Decimal("0.01"))


def test_counts_on_empty_and_single_rows(spark):
    users0, cards0 = table(spark, "users", []), table(spark, "cards", [])
    assert riders.user_count(users0).first()["total_users"] == 0
    assert riders.active_user_count(users0, cards0).first()["active_users_count"] == 0
    assert riders.latest_user(users0).count() == 0
    users = table(spark, "users", [(1, "John", "Doe", T0)])
    cards = table(spark, "cards", [(10, 1, "active", D(5)), (11, 1, "Active", D(5)), (12, None, "active", D(5))])
    assert riders.user_count(users).first()["total_users"] == 1
    assert riders.active_user_count(users, cards).first()["active_users_count"] == 1
    assert riders.latest_user(users).first().asDict() == {"user_id": 1, "full_name": "John Doe"}


def test_latest_user_treats_null_date_as_newest_and_skips_null_parts(spark):
    users = table(spark, "users", [(1, "Ana", "Ruiz", T0), (2, None, "Solo", None), (3, "Eva", None, T0)])
    assert riders.latest_user(users).first().asDict() == {"user_id": 2, "full_name": "Solo"}


def test_two_revenues_are_kept_apart(spark):
    trips = table(spark, "trips", [
        (1, 9, 100, None, None, 1, 2, T0, T0 + dt.timedelta(minutes=20), 2),
        (2, 9, 100, None, None, 1, None, T0, None, 2),
        (3, 9, 100, None, None, 1, 2, T0, T0 + dt.timedelta(minutes=20), 77)])
    fare_rows = table(spark, "fares", [(2, "STANDARD_SITP", D(2950), dt.date(2024, 1, 1), None)])
    assert revenue.total_revenue(trips, fare_rows).first()["total_revenue"] == D(5900)
    t = revenue.trip_totals(trips, fare_rows).first().asDict()
    assert t == {"total_trips": 3, "completed_trips": 2, "active_trips": 1, "total_revenue": D(2950)}
    empty = revenue.trip_totals(trips.limit(0), fare_rows).first().asDict()
    assert empty == {"total_trips": 0, "completed_trips": 0, "active_trips": 0, "total_revenue": D(0)}


def test_locality_merges_shared_names_and_drops_missing_locations(spark):
    locations = table(spark, "locations", [(1, "Centro"), (2, "Centro"), (3, "Norte")])
    stations = table(spark, "stations", [(10, "A", "a", "STOP", True, 1), (11, "B", "b", "STOP", True, 2),
                                          (12, "C", "c", "STOP", True, None), (13, "D", "d", "STOP", True, 99)])
    trips = table(spark, "trips", [(i, 9, 100, None, None, s, None, T0, None, 2)
                                   for i, s in enumerate([10, 11, 12, 13, None])])
    fare_rows = table(spark, "fares", [(2, "STANDARD_SITP", D(2950), dt.date(2024, 1, 1), None)])
    rows = revenue.trips_by_locality(trips, fare_rows, stations, locations).collect()
    assert [(r.locality, r.total_trips, r.active_trips) for r in rows] == [("Centro", 2, 2)]


def test_tariff_rules_validity_future_start_and_fallbacks(spark):
    fare_rows = table(spark, "fares", [
        (1, "STANDARD_SITP", D(2750), dt.date(2023, 1, 1), dt.date(2024, 1, 20)),
        (2, "STANDARD_SITP", D(2950), dt.date(2024, 1, 21), dt.date(2024, 1, 19)),
        (3, "STANDARD_SITP", D(3100), dt.date(2025, 1, 1), None)])
    days = spark.createDataFrame([(dt.date(2024, 1, 20),)], "day date")
    loose = fares.tariff_calendar(days, fare_rows).filter(F.col("wanted_type") == "STANDARD_SITP").first()
    strict = fares.tariff_calendar(days, fare_rows, strict_start=True) \
        .filter(F.col("wanted_type") == "STANDARD_SITP").first()
    assert loose["fare_id"] == 3 and strict["fare_id"] == 1
    transfer = fares.tariff_calendar(days, fare_rows).filter(F.col("wanted_type") == "TRANSFER_0_COST").first()
    assert transfer["fare_id"] == 3
    none = fares.tariff_calendar(days, fare_rows.limit(0)).first()
    assert (none["fare_id"], none["fare_type"], none["value"]) == (1, "STANDARD_SITP", D(2950))


def _transfer_trips(spark, rows):
    return table(spark, "trips", [(tid, 5, route, None, None, 1, 2, b, e, 2, None, "g")
                                  for tid, route, b, e in rows])


def test_transfer_window_is_inclusive_from_boarding(spark):
    routes = table(spark, "routes", [(1, "A", "a", "BUS", True), (2, "B", "b", "BUS", True)])
    t = lambda m: T0 + dt.timedelta(minutes=m)
    exact = _transfer_trips(spark, [(1, 1, t(0), t(10)), (2, 2, t(90), t(100))])
    late = _transfer_trips(spark, [(1, 1, t(0), t(10)), (2, 2, t(90) + dt.timedelta(seconds=1), t(100))])
    got = {r.trip_id: r.is_transfer for r in fares.detect_transfers(exact, routes).collect()}
    assert got == {1: False, 2: True}
    got = {r.trip_id: r.is_transfer for r in fares.detect_transfers(late, routes).collect()}
    assert got == {1: False, 2: False}


def test_transfer_candidate_is_chosen_by_end_time(spark):
    routes = table(spark, "routes", [(1, "A", "a", "BUS", True), (2, "B", "b", "BUS", True)])
    at = lambda h, m: dt.datetime(2024, 1, 20, h, m)
    trips = _transfer_trips(spark, [(1, 1, at(8, 0), at(9, 10)), (2, 2, at(8, 10), at(8, 30)),
                                    (3, 2, at(8, 40), at(9, 0))])
    got = {r.trip_id: (r.previous_trip_id, r.is_transfer) for r in fares.detect_transfers(trips, routes).collect()}
    assert got[3] == (1, True)


def test_chains_restart_the_window_and_cross_midnight(spark):
    routes = table(spark, "routes", [(1, "A", "a", "BUS", True), (2, "B", "b", "BUS", True)])
    at = lambda d, h, m: dt.datetime(2024, 1, d, h, m)
    trips = _transfer_trips(spark, [(1, 1, at(20, 22, 0), at(20, 22, 30)), (2, 2, at(20, 23, 20), at(20, 23, 50)),
                                    (3, 1, at(21, 0, 40), at(21, 1, 0)), (4, 1, at(21, 1, 30), at(21, 1, 40))])
    got = {r.trip_id: (r.root_trip_id, r.leg) for r in fares.transfer_groups(trips, routes).collect()}
    assert got == {1: (1, 1), 2: (1, 2), 3: (1, 3), 4: (4, 1)}


def _busy_card(spark):
    """A card that boards every second, 40,000 times without a break; every 50th trip keeps to the route before it."""
    trips = spark.range(40_000).selectExpr(
        "id AS trip_id", "5L AS card_id", "1 + (id + id DIV 50) % 2 AS route_id", "1L AS boarding_station_id", "2L AS disembarking_station_id",
        "TIMESTAMP_NTZ'2024-01-20 12:00:00' + make_dt_interval(0, 0, 0, id) AS boarding_time", "boarding_time + INTERVAL 10 MINUTES AS disembarking_time",
        "2L AS fare_id", "false AS is_transfer", "'g' AS transfer_group_id")
    return trips, table(spark, "routes", [(1, "A", "a", "BUS", True, 1, 2, 7), (2, "B", "b", "BUS", True, 1, 2, 8)])


def _standard_fare(spark):
    return table(spark, "fares", [(2, "STANDARD_SITP", D(2950), T0.date(), None)])


def _within_a_minute(df):
    began = time.monotonic()
    rows = df().collect()
    assert time.monotonic() - began < 60
    return rows


def test_journeys_of_a_card_that_never_pauses(spark):
    trips, routes = _busy_card(spark)
    got = _within_a_minute(lambda: fares.transfer_groups(trips, routes))
    assert sorted(map(tuple, got)) == [(i, i - i % 50, i % 50 + 1) for i in range(40_000)]


def test_fare_audit_of_a_card_that_never_pauses(spark):
    trips, routes = _busy_card(spark)
    got = _within_a_minute(lambda: fares.journey_fare_audit(trips, routes, _standard_fare(spark)))
    assert sorted(map(tuple, got)) == [(i, 5, T0 + dt.timedelta(seconds=i), 50, 50, [*range(i + 1, i + 50)], D(49 * 2950), 0) for i in range(0, 40_000, 50)]


def test_journey_summary_of_a_card_that_never_pauses(spark):
    trips, routes = _busy_card(spark)
    got = _within_a_minute(lambda: fares.journey_summary(trips, routes, _standard_fare(spark)))
    assert sorted(map(tuple, got)) == [(i, 5, 50, T0 + dt.timedelta(seconds=i), T0 + dt.timedelta(seconds=i + 649), D(50 * 2950)) for i in range(0, 40_000, 50)]


def test_clearing_for_a_card_that_never_pauses(spark):
    trips, routes = _busy_card(spark)
    got = _within_a_minute(lambda: fares.operator_clearing(trips, routes, _standard_fare(spark)))
    paid = D(20_000 * 2950)
    assert sorted(map(tuple, got)) == [(7, 20_000, 20_000, paid, paid, D(0)), (8, 20_000, 20_000, paid, paid, D(0))]


def test_flows_of_a_card_that_never_pauses(spark):
    trips, routes = _busy_card(spark)
    got = _within_a_minute(lambda: fares.origin_destination_flows(trips, routes))
    assert [tuple(r) for r in got] == [(1, 2, 800, 1, 800, pytest.approx(649 / 60))]


def _jobs(spark, report, legs):
    """How many jobs ``report`` takes over 3,000 trips of one card, in journeys of ``legs`` trips."""
    trips, routes = _busy_card(spark)
    trips = trips.filter("trip_id < 3000").withColumn("route_id", F.expr(f"1 + (trip_id + trip_id DIV {legs}) % 2"))
    group = f"{report.__name__}-{legs}"
    spark.sparkContext.setJobGroup(group, group)
    try:
        report(trips, routes, *([] if report is fares.origin_destination_flows else [_standard_fare(spark)])).collect()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_clearing_takes_no_more_jobs_for_longer_journeys(spark):
    assert _jobs(spark, fares.operator_clearing, 1000) == _jobs(spark, fares.operator_clearing, 2)


def test_flows_takes_no_more_jobs_for_longer_journeys(spark):
    assert _jobs(spark, fares.origin_destination_flows, 1000) == _jobs(spark, fares.origin_destination_flows, 2)


def test_route_views_terminals_and_repeated_stops(spark):
    routes = table(spark, "routes", [(1, "R1", None, "BUS", True, 10, 13)])
    stations = table(spark, "stations", [(s, f"S{s}", f"n{s}", "STOP", True) for s in (10, 11, 12, 13)])
    stops = table(spark, "intermediate_stations", [(1, 10, 1), (1, 11, 2), (1, 11, 3), (1, 12, None)])
    member = {(r.route_id, r.station_id) for r in network.route_membership(routes, stops).collect()}
    assert member == {(1, 10), (1, 11), (1, 12), (1, 13)}
    details = network.route_details(routes, stops, stations).first()
    assert [s.sequence for s in details.stations] == [1, 2, 3, None] and details.route_name == ""
    rs = network.route_stations(routes, stops, stations).first()
    assert [(s.station_id, s.sequence_order) for s in rs.stations] == [(10, 1), (11, 2), (11, 3), (12, None),
                                                                       (13, None)]
    assert rs.total_stations == 5


def test_station_details_zero_coordinates_become_null(spark):
    stations = table(spark, "stations", [(1, "C1", "n", "STOP", True, None, None, 0.0, 0.0)])
    row = network.station_details(stations, table(spark, "routes", []),
                                  table(spark, "intermediate_stations", [])).first()
    assert (row.latitude, row.longitude, row.address, row.routes_serving) == (None, None, "", [])


def test_alerts_in_force_and_arrivals_after_clock(spark):
    stations = table(spark, "stations", [(7, "C7", "n", "STOP", True)])
    alerts = table(spark, "alerts", [
        (1, 7, "maintenance", "m", "low", T0 - dt.timedelta(hours=1), T0 + dt.timedelta(hours=1)),
        (2, 7, "incident", "i", "high", T0 - dt.timedelta(minutes=30), None),
        (3, 7, "maintenance", "m", "low", T0 - dt.timedelta(hours=2), T0 - dt.timedelta(hours=1)),
        (4, 999, "incident", "i", "low", T0, None)])
    got = [r.alert_id for r in network.station_alerts(alerts, stations, as_of=T0).collect()]
    assert got == [2, 1]
    arrivals = table(spark, "arrivals", [(7, "Line 2", "X", T0 + dt.timedelta(minutes=10), "delayed"),
                                         (7, "Line 1", "X", T0 + dt.timedelta(minutes=5), "on_time"),
                                         (7, "Line 1", "X", T0, "on_time")])
    got = [r.line for r in network.next_arrivals(arrivals, stations, as_of=T0).orderBy("position").collect()]
    assert got == ["Line 1", "Line 2"]


def test_validation_rules(spark):
    # Request bodies made up for the test, covering each way a body can break the schema.
    raw = spark.createDataFrame([
        (1, T0, "recharge", '{"card_id": 5, "amount": 12.345}'),
        (2, T0, "recharge", '{"card_id": "5", "amount": 10}'),
        (3, T0, "start", '{"card_id": 5, "route_id": 1, "boarding_station_id": 2, "vehicle_id": 0}'),
        (4, T0, "start", '{"card_id": 5, "route_id": 1, "boarding_station_id": 2, "driver_id": "x"}'),
        (5, T0, "end", '{"trip_id": 9, "disembarking_station_id": true}'),
        (6, T0, "end", '{"trip_id": 9, "disem'),
        (7, T0, "refund", '{"card_id": 5, "amount": 10}'),
        (8, T0, "complete", '{\n  "card_id": 5, "route_id": 1,\n  "boarding_station_id": 2,\n'
                            '  "disembarking_station_id": 3, "channel": "kiosk"\n}'),
        (8, T0, "complete", '{\n  "card_id": 5, "route_id": 1,\n  "boarding_station_id": 2,\n'
                            '  "disembarking_station_id": 3, "channel": "kiosk"\n}'),
        (9, T0, "start", '{"card_id": 5.5, "route_id": 1, "boarding_station_id": 2}'),
    ], SCHEMAS["commands"])
    got = {r.command_id: r for r in cmd.validate_commands(raw).collect()}
    assert len(got) == 9
    assert {k for k, r in got.items() if r.valid} == {1, 3, 8}
    assert got[1].amount == D("12.35") and got[3].vehicle_id is None and got[8].disembarking_station_id == 3


def _settle_tables(spark, balance):
    cards = table(spark, "cards", [(1, None, "active", D(balance))])
    routes = table(spark, "routes", [(1, "R1", "r", "BUS", True, 10, 11), (2, "R2", "r", "BUS", True, 10, 11)])
    stations = table(spark, "stations", [(10, "A", "a", "STOP", True), (11, "B", "b", "STOP", True)])
    fare_rows = table(spark, "fares", [(2, "STANDARD_SITP", D(2950), dt.date(2024, 1, 1), None),
                                       (5, "TRANSFER_0_COST", D(0), dt.date(2024, 1, 1), None)])
    return dict(cards=cards, trips=table(spark, "trips", []), fares=fare_rows, routes=routes, stations=stations,
                intermediate_stations=table(spark, "intermediate_stations", []))


def _run(spark, t, commands):
    raw = spark.createDataFrame([(i + 1, ts, k, p) for i, (ts, k, p) in enumerate(commands)], SCHEMAS["commands"])
    typed = stored(cmd.validate_commands(raw), "typed")
    detail = settlement.decide(typed, t["cards"], t["trips"], t["fares"], t["routes"], t["stations"],
                               t["intermediate_stations"])
    return [r for r in settlement.outcomes(detail).orderBy("command_id").collect()]


def test_price_at_start_debit_at_end_and_blocking(spark):
    t = _settle_tables(spark, 2950)
    at = lambda m: T0 + dt.timedelta(minutes=m)
    out = _run(spark, t, [
        (at(0), "start", '{"card_id": 1, "route_id": 1, "boarding_station_id": 10}'),
        (at(1), "recharge", '{"card_id": 1, "amount": -1}'),
        (at(2), "end", '{"trip_id": 1, "disembarking_station_id": 11}'),
        (at(3), "start", '{"card_id": 1, "route_id": 1, "boarding_station_id": 10}')])
    assert [(r.accepted, r.reason) for r in out] == [(True, None), (True, None), (False, "insufficient_balance"),
                                                      (False, "open_trip_exists")]
    assert out[1].new_balance == D(2949)


def test_sequential_balance_changes_later_decisions(spark):
    t = _settle_tables(spark, 3000)
    t["routes"] = table(spark, "routes", [(1, "C1", "c", "CABLE", True, 10, 11), (2, "R2", "r", "BUS", True, 10, 11)])
    t["fares"] = t["fares"].unionByName(table(spark, "fares", [(4, "STANDARD_CABLE", D(3500), dt.date(2024, 1, 1),
                                                                 None)]))
    at = lambda h: T0 + dt.timedelta(hours=h)
    out = _run(spark, t, [
        (at(0), "complete", '{"card_id": 1, "route_id": 1, "boarding_station_id": 10, "disembarking_station_id": 11}'),
        (at(3), "complete", '{"card_id": 1, "route_id": 2, "boarding_station_id": 10, "disembarking_station_id": 11}')])
    assert [(r.accepted, r.reason) for r in out] == [(False, "insufficient_balance"), (True, None)]
    assert out[1].new_balance == D(50)
    assert out[1].disembarking_time == at(3) + dt.timedelta(minutes=17)


def test_transfer_inside_a_batch_is_free(spark):
    t = _settle_tables(spark, 10000)
    at = lambda m: T0 + dt.timedelta(minutes=m)
    out = _run(spark, t, [
        (at(0), "complete", '{"card_id": 1, "route_id": 1, "boarding_station_id": 10, "disembarking_station_id": 11}'),
        (at(30), "complete", '{"card_id": 1, "route_id": 2, "boarding_station_id": 10, "disembarking_station_id": 11}'),
        (at(60), "complete", '{"card_id": 1, "route_id": 2, "boarding_station_id": 10, "disembarking_station_id": 11}')])
    assert [(r.is_transfer, r.fare_amount) for r in out] == [(False, D(2950)), (True, D(0)), (False, D(2950))]
    assert out[1].transfer_group_id == out[0].transfer_group_id != out[2].transfer_group_id
    assert out[2].new_balance == D(10000 - 2 * 2950)


def test_unknown_card_and_inactive_card(spark):
    t = _settle_tables(spark, 100)
    t["cards"] = table(spark, "cards", [(1, None, "inactive", D(100))])
    out = _run(spark, t, [
        (T0, "start", '{"card_id": 1, "route_id": 99, "boarding_station_id": 10}'),
        (T0, "complete", '{"card_id": 1, "route_id": 99, "boarding_station_id": 10, "disembarking_station_id": 11}'),
        (T0, "recharge", '{"card_id": 0, "amount": 10}')])
    assert [r.reason for r in out] == ["card_inactive", "entity_not_found", "card_not_found"]
    assert out[2].new_balance is None and out[0].new_balance == D(100)


@pytest.mark.parametrize("k", [1, 2])
def test_recharge_history_keeps_newest_first(spark, k):
    recharges = table(spark, "recharges", [(1, 1, D(20), dt.datetime(2023, 1, 1, 10)),
                                           (2, 1, D(30), dt.datetime(2023, 1, 1, 11))])
    got = [r.amount for r in riders.recharge_history(recharges, k=k).orderBy("position").collect()]
    assert got == [D(30), D(20)][:k]


def test_sample_funded_cards_is_seeded_and_fails_short(spark):
    cards = table(spark, "cards", [(i, None, "active" if i % 3 else "Active", D(2000 + i)) for i in range(90)]
                  + [(1000, None, "active", None)])
    a = [r.card_id for r in riders.sample_funded_cards(cards, n=50, seed=3).collect()]
    b = [r.card_id for r in riders.sample_funded_cards(cards, n=50, seed=3).collect()]
    assert sorted(a) == sorted(b) and len(set(a)) == 50 and all(x % 3 for x in a)
    with pytest.raises(ValueError):
        riders.sample_funded_cards(cards, n=61)


def test_transfer_window_longer_than_a_day(spark):
    trips = table(spark, "trips", [
        (1, 9, 100, None, None, 1, 2, T0, T0 + dt.timedelta(minutes=20), 2, False, "g"),
        (2, 9, 101, None, None, 1, 2, T0 + dt.timedelta(hours=34), None, 2)])
    routes = table(spark, "routes", [(100,), (101,)])
    found = {r.trip_id: (r.previous_trip_id, r.is_transfer) for r in fares.detect_transfers(trips, routes, 2880).collect()}
    assert found == {1: (None, False), 2: (1, True)}


def test_load_profile_counts_each_direction(spark):
    end = T0 + dt.timedelta(minutes=20)
    trips = table(spark, "trips", [(1, 9, 100, None, None, 1, 3, T0, end), (2, 9, 100, None, None, 2, 3, T0, end),
                                   (3, 9, 100, None, None, 3, 1, T0, end), (4, 9, 100, None, None, 1, 77, T0, end),
                                   (5, 9, 100, None, None, 1, None, T0, None)])
    stops = table(spark, "intermediate_stations", [(100, 1, 1), (100, 2, 2), (100, 3, 3)])
    routes = table(spark, "routes", [(100, "R", "R", "TRUNK", True, 1, 3)])
    got = {(r.direction, r.station_id): (r.boardings, r.alightings, r.onboard_after, r.unplaced_trips)
           for r in network.route_load_profile(trips, routes, stops).collect()}
    assert got == {("out", 1): (1, 0, 1, 2), ("out", 2): (1, 0, 2, 2), ("out", 3): (0, 2, 0, 2),
                   ("back", 3): (1, 0, 1, 2), ("back", 2): (0, 0, 1, 2), ("back", 1): (0, 1, 0, 2)}


def test_forecast_covers_stations_without_recent_trips(spark):
    trips = table(spark, "trips", [(1, 9, 100, None, None, 1, None, T0 - dt.timedelta(weeks=9)), (2, 9, 100, None, None, 2, None, T0)])
    stations = table(spark, "stations", [(1,), (2,), (3,)])
    rows = forecast.forecast_station_demand(trips, stations, history_end=T0 + dt.timedelta(hours=1)).collect()
    total = {s: sum(r.expected_boardings for r in rows if r.station_id == s) for s in (1, 2, 3)}
    assert len(rows) == 3 * 168 and 0 < total[1] < total[2] and total[3] == 0


def test_balance_history_covers_every_day_and_card(spark):
    day = dt.timedelta(days=1)
    cards = table(spark, "cards", [(9, 1, "active", D(5000)), (8, 1, "active", None)])
    recharges = table(spark, "recharges", [(1, 9, D(4000), T0), (2, 9, D(1000), T0 + 3 * day), (3, 7, D(1), T0)])
    trips = table(spark, "trips", [(1, 9, 100, None, None, 1, 2, T0, T0 + dt.timedelta(minutes=9), 2)])
    tariff = table(spark, "fares", [(2, "STANDARD_SITP", D(2950), T0.date(), None)])
    got = sorted(map(tuple, riders.card_balance_history(cards, recharges, trips, tariff).collect()))
    first, last = T0.date(), (T0 + 3 * day).date()
    assert got == [(8, None, None, D(0), D(0), None), (9, first, last, D(1050), D(1050), D(2950)), (9, last, None, D(1000), D(2050), D(2950))]


def test_journey_audit_lists_transfers_charged_as_boardings(spark):
    leg = lambda i, route, minute, fare, seen, group: (i, 9, route, None, None, 1, 2, T0 + dt.timedelta(minutes=minute),
                                                      T0 + dt.timedelta(minutes=minute + 5), fare, seen, group)
    trips = table(spark, "trips", [leg(1, 100, 0, 2, False, "g"), leg(2, 101, 10, 2, True, "g"), leg(3, 100, 20, 3, True, "g")])
    tariff = table(spark, "fares", [(2, "STANDARD_SITP", D(2950), T0.date(), None), (3, "TRANSFER_0_COST", D(0), T0.date(), None)])
    got = [tuple(r) for r in fares.journey_fare_audit(trips, table(spark, "routes", [(100,), (101,)]), tariff).collect()]
    assert got == [(1, 9, T0, 3, 2, [2], D(2950), 1)]
