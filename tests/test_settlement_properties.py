"""Random command sequences: Spark settlement equals the sequential model, and balances reconcile."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farebox.operators import settlement
from farebox.schemas import SCHEMAS
from farebox.session import stored
from farebox.sources import commands as cmd
from tests.settlement_model import Model, validate

T0 = dt.datetime(2024, 4, 1, 8, 0, 0)
CARDS = [(1, None, "active", Decimal("6000.00")), (2, None, "active", None), (3, None, "blocked", Decimal("9000.00"))]
ROUTES = [(1, "R1", "r1", "BUS", True, 10, 12, 1), (2, "C2", "c2", "CABLE", True, 11, 13, 1),
          (3, "R3", "r3", "BUS", False, 10, 13, 2)]
STATIONS = [(s, f"S{s}", f"n{s}", "STOP", s != 13) for s in (10, 11, 12, 13)]
STOPS = [(1, 11, 1), (2, 12, 1), (3, 11, 1)]
FARES = [(2, "STANDARD_SITP", Decimal("2950.00"), dt.date(2024, 2, 1), None),
         (4, "STANDARD_CABLE", Decimal("3500.00"), dt.date(2024, 2, 16), None),
         (5, "TRANSFER_0_COST", Decimal("0.00"), dt.date(2023, 1, 1), None)]
OPEN_TRIP = (900, 2, 1, None, None, 10, None, T0 - dt.timedelta(days=3), None, 2, False, "g900")
DONE_TRIP = (901, 1, 2, None, None, 11, 12, T0 - dt.timedelta(minutes=40), T0 - dt.timedelta(minutes=20), 4,
             False, "g901")

card = st.sampled_from([1, 2, 3, 0])
route = st.sampled_from([1, 2, 3, 7])
station = st.sampled_from([10, 11, 12, 13, 99])
body = st.one_of(
    st.fixed_dictionaries({"kind": st.just("recharge"), "card_id": card,
                           "amount": st.sampled_from([1000, 2950, -5, 0, 12.345])}),
    st.fixed_dictionaries({"kind": st.just("start"), "card_id": card, "route_id": route,
                           "boarding_station_id": station}),
    st.fixed_dictionaries({"kind": st.just("end"), "trip_id": st.sampled_from([900, 1, 2, 3, 4, 555]),
                           "disembarking_station_id": station}),
    st.fixed_dictionaries({"kind": st.just("complete"), "card_id": card, "route_id": route,
                           "boarding_station_id": station, "disembarking_station_id": station}),
    st.just({"kind": "start", "raw": '{"card_id": true, "route_id": 1'}))


def _frame(name, rows):
    cols = [f.name for f in SCHEMAS[name].fields]
    return pd.DataFrame([tuple(r) + (None,) * (len(cols) - len(r)) for r in rows], columns=cols)


def _spark(spark, name, rows):
    width = len(SCHEMAS[name].fields)
    return spark.createDataFrame([tuple(r) + (None,) * (width - len(r)) for r in rows], SCHEMAS[name])


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(body, st.integers(0, 300)), min_size=1, max_size=10))
def test_random_batches_match_model(spark, batch):
    rows, minute = [], 0
    for i, (b, gap) in enumerate(batch):
        minute += gap
        payload = b.get("raw") or json.dumps({k: v for k, v in b.items() if k != "kind"})
        rows.append((i + 1, T0 + dt.timedelta(minutes=minute), b["kind"], payload))
    trips = [OPEN_TRIP, DONE_TRIP]
    tables = {"cards": _frame("cards", CARDS), "routes": _frame("routes", ROUTES),
              "stations": _frame("stations", STATIONS), "intermediate_stations": _frame("intermediate_stations", STOPS),
              "fares": _frame("fares", FARES), "trips": _frame("trips", trips)}
    for c in ("boarding_time", "disembarking_time"):
        tables["trips"][c] = pd.to_datetime(tables["trips"][c])
    want = Model(tables).run(validate(_frame("commands", rows).assign(ts=lambda d: pd.to_datetime(d.ts))))
    typed = stored(cmd.validate_commands(_spark(spark, "commands", rows)), "typed")
    detail = settlement.decide(typed, _spark(spark, "cards", CARDS), _spark(spark, "trips", trips),
                               _spark(spark, "fares", FARES), _spark(spark, "routes", ROUTES),
                               _spark(spark, "stations", STATIONS), _spark(spark, "intermediate_stations", STOPS))
    got = {r.command_id: r for r in settlement.outcomes(detail).collect()}
    assert set(got) == set(want)
    for cid, w in want.items():
        g = got[cid]
        assert (g.accepted, g.reason, g.card_id, g.fare_amount, g.is_transfer, g.new_balance) == \
               (w["accepted"], w["reason"], w["card_id"], w["fare_amount"], w["is_transfer"], w["new_balance"]), cid
    recon = settlement.reconcile_balances(detail, _spark(spark, "cards", CARDS)).collect()
    assert all(r.difference == 0 for r in recon)
