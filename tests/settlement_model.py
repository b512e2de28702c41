"""A plain sequential model of command settlement, used to test the Spark fold.

It reads the tables with pandas, processes every command in global
(ts, command_id) order with ordinary dictionaries, and shares no code with the
library.  It is slow and single-threaded on purpose: it is the specification
written as directly as possible.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

WINDOW = dt.timedelta(minutes=90)
REQUIRED = {
    "recharge": ["card_id", "amount"],
    "start": ["card_id", "route_id", "boarding_station_id"],
    "end": ["trip_id", "disembarking_station_id"],
    "complete": ["card_id", "route_id", "boarding_station_id", "disembarking_station_id"],
}


def _integral(v) -> bool:
    if isinstance(v, bool):
        return False
    if isinstance(v, int):
        return -(2 ** 63) <= v < 2 ** 63
    if isinstance(v, Decimal):
        return v.is_finite() and v == v.to_integral_value()
    return False


def _number(v) -> bool:
    return not isinstance(v, bool) and isinstance(v, (int, Decimal))


def validate(raw: pd.DataFrame) -> dict[int, dict]:
    out = {}
    for row in raw.drop_duplicates("command_id").itertuples(index=False):
        rec = {"command_id": int(row.command_id), "ts": row.ts.to_pydatetime(), "kind": row.kind,
               "valid": False}
        try:
            body = json.loads(row.payload, parse_float=Decimal)
        except ValueError:
            body = None
        if row.kind in REQUIRED and isinstance(body, dict):
            ok = all((_number(body.get(f)) if f == "amount" else _integral(body.get(f)))
                     for f in REQUIRED[row.kind])
            if row.kind in ("start", "complete"):
                for f in ("vehicle_id", "driver_id"):
                    if f in body and body[f] is not None and not _integral(body[f]):
                        ok = False
            if ok:
                rec["valid"] = True
                for f in REQUIRED[row.kind]:
                    rec[f] = (Decimal(body[f]).quantize(Decimal("0.01"), ROUND_HALF_UP) if f == "amount"
                              else int(body[f]))
                if row.kind in ("start", "complete"):
                    for f in ("vehicle_id", "driver_id"):
                        v = body.get(f)
                        rec[f] = int(v) if v is not None and int(v) != 0 else None
        out[rec["command_id"]] = rec
    return out


def _na(v):
    return None if v is None or v is pd.NaT or (not isinstance(v, str) and pd.isna(v)) else v


class Model:
    def __init__(self, tables: dict[str, pd.DataFrame]):
        self.cards = {int(r.card_id): {"status": _na(r.status),
                                       "balance": Decimal(str(_na(r.balance) or 0)).quantize(Decimal("0.01"))}
                      for r in tables["cards"].itertuples(index=False)}
        self.routes = {int(r.route_id): r for r in tables["routes"].itertuples(index=False)}
        self.stations = {int(r.station_id): r for r in tables["stations"].itertuples(index=False)}
        self.fares = [r for r in tables["fares"].itertuples(index=False)]
        self.fare_by_id = {int(r.fare_id): r for r in self.fares}
        member = set()
        for r in tables["intermediate_stations"].itertuples(index=False):
            member.add((int(r.route_id), int(r.station_id)))
        for r in tables["routes"].itertuples(index=False):
            for s in (r.origin_station_id, r.destination_station_id):
                if _na(s) is not None:
                    member.add((int(r.route_id), int(s)))
        self.member = member
        self.open_table = {}
        self.finished = {}
        for r in tables["trips"].itertuples(index=False):
            if _na(r.disembarking_time) is None:
                self.open_table[int(r.trip_id)] = r
            elif _na(r.route_id) is not None and int(r.route_id) in self.routes:
                self.finished.setdefault(int(r.card_id), []).append(
                    (r.boarding_time.to_pydatetime(), r.disembarking_time.to_pydatetime(), int(r.trip_id),
                     int(r.route_id), _na(r.transfer_group_id)))
        self.closed = set()
        self.batch_open = {}

    def _active_station(self, sid) -> bool:
        s = self.stations.get(sid)
        return s is not None and _na(s.is_active) == True

    def _fare(self, day: dt.date, wanted: str):
        def best(t):
            c = [f for f in self.fares if f.fare_type == t and (_na(f.end_date) is None or f.end_date >= day)]
            return max(c, key=lambda f: (f.start_date, -int(f.fare_id))) if c else None
        f = best(wanted) or best("STANDARD_SITP")
        return (int(f.fare_id), Decimal(str(f.value)).quantize(Decimal("0.01"))) if f else (1, Decimal("2950.00"))

    def _open_count(self, card) -> int:
        n = sum(1 for tid, t in self.open_table.items() if int(t.card_id) == card and tid not in self.closed)
        return n + sum(1 for t in self.batch_open.values() if t["card"] == card)

    def _previous(self, card, ts):
        c = [p for p in self.finished.get(card, []) if ts - WINDOW <= p[0] < ts]
        return max(c, key=lambda p: (p[1], p[2])) if c else None

    def _board(self, cmd, card):
        ts, route = cmd["ts"], cmd["route_id"]
        prev = self._previous(card, ts)
        transfer = prev is not None and prev[3] != route and prev[4] not in (None, "")
        rtype = self.routes[route].route_type
        wanted = "TRANSFER_0_COST" if transfer else ("STANDARD_CABLE" if rtype == "CABLE" else "STANDARD_SITP")
        fare_id, value = self._fare(ts.date(), wanted)
        return transfer, fare_id, value, (prev[4] if transfer else f"new:{cmd['command_id']}")

    def run(self, typed: dict[int, dict]) -> dict[int, dict]:
        starts = {c["command_id"]: c for c in typed.values() if c["valid"] and c["kind"] == "start"}
        out = {}
        for cmd in sorted(typed.values(), key=lambda c: (c["ts"], c["command_id"])):
            out[cmd["command_id"]] = self._apply(cmd, starts)
        return out

    def _apply(self, cmd, starts):
        res = {"accepted": False, "reason": None, "card_id": None, "trip_id": None, "fare_id": None,
               "fare_amount": None, "is_transfer": None, "boarding_time": None, "disembarking_time": None,
               "group": None}
        kind = cmd["kind"]
        if not cmd["valid"]:
            res["reason"] = "invalid_command"
            res["new_balance"] = None
            return res
        if kind == "end":
            tid = cmd["trip_id"]
            res["trip_id"] = tid
            t = self.open_table.get(tid)
            card = int(t.card_id) if t is not None else (starts[tid]["card_id"] if tid in starts else None)
        else:
            card = cmd["card_id"]
        res["card_id"] = card
        c = self.cards.get(card)
        active = c is not None and c["status"] == "active"
        ts = cmd["ts"]
        reason = None
        if kind == "recharge":
            reason = "card_not_found" if c is None else (None if active else "card_inactive")
            if reason is None:
                c["balance"] += cmd["amount"]
        elif kind in ("start", "complete"):
            r = self.routes.get(cmd["route_id"])
            b, d = cmd["boarding_station_id"], cmd.get("disembarking_station_id")
            if kind == "start":
                checks = [(c is None, "card_not_found"), (not active, "card_inactive"),
                          (r is None, "route_not_found"), (r is not None and _na(r.is_active) != True, "route_inactive"),
                          (b not in self.stations, "station_not_found"), (not self._active_station(b), "station_inactive"),
                          ((cmd["route_id"], b) not in self.member, "boarding_off_route")]
            else:
                checks = [(c is None or r is None or b not in self.stations or d not in self.stations, "entity_not_found"),
                          (not active, "card_inactive"), (r is not None and _na(r.is_active) != True, "route_inactive"),
                          (not (self._active_station(b) and self._active_station(d)), "station_inactive"),
                          ((cmd["route_id"], b) not in self.member, "boarding_off_route"),
                          ((cmd["route_id"], d) not in self.member, "disembarking_off_route")]
            reason = next((why for failed, why in checks if failed), None)
            if reason is None and self._open_count(card) > 0:
                reason = "open_trip_exists"
            if reason is None:
                transfer, fare_id, value, inherited = self._board(cmd, card)
                if c["balance"] < value:
                    reason = "insufficient_balance"
                else:
                    res.update(trip_id=cmd["command_id"], fare_id=fare_id, fare_amount=value,
                               is_transfer=transfer, boarding_time=ts, group=inherited)
                    if kind == "start":
                        self.batch_open[cmd["command_id"]] = {"card": card, "route": cmd["route_id"],
                                                              "fare_id": fare_id, "value": value, "boarding": ts,
                                                              "group": inherited}
                    else:
                        end = ts + dt.timedelta(minutes=15 + 2 * abs(d - b))
                        c["balance"] -= value
                        res["disembarking_time"] = end
                        self.finished.setdefault(card, []).append(
                            (ts, end, cmd["command_id"], cmd["route_id"], inherited))
        else:
            tid, d = cmd["trip_id"], cmd["disembarking_station_id"]
            t = self.open_table.get(tid)
            trip = None
            if tid in self.batch_open:
                o = self.batch_open[tid]
                trip = (o["route"], o["fare_id"], o["value"], o["boarding"], o["group"], "batch")
            elif (t is not None and tid not in self.closed and c is not None and _na(t.fare_id) is not None
                  and int(t.fare_id) in self.fare_by_id and _na(t.route_id) is not None
                  and int(t.route_id) in self.routes):
                f = self.fare_by_id[int(t.fare_id)]
                trip = (int(t.route_id), int(t.fare_id), Decimal(str(f.value)).quantize(Decimal("0.01")),
                        t.boarding_time.to_pydatetime(), _na(t.transfer_group_id), "table")
            if trip is None:
                reason = "open_trip_not_found"
            else:
                route, fare_id, value, boarding, group, source = trip
                checks = [(d not in self.stations, "station_not_found"), (not self._active_station(d), "station_inactive"),
                          ((route, d) not in self.member, "disembarking_off_route"),
                          (c["balance"] < value, "insufficient_balance")]
                reason = next((why for failed, why in checks if failed), None)
                if reason is None:
                    c["balance"] -= value
                    if source == "batch":
                        del self.batch_open[tid]
                    else:
                        self.closed.add(tid)
                    self.finished.setdefault(card, []).append((boarding, ts, tid, route, group))
                    res.update(fare_id=fare_id, fare_amount=value, boarding_time=boarding, disembarking_time=ts)
        res["reason"] = reason
        res["accepted"] = reason is None
        res["new_balance"] = c["balance"] if c is not None else None
        if reason == "open_trip_not_found":  # the command belongs to no card
            res.update(card_id=None, new_balance=None, named_card=card)
        return res


def settle(base: str) -> dict[int, dict]:
    names = ["cards", "routes", "stations", "fares", "intermediate_stations", "trips", "commands"]
    tables = {n: pd.read_parquet(f"{base}/{n}.parquet") for n in names}
    for n in ("fares",):
        tables[n]["start_date"] = pd.to_datetime(tables[n]["start_date"]).dt.date
        tables[n]["end_date"] = [None if pd.isna(x) else pd.Timestamp(x).date() for x in tables[n]["end_date"]]
    return Model(tables).run(validate(tables["commands"]))
