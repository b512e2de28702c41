"""The per-card settlement state machine.

Settlement is sequential per card: a rejected command leaves the balance
alone, which changes later acceptances, transfers and prices, so no running
sum can reproduce it.  Spark does all the stateless work (validation,
reference lookups, route checks, tariffs, crew draws) as joins beforehand;
this module only applies one command to one card's small state.

State of a card:

- ``balance`` in integer cents;
- the number of open trips it holds in the opening trips table, and the ids of
  those that the batch has closed;
- trips opened by accepted starts and not yet ended (at most one in practice,
  since an open trip blocks the next start);
- recent finished trips, the transfer candidates, pruned to the look-back window.

Times are integer microseconds; money is integer cents.
"""

from __future__ import annotations

import heapq
import json
from dataclasses import dataclass, field

WINDOW_US = 90 * 60 * 1_000_000


@dataclass
class Finished:
    """A finished trip that can be the previous leg of a transfer."""
    boarding: int
    disembarking: int
    trip_id: int
    route_id: int
    group: str | None


@dataclass
class OpenTrip:
    """A trip opened by an accepted start in this batch."""
    trip_id: int
    route_id: int
    fare_id: int
    fare_cents: int
    boarding: int
    group: str | None
    is_transfer: bool
    boarding_station_id: int | None = None


@dataclass
class CardState:
    exists: bool = False
    active: bool = False
    balance: int = 0
    table_open: int = 0
    closed_table: set[int] = field(default_factory=set)
    opened: dict[int, OpenTrip] = field(default_factory=dict)
    #: Recent finished trips by boarding time that no command has come after yet, and the others, latest end first.
    ahead: list[tuple[int, int, int, Finished]] = field(default_factory=list)
    pool: list[tuple[int, int, int, Finished]] = field(default_factory=list)
    pruned: int = 0
    low: int = 0

    # -- seeding -----------------------------------------------------------
    def seed(self, active: bool, balance_cents: int | None, table_open: int | None) -> None:
        self.exists = True
        self.active = bool(active)
        self.balance = int(balance_cents or 0)
        self.table_open = int(table_open or 0)

    def add_finished(self, trip: Finished) -> None:
        heapq.heappush(self.ahead, (trip.boarding, trip.trip_id, id(trip), trip))

    # -- helpers -----------------------------------------------------------
    def has_open(self) -> bool:
        return self.table_open - len(self.closed_table) > 0 or bool(self.opened)

    def previous_trip(self, ts: int) -> Finished | None:
        """Latest-ending finished trip boarded in ``[ts - window, ts)`` (ties: highest id)."""
        self.low = low = ts - WINDOW_US
        while self.ahead and self.ahead[0][0] < ts:
            trip = heapq.heappop(self.ahead)[-1]
            heapq.heappush(self.pool, (-trip.disembarking, -trip.trip_id, id(trip), trip))
        while self.pool and self.pool[0][-1].boarding < low:
            heapq.heappop(self.pool)
        # Old trips below the top go when they may be half of all, so that each is moved a few times at most.
        if len(self.pool) > 2 * self.pruned + 16:
            self.pool = [p for p in self.pool if p[-1].boarding >= low]
            heapq.heapify(self.pool)
            self.pruned = len(self.pool)
        return self.pool[0][-1] if self.pool else None

    # -- serialisation for streaming state ------------------------------------
    def to_json(self) -> str:
        return json.dumps({
            "e": self.exists, "a": self.active, "b": self.balance, "o": self.table_open,
            "c": sorted(self.closed_table),
            "n": [vars(t) for t in self.opened.values()],
            "p": [vars(p[-1]) for p in self.ahead + self.pool if p[-1].boarding >= self.low],
        })

    @classmethod
    def from_json(cls, text: str) -> CardState:
        d = json.loads(text)
        st = cls(exists=d["e"], active=d["a"], balance=d["b"], table_open=d["o"],
                 closed_table=set(d["c"]))
        st.opened = {t["trip_id"]: OpenTrip(**t) for t in d["n"]}
        for p in d["p"]:
            st.add_finished(Finished(**p))
        return st


def _first(checks: list[tuple[bool, str]]) -> str | None:
    for failed, reason in checks:
        if failed:
            return reason
    return None


def apply(st: CardState, r) -> dict:
    """Apply command row ``r`` to ``st`` and return its outcome fields.

    ``r`` carries the command and the flags Spark precomputed for it (see
    ``farebox.operators.settlement.FOLD_INPUT``).
    """
    out = {"command_id": r.command_id, "accepted": False, "reason": None, "trip_id": None,
           "fare_id": None, "fare_cents": None, "is_transfer": None, "group": None,
           "boarding_us": None, "disembarking_us": None, "vehicle_id": None, "driver_id": None,
           "required_cents": None}
    kind = r.kind
    if kind == "recharge":
        reason = _first([(not st.exists, "card_not_found"), (not st.active, "card_inactive")])
        if reason is None:
            st.balance += int(r.amount_cents)
            out["accepted"] = True
        out["reason"] = reason
    elif kind in ("start", "complete"):
        if kind == "start":
            reason = _first([
                (not st.exists, "card_not_found"), (not st.active, "card_inactive"),
                (not r.route_exists, "route_not_found"), (not r.route_active, "route_inactive"),
                (not r.b_exists, "station_not_found"), (not r.b_active, "station_inactive"),
                (not r.b_on_route, "boarding_off_route"), (st.has_open(), "open_trip_exists")])
        else:
            reason = _first([
                (not (st.exists and r.route_exists and r.b_exists and r.d_exists), "entity_not_found"),
                (not st.active, "card_inactive"), (not r.route_active, "route_inactive"),
                (not (r.b_active and r.d_active), "station_inactive"),
                (not r.b_on_route, "boarding_off_route"), (not r.d_on_route, "disembarking_off_route"),
                (st.has_open(), "open_trip_exists")])
        if reason is None:
            ts = int(r.ts_us)
            prev = st.previous_trip(ts)
            transfer = (prev is not None and prev.route_id != r.route_id and prev.group not in (None, ""))
            fare_id, fare_cents = ((r.xfer_fare_id, r.xfer_fare_cents) if transfer
                                   else (r.reg_fare_id, r.reg_fare_cents))
            if st.balance < int(fare_cents):
                reason = "insufficient_balance"
                out["required_cents"] = int(fare_cents)
            else:
                group = prev.group if transfer else r.new_group
                out.update(accepted=True, trip_id=r.command_id, fare_id=int(fare_id),
                           fare_cents=int(fare_cents), is_transfer=bool(transfer), group=group,
                           boarding_us=ts, vehicle_id=r.vehicle_id, driver_id=r.driver_id)
                if kind == "start":
                    st.opened[r.command_id] = OpenTrip(r.command_id, int(r.route_id), int(fare_id),
                                                       int(fare_cents), ts, group, bool(transfer),
                                                       r.boarding_station_id)
                else:
                    st.balance -= int(fare_cents)
                    end = int(r.est_end_us)
                    out["disembarking_us"] = end
                    st.add_finished(Finished(ts, end, int(r.command_id), int(r.route_id), group))
        out["reason"] = reason
    elif kind == "end":
        trip_id = int(r.trip_id)
        out["trip_id"] = trip_id
        opened = st.opened.get(trip_id)
        if opened is not None:
            found, on_route, fare_id, fare_cents = True, r.d_on_start_route, opened.fare_id, opened.fare_cents
            boarding, route_id, group = opened.boarding, opened.route_id, opened.group
            board_station = opened.boarding_station_id
        elif r.e_table_open and trip_id not in st.closed_table:
            found, on_route, fare_id, fare_cents = True, r.d_on_route, r.e_fare_id, r.e_fare_cents
            boarding, route_id, group = r.e_boarding_us, r.e_route_id, r.e_group
            board_station = r.e_boarding_station_id
        else:
            found = False
        if not found:
            out["reason"] = "open_trip_not_found"
        else:
            reason = _first([(not r.d_exists, "station_not_found"), (not r.d_active, "station_inactive"),
                             (not on_route, "disembarking_off_route"),
                             (st.balance < int(fare_cents), "insufficient_balance")])
            out["reason"] = reason
            if reason == "insufficient_balance":
                out["required_cents"] = int(fare_cents)
            if reason is None:
                ts = int(r.ts_us)
                st.balance -= int(fare_cents)
                if opened is not None:
                    del st.opened[trip_id]
                else:
                    st.closed_table.add(trip_id)
                st.add_finished(Finished(int(boarding), ts, trip_id, int(route_id), group))
                out.update(accepted=True, fare_id=int(fare_id), fare_cents=int(fare_cents),
                           boarding_us=int(boarding), disembarking_us=ts, group=group,
                           boarding_station_id=board_station, route_id=int(route_id))
    else:
        out["reason"] = "invalid_command"
    out["new_balance_cents"] = st.balance if st.exists else None
    return out
