"""Settlement: recharge, start, end and complete commands applied to cards and trips.

Plan of a batch
    1. Validate the log (``farebox.sources.commands``): invalid commands are
       rejected with ``invalid_command``.
    2. Resolve each ``end`` to its trip's card: an open trip of the opening
       table, else a start command of the batch (a new trip's id is its start's
       command id).
    3. Precompute everything that does not depend on the per-card state as
       joins: card status and balance, route and station flags, route
       membership, the regular and the transfer fare of the command's day,
       crew draws and estimated ends.  Network tables and the tariff calendar
       are small and broadcast; cards join by shuffle.
    4. Commands of cards that do not exist are decided without state (their
       balance is unknown), so a junk card id can never become a hot key.
    5. Everything else is shuffled once by ``card_id``, sorted by
       ``(card_id, phase, ts, command_id)`` and folded by
       :func:`farebox.operators.transitions.apply` in ``mapInArrow``.  The
       fold streams through Arrow batches and keeps only the current card's
       small state, so a card with very many commands is never held in memory
       as one group.  Seeds (card row, then recent finished trips) sort before
       the card's commands.

The same fold, fed with one kind of command only, gives the single-kind
operators (``start_trips``, ``end_trips``, ``complete_trips``).
"""

from __future__ import annotations

import collections
import datetime as dt
import functools
import operator
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.columns import (
    TRANSFER_0_COST, TRANSFER_WINDOW_MINUTES, active_flag, estimated_end, fare_type_for, group_id,
    is_status_active, money_text, ntz,
)
from farebox.operators import transitions
from farebox.operators.common import running_sum
from farebox.operators.fares import micros, price, tariff_calendar
from farebox.operators.network import route_membership
from farebox.schemas import MONEY, MONEY_SUM, TYPED_COMMANDS

_L, _B, _S, _I = T.LongType(), T.BooleanType(), T.StringType(), T.IntegerType()

#: Columns of the fold's input rows (phase 0 card seed, 1 finished trip, 2 command).
FOLD_INPUT = T.StructType([T.StructField(n, t) for n, t in [
    ("card_id", _L), ("phase", _I), ("ts_us", _L), ("command_id", _L), ("kind", _S),
    ("s_active", _B), ("s_balance_cents", _L), ("s_table_open", _L), ("s_state", _S),
    ("h_boarding_us", _L), ("h_disembarking_us", _L), ("h_trip_id", _L), ("h_route_id", _L),
    ("h_group", _S),
    ("route_id", _L), ("boarding_station_id", _L), ("disembarking_station_id", _L),
    ("route_exists", _B), ("route_active", _B), ("b_exists", _B), ("b_active", _B),
    ("b_on_route", _B), ("d_exists", _B), ("d_active", _B), ("d_on_route", _B),
    ("d_on_start_route", _B), ("reg_fare_id", _L), ("reg_fare_cents", _L), ("xfer_fare_id", _L),
    ("xfer_fare_cents", _L), ("est_end_us", _L), ("amount_cents", _L), ("vehicle_id", _L),
    ("driver_id", _L), ("new_group", _S), ("trip_id", _L), ("e_table_open", _B), ("e_fare_id", _L),
    ("e_fare_cents", _L), ("e_boarding_us", _L), ("e_route_id", _L), ("e_group", _S),
    ("e_boarding_station_id", _L)]])

#: Columns of one decided command, in micros and cents.
DETAIL = T.StructType([T.StructField(n, t) for n, t in [
    ("command_id", _L), ("card_id", _L), ("kind", _S), ("ts_us", _L), ("accepted", _B),
    ("reason", _S), ("trip_id", _L), ("fare_id", _L), ("fare_cents", _L), ("is_transfer", _B),
    ("group", _S), ("boarding_us", _L), ("disembarking_us", _L), ("vehicle_id", _L),
    ("driver_id", _L), ("new_balance_cents", _L), ("amount_cents", _L), ("route_id", _L),
    ("boarding_station_id", _L), ("disembarking_station_id", _L), ("state", _S),
    ("required_cents", _L)]])

# The fold runs in Python workers, which need not have this package installed:
# ship the worker-side code with the pickled function.
cloudpickle.register_pickle_by_value(transitions)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EPOCH = dt.datetime(1970, 1, 1)

_PASS = ("card_id", "kind", "ts_us", "amount_cents", "route_id", "boarding_station_id",
         "disembarking_station_id")
_ARROW = {T.LongType: pa.int64(), T.BooleanType: pa.bool_(), T.StringType: pa.string()}


def cents(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return (c * F.lit(100)).cast("bigint")


def from_cents(col, dtype: T.DecimalType = MONEY) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return (c.cast("decimal(20,0)") / F.lit(100)).cast(dtype)


def from_micros(col) -> Column:
    name = col if isinstance(col, str) else None
    if name is None:
        raise TypeError("from_micros takes a column name")
    return F.expr(f"timestampadd(MICROSECOND, {name}, TIMESTAMP_NTZ'1970-01-01 00:00:00')")


_EMPTY = dict.fromkeys(f.name for f in DETAIL.fields)


def _state_row(card: int, state: transitions.CardState) -> dict:
    return {**_EMPTY, "card_id": card, "kind": "_state", "state": state.to_json()}


def fold_batches(batches: Iterable[pa.RecordBatch], emit_state: bool = False) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: apply the sorted rows of each card to its state, one card at a time.

    With ``emit_state`` a row of kind ``_state`` carrying each card's final
    state follows the card's outcomes (used to carry state across micro-batches).
    """
    card, state = None, None
    make = collections.namedtuple("Row", [f.name for f in FOLD_INPUT.fields])._make
    passed = operator.attrgetter(*_PASS)
    for batch in batches:
        rows = []
        for r in map(make, zip(*map(_values, batch.columns))):
            if r.card_id != card:
                if emit_state and state is not None:
                    rows.append(_state_row(card, state))
                card, state = r.card_id, transitions.CardState()
            if r.phase == 0:
                if r.s_state is not None:
                    state = transitions.CardState.from_json(r.s_state)
                else:
                    state.seed(r.s_active, r.s_balance_cents, r.s_table_open)
            elif r.phase == 1:
                state.add_finished(transitions.Finished(r.h_boarding_us, r.h_disembarking_us, r.h_trip_id, r.h_route_id, r.h_group))
            else:
                rows.append({**_EMPTY, **dict(zip(_PASS, passed(r))), **transitions.apply(state, r)})
        yield _batch(rows)
    if emit_state and state is not None:
        yield _batch([_state_row(card, state)])


def _values(column: pa.Array) -> list:
    """The Python values of a column; much faster than ``to_pylist``, and exact for integers beside nulls."""
    if column.null_count == len(column):
        return [None] * len(column)
    if not column.null_count or not pa.types.is_integer(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    values = column.fill_null(0).to_numpy().astype(object)
    values[column.is_null().to_numpy(zero_copy_only=False)] = None
    return values.tolist()


def _batch(rows: list[dict]) -> pa.RecordBatch:
    columns = zip(*map(operator.itemgetter(*_EMPTY), rows)) if rows else [()] * len(_EMPTY)
    return pa.RecordBatch.from_arrays([pa.array(c, _ARROW[type(f.dataType)]) for c, f in zip(columns, DETAIL.fields)], list(_EMPTY))


def _flag(df: DataFrame, lookup: DataFrame, on: list[str], name: str) -> DataFrame:
    return df.join(lookup.withColumn(name, F.lit(True)), on, "left").withColumn(
        name, F.coalesce(F.col(name), F.lit(False)))


def start_index(typed: DataFrame) -> DataFrame:
    """trip_id -> card and route of the valid start commands (a new trip's id is its start's id)."""
    return typed.filter(F.col("valid") & (F.col("kind") == "start")).select(
        F.col("command_id").alias("trip_id"), F.col("card_id").alias("_s_card"),
        F.col("route_id").alias("_s_route"))


def prepare_commands(typed: DataFrame, cards: DataFrame, trips: DataFrame, fares: DataFrame,
                     routes: DataFrame, stations: DataFrame, intermediate_stations: DataFrame,
                     crew: DataFrame | None = None, starts: DataFrame | None = None) -> DataFrame:
    """Valid commands with their card resolved and every stateless check precomputed.

    ``starts`` (see :func:`start_index`) defaults to the starts among ``typed``;
    a stream passes the starts of all micro-batches so far.
    """
    v = typed.filter("valid")
    open_trips = (trips.filter(F.col("disembarking_time").isNull())
                  .select("trip_id", F.col("card_id").alias("_e_card"), F.col("route_id").alias("e_route_id"),
                          F.col("fare_id").alias("e_fare_id"), micros("boarding_time").alias("e_boarding_us"),
                          F.col("transfer_group_id").alias("e_group"),
                          F.col("boarding_station_id").alias("e_boarding_station_id"))
                  .join(fares.select(F.col("fare_id").alias("e_fare_id"), cents("value").alias("e_fare_cents")),
                        "e_fare_id", "left")
                  .join(routes.select(F.col("route_id").alias("e_route_id"), F.lit(True).alias("_e_route")),
                        "e_route_id", "left")
                  .join(cards.select(F.col("card_id").alias("_e_card"), F.lit(True).alias("_e_cardrow")),
                        "_e_card", "left")
                  .withColumn("e_table_open", F.col("e_fare_cents").isNotNull() & active_flag("_e_route")
                              & active_flag("_e_cardrow"))
                  .drop("_e_route", "_e_cardrow"))
    if starts is None:
        starts = start_index(typed)
    ends = (v.filter(F.col("kind") == "end").drop("card_id")
            .join(open_trips, "trip_id", "left").join(starts, "trip_id", "left")
            .withColumn("card_id", F.coalesce("_e_card", "_s_card")))
    others = v.filter(F.col("kind") != "end")
    cmds = others.unionByName(ends, allowMissingColumns=True)

    m = route_membership(routes, intermediate_stations)
    st = stations.select("station_id", active_flag("is_active").alias("_active"))
    rt = routes.select("route_id", "route_type", F.lit(True).alias("route_exists"),
                       active_flag("is_active").alias("route_active"))
    cmds = (cmds.join(rt, "route_id", "left")
            .withColumn("route_exists", active_flag("route_exists"))
            .join(st.select(F.col("station_id").alias("boarding_station_id"), F.lit(True).alias("b_exists"),
                            F.col("_active").alias("b_active")), "boarding_station_id", "left")
            .join(st.select(F.col("station_id").alias("disembarking_station_id"), F.lit(True).alias("d_exists"),
                            F.col("_active").alias("d_active")), "disembarking_station_id", "left"))
    cmds = _flag(cmds, m.select("route_id", F.col("station_id").alias("boarding_station_id")),
                 ["route_id", "boarding_station_id"], "b_on_route")
    cmds = _flag(cmds, m.select("route_id", F.col("station_id").alias("disembarking_station_id")),
                 ["route_id", "disembarking_station_id"], "d_on_route_cmd")
    cmds = _flag(cmds, m.select(F.col("route_id").alias("e_route_id"),
                                F.col("station_id").alias("disembarking_station_id")),
                 ["e_route_id", "disembarking_station_id"], "d_on_table_route")
    cmds = _flag(cmds, m.select(F.col("route_id").alias("_s_route"),
                                F.col("station_id").alias("disembarking_station_id")),
                 ["_s_route", "disembarking_station_id"], "d_on_start_route")
    day = F.to_date("ts")
    calendar = tariff_calendar(typed.select(F.to_date("ts").alias("day")), fares)
    cmds = price(cmds, day, fare_type_for(F.col("route_type"), F.lit(False)), fares, prefix="reg_",
                 calendar=calendar)
    cmds = price(cmds, day, F.lit(TRANSFER_0_COST), fares, prefix="xfer_", calendar=calendar)
    if crew is not None:
        cmds = (cmds.drop("vehicle_id", "driver_id")
                .join(crew.select("command_id", "vehicle_id", "driver_id"), "command_id", "left"))
    return cmds.select(
        "command_id", "card_id", "kind", "ts", micros("ts").alias("ts_us"), "route_id",
        "boarding_station_id", "disembarking_station_id", "trip_id", "amount",
        active_flag("route_exists").alias("route_exists"), active_flag("route_active").alias("route_active"),
        active_flag("b_exists").alias("b_exists"), active_flag("b_active").alias("b_active"), "b_on_route",
        active_flag("d_exists").alias("d_exists"), active_flag("d_active").alias("d_active"),
        F.when(F.col("kind") == "end", F.col("d_on_table_route")).otherwise(F.col("d_on_route_cmd"))
        .alias("d_on_route"), "d_on_start_route",
        "reg_fare_id", cents("reg_value").alias("reg_fare_cents"), "xfer_fare_id",
        cents("xfer_value").alias("xfer_fare_cents"),
        micros_expr(estimated_end(F.col("ts"), F.col("boarding_station_id"),
                                  F.col("disembarking_station_id"))).alias("est_end_us"),
        cents("amount").alias("amount_cents"), "vehicle_id", "driver_id",
        group_id(F.col("command_id")).alias("new_group"),
        active_flag("e_table_open").alias("e_table_open"), "e_fare_id", "e_fare_cents", "e_boarding_us",
        "e_route_id", "e_group", "e_boarding_station_id", F.col("_e_card").alias("e_card_id"))


def micros_expr(col: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), col)


def _seed_rows(cmds: DataFrame, cards: DataFrame, trips: DataFrame, routes: DataFrame,
               window_minutes: int, states: DataFrame | None = None) -> DataFrame:
    """Card rows and recent finished trips for the cards that appear in ``cmds``.

    Cards with a row in ``states`` (card_id, state) resume from that stored
    state instead, which already holds their recent trips.
    """
    span = cmds.groupBy("card_id").agg(F.min("ts_us").alias("_lo"))
    stored = None
    if states is not None:
        stored = states.join(span.select("card_id"), "card_id", "left_semi")
        span = span.join(states.select("card_id"), "card_id", "left_anti")
    open_counts = (trips.filter(F.col("disembarking_time").isNull()).groupBy("card_id")
                   .agg(F.count(F.lit(1)).alias("s_table_open")))
    card_rows = (cards.select("card_id", is_status_active("status").alias("s_active"),
                              cents(F.coalesce("balance", F.lit(0))).alias("s_balance_cents"))
                 .join(span.select("card_id"), "card_id", "left_semi")
                 .join(open_counts, "card_id", "left")
                 .select("card_id", F.lit(0).alias("phase"), F.lit(None).cast("bigint").alias("ts_us"),
                         F.lit(None).cast("bigint").alias("command_id"), "s_active", "s_balance_cents",
                         F.coalesce("s_table_open", F.lit(0)).alias("s_table_open")))
    window_us = window_minutes * 60 * 1_000_000
    known = routes.select("route_id").distinct()
    # A global lower bound on boarding time (one scalar) goes into the scan as
    # a literal filter, so only the recent tail of the history is read and
    # shuffled; the per-card bound below then keeps it exact.
    first_us = cmds.agg(F.min("ts_us")).first()[0]
    recent = F.lit(True) if first_us is None else F.col("boarding_time") >= ntz(
        _EPOCH + dt.timedelta(microseconds=int(first_us) - window_us))
    finished = (trips.filter(F.col("disembarking_time").isNotNull() & recent)
                .select("card_id", "trip_id", "route_id", "transfer_group_id", micros("boarding_time").alias("_b"),
                        micros("disembarking_time").alias("_d"))
                .join(known, "route_id", "left_semi")
                .join(span, "card_id")
                .filter(F.col("_b") >= F.col("_lo") - F.lit(window_us))
                .select("card_id", F.lit(1).alias("phase"), F.col("_b").alias("ts_us"),
                        F.col("trip_id").alias("command_id"), F.col("_b").alias("h_boarding_us"),
                        F.col("_d").alias("h_disembarking_us"), F.col("trip_id").alias("h_trip_id"),
                        F.col("route_id").alias("h_route_id"), F.col("transfer_group_id").alias("h_group")))
    seeds = card_rows.unionByName(finished, allowMissingColumns=True)
    if stored is not None:
        seeds = seeds.unionByName(stored.select("card_id", F.lit(0).alias("phase"),
                                                F.col("state").alias("s_state")), allowMissingColumns=True)
    return seeds


def decide(typed: DataFrame, cards: DataFrame, trips: DataFrame, fares: DataFrame, routes: DataFrame,
           stations: DataFrame, intermediate_stations: DataFrame, crew: DataFrame | None = None,
           window_minutes: int = TRANSFER_WINDOW_MINUTES, states: DataFrame | None = None,
           starts: DataFrame | None = None, cached: list[DataFrame] | None = None) -> DataFrame:
    """Decide every command of ``typed`` (one per id); returns rows of :data:`DETAIL`.

    ``typed`` should be a written or cached table: Spark would take minutes to
    plan these joins on top of the expressions that parse the commands.

    With ``states`` (card_id, state) the fold resumes those cards from their
    stored state and also emits each touched card's new state as a ``_state`` row.
    DataFrames persisted on the way are appended to ``cached`` so that a
    long-running caller can release them once the result is written.
    """
    # The prepared commands feed the fold, the unknown-card branch and the
    # seeds; keep them once instead of recomputing the lookups three times.
    # Whether the card exists is kept with them: these wide rows meet the cards once.
    cmds = prepare_commands(typed, cards, trips, fares, routes, stations, intermediate_stations, crew, starts)
    cmds = _flag(cmds, cards.select("card_id").distinct(), ["card_id"], "_known").persist(StorageLevel.MEMORY_AND_DISK)
    if cached is not None:
        cached.append(cmds)
    known, unknown = cmds.filter("_known").drop("_known"), cmds.filter("NOT _known").drop("_known")
    fold_cmds = known.select(*[F.col(f.name) if f.name in known.columns else F.lit(None).cast(f.dataType)
                               .alias(f.name) for f in FOLD_INPUT.fields if not f.name.startswith(("s_", "h_"))])
    fold_cmds = fold_cmds.withColumn("phase", F.lit(2))
    seeds = _seed_rows(known, cards, trips, routes, window_minutes, states)
    both = fold_cmds.unionByName(seeds, allowMissingColumns=True)
    rows = both.select(*[(F.col(f.name) if f.name in both.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in FOLD_INPUT.fields])
    # One shuffle puts each card's seeds and commands in one partition.  It is
    # keyed by a hash of the card id on purpose: both union inputs are already
    # partitioned by card_id, and Spark would otherwise drop the shuffle and
    # rely on the union keeping its inputs' partitioning.
    folded = (rows.repartition(F.xxhash64("card_id"))
              .sortWithinPartitions("card_id", "phase", "ts_us", "command_id")
              .mapInArrow(functools.partial(fold_batches, emit_state=states is not None), DETAIL))

    unknown_reason = (F.when(F.col("kind") == "recharge", F.lit("card_not_found"))
                      .when(F.col("kind") == "start", F.lit("card_not_found"))
                      .when(F.col("kind") == "complete", F.lit("entity_not_found"))
                      .otherwise(F.lit("open_trip_not_found")))
    static_unknown = unknown.select(
        "command_id", F.coalesce("card_id", "e_card_id").alias("card_id"), "kind", "ts_us",
        F.lit(False).alias("accepted"), unknown_reason.alias("reason"),
        F.when(F.col("kind") == "end", F.col("trip_id")).alias("trip_id"), *_nulls_after_trip(),
        "amount_cents", "route_id", "boarding_station_id", "disembarking_station_id")
    invalid = typed.filter(~F.col("valid")).select(
        "command_id", F.lit(None).cast("bigint").alias("card_id"), "kind", micros("ts").alias("ts_us"),
        F.lit(False).alias("accepted"), F.lit("invalid_command").alias("reason"),
        F.lit(None).cast("bigint").alias("trip_id"), *_nulls_after_trip(),
        F.lit(None).cast("bigint").alias("amount_cents"), F.lit(None).cast("bigint").alias("route_id"),
        F.lit(None).cast("bigint").alias("boarding_station_id"),
        F.lit(None).cast("bigint").alias("disembarking_station_id"))
    static_unknown = static_unknown.withColumn("state", F.lit(None).cast("string"))
    invalid = invalid.withColumn("state", F.lit(None).cast("string"))
    return folded.unionByName(static_unknown).unionByName(invalid)


def _nulls_after_trip() -> list[Column]:
    return [F.lit(None).cast("bigint").alias("fare_id"), F.lit(None).cast("bigint").alias("fare_cents"),
            F.lit(None).cast("boolean").alias("is_transfer"), F.lit(None).cast("string").alias("group"),
            F.lit(None).cast("bigint").alias("boarding_us"), F.lit(None).cast("bigint").alias("disembarking_us"),
            F.lit(None).cast("bigint").alias("vehicle_id"), F.lit(None).cast("bigint").alias("driver_id"),
            F.lit(None).cast("bigint").alias("new_balance_cents"),
            F.lit(None).cast("bigint").alias("required_cents")]


#: Outcome columns after ``accepted`` and ``reason``.
OUTCOME_TAIL = [T.StructField(n, t) for n, t in [
    ("trip_id", _L), ("fare_id", _L), ("fare_amount", MONEY), ("is_transfer", _B),
    ("transfer_group_id", _S), ("boarding_time", T.TimestampNTZType()),
    ("disembarking_time", T.TimestampNTZType()), ("vehicle_id", _L), ("driver_id", _L),
    ("new_balance", MONEY)]]


def outcomes_columns() -> list[str]:
    return ["command_id", "kind", "card_id", "accepted", "reason"] + [f.name for f in OUTCOME_TAIL]


def outcomes(detail: DataFrame) -> DataFrame:
    """Public outcome columns (one row per command) from decided rows.

    An end whose trip is not open belongs to no card, so its card and balance are NULL.
    """
    no_trip = F.coalesce(F.col("reason") == "open_trip_not_found", F.lit(False))
    return detail.select(
        "command_id", "kind", F.when(~no_trip, F.col("card_id")).alias("card_id"), "accepted", "reason", "trip_id", "fare_id",
        from_cents("fare_cents").alias("fare_amount"), "is_transfer", F.col("group").alias("transfer_group_id"),
        from_micros("boarding_us").alias("boarding_time"), from_micros("disembarking_us").alias("disembarking_time"),
        "vehicle_id", "driver_id", F.when(~no_trip, from_cents("new_balance_cents")).alias("new_balance"))


def apply_recharges(typed: DataFrame, cards: DataFrame) -> DataFrame:
    """Credit valid recharge commands to cards in (ts, command_id) order.

    Recharge acceptance depends only on the card row, so the balance after
    each command is the opening balance plus a running sum of accepted
    amounts, computed as an exact day-split prefix sum.
    """
    r = (typed.filter(F.col("valid") & (F.col("kind") == "recharge"))
         .select("command_id", "card_id", "ts", "amount")
         .join(cards.select("card_id", F.lit(True).alias("_exists"), is_status_active("status").alias("_active"),
                            F.coalesce("balance", F.lit(0)).alias("_opening")), "card_id", "left"))
    accepted = active_flag("_exists") & active_flag("_active")
    reason = F.when(~active_flag("_exists"), F.lit("card_not_found")).when(
        ~active_flag("_active"), F.lit("card_inactive"))
    r = r.withColumn("accepted", accepted).withColumn("reason", reason).withColumn(
        "_credit", F.when(F.col("accepted"), F.col("amount")).otherwise(F.lit(0)).cast(MONEY))
    known = running_sum(r.filter(active_flag("_exists")), "card_id", F.to_date("ts"),
                        [F.col("ts"), F.col("command_id")], "_credit", "_credited")
    known = known.withColumn("new_balance", (F.col("_opening") + F.col("_credited")).cast(MONEY_SUM))
    unknown = r.filter(~active_flag("_exists")).withColumn("new_balance", F.lit(None).cast(MONEY_SUM))
    cols = ["command_id", "card_id", "accepted", "reason",
            F.when(F.col("accepted"), F.col("command_id")).alias("recharge_id"), "amount",
            F.col("ts").alias("recharge_timestamp"), "new_balance"]
    return known.select(*cols).unionByName(unknown.select(*cols))


def single_kind(detail: DataFrame, kind: str) -> DataFrame:
    """Outcome columns of one command kind, as the single-kind operators report them."""
    d = detail.filter(F.col("kind") == kind)
    fare = from_cents("fare_cents").alias("fare_amount")
    if kind == "start":
        return d.select("command_id", "card_id", "accepted", "reason", "trip_id",
                        from_micros("boarding_us").alias("boarding_time"), "fare_id", fare, "is_transfer",
                        from_cents("new_balance_cents").alias("new_balance"))
    if kind == "end":
        return d.select("command_id", "trip_id", "card_id", "accepted", "reason",
                        F.when(F.col("accepted"), from_micros("disembarking_us")).alias("disembarking_time"),
                        fare, F.when(F.col("reason") == "open_trip_not_found", F.lit(None))
                        .otherwise(from_cents("new_balance_cents", MONEY_SUM)).cast(MONEY_SUM).alias("new_balance"))
    return d.select("command_id", "card_id", "accepted", "reason", "trip_id", "fare_id", fare, "is_transfer",
                    from_micros("boarding_us").alias("boarding_time"),
                    from_micros("disembarking_us").alias("disembarking_time"),
                    from_cents("new_balance_cents", MONEY_SUM).alias("new_balance"))


def settlement_summary(outcome: DataFrame) -> DataFrame:
    """Requested and successful complete commands, their revenue and mean fare (half up, 2 places)."""
    c = outcome.filter(F.col("kind") == "complete")
    agg = c.agg(F.count(F.lit(1)).alias("requested_trips"),
                F.count_if(F.col("accepted")).alias("successful_trips"),
                F.coalesce(F.sum(F.when(F.col("accepted"), F.col("fare_amount"))), F.lit(0))
                .cast(MONEY_SUM).alias("total_revenue_generated"))
    return agg.withColumn("average_fare", F.coalesce(F.round(F.try_divide(
        F.col("total_revenue_generated"), F.col("successful_trips").cast("decimal(20,0)")), 2), F.lit(0))
        .cast(MONEY_SUM))


def balance_rejections(detail: DataFrame) -> DataFrame:
    """Commands turned away for lack of balance: the fare required, the balance then, and the message shown."""
    need, have = F.concat(F.lit("$"), money_text("required")), F.concat(F.lit("$"), money_text("available"))
    message = (F.when(F.col("kind") == "start", F.concat(F.lit("Insufficient balance. Required: "), need, F.lit(", Available: "), have))
               .when(F.col("kind") == "end", F.concat(F.lit("Insufficient balance for fare: "), need))
               .otherwise(F.concat(F.lit("Insufficient balance: "), need, F.lit(" required"))))
    return (detail.filter(F.col("reason") == "insufficient_balance")
            .select("command_id", from_micros("ts_us").alias("ts"), "kind", "card_id",
                    from_cents("required_cents").alias("required"),
                    from_cents("new_balance_cents", MONEY_SUM).alias("available"))
            .withColumn("shortfall", (F.col("required") - F.col("available")).cast(MONEY_SUM))
            .withColumn("message", message))


def stale_ends(trips: DataFrame, as_of: dt.datetime, max_hours: int) -> DataFrame:
    """End commands (:data:`farebox.schemas.TYPED_COMMANDS`) for trips still open ``max_hours`` after boarding.

    Each trip is ended where it began, 15 minutes after boarding.
    """
    stale = trips.filter(F.col("disembarking_time").isNull() & (F.col("boarding_time") < ntz(as_of - dt.timedelta(hours=max_hours))))
    known = {"command_id": F.col("trip_id"), "ts": F.expr("boarding_time + INTERVAL 15 MINUTES"), "kind": F.lit("end"), "valid": F.lit(True),
             "trip_id": F.col("trip_id"), "disembarking_station_id": F.col("boarding_station_id")}
    return stale.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TYPED_COMMANDS.fields])


def stale_trips(detail: DataFrame, trips: DataFrame, fares: DataFrame) -> DataFrame:
    """What became of the stale trips: the decided :func:`stale_ends`, and whether the card still holds an open trip."""
    closed = detail.select("trip_id", "accepted", "reason", from_micros("disembarking_us").alias("disembarking_time"),
                           from_cents("new_balance_cents", MONEY_SUM).alias("new_balance"))
    held = (trips.filter(F.col("disembarking_time").isNull()).select("trip_id", "card_id", "fare_id")
            .join(closed, "trip_id", "left"))
    left = held.groupBy("card_id").agg((F.count_if(~F.coalesce("accepted", F.lit(False))) > 0).alias("still_blocked"))
    return (held.filter("accepted IS NOT NULL").join(left, "card_id").join(fares.select("fare_id", F.col("value").alias("fare_amount")), "fare_id", "left")
            .select("trip_id", "card_id", "accepted", "reason", "disembarking_time", "fare_amount", "new_balance", "still_blocked"))


STALE_TRIPS_SQL = """
WITH RECURSIVE member AS (
  SELECT route_id, station_id FROM intermediate_stations UNION SELECT route_id, origin_station_id FROM routes
  UNION SELECT route_id, destination_station_id FROM routes),
s AS (
  SELECT t.trip_id, t.card_id, t.boarding_time, f.value, c.card_id IS NOT NULL AS carded, coalesce(c.balance, 0) AS opening,
         CASE WHEN c.card_id IS NULL OR f.fare_id IS NULL OR r.route_id IS NULL THEN 'open_trip_not_found'
              WHEN b.station_id IS NULL THEN 'station_not_found' WHEN NOT coalesce(b.is_active, false) THEN 'station_inactive'
              WHEN NOT EXISTS (SELECT 1 FROM member m WHERE m.route_id = t.route_id AND m.station_id = t.boarding_station_id)
                THEN 'disembarking_off_route' END AS fault,
         row_number() OVER (PARTITION BY t.card_id ORDER BY t.boarding_time, t.trip_id) AS turn
  FROM trips t LEFT JOIN cards c ON c.card_id = t.card_id LEFT JOIN fares f ON f.fare_id = t.fare_id
  LEFT JOIN routes r ON r.route_id = t.route_id LEFT JOIN stations b ON b.station_id = t.boarding_station_id
  WHERE t.disembarking_time IS NULL AND t.boarding_time < TIMESTAMP '2024-03-31 00:00:00'),
g AS (
  SELECT s.*, fault IS NULL AND opening >= value AS accepted,
         opening - CASE WHEN fault IS NULL AND opening >= value THEN value ELSE 0 END AS balance FROM s WHERE turn = 1
  UNION ALL
  SELECT s.*, s.fault IS NULL AND g.balance >= s.value,
         g.balance - CASE WHEN s.fault IS NULL AND g.balance >= s.value THEN s.value ELSE 0 END
  FROM s JOIN g ON g.card_id = s.card_id AND s.turn = g.turn + 1)
SELECT trip_id, card_id, accepted, CASE WHEN NOT accepted THEN coalesce(fault, 'insufficient_balance') END AS reason,
       CASE WHEN accepted THEN boarding_time + INTERVAL 15 MINUTE END AS disembarking_time, value AS fare_amount,
       CASE WHEN carded THEN balance END AS new_balance,
       (SELECT count(*) FROM trips o WHERE o.card_id = g.card_id AND o.disembarking_time IS NULL)
         > count(*) FILTER (WHERE accepted) OVER (PARTITION BY card_id) AS still_blocked
FROM g
"""


def trips_after(detail: DataFrame, trips: DataFrame) -> DataFrame:
    """The trips table after the batch: ended trips closed, accepted starts and completes added.

    Only open trips can be closed, so the join with the batch's ends touches
    the open trips alone; finished history passes through unchanged.
    """
    acc = detail.filter("accepted")
    closes = acc.filter(F.col("kind") == "end").select(
        "trip_id", F.col("disembarking_station_id").alias("_d_station"),
        from_micros("disembarking_us").alias("_d_time"))
    new = acc.filter(F.col("kind").isin("start", "complete")).select(
        "trip_id", "card_id", "route_id", "vehicle_id", "driver_id", "boarding_station_id",
        F.when(F.col("kind") == "complete", F.col("disembarking_station_id")).alias("disembarking_station_id"),
        from_micros("boarding_us").alias("boarding_time"),
        from_micros("disembarking_us").alias("disembarking_time"), "fare_id", "is_transfer",
        F.col("group").alias("transfer_group_id"))
    cols = [f for f in trips.columns]
    history_open = trips.filter(F.col("disembarking_time").isNull())
    history_done = trips.filter(F.col("disembarking_time").isNotNull())
    changing = history_open.unionByName(new.select(*cols))
    closed = (changing.join(closes, "trip_id", "left")
              .withColumn("disembarking_station_id",
                          F.when(F.col("_d_time").isNotNull(), F.col("_d_station"))
                          .otherwise(F.col("disembarking_station_id")))
              .withColumn("disembarking_time", F.coalesce("_d_time", "disembarking_time"))
              .select(*cols))
    return history_done.unionByName(closed)


def recharges_after(detail: DataFrame, recharges: DataFrame) -> DataFrame:
    """The recharges table with the batch's accepted recharges appended."""
    new = detail.filter(F.col("accepted") & (F.col("kind") == "recharge")).select(
        F.col("command_id").alias("recharge_id"), "card_id", from_cents("amount_cents").alias("amount"),
        from_micros("ts_us").alias("recharge_timestamp"))
    return recharges.unionByName(new)


def cards_after(detail: DataFrame, cards: DataFrame) -> DataFrame:
    """The cards table after the batch: balance, last use and update date of changed cards."""
    acc = detail.filter("accepted")
    order = F.struct("ts_us", "command_id")
    use_time = (F.when(F.col("kind") == "recharge", F.col("ts_us"))
                .when(F.col("kind").isin("end", "complete"), F.col("disembarking_us")))
    per_card = acc.groupBy("card_id").agg(
        F.max_by("new_balance_cents", order).alias("_bal"),
        F.max_by(use_time, F.when(use_time.isNotNull(), order)).alias("_used"),
        F.max_by(F.when(F.col("kind") == "recharge", F.col("ts_us")),
                 F.when(F.col("kind") == "recharge", order)).alias("_charged"))
    return (cards.join(per_card, "card_id", "left")
            .select("card_id", "user_id", "status",
                    F.when(F.col("_bal").isNotNull(), from_cents("_bal")).otherwise(F.col("balance"))
                    .cast(MONEY).alias("balance"),
                    F.coalesce(from_micros("_used"), F.col("last_used_date")).alias("last_used_date"),
                    F.coalesce(F.to_date(from_micros("_charged")), F.col("update_date")).alias("update_date")))


def reconcile_balances(detail: DataFrame, cards: DataFrame) -> DataFrame:
    """Per card with accepted outcomes: opening + credits - debits against the closing balance."""
    acc = detail.filter("accepted")
    per_card = acc.groupBy("card_id").agg(
        F.sum(F.when(F.col("kind") == "recharge", F.col("amount_cents")).otherwise(F.lit(0))).alias("_cr"),
        F.sum(F.when(F.col("kind").isin("end", "complete"), F.col("fare_cents")).otherwise(F.lit(0))).alias("_db"),
        F.max_by("new_balance_cents", F.struct("ts_us", "command_id")).alias("_close"))
    out = per_card.join(cards.select("card_id", F.coalesce("balance", F.lit(0)).alias("_open")), "card_id")
    return out.select(
        "card_id", F.col("_open").cast(MONEY_SUM).alias("opening_balance"),
        from_cents("_cr", MONEY_SUM).alias("credits"), from_cents("_db", MONEY_SUM).alias("debits"),
        from_cents("_close", MONEY_SUM).alias("closing_balance")).withColumn(
        "difference", (F.col("closing_balance") - (F.col("opening_balance") + F.col("credits")
                                                   - F.col("debits"))).cast(MONEY_SUM))
