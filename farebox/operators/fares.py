"""Fare rules: dated tariffs with fallbacks, 90-minute transfers and journeys.

Tariff lookup
    For a day and a wanted fare type, the fare of exactly that type whose
    ``end_date`` is open or on/after the day and whose ``start_date`` is the
    latest (ties: lowest id) wins; the start is only compared with the day in
    strict mode.  Without such a fare the standard fare applies, and without
    that the fixed default (id 1, 2950, STANDARD_SITP).  The lookup is built
    once per distinct day as a small *tariff calendar* (at most three rows per
    calendar day) and joined by equality on (day, wanted type).

Transfers
    A trip boarding at ``t`` looks at the card's trips that finished, ran on a
    known route and boarded in ``[t - 90 min, t)``; the one that ended last
    (ties: highest id) is the previous trip.  It is a transfer when the routes
    differ, the trip's route is known and the previous trip's journey id is
    non-empty.  Trips may overlap, so the previous trip is picked by end time,
    not by boarding order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from farebox.functions.columns import (
    DEFAULT_FARE_ID, DEFAULT_FARE_TYPE, DEFAULT_FARE_VALUE, STANDARD_CABLE, STANDARD_SITP,
    TRANSFER_0_COST, TRANSFER_WINDOW_MINUTES, active_flag, fare_type_for,
)
from farebox.operators.common import grouped_median, station_locality
from farebox.schemas import MONEY
from farebox.session import stored

WANTED_TYPES = (TRANSFER_0_COST, STANDARD_CABLE, STANDARD_SITP)
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def micros(col: str) -> Column:
    """Microseconds since the epoch of a TIMESTAMP_NTZ column, independent of the session zone."""
    return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, {col})")


def tariff_calendar(days: DataFrame, fares: DataFrame, strict_start: bool = False) -> DataFrame:
    """(day, wanted_type) -> fare_id, fare_type, value, with both fallbacks applied.

    ``days`` has one column ``day`` (DATE); duplicates are removed.  The output
    has three rows per distinct day, so it is bounded by the calendar span of
    the data, not by its row count, and is safe to broadcast.
    """
    d = days.select("day").distinct()
    wanted = d.select("day", F.explode(F.array(*[F.lit(x) for x in WANTED_TYPES])).alias("wanted_type"))
    valid = F.col("end_date").isNull() | (F.col("end_date") >= F.col("day"))
    if strict_start:
        valid = valid & (F.col("start_date") <= F.col("day"))
    candidates = (wanted.join(fares.select("fare_id", "fare_type", "value", "start_date", "end_date"),
                              F.col("wanted_type") == F.col("fare_type"))
                  .filter(valid))
    rank = Window.partitionBy("day", "wanted_type").orderBy(F.desc("start_date"), F.asc("fare_id"))
    best = (candidates.withColumn("_r", F.row_number().over(rank)).filter("_r = 1")
            .select("day", "wanted_type", F.struct("fare_id", "fare_type", "value").alias("own")))
    standard = best.filter(F.col("wanted_type") == STANDARD_SITP).select(
        "day", F.col("own").alias("standard"))
    default = F.struct(F.lit(DEFAULT_FARE_ID).cast("bigint").alias("fare_id"),
                       F.lit(DEFAULT_FARE_TYPE).alias("fare_type"),
                       F.lit(DEFAULT_FARE_VALUE).cast(MONEY).alias("value"))
    return (wanted.join(best, ["day", "wanted_type"], "left").join(standard, "day", "left")
            .select("day", "wanted_type", F.coalesce("own", "standard", default).alias("fare"))
            .select("day", "wanted_type", "fare.fare_id", "fare.fare_type", "fare.value"))


def price(df: DataFrame, day: Column, wanted_type: Column, fares: DataFrame,
          strict_start: bool = False, prefix: str = "", days: DataFrame | None = None,
          calendar: DataFrame | None = None) -> DataFrame:
    """Attach ``{prefix}fare_id``, ``{prefix}fare_type``, ``{prefix}value`` for each row's day and type.

    The calendar is built from ``days`` (a DataFrame with a ``day`` column, for
    example the dates of a cheap scan of the same table) or, by default, from
    the rows' own days; a ready ``calendar`` can be passed to price twice.
    """
    priced = df.withColumn("_day", day).withColumn("_wanted", wanted_type)
    if calendar is None:
        source = days if days is not None else priced.select(F.col("_day").alias("day"))
        calendar = tariff_calendar(source, fares, strict_start)
    cal = calendar.select(F.col("day").alias("_day"), F.col("wanted_type").alias("_wanted"),
                          F.col("fare_id").alias(f"{prefix}fare_id"),
                          F.col("fare_type").alias(f"{prefix}fare_type"),
                          F.col("value").alias(f"{prefix}value"))
    return priced.join(F.broadcast(cal), ["_day", "_wanted"], "left").drop("_day", "_wanted")


def resolve_trip_fares(trips: DataFrame, routes: DataFrame, fares: DataFrame) -> DataFrame:
    """Price every trip at boarding by the tariff rule, from its stored transfer flag."""
    t = trips.select("trip_id", "route_id", "is_transfer", "boarding_time").join(
        routes.select("route_id", "route_type"), "route_id", "left")
    days = trips.select(F.to_date("boarding_time").alias("day"))
    return price(t, F.to_date("boarding_time"), fare_type_for(F.col("route_type"), F.col("is_transfer")),
                 fares, days=days).select("trip_id", "fare_id", "fare_type", "value")


RESOLVE_TRIP_FARES_SQL = """
WITH t AS (
  SELECT t.trip_id, CAST(t.boarding_time AS DATE) AS day,
         CASE WHEN coalesce(t.is_transfer, false) THEN 'TRANSFER_0_COST'
              WHEN r.route_type = 'CABLE' THEN 'STANDARD_CABLE' ELSE 'STANDARD_SITP' END AS wanted
  FROM trips t LEFT JOIN routes r ON r.route_id = t.route_id),
own AS (
  SELECT t.trip_id, arg_min(f.fare_id, (-epoch(f.start_date), f.fare_id)) AS fare_id
  FROM t JOIN fares f ON f.fare_type = t.wanted AND (f.end_date IS NULL OR f.end_date >= t.day)
  GROUP BY t.trip_id),
std AS (
  SELECT t.trip_id, arg_min(f.fare_id, (-epoch(f.start_date), f.fare_id)) AS fare_id
  FROM t JOIN fares f ON f.fare_type = 'STANDARD_SITP' AND (f.end_date IS NULL OR f.end_date >= t.day)
  GROUP BY t.trip_id)
SELECT t.trip_id, coalesce(f.fare_id, 1) AS fare_id, coalesce(f.fare_type, 'STANDARD_SITP') AS fare_type,
       coalesce(f.value, 2950.00) AS value
FROM t LEFT JOIN own USING (trip_id) LEFT JOIN std ON std.trip_id = t.trip_id
LEFT JOIN fares f ON f.fare_id = coalesce(own.fare_id, std.fare_id)
"""


def _trip_links(trips: DataFrame, routes: DataFrame, window_minutes: int, *kept: str, by_card: bool = False) -> DataFrame:
    """Per trip: the previous-trip candidate struct chosen by the transfer rule, and route_known.

    Columns of ``trips`` named in ``kept`` come along, so that reports need not join the trips again.
    With ``by_card``, all trips of a card stay in one partition.
    """
    known = routes.select("route_id").distinct().withColumn("route_known", F.lit(True))
    own = ("trip_id", "card_id", "route_id", "boarding_time", "disembarking_time")
    # Journey ids are long texts, of which only this flag is needed.
    has_group = (F.coalesce(F.col("transfer_group_id"), F.lit("")) != "").alias("_has_group")
    t = trips.select(*own, has_group, *[c for c in kept if c not in own])
    t = ((t.repartition("card_id") if by_card else t)
         .join(known, "route_id", "left")
         .withColumn("route_known", active_flag("route_known"))
         .withColumn("_t", micros("boarding_time")))
    eligible = F.col("disembarking_time").isNotNull() & F.col("route_known")
    window_us = window_minutes * 60 * 1_000_000
    # Time is cut into blocks as long as the window, so a look-back covers the
    # end of the block before and the beginning of its own.  Each is a running
    # maximum: the work grows with the trips, however densely a card travels,
    # and no task holds more of a card than two blocks.
    candidate = F.struct(
        F.col("disembarking_time").alias("end"), F.col("trip_id").alias("id"), F.col("route_id").alias("route_id"),
        F.col("_has_group").alias("has_group"))
    # A trip that can be followed by a transfer stands in the next block as well.
    t = t.withColumn("_carried", F.explode(F.when(eligible, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))
    t = (t.withColumn("_t", F.col("_t") + F.when(F.col("_carried"), window_us).otherwise(0))
         .withColumn("_block", F.col("_t") - F.pmod(F.col("_t"), F.lit(window_us)))
         .withColumn("_candidate", F.when(eligible, candidate)))
    within = Window.partitionBy("card_id", "_block")
    before = within.orderBy(F.desc("_t")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    here = within.orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    return (t.withColumn("_before", F.max(F.when(F.col("_carried"), F.col("_candidate"))).over(before))
            .withColumn("_here", F.max(F.when(~F.col("_carried"), F.col("_candidate"))).over(here))
            .filter("NOT _carried")
            .withColumn("prev", F.greatest("_here", "_before"))
            .drop("_carried", "_t", "_candidate", "_before", "_here", "_block", "_has_group"))


def _is_transfer(prev: Column) -> Column:
    return F.coalesce(prev.isNotNull() & F.col("route_known") & prev["has_group"]
                      & ~F.coalesce(prev["route_id"] == F.col("route_id"), F.lit(False))
                      & prev["route_id"].isNotNull() & F.col("route_id").isNotNull(), F.lit(False))


def detect_transfers(trips: DataFrame, routes: DataFrame,
                     window_minutes: int = TRANSFER_WINDOW_MINUTES, kept: tuple[str, ...] = ()) -> DataFrame:
    """Per trip: the card's last finished recent trip and whether boarding was a transfer, with the columns ``kept``."""
    links = _trip_links(trips, routes, window_minutes, *kept)
    return links.select("trip_id", F.col("prev.id").alias("previous_trip_id"),
                        _is_transfer(F.col("prev")).alias("is_transfer"), *kept)


DETECT_TRANSFERS_SQL = """
WITH t AS (SELECT trips.*, route_id IN (SELECT route_id FROM routes) AS route_known FROM trips),
c AS (
  SELECT a.trip_id, b.trip_id AS prev_id, b.route_id AS prev_route, b.transfer_group_id AS prev_group,
         row_number() OVER (PARTITION BY a.trip_id ORDER BY b.disembarking_time DESC, b.trip_id DESC) AS r
  FROM t a JOIN t b ON b.card_id = a.card_id AND b.trip_id <> a.trip_id
   AND b.disembarking_time IS NOT NULL AND b.route_known
   AND b.boarding_time >= a.boarding_time - INTERVAL 90 MINUTE AND b.boarding_time < a.boarding_time)
SELECT t.trip_id, c.prev_id AS previous_trip_id,
       coalesce(c.prev_id IS NOT NULL AND t.route_known AND c.prev_route <> t.route_id
                AND coalesce(c.prev_group, '') <> '', false) AS is_transfer
FROM t LEFT JOIN c ON c.trip_id = t.trip_id AND c.r = 1
"""


def _follow_journeys(columns: list[str], window_us: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A pass over trips by card and time that hands every transfer the root trip of its ``parent``, and one leg more."""
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        card, began, recent, older = None, 0, {}, {}
        for batch in batches:
            journeys = []
            for at_card, at, trip, parent in zip(*(batch.column(c).to_pylist() for c in ("_card", "_at", "trip_id", "parent"))):
                if at_card != card:
                    card, began, recent, older = at_card, at, {}, {}
                elif at - began > window_us:
                    # Whatever boarded before ``recent`` began is too old to be anyone's previous trip.
                    began, recent, older = at, {}, recent
                root, leg = (trip, 0) if parent is None else recent.get(parent) or older[parent]
                recent[trip] = root, leg + 1
                journeys.append(recent[trip])
            roots, legs = zip(*journeys) if journeys else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("trip_id"), pa.array(roots, pa.int64()), pa.array(legs, pa.int32()), *[batch.column(c) for c in columns]],
                ["trip_id", "root_trip_id", "leg", *columns])
    return follow


def transfer_groups(trips: DataFrame, routes: DataFrame, window_minutes: int = TRANSFER_WINDOW_MINUTES,
                    kept: tuple[str, ...] = ()) -> DataFrame:
    """Journey of every trip: the root trip that opened it and the leg number, with the columns ``kept``.

    A card's trips are gone through once, in order of time.  Only those of the
    last two windows are held, however long a card travels without a pause.
    """
    parent = F.when(_is_transfer(F.col("prev")), F.col("prev.id")).alias("parent")
    links = _trip_links(trips, routes, window_minutes, *kept, by_card=True).select(
        F.col("card_id").alias("_card"), micros("boarding_time").alias("_at"), "trip_id", parent, *kept)
    schema = StructType([StructField("trip_id", LongType()), StructField("root_trip_id", LongType()), StructField("leg", IntegerType()),
                         *[links.schema[c] for c in kept]])
    return (links.sortWithinPartitions("_card", "_at")
            .mapInArrow(_follow_journeys(list(kept), window_minutes * 60 * 1_000_000), schema))


TRANSFER_GROUPS_SQL = """
WITH RECURSIVE links AS (""" + DETECT_TRANSFERS_SQL + """),
g(trip_id, root_trip_id, leg) AS (
  SELECT trip_id, trip_id, 1 FROM links WHERE NOT is_transfer
  UNION ALL
  SELECT l.trip_id, g.root_trip_id, g.leg + 1 FROM links l JOIN g ON l.previous_trip_id = g.trip_id
  WHERE l.is_transfer)
SELECT trip_id, root_trip_id, CAST(leg AS INTEGER) AS leg FROM g
"""


def journey_summary(trips: DataFrame, routes: DataFrame, fares: DataFrame,
                    window_minutes: int = TRANSFER_WINDOW_MINUTES) -> DataFrame:
    """One row per journey: card, legs, first boarding, last alighting (NULL if a leg is open), fare paid."""
    legs = (transfer_groups(trips, routes, window_minutes, ("card_id", "boarding_time", "disembarking_time", "fare_id"))
            .join(fares.select("fare_id", "value"), "fare_id", "left"))
    is_root = F.col("trip_id") == F.col("root_trip_id")
    return (legs.groupBy("root_trip_id")
            .agg(F.max(F.when(is_root, F.col("card_id"))).alias("card_id"),
                 F.count(F.lit(1)).alias("legs"),
                 F.max(F.when(is_root, F.col("boarding_time"))).alias("first_boarding_time"),
                 F.when(F.count_if(F.col("disembarking_time").isNull()) > 0, F.lit(None))
                 .otherwise(F.max("disembarking_time")).alias("last_disembarking_time"),
                 F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(22,2)").alias("total_fare")))


JOURNEY_SUMMARY_SQL = """
WITH g AS (""" + TRANSFER_GROUPS_SQL + """)
SELECT g.root_trip_id,
       max(CASE WHEN t.trip_id = g.root_trip_id THEN t.card_id END) AS card_id,
       count(*) AS legs,
       max(CASE WHEN t.trip_id = g.root_trip_id THEN t.boarding_time END) AS first_boarding_time,
       CASE WHEN count(*) FILTER (WHERE t.disembarking_time IS NULL) > 0 THEN NULL
            ELSE max(t.disembarking_time) END AS last_disembarking_time,
       coalesce(sum(f.value), 0) AS total_fare
FROM g JOIN trips t ON t.trip_id = g.trip_id LEFT JOIN fares f ON f.fare_id = t.fare_id
GROUP BY g.root_trip_id
"""


def origin_destination_flows(trips: DataFrame, routes: DataFrame,
                             window_minutes: int = TRANSFER_WINDOW_MINUTES) -> DataFrame:
    """Finished journeys by the station where they began and the one where they ended.

    A journey ends with its leg that was left last.  Journeys with an open leg
    or an unknown station at either end don't count.
    """
    legs = transfer_groups(trips, routes, window_minutes, (
        "card_id", "boarding_station_id", "disembarking_station_id", "boarding_time", "disembarking_time"))
    journeys = (legs.groupBy("root_trip_id")
                .agg(F.max(F.when(F.col("leg") == 1, F.struct("boarding_time", "boarding_station_id", "card_id"))).alias("first"),
                     F.max(F.struct("disembarking_time", "trip_id", "disembarking_station_id")).alias("last"),
                     F.count(F.lit(1)).alias("legs"), F.count_if(F.col("disembarking_time").isNull()).alias("open"))
                .filter("open = 0 AND first.boarding_station_id IS NOT NULL AND last.disembarking_station_id IS NOT NULL"))
    minutes = F.timestamp_diff("MICROSECOND", F.col("first.boarding_time"), F.col("last.disembarking_time")) / 60_000_000
    ends = ["origin_station_id", "destination_station_id"]
    # The medians need the journeys a second time.
    journeys = stored(journeys.select(F.col("first.boarding_station_id").alias(ends[0]), F.col("last.disembarking_station_id").alias(ends[1]),
                                      F.col("first.card_id").alias("card_id"), "legs", minutes.alias("minutes")), "journeys")
    return (journeys.groupBy(*ends)
            .agg(F.count(F.lit(1)).alias("journeys"), F.count_distinct("card_id").alias("riders"), F.count_if(F.col("legs") > 1).alias("with_transfer"))
            .join(grouped_median(journeys, ends, F.col("minutes"), "median_minutes"), ends))


ORIGIN_DESTINATION_FLOWS_SQL = """
WITH g AS (""" + TRANSFER_GROUPS_SQL + """),
j AS (SELECT max(t.boarding_station_id) FILTER (WHERE g.leg = 1) AS origin,
             max(t.card_id) FILTER (WHERE g.leg = 1) AS card_id, max(t.boarding_time) FILTER (WHERE g.leg = 1) AS began,
             max(t.disembarking_time) AS ended, count(*) AS legs,
             max({'at': t.disembarking_time, 'trip': t.trip_id, 'station': t.disembarking_station_id}).station AS destination
      FROM g JOIN trips t ON t.trip_id = g.trip_id GROUP BY g.root_trip_id HAVING count(*) = count(t.disembarking_time))
SELECT origin, destination, count(*) AS journeys, count(DISTINCT card_id) AS riders,
       count(*) FILTER (WHERE legs > 1) AS with_transfer, median((epoch_us(ended) - epoch_us(began)) / 60000000) AS median_minutes
FROM j WHERE origin IS NOT NULL AND destination IS NOT NULL GROUP BY ALL
"""


def journey_fare_audit(trips: DataFrame, routes: DataFrame, fares: DataFrame,
                       window_minutes: int = TRANSFER_WINDOW_MINUTES) -> DataFrame:
    """Journeys charged more than one standard fare, with the transfers that should have had their own fare.

    ``recognised`` counts those that were stored as transfers but priced as
    boardings; the others were not seen as transfers at all.
    """
    standard = fares.filter(F.col("fare_type").isin(STANDARD_SITP, STANDARD_CABLE)).select("fare_id", "value")
    legs = (transfer_groups(trips, routes, window_minutes, ("card_id", "boarding_time", "fare_id", "is_transfer"))
            .join(standard, "fare_id", "left"))
    charged, root = F.col("value").isNotNull(), F.col("leg") == 1
    failed = charged & ~root
    return (legs.groupBy("root_trip_id")
            .agg(F.max(F.when(root, F.col("card_id"))).alias("card_id"),
                 F.max(F.when(root, F.col("boarding_time"))).alias("first_boarding_time"),
                 F.count(F.lit(1)).alias("legs"), F.count_if(charged).alias("standard_fares"),
                 F.sort_array(F.collect_list(F.when(failed, F.col("trip_id")))).alias("failed_trip_ids"),
                 F.coalesce(F.sum(F.when(failed, F.col("value"))), F.lit(0)).cast("decimal(22,2)").alias("overcharge"),
                 F.count_if(failed & active_flag("is_transfer")).alias("recognised"))
            .filter("standard_fares > 1"))


JOURNEY_FARE_AUDIT_SQL = """
WITH g AS (""" + TRANSFER_GROUPS_SQL + """),
l AS (SELECT g.*, t.card_id, t.boarding_time, t.is_transfer, f.value, f.value IS NOT NULL AND g.leg > 1 AS failed
      FROM g JOIN trips t ON t.trip_id = g.trip_id
      LEFT JOIN fares f ON f.fare_id = t.fare_id AND f.fare_type IN ('STANDARD_SITP', 'STANDARD_CABLE'))
SELECT root_trip_id, max(card_id) FILTER (WHERE leg = 1) AS card_id,
       max(boarding_time) FILTER (WHERE leg = 1) AS first_boarding_time, count(*) AS legs, count(value) AS standard_fares,
       list(trip_id ORDER BY trip_id) FILTER (WHERE failed) AS failed_trip_ids,
       sum(value) FILTER (WHERE failed) AS overcharge, count(*) FILTER (WHERE failed AND is_transfer) AS recognised
FROM l GROUP BY root_trip_id HAVING count(value) > 1
"""


def operator_clearing(trips: DataFrame, routes: DataFrame, fares: DataFrame,
                      window_minutes: int = TRANSFER_WINDOW_MINUTES) -> DataFrame:
    """What each concessionaire collected and what it earned, as transfers ride free on the first leg's fare.

    The fares of a journey's finished legs are shared equally among these legs;
    cents that don't divide go to the legs with the lowest ids.  A positive
    ``balance`` is owed to the concessionaire, and all balances add up to zero.
    Routes without a concessionaire, or unknown ones, form one row.
    """
    cents = (F.coalesce("value", F.lit(0)) * 100).cast("bigint")
    legs = (transfer_groups(trips, routes, window_minutes, ("route_id", "disembarking_time", "fare_id"))
            .filter("disembarking_time IS NOT NULL")
            .join(routes.select("route_id", "concessionaire_id"), "route_id", "left")
            .join(fares.select("fare_id", "value"), "fare_id", "left").withColumn("_cents", cents))
    journey = Window.partitionBy("root_trip_id")
    turn = F.row_number().over(journey.orderBy("trip_id"))
    carrier = F.struct("concessionaire_id")
    shares = legs.select(
        "concessionaire_id", "_cents", F.sum("_cents").over(journey).alias("_total"), F.count(F.lit(1)).over(journey).alias("_n"),
        turn.alias("_turn"), (F.min(carrier).over(journey) != F.max(carrier).over(journey)).alias("_shared"))
    earned = F.expr("_total DIV _n + IF(_turn <= _total % _n, 1, 0)")
    money = lambda total: (total.cast("decimal(22,0)") / 100).cast("decimal(22,2)")
    return (shares.groupBy("concessionaire_id")
            .agg(F.count(F.lit(1)).alias("legs"), F.count_if("_shared").alias("shared_legs"),
                 money(F.sum("_cents")).alias("collected"), money(F.sum(earned)).alias("earned"))
            .withColumn("balance", (F.col("earned") - F.col("collected")).cast("decimal(22,2)")))


OPERATOR_CLEARING_SQL = """
WITH g AS (""" + TRANSFER_GROUPS_SQL + """),
l AS (SELECT g.root_trip_id, t.trip_id, r.concessionaire_id, CAST(coalesce(f.value, 0) * 100 AS BIGINT) AS cents
      FROM g JOIN trips t ON t.trip_id = g.trip_id LEFT JOIN routes r ON r.route_id = t.route_id
      LEFT JOIN fares f ON f.fare_id = t.fare_id WHERE t.disembarking_time IS NOT NULL),
j AS (SELECT root_trip_id, sum(cents) AS total, count(*) AS n, count(DISTINCT coalesce(concessionaire_id, -1)) AS carriers
      FROM l GROUP BY root_trip_id),
s AS (SELECT l.*, carriers > 1 AS shared,
             total // n + CASE WHEN row_number() OVER (PARTITION BY root_trip_id ORDER BY trip_id) <= total % n THEN 1 ELSE 0 END AS share
      FROM l JOIN j USING (root_trip_id))
SELECT concessionaire_id, count(*) AS legs, count(*) FILTER (WHERE shared) AS shared_legs,
       sum(cents) / 100 AS collected, sum(share) / 100 AS earned, (sum(share) - sum(cents)) / 100 AS balance
FROM s GROUP BY concessionaire_id
"""


def fare_discrepancies(trips: DataFrame, routes: DataFrame, fares: DataFrame,
                       window_minutes: int = TRANSFER_WINDOW_MINUTES) -> DataFrame:
    """Trips whose stored fare differs from a strict replay of the tariff and transfer rules."""
    t = (detect_transfers(trips, routes, window_minutes, ("route_id", "boarding_time", "fare_id"))
         .withColumnRenamed("fare_id", "stored_fare_id")
         .join(routes.select("route_id", "route_type"), "route_id", "left"))
    days = trips.select(F.to_date("boarding_time").alias("day"))
    expected = price(t, F.to_date("boarding_time"), fare_type_for(F.col("route_type"), F.col("is_transfer")),
                     fares, strict_start=True, prefix="expected_", days=days)
    stored = fares.select(F.col("fare_id").alias("stored_fare_id"), F.col("value").alias("stored_value"))
    return (expected.filter(F.col("stored_fare_id").isNull()
                            | (F.col("stored_fare_id") != F.col("expected_fare_id")))
            .join(stored, "stored_fare_id", "left")
            .select("trip_id", "stored_fare_id", "stored_value", "expected_fare_id",
                    F.col("expected_value")))


def transfer_rate_by_locality(trips: DataFrame, routes: DataFrame, stations: DataFrame,
                              locations: DataFrame,
                              window_minutes: int = TRANSFER_WINDOW_MINUTES) -> DataFrame:
    """Share of trips that are transfers, by boarding locality."""
    located = (detect_transfers(trips, routes, window_minutes, ("boarding_station_id",))
               .join(station_locality(stations, locations)
                     .withColumnRenamed("station_id", "boarding_station_id"), "boarding_station_id"))
    return (located.groupBy("locality")
            .agg(F.count(F.lit(1)).alias("trips"), F.count_if("is_transfer").alias("transfers"))
            .withColumn("transfer_rate", F.col("transfers").cast("double") / F.col("trips")))


TRANSFER_RATE_BY_LOCALITY_SQL = """
WITH l AS (""" + DETECT_TRANSFERS_SQL + """)
SELECT loc.name AS locality, count(*) AS trips, count(*) FILTER (WHERE l.is_transfer) AS transfers,
       CAST(count(*) FILTER (WHERE l.is_transfer) AS DOUBLE) / count(*) AS transfer_rate
FROM trips t JOIN l ON l.trip_id = t.trip_id
JOIN stations s ON s.station_id = t.boarding_station_id
JOIN locations loc ON loc.location_id = s.location_id
GROUP BY loc.name
"""

FARE_DISCREPANCIES_SQL = """
WITH l AS (""" + DETECT_TRANSFERS_SQL + """),
t AS (
  SELECT t.trip_id, t.fare_id AS stored_fare_id, CAST(t.boarding_time AS DATE) AS day,
         CASE WHEN l.is_transfer THEN 'TRANSFER_0_COST'
              WHEN r.route_type = 'CABLE' THEN 'STANDARD_CABLE' ELSE 'STANDARD_SITP' END AS wanted
  FROM trips t JOIN l ON l.trip_id = t.trip_id LEFT JOIN routes r ON r.route_id = t.route_id),
own AS (
  SELECT t.trip_id, arg_min(f.fare_id, (-epoch(f.start_date), f.fare_id)) AS fare_id
  FROM t JOIN fares f ON f.fare_type = t.wanted AND (f.end_date IS NULL OR f.end_date >= t.day)
   AND f.start_date <= t.day GROUP BY t.trip_id),
std AS (
  SELECT t.trip_id, arg_min(f.fare_id, (-epoch(f.start_date), f.fare_id)) AS fare_id
  FROM t JOIN fares f ON f.fare_type = 'STANDARD_SITP' AND (f.end_date IS NULL OR f.end_date >= t.day)
   AND f.start_date <= t.day GROUP BY t.trip_id),
e AS (
  SELECT t.trip_id, t.stored_fare_id, coalesce(f.fare_id, 1) AS expected_fare_id,
         coalesce(f.value, 2950.00) AS expected_value
  FROM t LEFT JOIN own USING (trip_id) LEFT JOIN std ON std.trip_id = t.trip_id
  LEFT JOIN fares f ON f.fare_id = coalesce(own.fare_id, std.fare_id))
SELECT e.trip_id, e.stored_fare_id, s.value AS stored_value, e.expected_fare_id, e.expected_value
FROM e LEFT JOIN fares s ON s.fare_id = e.stored_fare_id
WHERE e.stored_fare_id IS NULL OR e.stored_fare_id <> e.expected_fare_id
"""
