"""Ridership and revenue reports.

Two revenues exist and are kept apart:

- *fare revenue* (``total_revenue``, ``revenue_by_locality``, ``revenue_by_fare_type``)
  inner-joins fares and counts open trips too;
- *completed-trip revenue* (``trip_totals`` and its breakdowns) left-joins fares
  and sums completed trips only.

Locality is always the name of the boarding station's location row, never the
free-text ``stations.locality``.  The network tables and fares are small and of
fixed size, so Spark broadcasts them (its size check, not a hint); the fact
tables are aggregated map-side before any shuffle, which keeps hot keys cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import CURRENCY, money_sum
from farebox.operators.common import station_locality

#: Relative standard deviation asked of the HyperLogLog++ sketches (5% is the promise).
APPROX_RSD = 0.01


def _completed() -> Column:
    return F.col("disembarking_time").isNotNull()


def _trip_measures() -> list[Column]:
    """total, completed and active trip counts and completed-trip fare revenue."""
    return [
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if(_completed()).alias("completed_trips"),
        F.count_if(~_completed()).alias("active_trips"),
        money_sum(F.when(_completed(), F.col("value"))).alias("total_revenue"),
    ]


def _with_fare_value(trips: DataFrame, fares: DataFrame, how: str = "left") -> DataFrame:
    return trips.join(fares.select("fare_id", "value"), "fare_id", how)


def total_revenue(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Sum of fares over all trips with a known fare, open trips included."""
    return (_with_fare_value(trips.select("fare_id"), fares, "inner")
            .agg(money_sum("value").alias("total_revenue"))
            .withColumn("currency", F.lit(CURRENCY)))


TOTAL_REVENUE_SQL = """
SELECT coalesce(sum(f.value), 0) AS total_revenue, 'COP' AS currency
FROM trips t JOIN fares f ON f.fare_id = t.fare_id
"""


def revenue_by_locality(trips: DataFrame, fares: DataFrame, stations: DataFrame,
                        locations: DataFrame) -> DataFrame:
    """Fare revenue (open trips included) by boarding locality, highest first."""
    located = trips.select("fare_id", "boarding_station_id").join(
        station_locality(stations, locations).withColumnRenamed("station_id", "boarding_station_id"),
        "boarding_station_id")
    return (_with_fare_value(located, fares, "inner")
            .groupBy("locality").agg(money_sum("value").alias("total_revenue"))
            .withColumn("currency", F.lit(CURRENCY))
            .orderBy(F.desc("total_revenue"), F.asc("locality")))


REVENUE_BY_LOCALITY_SQL = """
SELECT l.name AS locality, sum(f.value) AS total_revenue, 'COP' AS currency
FROM trips t
JOIN fares f ON f.fare_id = t.fare_id
JOIN stations s ON s.station_id = t.boarding_station_id
JOIN locations l ON l.location_id = s.location_id
GROUP BY l.name
ORDER BY total_revenue DESC, locality
"""


def trip_totals(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """All, completed and active trips, and the fare revenue of completed trips."""
    return _with_fare_value(trips.select("fare_id", "disembarking_time"), fares).agg(*_trip_measures())


TRIP_TOTALS_SQL = """
SELECT count(*) AS total_trips,
       count(*) FILTER (WHERE t.disembarking_time IS NOT NULL) AS completed_trips,
       count(*) FILTER (WHERE t.disembarking_time IS NULL) AS active_trips,
       coalesce(sum(f.value) FILTER (WHERE t.disembarking_time IS NOT NULL), 0) AS total_revenue
FROM trips t LEFT JOIN fares f ON f.fare_id = t.fare_id
"""


def trips_by_locality(trips: DataFrame, fares: DataFrame, stations: DataFrame,
                      locations: DataFrame) -> DataFrame:
    """The trip totals by boarding locality, busiest first (ties by name)."""
    located = trips.select("fare_id", "boarding_station_id", "disembarking_time").join(
        station_locality(stations, locations).withColumnRenamed("station_id", "boarding_station_id"),
        "boarding_station_id")
    return (_with_fare_value(located, fares)
            .groupBy("locality").agg(*_trip_measures())
            .orderBy(F.desc("total_trips"), F.asc("locality")))


TRIPS_BY_LOCALITY_SQL = """
SELECT l.name AS locality, count(*) AS total_trips,
       count(*) FILTER (WHERE t.disembarking_time IS NOT NULL) AS completed_trips,
       count(*) FILTER (WHERE t.disembarking_time IS NULL) AS active_trips,
       coalesce(sum(f.value) FILTER (WHERE t.disembarking_time IS NOT NULL), 0) AS total_revenue
FROM trips t
JOIN stations s ON s.station_id = t.boarding_station_id
JOIN locations l ON l.location_id = s.location_id
LEFT JOIN fares f ON f.fare_id = t.fare_id
GROUP BY l.name
ORDER BY total_trips DESC, locality
"""


def daily_trip_totals(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """The trip totals per boarding date; late uploads count on their boarding date."""
    return (_with_fare_value(trips.select("fare_id", "boarding_time", "disembarking_time"), fares)
            .groupBy(F.to_date("boarding_time").alias("boarding_date")).agg(*_trip_measures()))


DAILY_TRIP_TOTALS_SQL = """
SELECT CAST(t.boarding_time AS DATE) AS boarding_date, count(*) AS total_trips,
       count(*) FILTER (WHERE t.disembarking_time IS NOT NULL) AS completed_trips,
       count(*) FILTER (WHERE t.disembarking_time IS NULL) AS active_trips,
       coalesce(sum(f.value) FILTER (WHERE t.disembarking_time IS NOT NULL), 0) AS total_revenue
FROM trips t LEFT JOIN fares f ON f.fare_id = t.fare_id
GROUP BY 1
"""


def route_ridership(trips: DataFrame, fares: DataFrame, routes: DataFrame) -> DataFrame:
    """Trips, completed trips, distinct cards and completed-trip revenue per route id.

    Unknown and NULL route ids keep their own rows.  The distinct count is
    planned as a two-level aggregate keyed by (route, card), so a hot route is
    pre-aggregated map-side.
    """
    per_route = (_with_fare_value(trips.select("route_id", "card_id", "fare_id", "disembarking_time"),
                                  fares)
                 .groupBy("route_id")
                 .agg(F.count(F.lit(1)).alias("total_trips"),
                      F.count_if(_completed()).alias("completed_trips"),
                      F.count_distinct("card_id").alias("distinct_cards"),
                      money_sum(F.when(_completed(), F.col("value"))).alias("total_revenue")))
    return (per_route.join(routes.select("route_id", "route_code"), "route_id", "left")
            .select("route_id", "route_code", "total_trips", "completed_trips", "distinct_cards",
                    "total_revenue"))


ROUTE_RIDERSHIP_SQL = """
SELECT t.route_id, any_value(r.route_code) AS route_code, count(*) AS total_trips,
       count(*) FILTER (WHERE t.disembarking_time IS NOT NULL) AS completed_trips,
       count(DISTINCT t.card_id) AS distinct_cards,
       coalesce(sum(f.value) FILTER (WHERE t.disembarking_time IS NOT NULL), 0) AS total_revenue
FROM trips t
LEFT JOIN fares f ON f.fare_id = t.fare_id
LEFT JOIN routes r ON r.route_id = t.route_id
GROUP BY t.route_id
"""


def revenue_by_fare_type(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Trips and fare revenue by the stored fare's type (case as stored)."""
    return (trips.select("fare_id").join(fares.select("fare_id", "fare_type", "value"), "fare_id")
            .groupBy("fare_type")
            .agg(F.count(F.lit(1)).alias("trips"), money_sum("value").alias("total_revenue")))


REVENUE_BY_FARE_TYPE_SQL = """
SELECT f.fare_type, count(*) AS trips, sum(f.value) AS total_revenue
FROM trips t JOIN fares f ON f.fare_id = t.fare_id
GROUP BY f.fare_type
"""


def revenue_by_concessionaire(trips: DataFrame, routes: DataFrame, fares: DataFrame) -> DataFrame:
    """Trips and completed-trip revenue per concessionaire of the trip's route."""
    on_routes = trips.select("route_id", "fare_id", "disembarking_time").join(
        routes.select("route_id", "concessionaire_id"), "route_id")
    return (_with_fare_value(on_routes, fares)
            .groupBy("concessionaire_id")
            .agg(F.count(F.lit(1)).alias("total_trips"),
                 F.count_if(_completed()).alias("completed_trips"),
                 money_sum(F.when(_completed(), F.col("value"))).alias("total_revenue")))


REVENUE_BY_CONCESSIONAIRE_SQL = """
SELECT r.concessionaire_id, count(*) AS total_trips,
       count(*) FILTER (WHERE t.disembarking_time IS NOT NULL) AS completed_trips,
       coalesce(sum(f.value) FILTER (WHERE t.disembarking_time IS NOT NULL), 0) AS total_revenue
FROM trips t
JOIN routes r ON r.route_id = t.route_id
LEFT JOIN fares f ON f.fare_id = t.fare_id
GROUP BY r.concessionaire_id
"""


def daily_recharge_totals(recharges: DataFrame) -> DataFrame:
    """Money loaded per recharge date, with the count of non-positive recharges."""
    return (recharges.groupBy(F.to_date("recharge_timestamp").alias("recharge_date"))
            .agg(F.count(F.lit(1)).alias("recharges"), money_sum("amount").alias("total_amount"),
                 F.count_if(F.col("amount") <= 0).alias("non_positive")))


DAILY_RECHARGE_TOTALS_SQL = """
SELECT CAST(recharge_timestamp AS DATE) AS recharge_date, count(*) AS recharges,
       sum(amount) AS total_amount, count(*) FILTER (WHERE amount <= 0) AS non_positive
FROM recharges GROUP BY 1
"""


def approx_daily_riders(trips: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Approximate distinct cards per boarding date (HyperLogLog++ sketches, mergeable map-side)."""
    return (trips.groupBy(F.to_date("boarding_time").alias("boarding_date"))
            .agg(F.approx_count_distinct("card_id", rsd).cast("double").alias("approx_riders")))


def approx_route_riders(trips: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Approximate distinct cards per known route id over the whole history."""
    return (trips.filter(F.col("route_id").isNotNull()).groupBy("route_id")
            .agg(F.approx_count_distinct("card_id", rsd).cast("double").alias("approx_riders")))


def station_boardings(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Boardings and alightings per station, 0 for stations without trips.

    One pass over trips: each trip yields a boarding and an alighting event,
    which are counted together in a single map-side-combined aggregate.
    """
    events = trips.select(F.explode(F.array(
        F.struct(F.col("boarding_station_id").alias("station_id"), F.lit(1).alias("b"), F.lit(0).alias("a")),
        F.struct(F.col("disembarking_station_id").alias("station_id"), F.lit(0).alias("b"),
                 F.lit(1).alias("a")))).alias("e")).select("e.*")
    counts = (events.filter(F.col("station_id").isNotNull()).groupBy("station_id")
              .agg(F.sum("b").cast("bigint").alias("boardings"), F.sum("a").cast("bigint").alias("alightings")))
    return (stations.select("station_id", "name").join(counts, "station_id", "left")
            .select("station_id", "name", F.coalesce("boardings", F.lit(0)).alias("boardings"),
                    F.coalesce("alightings", F.lit(0)).alias("alightings")))


STATION_BOARDINGS_SQL = """
SELECT s.station_id, s.name,
       (SELECT count(*) FROM trips t WHERE t.boarding_station_id = s.station_id) AS boardings,
       (SELECT count(*) FROM trips t WHERE t.disembarking_station_id = s.station_id) AS alightings
FROM stations s
"""


def hourly_boardings(trips: DataFrame) -> DataFrame:
    """Boardings per (station, hour of day), open trips included, no zone shift."""
    return (trips.filter(F.col("boarding_station_id").isNotNull())
            .groupBy("boarding_station_id", F.hour("boarding_time").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("boardings")))


HOURLY_BOARDINGS_SQL = """
SELECT boarding_station_id, CAST(hour(boarding_time) AS INTEGER) AS hour, count(*) AS boardings
FROM trips WHERE boarding_station_id IS NOT NULL GROUP BY 1, 2
"""
