"""Route network, station, arrival and alert views.

The network tables (stations, routes, listed stops, locations) are small and of
fixed size; nested results are built with ``collect_list`` of structs per
route or station, which is bounded by the length of one route.  There are two
meanings of "on the route":

- *membership* (:func:`route_membership`): listed stops plus both terminals,
  used by route checks and ``route_stations``;
- *listed stops* only, used by ``route_details``, ``station_details`` and
  ``serviceable_routes``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.columns import active_flag, iso_time, ntz, station_label, zero_as_null
from farebox.sources.sinks import as_json

#: Default clock of the station views.
DEFAULT_AS_OF = dt.datetime(2024, 3, 31, 12, 0, 0)


def _sorted_elements(key_fields: list[Column], value: Column) -> Column:
    """collect_list of ``value`` ordered by ``key_fields`` (NULL-last keys are spelled out)."""
    return F.transform(F.array_sort(F.collect_list(F.struct(F.struct(*key_fields).alias("k"),
                                                            value.alias("v")))),
                       lambda e: e["v"])


def _nulls_last(col: Column) -> list[Column]:
    return [col.isNull(), col]


def route_membership(routes: DataFrame, intermediate_stations: DataFrame) -> DataFrame:
    """Distinct (route, station) pairs: listed stops plus origin and destination terminals."""
    listed = intermediate_stations.select("route_id", "station_id")
    origins = routes.select("route_id", F.col("origin_station_id").alias("station_id"))
    ends = routes.select("route_id", F.col("destination_station_id").alias("station_id"))
    return listed.unionByName(origins).unionByName(ends).filter(
        F.col("station_id").isNotNull()).distinct()


ROUTE_MEMBERSHIP_SQL = """
SELECT DISTINCT route_id, station_id FROM (
  SELECT route_id, station_id FROM intermediate_stations
  UNION ALL SELECT route_id, origin_station_id FROM routes
  UNION ALL SELECT route_id, destination_station_id FROM routes) WHERE station_id IS NOT NULL
"""


def list_stations(stations: DataFrame, locality: str | None = None,
                  status: str | None = None) -> DataFrame:
    """Stations with locality, status and load; optional exact filters; sorted by name."""
    out = stations
    if locality:
        out = out.filter(F.col("locality") == F.lit(locality))
    if status:
        out = out.filter(F.col("status") == F.lit(status))
    return (out.select("station_id", "name", "locality", "status", "capacity", "current_occupancy")
            .orderBy(F.asc("name"), F.asc("station_id")))


LIST_STATIONS_SQL = """
SELECT station_id, name, locality, status, capacity, current_occupancy FROM stations
ORDER BY name, station_id
"""


def station_identifiers(stations: DataFrame) -> DataFrame:
    """Code and name of active stations that have a code, by name."""
    return (stations.filter(active_flag("is_active") & F.col("station_code").isNotNull())
            .select(F.col("station_code").alias("code"), "name")
            .orderBy(F.asc("name"), F.asc("code")))


STATION_IDENTIFIERS_SQL = """
SELECT station_code AS code, name FROM stations
WHERE is_active AND station_code IS NOT NULL ORDER BY name, code
"""


def station_details(stations: DataFrame, routes: DataFrame, intermediate_stations: DataFrame,
                    station_code: str | None = None) -> DataFrame:
    """Active coded stations with address, coordinates and the active routes listing them."""
    st = stations.filter(active_flag("is_active") & F.col("station_code").isNotNull())
    if station_code is not None:
        st = st.filter(F.col("station_code") == F.lit(station_code))
    serving = (intermediate_stations.select("route_id", "station_id")
               .join(routes.filter(active_flag("is_active"))
                     .select("route_id", "route_code", "route_name", "route_type"), "route_id")
               .groupBy("station_id")
               .agg(_sorted_elements(
                   _nulls_last(F.col("route_code")) + [F.col("route_id")],
                   F.struct("route_code", F.coalesce("route_name", F.lit("")).alias("route_name"),
                            "route_type")).alias("routes_serving")))
    empty = F.array().cast("array<struct<route_code:string,route_name:string,route_type:string>>")
    return (st.join(serving, "station_id", "left")
            .select("station_id", "station_code", F.col("name").alias("station_name"), "station_type",
                    F.coalesce("address", F.lit("")).alias("address"),
                    zero_as_null("latitude").alias("latitude"), zero_as_null("longitude").alias("longitude"),
                    F.coalesce("routes_serving", empty).alias("routes_serving")))


def station_documents(stations: DataFrame, routes: DataFrame, intermediate_stations: DataFrame, alerts: DataFrame,
                      arrivals: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One JSON document per active coded station: its details and label, alerts in force and next arrivals.

    Columns are station_id, station_code and ``json``.  Lists are empty where
    there is nothing to show, and times are ISO 8601 text.
    """
    def listed(rows: DataFrame, order: list[str], columns: list[str], newest_first: bool, name: str) -> DataFrame:
        entry = F.struct(*[iso_time(c).alias(c) if c in ("start_time", "end_time", "estimated_arrival") else F.col(c) for c in columns])
        return (rows.groupBy("station_id").agg(F.sort_array(F.collect_list(F.struct(*order, entry.alias("entry"))), not newest_first).alias(name))
                .select("station_id", F.col(f"{name}.entry").alias(name)))

    known = station_alerts(alerts, stations, as_of)
    shown = listed(known, ["start_time", "alert_id"], known.columns, True, "alerts")
    expected = listed(next_arrivals(arrivals, stations, as_of), ["position"],
                      ["station_id", "line", "destination", "estimated_arrival", "status"], False, "arrivals")
    pages = station_details(stations, routes, intermediate_stations).join(shown, "station_id", "left").join(expected, "station_id", "left")
    pages = pages.withColumns({"label": station_label("station_name", "station_code"),
                               "alerts": F.coalesce("alerts", F.array()), "arrivals": F.coalesce("arrivals", F.array())})
    return as_json(pages, ["label", *[c for c in pages.columns if c not in ("label", "station_id")]]).select("station_id", "station_code", "json")


def route_codes(routes: DataFrame) -> DataFrame:
    """Distinct codes of active routes, ascending, NULL last."""
    return (routes.filter(active_flag("is_active")).select("route_code").distinct()
            .orderBy(F.asc_nulls_last("route_code")))


ROUTE_CODES_SQL = """
SELECT DISTINCT route_code FROM routes WHERE is_active ORDER BY route_code NULLS LAST
"""


def _stops(listed: DataFrame, stations: DataFrame, *more: str) -> DataFrame:
    """Each route's ``listed`` stops in order, as one list of route_id; columns named in ``more`` come along."""
    return (listed.join(stations.select("station_id", "station_code", F.col("name").alias("station_name"), "station_type"), "station_id")
            .groupBy("route_id")
            .agg(_sorted_elements(
                _nulls_last(F.col("sequence_order")) + [F.col("station_id")],
                F.struct(F.col("sequence_order").alias("sequence"), "station_code", "station_name",
                         "station_type", *more)).alias("stations")))


def route_details(routes: DataFrame, intermediate_stations: DataFrame, stations: DataFrame,
                  route_code: str | None = None) -> DataFrame:
    """Active routes with their listed stops in order (terminals only if listed)."""
    rt = routes.filter(active_flag("is_active"))
    if route_code is not None:
        rt = rt.filter(F.col("route_code") == F.lit(route_code))
    stops = _stops(intermediate_stations, stations)
    empty = F.array().cast(
        "array<struct<sequence:int,station_code:string,station_name:string,station_type:string>>")
    return (rt.select("route_id", "route_code", "route_name", "route_type")
            .join(stops, "route_id", "left")
            .select("route_id", "route_code", F.coalesce("route_name", F.lit("")).alias("route_name"),
                    "route_type", F.coalesce("stations", empty).alias("stations")))


def route_documents(routes: DataFrame, intermediate_stations: DataFrame, stations: DataFrame, alerts: DataFrame,
                    arrivals: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One JSON document per active route: its details, the next arrival at each stop, and alerts in force along it.

    Columns are route_id, route_code and ``json``.  Arrivals belong to a route by
    its code, so routes that share one share them, and a route without a code has
    none.  Lists are empty where there is nothing to show.
    """
    soonest = (arrivals.filter(F.col("estimated_arrival") > ntz(as_of)).groupBy("station_id", F.col("line").alias("route_code"))
               .agg(iso_time(F.min("estimated_arrival")).alias("next_arrival")))
    codes = routes.filter(active_flag("is_active")).select("route_id", "route_code")
    listed = intermediate_stations.join(codes, "route_id").join(soonest, ["station_id", "route_code"], "left")
    known = station_alerts(alerts, stations, as_of)
    entry = F.struct(*[iso_time(c).alias(c) if c in ("start_time", "end_time") else F.col(c) for c in known.columns])
    shown = (route_membership(routes, intermediate_stations).join(known, "station_id").groupBy("route_id")
             .agg(F.sort_array(F.collect_list(F.struct("start_time", "alert_id", entry.alias("entry"))), False).alias("alerts"))
             .select("route_id", F.col("alerts.entry").alias("alerts")))
    pages = (route_details(routes, intermediate_stations, stations).drop("stations")
             .join(_stops(listed, stations, "next_arrival"), "route_id", "left").join(shown, "route_id", "left")
             .withColumns({c: F.coalesce(c, F.array()) for c in ("stations", "alerts")}))
    return as_json(pages, ["route_code", "route_name", "route_type", "stations", "alerts"]).select("route_id", "route_code", "json")


def route_stations(routes: DataFrame, intermediate_stations: DataFrame, stations: DataFrame,
                   route_id: int | None = None) -> DataFrame:
    """Every route with all stations on it, terminals included, and their count.

    A listed station gives one element per listing (with its sequence); a
    terminal that is not listed gives one element with a NULL sequence.
    """
    rt = routes if route_id is None else routes.filter(F.col("route_id") == F.lit(route_id))
    members = route_membership(rt, intermediate_stations).join(
        stations.select("station_id", "name", "station_type", "is_active"), "station_id")
    listings = intermediate_stations.select("route_id", "station_id", "sequence_order")
    elements = (members.join(listings, ["route_id", "station_id"], "left")
                .groupBy("route_id")
                .agg(_sorted_elements(
                    _nulls_last(F.col("sequence_order")) + [F.col("station_id")],
                    F.struct("station_id", "name", "station_type", "is_active",
                             "sequence_order")).alias("stations")))
    empty = F.array().cast("array<struct<station_id:bigint,name:string,station_type:string,"
                           "is_active:boolean,sequence_order:int>>")
    return (rt.join(elements, "route_id", "left")
            .select(F.struct("route_id", "route_code", "route_name", "route_type", "is_active").alias("route"),
                    F.coalesce("stations", empty).alias("stations"))
            .withColumn("total_stations", F.size("stations").cast("int")))


def serviceable_routes(routes: DataFrame, intermediate_stations: DataFrame, stations: DataFrame,
                       min_stops: int = 2) -> DataFrame:
    """Active routes with at least ``min_stops`` distinct active listed stops, with those stops."""
    active_stops = (intermediate_stations.select("route_id", "station_id")
                    .join(stations.filter(active_flag("is_active")).select("station_id"), "station_id",
                          "left_semi"))
    per_route = active_stops.groupBy("route_id").agg(
        F.array_sort(F.collect_set("station_id")).alias("station_ids"))
    return (routes.filter(active_flag("is_active")).select("route_id", "route_type")
            .join(per_route, "route_id")
            .filter(F.size("station_ids") >= min_stops))


def trips_route_check(trips: DataFrame, routes: DataFrame, intermediate_stations: DataFrame) -> DataFrame:
    """Flag whether each trip's boarding and alighting stations are on its route."""
    m = route_membership(routes, intermediate_stations).withColumn("_on", F.lit(True))
    b = m.select("route_id", F.col("station_id").alias("boarding_station_id"),
                 F.col("_on").alias("_b"))
    d = m.select("route_id", F.col("station_id").alias("disembarking_station_id"),
                 F.col("_on").alias("_d"))
    base = trips.filter(F.col("route_id").isNotNull() & F.col("boarding_station_id").isNotNull()) \
        .select("trip_id", "route_id", "boarding_station_id", "disembarking_station_id")
    return (base.join(b, ["route_id", "boarding_station_id"], "left")
            .join(d, ["route_id", "disembarking_station_id"], "left")
            .select("trip_id", "route_id", F.coalesce("_b", F.lit(False)).alias("boarding_on_route"),
                    F.when(F.col("disembarking_station_id").isNull(), F.lit(None).cast("boolean"))
                    .otherwise(F.coalesce("_d", F.lit(False))).alias("disembarking_on_route")))


TRIPS_ROUTE_CHECK_SQL = """
WITH m AS (""" + ROUTE_MEMBERSHIP_SQL + """)
SELECT t.trip_id, t.route_id,
       EXISTS (SELECT 1 FROM m WHERE m.route_id = t.route_id AND m.station_id = t.boarding_station_id)
         AS boarding_on_route,
       CASE WHEN t.disembarking_station_id IS NULL THEN NULL ELSE
         EXISTS (SELECT 1 FROM m WHERE m.route_id = t.route_id
                 AND m.station_id = t.disembarking_station_id) END AS disembarking_on_route
FROM trips t WHERE t.route_id IS NOT NULL AND t.boarding_station_id IS NOT NULL
"""


def _in_force(alerts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Alerts whose end is open or after ``as_of``; the start is not tested."""
    return alerts.filter(F.col("end_time").isNull() | (F.col("end_time") > ntz(as_of)))


def station_alerts(alerts: DataFrame, stations: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                   active_only: bool = True, station_id: int | None = None) -> DataFrame:
    """Alerts in force at ``as_of`` (or all) at known stations, newest start first."""
    out = _in_force(alerts, as_of) if active_only else alerts
    if station_id is not None:
        out = out.filter(F.col("station_id") == F.lit(station_id))
    return (out.join(stations.select("station_id"), "station_id", "left_semi")
            .select("alert_id", "station_id", "type", "message", "severity", "start_time", "end_time")
            .orderBy(F.desc("start_time"), F.desc("alert_id")))


STATION_ALERTS_SQL = """
SELECT alert_id, station_id, type, message, severity, start_time, end_time FROM alerts
WHERE (end_time IS NULL OR end_time > TIMESTAMP '2024-03-31 12:00:00')
  AND station_id IN (SELECT station_id FROM stations)
ORDER BY start_time DESC, alert_id DESC
"""


def next_arrivals(arrivals: DataFrame, stations: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                  k: int = 10, station_id: int | None = None) -> DataFrame:
    """The k soonest arrivals strictly after ``as_of`` at every known station, in any status."""
    out = arrivals.filter(F.col("estimated_arrival") > ntz(as_of))
    if station_id is not None:
        out = out.filter(F.col("station_id") == F.lit(station_id))
    w = Window.partitionBy("station_id").orderBy(
        F.asc("estimated_arrival"), F.asc_nulls_last("line"), F.asc_nulls_last("destination"),
        F.asc_nulls_last("status"))
    return (out.withColumn("position", F.row_number().over(w).cast("int"))
            .filter(F.col("position") <= k)
            .join(stations.select("station_id"), "station_id", "left_semi")
            .select("station_id", "position", "line", "destination", "estimated_arrival", "status"))


NEXT_ARRIVALS_SQL = """
SELECT station_id, CAST(position AS INTEGER) AS position, line, destination, estimated_arrival, status
FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY estimated_arrival,
                                   line NULLS LAST, destination NULLS LAST, status NULLS LAST) AS position
      FROM arrivals WHERE estimated_arrival > TIMESTAMP '2024-03-31 12:00:00'
        AND station_id IN (SELECT station_id FROM stations))
WHERE position <= 10
"""


def line_punctuality(arrivals: DataFrame) -> DataFrame:
    """Per line: distinct reports and on-time, delayed and cancelled counts, delayed share."""
    counts = (arrivals.filter(F.col("line").isNotNull()).distinct().groupBy("line")
              .agg(F.count(F.lit(1)).alias("reports"),
                   F.count_if(F.col("status") == "on_time").alias("on_time"),
                   F.count_if(F.col("status") == "delayed").alias("delayed"),
                   F.count_if(F.col("status") == "cancelled").alias("cancelled")))
    return counts.withColumn("delayed_share", F.try_divide(
        F.col("delayed").cast("double"), (F.col("on_time") + F.col("delayed")).cast("double")))


LINE_PUNCTUALITY_SQL = """
SELECT line, count(*) AS reports,
       count(*) FILTER (WHERE status = 'on_time') AS on_time,
       count(*) FILTER (WHERE status = 'delayed') AS delayed,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       CAST(count(*) FILTER (WHERE status = 'delayed') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE status IN ('on_time', 'delayed')), 0) AS delayed_share
FROM (SELECT DISTINCT * FROM arrivals) WHERE line IS NOT NULL GROUP BY line
"""


def route_alerts(routes: DataFrame, intermediate_stations: DataFrame, alerts: DataFrame,
                 as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per active route: distinct alerts in force on its stations, and how many are high or critical."""
    m = route_membership(routes, intermediate_stations)
    hits = (_in_force(alerts, as_of).select("alert_id", "station_id", "severity")
            .join(m, "station_id").select("route_id", "alert_id", "severity").distinct())
    per_route = hits.groupBy("route_id").agg(
        F.count_distinct("alert_id").alias("alerts"),
        F.count_distinct(F.when(F.col("severity").isin("high", "critical"), F.col("alert_id")))
        .alias("high_or_critical"))
    return (routes.filter(active_flag("is_active")).select("route_id").join(per_route, "route_id", "left")
            .select("route_id", F.coalesce("alerts", F.lit(0)).alias("alerts"),
                    F.coalesce("high_or_critical", F.lit(0)).alias("high_or_critical")))


ROUTE_ALERTS_SQL = """
WITH m AS (""" + ROUTE_MEMBERSHIP_SQL + """),
a AS (SELECT * FROM alerts WHERE end_time IS NULL OR end_time > TIMESTAMP '2024-03-31 12:00:00')
SELECT r.route_id,
       count(DISTINCT a.alert_id) AS alerts,
       count(DISTINCT a.alert_id) FILTER (WHERE a.severity IN ('high', 'critical')) AS high_or_critical
FROM routes r LEFT JOIN m ON m.route_id = r.route_id LEFT JOIN a ON a.station_id = m.station_id
WHERE r.is_active GROUP BY r.route_id
"""


def locality_mismatches(stations: DataFrame, locations: DataFrame) -> DataFrame:
    """Stations whose free-text locality differs from their location's name."""
    joined = stations.select("station_id", "location_id", "locality").join(
        locations.select("location_id", F.col("name").alias("location_name")), "location_id")
    same_but_case = (F.col("locality").isNotNull() & F.col("location_name").isNotNull()
                     & (F.lower(F.trim("locality")) == F.lower(F.trim("location_name"))))
    return (joined.filter(F.col("locality").isNull() | (F.col("locality") != F.col("location_name")))
            .select("station_id", "locality", "location_name",
                    F.coalesce(same_but_case, F.lit(False)).alias("case_or_blanks_only")))


LOCALITY_MISMATCHES_SQL = """
SELECT s.station_id, s.locality, l.name AS location_name,
       coalesce(s.locality IS NOT NULL AND lower(trim(s.locality)) = lower(trim(l.name)), false)
         AS case_or_blanks_only
FROM stations s JOIN locations l ON l.location_id = s.location_id
WHERE s.locality IS NULL OR s.locality <> l.name
"""


ROUTE_DETAILS_SQL = """
SELECT r.route_id, r.route_code, coalesce(r.route_name, '') AS route_name, r.route_type,
       coalesce((SELECT list({'sequence': i.sequence_order, 'station_code': s.station_code,
                              'station_name': s.name, 'station_type': s.station_type}
                             ORDER BY i.sequence_order NULLS LAST, i.station_id)
                 FROM intermediate_stations i JOIN stations s ON s.station_id = i.station_id
                 WHERE i.route_id = r.route_id), []) AS stations
FROM routes r WHERE r.is_active
"""

STATION_DETAILS_SQL = """
SELECT s.station_id, s.station_code, s.name AS station_name, s.station_type,
       coalesce(s.address, '') AS address, nullif(s.latitude, 0) AS latitude, nullif(s.longitude, 0) AS longitude,
       coalesce((SELECT list({'route_code': r.route_code, 'route_name': coalesce(r.route_name, ''),
                              'route_type': r.route_type} ORDER BY r.route_code NULLS LAST, r.route_id)
                 FROM intermediate_stations i JOIN routes r ON r.route_id = i.route_id
                 WHERE i.station_id = s.station_id AND r.is_active), []) AS routes_serving
FROM stations s WHERE s.is_active AND s.station_code IS NOT NULL
"""

ROUTE_STATIONS_SQL = """
WITH m AS (""" + ROUTE_MEMBERSHIP_SQL + """),
e AS (SELECT m.route_id, s.station_id, s.name, s.station_type, s.is_active, i.sequence_order
      FROM m JOIN stations s ON s.station_id = m.station_id
      LEFT JOIN intermediate_stations i ON i.route_id = m.route_id AND i.station_id = m.station_id)
SELECT {'route_id': r.route_id, 'route_code': r.route_code, 'route_name': r.route_name,
        'route_type': r.route_type, 'is_active': r.is_active} AS route,
       coalesce((SELECT list({'station_id': e.station_id, 'name': e.name, 'station_type': e.station_type,
                              'is_active': e.is_active, 'sequence_order': e.sequence_order}
                             ORDER BY e.sequence_order NULLS LAST, e.station_id)
                 FROM e WHERE e.route_id = r.route_id), []) AS stations,
       CAST((SELECT count(*) FROM e WHERE e.route_id = r.route_id) AS INTEGER) AS total_stations
FROM routes r
"""

SERVICEABLE_ROUTES_SQL = """
SELECT r.route_id, r.route_type, list_sort(list(DISTINCT i.station_id)) AS station_ids
FROM routes r JOIN intermediate_stations i ON i.route_id = r.route_id
JOIN stations s ON s.station_id = i.station_id
WHERE r.is_active AND s.is_active
GROUP BY r.route_id, r.route_type HAVING count(DISTINCT i.station_id) >= 2
"""


def route_load_profile(trips: DataFrame, routes: DataFrame, intermediate_stations: DataFrame) -> DataFrame:
    """Riders on board after every stop of each route, for both directions of travel.

    Stops are the route's membership (listed stops and terminals), in the order
    of their lowest listed sequence; unlisted terminals come last.  A finished
    trip between two stops of its route counts in the direction that it took.
    ``onboard_after`` is the running sum of boardings minus alightings in that
    direction: never negative, and 0 at the end.  ``unplaced_trips`` counts the
    route's other trips (open, or with a station off the route).  Trips are
    counted by pair of stations before any join.
    """
    place = Window.partitionBy("route_id").orderBy(F.col("sequence_order").isNull(), "sequence_order", "station_id")
    stops = route_membership(routes, intermediate_stations).join(
        intermediate_stations.groupBy("route_id", "station_id").agg(F.min("sequence_order").alias("sequence_order")),
        ["route_id", "station_id"], "left").withColumn("_place", F.row_number().over(place))
    at = lambda station, name: stops.select("route_id", F.col("station_id").alias(station), F.col("_place").alias(name))
    pairs = (trips.filter(F.col("route_id").isNotNull())
             .groupBy("route_id", "boarding_station_id", "disembarking_station_id", F.col("disembarking_time").isNull().alias("_open"))
             .agg(F.count(F.lit(1)).alias("_n"))
             .join(at("boarding_station_id", "_from"), ["route_id", "boarding_station_id"], "left")
             .join(at("disembarking_station_id", "_to"), ["route_id", "disembarking_station_id"], "left")
             .withColumn("_placed", ~F.col("_open") & F.col("_from").isNotNull() & F.col("_to").isNotNull()))
    unplaced = pairs.filter(~F.col("_placed")).groupBy("route_id").agg(F.sum("_n").alias("unplaced_trips"))
    ends = F.explode(F.array(F.struct(F.col("_from").alias("_place"), F.col("_n").alias("b"), F.lit(0).cast("bigint").alias("a")),
                             F.struct(F.col("_to").alias("_place"), F.lit(0).cast("bigint").alias("b"), F.col("_n").alias("a"))))
    counts = (pairs.filter("_placed").select("route_id", F.when(F.col("_to") < F.col("_from"), "back").otherwise("out").alias("direction"), ends.alias("e"))
              .groupBy("route_id", "direction", "e._place").agg(F.sum("e.b").alias("boardings"), F.sum("e.a").alias("alightings")))
    both = stops.withColumn("direction", F.explode(F.array(F.lit("out"), F.lit("back"))))
    along = Window.partitionBy("route_id", "direction").orderBy(F.when(F.col("direction") == "out", F.col("_place")).otherwise(-F.col("_place")))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return (both.join(counts, ["route_id", "direction", "_place"], "left").join(unplaced, "route_id", "left")
            .select("route_id", "direction", "station_id", "sequence_order", "_place", zero("boardings"), zero("alightings"), zero("unplaced_trips"))
            .withColumn("onboard_after", F.sum(F.col("boardings") - F.col("alightings")).over(along).cast("bigint"))
            .select("route_id", "direction", "station_id", "sequence_order", "boardings", "alightings", "onboard_after", "unplaced_trips"))


ROUTE_LOAD_PROFILE_SQL = """
WITH m AS (""" + ROUTE_MEMBERSHIP_SQL + """),
s AS (SELECT m.route_id, m.station_id, min(i.sequence_order) AS sequence_order
      FROM m LEFT JOIN intermediate_stations i ON i.route_id = m.route_id AND i.station_id = m.station_id
      GROUP BY m.route_id, m.station_id),
p AS (SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY sequence_order NULLS LAST, station_id) AS place FROM s),
t AS (SELECT t.route_id, f.place AS a, g.place AS b, coalesce(t.disembarking_time IS NOT NULL AND f.place > 0 AND g.place > 0, false) AS placed
      FROM trips t LEFT JOIN p f ON f.route_id = t.route_id AND f.station_id = t.boarding_station_id
      LEFT JOIN p g ON g.route_id = t.route_id AND g.station_id = t.disembarking_station_id),
d AS (SELECT p.*, direction, if(direction = 'out', place, -place) AS step FROM p, (VALUES ('out'), ('back')) v(direction)),
on_board AS (SELECT route_id, if(b < a, 'back', 'out') AS direction, a, b FROM t WHERE placed)
SELECT d.route_id, d.direction, d.station_id, d.sequence_order,
       count(*) FILTER (WHERE o.a = d.place) AS boardings, count(*) FILTER (WHERE o.b = d.place) AS alightings,
       count(*) FILTER (WHERE if(d.direction = 'out', o.a, -o.a) <= d.step AND if(d.direction = 'out', o.b, -o.b) > d.step) AS onboard_after,
       (SELECT count(*) FROM t WHERE t.route_id = d.route_id AND NOT placed) AS unplaced_trips
FROM d LEFT JOIN on_board o ON o.route_id = d.route_id AND o.direction = d.direction
GROUP BY d.route_id, d.direction, d.station_id, d.sequence_order, d.place, d.step
"""
