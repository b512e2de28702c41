"""Approximate distinct riders stay within 5% of the exact counts, over the exact set of keys."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from farebox.operators import revenue
from farebox.sources.tables import Tables


def test_approx_riders_within_five_percent(spark, data_dir):
    trips = Tables(spark, os.path.join(data_dir, "sf0.1")).trips
    daily = {r.boarding_date: r.approx_riders for r in revenue.approx_daily_riders(trips).collect()}
    exact_daily = {r.d: r.n for r in trips.groupBy(F.to_date("boarding_time").alias("d"))
                   .agg(F.count_distinct("card_id").alias("n")).collect()}
    assert set(daily) == set(exact_daily)
    assert all(abs(daily[k] - n) <= 0.05 * n for k, n in exact_daily.items())
    routes = {r.route_id: r.approx_riders for r in revenue.approx_route_riders(trips).collect()}
    exact_routes = {r.route_id: r.n for r in trips.filter(F.col("route_id").isNotNull()).groupBy("route_id")
                    .agg(F.count_distinct("card_id").alias("n")).collect()}
    assert set(routes) == set(exact_routes)
    assert all(abs(routes[k] - n) <= 0.05 * n for k, n in exact_routes.items())
