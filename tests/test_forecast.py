"""Forecasts against days that they were not told about."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from farebox.functions.columns import ntz
from farebox.operators.forecast import forecast_station_demand, revenue_forecast
from farebox.operators.revenue import daily_trip_totals
from farebox.sources.tables import Tables


def test_forecast_beats_flat_mean_on_held_out_week(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.1"))
    cut = dt.datetime(2024, 3, 18)
    history = t.trips.filter(F.col("boarding_time") < ntz(cut))
    fc = forecast_station_demand(history, t.stations, history_end=cut)
    actual = (t.trips.filter((F.col("boarding_time") >= ntz(cut))
                            & (F.col("boarding_time") < ntz(cut + dt.timedelta(days=7))))
              .filter(F.col("boarding_station_id").isNotNull())
              .groupBy(F.col("boarding_station_id").alias("station_id"),
                       F.date_trunc("hour", "boarding_time").cast("timestamp_ntz").alias("forecast_hour"))
              .agg(F.count(F.lit(1)).alias("actual")))
    both = fc.join(actual, ["station_id", "forecast_hour"], "full").fillna(0, ["expected_boardings", "actual"])
    flat = both.agg(F.avg("actual")).first()[0]
    # The forecast is a mean, so it is measured by squared error.
    errors = both.agg(F.avg(F.pow(F.col("expected_boardings") - F.col("actual"), 2)).alias("model"),
                      F.avg(F.pow(F.lit(flat) - F.col("actual"), 2)).alias("flat")).first()
    assert fc.count() > 0
    assert errors["model"] < errors["flat"]


def test_revenue_forecast_is_close_and_sees_no_later_trips(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.1"))
    cut = dt.date(2024, 3, 18)
    rows = revenue_forecast(t.trips, t.fares, cut).orderBy("day").collect()
    assert [r.day for r in rows] == [cut + dt.timedelta(days=i) for i in range(14)]
    before = daily_trip_totals(t.trips, t.fares).filter((F.col("boarding_date") < F.lit(cut)) & (F.col("boarding_date") >= F.date_sub(F.lit(cut), 28)))
    plain = float(before.agg(F.sum("total_revenue")).first()[0]) / 28
    known = [(r.forecast_revenue, float(r.actual_revenue)) for r in rows if r.actual_revenue is not None]
    assert len(known) == 14 and sum(abs(f - a) for f, a in known) <= 1.25 * sum(abs(plain - a) for _, a in known)
    early = revenue_forecast(t.trips.filter(F.col("boarding_time") < F.lit(cut)), t.fares, cut).orderBy("day").collect()
    assert [(r.forecast_revenue, r.actual_revenue) for r in early] == [(r.forecast_revenue, None) for r in rows]
    assert [r.forecast_revenue for r in revenue_forecast(t.trips.limit(0), t.fares, cut).collect()] == [0.0] * 14
