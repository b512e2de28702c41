"""Forecasts of boardings per station and hour, and of daily revenue.

Boardings follow a pooled multiplicative model, robust for sparse station-hours: the forecast
for a station at an hour of the week is the station's mean boardings per hour
times the network-wide profile of that weekday and hour (its boardings relative
to the average hour).  The whole history counts; a week's weight halves with
every ``half_life`` weeks of age.  Both factors are small map-side-combined
aggregates; the output has 168 rows per station.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import ntz
from farebox.operators.revenue import daily_trip_totals

HOURS_PER_WEEK = 168


def _slot(ts) -> F.Column:
    return (F.dayofweek(ts) - 1) * 24 + F.hour(ts)


def forecast_station_demand(trips: DataFrame, stations: DataFrame, half_life: float = 4.0,
                            history_end=None) -> DataFrame:
    """station_id, forecast_hour, expected_boardings for the 168 hours after ``history_end``.

    ``history_end`` defaults to the hour of the latest boarding.  A station
    without boardings is expected to have none.  Without any trips there is no
    week to forecast, and no rows.
    """
    t = trips.filter(F.col("boarding_station_id").isNotNull()).select("boarding_station_id", "boarding_time")
    if history_end is None:
        history_end = t.agg(F.date_trunc("hour", F.max("boarding_time")).cast("timestamp_ntz")).first()[0]
    first = t.agg(F.min("boarding_time")).first()[0]
    if history_end is None or first is None or first >= history_end:
        return t.sparkSession.createDataFrame(
            [], "station_id bigint, forecast_hour timestamp_ntz, expected_boardings double")
    end = ntz(history_end)
    age = F.floor(F.timestamp_diff("HOUR", F.col("boarding_time"), end) / HOURS_PER_WEEK)
    weight = F.pow(F.lit(0.5), age / half_life)
    past = t.filter(F.col("boarding_time") < end)
    # Hours of history, each weighted like the boardings in it.
    hours = (history_end - first).total_seconds() / 3600
    weeks = [min(HOURS_PER_WEEK, hours - w * HOURS_PER_WEEK) * 0.5 ** (w / half_life) for w in range(int(hours // HOURS_PER_WEEK) + 1)]
    rate = past.groupBy(F.col("boarding_station_id").alias("station_id")).agg((F.sum(weight) / F.lit(max(sum(weeks), 1.0))).alias("_rate"))
    rate = stations.select("station_id").distinct().join(rate, "station_id", "left")
    per_slot = past.groupBy(_slot("boarding_time").alias("slot")).agg(F.sum(weight).alias("_n"))
    total = past.agg(F.sum(weight)).first()[0]
    profile = per_slot.select("slot", (F.col("_n") * F.lit(HOURS_PER_WEEK / total)).alias("_profile"))
    # Each station row fans out to the 168 hours of the coming week.
    grid = rate.select("station_id", "_rate", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))).alias("_h"))
    grid = grid.withColumn("forecast_hour", end + F.make_dt_interval(F.lit(0), F.col("_h").cast("int"))) \
        .withColumn("slot", _slot("forecast_hour"))
    return (grid.join(F.broadcast(profile), "slot", "left")
            .select("station_id", "forecast_hour",
                    (F.coalesce("_rate", F.lit(0.0)) * F.coalesce("_profile", F.lit(0.0))).alias("expected_boardings")))


def revenue_forecast(trips: DataFrame, fares: DataFrame, cutoff: dt.date = dt.date(2024, 3, 18), days: int = 14,
                     history_days: int = 28) -> DataFrame:
    """Expected fare revenue for each of the ``days`` from ``cutoff`` on, and what it came to where that is known.

    A date is expected to bring what lies halfway between the mean of all
    ``history_days`` before the cutoff and that of the same weekdays among them,
    which are few.  Days without trips count as none.
    """
    spark = trips.sparkSession
    totals = daily_trip_totals(trips, fares).select(F.col("boarding_date").alias("day"), "total_revenue")
    start = F.lit(cutoff)
    recent = totals.filter((F.col("day") < start) & (F.col("day") >= F.date_sub(start, history_days)))
    mean = lambda among: F.sum("total_revenue").cast("double") / among
    past = recent.groupBy(F.dayofweek("day").alias("_weekday")).agg(mean(history_days / 7).alias("_same"))
    level = recent.agg(F.coalesce(mean(history_days), F.lit(0.0)).alias("_all"))
    latest = trips.agg(F.to_date(F.max("boarding_time")).alias("_latest"))
    coming = spark.range(days).select(F.date_add(start, F.col("id").cast("int")).alias("day")).withColumn("_weekday", F.dayofweek("day"))
    known = F.when(F.col("day") <= F.col("_latest"), F.coalesce("total_revenue", F.lit(0)))
    expected = (F.coalesce("_same", F.lit(0.0)) + F.col("_all")) / 2
    # ``latest`` and ``level`` are one row each.
    return (coming.join(past, "_weekday", "left").join(totals, "day", "left").join(F.broadcast(latest), F.lit(True)).join(F.broadcast(level), F.lit(True))
            .select("day", F.greatest(expected, F.lit(0.0)).alias("forecast_revenue"),
                    known.cast("decimal(22,2)").alias("actual_revenue")))
