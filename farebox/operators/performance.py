"""How stations do over a period: riders, busiest hour, and time and riders under alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.columns import ntz

#: The months of the recorded history.
PERIOD = (dt.datetime(2024, 1, 1), dt.datetime(2024, 4, 1))


def station_performance(stations: DataFrame, trips: DataFrame, alerts: DataFrame,
                        period: tuple[dt.datetime, dt.datetime] = PERIOD) -> DataFrame:
    """Per station: boardings, its busiest hour, minutes under at least one alert, and boardings meanwhile.

    Alerts are cut at midnight and laid along the boardings of the same station
    and day, so a busy station is shared by as many tasks as the period has days.
    An alert that doesn't end after its start never was in force.
    """
    first, last = map(ntz, period)
    in_force = (alerts.select("station_id", F.greatest("start_time", first).alias("_from"),
                              F.least(F.coalesce("end_time", last), last).alias("_until"), "start_time", "end_time")
                .filter("(end_time IS NULL OR end_time > start_time) AND _until > _from")
                .withColumn("_day", F.explode(F.expr("sequence(to_date(_from), to_date(_until - INTERVAL 1 MICROSECOND))"))))
    midnight = lambda days: F.date_add("_day", days).cast("timestamp_ntz")
    pieces = in_force.select("station_id", "_day", F.greatest("_from", midnight(0)).alias("_at"), F.least("_until", midnight(1)).alias("_until"))
    boardings = (trips.filter((F.col("boarding_time") >= first) & (F.col("boarding_time") < last) & F.col("boarding_station_id").isNotNull())
                 .select(F.col("boarding_station_id").alias("station_id"), F.to_date("boarding_time").alias("_day"),
                         F.col("boarding_time").alias("_at"), F.lit(None).cast("timestamp_ntz").alias("_until")))
    day = Window.partitionBy("station_id", "_day").orderBy("_at")
    # Of an alert counts what goes on after all that began before it.
    fresh = F.greatest("_at", F.max("_until").over(day.rowsBetween(Window.unboundedPreceding, -1)))
    laid = (boardings.unionByName(pieces).withColumn("_fresh", F.timestamp_diff("MICROSECOND", fresh, F.col("_until")))
            .withColumn("_alert", F.max("_until").over(day.rangeBetween(Window.unboundedPreceding, Window.currentRow)) > F.col("_at")))
    boarded = F.col("_until").isNull()
    hours = (laid.groupBy("station_id", F.date_trunc("hour", "_at").cast("timestamp_ntz").alias("_hour"))
             .agg(F.count_if(boarded).alias("_n"), F.count_if(boarded & F.col("_alert")).alias("_alerted"),
                  F.sum(F.greatest("_fresh", F.lit(0))).alias("_micros")))
    busiest = F.min(F.when(F.col("_n") > 0, F.struct((-F.col("_n")).alias("n"), "_hour")))
    found = hours.groupBy("station_id").agg(F.sum("_n").alias("_n"), busiest.alias("_top"), F.sum("_alerted").alias("_alerted"),
                                            F.sum("_micros").alias("_micros"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return (stations.select("station_id").join(found, "station_id", "left")
            .select("station_id", zero("_n").alias("boardings"), F.col("_top._hour").alias("busiest_hour"),
                    zero(-F.col("_top.n")).alias("busiest_boardings"), (zero("_micros") / 60_000_000).alias("alert_minutes"),
                    zero("_alerted").alias("alert_boardings")))


STATION_PERFORMANCE_SQL = """
WITH b AS (SELECT boarding_station_id AS station_id, boarding_time FROM trips
           WHERE boarding_time >= TIMESTAMP '2024-01-01' AND boarding_time < TIMESTAMP '2024-04-01'),
a AS (SELECT station_id, greatest(start_time, TIMESTAMP '2024-01-01') AS s,
             least(coalesce(end_time, TIMESTAMP '2024-04-01'), TIMESTAMP '2024-04-01') AS e
      FROM alerts WHERE end_time IS NULL OR end_time > start_time),
m AS (SELECT *, max(e) OVER (PARTITION BY station_id ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM a WHERE e > s),
u AS (SELECT station_id, sum(greatest(epoch_us(e) - greatest(epoch_us(s), coalesce(epoch_us(before), 0)), 0)) / 60000000 AS minutes
      FROM m GROUP BY station_id),
h AS (SELECT station_id, date_trunc('hour', boarding_time) AS hour, count(*) AS n FROM b GROUP BY ALL),
t AS (SELECT station_id, sum(n) AS n, arg_min(hour, (-n, hour)) AS hour, max(n) AS top FROM h GROUP BY station_id),
x AS (SELECT station_id, count(*) AS n FROM b
      WHERE EXISTS (SELECT 1 FROM a WHERE a.station_id = b.station_id AND a.s <= b.boarding_time AND b.boarding_time < a.e)
      GROUP BY station_id)
SELECT s.station_id, coalesce(t.n, 0) AS boardings, t.hour AS busiest_hour, coalesce(t.top, 0) AS busiest_boardings,
       coalesce(u.minutes, 0) AS alert_minutes, coalesce(x.n, 0) AS alert_boardings
FROM stations s LEFT JOIN t ON t.station_id = s.station_id LEFT JOIN u ON u.station_id = s.station_id
LEFT JOIN x ON x.station_id = s.station_id
"""
