"""Service telemetry over a request log: latency statistics, cache hit rate, latency bands.

The request log has one row per request: ``request_id``, ``ts``, ``endpoint``,
``latency_ms`` (NULL when no response arrived), ``status_code`` (NULL likewise)
and ``cache_hit``.  All statistics are mergeable aggregates computed map-side;
medians are exact and selected across tasks, so a hot endpoint never has its
values gathered into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import latency_band
from farebox.operators.common import grouped_median
from farebox.operators.fares import micros

#: Microseconds of a day.
DAY_US = 86_400_000_000


def latency_stats(request_log: DataFrame, ok_only: bool = False) -> DataFrame:
    """Per endpoint: count, min, max, mean, median, sample deviation, success rate, status histogram.

    A success is any response (any status code, even 500).  The sample
    deviation of a single value is 0.  With ``ok_only`` only status 200 counts
    and an endpoint without such a request reports zeros.
    """
    log = request_log
    lat = F.col("latency_ms")
    if ok_only:
        lat = F.when(F.col("status_code") == 200, lat)
    stats = log.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("iterations"),
        F.coalesce(F.min(lat), F.lit(0.0)).alias("min"),
        F.coalesce(F.max(lat), F.lit(0.0)).alias("max"),
        F.coalesce(F.avg(lat), F.lit(0.0)).alias("mean"),
        F.coalesce(F.stddev_samp(lat), F.lit(0.0)).alias("stddev"),
        (F.count(F.when(F.col("status_code") == 200, 1) if ok_only else F.col("status_code")) * 100.0
         / F.count(F.lit(1))).alias("success_rate"))
    codes = (log.filter(F.col("status_code").isNotNull()).groupBy("endpoint", "status_code")
             .agg(F.count(F.lit(1)).alias("n"))
             .groupBy("endpoint")
             .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct(
                 F.col("status_code").cast("int"), F.col("n"))))).alias("status_codes")))
    empty = F.create_map().cast("map<int,bigint>")
    return (stats.join(grouped_median(log, ["endpoint"], lat, "median"), "endpoint", "left").join(codes, "endpoint", "left")
            .select("endpoint", "iterations", "min", "max", "mean", F.coalesce("median", F.lit(0.0)).alias("median"), "stddev", "success_rate",
                    F.coalesce("status_codes", empty).alias("status_codes")))


LATENCY_STATS_SQL = """
SELECT endpoint, count(*) AS iterations, coalesce(min(latency_ms), 0) AS min, coalesce(max(latency_ms), 0) AS max,
       coalesce(avg(latency_ms), 0) AS mean, coalesce(median(latency_ms), 0) AS median,
       coalesce(stddev_samp(latency_ms), 0) AS stddev, 100.0 * count(status_code) / count(*) AS success_rate
FROM request_log GROUP BY endpoint
"""


def cache_hit_rate(request_log: DataFrame) -> DataFrame:
    """Hits, misses, total and hit percentage (two places, 0 when the log is empty)."""
    agg = request_log.agg(F.count_if(F.col("cache_hit")).alias("hits"),
                          F.count_if(~F.col("cache_hit")).alias("misses"))
    total = F.col("hits") + F.col("misses")
    return agg.select("hits", "misses", total.alias("total_cache_requests"),
                      F.coalesce(F.round(F.try_divide(F.col("hits") * 100.0, total), 2), F.lit(0.0))
                      .alias("hit_rate_percentage"))


CACHE_HIT_RATE_SQL = """
SELECT count(*) FILTER (WHERE cache_hit) AS hits, count(*) FILTER (WHERE NOT cache_hit) AS misses,
       count(*) FILTER (WHERE cache_hit IS NOT NULL) AS total_cache_requests,
       coalesce(round(100.0 * count(*) FILTER (WHERE cache_hit)
                      / nullif(count(*) FILTER (WHERE cache_hit IS NOT NULL), 0), 2), 0) AS hit_rate_percentage
FROM request_log
"""


def latency_bands(request_log: DataFrame) -> DataFrame:
    """Requests per latency band (slow over 500 ms, medium over 100 ms, else fast); no latency is its own band."""
    band = F.when(F.col("latency_ms").isNull(), F.lit("none")).otherwise(latency_band("latency_ms"))
    return request_log.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("requests"))


LATENCY_BANDS_SQL = """
SELECT CASE WHEN latency_ms IS NULL THEN 'none' WHEN round(latency_ms) > 500 THEN 'slow'
            WHEN round(latency_ms) > 100 THEN 'medium' ELSE 'fast' END AS band, count(*) AS requests
FROM request_log GROUP BY 1
"""


def cache_lifetimes(request_log: DataFrame, lifetimes: tuple[int, ...] = (60, 120, 300, 600)) -> DataFrame:
    """Hits that each endpoint would have had with cached answers kept for each of ``lifetimes`` (seconds, at most a day).

    Successful cacheable requests are replayed against an empty cache.  A hit
    doesn't renew the stored answer, so each miss depends on the one before.  To
    share a busy endpoint among tasks, every day is replayed on its own, for any
    answer that the day before may leave behind; most of these soon come to the
    same misses.  What is left of a day are few steps, and following them from
    day to day gives the exact count.
    """
    log = request_log.filter("status_code = 200 AND cache_hit IS NOT NULL").select("endpoint", micros("ts").alias("_us"))
    days = (log.groupBy("endpoint", F.expr(f"_us DIV {DAY_US}").alias("day"))
            .agg(F.sort_array(F.collect_list(F.expr(f"_us % {DAY_US}"))).alias("times")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lifetime in lifetimes:
                yield _day_steps(batch, lifetime)

    steps = days.mapInArrow(run, "endpoint string, ttl_seconds int, day long, requests long, upto long, misses long, last long")
    follow = """aggregate(steps, named_struct('expires', -1L, 'day', -1L, 'misses', 0L), (s, x) ->
        if(x.day > s.day AND x.upto >= s.expires, named_struct('expires', x.last + ttl_seconds * 1000000L, 'day', x.day, 'misses', s.misses + x.misses), s)).misses"""
    replayed = (steps.groupBy("endpoint", "ttl_seconds")
                .agg(F.sum("requests").alias("requests"), F.sort_array(F.collect_list(F.struct("upto", "day", "misses", "last"))).alias("steps"))
                .withColumn("hits", F.col("requests") - F.expr(follow)))
    whole = lambda c: F.col(c).cast("decimal(18,0)")
    return replayed.select("endpoint", "ttl_seconds", "requests", "hits",
                           F.round(100 * whole("hits") / whole("requests"), 2).cast("decimal(5,2)").alias("hit_rate_percentage"))


def _day_steps(batch: pa.RecordBatch, lifetime: int) -> pa.RecordBatch:
    """How a day goes on for each endpoint and day of ``batch``, depending on when the stored answer expires.

    If it expires after the step before and not after ``upto``, there are
    ``misses`` this day, the last of them at ``last``.
    """
    sizes = batch.column("times").value_lengths().to_numpy()
    times, row = batch.column("times").flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes)
    n, ttl = len(times), lifetime * 1_000_000
    # Days lie so far apart on one line that a search from one never skips the next.
    line = times + row * (3 * DAY_US)
    after = np.searchsorted(line, line + ttl)
    after = np.where((after < n) & (row[np.minimum(after, n - 1)] == row), after, n)
    after, misses, last = np.append(after, n), np.append(np.ones(n, np.int64), 0), np.arange(n + 1)
    while (after < n).any():
        last, misses, after = np.where(after < n, last[after], last), misses + misses[after], after[after]
    new = np.append(True, row[1:] != row[:-1])[:n]
    # An answer of the day before expires within the lifetime, so later requests can't be a day's first miss.
    entry = np.flatnonzero(new | (np.append(-1, times[:-1])[:n] < ttl))
    ends = np.append((row[entry[1:]] != row[entry[:-1]]) | (last[entry[1:]] != last[entry[:-1]]) | (misses[entry[1:]] != misses[entry[:-1]]), True)[:len(entry)]
    step = entry[ends]
    own, start = row[step], batch.column("day").to_numpy()[row[step]] * DAY_US
    first = np.append(True, own[1:] != own[:-1])[:len(own)]
    return pa.RecordBatch.from_pydict({
        "endpoint": batch.column("endpoint").take(pa.array(own)), "ttl_seconds": pa.array(np.full(len(step), lifetime), pa.int32()),
        "day": batch.column("day").take(pa.array(own)), "requests": np.where(first, sizes[own], 0).astype(np.int64),
        "upto": start + times[step], "misses": misses[step], "last": start + times[last[step]]})
