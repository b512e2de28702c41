"""Telemetry statistics against direct computation on a small request log."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from pyspark.sql import functions as F

from farebox.operators import telemetry
from farebox.operators.common import grouped_median
from farebox.schemas import SCHEMAS
from farebox.sources.tables import Tables
from farebox.streaming import telemetry as hit_stream

T0 = dt.datetime(2024, 1, 1, 8, 0, 0)


def _log(spark):
    # Request rows made up for the test: three endpoints, a missing response, 404s and 500s.
    rows = [(1, T0, "a", 10.0, 200, True), (2, T0, "a", 30.0, 500, False), (3, T0, "a", 20.0, 200, True),
            (4, T0, "b", 600.4, 200, False), (5, T0, "b", None, None, True), (6, T0, "b", 100.4, 404, True),
            (7, T0, "c", 5.0, 200, None)]
    return spark.createDataFrame(rows, SCHEMAS["request_log"]), rows


def test_latency_stats_match_direct_computation(spark):
    df, rows = _log(spark)
    got = {r.endpoint: r for r in telemetry.latency_stats(df).collect()}
    for ep in ("a", "b", "c"):
        mine = [r for r in rows if r[2] == ep]
        lat = [r[3] for r in mine if r[3] is not None]
        g = got[ep]
        assert g.iterations == len(mine)
        assert (g.min, g.max) == (min(lat), max(lat))
        assert abs(g.mean - statistics.mean(lat)) < 1e-9
        assert abs(g.median - statistics.median(lat)) < 1e-9
        assert abs(g.stddev - (statistics.stdev(lat) if len(lat) > 1 else 0.0)) < 1e-9
        assert abs(g.success_rate - 100.0 * sum(r[4] is not None for r in mine) / len(mine)) < 1e-9
        codes = {}
        for r in mine:
            if r[4] is not None:
                codes[r[4]] = codes.get(r[4], 0) + 1
        assert g.status_codes == codes


def test_medians_are_exact_over_many_ranges(spark):
    # Values made up for the test: negative, repeated and far apart.
    rng = random.Random(4)
    rows = [(k, rng.choice([rng.gauss(0, 1), 7.0, -0.0, 10.0 ** rng.randint(-9, 9), -1e6])) for k in range(9) for _ in range(k * 40 + 1)] + [(3, None), (50, None)]
    got = {r.k: r.m for r in grouped_median(spark.createDataFrame(rows, "k int, v double"), ["k"], F.col("v"), "m").collect()}
    assert got == {k: statistics.median(v for x, v in rows if x == k and v is not None) for k in range(9)}


def test_hit_rate_and_bands(spark):
    df, rows = _log(spark)
    h = telemetry.cache_hit_rate(df).first().asDict()
    assert h == {"hits": 4, "misses": 2, "total_cache_requests": 6, "hit_rate_percentage": 66.67}
    bands = {r.band: r.requests for r in telemetry.latency_bands(df).collect()}
    assert bands == {"fast": 5, "slow": 1, "none": 1}


def test_hit_rate_series_is_cumulative(spark):
    windows = spark.createDataFrame([(T0 + dt.timedelta(seconds=30 * i), i % 2, 1) for i in range(1, 13)],
                                    "window_end timestamp_ntz, hits bigint, requests bigint")
    got = hit_stream.hit_rate_series(windows).collect()
    assert len(got) == 10 and got[0].time == T0 + dt.timedelta(seconds=360)
    assert got[0].hit_rate_percentage == 50.0


def test_cache_lifetimes_match_a_replay_request_by_request(spark, sf001):
    # A busy endpoint, made up for the test, is asked for around every midnight as well.
    rng = random.Random(3)
    busy = [(-i, T0 + dt.timedelta(seconds=rng.choice([rng.uniform(0, 3e5), 57600 + 86400 * rng.randrange(3) + rng.gauss(0, 900)])), "busy", 1.0, 200, True)
            for i in range(20000)]
    log = spark.createDataFrame(busy, SCHEMAS["request_log"]).union(Tables(spark, sf001).request_log)
    times = {}
    for r in log.filter("status_code = 200 AND cache_hit IS NOT NULL").select("endpoint", "ts").orderBy("ts").toLocalIterator():
        times.setdefault(r.endpoint, []).append(r.ts)
    want = {}
    for endpoint, asked in times.items():
        for ttl in (60, 120, 300, 600):
            stored, hits = None, 0
            for ts in asked:
                if stored is not None and ts - stored < dt.timedelta(seconds=ttl):
                    hits += 1
                else:
                    stored = ts
            want[endpoint, ttl] = (len(asked), hits)
    got = telemetry.cache_lifetimes(log).collect()
    assert {(r.endpoint, r.ttl_seconds): (r.requests, r.hits) for r in got} == want and len(got) == len(want)
    assert all(abs(float(r.hit_rate_percentage) - 100 * r.hits / r.requests) <= 0.005 + 1e-9 for r in got)
    assert telemetry.cache_lifetimes(log.limit(0)).collect() == []
