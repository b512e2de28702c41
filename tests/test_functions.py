"""Column expressions on small rows, including NULLs and boundary values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farebox import functions as fx


def test_scalar_functions(spark):
    df = spark.createDataFrame(
        [("Ana", None, "CABLE", True, dt.datetime(2024, 1, 1, 8, 0, 0), 10, 13, 0.0, 100.4),
         (None, None, "Cable", None, dt.datetime(2024, 1, 1, 8, 0, 0, 120000), 13, 10, 2.5, 100.6),
         (None, "Ruiz", None, False, None, 1, 1, None, None)],
        "first string, last string, rtype string, transfer boolean, ts timestamp_ntz, a bigint, b bigint, "
        "x double, ms double")
    got = df.select(fx.full_name("first", "last").alias("name"),
                    fx.fare_type_for("rtype", "transfer").alias("fare_type"),
                    fx.estimated_end("ts", "a", "b").alias("end"),
                    fx.zero_as_null("x").alias("x"), fx.iso_time("ts").alias("iso"),
                    fx.latency_band("ms").alias("band"), fx.is_status_active(F.lit("Active")).alias("act"),
                    fx.money_text(F.lit(2.675).cast("decimal(12,3)")).alias("text")).collect()
    assert [r.name for r in got] == ["Ana", None, "Ruiz"]
    assert [r.fare_type for r in got] == ["TRANSFER_0_COST", "STANDARD_SITP", "STANDARD_SITP"]
    assert got[0].end == dt.datetime(2024, 1, 1, 8, 21) and got[2].end is None
    assert [r.x for r in got] == [None, 2.5, None]
    assert [r.iso for r in got] == ["2024-01-01T08:00:00", "2024-01-01T08:00:00.120000", None]
    assert [r.band for r in got] == ["fast", "medium", None] and got[0].act is False
    assert got[0].text == "2.68"


def test_stop_array_helpers(spark):
    df = spark.createDataFrame([([3, 1, 1],), ([],)], "stops array<bigint>")
    got = df.select(fx.stop_count("stops").alias("n"), fx.end_stops("stops").alias("e")).collect()
    assert [(r.n, r.e.first, r.e.last) for r in got] == [(3, 3, 1), (0, None, None)]
