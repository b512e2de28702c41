"""Jobs over the service's request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import telemetry
from farebox.sources.tables import Tables


def latency_stats(spark: SparkSession, base: str) -> DataFrame:
    return telemetry.latency_stats(Tables(spark, base).request_log)


def cache_hit_rate(spark: SparkSession, base: str) -> DataFrame:
    return telemetry.cache_hit_rate(Tables(spark, base).request_log)


def latency_bands(spark: SparkSession, base: str) -> DataFrame:
    return telemetry.latency_bands(Tables(spark, base).request_log)


def cache_lifetimes(spark: SparkSession, base: str) -> DataFrame:
    return telemetry.cache_lifetimes(Tables(spark, base).request_log)
