"""The cumulative cache hit rate as a stream: the last samples every 30 seconds.

Requests are counted per 30-second event-time window by a streaming
aggregation.  It runs without a watermark on purpose: the rate is cumulative,
so no request may be dropped however late it arrives, and the state is one
row per 30-second window.  Each micro-batch upserts the updated windows
into a versioned table (whole per batch id, so a replayed batch rewrites the
same data).  The cumulative rate at the end of each window is a running sum
over the window summaries, which have one row per 30 seconds.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.schemas import SCHEMAS
from farebox.streaming.settle import _exists, _versions


def run_hit_rate_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                        every: str = "30 seconds") -> StreamingQuery:
    """Count hits and requests per window of the request-log files in ``source``."""
    log = spark.readStream.schema(SCHEMAS["request_log"]).option("maxFilesPerTrigger", 1).parquet(source)
    counts = (log.withColumn("_t", F.col("ts").cast("timestamp"))
              .groupBy(F.window("_t", every).alias("w"))
              .agg(F.count_if(F.col("cache_hit")).alias("hits"),
                   F.count_if(F.col("cache_hit").isNotNull()).alias("requests")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select(F.col("w.end").cast("timestamp_ntz").alias("window_end"), "hits", "requests")
        prev = os.path.join(out, f"v={batch_id - 1}")
        merged = fresh
        if batch_id > 0 and _exists(spark, prev):
            old = spark.read.parquet(prev)
            merged = old.join(fresh.select("window_end"), "window_end", "left_anti").unionByName(fresh)
        merged.write.mode("overwrite").parquet(os.path.join(out, f"v={batch_id}"))

    return (counts.writeStream.outputMode("update").foreachBatch(upsert)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def hit_rate_series(windows: DataFrame, last: int = 10) -> DataFrame:
    """The cumulative hit percentage at the end of each window; the ``last`` newest samples."""
    upto = Window.orderBy("window_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = windows.select(
        "window_end", F.sum("hits").over(upto).alias("_h"), F.sum("requests").over(upto).alias("_n"))
    return (cumulative.select(F.col("window_end").alias("time"),
                              F.coalesce(F.round(F.try_divide(F.col("_h") * 100.0, F.col("_n")), 2), F.lit(0.0))
                              .alias("hit_rate_percentage"))
            .orderBy(F.desc("time")).limit(last))


def latest_windows(spark: SparkSession, out: str) -> DataFrame:
    """The newest version of the window table written by :func:`run_hit_rate_stream`."""
    return spark.read.parquet(os.path.join(out, f"v={max(_versions(spark, out))}"))
