"""Building blocks shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.schemas import MONEY_SUM


def running_sum(df: DataFrame, key: str, bucket: Column, order: list[Column], value: str,
                out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``key`` up to this one.

    A plain window partitioned by ``key`` would put every row of a hot key into
    one task.  The prefix sum is split instead: ``bucket`` must be monotone in
    ``order`` (for example the date of the ordering time).  Bucket totals are
    pre-aggregated, their exclusive prefix per key is taken over the (few)
    buckets, and each bucket then runs its own window plus that offset.  The
    result is exact and no task holds more than one key-bucket.
    """
    d = df.withColumn("_bucket", bucket)
    totals = d.groupBy(key, "_bucket").agg(F.sum(value).alias("_bucket_total"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, "_bucket", F.coalesce(F.sum("_bucket_total").over(before),
                                                       F.lit(0)).alias("_offset"))
    upto = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (d.join(offsets, [key, "_bucket"])
            .withColumn(out, (F.col("_offset") + F.sum(value).over(upto)).cast(MONEY_SUM))
            .drop("_bucket", "_offset"))


def grouped_median(rows: DataFrame, keys: list[str], value: Column, out: str) -> DataFrame:
    """The exact median ``out`` of ``value`` for each combination of ``keys``.

    No task holds all values of a group: values are counted by range first, and
    only the ranges with the one or two middle values are numbered through, with
    equal values counted together.  Groups without a value, and rows
    with a NULL key, are left out.
    """
    v = value.cast("double")
    # Grows with the value, in steps of about three percent.
    step = F.floor(F.signum("_value") * F.log1p(F.abs("_value")) * 32)
    valued = rows.select(*keys, v.alias("_value")).filter("_value IS NOT NULL").withColumn("_range", step)
    whole = Window.partitionBy(*keys)
    ranges = valued.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_size"))
    middle = (ranges.withColumn("_first", F.sum("_size").over(whole.orderBy("_range")) - F.col("_size")).withColumn("_all", F.sum("_size").over(whole))
              .filter("_first <= _all DIV 2 AND _first + _size > (_all - 1) DIV 2"))
    counted = valued.groupBy(*keys, "_range", "_value").agg(F.count(F.lit(1)).alias("_n"))
    along = Window.partitionBy(*keys, "_range").orderBy("_value")
    placed = (counted.join(middle, [*keys, "_range"]).withColumn("_end", F.col("_first") + F.sum("_n").over(along))
              .withColumn("_start", F.col("_end") - F.col("_n")))
    at = lambda place: F.max(F.when(F.expr(f"_start <= {place} AND {place} < _end"), F.col("_value")))
    return placed.groupBy(*keys).agg(((at("(_all - 1) DIV 2") + at("_all DIV 2")) / 2).alias(out))


def station_locality(stations: DataFrame, locations: DataFrame) -> DataFrame:
    """station_id -> locality, where locality is the name of the station's location row."""
    return (stations.select("station_id", "location_id")
            .join(locations.select("location_id", F.col("name").alias("locality")), "location_id")
            .select("station_id", "locality"))


def refresh_summary(stored: DataFrame, change_summary: DataFrame, keys: list[str],
                    additive: list[str]) -> DataFrame:
    """Refresh a stored summary with the summary of a change set, touching only changed keys.

    Rows whose key the change set does not touch are kept as stored; touched
    rows are recomputed as stored plus change (the measures are additive);
    keys new in the change set are added.
    """
    touched = change_summary.select(*keys)
    untouched = stored.join(touched, keys, "left_anti")
    both = stored.join(touched, keys, "left_semi").unionByName(change_summary)
    recomputed = both.groupBy(*keys).agg(*[F.sum(c).cast(stored.schema[c].dataType).alias(c) for c in additive])
    return untouched.unionByName(recomputed.select(*stored.columns))
