"""Exact lateness of rows in arrival (file) order.

A row is late when its event time is more than ``delay`` before the largest
event time among the rows that arrived before it.  That is a prefix maximum
over arrival order, computed in parallel: arrival order is cut into chunks,
each chunk's maximum is taken, an exclusive running maximum over the chunk
summaries (one row per 131,072 rows, a small single-task window) gives
every chunk its offset, and a window per chunk finishes the job.  No task ever
holds more than one chunk.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.columns import ntz

#: Commands more than this far behind the newest earlier command are late.
DEFAULT_DELAY = dt.timedelta(hours=6)
CHUNK_ROWS = 1 << 17


def mark_late(df: DataFrame, ts: str = "ts", file_col: str = "_file", row_col: str = "_row",
              prior_max: dt.datetime | None = None, delay: dt.timedelta = DEFAULT_DELAY,
              chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add ``_late`` (boolean) and ``_before`` (max ts of earlier rows) in (file, row) order.

    ``prior_max`` is the largest event time seen before these rows (for
    example in earlier micro-batches).
    """
    d = df.withColumn("_chunk", F.floor(F.col(row_col) / F.lit(chunk_rows)))
    summary = d.groupBy(file_col, "_chunk").agg(F.max(ts).alias("_chunk_max"))
    before_chunk = Window.orderBy(file_col, "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.withColumn("_offset", F.max("_chunk_max").over(before_chunk)).drop("_chunk_max")
    inside = Window.partitionBy(file_col, "_chunk").orderBy(row_col).rowsBetween(Window.unboundedPreceding, -1)
    prior = ntz(prior_max) if prior_max is not None else F.lit(None).cast("timestamp_ntz")
    # Offsets join on the chunk key, which the per-chunk window needs anyway;
    # Spark broadcasts them when they are small and shuffles them otherwise.
    out = (d.join(offsets, [file_col, "_chunk"])
           .withColumn("_before", F.greatest(prior, F.col("_offset"), F.max(ts).over(inside))))
    seconds = int(delay.total_seconds())
    late = F.coalesce(F.col(ts) < F.col("_before") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                                                          F.lit(seconds)), F.lit(False))
    return out.withColumn("_late", late).drop("_chunk", "_offset")


def with_file_order(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row`` (arrival order) from the Parquet scan's hidden metadata."""
    return df.select("*", F.col("_metadata.file_name").alias("_file"),
                     F.col("_metadata.row_index").alias("_row"))


def arrival_numbers(df: DataFrame, name: str = "arrival") -> DataFrame:
    """Add ``name``: the place of each row, from 0, in the arrival order of all files of a Parquet scan.

    A row's index counts within its own file only, so the rows of the files
    before are added: one number per file.
    """
    placed = with_file_order(df)
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
               .select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")))
    return (placed.join(F.broadcast(offsets), "_file").withColumn(name, F.col("_offset") + F.col("_row"))
            .drop("_file", "_row", "_offset"))


def unsettled_commands(commands: DataFrame, delay: dt.timedelta = DEFAULT_DELAY) -> DataFrame:
    """Commands all of whose copies arrived late, so a stream settlement never saw them.

    ``commands`` must carry ``_file`` and ``_row`` (see :func:`with_file_order`).
    """
    marked = mark_late(commands, delay=delay)
    return (marked.groupBy("command_id")
            .agg(F.bool_and("_late").alias("_all_late"), F.first("ts").alias("ts"),
                 F.first("kind").alias("kind"), F.first("payload").alias("payload"))
            .filter("_all_late").select("command_id", "ts", "kind", "payload"))


UNSETTLED_COMMANDS_SQL = """
WITH o AS (
  SELECT *, max(ts) OVER (ORDER BY filename, file_row_number
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM read_parquet('{commands}', filename = true, file_row_number = true)),
m AS (SELECT *, coalesce(ts < before - INTERVAL 6 HOUR, false) AS late FROM o)
SELECT command_id, any_value(ts) AS ts, any_value(kind) AS kind, any_value(payload) AS payload
FROM m GROUP BY command_id HAVING bool_and(late)
"""
