"""Settle commands arriving as a stream, with the same outcomes as the batch job.

Rules
    Commands are read in arrival (file, row) order.  A row is late when its
    time is more than six hours before the newest earlier row; late rows are
    never settled (they are kept for replay).  On-time rows are buffered until
    no on-time row can still precede them -- until their time is more than six
    hours before the newest time seen -- and are then settled per card in
    (ts, command_id) order, which is exactly the batch order.  Released sets
    are strictly ordered in time, so the result does not depend on micro-batch
    sizes.  A retry of a released command is necessarily late, so on-time
    duplicates only ever meet in the buffer, where they are dropped.

Why ``foreachBatch`` and not a watermark
    A Spark watermark advances once per micro-batch, so which rows it drops
    depends on how the input was cut into batches.  The rule above is exact
    per row, which is a prefix maximum over arrival order
    (:mod:`farebox.operators.lateness`).  Each micro-batch therefore runs the
    batch operators on a DataFrame and keeps its state in versioned tables.

State, one version per micro-batch id (below ``out``)
    ``meta/v=<id>``     newest time seen;
    ``buffer/v=<id>``   on-time rows not released yet;
    ``totals/v=<id>``, ``locality/v=<id>``  the live totals, a few rows.
    Three tables grow with the cards.  A micro-batch writes only what it changed:
    ``cards/v=<id>``    per-card fold state (balance, open trips, recent trips);
    ``starts/v=<id>``   start commands, to find the card of a later end;
    ``balances/v=<id>`` the live view of the cards.
    The latest row of a key counts.  Every :data:`MERGE_EVERY` micro-batches the
    latest rows are gathered in ``<table>-whole/v=<id>``, where reading then begins.
    Outputs ``outcomes/batch=<id>`` and ``late/batch=<id>`` are written whole
    per batch id.  A batch reads only version ``id - 1`` and overwrites its own
    outputs, so a batch replayed after a restart from the checkpoint rewrites
    identical data: nothing is lost or counted twice.
"""

from __future__ import annotations

import datetime as dt
import functools
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from farebox.functions.columns import TRANSFER_WINDOW_MINUTES, ntz
from farebox.operators import settlement
from farebox.operators.common import station_locality
from farebox.operators.lateness import DEFAULT_DELAY, mark_late
from farebox.operators.revenue import trip_totals, trips_by_locality
from farebox.schemas import SCHEMAS
from farebox.sources import commands as cmd
from farebox.sources.tables import Tables

RAW = ("command_id", "ts", "kind", "payload")
FINAL_BATCH = 1 << 40
#: Micro-batches after which the changes of a keyed table are merged.
MERGE_EVERY = 50
#: The keyed tables.
KEYS = {"cards": "card_id", "starts": "trip_id", "balances": "card_id"}


def _path(out: str, table: str, version: int) -> str:
    tag = "batch" if table in ("outcomes", "late", "detail") else "v"
    return os.path.join(out, table, f"{tag}={version}")


def _fs(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def _versions(spark: SparkSession, folder: str) -> list[int]:
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    # A crash while writing leaves a folder without this mark.
    names = [st.getPath().getName() for st in fs.listStatus(p) if _exists(spark, f"{st.getPath()}/_SUCCESS")]
    return [int(n.split("=", 1)[1]) for n in names if n.startswith("v=")]


def _read(spark: SparkSession, out: str, table: str, version: int) -> DataFrame | None:
    path = _path(out, table, version)
    return spark.read.parquet(path) if version >= 0 and _exists(spark, path) else None


def _write(df: DataFrame, out: str, table: str, version: int) -> None:
    df.write.mode("overwrite").parquet(_path(out, table, version))


def _layers(spark: SparkSession, out: str, table: str, version: int) -> DataFrame | None:
    """All rows of a keyed table that may count at ``version``, with the version ``v`` that wrote them."""
    whole = max((v for v in _versions(spark, os.path.join(out, f"{table}-whole")) if v <= version), default=None)
    changes = [v for v in _versions(spark, os.path.join(out, table)) if v <= version and (whole is None or v > whole)]
    found = [spark.read.parquet(os.path.join(out, f"{table}-whole", f"v={whole}")).withColumn("v", F.lit(whole).cast("bigint"))] if whole is not None else []
    if changes:
        folder = os.path.join(out, table)
        found.append(spark.read.option("basePath", folder).parquet(*[os.path.join(folder, f"v={v}") for v in changes])
                     .withColumn("v", F.col("v").cast("bigint")))
    return functools.reduce(DataFrame.unionByName, found) if found else None


def _latest(rows: DataFrame, key: str) -> DataFrame:
    """The newest row of each key, out of :func:`_layers`."""
    columns = [c for c in rows.columns if c != "v"]
    return rows.groupBy(key).agg(F.max_by(F.struct(*columns), "v").alias("row")).select("row.*")


def _write_changes(spark: SparkSession, df: DataFrame, out: str, table: str, version: int) -> None:
    """Write the changed rows of a keyed table, and now and then all that counts."""
    _write(df, out, table, version)
    if version != FINAL_BATCH and version % MERGE_EVERY == MERGE_EVERY - 1:
        _latest(_layers(spark, out, table, version), KEYS[table]).write.mode("overwrite").parquet(os.path.join(out, f"{table}-whole", f"v={version}"))


def _previous_version(spark: SparkSession, out: str, batch_id: int) -> int:
    """The version a batch builds on: the batch before it, or the last one before the final flush."""
    if batch_id != FINAL_BATCH:
        return batch_id - 1
    done = _versions(spark, os.path.join(out, "meta"))
    return max([x for x in done if x != FINAL_BATCH], default=-1)


def _opening_trips(spark: SparkSession, t: Tables, out: str, batch: DataFrame, delay: dt.timedelta) -> DataFrame:
    """The trips settlement can ever need, written once when the stream starts.

    Open trips (any age) can be ended; finished trips can be the previous leg
    of a transfer only if they boarded within the window before an on-time
    command, and no on-time command is more than ``delay`` older than the
    first one.  Later micro-batches read this small table instead of
    scanning the whole trip history.
    """
    path = os.path.join(out, "opening", "trips")
    # A crash while writing leaves the folder without this mark.
    if not _exists(spark, f"{path}/_SUCCESS"):
        first = batch.agg(F.min("ts")).first()[0]
        if first is None:
            return t.trips.limit(0)  # nothing to settle yet; the first batch with rows takes the snapshot
        low = first - delay - dt.timedelta(minutes=TRANSFER_WINDOW_MINUTES)
        keep = F.col("disembarking_time").isNull() | (F.col("boarding_time") >= ntz(low))
        t.trips.filter(keep).write.mode("overwrite").parquet(path)
    return spark.read.schema(SCHEMAS["trips"]).parquet(path)


def process_batch(spark: SparkSession, base: str, out: str, batch: DataFrame, batch_id: int,
                  delay: dt.timedelta = DEFAULT_DELAY, flush: bool = False) -> None:
    """Apply one micro-batch of raw commands (with ``_file`` and ``_row``) to the stream state."""
    t = Tables(spark, base)
    prev = _previous_version(spark, out, batch_id)
    meta = _read(spark, out, "meta", prev)
    prior_max = meta.first()["max_ts"] if meta is not None else None
    opening = _opening_trips(spark, t, out, batch, delay)

    rows = batch.select(*RAW, "_file", "_row")
    # Both are read several times below; finding late rows and copies takes a sort each.
    marked = mark_late(rows, prior_max=prior_max, delay=delay).select(*RAW, "_late").persist(StorageLevel.MEMORY_AND_DISK)
    _write(marked.filter("_late").select(*RAW), out, "late", batch_id)
    on_time = marked.filter(~F.col("_late")).select(*RAW)
    buffered = _read(spark, out, "buffer", prev)
    pool = (on_time if buffered is None else buffered.unionByName(on_time)).dropDuplicates(["command_id"])
    pool = pool.persist(StorageLevel.MEMORY_AND_DISK)
    seen_max = marked.agg(F.max("ts").alias("m")).first()["m"]
    new_max = max([x for x in (prior_max, seen_max) if x is not None], default=None)
    if flush or new_max is None:
        release, keep = pool, pool.limit(0)
    else:
        release = pool.filter(F.col("ts") < ntz(new_max - delay))
        keep = pool.filter(F.col("ts") >= ntz(new_max - delay))

    typed = cmd.typed_commands(release).persist(StorageLevel.MEMORY_AND_DISK)
    ends = typed.filter("kind = 'end'").select("trip_id").distinct()
    new_starts = settlement.start_index(typed)
    earlier = _layers(spark, out, "starts", prev)
    starts = new_starts if earlier is None else _latest(earlier.join(ends, "trip_id", "left_semi"), "trip_id").unionByName(new_starts)
    states = _layers(spark, out, "cards", prev)
    if states is None:
        states = spark.range(0).select(F.col("id").alias("card_id"), F.lit(None).cast("string").alias("state"))
    else:
        # Only cards that this batch can touch: those named, and those of the trips that it ends.
        touched = (typed.select("card_id").union(opening.join(ends, "trip_id", "left_semi").select("card_id"))
                   .union(starts.join(ends, "trip_id", "left_semi").select("_s_card")).distinct())
        states = _latest(states.join(touched, "card_id", "left_semi"), "card_id")
    cached = [typed, pool, marked]
    detail = settlement.decide(typed, t.cards, opening, t.fares, t.routes, t.stations,
                               t.intermediate_stations, states=states, starts=starts, cached=cached)
    _write(detail, out, "detail", batch_id)
    detail = spark.read.parquet(_path(out, "detail", batch_id))
    decided = detail.filter(F.col("kind") != "_state")
    _write(settlement.outcomes(decided), out, "outcomes", batch_id)

    _write_changes(spark, detail.filter(F.col("kind") == "_state").select("card_id", "state"), out, "cards", batch_id)
    _write_changes(spark, new_starts, out, "starts", batch_id)
    _update_views(spark, t, out, prev, batch_id, decided)
    _write(keep, out, "buffer", batch_id)
    _write(spark.createDataFrame([(new_max, prev)], "max_ts timestamp_ntz, previous bigint"), out, "meta", batch_id)
    for df in cached:
        df.unpersist()


def _update_views(spark: SparkSession, t: Tables, out: str, prev: int, batch_id: int, decided: DataFrame) -> None:
    """Apply the batch's accepted outcomes to the live totals, locality totals and card balances."""
    acc = decided.filter("accepted")
    value = t.fares.select("fare_id", F.col("value").alias("_value"))
    moves = (acc.filter(F.col("kind").isin("start", "end", "complete"))
             .join(value, "fare_id", "left")
             .select("kind", "boarding_station_id",
                     F.when(F.col("kind") != "end", 1).otherwise(0).alias("d_total"),
                     F.when(F.col("kind") == "start", 1).when(F.col("kind") == "end", -1).otherwise(0)
                     .alias("d_active"),
                     F.when(F.col("kind") != "start", 1).otherwise(0).alias("d_completed"),
                     F.when(F.col("kind") != "start", F.col("_value")).alias("d_revenue")))

    def add(base_df: DataFrame, deltas: DataFrame, keys: list[str]) -> DataFrame:
        both = base_df.unionByName(deltas)
        return both.groupBy(*keys).agg(
            F.sum("total_trips").cast("bigint").alias("total_trips"),
            F.sum("completed_trips").cast("bigint").alias("completed_trips"),
            F.sum("active_trips").cast("bigint").alias("active_trips"),
            F.coalesce(F.sum("total_revenue"), F.lit(0)).cast("decimal(22,2)").alias("total_revenue"))

    def as_totals(df: DataFrame) -> DataFrame:
        return df.select(*[c for c in df.columns if c == "locality"],
                         F.col("d_total").alias("total_trips"), F.col("d_completed").alias("completed_trips"),
                         F.col("d_active").alias("active_trips"),
                         F.col("d_revenue").cast("decimal(22,2)").alias("total_revenue"))

    totals = _read(spark, out, "totals", prev)
    if totals is None:
        totals = trip_totals(t.trips, t.fares)
    _write(add(totals.withColumn("_k", F.lit(1)), as_totals(moves).withColumn("_k", F.lit(1)), ["_k"])
           .drop("_k"), out, "totals", batch_id)

    locality = _read(spark, out, "locality", prev)
    if locality is None:
        locality = trips_by_locality(t.trips, t.fares, t.stations, t.locations)
    located = moves.join(station_locality(t.stations, t.locations)
                         .withColumnRenamed("station_id", "boarding_station_id"), "boarding_station_id")
    _write(add(locality, as_totals(located), ["locality"]), out, "locality", batch_id)

    changed = acc.select("card_id").distinct()
    balances = _layers(spark, out, "balances", prev)
    if balances is not None:
        balances = _latest(balances.join(changed, "card_id", "left_semi"), "card_id")
        changed = changed.join(balances.select("card_id"), "card_id", "left_anti")
    fresh = t.cards.join(changed, "card_id", "left_semi")
    balances = fresh if balances is None else balances.unionByName(fresh)
    _write_changes(spark, settlement.cards_after(decided, balances), out, "balances", batch_id)


def run_stream(spark: SparkSession, source: str, base: str, out: str, checkpoint: str,
               files_per_trigger: int = 1, max_batches: int | None = None,
               delay: dt.timedelta = DEFAULT_DELAY, arrival: str | None = None) -> StreamingQuery:
    """Start the settlement stream over the command files in ``source``.

    Arrival order is that of file names and rows, or that of the BIGINT column
    ``arrival`` of the files.  Runs with an ``availableNow`` trigger over what is there; ``max_batches``
    stops it early (to exercise restarts).  Call :func:`finish` once the whole
    input has been read.
    """
    schema = StructType([*SCHEMAS["commands"], *([StructField(arrival, LongType())] if arrival else [])])
    order = (F.lit(""), F.col(arrival)) if arrival else (F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    raw = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
           .select(*RAW, order[0].alias("_file"), order[1].alias("_row")))
    counter = {"n": 0}

    def each(batch: DataFrame, batch_id: int) -> None:
        if max_batches is not None and counter["n"] >= max_batches:
            raise StopStream()
        process_batch(spark, base, out, batch, batch_id, delay)
        counter["n"] += 1

    query = raw.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    return query


class StopStream(RuntimeError):
    """Raised inside a micro-batch to stop a stream before that batch (used to test restarts)."""


def await_stream(query: StreamingQuery) -> bool:
    """Wait for ``query``; False when it was stopped early by :class:`StopStream`."""
    try:
        query.awaitTermination()
    except Exception as e:
        if "StopStream" in str(e):
            return False
        raise
    return True


def finish(spark: SparkSession, base: str, out: str, delay: dt.timedelta = DEFAULT_DELAY) -> None:
    """After the whole input was read, release and settle every buffered command.

    A stream that goes on afterwards takes up the buffer as it was before; the
    flush then no longer counts, and this is to be called again at the end.
    """
    empty = spark.createDataFrame([], "command_id bigint, ts timestamp_ntz, kind string, payload string, "
                                      "_file string, _row bigint")
    process_batch(spark, base, out, empty, FINAL_BATCH, delay, flush=True)


def _latest_version(spark: SparkSession, out: str) -> int:
    """The final flush, unless the stream went on after it; then the last micro-batch."""
    last = _previous_version(spark, out, FINAL_BATCH)
    flushed = _read(spark, out, "meta", FINAL_BATCH)
    return FINAL_BATCH if flushed is not None and flushed.first()["previous"] == last else last


def final_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """Settled outcomes plus one ``late_command`` row per command id that was never seen on time."""
    settled = spark.read.parquet(os.path.join(out, "outcomes")).filter(F.col("batch") <= _latest_version(spark, out))
    settled = settled.select(*settlement.outcomes_columns())
    late = spark.read.parquet(os.path.join(out, "late")).select(*RAW).dropDuplicates(["command_id"])
    late = late.join(settled.select("command_id"), "command_id", "left_anti")
    typed = cmd.validate_commands(late)
    late_rows = typed.select(
        "command_id", "kind", "card_id", F.lit(False).alias("accepted"), F.lit("late_command").alias("reason"),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in settlement.OUTCOME_TAIL])
    return settled.unionByName(late_rows)


def final_view(spark: SparkSession, out: str, table: str) -> DataFrame:
    """The newest live view ``totals`` or ``locality``."""
    return spark.read.parquet(_path(out, table, _latest_version(spark, out)))


def card_balances(spark: SparkSession, base: str, out: str) -> DataFrame:
    """The live view of all cards: the cards table with the latest changes of the stream."""
    cards = Tables(spark, base).cards
    changes = _layers(spark, out, "balances", _latest_version(spark, out))
    if changes is None:
        return cards
    changes = _latest(changes, "card_id")
    return cards.join(changes.select("card_id"), "card_id", "left_anti").unionByName(changes)
