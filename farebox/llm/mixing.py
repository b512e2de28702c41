"""Mixing sources to target weights by proportionate fair scheduling.

Documents of a source are dealt into blocks.  Time runs in slots of one block.
A source of weight ``w`` may place its block ``i`` from slot ``floor(i / w)`` on
and must have placed it by slot ``ceil((i + 1) / w)``; of the blocks whose time
has come, the one with the earliest deadline goes first.  With weights that add
up to one, every deadline is met, so after any number of slots each source is
within one block of its share.

Which block goes next depends on all blocks before it, so one task places them
all, a row per block and not per document.  Weights stay exact however long the
sequence gets.  A source that runs out leaves its share to nobody: slots that no
block may take yet stay empty, and nothing is dropped or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.storage import table

#: Sources without a weight get, together, the total of all weights divided by this.
FRAME = 1000
#: Documents in a block.
BLOCK = 16
#: Documents that are numbered together in one task.
CHUNK = 5000
#: Blocks that are placed before the sources that may come next are looked up again.
STEPS = 64


#: The columns that :func:`mix` adds.
ADDED = ("slot", "place", "release", "deadline")


def flattened_weights(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """Target weights (source, weight) that lift small sources: each source's document count to a power."""
    return docs.groupBy("source").agg(F.pow(F.count("*").cast("double"), F.lit(power)).alias("weight"))


def schedule(sources: DataFrame, frame: int = FRAME) -> DataFrame:
    """The slot of every block of ``sources`` (key, weight, blocks), one row per key each.

    Returns key, ``turn`` (which of the key's blocks, from 0), ``slot``, and the
    slots ``release`` and ``deadline`` between which the block had to go.
    Sources whose weight is null or not above zero share a ``frame``-th of the
    total weight.  All sources are one array, so this is meant for up to some
    thousands of them.
    """
    total = lambda xs, of: F.aggregate(xs, F.lit(0.0), lambda s, x: s + of(x))
    some = F.nanvl(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    missing = F.size(F.filter("given", lambda x: x["weight"] <= 0))
    # Shares are whole numbers of units, as fine as the last block's window allows, so that windows are exact.
    # Block n's window opens at floor(n * units / share) and closes at ceil((n + 1) * units / share).
    block = """named_struct('deadline', ((({n}) + 1) * units + all[{i}].share - 1) div all[{i}].share, 'i', {i},
        'release', ({n}) * units div all[{i}].share, 'turn', {n})"""
    # Of the blocks released by slot t, the first STEPS by deadline suffice for as many steps, with those released meanwhile.
    near = "edge is null or if(x.release <= s.t, x <= edge, x.release < s.t + {steps})"
    place = f"""aggregate(sequence(1, {STEPS}), named_struct('t', s.t, 'next', filter(s.next, x -> {near.format(steps=STEPS)}), 'placed', slice(none, 1, 0)),
        (q, step) -> if(size(q.next) = 0, q, transform(
            array(array_min(transform(q.next, x -> named_struct('slot', greatest(x.release, q.t), 'block', x)))),
            p -> named_struct('t', p.slot + 1, 'next', concat(filter(q.next, x -> x.i <> p.block.i),
                    filter(array({block.format(n="p.block.turn + 1", i="p.block.i")}), x -> x.turn < all[x.i].blocks)),
                'placed', array_append(q.placed, p)))[0]))"""
    pick = f"""aggregate(sequence(0L, (total - 1) div {STEPS}), named_struct('t', 0L, 'next', first, 'placed', slice(array(none), 1, 0)),
        (s, round) -> transform(array(get(array_sort(filter(s.next, x -> x.release <= s.t)), {STEPS - 1})), edge -> transform(
            array({place}), q -> named_struct('t', q.t, 'next', concat(q.next, filter(s.next, x -> not ({near.format(steps=STEPS)}))),
                'placed', array_append(s.placed, q.placed)))[0])[0]).placed"""
    return (sources.agg(F.sort_array(F.collect_list(F.struct("key", F.greatest(some, F.lit(0.0)).alias("weight"), "blocks"))).alias("given"), F.sum("blocks").alias("total"))
            .where("size(given) > 0")
            .withColumn("sum", total("given", lambda x: x["weight"]))
            .withColumn("least", F.when(F.col("sum") > 0, F.col("sum") / frame / F.greatest(missing, F.lit(1))).otherwise(1.0))
            .withColumn("given", F.transform("given", lambda x: x.withField("weight", F.when(x["weight"] > 0, x["weight"]).otherwise(F.col("least")))))
            .withColumn("sum", total("given", lambda x: x["weight"]))
            .withColumn("all", F.transform("given", lambda x: x.withField("share", F.greatest(
                F.lit(1), F.round(x["weight"] / F.col("sum") * F.expr(f"{1 << 60}L div (total + 1)"))).cast("long"))))
            .withColumn("units", F.aggregate("all", F.lit(0).cast("long"), lambda s, x: s + x["share"]))
            .withColumn("first", F.expr(f"transform(sequence(0, size(all) - 1), i -> {block.format(n='0L', i='i')})"))
            .withColumn("none", F.expr("slice(transform(first, x -> named_struct('slot', 0L, 'block', x)), 1, 0)"))
            # Rows that come out of a generator hold computed values; columns of a projection would be computed again in every step.
            .select(F.inline(F.array(F.struct("all", "total", "units", "first", "none"))))
            .select("all", F.explode(F.expr(pick)).alias("placed")).select("all", F.explode("placed").alias("p"))
            .select(F.expr("all[p.block.i].key").alias("key"), "p.block.turn", "p.slot", "p.block.release", "p.block.deadline"))


def mix(docs: DataFrame, weights: DataFrame | None = None, frame: int = FRAME, block: int = BLOCK) -> DataFrame:
    """Give every document of ``docs`` (doc_id, source, ...) its place in the mixed sequence.

    ``weights`` (source, weight) default to :func:`flattened_weights`; sources
    without a weight, or with one of zero or null, share a ``frame``-th of the total.
    Adds ``slot`` and ``place`` (the sequence is ordered by both), and the slots
    ``release`` and ``deadline`` between which the document's block had to go.
    Columns of these names in ``docs`` are replaced.

    Within a source, documents go in a random order that depends on doc_id
    alone; documents that share a doc_id stay and follow each other.  Rows
    without a source form a source of their own.
    """
    weights = weights if weights is not None else flattened_weights(docs)
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = docs.select(key.alias("key"), F.xxhash64("doc_id").alias("luck"),
                       F.struct(*[docs[c] for c in docs.columns if c not in ADDED]).alias("row"))
    # Numbering a source in one task would not hold for a large one: count chunks of it first, then number within chunks.
    chunks = max(1, docs.count() // CHUNK)
    rows = rows.withColumn("chunk", F.pmod(F.col("luck"), F.lit(chunks)))
    sizes = rows.groupBy("key", "chunk").count()
    before = sizes.select("key", "chunk", "count", (F.sum("count").over(Window.partitionBy("key").orderBy("chunk")) - F.col("count")).alias("before"))
    given = weights.groupBy(key.alias("key")).agg(F.max("weight").cast("double").alias("weight"))
    totals = sizes.groupBy("key").agg(F.ceil(F.sum("count") / block).alias("blocks"))
    plan = schedule(totals.join(given, "key", "left"), frame)
    # Every chunk gets the places of its own blocks; a block on the border of two chunks goes to both.
    spans = before.withColumn("turn", F.explode(F.expr(f"sequence(before div {block}, (before + count - 1) div {block})")))
    places = (spans.join(plan, ["key", "turn"]).groupBy("key", "chunk", "before")
              .agg(F.sort_array(F.collect_list(F.struct("turn", "slot", "release", "deadline"))).alias("places")))
    number = F.col("before") + F.row_number().over(Window.partitionBy("key", "chunk").orderBy("luck", F.col("row.doc_id"))) - 1
    return (rows.join(places, ["key", "chunk"]).withColumn("number", number)
            .withColumn("at", F.expr(f"places[int(number div {block} - before div {block})]"))
            .select("row.*", "at.slot", F.expr(f"int(number % {block})").alias("place"), "at.release", "at.deadline"))


def mix_documents(spark: SparkSession, base: str) -> DataFrame:
    """The place of every document in a training sequence that lifts small sources."""
    return mix(table(spark, base, "documents").select("doc_id", "source"))
