"""Approximate nearest neighbours by inner product, with a graph per shard.

Distinct vectors are dealt into shards at random.  Each shard builds its own
graph in one task and answers all queries, which stream through it in batches;
Spark then merges the shards' answers.  Every vector is indexed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.graphs import Graph
from farebox.llm.storage import table

NEAREST = 20
#: Shards, and vectors in a shard at most; beyond that there are more shards.
SHARDS = 16
SHARD_VECTORS = 200_000

_FOUND = "query_id long, vec_id long, score double"


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, embedding) whose vector can be compared: no null, no component missing or infinite, not all zero."""
    vector = F.col("embedding").cast("array<float>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", vector.alias("embedding")).where(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``vectors`` of largest inner product; both have (vec_id, embedding).

    Returns query_id, ``rank`` from 1, vec_id and ``score``, in double
    precision.  Equal scores go by vec_id.  A query's own vec_id is left out.
    Vectors that are null or zero, or have null or infinite parts, take no part,
    and vectors are only compared with those of equal length.
    """
    vectors, queries = _usable(vectors), _usable(queries)
    shards = max(SHARDS, -(-vectors.count() // SHARD_VECTORS))
    # Of equal vectors only the k + 1 smallest ids can be among the k nearest, the query's own aside.
    order = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = (vectors.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
                .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    shard = lambda number: F.concat_ws(":", F.size("embedding"), number)
    points = distinct.select(shard(F.pmod(F.xxhash64("embedding"), F.lit(shards))).alias("shard"), F.lit(0).alias("asks"), "ids", "embedding")
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("number"), "vec_id", "embedding").select(
        shard(F.col("number")).alias("shard"), F.lit(1).alias("asks"), F.array("vec_id").alias("ids"), "embedding")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, graph, points = [], [], None, None
        for batch in batches:
            asks = batch.column("asks").to_numpy()
            split = int(np.searchsorted(asks, 1))  # a shard's points come before its queries
            if split:
                ids += batch.column("ids").slice(0, split).to_pylist()
                parts.append(_matrix(batch.column("embedding").slice(0, split)))
            if split < len(batch) and ids:
                if graph is None:
                    points = np.concatenate(parts)
                    graph = Graph(points)
                asked = batch.slice(split)
                yield _answers(graph, points, ids, asked.column("ids").flatten().to_numpy(), _matrix(asked.column("embedding")), k)

    rows = points.union(asked).repartition(shards * 2, "shard").sortWithinPartitions("shard", "asks")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (rows.groupBy("shard").applyInArrow(answer, _FOUND).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _answers(graph: Graph, points: np.ndarray, ids: list[list[int]], query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.RecordBatch:
    found = graph.nearest(queries)
    query, vector, score = [], [], []
    for row, nodes in enumerate(found):
        nodes = nodes[nodes >= 0]
        scores = points[nodes].astype(np.float64) @ queries[row].astype(np.float64)
        best = np.argsort(-scores, kind="stable")
        # Nodes as near as the (k + 1)th stay, so that ties can go by id.
        best = best[scores[best] >= scores[best[min(k, len(best) - 1)]]]
        pairs = sorted((-scores[i], v) for i in best for v in ids[nodes[i]] if v != query_ids[row])[:k]
        query += [int(query_ids[row])] * len(pairs)
        vector += [v for _, v in pairs]
        score += [-s for s, _ in pairs]
    return pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(vector, pa.int64()), pa.array(score, pa.float64())], ["query_id", "vec_id", "score"])


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The nearest other embeddings of every twentieth one."""
    vectors = table(spark, base, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
