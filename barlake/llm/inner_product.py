"""Exact search for the highest inner products of whole-number vectors.

Every component is a term with a posting for each sign, and a query term can
add at most its largest product to a score. Terms whose bounds together stay
below the k-th best score so far are non-essential: a vector that shares a sign
with the query in none of the others can't reach the best k. The essential
terms are summed for all vectors of a shard, the others only for those that can
still compete. The best of each shard are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.session import new_workspace

#: Components of the vectors, and of the queries, that meet in one task.
SHARD_VALUES, QUERY_VALUES = 1 << 19, 1 << 22
#: Vectors bounded and summed together, and queries that do so at once.
BLOCK_ROWS, QUERIES_AT_ONCE = 4096, 256
#: Non-essential terms summed between two looks at what can still compete.
TERMS_AT_ONCE = 6
#: Larger components count as this, so that scores are exact in double precision.
LARGEST = 1 << 22
FOUND = "query_id long, vec_id long, score long"


def top_products(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest products of each query with vectors of other ids: places of queries, ids and scores."""
    best = [(np.zeros(0, np.int64), np.zeros(0)) for _ in queries]
    least = np.full(len(queries), -np.inf)
    for at in range(0, len(ids), BLOCK_ROWS):
        own, block = ids[at : at + BLOCK_ROWS], vectors[at : at + BLOCK_ROWS]
        high, low = block.max(0, initial=0), block.min(0, initial=0)
        for first in range(0, len(queries), QUERIES_AT_ONCE):
            some = queries[first : first + QUERIES_AT_ONCE]
            bounds = np.maximum(some * high, some * low)
            order = np.argsort(bounds, axis=1)
            sums = np.cumsum(np.take_along_axis(bounds, order, 1), axis=1)
            n_spare = (sums < least[first : first + len(some), None]).sum(1)
            essential = some.copy()
            for row, n in enumerate(n_spare):
                essential[row, order[row, :n]] = 0
            partial = essential @ block.T
            for row, n in enumerate(n_spare.tolist()):
                q, rest = first + row, sums[row, n - 1] if n else 0.0
                near = np.flatnonzero(partial[row] + rest >= least[q])
                score = partial[row, near]
                while n and len(near):
                    terms = order[row, max(0, n - TERMS_AT_ONCE) : n]
                    n -= len(terms)
                    score = score + block[np.ix_(near, terms)] @ some[row, terms]
                    kept = score + (sums[row, n - 1] if n else 0.0) >= least[q]
                    near, score = near[kept], score[kept]
                other = own[near] != query_ids[q]
                if not other.any():
                    continue
                all_ids = np.concatenate([best[q][0], own[near[other]]])
                all_scores = np.concatenate([best[q][1], score[other]])
                if len(all_ids) > k:
                    edge = np.partition(all_scores, len(all_scores) - k)[len(all_scores) - k]
                    kept = all_scores >= edge
                    all_ids, all_scores = all_ids[kept], all_scores[kept]
                rank = np.lexsort((all_ids, -all_scores))[:k]
                best[q] = all_ids[rank], all_scores[rank]
                if len(rank) == k:
                    least[q] = best[q][1][-1]
    place = np.repeat(np.arange(len(best)), [len(x) for x, _ in best])
    return place, *(np.concatenate([b[j] for b in best] or [np.zeros(0)]) for j in (0, 1))


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``values`` and ``width`` of the usable vectors, as whole numbers."""
    own = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("values")).where(
        "vec_id is not null and values is not null"
        " and forall(values, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    )
    # rounded down as doubles: very large components don't fit a whole number before they are cut
    whole = F.expr(f"transform(values, x -> cast(floor(greatest(least({scale} * x, {LARGEST}D), -{LARGEST}D)) as int))")
    return own.groupBy("vec_id").agg(F.min(whole).alias("values")).withColumn("width", F.size("values"))


def top_inner_products(vectors: DataFrame, every: int = 20, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` highest inner products of each query vector: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Every component becomes ``floor(scale * x)``. Queries are the rows whose
    ``vec_id`` is divisible by ``every``; candidates are all rows but the
    query's own. Ties go to the smaller ``vec_id``.

    Needs ``vec_id`` and ``embedding``; other columns are ignored. Rows without
    id, null vectors and those with null or non-finite components take no part.
    Rows that share an id count once, with the smallest of their vectors. Only
    vectors of equal length are compared, and components beyond ``LARGEST``
    count as that.
    """
    spark = vectors.sparkSession
    folder = new_workspace(spark, "inner-products")
    whole_vectors(vectors, scale).write.parquet(folder)
    vectors = spark.read.parquet(folder)
    queries = vectors.where(F.col("vec_id") % every == 0)

    def parts(frame: DataFrame, values: int) -> int:
        return 1 + int(frame.agg(F.sum("width")).first()[0] or 0) // values

    shards, groups = parts(vectors, SHARD_VALUES), parts(queries, QUERY_VALUES)

    def dealt(frame: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Each row in one part of its own side, once for every part of the other."""
        return frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, ["query_id", "vec_id", "score"])
        (ids, rows), (query_ids, asked) = (_matrix(t) for t in (left, right))
        place, found, scores = top_products(query_ids, asked, ids, rows, k)
        return pa.table([query_ids[place], found.astype(np.int64), scores.astype(np.int64)], ["query_id", "vec_id", "score"])

    key = ["width", "shard", "queries"]
    found = (
        dealt(vectors, "shard", shards, "queries", groups).groupBy(key)
        .cogroup(dealt(queries, "queries", groups, "shard", shards).groupBy(key))
        .applyInArrow(search, FOUND)
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.combine_chunks()
    ids, rows = np.array(table.column("vec_id")), table.column("values").combine_chunks()
    rows = rows.chunk(0) if isinstance(rows, pa.ChunkedArray) else rows
    return ids, np.array(rows.flatten(), float).reshape(len(ids), -1 if len(rows.flatten()) else 0)


def embedding_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 strongest matches of every twentieth vector, as a maximum-inner-product recommender would serve them."""
    return top_inner_products(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
