"""Nearest neighbours by cosine over learned partitions.

The neighbour graph of a bounded sample is cut into parts of equal size that
keep neighbours together. A small classifier learns to tell the part of any
vector; every vector is stored in its most probable part, and a query searches
the several parts it most probably has neighbours in, ranking their members
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors whose neighbour graph is partitioned and learned from.
SAMPLE = 6000
PARTS, PROBES = 48, 30
NEIGHBOURS = 12
#: A part's vectors, and the queries sent to it, are dealt into blocks of about so many; each pair of blocks is a task's work.
BLOCK_ROWS = 20_000
#: Queries scored against a batch of vectors at once.
QUERIES_AT_ONCE = 512


@dataclass
class Router:
    """Softmax regression from unit vectors to parts."""

    weights: np.ndarray

    def order(self, unit: np.ndarray) -> np.ndarray:
        """Parts by probability, the most probable first."""
        return np.argsort(-(unit @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")


def neighbour_graph(unit: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other rows of every row."""
    out = np.empty((len(unit), min(k, len(unit) - 1)), np.int64)
    for at in range(0, len(unit), 1000):
        near = unit[at : at + 1000] @ unit.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -2
        out[at : at + 1000] = np.argpartition(-near, out.shape[1] - 1, axis=1)[:, : out.shape[1]]
    return out


def balanced_parts(unit: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 15, seed: int = 3) -> np.ndarray:
    """Move rows to where most of their neighbours are, with at most 1.1 times the mean in a part."""
    rng = np.random.default_rng(seed)
    n, capacity = len(unit), int(np.ceil(1.1 * len(unit) / parts))
    seeds = unit[rng.choice(n, min(parts, n), replace=False)]
    want = unit @ seeds.T
    part = np.full(n, -1)
    for _ in range(rounds):
        new, room = np.full(n, -1), np.full(parts, capacity)
        order = np.argsort(-want, axis=1, kind="stable")
        for rank in range(want.shape[1]):  # the most certain rows of each part get its room first
            left = np.flatnonzero(new < 0)
            if not len(left):
                break
            target = order[left, rank]
            left, target = (x[np.lexsort((-want[left, target], target))] for x in (left, target))
            place = np.arange(len(left)) - np.searchsorted(target, target)
            kept = place < room[target]
            new[left[kept]] = target[kept]
            room -= np.bincount(target[kept], minlength=parts)
        if (new == part).all():
            break
        part = new
        votes = np.zeros((n, parts))
        np.add.at(votes, (np.arange(n)[:, None], part[graph]), 1.0)
        centres = np.array([unit[part == p].mean(0) if (part == p).any() else seeds[0] for p in range(parts)])
        want = votes + 0.5 * (part[:, None] == np.arange(parts)) + unit @ centres.T
    return part


def fit(sample: np.ndarray, parts: int = PARTS) -> Router:
    """Learn the parts of a sample of unit vectors. Too small a sample makes one part."""
    if len(sample) < 4 * parts:
        return Router(np.zeros(((sample.shape[1] if sample.ndim == 2 else 0) + 1, 1)))
    graph = neighbour_graph(sample, NEIGHBOURS)
    part = balanced_parts(sample, graph, parts)
    # a row's neighbours say where its answers lie, so they are part of the target
    target = np.zeros((len(sample), parts))
    np.add.at(target, (np.arange(len(sample))[:, None], part[graph]), 1.0 / graph.shape[1])
    x = np.hstack([sample, np.ones((len(sample), 1))])
    w = v = np.zeros((x.shape[1], parts))
    for k in range(300):
        e = x @ v
        e = np.exp(e - e.max(1, keepdims=True))
        new = v + 20 * (x.T @ (target - e / e.sum(1, keepdims=True)) / len(x))
        v, w = new + k / (k + 3) * (new - w), new
    return Router(w)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the vectors that have a direction."""
    own = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull()
        & F.expr("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    )
    return own.where(F.expr("exists(embedding, x -> x != 0)"))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return np.array(column.flatten()).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest other vectors of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` and ``queries`` have ``vec_id`` and ``embedding``, all of one
    length; other columns are ignored. Nearness is the cosine in double
    precision, ties go to the smaller ``vec_id``. Null and zero vectors, and
    those with null or non-finite components, take no part. Of rows that
    repeat a ``vec_id``, all are candidates.
    """
    vectors, queries = usable(vectors), usable(queries)
    share = min(1.0, SAMPLE / max(1, vectors.count()))
    chosen = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < share * (1 << 20)).select("embedding").collect()
    router = fit(_unit(np.array([r[0] for r in chosen])) if chosen else np.zeros((0, 0)))

    def route(batches: Iterator[pa.RecordBatch], probes: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                part = router.order(_unit(_matrix(batch.column("embedding"))))[:, :probes].astype("i4")
                own = pa.array(list(part), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns, own], ["vec_id", "embedding", "parts"])

    def routed(frame: DataFrame, probes: int) -> DataFrame:
        found = frame.mapInArrow(lambda b: route(b, probes), "vec_id long, embedding array<double>, parts array<int>")
        return found.select("vec_id", "embedding", F.explode("parts").alias("part"))

    def blocks(frame: DataFrame) -> Column:
        """How many blocks each part of a frame takes."""
        counts = frame.groupBy("part").count().collect()  # one row per part
        sizes = {r.part: -(-r["count"] // BLOCK_ROWS) for r in counts}
        return F.element_at(F.create_map(*(F.lit(x) for p in range(PARTS) for x in (p, sizes.get(p, 1)))), F.col("part"))

    def own_block(n: Column) -> Column:
        return F.pmod(F.xxhash64("vec_id"), n).cast("int")

    stored, asked = routed(vectors, 1), routed(queries, PROBES)
    n_stored, n_asked = blocks(stored), blocks(asked)
    stored = stored.withColumn("block", own_block(n_stored)).withColumn("ask", F.explode(F.sequence(F.lit(0), n_asked - 1)))
    asked = asked.withColumn("ask", own_block(n_asked)).withColumn("block", F.explode(F.sequence(F.lit(0), n_stored - 1)))

    def search(key: tuple, left: Iterator[pa.RecordBatch], right: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = [(np.array(b.column("vec_id")), _matrix(b.column("embedding"))) for b in left if b.num_rows]
        for batch in right if members else ():
            for at in range(0, batch.num_rows, QUERIES_AT_ONCE):
                own = batch.slice(at, QUERIES_AT_ONCE)
                yield best(members, np.array(own.column("vec_id")), _unit(_matrix(own.column("embedding"))))

    def best(members: list, query_ids: np.ndarray, asked: np.ndarray) -> pa.RecordBatch:
        ids = np.zeros((len(query_ids), 0), np.int64)
        scores = np.zeros((len(query_ids), 0))
        for own, vectors in members:
            near = asked @ _unit(vectors).T
            near[query_ids[:, None] == own] = -np.inf
            ids = np.hstack([ids, np.broadcast_to(own, near.shape)])
            scores = np.hstack([scores, near])
            # rounding may part equal vectors: they tie at 12 digits
            order = np.lexsort((ids, -scores.round(12)))[:, :k]
            ids, scores = (np.take_along_axis(x, order, 1) for x in (ids, scores))
        kept = scores > -np.inf
        return pa.RecordBatch.from_arrays(
            [pa.array(np.broadcast_to(query_ids[:, None], ids.shape)[kept]), pa.array(ids[kept]), pa.array(scores[kept])],
            ["query_id", "vec_id", "score"],
        )

    found = (
        stored.groupBy("part", "block", "ask")
        .cogroup(asked.groupBy("part", "block", "ask"))
        .applyInArrow(_with_tables(search), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.round("score", 12).desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _with_tables(search):
    """Adapt a search over batches to cogroups, which come as tables."""

    def run(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        found = list(search(key, left.combine_chunks().to_batches(4096), right.combine_chunks().to_batches()))
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        return pa.Table.from_batches(found, schema)

    return run


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth one, to sample how well a corpus clusters."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
