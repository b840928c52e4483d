"""Exact similarity join of documents as sets of word shingles, by partitioned universes.

Two sets with a Jaccard similarity of at least p differ in a bounded number of
shingles. The hash range is cut into more segments than that bound, so two
such sets agree on whole segments, and they meet when their segments are
indexed. How many segments there are depends on a band of set sizes. Segments
are parts of a hash range, so all cost the same and each is allotted exact
agreement. Where two sets could agree on empty segments alone, both have many of
these; such a set also indexes its segments less any one shingle, and its
smallest shingles, of which two similar sets always share one.

Copies are joined first. Of the sets that share a segment, all are checked
against one; only pairs that this leaves in different groups are checked
further. Most pairs share a common passage and no more; short profiles of the
sets tell these, so that only the texts of likely pairs travel. Every link is
verified on the texts.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import texts
from barlake.llm.components import label_components
from barlake.session import new_workspace

#: Sizes in a band differ by up to this factor.
BAND = 1.2
#: Lists of document ids up to this length are broadcast; longer ones are shuffled.
BROADCAST_IDS = 1_000_000
INDEXED = "doc_id long, n_shingles long, same binary, sketch array<long>, profile binary"
#: Keys compared in one task, about: there are seldom more than shingles.
BUCKET_KEYS = 2_000_000
#: 64-bit words of a sketch: the parities of a set's shingles by bucket.
SKETCH = 8
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_RANDOM = np.random.default_rng(11)
BYTE_CODES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(2)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, b, np.uint64)])) for b in (BASE, INVERSE))


def word_hashes(data: bytes) -> np.ndarray:
    """A hash of each white-space separated word, wherever it stands."""
    x = np.frombuffer(data.lower() + b" ", np.uint8)
    blank = WHITE_SPACE[x]
    up, down = powers(max(1 << 14, 1 << len(x).bit_length()))
    total = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_CODES[x] * up[: len(x)])])
    edge = np.diff(np.concatenate([[True], blank]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    return mix((total[ends] - total[starts]) * down[starts])


def shingles(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``words`` words; a shorter text is one run."""
    parts = [word_hashes(p) for p in texts.pieces((text or "").encode())]
    h = np.concatenate(parts)
    if not len(h):
        return h
    n = min(words, len(h))
    out = np.full(len(h) - n + 1, np.uint64(n))
    for k in range(n):
        out = mix(out * BASE + h[k : len(h) - n + 1 + k])
    return np.unique(out)


@lru_cache(None)
def band(k: int, percent: int) -> tuple[int, int, int]:
    """Largest size of a band, its number of segments, and the empty ones a set may have."""
    low, high = math.ceil(BAND**k), math.ceil(BAND ** (k + 1)) - 1
    apart = high * (100 - percent) // percent
    spare = 1 + math.ceil(2 * (apart + 1) * math.exp(-low / (apart + 1)))
    return high, apart + 1 + spare if apart else 0, spare


def index_keys(own: np.ndarray, percent: int) -> np.ndarray:
    """The segments of a set, for each band in which it can have a partner of at least its own similarity."""
    out = [np.zeros(0, np.uint64)]
    k = int(math.log(max(len(own), 1), BAND)) + 2
    sparse = False
    while k >= 0 and 100 * band(k, percent)[0] >= percent * len(own):
        high, segments, spare = band(k, percent)
        if segments and BAND**k <= len(own):
            place = ((own >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
            starts = np.flatnonzero(np.diff(place, prepend=np.uint64(segments)))
            value = mix(own)
            sums = np.add.reduceat(value, starts)
            name = mix(place + np.uint64(k << 40))
            out.append(mix(sums + name[starts]))
            if segments - len(starts) > spare:
                size = np.diff(np.append(starts, len(own)))
                less = mix(np.repeat(sums, size) - value + name)
                out.append(less[np.repeat(size, size) > 1])
                sparse = True
        k -= 1
    if sparse:  # two similar sets miss at most so many of each other's shingles
        out.append(mix(own[: len(own) * (100 - percent) // 100 + 1] + BASE))
    return np.unique(np.concatenate(out))


def parities(own: np.ndarray, size: int = 64 * SKETCH) -> np.ndarray:
    """Two sets differ in at least as many shingles as their parities differ in bits."""
    buckets = (own & np.uint64(size - 1)).astype(np.int64)
    return np.packbits((np.bincount(buckets, minlength=size) & 1).astype(np.uint8))


def profile(own: np.ndarray) -> bytes:
    """Parities in one to two bits a shingle, which tell long sets apart too."""
    return parities(own, max(64, 1 << len(own).bit_length())).tobytes()


def least_difference(one: bytes, other: bytes) -> int:
    """A lower bound of the number of shingles that only one of two sets has, by their profiles."""
    x, y = np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)
    size = min(len(x), len(y))
    x, y = (np.bitwise_xor.reduce(v.reshape(-1, size), axis=0) for v in (x, y))
    return int(np.bitwise_count(x ^ y).sum())


def planes(numbers: np.ndarray) -> bytes:
    """Whole numbers as all their lowest bytes, then all second ones and so on: small ones compress to little."""
    return numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def index_documents(docs: DataFrame, words: int) -> DataFrame:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch):
                sets = [shingles(x, words) for x in part.column("text").to_pylist()]
                same = [hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(same, pa.binary()),
                     pa.array([parities(s).view(np.int64) for s in sets], pa.list_(pa.int64())), pa.array(map(profile, sets), pa.binary())],
                    ["doc_id", "n_shingles", "same", "sketch", "profile"],
                )

    return docs.mapInArrow(index, INDEXED)


def shared_keys(docs: DataFrame, n_shingles: int, words: int, percent: int) -> DataFrame:
    """``key``, ``doc_id`` and ``a`` (the key's smallest ``doc_id``) where a key has several documents.

    Most keys have one. They travel as packed arrays, 6 bytes each and one or
    two for the document, in buckets of bounded size, and end there. Cut to 48
    bits, keys rarely meet by chance; links are verified anyway.
    """
    buckets = 1 + n_shingles // BUCKET_KEYS

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch, 1 << 22):
                own = [index_keys(shingles(x.as_py(), words), percent) for x in part.column("text")]
                keys = np.concatenate(own)
                ids = np.repeat(np.asarray(part.column("doc_id")), [len(x) for x in own])
                bucket = ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                keys, ids, bucket = keys[order], ids[order], bucket[order]
                edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)).tolist()
                rows = []
                for a, b in pairwise(edges):
                    first = np.flatnonzero(np.diff(ids[a:b], prepend=~ids[a]))
                    high = (keys[a:b] >> np.uint64(48)).astype("u2")
                    rows.append((int(bucket[a]), planes(np.diff(ids[a:b][first], prepend=0)), planes(np.diff(np.append(first, b - a))),
                                 keys[a:b].astype("u4").tobytes() + high.tobytes()))
                columns = zip(*rows) if rows else ([],) * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int32(), *[pa.binary()] * 3))], ["bucket", "ids", "sizes", "keys"]
                )

    def meet(table: pa.Table) -> pa.Table:
        ids, keys = [], []
        for own, sizes, data in zip(*(table.column(c).to_pylist() for c in ("ids", "sizes", "keys"))):
            ids.append(np.repeat(np.cumsum(from_planes(own)), from_planes(sizes)))
            n = len(ids[-1])
            keys.append(np.frombuffer(data, "u4", n).astype(np.int64) | np.frombuffer(data, "u2", n, 4 * n).astype(np.int64) << 32)
        ids, keys = np.concatenate(ids), np.concatenate(keys)
        order = np.argsort(keys, kind="stable")
        ids, keys = ids[order], keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        size = np.diff(np.append(first, len(keys)))
        least = np.repeat(np.minimum.reduceat(ids, first), size)
        several = np.repeat(np.maximum.reduceat(ids, first), size) > least
        key = keys[several] << 15 | table.column("bucket")[0].as_py() % (1 << 15)
        return pa.table([key, ids[several], least[several]], ["key", "doc_id", "a"])

    packed = docs.mapInArrow(pack, "bucket int, ids binary, sizes binary, keys binary")
    return packed.groupBy("bucket").applyInArrow(meet, "key long, doc_id long, a long")


def short_or_shuffled(frame: DataFrame) -> DataFrame:
    """A list of ids to join with: broadcast while it is short."""
    return F.broadcast(frame) if frame.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS else frame


def likely(pairs: DataFrame, indexed: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` but for those whose profiles rule out that their sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("size_a", "size_b", "profile_a", "profile_b"))
            kept = [
                max(abs(m - n), least_difference(x, y)) * (100 + percent) <= (m + n) * (100 - percent) for m, n, x, y in zip(*columns)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    one, other = (indexed.select(F.col("doc_id").alias(i), F.col("n_shingles").alias(f"size_{i}"), F.col("profile").alias(f"profile_{i}")) for i in "ab")
    return pairs.join(other, "b").join(one, "a").mapInArrow(compare, "a long, b long")


def verified(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose shingle sets are similar enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, one = None, None
        for batch in batches:
            for part in texts.slices(batch):
                kept = []
                for a, x, y in zip(*(part.column(c).to_pylist() for c in ("a", "text_a", "text_b"))):
                    if a != last:
                        last, one = a, shingles(x, words)
                    other = shingles(y, words)
                    common = len(np.intersect1d(one, other, assume_unique=True))
                    kept.append(100 * common >= percent * (len(one) + len(other) - common))
                yield part.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    docs = docs.join(short_or_shuffled(involved), "doc_id", "left_semi")
    one = docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    other = docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(other, "b").join(one, "a").select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")


def similar_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Two documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent``; ``component_id`` is the
    smallest ``doc_id`` that links lead to. Words are parted by white space,
    with A-Z lowered. Needs ``doc_id`` (unique) and ``text``; other columns are
    ignored. Null and blank texts have no shingles and are linked with nothing.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "set-join")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    indexed = stored(index_documents(docs, words), "indexed")
    groups = indexed.where("same is not null").groupBy("same").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    groups = stored(groups.where("n > 1").select("same", "first"), "copied")
    member = indexed.select("doc_id", "n_shingles", "same").join(short_or_shuffled(groups), "same", "left")
    member = member.select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first"))
    copies = member.where("doc_id > first").select("doc_id")
    single = docs.join(short_or_shuffled(copies), "doc_id", "left_anti").where("doc_id is not null")
    n_shingles = indexed.agg(F.sum("n_shingles")).first()[0] or 0
    shared = stored(shared_keys(single, n_shingles, words, percent), "shared")
    pairs = shared.where("doc_id > a").select("a", F.col("doc_id").alias("b")).distinct()
    links = stored(verified(stored(likely(pairs, indexed, percent), "pairs"), docs, words, percent), "links")
    labels = label_components(links, f"{folder}/first")

    # what shares a segment but is in different groups so far
    grouped = shared.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    parted = grouped.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    sketches = indexed.select("doc_id", "n_shingles", "sketch")
    parted = stored(grouped.join(parted.select("key"), "key").join(sketches, "doc_id"), "parted")
    left, right = (parted.select("key", *(F.col(c).alias(f"{c}_{i}") for c in parted.columns if c != "key")) for i in "ab")
    bits = " + ".join(f"bit_count(sketch_a[{k}] ^ sketch_b[{k}])" for k in range(SKETCH))
    near = f"({bits}) * {100 + percent} <= (n_shingles_a + n_shingles_b) * {100 - percent}"
    met = left.join(right, (left.key == right.key) & F.expr(f"doc_id_a < doc_id_b and component_a != component_b and {near}"))
    further = met.select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct()
    further = further.join(pairs, ["a", "b"], "left_anti")
    more = stored(verified(stored(likely(further, indexed, percent), "further_pairs"), docs, words, percent), "further")
    labels = label_components(links.unionByName(more), f"{folder}/second") if more.take(1) else labels

    found = member.join(short_or_shuffled(labels.withColumnRenamed("node", "first")), "first", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_components(texts.documents(spark, source_dir), words=3, percent=90)
