"""Removal of byte strings that occur more than once in a corpus.

Every string of ``length`` bytes belongs to the anchor it contains: the start
of the 32 bytes with the smallest hash in it. Equal strings have equal
anchors, so a string can recur only where its anchor does. All strings of an
anchor together are its stretch. Equal stretches recur as a whole; those of a
recurring anchor that differ are collected, and a suffix array over them tells
which of their parts recur. Where an anchor has too many different stretches for
one task, hashes of their parts are compared instead.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import texts
from barlake.llm.set_join import BASE, BYTE_CODES, mix, powers, short_or_shuffled
from barlake.llm.suffix_array import suffix_array
from barlake.session import new_workspace

LENGTH, GRAM = 200, 32
#: Strings looked at together; a position within must fit 16 bits.
BLOCK = 50_000
#: Different stretches of one anchor that a suffix array is built over; it takes a few MB.
MOST_STRETCHES = 1000
ANCHORS = "doc_id long, at long, size int, anchor long, inner int, stretch long"


def stretches(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """For each anchor: start and size of its stretch, hash of the anchor, its place within, hash of the stretch."""
    found = [_block(data[k : k + BLOCK + length - 1], k, length) for k in range(0, max(1, len(data) - length + 1), BLOCK)]
    return tuple(np.concatenate(x) for x in zip(*found))


def _block(data: bytes, offset: int, length: int) -> tuple[np.ndarray, ...]:
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    codes = BYTE_CODES[np.frombuffer(data, np.uint8)]
    h, size, factor = codes, 1, np.array([BASE])
    while size < GRAM:
        h = h[:-size] * factor + h[size:]
        factor, size = factor * factor, 2 * size
    h = mix(h)
    low = (h & np.uint64(0xFFFFFFFFFFFF0000)) | np.arange(len(h), dtype=np.uint64)
    width, size = length - GRAM + 1, 1
    while 2 * size <= width:
        low, size = np.minimum(low[:-size], low[size:]), 2 * size
    if width > size:
        low = np.minimum(low[: len(low) - (width - size)], low[width - size :])
    anchor = (low & np.uint64(0xFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:], len(anchor)) - 1
    anchor = anchor[first]
    up, down = powers(1 << 17)
    total = np.concatenate([[np.uint64(0)], np.cumsum(codes * up[: len(codes)])])
    inner = anchor - first
    whole = mix((total[last + length] - total[first]) * down[first] + mix(inner.astype(np.uint64)))
    return first + offset, last - first + length, h[anchor].view(np.int64), inner, whole.view(np.int64)


def recurring_parts(items: list[tuple[int, bytes]], length: int = LENGTH) -> list[list[tuple[int, int]]]:
    """Which parts of different stretches of one anchor recur in another: (start, end) lists.

    ``items`` are (place of the anchor, bytes). They are laid out with their
    anchors in one column, so equal strings begin in the same column.
    """
    right = _reach([x[a:] for a, x in items])
    left = _reach([x[:a][::-1] for a, x in items])
    kept = [k for k in range(len(items)) if left[k] + right[k] >= length]
    out: list[list[tuple[int, int]]] = [[] for _ in items]
    if len(kept) < 2:
        return out
    most = max(left[k] for k in kept)
    width = most + max(right[k] for k in kept)
    table = np.full((len(kept), width), -1, np.int16)
    for row, k in zip(table, kept):
        a, x = items[k]
        row[most - left[k] : most + right[k]] = np.frombuffer(x[a - left[k] : a + right[k]], np.uint8)
    # neighbouring columns that hold one value each, for the same items, become one symbol
    there = table >= 0
    plain = ((table == table.max(0)) | ~there).all(0)
    joined = np.append(False, plain[1:] & plain[:-1] & (there[:, 1:] == there[:, :-1]).all(0))
    starts = np.flatnonzero(~joined)
    ends = np.append(starts[1:], width)
    text, spots = [], []
    for row, k in enumerate(kept):
        for c in np.flatnonzero(there[row, starts]).tolist():
            text.append((c + 1) * 256 + int(table[row, starts[c]]) + len(kept))
            spots.append((k, c))
        text.append(row)  # ends the item, unlike any other symbol
        spots.append((k, -1))
    order = suffix_array(text)
    for x, y in zip(order, order[1:]):
        size, i, j = 0, x, y
        while spots[i][1] >= 0 and text[i] == text[j]:
            c = spots[i][1]
            size, i, j = size + int(ends[c] - starts[c]), i + 1, j + 1
        if size >= length:
            for k, c in (spots[x], spots[y]):
                start = int(starts[c]) - most + items[k][0]
                out[k].append((start, start + size))
    return out


def _reach(parts: list[bytes]) -> list[int]:
    """How far each part agrees with any other from its start."""
    order = sorted(range(len(parts)), key=parts.__getitem__)
    reach = [0] * len(parts)
    for a, b in zip(order, order[1:]):
        x, y = parts[a], parts[b]
        n = min(len(x), len(y))
        if x[:n] != y[:n]:
            n = int(np.argmax(np.frombuffer(x, np.uint8, n) != np.frombuffer(y, np.uint8, n)))
        reach[a], reach[b] = max(reach[a], n), max(reach[b], n)
    return reach


def find_anchors(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch):
                ids, found = part.column("doc_id").to_pylist(), []
                for text in part.column("text").to_pylist():
                    found.append(stretches((text or "").encode(), length))
                at, size, anchor, inner, whole = (np.concatenate(x) for x in zip(*found))
                ids = np.repeat(np.array(ids, np.int64), [len(x[0]) for x in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(at), pa.array(size.astype("i4")), pa.array(anchor),
                     pa.array(inner.astype("i4")), pa.array(whole)],
                    ["doc_id", "at", "size", "anchor", "inner", "stretch"],
                )

    return docs.where("doc_id is not null").mapInArrow(find, ANCHORS)


def find_parts(stretch_texts: DataFrame, length: int) -> DataFrame:
    """Recurring parts (``doc_id``, ``start``, ``end``) of stretches that lie sorted by anchor."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple[int, int, int]] = []

        def flush() -> pa.RecordBatch:
            columns = [pa.array(x, pa.int64()) for x in (zip(*out) if out else ([], [], []))]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "end"])

        for _, own in groupby(rows(batches), key=lambda r: r[0]):
            own = list(own)
            for (_, doc, at, _, _), parts in zip(own, recurring_parts([(r[3], r[4]) for r in own], length)):
                out.extend((doc, at + a, at + b) for a, b in parts)
            if len(out) > 50_000:
                yield flush()
        yield flush()

    return stretch_texts.mapInArrow(find, "doc_id long, start long, end long")


def recurring_ranges(stretches: DataFrame, length: int, folder: str) -> DataFrame:
    """Recurring parts (``doc_id``, ``start``, ``end``) of different stretches of anchors that have very many.

    A string is known by how many bytes it has before its anchor. These numbers
    are dealt into blocks. Where the bytes that all strings of a block share
    are found once, none recurs; where all bytes of a block are found again, all
    do. Only the strings of blocks in between, at the ends of a shared passage,
    are counted one by one. Every step groups small rows by hashes, so one
    anchor's stretches may lie in many tasks.

    At least half of what a string has besides its anchor lies on one side of it,
    so strings whose longer side isn't found again are left out before that.
    """
    spark = stretches.sparkSession
    width = length - GRAM + 1
    step = math.isqrt(width - 1) + 1
    stretches.write.parquet(f"{folder}/stretches")
    stretches = spark.read.parquet(f"{folder}/stretches")
    ranges = _with_found_sides(stretches, length, folder)
    blocks = ranges.withColumn("block", F.explode(F.expr(f"sequence(least div {step}, most div {step})")))
    blocks = blocks.withColumn("low", F.col("block") * step).withColumn("high", F.least(F.col("low") + step - 1, F.lit(width - 1)))
    whole = "least <= low and high <= most"
    blocks = blocks.select(
        "doc_id", "at", "inner", "anchor", "block", "low", "high",
        F.expr(f"xxhash64(substring(data, int(inner - low + 1), int({length} - high + low)))").alias("core"),
        F.expr(f"if({whole}, xxhash64(substring(data, int(inner - high + 1), int({length} + high - low))), xxhash64(doc_id, at))").alias("own"),
    )
    key = ["anchor", "block", "own"]
    one = blocks.groupBy(*key, "core").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "at")).alias("one"))
    one.write.parquet(f"{folder}/blocks")
    one = spark.read.parquet(f"{folder}/blocks")
    equal = blocks.join(short_or_shuffled(one.where("n > 1").select(key)), key, "left_semi").select("doc_id", "at", "inner", "low", "high")

    mixed = one.groupBy("anchor", "block", "core").count().where("count > 1").drop("count")
    mixed = one.join(short_or_shuffled(mixed), ["anchor", "block", "core"], "left_semi").select("one.*", "block", "n")
    strings = ranges.join(mixed, ["doc_id", "at"]).withColumn("low", F.explode(F.expr(
        f"sequence(greatest(least, block * {step}), least(most, (block + 1) * {step} - 1))"
    )))
    strings = strings.select(
        "doc_id", "at", "inner", "anchor", "low", "n", F.expr(f"xxhash64(substring(data, int(inner - low + 1), {length}))").alias("string")
    )
    key = ["anchor", "low", "string"]
    strings.groupBy(key).agg(F.sum("n").alias("n")).where("n > 1").select(key).write.parquet(f"{folder}/strings")
    again = short_or_shuffled(spark.read.parquet(f"{folder}/strings"))
    single = strings.where("n = 1").join(again, key, "left_semi").select("doc_id", "at", "inner", "low", F.col("low").alias("high"))
    # all strings of a stretch contain its anchor, so those that recur cover one part without gaps
    return equal.unionByName(single).groupBy("doc_id", "at").agg(
        F.min(F.expr("at + inner - high")).alias("start"), F.max(F.expr(f"at + inner - low + {length}")).alias("end")
    ).drop("at")


def _with_found_sides(stretches: DataFrame, length: int, folder: str) -> DataFrame:
    """``stretches`` with the ``least`` and ``most`` bytes that strings which may recur have before their anchor."""
    half = (length - GRAM) // 2
    least, most = f"(inner + {length} - octet_length(data))", "inner"
    sides = stretches.withColumns({
        "left": F.expr(f"if({most} >= {half}, xxhash64('left', substring(data, inner - {half} + 1, {half + GRAM})), null)"),
        "right": F.expr(f"if({least} < {half}, xxhash64('right', substring(data, inner + 1, {length - half + 1})), null)"),
    })
    found = sides.select("anchor", F.explode(F.array("left", "right")).alias("side")).where("side is not null")
    found = found.groupBy("anchor", "side").count().where("count > 1").drop("count")
    found.write.parquet(f"{folder}/sides")
    found = short_or_shuffled(stretches.sparkSession.read.parquet(f"{folder}/sides"))
    for side in ("left", "right"):
        own = found.select("anchor", F.col("side").alias(side), F.lit(True).alias(f"{side}_found"))
        sides = sides.join(own, ["anchor", side], "left")
    return sides.withColumns({
        "least": F.expr(f"if(right_found, {least}, greatest({least}, {half}))"),
        "most": F.expr(f"if(left_found, {most}, least({most}, {half - 1}))"),
    }).where("least <= most").select(*stretches.columns, "least", "most")


def remove_repeats(docs: DataFrame, length: int = LENGTH, with_text: bool = False) -> DataFrame:
    """What is left of every row of ``docs`` without the strings that recur.

    Removes each byte covered by a string of ``length`` UTF-8 bytes that also
    starts elsewhere, in the same document or another. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``, and with
    ``with_text`` the remaining bytes as ``kept``, which may begin or end
    within a character. Needs ``doc_id`` (unique) and ``text``; other columns
    are ignored. Null texts count as empty.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "suffix-dedup")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    anchors = find_anchors(docs, length)
    recurring = anchors.groupBy("anchor").agg(
        F.count("*").alias("n"), F.min("stretch").alias("x"), F.max("stretch").alias("y")
    )
    recurring = recurring.where("n > 1").select("anchor", (F.col("x") != F.col("y")).alias("mixed"))
    shared = stored(anchors.join(recurring, "anchor"), "shared")

    # one of each different stretch goes to the suffix arrays, and equal ones recur as a whole
    one = F.min(F.struct("doc_id", "at", "size", "inner")).alias("one")
    different = stored(shared.where("mixed").groupBy("anchor", "stretch").agg(F.count("*").alias("n"), one), "different")
    crowded = different.groupBy("anchor").count().where(F.col("count") > MOST_STRETCHES).select("anchor")
    crowded = stored(crowded, "crowded")

    def wanted(stretches: DataFrame) -> DataFrame:
        listed = F.collect_list(F.struct("anchor", "at", "size", "inner")).alias("wanted")
        return docs.join(stretches.select("one.*", "anchor").groupBy("doc_id").agg(listed), "doc_id")

    cut = _cut_out(wanted(different.join(short_or_shuffled(crowded), "anchor", "left_anti")))
    parts = find_parts(cut.repartition("anchor").sortWithinPartitions("anchor"), length)
    if not crowded.isEmpty():
        many = different.join(short_or_shuffled(crowded), "anchor", "left_semi")
        parts = parts.unionByName(recurring_ranges(_cut_out(wanted(many)), length, f"{folder}/ranges"))
    equal = different.where("n > 1").select("anchor", "stretch")
    whole = shared.where("not mixed").select("doc_id", "at", "size").unionByName(
        shared.where("mixed").join(equal, ["anchor", "stretch"], "left_semi").select("doc_id", "at", "size")
    )
    spans = whole.select("doc_id", F.col("at").alias("start"), (F.col("at") + F.col("size")).alias("end")).unionByName(parts)
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return _without(docs.join(spans.hint("shuffle_hash"), "doc_id", "left"), with_text)


def _cut_out(docs: DataFrame) -> DataFrame:
    """The bytes of the ``wanted`` stretches of each document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch):
                out = []
                for doc, text, wanted in zip(*(c.to_pylist() for c in part.columns)):
                    data = text.encode()
                    out += [(w["anchor"], doc, w["at"], w["inner"], data[w["at"] : w["at"] + w["size"]]) for w in wanted]
                columns = [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "doc_id", "at", "inner", "data"])

    return docs.select("doc_id", "text", "wanted").mapInArrow(cut, "anchor long, doc_id long, at long, inner int, data binary")


def _without(docs: DataFrame, with_text: bool) -> DataFrame:
    """Documents less their ``spans``, which may overlap."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch):
                out = []
                for doc, text, spans in zip(*(c.to_pylist() for c in part.columns)):
                    data, kept, at, runs = (text or "").encode(), [], 0, 0
                    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                        if start > at or not runs:
                            kept.append(data[at:start])
                            runs += 1
                        at = max(at, end)
                    left = b"".join([*kept, data[at:]])
                    out.append((doc, len(data), len(data) - len(left), runs, hashlib.sha256(left).hexdigest(), left))
                columns = dict(zip(["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"], zip(*out)))
                if not with_text:
                    del columns["kept"]
                yield pa.RecordBatch.from_pydict(columns, schema=arrow)

    fields = [(c, pa.int64()) for c in ("doc_id", "n_bytes", "n_removed", "n_spans")] + [("kept_sha256", pa.string())]
    arrow = pa.schema(fields + [("kept", pa.binary())] * with_text)
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return docs.select("doc_id", "text", "spans").mapInArrow(remove, schema + ", kept binary" * with_text)


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the 200-byte strings that occur elsewhere too."""
    return remove_repeats(texts.documents(spark, source_dir))
