"""Phrases whose words stand together more often than their parts would lead one to expect.

Every run of words gets a fingerprint from prefix polynomials over its words,
and only fingerprints are counted, each with the smallest id of a document
that holds it. Longer runs are counted only where all parts that are one word
shorter may be frequent. The frequent ones are then read from those documents.
A second, independent number for each run tells whether two phrases share a
fingerprint; such phrases are counted again by their text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm import texts
from barlake.llm.set_join import BYTE_CODES, mix, powers
from barlake.session import new_workspace

#: Bytes of text whose runs of words are counted before they are shuffled.
CHUNK_BYTES = 1 << 20
#: Bits of the table that marks frequent fingerprints. Where it fills up, more rare runs are counted than need be.
MARKS = 1 << 26
#: Languages of documents that name none.
UNKNOWN = "und"
#: What bytes are: 0 within words, 1 between words, 2 between pieces.
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = 1
KINDS[list(b".,;:!?\n\v\f\r")] = 2
PIECE_END = re.compile(rb"[.,;:!?\n-\r]")
_OTHER_CODES = np.random.default_rng(12).integers(1, 1 << 40, 256, dtype=np.uint64)
GRAMS = "gram long, n long, proof long, doc_id long"
PHRASES = "gram long, proof long, lang string, phrase string, n long"


def cut_pieces(data: bytes, size: int = CHUNK_BYTES) -> Iterator[bytes]:
    """Cut long data behind the end of a piece; data without such an end stays whole."""
    at = 0
    while len(data) - at > size and (end := PIECE_END.search(data, at + size)):
        yield data[at : end.end()]
        at = end.end()
    yield data[at:]


def word_runs(
    data: bytes, names: np.ndarray, sizes: Sequence[int], bits: int = 64, marks: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """All runs of words within the pieces of ``data`` whose number is one of ``sizes``.

    Returns a fingerprint and a second number for each run, the first and last
    byte of its words, and its number of words. The run of no words stands at
    every word, so its count is that of all words. ``names`` has a number for
    each byte, which is mixed into the fingerprints. With ``marks``, only runs
    whose parts of one word less are both marked.
    """
    x = np.frombuffer(data.lower() + b"\n", np.uint8)
    kinds = KINDS[x]
    edge = np.diff(np.concatenate([[True], kinds > 0]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    piece = np.cumsum(kinds == 2)[starts]
    up, down = powers(1 << len(x).bit_length())
    total = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_CODES[x] * up[: len(x)])])
    words = mix((total[ends] - total[starts]) * down[starts])
    other = np.concatenate([[np.uint64(0)], np.cumsum(_OTHER_CODES[x] * down[: len(x)])])
    other = mix((other[ends] - other[starts]) * up[starts])
    other = np.concatenate([[np.uint64(0)], np.cumsum(other * down[: len(words)])])
    total = np.concatenate([[np.uint64(0)], np.cumsum(words * up[: len(words)])])
    name = names[starts]

    def grams(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        own = mix(name[at] + np.uint64(size))
        return mix((total[at + size] - total[at]) * down[at] + own), own

    found = []
    for size in sizes:
        at = np.arange(len(words) - max(size, 1) + 1)
        if marks is not None:
            part = grams(np.arange(max(0, len(words) - size + 2)), size - 1)[0] >> np.uint64(64 - bits)
            may = marked(marks, part)
            at = at[may[:-1] & may[1:]]
        at = at[piece[at] == piece[at + max(size, 1) - 1]]
        gram, own = grams(at, size)
        proof = mix((other[at + size] - other[at]) * up[at] + mix(own)) >> np.uint64(32)
        found.append((gram >> np.uint64(64 - bits), proof, starts[at], ends[at + max(size, 1) - 1], at * 0 + size))
    return tuple(np.concatenate(c) for c in zip(*found))


def marked(marks: np.ndarray, grams: np.ndarray) -> np.ndarray:
    return (marks[grams % np.uint64(MARKS) >> np.uint64(6)] >> (grams & np.uint64(63)) & np.uint64(1)).astype(bool)


def mark(counted: DataFrame) -> np.ndarray:
    """A table of ``MARKS`` bits with those of all ``gram`` values set. Its size is fixed, so it fits the driver."""
    word = F.shiftright(F.pmod("gram", F.lit(MARKS)), 6).alias("word")
    bit = F.expr("bit_or(shiftleft(1L, cast(gram & 63 as int)))").alias("bits")
    rows = counted.groupBy(word).agg(bit).toArrow()
    marks = np.zeros(MARKS // 64, np.int64)
    marks[np.array(rows.column("word"))] = np.array(rows.column("bits"))
    return marks.view(np.uint64)


@lru_cache(1000)
def _number(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _names(lang: list[str], sizes: list[int]) -> np.ndarray:
    """A number for the language of each byte."""
    return np.repeat(np.array(list(map(_number, lang)), np.uint64), sizes)


def count_runs(
    docs: DataFrame, sizes: Sequence[int], bits: int, marks: np.ndarray | None = None, alone: bool = False
) -> DataFrame:
    """Fingerprints of runs of words with their number, some documents at a time, or each ``alone``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch, 0 if alone else CHUNK_BYTES):
                lang, ids = part.column("lang").to_pylist(), part.column("doc_id")
                rows = [(x or "").encode() + b"\n" for x in part.column("text").to_pylist()]
                if part.num_rows == 1:
                    chunks = [(p, _names(lang, [len(p) + 1]), np.array([0])) for p in cut_pieces(rows[0])]
                else:
                    lengths = list(map(len, rows))
                    lengths[-1] += 1
                    chunks = [(b"".join(rows), _names(lang, lengths), np.cumsum([0, *lengths[:-1]]))]
                for data, names, bounds in chunks:
                    gram, proof, start, _, _ = word_runs(data, names, sizes, bits, marks)
                    order = np.argsort(gram, kind="stable")
                    gram, proof = gram[order], proof[order]
                    new = np.ones(len(gram), bool)
                    new[1:] = (gram[1:] != gram[:-1]) | (proof[1:] != proof[:-1])
                    first = np.flatnonzero(new)
                    doc = np.searchsorted(bounds, start[order[first]], "right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(gram[first].view(np.int64)), pa.array(np.diff(np.append(first, len(gram)))),
                         pa.array(proof[first].view(np.int64)), ids.take(pa.array(doc))],
                        ["gram", "n", "proof", "doc_id"],
                    )

    return docs.mapInArrow(count, GRAMS)


def read_phrases(docs: DataFrame, wanted: DataFrame, most: int, bits: int) -> DataFrame:
    """The phrases behind the ``gram`` values that ``wanted`` names for each ``doc_id``, and their number there."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch):
                out = []
                for text, lang, grams in zip(*(part.column(c).to_pylist() for c in ("text", "lang", "grams"))):
                    own = np.sort(np.array(grams, np.int64).view(np.uint64))
                    for data in cut_pieces((text or "").encode()):
                        gram, proof, start, end, size = word_runs(data, _names([lang], [len(data) + 1]), range(most + 1), bits)
                        at = np.flatnonzero(own[np.minimum(np.searchsorted(own, gram), len(own) - 1)] == gram)
                        _, first, n = np.unique(mix(gram[at] ^ mix(proof[at])), return_index=True, return_counts=True)
                        for k, times in zip(at[first].tolist(), n.tolist()):
                            words = data[start[k] : end[k]].lower().split() if size[k] else []
                            out.append((int(gram[k]), int(proof[k]), lang, b" ".join(words).decode(), times))
                yield _phrase_rows(out)

    lists = wanted.groupBy("doc_id").agg(F.collect_set("gram").alias("grams")).withColumnRenamed("doc_id", "own_id")
    return docs.join(lists, docs.doc_id.eqNullSafe(lists.own_id)).select("text", "lang", "grams").mapInArrow(read, PHRASES)


def _phrase_rows(rows: list[tuple]) -> pa.RecordBatch:
    gram, proof, lang, phrase, n = zip(*rows) if rows else ([],) * 5
    return pa.RecordBatch.from_arrays(
        [pa.array(np.array(gram, np.uint64).view(np.int64)), pa.array(proof, pa.int64()), pa.array(lang, pa.string()),
         pa.array(phrase, pa.string()), pa.array(n, pa.int64())],
        ["gram", "proof", "lang", "phrase", "n"],
    )


def frequent_phrases(docs: DataFrame, most: int, least: int, folder: str, bits: int = 64) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all phrases of up to ``most`` words that occur ``least`` times or more.

    The empty phrase has the number of all words of its language.
    """
    spark = docs.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counted, marks = None, None
    for sizes in [range(3), *([k] for k in range(3, most + 1))]:
        # few runs repeat within a task beyond those that a chunk has added up, so they are grouped after the shuffle alone
        own = count_runs(docs, sizes, bits, marks).repartition("gram").groupBy("gram").agg(
            F.sum("n").alias("n"), F.min("proof").alias("x"), F.max("proof").alias("y"), F.min("doc_id").alias("doc_id")
        )
        own = stored(own.where(F.col("n") >= least), f"counted-{sizes[-1]}")
        counted = counted.unionByName(own) if counted else own
        marks = mark(own) if sizes[-1] < most else None
    plain = counted.where("x = y")
    phrases = read_phrases(docs, plain, most, bits).select("gram", F.col("proof").alias("x"), "lang", "phrase").distinct()
    found = phrases.join(plain.select("gram", "x", "n"), ["gram", "x"]).select("lang", "phrase", "n")
    shared = counted.where("x != y").select("gram")
    if shared.take(1):
        places = count_runs(docs, range(most + 1), bits, alone=True).join(shared, "gram", "left_semi")
        again = read_phrases(docs, places, most, bits).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        found = found.unionByName(again.where(F.col("n") >= least))
    return stored(found, "phrases")


def mine_collocations(
    docs: DataFrame, most: int = 3, least: int = 10, absorbed: int = 50, top: int = 2000, bits: int = 64
) -> DataFrame:
    """The ``top`` collocations of each language of ``docs``, strongest first.

    A candidate is a phrase of 2 to ``most`` words within a piece of text (up
    to a mark or line end) that occurs ``a >= least`` times, A-Z lowered. It is
    cut into two parts where a^2 is smallest against the product of their
    counts ``l`` and ``r``; a million times that ratio is its ``score``. It is
    left out where a longer candidate around it has at least ``absorbed``
    percent of its occurrences. Returns ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (words of the language) and ``score``.

    Needs ``doc_id``, ``text`` and ``lang``; other columns are ignored. Null
    texts are empty, null languages count as ``und``, repeated rows count each.
    Ties go to the more frequent phrase, then in byte order. ``bits`` is the
    size of the fingerprints, which the result doesn't depend on.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"))
    phrases = frequent_phrases(docs, most, least, new_workspace(docs.sparkSession, "collocations"), bits)
    words = F.split("phrase", " ")
    several = phrases.where("instr(phrase, ' ') > 0").select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))

    cuts = several.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("first"),
        F.expr("array_join(slice(words, k + 1, size(words)), ' ')").alias("rest"),
    )
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    a, left, right = (f"cast({c} as decimal(19, 0))" for c in "alr")
    cuts = cuts.withColumn("score", F.expr(f"({a} * {a} * 1000000) div ({left} * {right})"))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = several.where("size(words) > 2").select("lang", "a", "words", F.explode(F.expr("sequence(2, size(words) - 1)")).alias("size"))
    inner = inner.select("lang", "a", F.explode(F.expr(
        "transform(sequence(1, size(words) - size + 1), i -> array_join(slice(words, i, size), ' '))"
    )).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(f"around is null or 100 * around < {absorbed} * a")

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = phrases.where("phrase = ''").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language of the documents."""
    return mine_collocations(texts.documents(spark, source_dir))
