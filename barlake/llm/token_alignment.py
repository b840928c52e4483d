"""Alignment of the tokens that two vocabularies make of one text, with corpus-wide counts.

Byte offsets where tokens of both vocabularies end cut a text into groups; a
token of one side is linked with the tokens of the other that share its group.
How many documents link two tokens is counted outside memory: every task packs
its documents' pairs into sorted, compressed runs, parted by the first side's
token. The runs of a part are merged through a heap, which counts each pair,
and what the counts add to each document is sent back to the run it came from.

Both vocabularies are certain to cut in front of a space behind another
character, so each distinct fragment between such cuts is aligned once.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm import texts
from barlake.llm.bpe_codec import byte_letters
from barlake.session import new_workspace

#: Characters of text aligned at once.
BATCH_CHARS = 1 << 18
#: Fragments encoded at once; the library's own records of them take far more memory than their ids.
ENCODED_AT_ONCE = 5000
#: Fragments a worker remembers before it starts anew.
REMEMBERED = 200_000
#: Pair-document records in a run, and the parts it is divided into.
RUN_RECORDS, PARTS = 1_000_000, 64
#: Compressed bytes of runs that one task merges.
TASK_BYTES = 32 << 20
#: A group with more links than this is paired by its distinct tokens.
WIDE = 4096
#: Bits of a token id, and of a document's place in its run.
ID_BITS, PLACE_BITS = 18, 24
PLACES = (1 << PLACE_BITS) - 1
SPACE = "▁"
CUT = re.compile(r"(?<=\S) (?=\s*\S)")
UNCERTAIN = re.compile(r"\s |\A | \Z")
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
ENCODED = "run long, part int, place long, records binary, doc_id long, " + "".join(f"{c} long, " for c in COUNTS) + "groups_sha256 string"


def cut_long(text: str, size: int = BATCH_CHARS) -> Iterator[str]:
    """Parts of a text that are aligned independently, each less the space in front of it."""
    at = 0
    while len(text) - at > size and (cut := CUT.search(text, at + size)):
        yield text[at : cut.start()]
        at = cut.end()
    yield text[at:]


def batched(parts: list[tuple[int, str]]) -> Iterator[list[tuple[int, str]]]:
    """Some parts at a time, with about ``BATCH_CHARS`` characters."""
    own, size = [], 0
    for part in parts:
        own.append(part)
        size += len(part[1])
        if size >= BATCH_CHARS:
            yield own
            own, size = [], 0
    if own:
        yield own


def fragments(text: str) -> list[str]:
    """What lies between certain cuts, each less the space in front of it."""
    if not UNCERTAIN.search(text):
        return text.split(" ")
    return CUT.split(text)


class Aligner:
    """Aligns fragments of text and remembers them."""

    def __init__(self, first: str, second: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        # a task has one core, and each further thread would keep memory of its own
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.first = Tokenizer.from_str(first)
        self.first.encode_special_tokens = True
        self.first.no_truncation()
        self.first.no_padding()
        self.second = sentencepiece.SentencePieceProcessor(model_proto=second)
        letters, spec = byte_letters(), json.loads(first)
        own = {i: bytes(letters[c] for c in t) for t, i in spec["model"]["vocab"].items() if all(c in letters for c in t)}
        n = self.second.get_piece_size()
        other = [self.second.id_to_piece(i) for i in range(n)]
        if any(SPACE in p.lstrip(SPACE) for p in other):
            raise ValueError("the second vocabulary has tokens across spaces, so no cut is certain")
        self.bytes = [
            [own.get(i, b"") for i in range(max(own) + 1)],
            [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(other)],
        ]
        self.sizes = [np.array(list(map(len, b))) for b in self.bytes]
        #: How an id is written: within its side of a group, and at the end of that side.
        self.names = [
            np.array([f"{i}{end}" for i in range(len(b)) for end in (",", last)], object) for b, last in zip(self.bytes, "|;")
        ]
        self.forget()

    def forget(self) -> None:
        """Start with no fragments: their rows, and by row their counts, groups and pairs."""
        self.rows: dict[str, int] = {}
        self.right, self.counts = np.zeros(0, bool), np.zeros((0, 4), np.int64)
        self.groups = np.zeros(0, object)
        self.starts = np.zeros(1, np.int64)
        self.codes = self.times = np.zeros(0, np.int64)

    def spelt(self, fragments: list[str], encoded: list[list[list[int]]]) -> np.ndarray:
        """Whether the tokens of both sides spell each fragment."""
        data = [b" " + x.encode() for x in fragments]
        right, whole = np.ones(len(data), bool), b"".join(data)
        for table, lists in zip(self.bytes, encoded):
            own = [b"".join(map(table.__getitem__, ids)) for ids in lists]
            if list(map(len, own)) != list(map(len, data)) or b"".join(own) != whole:
                right &= [x == y for x, y in zip(own, data)]
        return right

    def learn(self, new: list[str]) -> None:
        encoded: list[list[list[int]]] = [[], []]
        for at in range(0, len(new), ENCODED_AT_ONCE):
            own = new[at : at + ENCODED_AT_ONCE]
            encoded[0] += [e.ids for e in self.first.encode_batch_fast([" " + x for x in own], add_special_tokens=False)]
            encoded[1] += self.second.encode(own, num_threads=1)
        right = self.spelt(new, encoded)
        # those that aren't spelt have no tokens from here on
        if not right.all():
            encoded = [[ids if ok else [] for ids, ok in zip(lists, right)] for lists in encoded]
        self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
        ids, ends, n_tokens = [], [], []
        for side, lists in enumerate(encoded):
            n_tokens.append(np.array(list(map(len, lists))))
            ids.append(np.fromiter(chain.from_iterable(lists), np.int64, n_tokens[-1].sum()))
            ends.append(np.cumsum(self.sizes[side][ids[-1]]))
        common = np.intersect1d(*ends, assume_unique=True)
        group = [np.searchsorted(common, e) for e in ends]
        size = [np.bincount(g, minlength=len(common)) for g in group]
        links = size[0] * size[1]
        # groups and fragments end where the last of their tokens does
        done = np.searchsorted(common, np.append(0, ends[0])[np.cumsum(n_tokens[0])], "right")
        n_groups = np.diff(done, prepend=0)
        n_links = np.diff(np.append(0, np.cumsum(links))[done], prepend=0)
        names = [
            self.names[side][2 * ids[side] + (np.diff(group[side], append=len(common)) > 0)] for side in (0, 1)
        ]
        order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
        names = np.concatenate(names)[order].tolist()

        # every token of the first side with each of the second in its group
        starts = np.cumsum(size[1]) - size[1]
        narrow = links <= WIDE
        times = np.where(narrow[group[0]], size[1][group[0]], 0)
        left = np.repeat(np.arange(len(ids[0])), times)
        right_at = starts[group[0][left]] + np.arange(len(left)) - np.repeat(np.cumsum(times) - times, times)
        codes, of = ids[0][left] << ID_BITS | ids[1][right_at], group[0][left]
        weights = np.ones(len(codes), np.int64)
        for g in np.flatnonzero(~narrow):
            (x, nx), (y, ny) = (np.unique(i[k == g], return_counts=True) for i, k in zip(ids, group))
            codes = np.append(codes, (x[:, None] << ID_BITS | y).ravel())
            weights = np.append(weights, np.outer(nx, ny).ravel())
            of = np.append(of, np.full(len(x) * len(y), g))
        if not narrow.all():
            order = np.argsort(of, kind="stable")
            codes, weights, of = codes[order], weights[order], of[order]
        at = np.append(0, np.cumsum(n_tokens[0] + n_tokens[1])).tolist()
        groups = np.array(["".join(names[i:j])[:-1] for i, j in pairwise(at)], object)

        self.right = np.append(self.right, right)
        self.counts = np.concatenate([self.counts, np.stack([*n_tokens, n_groups, n_links], 1)])
        self.groups = np.append(self.groups, groups)
        self.starts = np.append(self.starts, self.starts[-1] + np.searchsorted(of, done))
        self.codes, self.times = np.append(self.codes, codes), np.append(self.times, weights)

    def align(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Whether each part is spelt by its tokens, its counts and groups; owner, code and number of all linked pairs."""
        cut = [fragments(x) for x in parts]
        distinct = dict.fromkeys(chain.from_iterable(cut))
        new = [x for x in distinct if x not in self.rows]
        if len(self.rows) + len(new) > REMEMBERED and self.rows:
            self.forget()
            new = list(distinct)
        if new:
            self.learn(new)
        size = np.array(list(map(len, cut)))
        rows = np.fromiter(map(self.rows.__getitem__, chain.from_iterable(cut)), np.int64, size.sum())
        first = np.cumsum(size) - size
        names = self.groups[rows].tolist()
        groups = [";".join(names[i : i + n]) for i, n in zip(first.tolist(), size.tolist())]
        starts, n_pairs = self.starts[rows], self.starts[rows + 1] - self.starts[rows]
        at = np.repeat(starts - (np.cumsum(n_pairs) - n_pairs), n_pairs) + np.arange(n_pairs.sum())
        owner = np.repeat(np.repeat(np.arange(len(cut)), size), n_pairs)
        right = np.logical_and.reduceat(self.right[rows], first)
        return right, np.add.reduceat(self.counts[rows], first), groups, owner, self.codes[at], self.times[at]


def reduced(key: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their weights."""
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    return key[first], np.add.reduceat(weight[order], first) if len(first) else weight[:0]


def packed(*columns: np.ndarray) -> bytes:
    sink = pa.BufferOutputStream()
    table = pa.table([pa.array(c) for c in columns], [str(k) for k in range(len(columns))])
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table, 1 << 16)
    return sink.getvalue().to_pybytes()


def unpacked(data: bytes) -> Iterator[list[np.ndarray]]:
    for batch in pa.ipc.open_stream(data):
        yield [np.asarray(c).astype(np.int64) for c in batch.columns]


def runs(batches: Iterator[pa.RecordBatch], first: str, second: bytes) -> Iterator[pa.RecordBatch]:
    """A row for every document, and the packed pair-document records of each run of documents."""
    aligner = Aligner(first, second)
    run = TaskContext.get().partitionId() << 32
    keys, weights, held, docs = [], [], 0, 0
    schema = pa.schema(
        [("run", pa.int64()), ("part", pa.int32()), ("place", pa.int64()), ("records", pa.binary()), ("doc_id", pa.int64())]
        + [(c, pa.int64()) for c in COUNTS] + [("groups_sha256", pa.string())]
    )

    def finished() -> pa.RecordBatch:
        key, weight = reduced(np.concatenate(keys), np.concatenate(weights))
        part = (key >> PLACE_BITS + ID_BITS) % PARTS
        rows = []
        for p in np.unique(part).tolist():
            own = key[part == p]
            data = packed(own >> PLACE_BITS, (own & PLACES).astype("u4"), weight[part == p].astype("u4"))
            rows.append({"run": run, "part": p, "records": data})
        return pa.RecordBatch.from_pylist(rows, schema)

    for batch in batches:
        for part in texts.slices(batch):
            ids, whole = part.column("doc_id").to_pylist(), part.column("text").to_pylist()
            parts = [(k, p) for k, x in enumerate(whole) if x for p in cut_long(x)]
            counts, digests, bad = np.zeros((len(ids), 4), np.int64), {}, set()
            found: list[tuple] = []
            for own in batched(parts):
                right, sums, groups, owner, codes, times = aligner.align([p for _, p in own])
                place = np.array([k for k, _ in own])
                for (k, _), ok, n, text in zip(own, right, sums, groups):
                    if not ok:
                        bad.add(k)
                        continue
                    counts[k] += n
                    if k in digests:
                        digests[k].update(b";")
                    digests.setdefault(k, hashlib.sha256()).update(text.encode())
                found.append(reduced(codes << PLACE_BITS | (place[owner] + docs), times))
            counts[list(bad)] = 0
            for key, times in found:
                if bad:
                    kept = ~np.isin((key & PLACES) - docs, list(bad))
                    key, times = key[kept], times[kept]
                keys.append(key)
                weights.append(times)
                held += len(key)
            sha = ["" if k in bad or k not in digests else digests[k].hexdigest() for k in range(len(ids))]
            n = len(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, run)), pa.nulls(n, pa.int32()), pa.array(np.arange(docs, docs + n)), pa.nulls(n, pa.binary()),
                 part.column("doc_id"), *(pa.array(c) for c in counts.T.copy()), pa.array(sha, pa.string())],
                schema=schema,
            )
            docs += n
            if held > RUN_RECORDS or held and docs > PLACES // 2:
                yield finished()
                keys, weights, held, docs, run = [], [], 0, 0, run + 1
    if held:
        yield finished()


def merged_counts(table: pa.Table) -> pa.Table:
    """How many documents hold each pair of a part, from its runs."""

    def pairs(data: bytes) -> Iterator[tuple[int, int]]:
        for pair, _, _ in unpacked(data):
            first = np.flatnonzero(np.diff(pair, prepend=-1))
            yield from zip(pair[first].tolist(), np.diff(np.append(first, len(pair))).tolist())

    own = map(pairs, (x.as_py() for x in table.column("records")))
    pair, n = [], []
    for key, same in groupby(heapq.merge(*own), itemgetter(0)):
        pair.append(key)
        n.append(sum(k for _, k in same))
    return pa.table([pa.array(pair, pa.int64()), pa.array(n, pa.int64())], ["pair", "n"])


def contributions(records: pa.Table, counts: pa.Table) -> pa.Table:
    """What the counts of a part's pairs add to the documents of each run."""
    order = np.argsort(np.array(counts.column("pair")))
    pairs, n, best = (np.array(counts.column(c))[order] for c in ("pair", "n", "best"))
    out = []
    for run, data in zip(records.column("run").to_pylist(), records.column("records")):
        sums: list[np.ndarray] = []
        for pair, place, times in unpacked(data.as_py()):
            at = np.searchsorted(pairs, pair)
            sums.append(np.stack([place, times * n[at], times * best[at]]))
        place, total, most = np.concatenate(sums, 1)
        key, total = reduced(place, total)
        out.append((run, packed(key, total, reduced(place, most)[1])))
    columns = zip(*out) if out else ([], [])
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary()))], ["run", "sums"])


def finished_documents(docs: pa.Table, shares: pa.Table) -> pa.Table:
    """The documents of a run with the sums over their links."""
    place = np.array(docs.column("place"))
    total = np.zeros((2, int(place.max(initial=-1)) + 1), np.int64)
    for data in shares.column("sums"):
        for at, n, best in unpacked(data.as_py()):
            total[0, at] += n
            total[1, at] += best
    kept = docs.select(["doc_id", *COUNTS, "groups_sha256"])
    return kept.append_column("n_best", pa.array(total[1, place])).append_column("count_sum", pa.array(total[0, place]))


def align_tokens(docs: DataFrame, first: str, second: bytes) -> DataFrame:
    """How two vocabularies cut every row of ``docs``, and how usual their links are.

    ``first`` is the content of a byte-level tokenizers JSON file, ``second``
    that of a sentencepiece model that puts a space before a text. Returns
    ``doc_id``, the numbers of tokens (``n_a``, ``n_b``), groups and links,
    the SHA-256 of the groups' ids, ``n_best`` (links whose pair is the most
    widespread one of its first token) and ``count_sum`` (the number of
    documents with its pair, over all links).

    Needs ``doc_id`` and ``text``; other columns are ignored. Null and empty
    texts, and texts that the tokens don't spell exactly, have zeros and an
    empty digest. Repeated rows count each.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "alignment")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    docs.mapInArrow(lambda b: runs(b, first, second), ENCODED).write.parquet(f"{folder}/runs")
    stored = spark.read.parquet(f"{folder}/runs")

    # a part takes as many tasks as its runs need
    records = stored.where("part is not null").select("run", "part", "records")
    tasks = records.groupBy("part").agg(F.ceil(F.sum(F.octet_length("records")) / TASK_BYTES).cast("int").alias("tasks"))
    tasks = F.broadcast(tasks)  # one row per part
    records = records.join(tasks, "part").withColumn("task", F.pmod(F.xxhash64("run"), F.col("tasks")).cast("int"))
    records = records.select("run", "part", "task", "records")
    counted = records.groupBy("part", "task").applyInArrow(merged_counts, "pair long, n long")
    counted.groupBy("pair").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/counts")
    own = Window.partitionBy(F.shiftright("pair", ID_BITS))  # at most as many rows as the second vocabulary has tokens
    counts = spark.read.parquet(f"{folder}/counts").select(
        "pair", "n", (F.col("n") == F.max("n").over(own)).cast("int").alias("best"),
        (F.shiftright("pair", ID_BITS) % PARTS).cast("int").alias("part"),
    )
    counts = counts.join(tasks, "part").withColumn("task", F.explode(F.expr("sequence(0, tasks - 1)"))).drop("tasks")
    shares = records.groupBy("part", "task").cogroup(counts.groupBy("part", "task")).applyInArrow(
        contributions, "run long, sums binary"
    )
    columns = ", ".join(f"{c} long" for c in ("doc_id", *COUNTS)) + ", groups_sha256 string, n_best long, count_sum long"
    return stored.where("part is null").drop("part", "records").groupBy("run").cogroup(shares.groupBy("run")).applyInArrow(
        finished_documents, columns
    )


def document_token_alignment(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a sentencepiece vocabulary align on every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f, open(
        os.path.join(folder, "piece_bpe_32k.model"), "rb"
    ) as g:
        return align_tokens(texts.documents(spark, source_dir), f.read(), g.read())
