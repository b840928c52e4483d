"""Benchmark decontamination with a generalised suffix automaton.

The words of all benchmark items form one automaton. Each document's words
stream through it, and the longest match that ends at each word is tracked:
where it reaches the window length, the window's words are hit. Words outside
the benchmark's vocabulary, and neighbours that no item holds side by side,
end every match, so only the stretches between them are walked.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import texts

WINDOW = 13
#: A document counts as contaminated when one in so many of its words, or more, is hit.
ONE_IN = 20
#: Bytes of benchmark text in one automaton; a larger benchmark takes several passes.
BLOCK_BYTES = 4_000_000
#: Lowers A-Z and turns every other ASCII byte that is no digit or letter into a space.
WORD_SPACES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
SCAN = "doc_id long, n_words long, hit array<long>, items array<string>"
PAIR_BITS = 22


class SuffixAutomaton:
    """All word sequences that occur in the items, with the items of each window."""

    def __init__(self, items: list[tuple[str | None, list[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for w in words:
                last = self._extend(last, w)
        #: (length, item) of the windows whose words a state stands for.
        self.ends: list[list[tuple[int, str | None]]] = [[] for _ in self.next]
        for item, words in items:
            size = min(window, len(words))
            state, length = 0, 0
            for k, w in enumerate(words, 1):
                state, length = self.step(state, length, w)
                if k >= size:
                    at = state
                    while self.length[self.link[at]] >= size:
                        at = self.link[at]
                    if (size, item) not in self.ends[at]:
                        self.ends[at].append((size, item))
        #: The nearest shorter state that ends a window.
        self.up = [0] * len(self.next)
        for s in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.up[s] = self.link[s] if self.ends[self.link[s]] else self.up[self.link[s]]

    def _extend(self, last: int, w: int) -> int:
        if w in self.next[last]:  # an earlier item has this prefix
            q = self.next[last][w]
            return q if self.length[q] == self.length[last] + 1 else self._clone(last, w, q)
        new = self._add({}, 0, self.length[last] + 1)
        p = last
        while p >= 0 and w not in self.next[p]:
            self.next[p][w] = new
            p = self.link[p]
        if p >= 0:
            q = self.next[p][w]
            self.link[new] = q if self.length[q] == self.length[p] + 1 else self._clone(p, w, q)
        return new

    def _add(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.next.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _clone(self, p: int, w: int, q: int) -> int:
        clone = self._add(dict(self.next[q]), self.link[q], self.length[p] + 1)
        while p >= 0 and self.next[p].get(w) == q:
            self.next[p][w] = clone
            p = self.link[p]
        self.link[q] = clone
        return clone

    def step(self, state: int, length: int, w: int) -> tuple[int, int]:
        """The longest match that ends at the next word."""
        while state and w not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        return (self.next[state][w], length + 1) if w in self.next[state] else (0, 0)

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, str | None]]:
        """(end, length, item) of every window that occurs in ``words``."""
        state, length = 0, 0
        for k, w in enumerate(words, 1):
            state, length = self.step(state, length, w)
            at = state
            while at:
                for size, item in self.ends[at]:
                    if size <= length:
                        yield k, size, item
                at = self.up[at]


class Scanner:
    """Finds the hit words of texts."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.ids: dict[bytes, int] = {}
        known = [
            (item, [self.ids.setdefault(w, len(self.ids) + 1) for w in split_words(text.encode())])
            for item, text in items
        ]
        known = [(item, words) for item, words in known if words]
        self.automaton = SuffixAutomaton(known, window)
        self.shortest = min([window, *(len(words) for _, words in known)])
        self.pairs = np.zeros(1 << PAIR_BITS, bool)
        for _, words in known:
            self.pairs[self.pair(np.array(words))] = True

    @staticmethod
    def pair(ids: np.ndarray) -> np.ndarray:
        return (ids[:-1] * 40_503 + ids[1:]) & ((1 << PAIR_BITS) - 1)

    def scan(self, text: bytes) -> tuple[int, np.ndarray, set[str]]:
        """Number of words, positions of the hit ones, and the items found."""
        found: list[np.ndarray] = []
        for piece in texts.pieces(text):
            words = split_words(piece)
            found.append(np.fromiter(map(self.ids.get, words, repeat(0)), np.int64, len(words)))
        ids = np.concatenate(found)
        joined = (ids[:-1] > 0) & (ids[1:] > 0) & self.pairs[self.pair(ids)] if len(ids) else np.zeros(0, bool)
        starts = np.flatnonzero((ids > 0) & ~np.concatenate([[False], joined])) if len(ids) else np.zeros(0, int)
        ends = np.flatnonzero((ids > 0) & ~np.concatenate([joined, [False]])) + 1 if len(ids) else starts
        hit, items = np.zeros(len(ids) + 1, np.int64), set()
        for k in np.flatnonzero(ends - starts >= self.shortest):
            for end, size, item in self.automaton.matches(ids[starts[k] : ends[k]].tolist()):
                hit[starts[k] + end - size] += 1
                hit[starts[k] + end] -= 1
                if item is not None:
                    items.add(item)
        return len(ids), np.flatnonzero(np.cumsum(hit[:-1])), items


def split_words(text: bytes) -> list[bytes]:
    return text.translate(WORD_SPACES).split()


def cut_words(text: bytes, hit: np.ndarray) -> bytes:
    """``text`` without its hit words and what stands between neighbouring ones."""
    if not len(hit):
        return text
    words = [m.span() for m in re.finditer(b"[^ ]+", text.translate(WORD_SPACES))]
    out, at = [], 0
    for run in np.split(hit, np.flatnonzero(np.diff(hit) > 1) + 1):
        out.append(text[at : words[run[0]][0]])
        at = words[run[-1]][1]
    return b"".join([*out, text[at:]])


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, cut: bool = False) -> DataFrame:
    """``doc_id``, ``n_words``, ``hit`` (word positions) and ``items`` of every row of ``docs``.

    A window is ``window`` consecutive words of a benchmark item, or a shorter
    item as a whole; a word inside any occurrence of one is hit. With ``cut``,
    ``text`` follows: the document without its hit spans. ``docs`` needs
    ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other
    columns are ignored. Null texts have no words, items without words match
    nothing, and an item without an id hits words but is not listed. Repeated
    rows are searched each. An empty benchmark hits nothing.
    """
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    found = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<long>").alias("hit"),
        F.array().cast("array<string>").alias("items"),
    )
    for k in range(blocks):  # each pass adds what its part of the benchmark hits
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k)
        found = _scan(found, [tuple(r) for r in own.collect()], window, k == blocks - 1, cut)
    return found


def _scan(found: DataFrame, items: list[tuple[str | None, str]], window: int, last: bool, cut: bool) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(items, window)
        for batch in batches:
            for part in texts.slices(batch):
                own = part.column("text").to_pylist()
                new = [scanner.scan((x or "").encode()) for x in own]
                before = zip(part.column("hit").to_pylist(), part.column("items").to_pylist())
                hit, listed = zip(*((np.union1d(h, a).astype(int), sorted(i | {*b})) for (_, h, i), (a, b) in zip(new, before)))
                columns = {
                    "doc_id": part.column("doc_id"),
                    "n_words": pa.array([n for n, _, _ in new], pa.int64()),
                    "hit": pa.array(hit, pa.list_(pa.int64())),
                    "items": pa.array(listed, pa.list_(pa.string())),
                }
                if not last:
                    columns["text"] = part.column("text")
                elif cut:
                    columns["text"] = pa.array(
                        [x and cut_words(x.encode(), h).decode() for x, h in zip(own, hit)], pa.string()
                    )
                yield pa.RecordBatch.from_arrays([*columns.values()], [*columns])

    return found.mapInArrow(scan, SCAN if last and not cut else f"{SCAN}, text string")


def contaminated(one_in: int = ONE_IN) -> Column:
    """Whether a scanned document has hit words, and at least one in ``one_in``."""
    return (F.size("hit") > 0) & (F.size("hit") * one_in >= F.col("n_words"))


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document come from benchmark items, and from which."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    found = find_benchmark_words(texts.documents(spark, source_dir), benchmark)
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )
