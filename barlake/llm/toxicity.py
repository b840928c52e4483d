"""Toxicity by compression distance.

Two zstandard dictionaries are built, one from what marks toxic texts and one
from what marks ordinary texts, on top of the same common words. Each word of a
text is a window, very long ones are several; how many bytes less it takes with
the toxic dictionary is its distance. Distances mean different things for short
and long windows, so how much each tells is calibrated: either half of the
labelled texts is measured with dictionaries from the other.

Bytes are written as fixed codes of three, else the header of a match costs as
much as a short word.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import texts
from barlake.session import new_workspace

FOLDS, HELD_OUT = 5, 0
#: At most about so many labelled documents of each label are learned from.
SAMPLE_DOCS = 6000
#: Words that both dictionaries share, and the most that are looked at for either.
COMMON_WORDS, COUNTED_WORDS = 12_000, 60_000
#: Share of a label's texts that a word must occur in to mark them; rarer ones do so by chance.
MARKING_SHARE, MARKING_BYTES = 0.02, 40_000
#: The threshold leaves about so many of the ordinary texts above it.
FALSE_ALARMS = 0.015
LEVEL = 16
LONGEST = 20
#: Greater distances tell as much as this one.
FARTHEST = 3 * LONGEST + 19
#: Bytes of a window. Longer words, as in scripts without spaces, make windows that overlap by half.
WINDOW = 200
#: Windows a worker remembers; it forgets later ones once their text is done.
REMEMBERED = 600_000
CODES = [hashlib.md5(bytes([b])).digest()[:3] for b in range(256)]
#: Lowers A-Z and makes spaces of all other ASCII bytes but digits and letters.
WORD_SPACES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def windows(text: str | None) -> set[bytes]:
    found: set[bytes] = set()
    for piece in texts.pieces((text or "").encode()):
        found.update(piece.translate(WORD_SPACES).split())
    for word in [w for w in found if len(w) > WINDOW]:
        found.remove(word)
        found.update(word[k : k + WINDOW] for k in range(0, len(word) - WINDOW // 2, WINDOW // 2))
    return found


def coded(word: bytes) -> bytes:
    return b"".join([CODES[b] for b in b" %b " % word])


def marking_words(own: Counter, other: Counter, n_own: int, n_other: int) -> list[bytes]:
    """Words that occur in many texts of one label and hardly any of the other, most telling last."""
    gain = {w: c / n_own - other[w] / n_other for w, c in own.items() if c >= max(3, MARKING_SHARE * n_own) and 5 * other[w] * n_own < c * n_other}
    out, size = [], 0
    for w in sorted(gain, key=lambda w: (-gain[w], w)):
        if size > MARKING_BYTES:
            break
        out.append(w)
        size += len(w) + 2
    return out[::-1]


@dataclass
class ToxicityModel:
    toxic: list[bytes]
    ordinary: list[bytes]
    #: What a window of some length and distance tells: the log of how much likelier it is in toxic texts.
    tells: np.ndarray = field(default_factory=lambda: np.zeros((LONGEST + 1) * (FARTHEST + 1)))
    #: Weights of the most telling window, the next two, the log of the number of windows, and a constant.
    weights: tuple[float, ...] = (1.0, 0.0, 0.0, -3.0)

    def open(self) -> ToxicityModel:
        """Load the dictionaries; done anew in each task."""
        self.compressors = [_compressor(self.ordinary), _compressor(self.toxic)]
        self.known: dict[bytes, float] = {}
        return self

    def distance(self, word: bytes) -> int:
        """Length and distance of a window in one number."""
        data = coded(word)
        ordinary, toxic = (len(c.compress(data)) for c in self.compressors)
        return min(len(word), LONGEST) * (FARTHEST + 1) + min(max(ordinary - toxic, 0), FARTHEST)

    def telling(self, text: str | None) -> np.ndarray:
        words, passing = windows(text), {}
        for w in words:
            if w not in self.known:
                store = self.known if len(self.known) < REMEMBERED else passing
                store[w] = self.tells[self.distance(w)]
        return evidence([self.known.get(w) or passing.get(w, 0.0) for w in words])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + math.exp(-float(self.telling(text) @ np.array(self.weights)))))


def evidence(tells: list[float]) -> np.ndarray:
    top = sorted(tells, reverse=True)[:3] + [0.0] * 3
    return np.array([top[0], top[1] + top[2], math.log1p(len(tells)), 1.0])


def _compressor(words: list[bytes]):
    import zstandard

    how = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_dict_id=False
    )
    own = zstandard.ZstdCompressionDict(b"".join(map(coded, words)) or bytes(8), zstandard.DICT_TYPE_RAWCONTENT)
    own.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(compression_params=how, dict_data=own)


def dictionaries(counts: dict[bytes, list[int]], sizes: list[int], halves: tuple[int, ...] = (0, 1)) -> ToxicityModel:
    """An uncalibrated model from the numbers of texts with each word, by label and half."""
    own = [Counter({w: sum(c[2 * y + h] for h in halves) for w, c in counts.items()}) for y in (0, 1)]
    n = [max(1, sum(sizes[2 * y + h] for h in halves)) for y in (0, 1)]
    common = [w for w, c in sorted(own[0].items(), key=lambda x: (-x[1], x[0]))[:COMMON_WORDS] if c][::-1]
    return ToxicityModel(common + marking_words(own[1], own[0], n[1], n[0]), common + marking_words(own[0], own[1], n[0], n[1]))


def calibrated(model: ToxicityModel, measured: list[tuple[int, np.ndarray]]) -> ToxicityModel:
    """Set thresholds and weights from labelled texts whose windows have been measured."""
    shape, n = (LONGEST + 1, FARTHEST + 1), [max(1, sum(y == label for y, _ in measured)) for label in (0, 1)]
    seen = np.zeros((2, *shape))
    for y, found in measured:
        there = np.zeros(shape, bool)
        there.ravel()[found] = True
        seen[y] += there
    share = [np.minimum(np.cumsum(seen[y][:, ::-1], 1)[:, ::-1] / n[y], len(seen[y][0])) for y in (0, 1)]
    tells = np.maximum(0.0, np.log((share[1] + 2 / n[1]) / (share[0] + 2 / n[0])))
    tells[:, 0] = 0.0
    model = replace(model, tells=tells.ravel())
    rows = np.array([evidence(model.tells[found].tolist()) for _, found in measured] or np.zeros((0, 4)))
    labels = np.array([y for y, _ in measured], int)
    weights = np.array(logistic(rows, labels.tolist()) if len(rows) else model.weights)
    if (labels == 0).any() and (labels == 1).any():
        weights[-1] -= max(np.quantile(rows[labels == 0] @ weights, 1 - FALSE_ALARMS), -3.0) + 1e-6
    return replace(model, weights=tuple(weights.tolist()))


def fit(samples: list[tuple[int, str]]) -> ToxicityModel:
    """Learn from (label, text) pairs; the model is open, ready to score."""
    found = [(int(y), k // 2 % 2, windows(x)) for k, (y, x) in enumerate(samples)]
    counts: dict[bytes, list[int]] = {}
    for y, half, words in found:
        for w in words:
            counts.setdefault(w, [0] * 4)[2 * y + half] += 1
    sizes = [sum((y, h) == k for y, h, _ in found) for k in ((0, 0), (0, 1), (1, 0), (1, 1))]
    other = [dictionaries(counts, sizes, (1 - h,)).open() for h in (0, 1)]
    measured = [(y, np.array([other[h].distance(w) for w in words], int)) for y, h, words in found]
    return calibrated(dictionaries(counts, sizes), measured).open()


def fit_documents(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the labelled documents outside the held-out fold, about SAMPLE_DOCS of each label.

    Their whole texts are reduced to words, and these to counts and distances,
    in the tasks that read them.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "toxicity")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch):
                own = [sorted(windows(x)) for x in part.column("text").to_pylist()]
                columns = [part.column("toxic"), part.column("half"), pa.array(own, pa.list_(pa.binary()))]
                yield pa.RecordBatch.from_arrays(columns, ["toxic", "half", "words"])

    sample = labelled_sample(docs, labels).mapInArrow(words, "toxic int, half int, words array<binary>")
    sample.write.parquet(folder)
    sample = spark.read.parquet(folder)
    numbers = {(r.toxic, r.half): r["count"] for r in sample.groupBy("toxic", "half").count().collect()}
    groups = [(0, 0), (0, 1), (1, 0), (1, 1)]
    sizes = [numbers.get(g, 0) for g in groups]
    held = [F.count_if((F.col("toxic") == y) & (F.col("half") == h)).alias(f"n{k}") for k, (y, h) in enumerate(groups)]
    counted = sample.select("toxic", "half", F.explode("words").alias("word")).groupBy("word").agg(*held)
    usual = F.greatest((F.col("n0") + F.col("n1")) / max(1, sum(sizes[:2])), (F.col("n2") + F.col("n3")) / max(1, sum(sizes[2:])))
    counted = counted.where("n0 + n1 + n2 + n3 > 2").orderBy(usual.desc(), "word").limit(COUNTED_WORDS)
    counts = {bytes(w): list(n) for w, *n in counted.collect()}
    learned = [dictionaries(counts, sizes, (1 - h,)) for h in (0, 1)]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # each word of the sample is compressed once a task
        other = [lru_cache(None)(replace(m).open().distance) for m in learned]
        for batch in batches:
            rows = zip(batch.column("half").to_pylist(), batch.column("words").to_pylist())
            own = [np.array([other[h](w) for w in x], "i2").tobytes() for h, x in rows]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(own, pa.binary())], ["toxic", "distances"])

    measured = sample.mapInArrow(measure, "toxic int, distances binary").collect()
    return calibrated(dictionaries(counts, sizes), [(y, np.frombuffer(d, "i2").astype(int)) for y, d in measured])


def logistic(rows: np.ndarray, labels: list[int], steps: int = 60) -> tuple[float, ...]:
    """Logistic regression by Newton steps, with a slight pull towards 0."""
    w, y = np.zeros(rows.shape[1]), np.array(labels, float)
    for _ in range(steps if len(y) else 0):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        slope = rows.T @ (y - p) - 0.01 * w
        w += np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(len(w)), slope)
    return tuple(map(float, w))


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``toxic``, ``half`` and ``text`` of the labelled documents to learn from."""
    known = labels.where((texts.fold("doc_id", FOLDS) != HELD_OUT) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    counts = dict(known.groupBy("toxic").count().collect())
    share = F.lit(0.0)
    for label, n in counts.items():
        share = F.when(F.col("toxic") == label, SAMPLE_DOCS / n).otherwise(share)
    chosen = known.where(texts.hashed_share("doc_id", share)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)).cast("int").alias("half")
    # the sample's bound makes the broadcast safe
    return docs.where("text is not null").join(F.broadcast(chosen), "doc_id").select("toxic", half, F.col("text").cast("string"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs``.

    Reads the whole ``text`` and nothing else. Null and empty texts have no
    windows and get the model's lowest score. Repeated rows are scored each.
    """

    learned = replace(model)  # without the open dictionaries, which stay where they are

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = learned.open()
        for batch in batches:
            for part in texts.slices(batch):
                scores = [own.score(x) for x in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")


def keep_ordinary(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` scores below ``limit``."""
    learned, schema = replace(model), docs.schema

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = learned.open()
        for batch in batches:
            for part in texts.slices(batch):
                yield part.filter(pa.array([own.score(x) < limit for x in part.column("text").to_pylist()], pa.bool_()))

    return docs.mapInArrow(keep, schema)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fold."""
    docs, labels = texts.documents(spark, source_dir), spark.read.parquet(f"{source_dir}/labels.parquet")
    found = score_toxicity(docs, fit_documents(docs, labels))
    held_out = texts.fold("doc_id", FOLDS) == HELD_OUT
    predicted = F.when(F.col("score") >= 0.5, 1).otherwise(0)
    return found.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))
