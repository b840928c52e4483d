"""Document quality by co-training on two views.

One classifier sees only the text, the other only the page's metadata (source,
language, length). Over some rounds each labels the unlabelled documents it is
most confident about for the other to learn from. Their outputs are then
calibrated together on labelled documents that neither has learned from.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import texts
from barlake.llm.grams import gram_counts, mean_weights

FOLDS, HELD_OUT = 5, 0
#: About so many documents of each label, and unlabelled ones, are learned from.
SAMPLE_DOCS = 1500
#: Rounds of exchanged labels, and the share of the unlabelled documents each view labels in a round.
ROUNDS, CONFIDENT = 3, 0.1
GRAM_BITS = 12
VIEWS = ["text", "source", "lang"]
SCORED = "doc_id long, score double, text_score double, metadata_score double"


def metadata_features(source: str | None, lang: str | None, n_bytes: int) -> list[int]:
    """Positions of a page's metadata among 256 + 32 + 32 indicators."""
    return [
        zlib.crc32((source or "").encode()) % 256,
        256 + zlib.crc32((lang or "").encode()) % 32,
        288 + min(31, int(2 * math.log2(1 + n_bytes / 16))),
    ]


def logistic(rows: np.ndarray, labels: np.ndarray, pull: float, steps: int = 120) -> np.ndarray:
    """Logistic regression by accelerated gradient steps; classes weigh alike. The last weight is the constant."""
    labels = labels.astype(np.float32)
    x = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    w = v = np.zeros(x.shape[1], np.float32)
    if len(set(labels.tolist())) < 2:
        return w
    share = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())).astype(np.float32)
    step = np.float32(4 / (share * (x * x).sum(1)).mean())
    for k in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ v, -30, 30)))
        new = v + step * (x.T @ (share * (labels - p)) / np.float32(len(x)) - np.float32(pull) * v)
        v, w = new + np.float32(k / (k + 3)) * (new - w), new
    return w


@dataclass
class QualityModel:
    text: np.ndarray
    metadata: np.ndarray
    weights: np.ndarray

    def views(self, text: str | None, source: str | None, lang: str | None) -> tuple[float, float]:
        """Log-odds of good quality from the text alone and from the metadata alone."""
        data = (text or "").encode()
        grams = mean_weights(data, self.text[None, :-1], GRAM_BITS)[0] + self.text[-1]
        return float(grams), float(self.metadata[metadata_features(source, lang, len(data))].sum() + self.metadata[-1])

    def score(self, *page: str | None) -> tuple[float, float, float]:
        own = self.views(*page)
        return tuple(_odds(x) for x in (np.dot([*own, 1.0], self.weights), *own))


def _odds(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def gram_scale() -> float:
    """Shares of n-grams are tiny; this brings them near 1."""
    return float(1 << GRAM_BITS) ** 0.5


def text_features(text: str | None) -> tuple[int, bytes]:
    """What is learned from a whole text: its length in bytes, and the scaled shares of its n-grams as 32-bit floats."""
    data = (text or "").encode()
    own = gram_counts(data, GRAM_BITS)
    return len(data), (own / max(own.sum(), 1) * gram_scale()).astype(np.float32).tobytes()


def fit(pages: list[tuple[int | None, str | None, str | None, str | None]]) -> QualityModel:
    """Learn from (label, text, source, lang), the label None for unlabelled pages."""
    return fit_features([(label, *text_features(text), source, lang) for label, text, source, lang in pages])


def fit_features(pages: list[tuple[int | None, int, bytes, str | None, str | None]]) -> QualityModel:
    """Learn from (label, length, n-grams, source, lang), see ``text_features``."""
    grams = np.zeros((len(pages), 1 << GRAM_BITS), np.float32)
    metadata = np.zeros((len(pages), 320), np.float32)
    for k, (_, n_bytes, own, source, lang) in enumerate(pages):
        grams[k] = np.frombuffer(own, np.float32)
        metadata[k, metadata_features(source, lang, n_bytes)] = 1
    label = np.array([-1 if y is None else y for y, *_ in pages], int)
    labelled, pool = np.flatnonzero(label >= 0), np.flatnonzero(label < 0)
    aside, learn = labelled[::4], np.setdiff1d(labelled, labelled[::4])
    views = [(grams, 1e-5), (metadata, 1e-3)]
    given = [dict(zip(learn.tolist(), label[learn].tolist())) for _ in views]
    for r in range(ROUNDS + 1):
        fitted = [logistic(x[[*g]], np.array([*g.values()]), pull) for (x, pull), g in zip(views, given)]
        if r == ROUNDS or not len(pool):
            break
        good = label[learn].mean()
        for k, ((x, _), w) in enumerate(zip(views, fitted)):
            order = pool[np.argsort(x[pool] @ w[:-1], kind="stable")]
            n = int(CONFIDENT * (r + 1) / ROUNDS * len(pool))
            bad = int(n * (1 - good))
            given[1 - k].update({int(i): 0 for i in order[:bad]} | {int(i): 1 for i in order[len(order) - (n - bad) :]})
    own = np.stack([x[aside] @ w[:-1] + w[-1] for (x, _), w in zip(views, fitted)], 1)
    fitted[0][:-1] *= gram_scale()
    model = QualityModel(*fitted, np.array([1.0, 1.0, 0.0]))
    if len(set(label[aside].tolist())) == 2:
        model.weights = logistic(own, label[aside], 1e-4, 2000)
    return model


def sample(docs: DataFrame, labels: DataFrame) -> list[tuple]:
    """Features of labelled and unlabelled documents outside the held-out fold, about SAMPLE_DOCS of each kind."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch):
                n_bytes, grams = zip(*map(text_features, part.column("text").to_pylist()))
                known = [part.column(c) for c in ("doc_id", "quality", "source", "lang")]
                yield pa.RecordBatch.from_arrays(
                    [*known[:2], pa.array(n_bytes, pa.int64()), pa.array(grams, pa.binary()), *known[2:]],
                    ["doc_id", "quality", "n_bytes", "grams", "source", "lang"],
                )

    own = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    known = docs.select("doc_id").where(texts.fold("doc_id", FOLDS) != HELD_OUT).join(own, "doc_id", "left")
    share = F.lit(0.0)
    for label, n in known.groupBy("quality").count().collect():
        share = F.when(F.col("quality").eqNullSafe(F.lit(label)), SAMPLE_DOCS / n).otherwise(share)
    # the sample's bound makes the broadcast safe
    chosen = F.broadcast(known.where(texts.hashed_share("doc_id", share)).dropDuplicates(["doc_id"]))
    rows = docs.join(chosen, "doc_id").select(
        F.col("doc_id").cast("long"), F.col("quality").cast("int"), *(F.col(c).cast("string") for c in VIEWS)
    ).mapInArrow(features, "doc_id long, quality int, n_bytes long, grams binary, source string, lang string")
    return [tuple(r)[1:] for r in sorted(rows.collect(), key=lambda r: r.doc_id)]


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, the combined ``score`` and each view's own, for every row of ``docs``.

    Needs ``doc_id``, ``text``, ``source`` and ``lang``; others are ignored.
    Nulls in them count as empty values. Repeated rows are scored each.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch):
                found = [model.score(*page) for page in zip(*(part.column(c).to_pylist() for c in VIEWS))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(x, pa.float64()) for x in zip(*found))],
                    ["doc_id", "score", "text_score", "metadata_score"],
                )

    own = docs.select(F.col("doc_id").cast("long"), *(F.col(c).cast("string") for c in VIEWS))
    return own.mapInArrow(score, SCORED)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learned outside the held-out fold from labels and from agreement of both views."""
    docs, labels = texts.documents(spark, source_dir), spark.read.parquet(f"{source_dir}/labels.parquet")
    found = score_quality(docs, fit_features(sample(docs, labels)))
    held_out = texts.fold("doc_id", FOLDS) == HELD_OUT
    predicted = F.when(F.col("score") >= 0.5, 1).otherwise(0)
    return found.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), "text_score", "metadata_score"
    )
