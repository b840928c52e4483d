"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One n-gram classifier per bit says on
which side of the bit a text lies; decoding adds up the loss of each codeword
against all margins and takes the language that loses least. A text whose two
best codewords are nearly as good is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import texts
from barlake.llm.grams import BITS, gram_counts, mean_weights

UNDETERMINED = "und"
FOLDS, HELD_OUT = 4, 2
#: About so many documents of each language are learned from, each up to SAMPLE_CHARS.
SAMPLE_DOCS, SAMPLE_CHARS = 1500, 20_000
#: Below this lead over the next language a prediction is ambiguous.
CLEAR_LEAD = 0.2
PREDICTED = "doc_id long, lang_pred string, score double, ambiguous boolean"


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """One row of -1 and 1 per language; all ways to halve up to 5 languages, else random halves."""
    if languages <= 5:
        half = 1 << max(languages - 1, 0)
        bits = [[1 if (k + half) >> b & 1 else -1 for b in range(languages)] for k in range(half - 1)]
        return np.array(bits or [[1] * languages]).T
    rng = np.random.default_rng(seed)
    width = 4 * int(np.ceil(np.log2(languages))) + 3
    columns = [rng.permutation(np.resize([-1, 1], languages)) for _ in range(width)]
    return np.array(columns).T


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    scale: float

    def losses(self, text: bytes) -> np.ndarray:
        margins = self.scale * mean_weights(text, self.weights)
        return np.logaddexp(0, -self.codes * margins).mean(1)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        if not text or not self.languages or not regex.search(r"\p{L}", text):
            return UNDETERMINED, 0.0, True
        loss = self.losses(text.encode())
        share = np.exp(-len(self.codes[0]) * (loss - loss.min()))
        share /= share.sum()
        best, *rest = np.argsort(loss, kind="stable")
        lead = share[best] - (share[rest[0]] if rest else 0)
        return self.languages[best], float(share[best]), bool(lead < CLEAR_LEAD)


def fit(samples: list[tuple[str, str]]) -> LanguageModel:
    """Learn from (language, text) pairs. Each side of a bit weighs its languages alike."""
    languages = sorted({lang for lang, _ in samples})
    shares = np.full((len(languages), 1 << BITS), 0.5)
    for lang, text in samples:
        shares[languages.index(lang)] += gram_counts(text.encode())
    shares /= shares.sum(1, keepdims=True)
    codes = codewords(len(languages)) if languages else np.zeros((0, 1))

    def side(bit: np.ndarray, sign: int) -> np.ndarray:
        return shares[bit == sign].mean(0) if (bit == sign).any() else np.full(1 << BITS, 2.0**-BITS)

    weights = np.array([np.log(side(b, 1) / side(b, -1)) for b in codes.T], np.float32)
    model = LanguageModel(languages, codes, weights, 1.0)
    if samples:  # so that a usual text has a margin of about 4
        own = samples[:: max(1, len(samples) // 500)]
        model.scale = 4 / (np.mean([np.abs(mean_weights(t.encode(), weights)).mean() for _, t in own]) + 1e-9)
    return model


def labelled_sample(docs: DataFrame) -> list[tuple[str, str]]:
    """Documents to learn from, outside the held-out fold: about SAMPLE_DOCS of each language."""
    known = docs.where((texts.fold("doc_id", FOLDS) != HELD_OUT) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = F.lit(0.0)
    for lang, n in known.groupBy("lang").count().collect():
        share = F.when(F.col("lang") == lang, SAMPLE_DOCS / n).otherwise(share)
    sample = known.where(texts.hashed_share("doc_id", share))
    return [tuple(r) for r in sample.select("lang", F.substring("text", 1, SAMPLE_CHARS)).collect()]


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``ambiguous`` of every row of ``docs``.

    Reads the whole ``text`` and nothing else. Null and empty texts, and those
    without a letter, are ``und`` with score 0. Repeated rows are each
    predicted; an empty table gives an empty result.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch):
                found = [model.predict(x) for x in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(x) for x in zip(*found))],
                    ["doc_id", "lang_pred", "score", "ambiguous"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(predict, PREDICTED)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out fold."""
    docs = texts.documents(spark, source_dir)
    found = identify_languages(docs, fit(labelled_sample(docs)))
    held_out = texts.fold("doc_id", FOLDS) == HELD_OUT
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
