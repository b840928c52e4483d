"""Token counts of whole texts under a sentencepiece BPE vocabulary.

Texts are cut in front of spaces, where no piece of the vocabulary can join
them, and each distinct fragment is encoded once per task memory. Fragments
go to the encoder in batches of about equal bytes, and only their lengths are
kept.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import texts

SPACE = "▁"
#: Bytes of fragments encoded in one call.
BATCH_BYTES = 1 << 18
#: Fragments a worker remembers; it forgets later ones once their texts are done.
REMEMBERED = 600_000
COUNTS = "doc_id long, n_bytes long, n_tokens long"


class FragmentCounter:
    """Counts tokens by fragment: a run of spaces with the word behind it."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        #: No piece holds a space behind another character, so a cut there is certain.
        self.cuts = all(SPACE not in p.lstrip(SPACE) for p in names)
        self.spaced = re.compile(" +[^ ]*")
        # a final space adds this to the word before it
        self.last_space = len(self.model.encode("a ")) - len(self.model.encode("a"))
        self.known = {"": self.last_space}
        self.passing: list[str] = []

    def fragments(self, text: str) -> list[str]:
        """The encoder puts a space before each input, so a fragment leaves its first one out."""
        if "  " in text or text[:1] == " " or text[-1:] == " ":
            return [x[1:] for x in self.spaced.findall(" " + text)]
        return text.split(" ")

    def learn(self, fragments: set[str]) -> None:
        for x in self.passing:
            del self.known[x]
        missing = [x for x in fragments if x not in self.known]
        self.passing = missing[max(0, REMEMBERED - len(self.known)) :]
        new, size = [], 0
        for x in missing:
            new.append(x)
            size += len(x)
            if size > BATCH_BYTES:
                self.encode(new)
                new, size = [], 0
        self.encode(new)

    def encode(self, fragments: list[str]) -> None:
        if fragments:
            self.known.update(zip(fragments, map(len, self.model.encode(fragments, num_threads=1))))

    def counts(self, batch: list[str]) -> Iterator[int]:
        if not self.cuts:
            yield from map(len, self.model.encode(batch, num_threads=1))
            return
        parts = [[] if not x else self.fragments(x.replace(SPACE, " ")) for x in batch]
        self.learn(set().union(*parts))
        for x in parts:
            yield sum(map(self.known.__getitem__, x))


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row of ``docs``.

    ``model`` is the content of a sentencepiece model file. Needs the columns
    ``doc_id`` and ``text``; others are ignored. A null text counts as empty:
    0 bytes, 0 tokens. Repeated rows are counted each; an empty table gives an
    empty result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = FragmentCounter(model)
        for batch in batches:
            for part in texts.slices(batch):
                sizes, totals = [], []
                short, at = [], []
                for text in part.column("text").to_pylist():
                    data = (text or "").encode()
                    sizes.append(len(data))
                    if len(data) <= texts.CHUNK_BYTES or not counter.cuts:
                        at.append(len(totals))
                        short.append(text or "")
                        totals.append(0)
                    else:  # later pieces begin with the space that the encoder adds
                        cut = texts.pieces(data.replace(SPACE.encode(), b" "))
                        own = [x.decode()[1 if k else 0:] for k, x in enumerate(cut)]
                        totals.append(sum(n for x in own for n in counter.counts([x])))
                for k, n in zip(at, counter.counts(short)):
                    totals[k] = n
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(totals, pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, COUNTS)


def document_token_counts(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None, limit: int = 4096
) -> DataFrame:
    """Size of every document in tokens, and whether it exceeds a context of ``limit`` tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        counts = count_tokens(texts.documents(spark, source_dir), f.read())
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
