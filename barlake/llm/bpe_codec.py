"""BPE encoding and decoding of whole texts, cut at forced boundaries.

Two neighbouring bytes that no vocabulary token holds side by side can never
be merged. Where such a pair also lies between two pre-tokens (white space,
or ASCII letters, digits and marks next to each other), the text is cut, the
fragments are encoded independently, and their ids and decoded tokens are
concatenated. Each distinct fragment is encoded once per task memory.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import texts

#: Words, and fragments, a worker remembers.
REMEMBERED = 250_000
#: Words whose ids are concatenated at once.
WORDS_AT_ONCE = 200_000


def byte_letters() -> dict[str, int]:
    """The characters that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves, the others for the
    characters from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def forced_boundaries(vocabulary: list[str], word_end: str) -> np.ndarray:
    """A 256 x 256 table: True where a cut between two bytes is certain."""
    inside = np.zeros((256, 256), bool)
    letters = byte_letters()
    for token in vocabulary:
        data = [letters[c] for c in token.removesuffix(word_end) if c in letters]
        for a, b in pairwise(data):
            inside[a, b] = True
    kind = np.array([1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 3 for b in range(128)])
    kind[list(b"\0\x1c\x1d\x1e\x1f")] = 0
    apart = np.zeros((256, 256), bool)
    apart[:128, :128] = (kind[:, None] != kind) & (kind[:, None] > 0) & (kind > 0)
    return apart & ~inside


class Remembered(dict):
    """Works out missing values, and keeps the first REMEMBERED of them."""

    def __init__(self, work_out: Callable):
        self.work_out = work_out

    def __missing__(self, key: bytes) -> tuple[bytes, bytes]:
        value = self.work_out(key)
        if len(self) < REMEMBERED:
            self[key] = value
        return value


class FragmentCodec:
    """Ids of words from their fragments, and with ``decoding`` their decoded text."""

    def __init__(self, spec: str, decoding: bool = True):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        model = json.loads(spec)
        #: Special tokens within texts stay special, as is the library's default.
        added = [re.escape(x["content"].encode()) for x in model["added_tokens"]]
        self.special = re.compile(b"|".join(added) or b"(?!)")
        table = forced_boundaries(list(model["model"]["vocab"]), model["model"].get("end_of_word_suffix") or "")
        self.cut = {bytes([a, b]) for a, b in np.argwhere(table).tolist()}
        self.decoding = decoding
        #: Words and fragments alike; most words are a single fragment.
        self.known = Remembered(self.encode_word)

    def encode_fragment(self, fragment: bytes) -> tuple[bytes, bytes]:
        ids = self.tokenizer.encode(fragment.decode(), add_special_tokens=False).ids
        data = np.array(ids, "<u4").tobytes()
        if not ids or not self.decoding:
            return data, b""
        return data, f"{self.tokenizer.decode(ids, skip_special_tokens=False)} ".encode()

    def encode_word(self, word: bytes) -> tuple[bytes, bytes]:
        at = [] if word.isalpha() or self.special.search(word) else [
            k for k in range(1, len(word)) if word[k - 1 : k + 1] in self.cut
        ]
        if not at:
            return self.encode_fragment(word)
        own = [self.known[word[a:b]] for a, b in pairwise([0, *at, len(word)])]
        return b"".join([x for x, _ in own]), b"".join([x for _, x in own])

    def encoded(self, text: bytes) -> Iterator[tuple[bytes, bytes]]:
        """Ids and decoded tokens of the text, some words at a time.

        White space is dropped by the vocabulary and ends every token. ASCII
        capitals are lowered first, as the vocabulary does itself, unless that
        would make a special token of ordinary text.
        """
        for piece in texts.pieces(text):
            low = piece.lower()
            words = (piece if self.special.search(low) else low).split()
            for at in range(0, len(words), WORDS_AT_ONCE):
                ids, decoded = zip(*map(self.known.__getitem__, words[at : at + WORDS_AT_ONCE]))
                yield b"".join(ids), b"".join(decoded)

    def digests(self, text: bytes) -> tuple[int, str, str]:
        n, ids, decoded, held = 0, hashlib.sha256(), hashlib.sha256(), b""
        for data, tokens in self.encoded(text):
            n += len(data) // 4
            ids.update(data)
            tokens = held + tokens
            decoded.update(tokens[:-1])  # no space behind the last token
            held = tokens[-1:]
        return n, ids.hexdigest(), decoded.hexdigest()

    def encode(self, text: bytes) -> np.ndarray:
        return np.frombuffer(b"".join([ids for ids, _ in self.encoded(text)]), "<u4")


def _selected(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def encode_documents(docs: DataFrame, spec: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every row of ``docs``, to train on.

    ``spec`` is the content of a tokenizers JSON file whose vocabulary drops
    white space. A null or empty text has no ids. Repeated rows are encoded
    each; columns other than ``doc_id`` and ``text`` are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = FragmentCodec(spec, decoding=False)
        for batch in batches:
            for part in texts.slices(batch):
                ids = [codec.encode((x or "").encode()).astype("i4") for x in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "token_ids"]
                )

    return _selected(docs).mapInArrow(encode, "doc_id long, token_ids array<int>")


def codec_digests(docs: DataFrame, spec: str) -> DataFrame:
    """Number of ids, and SHA-256 of the ids and of the decoded text, for every row of ``docs``.

    The ids are hashed as little-endian unsigned 32-bit integers. Null and
    empty texts give 0 ids and the digests of no bytes.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = FragmentCodec(spec)
        for batch in batches:
            for part in texts.slices(batch):
                found = [codec.digests((x or "").encode()) for x in part.column("text").to_pylist()]
                n, ids, decoded = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n, pa.int64()), pa.array(ids), pa.array(decoded)],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return _selected(docs).mapInArrow(digest, schema)


def vocabulary_spec(tokenizer_dir: str | None = None) -> str:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def document_codec_digests(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document, and keep digests to compare corpora and versions by."""
    return codec_digests(texts.documents(spark, source_dir), vocabulary_spec(tokenizer_dir))
