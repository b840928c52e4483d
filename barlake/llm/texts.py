"""Shared helpers: reading documents in Arrow tasks, safe cuts in long texts, folds and samples."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text that a task turns into Python objects at once.
CHUNK_BYTES = 1 << 20


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def fold(key: str, folds: int) -> Column:
    """The fold of a row: crc32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def hashed_share(key: str, share: Column | float) -> Column:
    """True for about ``share`` of the keys, chosen by their hash alone."""
    return F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 20)) < share * (1 << 20)


def slices(batch: pa.RecordBatch, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes each; one long row makes a slice of its own."""
    rows = max(1, int(batch.num_rows * size / max(batch.nbytes, 1)))
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def pieces(data: bytes, size: int = CHUNK_BYTES) -> Iterator[bytes]:
    """Cut long data right before a space, so that no word is divided.

    The pieces concatenate to the data. A stretch without spaces stays whole.
    """
    at = 0
    while len(data) - at > size:
        cut = data.find(b" ", at + size)
        while cut > 0 and data[cut - 1] == 32:
            cut = data.find(b" ", cut + 1)
        if cut < 0:
            break
        yield data[at:cut]
        at = cut
    yield data[at:] if at else data
