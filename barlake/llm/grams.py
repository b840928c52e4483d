"""Hashed byte n-grams of whole texts, and linear scores over them."""

from __future__ import annotations

import numpy as np

from barlake.llm import texts

BITS = 16


def gram_ids(data: bytes, bits: int = BITS) -> np.ndarray:
    """A number below ``2 ** bits`` for each 4 neighbouring bytes of ``data``, capitals lowered."""
    x = np.frombuffer(b" " + data.lower() + b"  ", np.uint8).astype(np.uint32)
    code = x[:-3] | x[1:-2] << 8 | x[2:-1] << 16 | x[3:] << 24
    return (code * np.uint32(2_654_435_761)) >> np.uint32(32 - bits)


def gram_counts(data: bytes, bits: int = BITS) -> np.ndarray:
    return sum((np.bincount(gram_ids(p, bits), minlength=1 << bits) for p in texts.pieces(data)), np.zeros(1 << bits))


def mean_weights(data: bytes, weights: np.ndarray, bits: int = BITS) -> np.ndarray:
    """For each row of ``weights``, its mean over the n-grams of the whole text."""
    total, n = np.zeros(len(weights)), 0
    for p in texts.pieces(data):
        ids = gram_ids(p, bits)
        total += [w.take(ids).sum(dtype=float) for w in weights]
        n += len(ids)
    return total / max(n, 1)
