"""Hashed byte n-gram counts of whole texts, and in how many documents each occurs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE = 256  # documents whose counts are held at once


def _letters() -> np.ndarray:
    table = np.full(256, 32, np.uint8)
    table[128:] = np.arange(128, 256)
    for c in range(26):
        table[65 + c] = table[97 + c] = 97 + c
    return table


def _shapes() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[128:] = table[97:123] = ord("a")
    table[65:91] = ord("A")
    table[48:58] = ord("0")
    return table


# What a byte counts as. LETTERS: any ASCII character but a letter is a space,
# capitals are small. SHAPES: only the kind of letter or digit counts.
LETTERS, SHAPES = _letters(), _shapes()


def trigram_counts(texts: list[str], kinds: np.ndarray, dims: int) -> np.ndarray:
    """A row of ``dims`` hashed trigram counts for each text."""
    out = np.zeros((len(texts), dims), np.float32)
    for row, text in zip(out, texts, strict=True):
        b = kinds[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)].astype(np.uint32)
        mixed = (b[:-2] * np.uint32(0x9E3779B1)) ^ (b[1:-1] * np.uint32(0x85EBCA77)) ^ (b[2:] * np.uint32(0xC2B2AE3D))
        row += np.bincount((mixed * np.uint32(0x27D4EB2F) >> np.uint32(12)) % np.uint32(dims), minlength=dims)
    return out


def slices(texts: pa.Array, size: int = SLICE) -> Iterator[list[str]]:
    """The texts as lists of at most ``size``; null is an empty text."""
    for at in range(0, len(texts), size):
        yield [t or "" for t in texts.slice(at, size).to_pylist()]


def inverse_frequencies(texts: DataFrame, featurise: Callable[[list[str]], np.ndarray], dims: int) -> np.ndarray:
    """Smoothed inverse document frequency of each feature over all rows of ``texts`` (text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(dims + 1, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                seen[:dims] += (featurise(part) > 0).sum(0)
                seen[dims] += len(part)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dims + 1)), pa.array(seen)], names=["feature", "n"])

    counted = texts.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    totals = np.zeros(dims + 1)
    for feature, n in counted.collect():  # dims + 1 rows
        totals[feature] = n
    return np.log((1 + totals[dims]) / (1 + totals[:dims])).astype(np.float32) + np.float32(1)


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """The rows scaled to length one; rows of zeros stay."""
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
