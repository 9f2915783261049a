"""Text quality by the votes of the nearest labelled neighbours.

A text becomes a point in a latent-semantic space: TF-IDF weighted counts of
its terms, of character-shape trigrams and of repeated words, projected on the
leading singular vectors of a labelled sample. The labelled points are few enough to go
to every task, where exact cosines with all of them are computed in blocks; the
nearest vote on the label, each weighted by its similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigrove.llm import sampling
from trigrove.llm.ngram_features import SHAPES, inverse_frequencies, slices, trigram_counts, unit_rows
from trigrove.llm.tasks import prepare

SHAPE_DIMS = 1000
REPEAT_DIMS = 24
TERM_DIMS = 1000
DIMS = SHAPE_DIMS + REPEAT_DIMS + TERM_DIMS
TERM_WEIGHT = 0.4  # of terms against shapes, since most terms tell the language and subject

SPREAD = np.uint64(0x9E3779B97F4A7C15)
BYTE_CODES = (np.arange(1, 257, dtype=np.uint64) * SPREAD) ^ (np.arange(1, 257, dtype=np.uint64) * SPREAD >> np.uint64(29))
PLACE_CODES = np.array([pow(0xD6E8FEB86659FD93, k, 1 << 64) for k in range(1, 65)], np.uint64)


def term_counts(texts: list[str]) -> np.ndarray:
    """A row of hashed counts of lower-case words for each text."""
    out = np.zeros((len(texts), TERM_DIMS), np.float32)
    encoded = [text.lower().encode("utf-8", "replace") + b"\n" for text in texts]
    b = np.frombuffer(b"".join(encoded), np.uint8)
    space = (b == 32) | ((b >= 9) & (b <= 13))
    first = np.flatnonzero(~space & np.append(True, space[:-1]))
    if len(first):
        place = np.arange(len(b)) - np.repeat(np.append(0, first), np.diff([0, *first, len(b)]))
        codes = np.where(space, np.uint64(0), BYTE_CODES[b] * PLACE_CODES[np.minimum(place, len(PLACE_CODES) - 1)])
        word = np.add.reduceat(codes, first)
        text_of = np.searchsorted(np.cumsum([len(e) for e in encoded]), first, "right")
        np.add.at(out, (text_of, ((word ^ (word >> np.uint64(32))) % np.uint64(TERM_DIMS)).astype(np.int64)), 1)
    return out


def features(texts: list[str]) -> np.ndarray:
    """Roots of the shares of shape trigrams and of terms, and how often words and lines repeat."""
    out = np.zeros((len(texts), DIMS), np.float32)
    for at, counts, weight in ((0, trigram_counts(texts, SHAPES, SHAPE_DIMS), 1), (DIMS - TERM_DIMS, term_counts(texts), TERM_WEIGHT)):
        out[:, at:at + counts.shape[1]] = weight * np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))
    for row, text in zip(out, texts, strict=True):
        for at, parts in ((SHAPE_DIMS, text.split()), (SHAPE_DIMS + 12, text.split("\n"))):
            if parts:
                # The share of parts that occurred before, in tenths; and that next to an equal one.
                row[at + round(10 * (1 - len(set(parts)) / len(parts)))] = 0.3
                row[at + 11] = sum(a == b for a, b in zip(parts, parts[1:], strict=False)) / len(parts)
    return out


@dataclass
class QualityModel:
    """``points``: unit vectors of the labelled texts; ``votes``: 1 for a good text, else 0."""

    idf: np.ndarray
    axes: np.ndarray
    points: np.ndarray
    votes: np.ndarray
    neighbours: int = 15

    def vote(self, texts: list[str]) -> np.ndarray:
        cosines = unit_rows(features(texts) * self.idf @ self.axes) @ self.points.T
        k = min(self.neighbours, len(self.points))
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosines, near, 1), 1e-6).astype(float) ** 4
        return (weight * self.votes[near]).sum(1) / weight.sum(1)

    def score(self) -> Column:
        """A function of a text column: the weighted share of votes for good, 0 to 1."""
        model = self

        @F.arrow_udf("double")
        def neighbours(texts: pa.Array) -> pa.Array:
            return pa.array(np.concatenate([np.empty(0), *(model.vote(part) for part in slices(texts))]))

        return neighbours


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text",
        per_label: int = 2000, rank: int = 64) -> QualityModel:
    """Learns from at most ``per_label`` labelled texts of each kind outside the test fold.

    Feature frequencies come from all of ``docs``. Without labelled texts every
    score is 0.5.
    """
    prepare(docs.sparkSession)
    idf = inverse_frequencies(docs.select(F.col(text_col).alias("text")), features, DIMS)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r for part in slices(batch.column("text")) for r in features(part) * idf]
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary()),
                                              batch.column("label").cast(pa.float64())], names=["vector", "label"])

    sample = sampling.sampled_texts(docs, labels, label_col, id_col, text_col, per_label)
    rows = sample.select("text", "label").mapInArrow(vectors, "vector binary, label double").collect()
    if not rows:
        return QualityModel(idf, np.zeros((DIMS, 1), np.float32), np.zeros((1, 1), np.float32), np.array([0.5]))
    matrix = np.stack([np.frombuffer(r.vector, np.float32) for r in rows])
    values, axes = np.linalg.eigh(matrix.T @ matrix)
    axes = np.ascontiguousarray(axes[:, np.argsort(-values)[:rank]], np.float32)
    return QualityModel(idf, axes, unit_rows(matrix @ axes).astype(np.float32), np.array([float(r.label > 0) for r in rows]))
