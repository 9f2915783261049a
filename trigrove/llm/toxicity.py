"""Toxic passages as maximum-scoring segments of word log-odds.

Each word has a score: its log-odds between toxic and other texts, smoothed by a
Dirichlet prior. Words without evidence cost a little. A linear scan finds every
maximal segment of a text, that is every passage whose words add up to more than
any shorter or longer one around it. Extreme-value statistics tell how many such
segments chance alone gives in a text of that length, and a logistic curve turns
the significance of all passages together into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigrove.llm import sampling
from trigrove.llm.ngram_features import LETTERS, slices
from trigrove.llm.tasks import prepare
from trigrove.session import materialize

SURE = 3.0  # a passage is reported if chance gives exp(-SURE) such passages in a text
GAP = 0.5  # what a word without evidence takes from a passage


def words(text: str) -> list[bytes]:
    """The words in lower case; every ASCII character but a letter separates."""
    return text.encode("utf-8", "replace").translate(LETTERS.tobytes()).split()


def segments(found: list[int], scores: list[float], gap: float = GAP) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, last word, score) of a text.

    ``found`` holds the ascending positions of words with positive ``scores``;
    every other word scores ``-gap``. The scan keeps the candidates with the
    running total before and after each and joins one to an earlier candidate
    that starts lower and ends lower. Each candidate knows the last one before
    it that starts lower, so the search skips the others and all takes linear time.
    """
    kept: list[tuple[int, int, float, float, int]] = []  # first, last, total before, total after, that candidate
    total, last = 0.0, -1
    for at, score in zip(found, scores, strict=True):
        before = total - gap * (at - last - 1)
        total, last = before + score, at
        first, low = at, before
        while True:
            lower = len(kept) - 1
            while lower >= 0 and kept[lower][2] >= low:
                lower = kept[lower][4]
            if lower < 0 or kept[lower][3] >= total:
                kept.append((first, at, low, total, lower))
                break
            first, low = kept[lower][0], kept[lower][2]
            del kept[lower:]
    return [(first, end, after - low) for first, end, low, after, _ in kept]


@dataclass
class ToxicityModel:
    """``scores``: positive log-odds by word; ``decay`` and ``rate``: the extreme-value
    parameters; ``offset`` and ``slope``: the logistic curve over the significance."""

    scores: dict[bytes, float]
    decay: float = 1.0
    rate: float = 0.1
    offset: float = -3.0
    slope: float = 1.0

    def passages(self, text: str) -> tuple[list[tuple[int, int, float]], float]:
        """The passages of a text that chance hardly gives, and the significance of all together."""
        tokens = words(text)
        found = [i for i, w in enumerate(tokens) if w in self.scores]
        if not found:
            return [], 0.0
        # The expected number of segments that chance gives with at least this score.
        expected = np.log(self.rate * len(tokens))
        scored = [(self.decay * s[2] - expected, s) for s in segments(found, [self.scores[tokens[i]] for i in found])]
        return [s for sure, s in scored if sure > SURE], float(sum(sure for sure, _ in scored if sure > 0))

    def probability(self, significance: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.offset + self.slope * np.log1p(significance), -40, 40))))

    def score(self) -> Column:
        """A function of a text column: struct of score and passages (first word, last word, score)."""
        model = self

        @F.arrow_udf("score double, passages array<struct<first:int,last:int,score:double>>")
        def scan(texts: pa.Array) -> pa.Array:
            out = []
            for part in slices(texts):
                for text in part:
                    found, significance = model.passages(text)
                    out.append({"score": model.probability(significance),
                                "passages": [{"first": a, "last": b, "score": s} for a, b, s in found]})
            passage = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("score", pa.float64())])
            return pa.array(out, pa.struct([("score", pa.float64()), ("passages", pa.list_(passage))]))

        return scan


def _word_counts(sample: DataFrame) -> DataFrame:
    """Texts with each word by label: (word, toxic, other)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, label in zip(*(batch.column(n).to_pylist() for n in ("text", "label")), strict=True):
                seen[int(label > 0)].update(set(words(text)))
            every = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(every, pa.binary())] + [pa.array([seen[k][w] for w in every], pa.int64()) for k in (1, 0)],
                names=["word", "toxic", "other"])

    return (sample.select("text", "label").mapInArrow(count, "word binary, toxic long, other long")
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text",
        per_label: int = 10_000, max_words: int = 50_000, prior: float = 0.5, evidence: float = 2.0,
        least_odds: float = 2.0) -> ToxicityModel:
    """Learns from at most ``per_label`` labelled texts of each kind outside the test fold.

    A word counts once a text, and a repeated text once, with the label of its smallest id. Only words that
    three toxic texts hold count. The ``max_words`` words whose log-odds lie
    farthest above zero, and at least ``evidence`` standard errors, are kept.
    Log-odds under ``least_odds`` don't count: a text that repeats a common word
    would add them up.
    Without labelled texts of both kinds no text gets a passage.
    """
    prepare(docs.sparkSession)
    sample = materialize(sampling.sampled_texts(docs, labels, label_col, id_col, text_col, per_label)
                         .groupBy("text").agg(F.min_by("label", "id").alias("label")), "toxicity-sample")
    sizes = {int(r.label > 0): r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return ToxicityModel({})
    # A word's prior is its share of all texts, worth ``prior`` texts for each
    # text that holds it on average, so rare words need more evidence.
    toxic, other = F.col("toxic") + prior, F.col("other") + prior
    odds = F.log(toxic / (sizes[1] + 2 * prior - toxic)) - F.log(other / (sizes[0] + 2 * prior - other))
    scored = (_word_counts(sample).where("toxic > 2").withColumn("odds", odds)
              .withColumn("z", F.col("odds") / F.sqrt(1 / toxic + 1 / other))
              .where((F.col("odds") >= least_odds) & (F.col("z") >= evidence))
              .orderBy(F.desc("z"), "word").limit(max_words).collect())
    model = ToxicityModel({bytes(r.word): float(r.odds) for r in scored})
    return _calibrated(model, sample)


def _calibrated(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """``model`` with its curve fitted to the significance of the sampled texts, by Newton's method."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.passages(t)[1] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64()), batch.column("label").cast(pa.float64())],
                                             names=["significance", "label"])

    rows = np.array(sample.select("text", "label").mapInArrow(measure, "significance double, label double").collect())
    x = np.stack([np.ones(len(rows)), np.log1p(rows[:, 0])], 1)
    y = (rows[:, 1] > 0).astype(float)
    weights, ridge = np.zeros(2), np.diag([1e-3, 1e-1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ weights)
        weights += np.clip(step, -2, 2)
    model.offset, model.slope = float(weights[0]), float(weights[1])
    return model
