"""Language identification by the nearest centroid.

A text is the unit vector of its TF-IDF weighted letter trigrams. Each language
has several centroids, found by spherical k-means over a bounded sample of
labelled texts; a text gets the language of the centroid with the highest
cosine. A text that is much farther from that centroid than the texts it was
made of is rejected, as is any text without a letter. Short texts hold few
trigrams and lie farther from every centroid, so the limit falls with length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigrove.llm import sampling
from trigrove.llm.ngram_features import LETTERS, inverse_frequencies, slices, trigram_counts, unit_rows
from trigrove.llm.tasks import prepare

DIMS = 4096
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """``floors`` holds the lowest cosine that each centroid accepts for a long text."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    floors: np.ndarray

    def predict(self) -> Column:
        """A function of a text column: struct of lang, score (the cosine) and rejected."""
        idf, languages, centroids, floors = self.idf, np.array(self.languages, object), self.centroids, self.floors

        @F.arrow_udf("lang string, score double, rejected boolean")
        def nearest(texts: pa.Array) -> pa.Array:
            best, score, reach = [np.empty(0, int)], [np.empty(0)], [np.empty(0)]
            for part in slices(texts):
                cosines = vectors(part, idf) @ centroids.T
                best.append(cosines.argmax(1))
                score.append(cosines.max(1))
                reach.append(reachable(part))
            at, cosine = np.concatenate(best), np.clip(np.concatenate(score).astype(float), 0, 1)
            return pa.StructArray.from_arrays(
                [pa.array(languages[at], pa.string()), pa.array(cosine),
                 pa.array(cosine < floors[at] * np.concatenate(reach))],
                names=["lang", "score", "rejected"])

        return nearest


def vectors(texts: list[str], idf: np.ndarray) -> np.ndarray:
    counts = trigram_counts(texts, LETTERS, DIMS)
    return unit_rows(np.log1p(counts) * idf)


def reachable(texts: list[str]) -> np.ndarray:
    """The share of a long text's cosine that a text of this length can be expected to reach."""
    length = np.array([len(t) for t in texts], float)
    return np.sqrt(length / (length + 500))


def _cluster(rows: np.ndarray, clusters: int) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: unit centroids, and the cluster of each row."""
    # Start from rows far apart: each next one has the lowest cosine with those taken.
    chosen = [int((rows @ rows.mean(0)).argmax())]
    while len(chosen) < min(clusters, len(rows)):
        chosen.append(int((rows @ rows[chosen].T).max(1).argmin()))
    centroids = rows[chosen]
    for _ in range(20):
        nearest = (rows @ centroids.T).argmax(1)
        centroids = unit_rows(np.stack([rows[nearest == c].mean(0) if (nearest == c).any() else centroids[c]
                                        for c in range(len(centroids))]))
    return centroids, (rows @ centroids.T).argmax(1)


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        per_language: int = 1000, clusters: int = 4, slack: float = 0.5) -> LanguageModel:
    """Learns from the labelled rows of ``docs`` outside the test fold.

    Trigram frequencies come from all of them, the centroids of a language
    from at most ``per_language`` texts. A text is rejected when its cosine is
    under ``slack`` times the lowest among the texts of that language. Without
    labelled texts every text with a letter is of unknown language, and accepted.
    """
    prepare(docs.sparkSession)
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & ~sampling.held_out(F.col(id_col)))
    idf = inverse_frequencies(labelled.select(F.col(text_col).alias("text")),
                              lambda texts: trigram_counts(texts, LETTERS, DIMS), DIMS)

    def centroids_of(group: pd.DataFrame) -> pd.DataFrame:
        texts = group["text"].tolist()
        rows, reach = vectors(texts, idf), reachable(texts)
        filled = np.linalg.norm(rows, axis=1) > 0
        rows, reach = rows[filled], reach[filled]
        if not len(rows):
            return pd.DataFrame({"lang": [], "centroid": [], "floor": []})
        centroids, nearest = _cluster(rows, clusters)
        floor = float(((rows * centroids[nearest]).sum(1) / reach).min())
        return pd.DataFrame({"lang": group["label"].iloc[0], "centroid": [c.tolist() for c in centroids],
                             "floor": floor})

    sample = sampling.sampled_texts(docs, docs.select(id_col, lang_col), lang_col, id_col, text_col, per_language)
    found = (sample.groupBy("label").applyInPandas(centroids_of, "lang string, centroid array<float>, floor double")
             .collect())  # a few rows for each language
    if not found:  # one centroid at the origin, which is unknown and takes every text
        return LanguageModel(idf, [UNKNOWN], np.zeros((1, DIMS), np.float32), np.zeros(1))
    return LanguageModel(idf, [r.lang for r in found], np.array([r.centroid for r in found], np.float32),
                         np.array([r.floor for r in found]) * slack)


def language_of(text: Column, model: LanguageModel) -> Column:
    """The struct lang, score (0 to 1) and rejected of a text.

    A text that is null or has no letter has language ``und`` and score 0 and is rejected.
    """
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), model.predict()(text)).otherwise(nothing)
