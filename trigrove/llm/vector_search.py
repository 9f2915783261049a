"""Exact top-k inner products with the three-phase uniform threshold algorithm.

A score is the sum of what a few groups of components contribute, and each group
is a ranked list of its own. First, the best entries of every list are scored
whole; the k-th best of these scores is a cutoff that the answer cannot fall
below. An entry that reaches the cutoff must reach an equal share of it in at
least one list, so the second phase collects just those entries, and the third
adds up their remaining parts. The result is exact.

Vectors and queries travel in blocks, and every pair of blocks is one step of
work, so neither side has to fit on a single machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trigrove.llm.tasks import prepare
from trigrove.session import materialize

LISTS = 4
ROWS = 4096  # vectors in a block
QUERIES = 1024  # queries in a block


def integer_vectors(rows: DataFrame, id_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """(id, vector) with each component x as floor(scale * x).

    Leaves out vectors that are null or hold a null or non-finite component. Of
    rows with the same id, the one with the largest vector counts.
    """
    x = F.col(vector_col)
    usable = F.coalesce(F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))), F.lit(False))
    scaled = F.transform(F.when(usable, x), lambda v: F.floor(v.cast("double") * scale))
    return (rows.select(F.col(id_col).alias("id"), scaled.alias("vector")).where("id is not null and vector is not null")
            .groupBy("id").agg(F.max("vector").alias("vector")))


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """(ids, matrix, width) with up to ``rows`` vectors each; shorter ones are filled up with zeros."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.slice(at, rows)
                lists = part.column("vector").to_pylist()
                matrix = np.zeros((len(lists), max(map(len, lists))), np.int64)
                for row, values in zip(matrix, lists, strict=True):
                    row[:len(values)] = values
                yield pa.RecordBatch.from_pydict({
                    "ids": [part.column("id").to_numpy(zero_copy_only=False).astype(np.int64).tobytes()],
                    "matrix": [matrix.tobytes()], "width": pa.array([matrix.shape[1]], pa.int32())})

    return vectors.mapInArrow(pack, "ids binary, matrix binary, width int")


def _lists(queries: dict, block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of both blocks, and the score of each query and vector by list."""
    of, ids = (np.frombuffer(b, np.int64) for b in (queries["query_ids"], block["ids"]))
    width = min(queries["query_width"], block["width"])
    a = np.frombuffer(queries["query_matrix"], np.int64).reshape(len(of), -1)[:, :width]
    b = np.frombuffer(block["matrix"], np.int64).reshape(len(ids), -1)[:, :width]
    # Doubles hold these sums exactly, and multiply faster, until they pass 2**53.
    if width and float(np.abs(a).max()) * float(np.abs(b).max()) * width < 2 ** 53:
        a, b = a.astype(float), b.astype(float)
    elif width and (np.abs(a.astype(float)) @ np.abs(b.astype(float)).T).max() >= 2 ** 63:
        raise OverflowError("inner products of these vectors exceed 64 bits")
    return of, ids, np.stack([a[:, part] @ b[:, part].T for part in np.array_split(np.arange(width), LISTS)])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each of ``queries`` its ``k`` best among ``vectors``: (query_id, rank, vec_id, score).

    Both have (id, vector) with unique ids and whole numbers. A query never
    finds its own id. Ties go to the smaller id; with fewer than ``k`` other
    vectors, all are returned. A score beyond 64 bits is an error.
    """
    spark = vectors.sparkSession
    prepare(spark)
    blocks = materialize(_blocks(vectors, ROWS), "vector-blocks")
    asked = materialize(_blocks(queries, QUERIES).withColumn("block", F.monotonically_increasing_id()), "query-blocks")
    asked = asked.select("block", *(F.col(c).alias(f"query_{c}") for c in ("ids", "matrix", "width")))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (p for batch in batches for p in batch.to_pylist()):
            of, ids, parts = _lists(pair, pair)
            whole = parts.sum(0)
            n = min(k + 1, len(ids))  # one more, as the query itself may be among them
            best = np.concatenate([np.argpartition(-p, n - 1, axis=1)[:, :n] for p in parts], 1)
            row = np.repeat(np.arange(len(of)), best.shape[1])
            entries = np.unique(np.stack([row, best.ravel()]), axis=1)
            entries = entries[:, of[entries[0]] != ids[entries[1]]]
            scores = whole[entries[0], entries[1]].astype(np.int64)
            order = np.lexsort((-scores, entries[0]))
            rows, scores = entries[0][order], scores[order]
            near = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(near.sum(), pair["block"])), pa.array(of[rows[near]]), pa.array(scores[near])],
                names=["block", "query_id", "score"])

    seen = asked.crossJoin(blocks).mapInArrow(gather, "block long, query_id long, score long")
    best = Window.partitionBy("block", "query_id").orderBy(F.desc("score"))
    cutoffs = (seen.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
               .groupBy("block", "query_id").agg(F.min("score").alias("cutoff"), F.count("*").alias("n"))
               # With fewer than k entries in all lists, nothing can be ruled out.
               .withColumn("cutoff", F.when(F.col("n") >= k, F.col("cutoff")))
               .groupBy("block").agg(F.collect_list(F.struct("query_id", "cutoff")).alias("cutoffs")))  # QUERIES at most
    limited = materialize(asked.join(cutoffs, "block"), "limited-queries")

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (p for batch in batches for p in batch.to_pylist()):
            of, ids, parts = _lists(pair, pair)
            known = {c["query_id"]: c["cutoff"] for c in pair["cutoffs"]}
            limit = np.array([-np.inf if known.get(q) is None else known[q] for q in of.tolist()])
            row, column = np.nonzero((parts >= limit[:, None] / LISTS).any(0) & (of[:, None] != ids))
            scores = sum(p[row, column] for p in parts).astype(np.int64)
            enough = scores >= limit[row]
            yield pa.RecordBatch.from_arrays([pa.array(x[enough]) for x in (of[row], ids[column], scores)],
                                             names=["query_id", "vec_id", "score"])

    found = limited.crossJoin(blocks).mapInArrow(resolve, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
