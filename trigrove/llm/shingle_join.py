"""Links documents whose sets of five-word shingles have a high Jaccard similarity.

The documents and their shingles form a sparse matrix, and its product with its
own transpose would hold the overlap of every two documents. The jobs compute
only the part of it that can matter:

1. The matrix is cut into blocks of columns. Each block counts in how many
   documents its shingles occur and drops those of a single document, which
   never add to an overlap.
2. Back in rows, a document's shingles are ordered from rare to frequent. Two
   documents of sizes m and n are only similar if they share enough shingles, so
   they must meet among the first of both; only these are compared. Most
   documents have nothing to compare.
3. Where many documents share a shingle, each is first compared to the one with
   the most frequent shingles, the likely original. Then those still unconnected
   are compared to the others, unless sizes and positions already bound the
   overlap below what the similarity needs. Every comparison counts the exact
   overlap, and every pair that this skips is either connected already or proven
   too different.

Shingles are 64-bit hashes. Documents with equal sets are one row of the matrix.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigrove.llm.components import components
from trigrove.llm.tasks import prepare
from trigrove.session import materialize

WORDS = 5
PERCENT = 75
BLOCK = 1 << 21  # entries of the matrix in a block
ROWS = 3000  # documents whose shingles a task holds at once
FREQUENT = 50_000  # shingles that are counted ahead, as one block could not hold their documents

U64 = np.uint64


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit over all 64."""
    for _ in range(2):
        x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(32))


BYTE_CODES = _mix(np.arange(1, 257, dtype=U64))
PLACE_CODES = _mix(np.arange(1001, 1001 + WORDS, dtype=U64)) | U64(1)
BASE = 0x9E3779B97F4A7C15


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of BASE and of its inverse modulo 2**64."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        powers = np.full(n, base, U64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The distinct shingles of each text, ascending.

    Words are what ASCII white space separates, with A-Z in lower case. A text
    with fewer than five words is one shingle, one without words has none.
    """
    encoded = [t.encode("utf-8", "replace") for t in texts]
    b = np.frombuffer(b"\n".join(encoded), np.uint8)
    b = b + ((b >= 65) & (b <= 90)) * np.uint8(32)
    space = np.concatenate([[True], (b == 32) | ((b >= 9) & (b <= 13)), [True]])
    start, end = np.flatnonzero(space[:-1] & ~space[1:]), np.flatnonzero(~space[:-1] & space[1:])
    powers, inverse = _powers(1 << max(20, len(b).bit_length()))
    sums = np.concatenate([np.zeros(1, U64), np.cumsum(BYTE_CODES[b] * powers[:len(b)])])
    word = _mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(U64))
    n = max(0, len(word) - WORDS + 1)
    shingle = _mix(sum((word[k:k + n] * PLACE_CODES[k] for k in range(WORDS)), np.zeros(n, U64)))
    bounds = np.searchsorted(start, np.cumsum([0] + [len(e) + 1 for e in encoded]))
    out = []
    for a, z in zip(bounds[:-1], bounds[1:], strict=True):
        short = _mix((word[a:z] * PLACE_CODES[:z - a]).sum(keepdims=True) + U64(z - a)) if a < z < a + WORDS else word[:0]
        out.append(np.unique(shingle[a:z - WORDS + 1]) if z - a >= WORDS else short)
    return out


def _batch_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sets of a batch, for a few megabytes of text at a time."""
    out, part, size = [], [], 0
    for text in texts:
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size > 1 << 20:
            out += shingle_sets(part)
            part, size = [], 0
    return out + (shingle_sets(part) if part else [])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``ROWS`` rows, which bounds the shingles held at once."""
    return (batch.slice(at, ROWS) for batch in batches for at in range(0, len(batch), ROWS))


def _row_code(grams: np.ndarray) -> int:
    """A hash of a whole set, which names its row of the matrix."""
    return int(_mix(_mix(grams + U64(len(grams))).sum(keepdims=True))[0].view(np.int64))


def shingle_rows(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, dict[int, int]]:
    """(id, size, row) of every document, row null without words; and the most frequent shingles with their counts."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            sets = _batch_sets(batch.column("text"))
            common, counts = np.unique(np.concatenate([np.empty(0, U64), *sets]), return_counts=True)
            often = counts >= max(16, len(sets) // 64)
            n, m = len(sets), int(often.sum())
            ids = pa.concat_arrays([batch.column("id"), pa.nulls(m, batch.column("id").type)])
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([len(s) for s in sets] + [None] * m, pa.int64()),
                 pa.array([_row_code(s) if len(s) else None for s in sets] + [None] * m, pa.int64()),
                 pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(common[often].view(np.int64))]),
                 pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(counts[often])])],
                names=["id", "size", "row", "gram", "n"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    found = materialize(texts.mapInArrow(measure, f"id {kind}, size long, row long, gram long, n long"), "shingle-rows")
    frequent = (found.where("gram is not null").groupBy("gram").agg(F.sum("n").alias("n"))
                .orderBy(F.desc("n"), "gram").limit(FREQUENT).collect())
    return found.where("size is not null").select("id", "size", "row"), {r.gram: r.n for r in frequent}


# A block of matrix entries: the shingle of each, the index of its row in
# ``rows`` and ``sizes``, and the shingle's count where it is known.
ENTRIES = "block long, grams binary, at binary, rows binary, sizes binary, counts binary"


def _entries(block: np.ndarray, grams: np.ndarray, at: np.ndarray, rows: np.ndarray, sizes: np.ndarray,
             counts: np.ndarray | None = None) -> pa.RecordBatch:
    """One row of ENTRIES for each value in ``block``."""
    order = np.argsort(block, kind="stable")
    names, first = np.unique(block[order], return_index=True)
    out = []
    for name, part in zip(names.tolist(), np.split(order, first[1:]) if len(names) else [], strict=True):
        used, index = np.unique(at[part], return_inverse=True)
        out.append({"block": name, "grams": grams[part].tobytes(), "at": index.astype(np.uint32 if len(used) >> 16 else np.uint16).tobytes(),
                    "rows": rows[used].tobytes(), "sizes": sizes[used].astype(np.int32).tobytes(),
                    "counts": None if counts is None else counts[part].astype(np.int64).tobytes()})
    schema = pa.schema([("block", pa.int64()), *((c, pa.binary()) for c in ("grams", "at", "rows", "sizes", "counts"))])
    return pa.RecordBatch.from_pylist(out, schema)


def _read_entries(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Grams, rows, sizes and counts (0: unknown) of all entries in the rows of ENTRIES."""
    parts = []
    for r in table.select(["grams", "at", "rows", "sizes", "counts"]).to_pylist():
        rows = np.frombuffer(r["rows"], np.int64)
        at = np.frombuffer(r["at"], np.uint32 if len(rows) >> 16 else np.uint16)
        grams = np.frombuffer(r["grams"], U64)
        counts = np.zeros(len(grams), np.int64) if r["counts"] is None else np.frombuffer(r["counts"], np.int64)
        parts.append((grams, rows[at], np.frombuffer(r["sizes"], np.int32)[at], counts))
    return tuple(map(np.concatenate, zip(*parts, strict=True)))


def comparable_rows(docs: DataFrame, text_col: str, blocks: int, frequent: dict[int, int], percent: int) -> DataFrame:
    """The rows that may be similar to another: (row, size, alone, weight, grams).

    ``grams`` are the shingles shared with other rows, from rare to frequent;
    ``alone`` is the number of the others, which come before them.
    """
    often = np.array(sorted(frequent), np.int64).view(U64)
    often_counts = np.array([frequent[g] for g in sorted(frequent)], np.int64)
    order = np.argsort(often)
    often, often_counts = often[order], often_counts[order]

    def columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            sets = {_row_code(s): s for s in _batch_sets(batch.column(0)) if len(s)}
            if not sets:
                continue
            rows, sizes = np.array(list(sets), np.int64), np.array([len(s) for s in sets.values()])
            grams, at = np.concatenate(list(sets.values())), np.repeat(np.arange(len(rows)), sizes)
            place = np.minimum(np.searchsorted(often, grams), max(0, len(often) - 1))
            known = often[place] == grams if len(often) else np.zeros(len(grams), bool)
            yield _entries((grams[~known] % U64(blocks)).astype(np.int64), grams[~known], at[~known], rows, sizes)
            if known.any():  # these go past the columns, with the documents that hold them
                yield _entries(-1 - rows[at[known]] % blocks, grams[known], at[known], rows, sizes,
                               often_counts[place[known]])

    def count(block: pa.Table) -> pa.Table:
        grams, rows, sizes, counts = _read_entries(block)
        if not counts[0]:
            order = np.argsort(grams, kind="stable")
            grams = grams[order]
            same = grams[1:] == grams[:-1]
            shared = np.concatenate([[False], same]) | np.concatenate([same, [False]])
            grams, rows, sizes = grams[shared], rows[order][shared], sizes[order][shared]
            order = np.lexsort((rows, grams))
            grams, rows, sizes = grams[order], rows[order], sizes[order]
            # Copies of a document in other batches are the same row.
            fresh = np.ones(len(grams), bool)
            fresh[1:] = (grams[1:] != grams[:-1]) | (rows[1:] != rows[:-1])
            grams, rows, sizes = grams[fresh], rows[fresh], sizes[fresh]
            _, index, number = np.unique(grams, return_inverse=True, return_counts=True)
            counts = number[index]
            grams, rows, sizes, counts = (x[counts > 1] for x in (grams, rows, sizes, counts))
        return pa.Table.from_batches([_entries(rows % blocks, grams, np.arange(len(rows)), rows, sizes, counts)])

    def compare(block: pa.Table) -> pa.Table:
        grams, rows, sizes, counts = _read_entries(block)
        order = np.lexsort((grams, counts, rows))
        grams, rows, sizes, counts = grams[order], rows[order], sizes[order], counts[order]
        fresh = np.ones(len(grams), bool)
        fresh[1:] = (grams[1:] != grams[:-1]) | (rows[1:] != rows[:-1])
        grams, rows, sizes, counts = grams[fresh], rows[fresh], sizes[fresh], counts[fresh]
        names, first, shared = np.unique(rows, return_index=True, return_counts=True)
        size = sizes[first].astype(np.int64)
        # A similar document shares ``percent`` of these shingles at least, so it holds one of the first ones.
        reach = size - -(-percent * size // 100) + 1 > size - shared
        weight = np.add.reduceat(counts, first) / size if len(first) else np.empty(0)
        return pa.table({
            "row": pa.array(names[reach], pa.int64()), "size": pa.array(size[reach]),
            "alone": pa.array((size - shared)[reach]), "weight": pa.array(weight[reach], pa.float64()),
            "grams": pa.array([grams[a:a + n].view(np.int64) for a, n in zip(first[reach], shared[reach], strict=True)],
                              pa.list_(pa.int64()))})

    entries = docs.select(text_col).mapInArrow(columns, ENTRIES)
    counted = entries.groupBy("block").applyInArrow(count, ENTRIES)
    rows = counted.groupBy("block").applyInArrow(
        compare, "row long, size long, alone long, weight double, grams array<long>")
    return materialize(rows, "comparable-rows")


def _enough(a: Column, b: Column, percent: int) -> Column:
    """The overlap that sets of sizes ``a`` and ``b`` need."""
    return F.ceil(percent * (a + b) / (100 + percent))


def _linked(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that are similar, by their exact overlap."""
    side = {s: rows.select(F.col("row").alias(s), F.col("size").alias(f"size_{s}"), F.col("grams").alias(f"grams_{s}"))
            for s in "ab"}
    overlap = F.size(F.array_intersect("grams_a", "grams_b"))
    union = F.col("size_a") + F.col("size_b") - overlap
    return (pairs.distinct().join(side["a"], "a").join(side["b"], "b")
            .where(100 * overlap >= percent * union).select("a", "b"))


def similar_rows(rows: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links (a, b) that connect every two similar rows of ``rows``, directly or through others."""
    size = F.col("size")
    first = (size - F.ceil(percent * size / 100) + 1 - F.col("alone")).cast("int")
    entries = rows.select("row", "size", "alone", "weight", F.posexplode(F.slice("grams", F.lit(1), first)).alias("i", "gram"))
    entries = materialize(entries.select("gram", "row", "size", "weight", (F.col("alone") + F.col("i")).alias("before")), "entries")
    centres = materialize(entries.groupBy("gram").agg(
        F.max(F.struct("weight", "row", "size")).alias("centre"), F.count("*").alias("n")).where("n > 1")
        .select("gram", F.col("centre.row").alias("centre"), F.col("centre.size").alias("centre_size")), "centres")
    near = entries.join(centres, "gram").where(
        (F.col("row") != F.col("centre"))
        & (100 * F.least("size", "centre_size") >= percent * F.greatest("size", "centre_size")))
    links = materialize(_linked(near.select(F.col("centre").alias("a"), F.col("row").alias("b")), rows, percent), "links")

    # What is left: documents that share a shingle with its centre's group but are not connected to it.
    found = materialize(components(links), "components")
    def grouped(df: DataFrame, row: str, group: str) -> DataFrame:
        named = found.select(F.col("node").alias(row), F.col("component").alias(group))
        return df.join(named, row, "left").withColumn(group, F.coalesce(group, row))

    placed = materialize(grouped(entries.drop("weight"), "row", "group"), "placed")
    centre_groups = grouped(centres.drop("centre_size"), "centre", "centre_group")
    apart = materialize(placed.join(centre_groups, "gram").where("group <> centre_group").select(
        "gram", *(F.col(c).alias(f"other_{c}") for c in ("row", "size", "before", "group"))), "apart")
    possible = F.least(F.col("size") - F.col("before"), F.col("other_size") - F.col("other_before"))
    rest = placed.join(apart, (placed["gram"] == apart["gram"]) & (F.col("group") != F.col("other_group"))
                       & (possible >= _enough(F.col("size"), F.col("other_size"), percent)))
    rest = rest.select(F.least("row", "other_row").alias("a"), F.greatest("row", "other_row").alias("b"))
    return links.unionByName(_linked(rest, rows, percent))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """The group of every document: (id_col, n_shingles, component_id).

    Two documents are linked when their shingle sets have a Jaccard similarity of
    ``percent`` hundredths or more; component_id is the smallest id that links
    lead to. A document without words is alone. Repeated ids are rows of their
    own, which links between their texts connect.
    """
    prepare(docs.sparkSession)
    sets, frequent = shingle_rows(docs, id_col, text_col)
    total = sets.agg(F.sum("size")).first()[0] or 0
    rows = comparable_rows(docs, text_col, total // BLOCK + 1, frequent, percent)
    groups = components(similar_rows(rows, percent))
    lowest = sets.where("row is not null").groupBy("row").agg(F.min("id").alias("id"))
    placed = materialize(lowest.join(groups, lowest["row"] == groups["node"], "left")
                         .select("row", "id", F.coalesce("component", "row").alias("component")), "placed-rows")
    named = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    named = materialize(placed.join(named, "component").select("row", "component_id"), "named-rows")
    return sets.join(named, "row", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
