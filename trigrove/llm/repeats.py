"""Removes byte strings that an earlier document holds already, wherever they begin.

The text is cut so that equal strings of ``length`` bytes come together without
shuffling all of it:

1. Every window of ``length`` bytes is named by the least hash of the grams in it.
   Neighbouring windows mostly share their name, and equal windows always do. The
   names alone are shuffled to find those that several documents have.
2. Only windows with such names travel, in stretches of neighbours, and each
   distinct stretch once from each block of documents. A task sorts the suffixes
   of its stretches in two stages (see :mod:`trigrove.llm.suffixes`). Suffixes with
   a common prefix of ``length`` bytes are then neighbours, and the smallest
   document of each such group is what its windows are judged by.
3. The answers return to the blocks, which drop the bytes that they cover.

A passage that very many documents share is one stretch of each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigrove.llm.suffixes import same_prefix, suffix_order, words_at_all
from trigrove.llm.tasks import prepare
from trigrove.llm.zstd import pack, pack_numbers, unpack, unpack_numbers
from trigrove.session import materialize

LENGTH = 50
BLOCK = 8 << 20  # bytes of text in a block of documents
NAMES = 64 << 20  # bytes of text whose names one task compares
STRETCHES = 8 << 20  # bytes of text whose stretches one task sorts
TASKS = 32  # at least
LAST = np.iinfo(np.int64).max  # where documents without an id stand

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
SPREAD = U64(0xD6E8FEB86659FD93)


def _spread(x: np.ndarray) -> np.ndarray:
    """Lets every bit depend on all others."""
    x = (x ^ (x >> U64(32))) * SPREAD
    return x ^ (x >> U64(29))


CODES = _spread(_spread(np.arange(1, 257, dtype=U64)))


def _least_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``length`` bytes the least hash of its grams, which are two fifths as long."""
    gram = max(1, 2 * length // 5)
    run, span, found, done = CODES[text], 1, np.zeros(len(text) + 1, U64), 0
    while True:  # joins runs of 1, 2, 4 ... bytes to grams
        factor = U64(pow(BASE, span, 1 << 64))
        if gram & span:
            found = found[:len(run) - done] * factor + run[done:]
            done += span
        if done == gram:
            break
        run, span = run[:-span] * factor + run[span:], 2 * span
    least, span, width = _spread(found), 1, length - gram + 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    return np.minimum(least[:len(least) - width + span], least[width - span:])


class Windows(NamedTuple):
    """Stretches of neighbouring windows of the same name."""

    first: np.ndarray
    last: np.ndarray
    name: np.ndarray


def stretches(text: np.ndarray, sizes: np.ndarray, length: int, part: int = 1 << 17) -> Windows:
    """The stretches of all windows that lie in one document; ``sizes`` are the documents' in bytes."""
    if len(text) < length:
        return Windows(*np.zeros((2, 0), np.int64), np.zeros(0, U64))
    least = np.concatenate([_least_hashes(text[at:at + part + length - 1], length) for at in range(0, len(text) - length + 1, part)])
    end = np.cumsum(sizes)
    edge = np.zeros(len(text) + 1, np.int8)  # windows that reach into the next document start here
    long = sizes > 0
    edge[np.maximum(end - length + 1, end - sizes)[long]] += 1
    edge[end[long]] -= 1
    inside = np.cumsum(edge[:len(least)], dtype=np.int8) == 0
    new = inside.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    stop = inside.copy()
    stop[:-1] &= new[1:] | ~inside[1:]
    first = np.flatnonzero(new)
    return Windows(first, np.flatnonzero(stop), _spread(least[first]))


class Block(NamedTuple):
    """Documents in a row: the place of each among all by its id, its size and the bytes of all."""

    rank: np.ndarray
    sizes: np.ndarray
    text: bytes


def _read_block(row: dict[str, Any]) -> Block:
    return Block(np.array([LAST if i is None else i for i in row["ids"]], np.int64), np.array(row["sizes"], np.int64), unpack(row["text"]))


def blocks_of(docs: DataFrame, id_col: str, text_col: str, size: int = BLOCK) -> DataFrame:
    """(block, ids, sizes, text): documents in blocks of about ``size`` bytes, compressed."""
    def collected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block, ids, texts, held = TaskContext.get().partitionId() << 32, [], [], 0

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "block": pa.array([block], pa.int64()), "ids": pa.array([ids], pa.list_(pa.int64())),
                "sizes": pa.array([[len(t) for t in texts]], pa.list_(pa.int64())), "text": pa.array([pack(b"".join(texts))], pa.binary())})

        for batch in batches:
            for i, text in zip(batch.column("id"), batch.column("text"), strict=True):
                ids.append(i.as_py())
                texts.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
                held += len(texts[-1])
                if held >= size:
                    yield done()
                    block, ids, texts, held = block + 1, [], [], 0
        if ids:
            yield done()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(collected, "block long, ids array<long>, sizes array<long>, text binary")


def _by(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct key with the places that have it."""
    order = np.argsort(keys, kind="stable")
    found, first = np.unique(keys[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, first[1:]) if len(found) else [], strict=True)


def shared_names(blocks: DataFrame, length: int, tasks: int) -> DataFrame:
    """(block, task, names): the names of windows that more than one document has."""
    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = _read_block(row)
                found = stretches(np.frombuffer(block.text, np.uint8), block.sizes, length)
                order = np.argsort(found.name, kind="stable")
                names, first, count = np.unique(found.name[order], return_index=True, return_counts=True)
                doc = np.searchsorted(np.cumsum(block.sizes), found.first[order], "right")
                several = doc[first] != doc[first + count - 1] if len(names) else np.zeros(0, bool)
                parts = [(task, names[of], several[of]) for task, of in _by((names % U64(tasks)).astype(np.int64))]
                yield pa.RecordBatch.from_pydict({
                    "task": pa.array([t for t, _, _ in parts], pa.int64()), "block": pa.array([row["block"]] * len(parts), pa.int64()),
                    "names": pa.array([(n >> U64(32)).astype(np.uint32).tobytes() for _, n, _ in parts], pa.binary()),
                    "several": pa.array([np.packbits(s).tobytes() for _, _, s in parts], pa.binary())})

    def compared(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        names = [np.frombuffer(r["names"], np.uint32) for r in rows]
        several = [np.unpackbits(np.frombuffer(r["several"], np.uint8), count=len(n)) for r, n in zip(rows, names, strict=True)]
        _, at, count = np.unique(np.concatenate(names), return_inverse=True, return_counts=True)
        shared = np.split((count[at] > 1) | (np.concatenate(several) > 0), np.cumsum([len(n) for n in names])[:-1])
        return pa.table({"block": group.column("block"), "task": group.column("task"),
                         "names": pa.array([n[s].tobytes() for n, s in zip(names, shared, strict=True)], pa.binary())})

    names = blocks.mapInArrow(named, "task long, block long, names binary, several binary")
    return names.groupBy("task").applyInArrow(compared, "block long, task long, names binary")


# Distinct stretches of a block: their numbers in it, sizes and bytes, and the first and
# last document of each. A row of its own (task below 0) says where each stretch starts.
STRETCH_ROWS = "task long, block long, starts binary, numbers binary, sizes binary, text binary, low binary, high binary"
# For each stretch by its number: how many windows from which on have ``low`` as their smallest document.
ANSWERS = "block long, starts binary, numbers binary, offsets binary, counts binary, low binary"


def _schema(fields: str) -> pa.Schema:
    return pa.schema([(f.split()[0], pa.int64() if f.endswith("long") else pa.binary()) for f in fields.split(", ")])


def _shared_stretches(row: dict[str, Any], length: int, name_tasks: int, tasks: int) -> list[dict[str, Any]]:
    """The STRETCH_ROWS of one block, whose ``marks`` are the names that others have, too."""
    block = _read_block(row)
    found = stretches(np.frombuffer(block.text, np.uint8), block.sizes, length)
    marks = [np.frombuffer(m["names"], np.uint32).astype(U64) | U64(m["task"] << 32) for m in row["marks"] or []]
    marked = np.isin((found.name >> U64(32)) | (found.name % U64(name_tasks) << U64(32)), np.concatenate([np.zeros(0, U64), *marks]))
    first, last, name = (x[marked] for x in found)
    numbers: dict[bytes, int] = {}
    number = np.array([numbers.setdefault(block.text[a:z], len(numbers))
                       for a, z in zip(first.tolist(), (last + length).tolist(), strict=True)], np.int64)
    if not len(number):
        return []
    rank = block.rank[np.searchsorted(np.cumsum(block.sizes), first, "right")]
    low, high = np.full(len(numbers), LAST), np.full(len(numbers), np.iinfo(np.int64).min)
    np.minimum.at(low, number, rank)
    np.maximum.at(high, number, rank)
    texts, once = list(numbers), np.unique(number, return_index=True)[1]
    rows = [{"task": -1 - row["block"], "block": row["block"], "starts": pack_numbers(first), "numbers": pack_numbers(number)}]
    for task, of in _by((_spread(name[once]) % U64(tasks)).astype(np.int64)):
        part = [texts[i] for i in of.tolist()]
        rows.append({"task": task, "block": row["block"], "numbers": pack_numbers(of), "sizes": pack_numbers(np.array([len(t) for t in part])),
                     "text": pack(b"".join(part)), "low": pack_numbers(low[of]), "high": pack_numbers(high[of])})
    return rows


def _smallest_documents(group: pa.Table, length: int) -> list[dict[str, Any]]:
    """The ANSWERS to the stretches of one task."""
    rows, texts, entry = group.to_pylist(), {}, []
    for row in rows:
        text, end = unpack(row["text"]), np.cumsum(unpack_numbers(row["sizes"])).tolist()
        entry.append(np.array([texts.setdefault(text[a:z], len(texts)) for a, z in zip([0, *end[:-1]], end, strict=True)], np.int64))
    low = np.full(len(texts), LAST)
    high = [unpack_numbers(row["high"]) for row in rows]
    for row, stretch in zip(rows, entry, strict=True):
        np.minimum.at(low, stretch, unpack_numbers(row["low"]))

    text = np.frombuffer(b"".join(texts), np.uint8)
    size = np.array([len(t) for t in texts], np.int64)
    start, windows = np.cumsum(size) - size, size - length + 1
    words = words_at_all(text, length + 8)
    order = suffix_order(text, words, length)
    stretch = np.repeat(np.arange(len(size)), size)  # of each position
    order = order[order < (start + windows)[stretch[order]]]  # without those that end before ``length`` bytes
    first = np.flatnonzero(~same_prefix(order, words, length))
    smallest = np.empty(len(text), np.int64)
    smallest[order] = np.repeat(np.minimum.reduceat(low[stretch[order]], first), np.diff(np.append(first, len(order))))

    # Neighbouring windows of a stretch with the same answer, as one run.
    order.sort()
    answer, of = smallest[order], stretch[order]
    first = np.flatnonzero(np.append(True, (answer[1:] != answer[:-1]) | (of[1:] != of[:-1])))
    count, answer, of, offset = np.diff(np.append(first, len(order))), answer[first], of[first], (order - start[of])[first]
    runs = np.searchsorted(of, np.arange(len(size) + 1))
    out = []
    for row, stretch, last in zip(rows, entry, high, strict=True):
        times = np.diff(runs)[stretch]
        at = np.arange(times.sum()) + np.repeat(runs[stretch] - np.cumsum(times) + times, times)
        number, wanted = np.repeat(unpack_numbers(row["numbers"]), times), answer[at] < np.repeat(last, times)
        if wanted.any():
            at = at[wanted]
            out.append({"block": row["block"], "numbers": pack_numbers(number[wanted]), "offsets": pack_numbers(offset[at]),
                        "counts": pack_numbers(count[at]), "low": pack_numbers(answer[at])})
    return out


def _covered(block: Block, answers: list[dict[str, Any]], length: int) -> np.ndarray:
    """Whether each byte of a block lies in a window that starts in a smaller document, too."""
    edge = np.zeros(len(block.text) + 1, np.int32)
    places = next((a for a in answers if a["starts"] is not None), None)
    known = [[unpack_numbers(a[c]) for c in ("numbers", "offsets", "counts", "low")] for a in answers if a["starts"] is None]
    if places and known:
        number, offset, count, low = map(np.concatenate, zip(*known, strict=True))
        order = np.argsort(number, kind="stable")
        number, offset, count, low = number[order], offset[order], count[order], low[order]
        start, stretch = unpack_numbers(places["starts"]), unpack_numbers(places["numbers"])
        first = np.searchsorted(number, stretch)
        times = np.searchsorted(number, stretch, "right") - first
        at = np.arange(times.sum()) + np.repeat(first - np.cumsum(times) + times, times)
        start = np.repeat(start, times)
        repeated = low[at] < block.rank[np.searchsorted(np.cumsum(block.sizes), start, "right")]
        begin = (start + offset[at])[repeated]
        np.add.at(edge, begin, 1)
        np.add.at(edge, begin + count[at][repeated] + length - 1, -1)
    return np.cumsum(edge[:-1]) > 0


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Every document without its repeats: (id_col, n_bytes, n_removed, n_spans, kept).

    A byte goes when it lies in a string of ``length`` (at least 8) bytes that also
    starts in a document with a smaller id. Overlaps count, and strings are judged on the
    input. ``kept`` is what is left of the UTF-8 text, which can lack a part of a
    character; n_spans counts the runs of bytes removed. Ids are whole numbers;
    documents without one come last, and those with the same id don't affect each
    other. A null text is empty.
    """
    prepare(docs.sparkSession)
    blocks = materialize(blocks_of(docs, id_col, text_col), "text-blocks")
    size = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    name_tasks, tasks = max(TASKS, size // NAMES), max(TASKS, size // STRETCHES)
    names = shared_names(blocks, length, name_tasks).where(F.octet_length("names") > 0)
    marks = materialize(names.groupBy("block").agg(F.collect_list(F.struct("task", "names")).alias("marks")), "shared-names")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(_shared_stretches(row, length, name_tasks, tasks), _schema(STRETCH_ROWS))

    def judge(group: pa.Table) -> pa.Table:
        if group.column("task")[0].as_py() < 0:  # says where stretches are, and passes
            return group.select(["block", "starts", "numbers"]).append_column("offsets", pa.nulls(len(group), pa.binary())).append_column(
                "counts", pa.nulls(len(group), pa.binary())).append_column("low", pa.nulls(len(group), pa.binary()))
        return pa.Table.from_pylist(_smallest_documents(group, length), _schema(ANSWERS))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = _read_block(row)
                gone = _covered(block, row["answers"] or [], length)
                text, out, at = np.frombuffer(block.text, np.uint8), [], 0
                for i, n in zip(row["ids"], row["sizes"], strict=True):
                    part, at = gone[at:at + n], at + n
                    spans = int(np.count_nonzero(part[1:] & ~part[:-1])) + int(part[:1].sum())
                    kept = text[at - n:at][~part] if spans else text[at - n:at]
                    out.append((i, n, int(np.count_nonzero(part)), spans, kept.tobytes()))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)],
                                                 names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    answers = blocks.join(marks, "block").mapInArrow(cut, STRETCH_ROWS).groupBy("task").applyInArrow(judge, ANSWERS)
    answers = materialize(answers.groupBy("block").agg(F.collect_list(F.struct(
        "starts", "numbers", "offsets", "counts", "low")).alias("answers")), "repeats")
    done = blocks.join(answers, "block", "left").mapInArrow(
        drop, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return done.withColumnRenamed("id", id_col)
