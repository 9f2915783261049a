"""Packing documents into training sequences of a fixed number of tokens.

How well documents fit together depends only on how many there are of each
length, and there are no more lengths than tokens in a sequence. So the jobs
count the lengths, solve that small problem once, and deal the documents out to
the places it found; nothing else is gathered, however many documents there are.

The solution comes from bin completion: around the largest length left, it tries
the undominated fillings of the rest of the sequence, the fullest first, repeats
a filling as often as the counts allow, and abandons a branch once its waste
rules out an improvement on the best packing so far. That starts as the packing
of best-fit decreasing.
"""

from __future__ import annotations

import base64
import functools
import json
import re
import zlib
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trigrove.llm.tasks import prepare
from trigrove.session import materialize

END = 0  # the id that closes every document
SEQUENCE = 2048

# How byte-level BPE cuts a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space so long that matching it against PATTERN would exceed the matcher's stack.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")

# Lengths in a sequence with how often each occurs, and the number of such sequences.
Filling = tuple[dict[int, int], int]


class Ranks(NamedTuple):
    """A rank file's bytes (a token in Base64 and its id on each line) and the tokens added to it, which no merge makes."""

    merged: bytes
    added: tuple[tuple[str, int], ...]


@functools.lru_cache(maxsize=2)
def _encoding(ranks: Ranks) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.merged.splitlines() if line)
    return tiktoken.Encoding("byte-bpe", pat_str=PATTERN, special_tokens=dict(ranks.added),
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def read_ranks(path: str) -> Ranks:
    """The rank file at ``path`` and the added tokens of the JSON file beside it, which travel with the jobs."""
    tokenizer = json.loads(Path(path).with_suffix(".json").read_text("utf-8"))
    return Ranks(Path(path).read_bytes(), tuple((t["content"], t["id"]) for t in tokenizer["added_tokens"]))


def token_ids(text: str, ranks: Ranks) -> np.ndarray:
    """The ids of a whole text. Very long white space is merged as the one part that PATTERN makes of it."""
    encoding, parts, at = _encoding(ranks), [], 0
    for space in LONG_SPACE.finditer(text):
        # Its last character belongs to the word after it, if there is one.
        alone = space.end() == len(text) or any(text.startswith(token, space.end()) for token, _ in ranks.added)
        end = space.end() if alone else space.end() - 1
        parts += [encoding.encode_to_numpy(text[at:space.start()], allowed_special="all"),
                  np.array(encoding._encode_single_piece(text[space.start():end]), np.uint32)]
        at = end
    return np.concatenate([*parts, encoding.encode_to_numpy(text[at:], allowed_special="all")])


def cut(docs: DataFrame, ranks: Ranks, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE) -> DataFrame:
    """The pieces of each document: (id_col, piece, start, length, ids_crc32).

    A document is its text's ids and a closing 0. One of more than ``size``
    tokens is cut into pieces of ``size``, of which the first may be shorter.
    Null is an empty text.
    """
    prepare(docs.sparkSession)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for i, text in enumerate(batch.column("text")):
                ids = np.append(token_ids(text.as_py() or "", ranks), END).astype("<u4")
                first = len(ids) % size or size
                bounds = [0, *range(min(first, len(ids)), len(ids) + 1, size)]
                rows += [(i, n, a, b - a, zlib.crc32(ids[a:b])) for n, (a, b) in enumerate(pairwise(bounds))]
            doc, *rest = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(doc, pa.int64())), pa.array(rest[0], pa.int32()),
                 *(pa.array(x, pa.int64()) for x in rest[1:])],
                names=["id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(tokenise, f"id {kind}, piece int, start long, length long, ids_crc32 long")
            .withColumnRenamed("id", id_col))


def best_fit(counts: dict[int, int], size: int) -> list[Filling]:
    """Best-fit decreasing, for all documents of a length at a time."""
    groups: dict[int, list[tuple[dict[int, int], int]]] = {}  # by the room left
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r in groups if r >= length), default=size)
            filling, times = groups[room].pop() if room in groups else ({}, left // (size // length) or 1)
            if room in groups and not groups[room]:
                del groups[room]
            fit = min(room // length, max(1, left // times))
            used = min(times, left // fit)
            if used < times and filling:
                groups.setdefault(room, []).append((filling, times - used))
            groups.setdefault(room - fit * length, []).append(({**filling, length: fit}, used))
            left -= fit * used
    return [group for same in groups.values() for group in same]


def fillings(counts: dict[int, int], room: int, width: int) -> list[dict[int, int]]:
    """Up to ``width`` undominated ways to fill ``room``, the fullest first.

    A filling is dominated when a document in it can give way to a larger one
    that still fits, or another can be added.
    """
    lengths = sorted((n for n, c in counts.items() if c and n <= room), reverse=True)
    found: list[tuple[int, dict[int, int]]] = []
    steps = 0

    def extend(at: int, left: int, chosen: dict[int, int]) -> None:
        nonlocal steps
        steps += 1
        tried = 0
        for i in range(max(at, int(np.searchsorted(negative, -left))), len(lengths)):
            n = lengths[i]
            if chosen.get(n, 0) < counts[n]:
                extend(i, left - n, {**chosen, n: chosen.get(n, 0) + 1})
                tried += 1
                if steps > 40 * width or tried > width or len(found) >= width and found[-1][0] == 0:
                    break
        if not tried:
            larger = any(chosen.get(m, 0) < counts[m] for n in chosen
                         for m in lengths[int(np.searchsorted(negative, -(n + left))):int(np.searchsorted(negative, -n))])
            if not larger:
                found.append((left, chosen))

    negative = -np.array(lengths, np.int64)
    extend(0, room, {})
    found.sort(key=lambda f: f[0])
    return [chosen for _, chosen in found[:width]] or [{}]


def pack_lengths(counts: dict[int, int], size: int = SEQUENCE, width: int = 4, visits: int = 4000) -> list[Filling]:
    """Packs ``counts`` documents of each length into sequences of ``size``, as few as it finds.

    The search ends at the lower bound, or ``visits`` fillings after the end of
    its first branch, with the best packing so far; every document has a place
    in any case. A branch has no more steps than there are lengths, as each step
    uses one up.
    """
    counts = {int(n): int(c) for n, c in counts.items() if c}
    best = best_fit(counts, size)
    fewest = sum(times for _, times in best)
    bound = -(-sum(n * c for n, c in counts.items()) // size)
    # Each open branch: what was left before its last filling, the fillings so far, their number and their waste.
    branches = [(counts, (), 0, 0)]
    ended = False
    while branches and fewest > bound and visits > 0:
        before, taken, used, waste = branches.pop()
        whole, times = taken[1] if taken else ({}, 0)
        left = {n: c - times * whole.get(n, 0) for n, c in before.items() if c > times * whole.get(n, 0)}
        if not left:
            ended = True
            if used < fewest:
                fewest, best = used, _unlinked(taken)
            continue
        options = []
        largest = max(left)
        rest = {**left, largest: left[largest] - 1}
        for filling in fillings(rest, size - largest, width):
            whole = {**filling, largest: filling.get(largest, 0) + 1}
            times = min(left[n] // c for n, c in whole.items())
            spent = waste + times * (size - sum(n * c for n, c in whole.items()))
            visits -= ended
            if spent <= (fewest - 1) * size - sum(n * c for n, c in counts.items()):
                options.append((left, (taken, (whole, times)), used + times, spent))
        ended = ended or not options
        branches += reversed(options)
    return best


def _unlinked(taken: tuple) -> list[Filling]:
    out = []
    while taken:
        taken, filling = taken
        out.append(filling)
    return out


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """``pieces`` with a sequence_id and an offset in it; only the column ``length`` (1 to ``size``) matters.

    Other columns stay, whatever their names. Sequences have no gaps. An empty table gives an empty result.
    """
    prepare(pieces.sparkSession)
    # Written once, so that every row keeps its part and the texts are tokenised once.
    whole = F.struct(*(F.col(f"`{c}`") for c in pieces.columns)).alias("piece")
    rows = materialize(pieces.select(whole, "length", F.spark_partition_id().alias("part")), "pieces")
    shares = rows.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in shares.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # size rows at most
    # The places of a length, numbered from 0 across all fillings, in runs of as many as the filling repeats.
    places: dict[int, list[tuple[int, int, int]]] = {n: [] for n in counts}
    dealt, sequence = dict.fromkeys(counts, 0), 0
    for filling, times in pack_lengths(counts, size):
        offset = 0
        for n, repeats in filling.items():
            for _ in range(repeats):
                places[n].append((dealt[n], sequence, offset))
                dealt[n] += times
                offset += n
        sequence += times
    runs = {n: np.array(p).T for n, p in places.items()}

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        out = np.zeros((2, len(length)), np.int64)
        for n in np.unique(length):
            of = length == n
            first, at, offset = runs[n]
            run = np.searchsorted(first, rank[of], "right") - 1
            out[:, of] = at[run] + rank[of] - first[run], offset[run]
        return pa.StructArray.from_arrays([pa.array(x) for x in out], names=["sequence_id", "offset"])

    # A row's number among those of its length: the earlier parts' rows, then its own part's.
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = shares.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    own = Window.partitionBy("length", "part").orderBy("piece")
    ranked = (rows.withColumn("row", F.row_number().over(own)).join(before, ["length", "part"])
              .withColumn("place", place("length", F.col("before") + F.col("row") - 1)))
    return ranked.select("piece.*", "place.sequence_id", "place.offset")
