"""SentencePiece encoding and decoding over a table of distinct words.

In the supported models no piece holds a space marker after another character,
so a text falls apart before each run of spaces and its words can be segmented
alone. Each task keeps a table of distinct words, segments every one once with
the sentencepiece library and joins the ids back by position. Words repeat so
often that this costs a fraction of segmenting the whole texts.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from trigrove.llm.ngram_features import slices

SPACE = "▁"  # how the models write a space
WORD = re.compile(f"[ {SPACE}]*[^ {SPACE}]+|[ {SPACE}]+")


@functools.lru_cache(maxsize=2)
def _processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def read_model(path: str) -> bytes:
    """The model file's bytes, which travel with the jobs, so that executors need no copy of the file.

    Raises ValueError for a model with pieces that reach across a space.
    """
    with open(path, "rb") as file:
        model = file.read()
    pieces = _processor(model)
    if any(re.search(f"[^{SPACE}]{SPACE}", pieces.id_to_piece(i)) for i in range(pieces.get_piece_size())):
        raise ValueError(f"{path} has pieces that cross spaces")
    return model


class _Numbered(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = at = len(self)
        return at


class WordTable:
    """The ids of distinct words, from all texts so far.

    It starts anew beyond ``limit`` words or ``characters`` in them, as a text without spaces is one word.
    """

    def __init__(self, model: bytes, limit: int = 150_000, characters: int = 4_000_000) -> None:
        self.pieces, self.limit, self.characters = _processor(model), limit, characters
        self._clear()

    def _clear(self) -> None:
        self.numbers, self.ids, self.ends, self.held = _Numbered(), np.empty(0, np.int32), np.zeros(1, np.int64), 0

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text ends."""
        if len(self.numbers) > self.limit or self.held > self.characters:
            self._clear()
        positions, ends = [], []
        for text in texts:
            # The library puts a space before a text unless it is empty.
            if text:
                positions.extend(map(self.numbers.__getitem__, WORD.findall(" " + text)))
            ends.append(len(positions))
        # It does the same with each word, which stands for the word's first space.
        new = [word[1:] for word in islice(self.numbers, len(self.ends) - 1, None)]
        self.held += sum(map(len, new))
        found = [ids or [self.pieces.piece_to_id(SPACE)] for ids in self.pieces.encode(new, num_threads=1)]
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.int32))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(sizes))

        at = np.array(positions, np.int64)
        start, size = self.ends[at], self.ends[at + 1] - self.ends[at]
        placed = np.concatenate([[0], np.cumsum(size)])
        return self.ids[np.arange(placed[-1]) + np.repeat(start - placed[:-1], size)], placed[np.array(ends, np.int64)]


def encode(text: Column, model: bytes) -> Column:
    """The ids of a text without begin or end ids, as the library gives them; null is an empty text."""
    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = WordTable(model)
        for texts in batches:
            parts = []
            for part in slices(texts, 1024):
                ids, ends = table.encode(part)
                parts.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids, pa.int32())))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return ids_of(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text that the library decodes from an array of ids; null gives null."""
    @F.arrow_udf("string")
    def text_of(lists: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(lists), 64):
            part = lists.slice(at, 64).to_pylist()
            texts = _processor(model).decode([x or [] for x in part], num_threads=1)
            out += [None if x is None else t for x, t in zip(part, texts, strict=True)]
        return pa.array(out, pa.string())

    return text_of(ids)
