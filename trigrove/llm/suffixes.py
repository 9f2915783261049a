"""Suffix sorting in two stages, with whole arrays at a time.

Only suffixes that are smaller than their successor are sorted directly. Every
other suffix is larger than its successor, so its place follows from that of the
successor: one scan of the buckets of equal first bytes, from the smallest, puts
each at the next place of its own bucket.
"""

from __future__ import annotations

import numpy as np


def words_at_all(text: np.ndarray, depth: int) -> np.ndarray:
    """The eight bytes at each position as one big-endian number; zeros follow the text, ``depth`` of them readable."""
    word = np.append(text, np.zeros(depth + 8, np.uint8)).astype(np.uint64)
    for span in (1, 2, 4):
        word = (word[:-span] << np.uint64(8 * span)) | word[span:]
    return word


def _before_successor(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that starts a byte later."""
    smaller = np.append(text[:-1] < text[1:], False)
    equal = np.flatnonzero(np.append(text[:-1] == text[1:], False))
    differs = np.append(np.flatnonzero(text[:-1] != text[1:]), len(text) - 1)
    smaller[equal] = smaller[differs[np.searchsorted(differs, equal)]]
    return smaller


def _sorted_directly(of: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """The positions ``of`` by their next ``depth`` bytes at least; later bytes are only read where earlier ones are equal."""
    order = of[np.argsort(words[of])]
    new = np.ones(len(order), bool)
    new[1:] = words[order[1:]] != words[order[:-1]]
    for at in range(8, depth, 8):
        tied = ~new
        tied[:-1] |= ~new[1:]
        rows = np.flatnonzero(tied)
        if not len(rows):
            break
        key, group = words[order[rows] + at], np.cumsum(new[rows])
        by_key = np.lexsort((key, group))
        order[rows], key = order[rows[by_key]], key[by_key]
        new[rows[1:]] |= key[1:] != key[:-1]
    return order


def suffix_order(text: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """All positions of ``text`` (bytes) in the order of their suffixes' first ``depth`` bytes.

    ``words`` comes from :func:`words_at_all`. Suffixes that agree so far are
    neighbours, in any order.
    """
    order = np.empty(len(text), np.int64)
    if not len(text):
        return order
    smaller = _before_successor(text)
    size = np.bincount(text, minlength=256)
    start = np.cumsum(size) - size
    direct = _sorted_directly(np.flatnonzero(smaller), words, depth)
    number = np.bincount(text[direct], minlength=256)
    order[np.repeat(start + size - np.cumsum(number), number) + np.arange(len(direct))] = direct
    head = start.copy()

    def induce(successors: np.ndarray) -> None:
        before = successors[successors > 0] - 1
        before = before[~smaller[before]]
        byte = text[before]
        by_byte = np.argsort(byte, kind="stable")
        count = np.bincount(byte, minlength=256)
        order[np.repeat(head - np.cumsum(count) + count, count) + np.arange(len(before))] = before[by_byte]
        head[:] += count

    induce(np.array([len(text)]))  # the empty suffix comes first
    for byte in np.flatnonzero(size):
        at = start[byte]
        while at < head[byte]:  # grows with runs of the same byte
            at, done = head[byte], at
            induce(order[done:at])
        induce(order[at:start[byte] + size[byte]])
    return order


def same_prefix(order: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix in ``order`` has a common prefix of ``length`` (8 or more) bytes with the one before it."""
    same = np.ones(len(order), bool)
    same[:1] = False
    for at in [*range(0, length - 8, 8), length - 8]:
        word = words[order + at]
        same[1:] &= word[1:] == word[:-1]
    return same
