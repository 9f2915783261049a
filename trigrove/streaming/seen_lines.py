"""Dropping lines that a corpus stream has delivered before, with little state.

Lines of a shard arrive mostly in runs, so the state keeps ranges of line
numbers instead of every number: it grows with the gaps, not with the lines. A
line that comes again is dropped however late it is. Each stretch of ``STRETCH``
line numbers has a state of its own, which spreads a large shard over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trigrove.session import ship_package

STRETCH = 1 << 20


def unseen(numbers: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which of ``numbers`` lie in no range ``first`` to ``last``; of equal ones the first."""
    at = np.searchsorted(first, numbers, "right") - 1
    new = (at < 0) | (numbers > np.append(last, 0)[at])
    once = np.zeros(len(numbers), bool)
    once[np.unique(numbers, return_index=True)[1]] = True
    return new & once


def with_numbers(numbers: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges with new numbers added, joined where no gap is left."""
    first, last = np.sort(np.append(first, numbers)), np.sort(np.append(last, numbers))
    apart = first[1:] > last[:-1] + 1
    return first[np.append(True, apart)], last[np.append(apart, True)]


def _marked(frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Each frame with which of its lines are new; the state then holds those too."""
    first, last = (np.array(x, np.int64) for x in (state.get if state.exists else ([], [])))
    for lines in frames:
        numbers = lines["line_no"].to_numpy()
        new = unseen(numbers, first, last)
        if new.any():
            first, last = with_numbers(numbers[new], first, last)
            yield lines, new
    state.update((first.tolist(), last.tolist()))


def _drop_seen(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    for lines, new in _marked(frames, state):
        yield lines.loc[new, ["shard", "line_no", "line"]]


def _count_unseen(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    counted = [(int(new.sum()), int(lines["malformed"].to_numpy(bool)[new].sum())) for lines, new in _marked(frames, state)]
    if counted:
        lines, malformed = map(sum, zip(*counted, strict=True))
        yield pd.DataFrame({"shard": [key[0]], "lines": [lines], "malformed": [malformed]})


def _with_state(stream: DataFrame, column: str, function: Callable, result: str) -> DataFrame:
    ship_package(stream.sparkSession)
    lines = stream.select("shard", "line_no", column, F.floor(F.col("line_no") / STRETCH).alias("stretch"))
    return lines.groupBy("shard", "stretch").applyInPandasWithState(
        function, result, "first array<bigint>, last array<bigint>", "append", GroupStateTimeout.NoTimeout)


def new_lines(stream: DataFrame) -> DataFrame:
    """``(shard, line_no, line)`` of each line of a stream when it comes for the first time."""
    return _with_state(stream, "line", _drop_seen, "shard string, line_no bigint, line string")


def new_line_counts(stream: DataFrame) -> DataFrame:
    """``(shard, lines, malformed)``: new lines and malformed ones among them, in several rows for a large shard.

    ``stream`` has ``shard``, ``line_no`` and the boolean ``malformed``. The texts
    of the lines are neither shuffled nor passed to Python.
    """
    return _with_state(stream, "malformed", _count_unseen, "shard string, lines bigint, malformed bigint")
