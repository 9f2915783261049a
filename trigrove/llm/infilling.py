"""Fill-in-the-middle training texts, rearranged in compressed frames.

A text is stored as frames of a fixed number of code points, each compressed on
its own, with the number of code points up to the end of each. Rearranging then
reads only the two frames that hold a cut; all others move as they are. The
result is again a row of frames, which one can seek in or decompress in order.

A rearranged text names its parts by three markers. In the form ``psm`` it is
``<P>`` prefix ``<S>`` suffix ``<M>`` middle, in the form ``spm`` ``<S>`` suffix
``<P>`` prefix ``<M>`` middle. Others stay ``plain``: empty texts, texts that
hold a marker already, and a share chosen by a hash of the id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigrove.llm.tasks import prepare
from trigrove.llm.zstd import pack, unpack
from trigrove.session import materialize

UNITS = 1 << 15  # code points in a frame
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ORDER = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
PLAIN_FROM = 90  # hundredths of the texts that are rearranged
SPM_BELOW = 20  # hundredths of those in the form spm


class Frames(NamedTuple):
    """Compressed parts of a text, and the number of code points up to the end of each."""

    data: list[bytes]
    ends: list[int]

    def read(self, start: int, stop: int) -> Iterator[str]:
        """The code points from ``start`` to ``stop``, from the frames that hold them."""
        begin = 0
        for data, end in zip(self.data, self.ends, strict=True):
            if begin < stop and start < end:
                yield unpack(data).decode()[max(0, start - begin):stop - begin]
            begin = end

    def part(self, start: int, stop: int) -> Frames:
        """The frames from ``start`` to ``stop``; only cut frames are decompressed."""
        out, begin = Frames([], []), 0
        for data, end in zip(self.data, self.ends, strict=True):
            a, b = max(begin, start), min(end, stop)
            if a < b:
                cut = (a, b) != (begin, end)
                out.data.append(pack(unpack(data).decode()[a - begin:b - begin].encode()) if cut else data)
                out.ends.append(b - start)
            begin = end
        return out

    def find(self, wanted: str) -> int:
        """Where ``wanted`` first stands, also across the end of a frame; -1 if it doesn't."""
        begin, tail = 0, ""
        for data, end in zip(self.data, self.ends, strict=True):
            text = tail + unpack(data).decode()
            if (at := text.find(wanted)) >= 0:
                return begin - len(tail) + at
            begin, tail = end, text[-len(wanted) + 1:]
        return -1


def compress(text: str, units: int = UNITS) -> Frames:
    """``text`` in frames of ``units`` code points."""
    parts = [text[at:at + units] for at in range(0, len(text), units)]
    return Frames([pack(part.encode()) for part in parts], [min(len(text), (i + 1) * units) for i in range(len(parts))])


_MARKERS = {marker: pack(marker.encode()) for marker in (PREFIX, SUFFIX, MIDDLE)}


def rearrange(frames: Frames, form: str, first: int, second: int) -> Frames:
    """The text cut at ``first`` and ``second``, with its parts in the order of ``form``."""
    size = frames.ends[-1]
    parts = {PREFIX: (0, first), MIDDLE: (first, second), SUFFIX: (second, size)}
    out, at = Frames([], []), 0
    for marker in ORDER[form]:
        part = frames.part(*parts[marker])
        out.data.extend([_MARKERS[marker], *part.data])
        at += len(marker)
        out.ends.extend([at, *(at + end for end in part.ends)])
        at = out.ends[-1]
    return out


def restore(frames: Frames, form: str) -> Iterator[str]:
    """The original text, piece by piece, from a rearranged text and its form."""
    size = frames.ends[-1] if frames.ends else 0
    if form == "plain":
        yield from frames.read(0, size)
        return
    order = ORDER[form]
    starts = [frames.find(marker) for marker in order]
    parts = {m: (a + len(m), b) for m, a, b in zip(order, starts, [*starts[1:], size], strict=True)}
    for marker in (PREFIX, MIDDLE, SUFFIX):
        yield from frames.read(*parts[marker])


FRAMES = "data array<binary>, ends array<long>"


def store(docs: DataFrame, id_col: str, text_col: str, units: int = UNITS) -> DataFrame:
    """(id, n, marked, data, ends): each text in frames, its code points, and whether it holds a marker."""
    def frames_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [compress(text.as_py(), units) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "n", "marked")), pa.array([f.data for f in found], pa.list_(pa.binary())),
                 pa.array([f.ends for f in found], pa.list_(pa.int64()))], names=["id", "n", "marked", "data", "ends"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id", F.char_length("text").cast("long").alias("n"),
        (F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))).alias("marked"),
        "text")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(frames_of, f"id {kind}, n long, marked boolean, {FRAMES}")


def with_cuts(stored: DataFrame, seed: int = 1) -> DataFrame:
    """``stored`` with its form and the two cuts, by a hash of ``seed`` and the id; cuts are null in plain texts."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    h = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    places = [h[i] % (F.col("n") + 1) for i in (0, 1)]
    form = (F.when((F.col("n") == 0) | F.col("marked") | (h[2] % 100 >= PLAIN_FROM), "plain")
            .when(h[3] % 100 < SPM_BELOW, "spm").otherwise("psm"))
    cut = stored.withColumn("form", form)
    rearranged = F.col("form") != "plain"
    return cut.withColumns({"first": F.when(rearranged, F.least(*places)), "second": F.when(rearranged, F.greatest(*places))})


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1) -> DataFrame:
    """Every text rearranged: (id_col, n, form, prefix_chars, middle_chars, data, ends).

    ``data`` holds the compressed frames of the new text; decompressed in order,
    they give it in UTF-8. A null text is an empty one, rows with the same id and
    text give the same result, and other columns of ``docs`` don't matter.
    """
    prepare(docs.sparkSession)

    def rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = [], []
            for row in batch.select(["data", "ends", "form", "first", "second"]).to_pylist():
                frames = Frames(row["data"], row["ends"])
                if row["form"] != "plain":
                    frames = rearrange(frames, row["form"], row["first"], row["second"])
                data.append(frames.data)
                ends.append(frames.ends)
            kept = [batch.column(c) for c in ("id", "n", "form", "first", "second")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(data, pa.list_(pa.binary())), pa.array(ends, pa.list_(pa.int64()))],
                                             names=["id", "n", "form", "first", "second", "data", "ends"])

    stored = with_cuts(materialize(store(docs, id_col, text_col), "frames"), seed).drop("marked")
    kind = stored.schema["id"].dataType.simpleString()
    done = stored.mapInArrow(rearranged, f"id {kind}, n long, form string, first long, second long, {FRAMES}")
    return done.select(F.col("id").alias(id_col), "n", "form", F.col("first").alias("prefix_chars"),
                       (F.col("second") - F.col("first")).alias("middle_chars"), "data", "ends")


def digests(data: Column, ends: Column, form: Column) -> Column:
    """(output, restored): SHA-256 of a rearranged text and of the text rebuilt from it, frame by frame."""
    @F.arrow_udf("output string, restored string")
    def digest(datas: pa.Array, all_ends: pa.Array, forms: pa.Array) -> pa.Array:
        out: dict[str, list[str]] = {"output": [], "restored": []}
        for d, e, f in zip(datas, all_ends, forms, strict=True):
            frames = Frames(d.as_py(), e.as_py())
            for name, parts in (("output", map(unpack, frames.data)), ("restored", map(str.encode, restore(frames, f.as_py())))):
                total = hashlib.sha256()
                for part in parts:
                    total.update(part)
                out[name].append(total.hexdigest())
        return pa.StructArray.from_arrays([pa.array(v, pa.string()) for v in out.values()], names=list(out))

    return digest(data, ends, form)
