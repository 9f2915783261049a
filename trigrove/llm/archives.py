"""Converts ARC web archives to WARC, and reads WARC archives back.

An ARC file opens with a version block, whose last line names the fields of the
header line before every record; the last field is the record's length. Each
record becomes a WARC record with an identifier, a type, a timestamp and a
payload digest made from what the ARC file has. A payload that another record
holds as well is written once and the others refer to it.

WARC files are written and read by Spark's own writers and readers, so any file
system that Spark knows will do.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trigrove.llm.tasks import prepare
from trigrove.session import materialize

END = b"\r\n\r\n"
BLANK_LINE = re.compile(rb"\r?\n\r?\n")  # old servers ended lines with a line feed alone
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REPEATED_FROM = 1000  # bytes from which an equal payload is worth a reference
RECORDS_PER_FILE = 5000

RECORD = {"record_id": pa.string(), "uri": pa.string(), "date": pa.string(), "address": pa.string(), "kind": pa.string(),
          "number": pa.int64(), "digest": pa.string(), "length": pa.int64(), "head": pa.binary(), "payload": pa.binary()}


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """The records of an ARC file, plain or gzipped: position, header fields by name, and block.

    Raises ValueError where a header line does not fit the version block.
    """
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    names, at = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"], 0
    while at < len(content):
        if content[at:at + 1] in b"\r\n":  # what separates the records
            at += 1
            continue
        stop = content.find(b"\n", at)
        line = content[at:stop].decode("utf-8", "replace").rstrip("\r")
        # The version block's own line already has the fields of its version: five or ten.
        count = len(names) if at else len(line.split(" "))
        values = line.rsplit(" ", count - 1)
        if stop < 0 or len(values) != count or not values[-1].isdigit():
            raise ValueError(f"no ARC header at byte {at}: {line[:200]}")
        block = content[stop + 1:stop + 1 + int(values[-1])]
        if len(block) < int(values[-1]):
            raise ValueError(f"the ARC record at byte {at} is cut short")
        if line.startswith("filedesc:"):
            names = block.decode("utf-8", "replace").strip().splitlines()[-1].split(" ")
        else:
            yield at, dict(zip(names, values, strict=True)), block
        at = stop + 1 + len(block)


def _split(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP head with its blank line, and the payload; a block without a head is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = BLANK_LINE.search(block)
    return (block[:end.end()], block[end.end():]) if end else (block, b"")


def _number(head: bytes, header: str) -> int | None:
    """The whole number in an HTTP header line, if there is one."""
    for line in head.decode("latin-1").split("\n"):
        name, _, value = line.partition(":")
        if name.lower() == header.lower() and value.strip().lstrip("-").isdigit():
            return int(value)
    return None


def _converted(archives: DataFrame, number_header: str, payloads: bool) -> DataFrame:
    """What a WARC record needs, for each record of ``archives`` (path, content)."""
    names = [n for n in RECORD if payloads or n in ("record_id", "number", "digest", "length")]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                rows = []
                for at, fields, block in arc_records(content.as_py()):
                    head, payload = _split(block)
                    d = fields["Archive-date"].ljust(14, "0")
                    rows.append({
                        "record_id": str(uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{at}")), "uri": fields["URL"],
                        "date": f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
                        "address": fields["IP-address"], "kind": fields["Content-type"],
                        "number": _number(head, number_header), "digest": hashlib.sha1(payload).hexdigest(),
                        "length": len(payload), "head": head, "payload": payload})
                yield pa.RecordBatch.from_pylist(rows, pa.schema([(n, RECORD[n]) for n in names]))

    types = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}
    return archives.select("path", "content").mapInArrow(convert, ", ".join(f"{n} {types[RECORD[n]]}" for n in names))


def _base32(digest: Column) -> Column:
    """Hex SHA-1 digests in Base32, as WARC headers have them."""
    @F.arrow_udf("string")
    def encode(values: pa.Array) -> pa.Array:
        return pa.array([base64.b32encode(bytes.fromhex(v)).decode() for v in values.to_pylist()], pa.string())

    return encode(digest)


def arc_to_warc(archives: DataFrame, path: str, number_header: str = "X-Record-Number") -> None:
    """Writes the records of ARC files as gzipped WARC files under ``path``.

    ``archives`` has the columns (path, content) of Spark's ``binaryFile``
    reader. Of HTTP records with equal payloads of at least 1000 bytes, the one
    with the highest number in its HTTP header ``number_header`` becomes a
    response, the others revisits that refer to it. Records that are not HTTP
    become resources. Records without a number rank lowest.
    """
    spark = archives.sparkSession
    prepare(spark)
    # The first pass only takes digests, so that no payload is shuffled to find the repeated ones.
    repeated = _converted(archives, number_header, payloads=False).where(F.col("length") >= REPEATED_FROM)
    originals = materialize(repeated.groupBy("digest", "length").agg(
        F.max(F.struct("number", "record_id")).alias("original"), F.count("*").alias("n")).where("n > 1")
        .select("digest", "length", F.col("original.record_id").alias("original")), "original-payloads")
    records = _converted(archives, number_header, payloads=True).join(originals, ["digest", "length"], "left")

    http = F.length("head") > 0
    revisit = http & F.col("original").isNotNull() & (F.col("original") != F.col("record_id"))
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    lines = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").when(http, "response").otherwise("resource")),
        F.concat(F.lit("WARC-Record-ID: <urn:uuid:"), "record_id", F.lit(">")),
        F.concat(F.lit("WARC-Date: "), "date"), F.concat(F.lit("WARC-Target-URI: "), "uri"),
        F.concat(F.lit("WARC-IP-Address: "), "address"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), _base32(F.col("digest"))),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {REVISIT}\r\nWARC-Refers-To: <urn:uuid:"), "original", F.lit(">"))),
        F.concat(F.lit("Content-Type: "), F.when(http, "application/http; msgtype=response").otherwise(F.col("kind"))),
        F.concat(F.lit("Content-Length: "), F.length(block).cast("string")))
    # A record ends with two line ends, which the text writer puts after each value.
    values = records.select(F.concat(lines, F.lit(END.decode()), block.cast("string")).alias("value"))
    values.write.option("lineSep", END.decode()).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path, compression="gzip")


def _warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of a WARC file, by their declared lengths: header fields in lower case, and block."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at = 0
    while at < len(content):
        stop = content.index(END, at)
        version, *lines = content[at:stop].decode("utf-8", "replace").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC header at byte {at}: {version[:200]}")
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start = stop + len(END)
        end = start + int(fields["content-length"])
        if content[end:end + len(END)] != END:
            raise ValueError(f"the WARC record at byte {at} does not end where it should")
        yield fields, content[start:end]
        at = end + len(END)


def read_warc(spark: SparkSession, path: str, number_header: str = "X-Record-Number") -> DataFrame:
    """The records of the WARC files under ``path``, without their payloads.

    Returns (record_id, record_type, uri, date, number, length, digest,
    refers_to_id). Length and digest (lower-case hex SHA-1) are those of the
    payload; a revisit has the digest of the payload it refers to and no length.
    Raises ValueError for a payload that does not match its digest.
    """
    prepare(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.int64() if n in ("number", "length") else pa.string()) for n in (
            "record_id", "record_type", "uri", "date", "number", "length", "digest", "refers_to_id")])
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for fields, block in _warc_records(content.as_py()):
                    head, payload = _split(block)
                    declared = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
                    whole = fields["warc-type"] != "revisit"
                    if whole and hashlib.sha1(payload).hexdigest() != declared:
                        raise ValueError(f"{fields['warc-record-id']} does not match its digest")
                    rows.append({
                        "record_id": fields["warc-record-id"], "record_type": fields["warc-type"],
                        "uri": fields["warc-target-uri"], "date": fields["warc-date"],
                        "number": _number(head, number_header), "length": len(payload) if whole else None,
                        "digest": declared, "refers_to_id": fields.get("warc-refers-to")})
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(read, "record_id string, record_type string, uri string, date string, number long, "
                                  "length long, digest string, refers_to_id string")


def with_originals(records: DataFrame) -> DataFrame:
    """Records of :func:`read_warc` with the ``refers_to`` number and the payload length of what revisits refer to."""
    records = materialize(records, "warc-records")
    originals = records.where("record_type <> 'revisit'").select(
        F.col("record_id").alias("refers_to_id"), F.col("number").alias("refers_to"), F.col("length").alias("original_length"))
    return (records.join(originals, "refers_to_id", "left")
            .withColumn("length", F.coalesce("length", "original_length")).drop("original_length"))
