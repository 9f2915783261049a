"""Subword ids and packing against the libraries, and the archive round trip."""

import gzip
import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from trigrove.llm import archives, packing, subwords
from trigrove.llm.tasks import prepare

TEXTS = [None, "", " ", "  a  b ", "the the\nthe\t.", "▁ a▁b", "日本語 🙂 é é", "x" * 5000, "word and word " * 3000,
         "<|endoftext|> <s>", "one<|endoftext|>two", "a   b \n  c"]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_subwords_equal_the_library(spark, tokenizers):
    import sentencepiece

    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    rng = random.Random(2)
    parts = [" ", "  ", "a", "the", "▁", "\n", "é", "日本", "tion", ".", " of"]
    texts = TEXTS + ["".join(rng.choices(parts, k=12)) for _ in range(500)]
    prepare(spark)
    model = subwords.read_model(path)
    ids = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string").select(
        "id", subwords.encode(F.col("text"), model).alias("ids"))
    got = {r.id: (r.ids, r.text) for r in ids.withColumn("text", subwords.decode(F.col("ids"), model)).collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for i, text in enumerate(texts):
        want = library.encode(text or "")
        assert got[i] == (want, library.decode(want))


def test_packed_pieces_equal_the_tokens(spark, tokenizers):
    from tokenizers import Tokenizer

    ranks = packing.read_ranks(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
    library = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    docs = spark.createDataFrame([(i % 9, t, 1) for i, t in enumerate(TEXTS * 3)], "doc_id long, text string, length int")
    rows = packing.pack(packing.cut(docs, ranks)).collect()
    want = Counter()
    for i, text in enumerate(TEXTS * 3):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        start = 0
        for piece, size in enumerate([len(ids) % 2048] * bool(len(ids) % 2048) + [2048] * (len(ids) // 2048)):
            want[(i % 9, piece, start, size, zlib.crc32(ids[start:start + size].tobytes()))] += 1
            start += size
    assert Counter(tuple(r)[:5] for r in rows) == want
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for place in places.values():
        ends = np.cumsum([n for _, n in sorted(place)])
        assert [o for o, _ in sorted(place)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(places) == -(-sum(r.length for r in rows) // 2048)


@pytest.mark.parametrize("text", [" " * 2_000_000, "a" + "\n" * 2_000_000 + "b", "x" + " " * 60_000 + "y" + "\t \u3000" * 30_000 + "<|endoftext|>",
                                  "\n" * 60_000 + " 'll", " " * 49_999 + "z"], ids=["spaces", "lines", "mixed", "suffix", "short"])
def test_very_long_white_space(tokenizers, text):
    from tokenizers import Tokenizer

    ranks = packing.read_ranks(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
    library = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    assert packing.token_ids(text, ranks).tolist() == library.encode(text, add_special_tokens=False).ids


def test_bin_completion_packs_what_best_fit_does_not():
    counts = {6: 1, 5: 1, 4: 1, 3: 2, 9: 1, 2: 3, 1: 1}
    for size, docs in ((10, counts), (100, {60: 3, 50: 2, 30: 3, 25: 4, 20: 2, 10: 1}), (7, {7: 5, 1: 3})):
        packed = packing.pack_lengths(docs, size)
        assert sum((Counter({n: c * times for n, c in f.items()}) for f, times in packed), Counter()) == Counter(docs)
        assert all(sum(n * c for n, c in f.items()) <= size for f, _ in packed)
        assert sum(t for _, t in packed) == -(-sum(n * c for n, c in docs.items()) // size)


def test_bin_completion_with_nearly_all_lengths():
    """Made-up documents that fill sequences by threes, with large counts."""
    rng, docs = random.Random(3), Counter()
    for _ in range(4000):
        a = rng.randint(49, 1900)
        b = rng.randint(20, 2038 - a)
        for n in (a, b, 2048 - a - b):
            docs[n] += rng.randint(200, 220)
    assert len(docs) > 1800
    packed = packing.pack_lengths(docs)
    assert sum((Counter({n: c * times for n, c in f.items()}) for f, times in packed), Counter()) == docs
    assert sum(t for _, t in packed) < sum(t for _, t in packing.best_fit(docs, 2048))


def test_packing_an_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, length long")).collect() == []


def arc(version, records):
    """A made-up ARC file of the given version."""
    names = {1: "URL IP-address Archive-date Content-type Archive-length",
             2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}[version]
    block = f"{version} 0 test\n{names}\n".encode()
    more = " 200 - - 0 x" if version == 2 else ""
    out = f"filedesc://x 0.0.0.0 20200102030405 text/plain{more} {len(block)}\n".encode() + block + b"\n"
    for url, body in records:
        out += f"{url} 192.0.2.1 20200102030405 text/html{more} {len(body)}\n".encode() + body + b"\n"
    return out


def test_archives_keep_every_payload(spark, tmp_path):
    def page(number, payload):
        return f"http://a.example/{number}", f"HTTP/1.1 200 OK\r\nX-Record-Number: {number}\r\n\r\n".encode() + payload

    long, tricky = b"p" * 1000, b"\r\n\r\nWARC/1.1\r\n\r\n\n\xff\xfe" * 70
    files = [("one", arc(1, [page(1, long), page(2, b""), page(3, b"short"), page(4, b"short"), ("dns:a.example", b"192.0.2.1")])),
             ("two", gzip.compress(arc(2, [page(5, long), page(6, tricky), page(7, tricky), page(5, long)])))]
    archives.arc_to_warc(spark.createDataFrame(files, "path string, content binary"), str(tmp_path / "warc"))
    rows = archives.with_originals(archives.read_warc(spark, str(tmp_path / "warc"))).collect()
    got = Counter((r.number, r.record_type, r.length, r.refers_to) for r in rows)
    assert got == Counter([
        (1, "revisit", 1000, 5), (2, "response", 0, None), (3, "response", 5, None), (4, "response", 5, None),
        (None, "resource", 9, None), (5, "response", 1000, None), (5, "revisit", 1000, 5),
        (6, "revisit", len(tricky), 7), (7, "response", len(tricky), None)])
    assert {r.date for r in rows} == {"2020-01-02T03:04:05Z"}


def test_heads_with_bare_line_feeds(spark, tmp_path):
    body = b"HTTP/1.0 200 OK\nX-Record-Number: 8\n\npay\r\n\r\nload"
    files = [("one", arc(1, [("http://a.example/8", body), ("http://a.example/9", b"HTTP/1.0 204 No Content\nX-Record-Number: 9")])),
             ("none", arc(2, []))]
    archives.arc_to_warc(spark.createDataFrame(files, "path string, content binary"), str(tmp_path / "warc"))
    rows = archives.with_originals(archives.read_warc(spark, str(tmp_path / "warc"))).collect()
    payload = b"pay\r\n\r\nload"
    assert {(r.number, r.length, r.digest) for r in rows} == {
        (8, len(payload), hashlib.sha1(payload).hexdigest()), (9, 0, hashlib.sha1(b"").hexdigest())}


def test_a_cut_archive_is_an_error():
    with pytest.raises(ValueError, match="cut short"):
        list(archives.arc_records(arc(1, [("http://a.example/", b"HTTP/1.1 200 OK\r\n\r\nabc")])[:-3]))
