"""Repeated strings against a plain search of all windows, and the suffix sort against plain sorting."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from trigrove.llm import jobs, repeats, suffixes


def by_hand(rows, length=50):
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    smallest = {}
    for i, text in texts:
        for at in range(len(text) - length + 1):
            window = text[at:at + length]
            smallest[window] = min(smallest.get(window, float("inf")), float("inf") if i is None else i)
    out = Counter()
    for i, text in texts:
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - length + 1):
            if smallest[text[at:at + length]] < (float("inf") if i is None else i):
                gone[at:at + length] = True
        spans = sum(1 for k in range(len(text)) if gone[k] and not (k and gone[k - 1]))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out[(i, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())] += 1
    return out


def made_up_documents():
    """Random prose with copied passages, whole copies, runs of one letter, and odd rows."""
    rng = random.Random(11)
    words = ["".join(rng.choices("aeiloué", k=rng.randint(1, 7))) for _ in range(500)]
    passages = [" ".join(rng.choices(words, k=k)) for k in (9, 12, 15, 60)]
    texts = []
    for n in range(150):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 60)))]
        for passage in rng.sample(passages, rng.choice([0, 1, 2])):
            at = rng.randint(0, 20)
            parts += [passage[at:], " ".join(rng.choices(words, k=rng.randint(0, 9)))]
        texts.append("".join(parts))
        if n % 10 == 0:
            texts += [texts[-1], texts[-1][5:], texts[-1] + "!"]
    texts += [None, "", "x" * 49, "x" * 50, "x" * 51, "x" * 3000, "ab" * 600, "b" + "ab" * 30, "é" * 25, "é" * 40, passages[3] * 3]
    order = list(range(len(texts)))
    rng.shuffle(order)
    rows = [(i, text, "clash") for i, text in zip(order, texts)]
    return rows + [(None, texts[0], None), (None, texts[1], None), (7, texts[5], None), (7, texts[5], None), (-3, texts[9], None)]


def test_removed_bytes_match_a_plain_search(spark, tmp_path):
    rows = made_up_documents()
    spark.createDataFrame(rows, "doc_id long, text string, block string").write.parquet(str(tmp_path / "documents.parquet"))
    got = jobs.unrepeated_texts(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    assert Counter(map(tuple, got.collect())) == by_hand(rows)


@pytest.mark.parametrize("rows", [[], [(1, None, "")], [(1, "one text " * 9, "")], [(1, "only", ""), (2, "short", "")]],
                         ids=["empty", "null", "one", "short"])
def test_little_text(spark, rows):
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, x string")).collect()
    assert sorted((r.doc_id, bytes(r.kept).decode(), r.n_removed) for r in got) == [(i, t or "", 0) for i, t, _ in rows]


@pytest.mark.parametrize("depth", [8, 50])
def test_suffixes_match_plain_sorting(depth):
    rng = random.Random(2)
    for size in (0, 1, 2, 7, 60, 400):
        for letters in (b"a", b"ab", bytes(range(256))):
            text = bytes(rng.choice(letters) for _ in range(size)) * 2
            array = np.frombuffer(text, np.uint8)
            words = suffixes.words_at_all(array, depth + 8)
            order = suffixes.suffix_order(array, words, depth)
            prefixes = [(text + bytes(depth))[i:i + depth] for i in order]
            assert sorted(order.tolist()) == list(range(len(text))) and prefixes == sorted(prefixes)
            assert suffixes.same_prefix(order, words, depth).tolist() == [
                k > 0 and prefixes[k] == prefixes[k - 1] for k in range(len(order))]
