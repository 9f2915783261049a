"""Rearranged texts against plain string slicing, on made-up texts with markers, long and odd rows."""

import hashlib
from collections import Counter

from pyspark.sql import functions as F

from trigrove.llm import infilling, jobs


def by_hand(doc_id, text):
    text = text or ""
    n = len(text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        form, out, a, b = "plain", text, None, None
    elif h4 % 100 < 20:
        form, out = "spm", f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    else:
        form, out = "psm", f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"
    sha = [hashlib.sha256(t.encode()).hexdigest() for t in (out, text)]
    return (doc_id, n, form, a, None if a is None else b - a, *sha)


def made_up_texts():
    texts = [None, "", "a", "é𝄞" * 5, "<P", "x<M>y", "<S", "P>", "line\n" * 40_000, "ü" * 70_001, " <<P<S<M>"]
    return [(i, texts[i % len(texts)] and texts[i % len(texts)] * (1 + i // 40), "clash") for i in range(120)]


def test_texts_are_rearranged_and_rebuilt(spark, tmp_path):
    rows = made_up_texts() + [(None, "no id", None), (5, "<M", None), (5, "<M", None)]
    spark.createDataFrame(rows, "doc_id long, text string, form string").write.parquet(str(tmp_path / "documents.parquet"))
    got = jobs.infilling_texts(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    assert Counter(map(tuple, got.collect())) == Counter(by_hand(i, t) for i, t, _ in rows)
    assert {r.form for r in got.select("form").distinct().collect()} == {"plain", "psm", "spm"}


def test_only_cut_frames_change():
    text = "".join(chr(97 + i % 26) for i in range(1000))
    frames = infilling.compress(text, 100)
    made = infilling.rearrange(frames, "psm", 250, 700)
    assert len(set(frames.data) & set(made.data)) == 9  # all but the frame with the first cut
    assert "".join(made.read(0, made.ends[-1])) == f"<P>{text[:250]}<S>{text[700:]}<M>{text[250:700]}"
    assert "".join(infilling.restore(made, "psm")) == text
    assert "".join(frames.read(95, 305)) == text[95:305]
    assert infilling.compress("ab<", 3).find("<P>") == infilling.Frames([], []).find("<P>") == -1
    assert infilling.compress("xx<P>", 3).find("<P>") == 2


def test_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert infilling.fill_in_middle(empty).where(F.col("n") >= 0).collect() == []
