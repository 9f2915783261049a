"""Classifiers by held-out accuracy, licence notices by example, and search against brute force."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from trigrove.llm import languages, licences, quality, sampling, toxicity, vector_search

SCHEMA = "doc_id long, text string, lang string, label string"
SYLLABLES = {"xa": ["ka", "to", "mi", "ru", "shi"], "xb": ["schl", "ung", "ein", "der", "keit"]}


def held_out(i):
    return zlib.crc32(str(i).encode()) % 5 == 0


@pytest.fixture(scope="module")
def rows():
    """Made-up texts in two made-up languages; every fourth is toxic ("grobnak"), every fifth junk."""
    rng = random.Random(3)
    out = []
    for i in range(600):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(15, 120))]
        if i % 4 == 0:
            words[rng.randrange(len(words))] = "Grobnak!"
        text = " ".join(words)
        out.append((i, "!! ".join(words).upper() if i % 5 == 0 else text, lang, "clash"))
    return out + [(1000, None, "xa", None), (1001, "", None, None), (1002, "123 !?", "xb", None), (1003, "ka" * 60_000, None, None),
                  (None, "ka to mi", "xa", None)]


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i % 5 != 0), int(i % 4 == 0)) for i in range(600)] + [(None, None, None)],
                                 "doc_id long, quality int, toxic int")


def test_languages(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r.found for r in docs.select(
        "doc_id", languages.language_of(F.col("text"), languages.fit(docs)).alias("found")).collect()}
    unseen = [r for r in rows[:600] if held_out(r[0])]
    assert sum(got[i].lang == lang and not got[i].rejected for i, _, lang, _ in unseen) == len(unseen) > 50
    for i in (1000, 1001, 1002):
        assert tuple(got[i]) == ("und", 0.0, True)


def test_toxicity(spark, rows, labels):
    docs = spark.createDataFrame(rows, SCHEMA)
    model = toxicity.fit(docs, labels)
    got = {r.doc_id: r.found for r in docs.select("doc_id", model.score()(F.col("text")).alias("found")).collect()}
    for i in filter(held_out, range(600)):
        assert (got[i].score >= 0.5) == (i % 4 == 0)
        assert bool(got[i].passages) == (i % 4 == 0)
    assert max(got[i].score for i in (1000, 1001, 1002, 1003)) < 0.5


def test_segments_are_maximal():
    # +3 at 0 and 2 join over a gap of 1; +1 at 9 is too far to add anything.
    assert toxicity.segments([0, 2, 9], [3.0, 3.0, 1.0], gap=1.0) == [(0, 2, 5.0), (9, 9, 1.0)]
    assert toxicity.segments([], []) == []


def test_quality(spark, rows, labels):
    docs = spark.createDataFrame(rows, SCHEMA)
    model = quality.fit(docs, labels)
    got = {r.doc_id: r.score for r in docs.select("doc_id", model.score()(F.col("text")).alias("score")).collect()}
    assert all((got[i] >= 0.3) == (i % 5 != 0) for i in filter(held_out, range(600)))
    assert all(0 <= s <= 1 for s in got.values())


def test_terms_are_whole_words_in_any_case():
    texts = ["Ab cd  ab\tÉ", "", " \n", "cd é ab AB", "abcd", "ba dc", "x" * 100_000 + " ab"]
    counts = quality.term_counts(texts)
    assert counts.sum(1).tolist() == [4, 0, 0, 4, 1, 2, 2]
    assert (counts[0] == counts[3]).all() and not (counts[0] * counts[4]).any() and not (counts[0] * counts[5]).any()
    assert quality.term_counts(["ab"])[0] @ counts[6] == 1


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "ka", None, None)], SCHEMA)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    row = docs.select(languages.language_of(F.col("text"), languages.fit(docs)).alias("l"),
                      toxicity.fit(docs, none).score()(F.col("text")).alias("t"),
                      quality.fit(docs, none).score()(F.col("text")).alias("q")).first()
    assert tuple(row.l) == ("und", 0.0, False) and row.t.score < 0.5 and row.q == 0.5
    empty = docs.where("false")
    assert empty.select(languages.language_of(F.col("text"), languages.fit(empty))).collect() == []


def test_licence_notices(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    docs = spark.createDataFrame([
        (1, f"Some words. More.\n{notice}"), (2, "They licensed it to us under a name of their own choice."), (3, None), (4, ""),
        (5, "released UNDER the mit license"), (6, " ".join(map(str, range(50_000))) + " " + notice)], "doc_id long, text string")
    got = {(r.doc_id, r.sentence, r.licence) for r in licences.find_notices(docs).collect()}
    assert got == {(1, 2, "Apache-2.0"), (5, 0, "MIT")}


def test_licence_notices_without_line_breaks(spark):
    docs = spark.createDataFrame([
        (1, 'Copyright 2020. Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
            "except in compliance with the License. You may obtain a copy."),
        (2, "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met: keep this notice.")], "doc_id long, text string")
    got = {(r.doc_id, r.sentence, r.licence) for r in licences.find_notices(docs).collect()}
    assert got == {(1, 1, "Apache-2.0"), (2, 0, "BSD-3-Clause")}


def test_every_notice_is_found(spark):
    texts = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(licences.NOTICES)], "doc_id long, text string")
    assert {r.doc_id for r in licences.find_notices(texts).collect()} == set(range(len(licences.NOTICES)))


def test_whole_licence_texts_and_headers(spark):
    """Texts as they stand in files: over several lines, behind comment marks, between other words."""
    header = ["This program is free software: you can redistribute it and/or modify", "it under the terms of the GNU General Public License as published by",
              "the Free Software Foundation, either version 3 of the License, or", "(at your option) any later version.", "",
              "This program is distributed in the hope that it will be useful,", "but WITHOUT ANY WARRANTY; without even the implied warranty of",
              "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the", "GNU General Public License for more details."]
    names = sorted(path.stem for path in licences.TEXTS.glob("*.txt"))
    whole = {name: (licences.TEXTS / f"{name}.txt").read_text("utf-8") for name in names}
    around = "Some other words stand here.\nAnd here\n"
    docs = [(name, around + text + "\n" + around) for name, text in whole.items()]
    docs += [("header", "x = 1\n" + "\n".join(f"# {line}" for line in header) + "\nimport this"),
             ("twice", whole["ISC"] + "\n" + around + whole["ISC"]),
             ("both", whole["MIT"] + "\n" + around + whole["Unlicense"]),
             ("wrapped", "Licensed under the Apache\nLicense, Version 2.0")]
    got = {}
    for r in licences.find_notices(spark.createDataFrame(docs, "doc_id string, text string")).collect():
        got.setdefault(r.doc_id, []).append((r.sentence, r.licence))
    for name in names:
        assert name in {licence for _, licence in got[name]}
    assert got["header"] == [(1, "GPL-3.0")]
    assert [licence for _, licence in got["twice"]] == ["ISC", "ISC"]
    assert {licence for _, licence in got["both"]} == {"MIT", "Unlicense"}
    assert got["wrapped"] == [(0, "Apache-2.0")]


def test_short_notices_that_reach_the_similarity(spark):
    docs = spark.createDataFrame([(1, "CC BY-SA 4.0"), (2, "Available under CC BY-NC 4.0."), (3, "CC BY 4.0")], "doc_id long, text string")
    got = {r.doc_id: (r.licence, round(r.similarity, 2)) for r in licences.find_notices(docs).collect()}
    assert got == {1: ("CC-BY-SA-4.0", 0.8), 2: ("CC-BY-NC-4.0", 0.83), 3: ("CC-BY-4.0", 0.75)}


def test_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "ROWS", 37)
    monkeypatch.setattr(vector_search, "QUERIES", 3)
    rng = random.Random(4)
    vectors = {i: [rng.choice([-0.5, -0.1, 0.0, 0.3, 0.9]) for _ in range(6)] for i in range(300)}
    odd = [(900, None), (901, [1.0, None, 1.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame([*vectors.items(), *list(vectors.items())[:9], *odd], "vec_id long, v array<double>")
    whole = vector_search.integer_vectors(table, "vec_id", "v")
    got = vector_search.top_k(whole, whole.where("id % 50 = 0"), 5).collect()
    ints = {i: [int(256 * x // 1) for x in v] for i, v in vectors.items()}
    want = set()
    for q in range(0, 300, 50):
        scores = sorted((-sum(a * b for a, b in zip(ints[q], v)), i) for i, v in ints.items() if i != q)[:5]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)}
    assert set(map(tuple, got)) == want and len(got) == 30


def test_search_with_few_vectors(spark):
    few = vector_search.integer_vectors(spark.createDataFrame([(0, [1.0]), (1, [2.0])], "i long, v array<float>"), "i", "v")
    assert [tuple(r) for r in vector_search.top_k(few, few.where("id = 0")).collect()] == [(0, 1, 1, 256 * 512)]
    assert vector_search.top_k(few.where("false"), few.where("false")).collect() == []


def test_segments_match_their_definition():
    """Each is the best segment of what the better ones leave, for made-up scores."""
    def best(scores, a, z):
        found = max(((sum(scores[i:j]), i - j, i) for i in range(a, z) for j in range(i + 1, z + 1)), default=(0, 0, 0))
        if found[0] <= 0:
            return []
        i, j = found[2], found[2] - found[1]
        return best(scores, a, i) + [(i, j - 1, found[0])] + best(scores, j, z)

    rng = random.Random(8)
    for _ in range(200):
        scores = [rng.choice([-1.0, -1.0, 1.37, 2.61, 0.53]) for _ in range(18)]
        hits = [i for i, s in enumerate(scores) if s > 0]
        got = toxicity.segments(hits, [scores[i] for i in hits], gap=1.0)
        assert [(a, z) for a, z, _ in got] == [(a, z) for a, z, _ in best(scores, 0, 18)]


def test_a_long_text_of_evidence_is_scanned_in_one_pass():
    hits = list(range(0, 600_000, 3))
    assert len(toxicity.segments(hits, [0.9] * len(hits))) == len(hits)


def test_a_sample_holds_the_lowest_hashes(spark):
    ids = spark.range(3000).select(F.col("id"), (F.col("id") % 7 == 0).cast("int").alias("label"))
    got = {(r.label, r.id) for r in sampling.bounded_sample(ids, "label", "id", 50).collect()}
    hashed = {0: [], 1: []}
    for r in ids.select("id", "label", F.xxhash64("id").alias("h")).collect():
        hashed[r.label].append((r.h, r.id))
    assert got == {(label, i) for label, rows in hashed.items() for _, i in sorted(rows)[:50]}
    assert sampling.bounded_sample(ids, "label", "id", 5000).count() == 3000


def test_scores_beyond_64_bits_are_an_error(spark):
    rows = [(i, [2**40, -2**40 + i]) for i in range(3)]
    vectors = spark.createDataFrame(rows, "id long, vector array<long>")
    with pytest.raises(Exception, match="exceed 64 bits"):
        vector_search.top_k(vectors, vectors).collect()
