"""Equal and similar texts against brute force, on made-up documents with copies, ties and odd rows."""

import hashlib
import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from trigrove.llm import components, duplicates, packing, shingle_join

SCHEMA = "doc_id long, text string, digest string"


def made_up_documents():
    """Random words, their exact copies, copies with a few changed words, and odd texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    texts = []
    for _ in range(40):
        base = rng.choices(words, k=rng.randint(3, 120))
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 1, 6])):
            copy = [rng.choice(words) if rng.random() < 0.02 else w for w in base]
            texts += [" ".join(copy), " ".join(copy).upper()]
    texts += [None, "", " \t\n", "É", "é", "one two", "ONE  two", "x" * 200_000, "a b c d e " * 20_000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return rows + rows[3:6] + [(None, texts[0], None)]


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_groups_of_equal_texts(spark):
    rows = made_up_documents()
    got = duplicates.duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(folded(text), []).append(-1 if i is None else i)
    want = Counter()
    for text, ids in groups.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        for n, i in enumerate(sorted(ids, reverse=True)):
            want[(i, max(ids), len(ids), n == 0, digest)] += 1
    assert Counter((-1 if r.doc_id is None else r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got) == want


def test_dropping_keeps_one_row_and_all_columns(spark):
    rows = made_up_documents()
    kept = duplicates.drop_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "digest"]
    best = {}
    for i, text, _ in rows:
        best[folded(text)] = max(best.get(folded(text), -1), -1 if i is None else i)
    assert Counter(r.doc_id for r in kept.collect()) == Counter(best.values())


def components_by_hand(rows):
    sets = []
    for _, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", folded(text))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    lowest = {}
    for (i, _, _), g in zip(rows, group):
        if i is not None:
            lowest[g] = min(i, lowest.get(g, i))
    return Counter((i, len(s), lowest.get(g)) for (i, _, _), s, g in zip(rows, sets, group))


def test_similar_documents_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK", 500)  # several blocks of columns
    rows = made_up_documents()
    got = shingle_join.similar_documents(spark.createDataFrame(rows, SCHEMA))
    assert Counter(map(tuple, got.collect())) == components_by_hand(rows)


def test_a_hot_group_with_an_original(spark):
    """Each made-up copy is similar to the original, but not to the other copies."""
    base = [f"b{i}" for i in range(200)]
    texts = [" ".join(base)] + [" ".join(w if i % 40 != n % 40 else f"c{n}" for i, w in enumerate(base)) for n in range(60)]
    rows = [(100 - i, t, None) for i, t in enumerate(texts)]
    got = shingle_join.similar_documents(spark.createDataFrame(rows, SCHEMA))
    assert Counter(map(tuple, got.collect())) == components_by_hand(rows)


def test_components_of_a_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)}


@pytest.mark.parametrize("job", [duplicates.duplicate_groups, duplicates.drop_duplicates, shingle_join.similar_documents])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).collect() == []


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    """Made-up texts, each with a copy that has one more word."""
    a, b, c = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(1, a), (2, a + " more"), (2, "a text of its own that nothing else is like"), (None, b), (None, b + " more"),
            (3, c), (3, c + " more"), (None, c + " again"), (None, None)]
    got = corpus_pipeline.distinct_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert Counter((r.doc_id, (r.text or "")[:2]) for r in got) == Counter([(1, "a0"), (2, "a "), (None, "b0"), (3, "c0"), (None, "")])


def test_columns_of_any_name_stay(spark):
    """Near duplicates go and pieces are packed without touching columns that are named like working ones."""
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, long, 11, "x", 7), (2, long + " more", 12, "y", 8), (3, "another text", 13, "z", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row long, `a.b` string, row int")
    left = corpus_pipeline.distinct_documents(spark, docs, "")
    assert left.columns == docs.columns and sorted(map(tuple, left.collect())) == [rows[0], rows[2]]
    pieces = spark.createDataFrame([(5, 1, "p", 3), (5, 2, "q", 4)], "length long, part int, `a.b` string, before int")
    packed = packing.pack(pieces)
    assert packed.columns == [*pieces.columns, "sequence_id", "offset"]
    assert sorted(tuple(r)[:4] for r in packed.collect()) == [(5, 1, "p", 3), (5, 2, "q", 4)]


@pytest.mark.parametrize("texts", [["one text of seven words in all"], ["a b c d e f", "u v w x y z"], ["the same seven words in each text"] * 29],
                         ids=["one", "unrelated", "equal"])
def test_tables_without_a_shared_shingle(spark, monkeypatch, texts):
    monkeypatch.setattr(shingle_join, "BLOCK", 2)  # several blocks of columns, some of them empty
    rows = [(i, text, None) for i, text in enumerate(texts)]
    got = shingle_join.similar_documents(spark.createDataFrame(rows, SCHEMA))
    assert Counter(map(tuple, got.collect())) == components_by_hand(rows)
