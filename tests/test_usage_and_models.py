"""Usage, misspellings and the back-off model against plain calculations."""

import math
import os
from collections import defaultdict

import pytest
from conftest import GOLDEN, lines_df
from test_lookup import requests_df, scores_df

from trigrove.operators import backoff_model, misspellings, usage
from trigrove.plans import catalog, completions
from trigrove.sources import corpus


def one_error(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        off = [i for i in range(len(a)) if a[i] != b[i]]
        return len(off) == 1 or (len(off) == 2 and off[1] == off[0] + 1 and a[off[0]] == b[off[1]] and a[off[1]] == b[off[0]])
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def corrections(trigrams):
    """For every word all contexts are gone through."""
    counts, contexts = defaultdict(dict), defaultdict(list)
    for w1, w2, w3, n in trigrams:
        if n:
            counts[(w1, w2)][w3] = n
            contexts[w3].append((w1, w2))
    out = set()
    for word, held in contexts.items():
        found = []
        for other in counts[held[0]]:
            if one_error(word, other) and all(counts[c].get(other, 0) > counts[c][word] for c in held):
                found.append((-sum(counts[c][other] for c in held), other))
        if found:
            n, best = min(found)
            out.add((word, best, len(held), sum(counts[c][word] for c in held), -n))
    return out


def test_misspellings_by_hand(spark):
    texts = {"the": 9, "hte": 2, "th": 2, "thé": 1, "teh": 9, "eht": 1, "𝄞he": 1, "a": 3, "b": 4, "": 0}
    rows = [("x", "y", w, n) for w, n in texts.items() if w] + [("x", "z", "th", 5), ("x", "z", "the", 5), ("x", "z", "a", 0)]
    got = misspellings.likely_misspellings(spark.createDataFrame(rows, "w1 string, w2 string, w3 string, n bigint"))
    assert got.columns == ["word", "correction", "contexts", "word_n", "correction_n"]
    want = {("hte", "the", 1, 2, 9), ("thé", "the", 1, 1, 9), ("𝄞he", "the", 1, 1, 9), ("a", "b", 1, 3, 4)}
    assert {tuple(r) for r in got.collect()} == want == corrections(rows)


def test_misspellings_of_the_corpus(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = [tuple(r) for r in catalog.corpus_tables(spark, folder).trigrams.select("w1", "w2", "w3", "n").collect()]
    got = {tuple(r) for r in catalog.likely_misspellings(spark, folder).collect()}
    assert got == corrections(rows) and got


def test_keystrokes(spark):
    got = {r.request_id: tuple(r)[1:] for r in usage.keystroke_savings(requests_df(spark), scores_df(spark)).collect()}
    # "end" is the best candidate at once; request 7 has an unknown context, 8 wants no words, 10 chose a word that is no candidate.
    assert got == {1: (3, 0, 3), 2: (3, 0, 3), 7: (3, None, 0), 8: (3, None, 0), 9: (1, None, 0), 10: (1, None, 0)}
    share = usage.saved_share(usage.keystroke_savings(requests_df(spark), scores_df(spark))).first()
    assert (share.requests, share.letters, share.saved, share.share) == (6, 14, 6, 6 / 14)


@pytest.mark.parametrize("lines", [GOLDEN, ["a a a\t1\t5"], ["a b a\t1\t1", "b a b\t1\t2", "a a a\t1\t1", "b b b\t1\t1", "c c c\t1\t0"], []],
                         ids=["golden", "one word", "all follow", "empty"])
def test_probabilities_sum_to_one(spark, tmp_path, lines):
    t = completions.count_records(corpus.scan_records(lines_df(spark, lines)))
    rows = backoff_model.backoff_model(t.trigrams, t.bigrams, t.unigrams).collect()
    p = {tuple(r.gram.split(" ")): r.p for r in rows}
    weight = {tuple(r.gram.split(" ")): r.backoff for r in rows}
    words = [gram[0] for gram in p if len(gram) == 1]

    def after(history, word):
        known = p.get((*history, word))
        return known if known is not None or not history else weight[history] * after(history[1:], word)

    for history in [(), *(g for g in p if len(g) < 3)]:
        if words and (not history or weight[history] is not None):
            assert math.isclose(sum(after(history, w) for w in words), 1, rel_tol=1e-9)
        unseen = history and any((*history, w) not in p for w in words)
        assert not history or (weight[history] is not None) == bool(unseen)
    assert all(weight[g] is None for g in p if len(g) == 3)

    backoff_model.write_arpa(backoff_model.backoff_model(t.trigrams, t.bigrams, t.unigrams), str(tmp_path / "arpa"))
    text = "".join(f.read_text() for f in sorted((tmp_path / "arpa").glob("part-*")))
    sizes = [sum(len(g) == n for g in p) for n in (1, 2, 3)]
    assert text.startswith("\\data\\\n" + "".join(f"ngram {i + 1}={n}\n" for i, n in enumerate(sizes)) + "\n\\1-grams:\n")
    assert text.endswith("\n\\end\\\n")
    section = 0
    for line in filter(None, text.split("\n")[4:]):
        if line.endswith("-grams:"):
            section = int(line[1])
        elif line != "\\end\\":
            log_p, gram, *rest = line.split("\t")
            gram = tuple(gram.split(" "))
            assert len(gram) == section and math.isclose(float(log_p), math.log10(p.pop(gram)), abs_tol=1e-6)
            assert len(rest) == (weight[gram] is not None)
    assert not p
