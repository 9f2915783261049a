"""The tree of conversation openings against a plain dictionary of prefixes, on made-up chats."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from trigrove.llm import turn_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def by_hand(rows, ids):
    convs = {i: [] for i in ids}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv, turns in convs.items():
        path = tuple(t[2:] for t in sorted(turns))
        for depth in range(len(path) + 1):
            members[path[:depth]].append((conv, len(path)))
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def below(path):
        leaves, saved = (0 if children[path] else 1), 0
        if path:
            saved = (len(members[path]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1]))
        for child in children[path]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    out = Counter()
    for path, convs_here in members.items():
        ends = ",".join(str(c) for c, size in sorted(convs_here) if size == len(path))
        parent = min(members[path[:-1]])[0] if path else None
        out[(min(convs_here)[0], len(path), parent, len(convs_here), len(children[path]), *below(path),
             hashlib.sha256(ends.encode()).hexdigest())] += 1
    return out


def made_up_chats(seed=3, convs=300):
    rng = random.Random(seed)
    texts = ["hello", "hello there", "", None, "what is this\tthing", "é ü", "a" * 5000, "yes", "no"]
    rows = []
    for conv in range(convs):
        if conv % 3 == 0:  # one opening that a third of all share, often whole
            for turn in range(2 + conv % 2):
                rows.append((conv, turn, "user", "the same opening", "clash"))
            continue
        for turn in range(rng.choice([1, 2, 3, 4, 40 if conv % 50 == 1 else 5])):
            rows.append((conv, None if turn == 0 and conv % 7 == 0 else turn, rng.choice(["user", "assistant", None]),
                         texts[min(int(rng.expovariate(0.6)), len(texts) - 1)], None))
    return rows + [(None, 1, "user", "of no conversation", None)]


@pytest.mark.parametrize("shard", [1, 60, 1 << 20])
def test_nodes_match_a_dictionary(spark, shard):
    rows, ids = made_up_chats(), [1000, 1001, 5]
    got = turn_trie.prefix_tree(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i,) for i in ids], "conv_id long"), shard)
    assert got.columns == COLUMNS
    assert Counter(map(tuple, got.collect())) == by_hand(rows, ids)


def test_few_or_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert turn_trie.prefix_tree(none).collect() == []
    silent = turn_trie.prefix_tree(none, spark.createDataFrame([(4,), (9,), (9,)], "conv_id long"))
    assert Counter(map(tuple, silent.collect())) == by_hand([], [4, 9])
    repeated = [(1, 0, "user", "hi", None)] * 3
    assert Counter(map(tuple, turn_trie.prefix_tree(spark.createDataFrame(repeated, SCHEMA)).collect())) == by_hand(repeated, [])
