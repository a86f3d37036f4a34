import hashlib
import random
import re

import pytest

from tallyframe.llm import conversation_trie as c

TURNS = "conv_id long, turn long, role string, text string, words long"


def brute_force(conversations: dict[int, list[tuple[str, str]]]):
    """All nodes of the tree, from the members of every beginning."""
    members, nodes = {}, set()
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    for way, own in members.items():
        below = [w for w in members if w[: len(way)] == way]
        leaves = sum(not any(len(w) == len(b) + 1 and w[: len(b)] == b for w in below) for b in below)
        saved = sum((len(members[b]) - 1) * len(re.findall(c.WORD, b[-1][1])) for b in below if b)
        ends = ",".join(str(i) for i in sorted(own) if len(conversations[i]) == len(way))
        parent = min(members[way[:-1]]) if way else None
        children = sum(len(b) == len(way) + 1 for b in below)
        digest = hashlib.sha256(ends.encode()).hexdigest()
        nodes.add((min(own), len(way), parent, len(own), children, leaves, saved, digest))
    return nodes


def conversations():
    """Made-up conversations that share beginnings; one is repeated often, one is long, one is empty."""
    rng = random.Random(3)
    out = {0: [], 1: [("user", "")], 2: [("user", ""), ("", "")]}
    for i in range(3, 60):
        length = rng.randint(1, 6)
        out[i] = [(rng.choice(["user", "bot"]), rng.choice(["a b", "b", "c  c\nc", "é x"])) for _ in range(length)]
    out |= {i: out[3] for i in range(100, 120)} | {200: [("user", "a b"), ("bot", "b")] * 40}
    return out


@pytest.mark.parametrize("tree_turns", [c.TREE_TURNS, 40, 1])
def test_same_as_brute_force(spark, tree_turns):
    every = conversations()
    rows = [(i, t, r or None, x or None, 1) for i, turns in every.items() for t, (r, x) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    everyone = spark.createDataFrame([(i,) for i in [*every, 5, 5]], "conv_id long")
    got = c.prefix_tree(turns, everyone, tree_turns).collect()
    assert len(got) == len(set(got))
    assert {tuple(row) for row in got} == brute_force(every)


def test_unnumbered_turns_come_first_and_no_turns_give_no_nodes(spark):
    # made up
    turns = spark.createDataFrame([(1, 0, "u", "b", 0), (1, None, "u", "a", 0), (2, 0, "u", "a", 0)], TURNS)
    got = {(r.conv_id, r.depth, r.n_convs) for r in c.prefix_tree(turns).collect()}
    assert got == {(1, 0, 2), (1, 1, 2), (1, 2, 1)}
    assert c.prefix_tree(turns.limit(0)).count() == 0


def test_medians_come_first():
    order = list(c.medians_first(100))
    assert order[0] == 50 and sorted(order) == list(range(100))
