import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import jaccard_join as j
from tallyframe.llm.components import connected_components
from tests.llm.helpers import documents, words


def brute_force(texts):
    """Class (smallest id) and number of links of each text, from all pairs."""
    sets = []
    for text in texts:
        w = (text or "").split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label, links = list(range(len(texts))), [0] * len(texts)
    for a in range(len(texts)):
        for b in range(a):
            same = (texts[a] or "") == (texts[b] or "")
            if same or sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    return {i: (label[i], links[i]) for i in range(len(texts))}


def variants(n):
    """Texts in families whose members differ by a few words."""
    rng = random.Random(8)
    texts = [None, "", "  ", "one two", "one  two", "three"]
    for family in range(6):
        base = words(150, family)
        for _ in range(n):
            own = base[:]
            for _ in range(rng.randrange(6)):
                own[rng.randrange(len(own))] = f"x{rng.random()}"
            texts.append(" ".join(own))
    return texts + texts[10:14] * 3


@pytest.mark.parametrize("blocks", [False, True])
def test_same_classes_and_links_as_all_pairs(spark, monkeypatch, blocks):
    if blocks:
        monkeypatch.setattr(j, "BLOCK_TEXTS", 7)
        monkeypatch.setattr(j, "BLOCK_GRAMS", 2000)
    texts = variants(25)
    df = documents(spark, texts).withColumn("node", F.lit(1)).repartition(5)
    got = {r.doc_id: (r.class_id, r.n_links) for r in j.near_duplicates(df).collect()}
    assert got == brute_force(texts)


def test_keeps_one_of_each(spark):
    texts = variants(5)
    df = documents(spark, texts)
    kept = j.keep_one_of_each(df)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {c for c, _ in brute_force(texts).values()}
    assert j.keep_one_of_each(df.limit(0)).count() == 0


def test_pruning_keeps_pairs_at_the_threshold():
    needed = j.least_matches(0.8, j.TOLERANCE)
    assert needed == sorted(needed) and 0 < needed[0] < 0.8 * j.STEP
    rng = np.random.default_rng(0)
    values = np.zeros((20_001, j.HASHES), np.uint8)
    values[1:] = rng.random((20_000, j.HASHES)) > 0.8
    ones = np.zeros(20_000, np.int64)
    assert len(j.likely(values, ones, np.arange(1, 20_001), needed)) >= 19_998
    values[1:] = rng.random((20_000, j.HASHES)) > 0.3
    assert len(j.likely(values, ones, np.arange(1, 20_001), needed)) < 20


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    chain = list(range(100))
    rng.shuffle(chain)
    edges = [*zip(chain, chain[1:]), *((200, i) for i in range(201, 260)), (500, 501), (501, 500)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(100)}, **{i: 200 for i in range(200, 260)}, 500: 500, 501: 500}


def test_a_clean_text_stays_though_its_id_is_that_of_a_near_copy(spark):
    text = words(200, 1)
    texts = [" ".join(text), " ".join(text[:-1]), " ".join(words(200, 2))]
    docs = documents(spark, texts).withColumn("doc_id", F.least("doc_id", F.lit(1)))
    assert {row.text for row in j.keep_one_of_each(docs).collect()} == {texts[0], texts[2]}
    same = docs.withColumn("doc_id", F.lit(5).cast("long"))
    kept = {row.text for row in j.keep_one_of_each(same).collect()}
    assert texts[2] in kept and len(kept) == 2
