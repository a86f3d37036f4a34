import random
import re
from collections import Counter, defaultdict

import pytest

from tallyframe.llm import phrases as p
from tests.llm.helpers import documents


def brute_force(rows, least, count):
    """The best phrases, from counts of every phrase of up to four words."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = []
        often = {w: a for w, a in f.items() if len(w) > 1 and a >= least}
        for words, a in often.items():
            inside = any(
                100 * b >= 80 * a and any(o[i : i + len(words)] == words for i in range(len(o) - len(words) + 1))
                for o, b in often.items() if len(o) > len(words)
            )
            cuts = [(f[words[:k]], f[words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * a // (sum(cut)), k, *cut) for k, cut in enumerate(cuts))
            if not inside:
                found.append((-score, -a, " ".join(words).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:count], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def rows():
    """Made-up texts: few words, fixed phrases, odd characters, and one pair that is everywhere."""
    rng = random.Random(5)
    words = ["The", "the", "É", "a\x1cb", "zo o", "\U0001f600", "x", "ok", "new", "york", "city"]
    out = [(None, "en"), ("", None), (" \t.", "de"), ("new york " * 300, "en")]
    for i in range(150):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "\t ", ". ", ",", "\n", "\x0b"]) for _ in range(rng.randint(1, 60)))
        out.append((text + " of the hot pair" * (i % 3), ["en", "en", "de", None][i % 4]))
    return out + out[10:30]


@pytest.mark.parametrize("block,group", [(p.BLOCK_BYTES, p.GROUP_BYTES), (3000, 1500), (300, 200)])
def test_same_as_brute_force(spark, monkeypatch, block, group):
    monkeypatch.setattr(p, "GROUP_BYTES", group)
    monkeypatch.setattr(p, "BLOCK_BYTES", block)
    texts, langs = zip(*rows())
    df = documents(spark, texts, lang=list(langs)).repartition(4)
    assert sorted(tuple(r) for r in p.best_phrases(df, 5, 40).collect()) == brute_force(rows(), 5, 40)


def test_frequent_beginnings_are_split(spark, monkeypatch):
    monkeypatch.setattr(p, "GROUP_BYTES", 1000)
    texts, langs = zip(*rows())
    df = documents(spark, texts, lang=list(langs)).select("text", "lang").fillna("und").where("text is not null")
    split = p.choose_split(df)
    assert split.groups > 10 and all(len(hashes) for hashes in split.frequent)


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(p, "BLOCK_BYTES", 10)
    assert list(p.short_parts(b"one two. three, four five six seven")) == [b"one two", b" three", b" four five six seven"]


def test_no_texts(spark):
    assert p.best_phrases(documents(spark, [None, "a b"]).limit(1)).count() == 0
    assert p.best_phrases(documents(spark, ["x"]).limit(0)).count() == 0
