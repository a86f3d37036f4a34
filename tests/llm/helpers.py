"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, first: int = 0, lang=None):
    """A documents table of the given texts, ids counting up from ``first``."""
    langs = lang if isinstance(lang, list) else [lang] * len(texts)
    rows = [(first + i, t, l, "s", None if t is None else len(t)) for i, (t, l) in enumerate(zip(texts, langs))]
    return spark.createDataFrame(rows, DOCUMENTS)


def words(n: int, seed: int, vocabulary: int = 5000) -> list[str]:
    """``n`` made-up words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]
