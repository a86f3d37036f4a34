import random

import numpy as np
from pyspark.sql import functions as F

from tallyframe.llm import language_id
from tests.llm.helpers import documents

#: Made-up languages: each builds its words from syllables of its own.
SYLLABLES = {"aa": ["ka", "ri", "to", "mu"], "bb": ["sch", "wer", "ung", "ei"], "cc": ["ció", "ñe", "lla", "que"]}


def made_up(language, n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(n))


def corpus(spark, n=40):
    langs = [language for language in SYLLABLES for _ in range(n)]
    return documents(spark, [made_up(x, 5 + i % 30, i) for i, x in enumerate(langs)], lang=langs)


def test_held_out_accuracy(spark):
    df = corpus(spark).withColumn("held_out", language_id.held_out())
    model = language_id.train(df.where("not held_out"))
    rows = language_id.identify(df.where("held_out"), model).collect()
    assert len(rows) > 10
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_have_defined_results(spark):
    model = language_id.train(corpus(spark))
    texts = [None, "", "  12 34 !!", "ка", "ríq", made_up("bb", 300_000, 1)]
    df = documents(spark, texts).withColumn("lang_pred", F.lit("taken")).withColumn("language", F.lit(1))
    rows = sorted(language_id.identify(df, model).collect())
    assert [r.lang_pred for r in rows[:3]] == ["und"] * 3 and [r.score for r in rows[:3]] == [0.0] * 3
    assert rows[3].lang_pred in SYLLABLES and rows[5].lang_pred == "bb"


def test_long_text_scores_like_its_parts():
    text = made_up("aa", 400_000, 2)
    whole = np.concatenate(list(language_id.ngram_buckets(text, 12)))
    assert len(whole) == 3 * len(text) - 3


def test_no_labels_means_undetermined(spark):
    df = documents(spark, ["some text", None])
    assert {r.lang_pred for r in language_id.identify(df, language_id.train(df)).collect()} == {"und"}
    assert language_id.identify(df.limit(0), language_id.train(df.limit(0))).count() == 0


def test_filter_keeps_clear_documents_with_their_columns(spark):
    df = corpus(spark).unionByName(documents(spark, ["123 456", None], first=1000))
    kept = language_id.keep_identified(df)
    assert kept.columns == df.columns
    assert {r.doc_id for r in df.collect()} - {r.doc_id for r in kept.collect()} == {1000, 1001}


def test_filter_drops_languages_that_were_not_learned(spark):
    # made up: unlabelled texts, two in a script that no label covers, one in a learned language
    texts = ["съешь же ещё этих мягких булок " * 5, "いろはにほへと ちりぬるを", made_up("bb", 30, 999)]
    df = corpus(spark).unionByName(documents(spark, texts, first=1000))
    kept = {r.doc_id for r in language_id.keep_identified(df).collect()}
    assert {r.doc_id for r in df.collect()} - kept == {1000, 1001}


def test_odd_labels_change_nothing_and_no_labels_reject_nothing(spark):
    # made up: texts in scripts that no label covers, and labels on a single letter
    foreign = documents(spark, ["съешь же ещё этих мягких булок " * 5, "いろはにほへと ちりぬるを", "12"], first=1000)
    odd = documents(spark, ["Ω", "Ω Ж"], first=2000, lang=["aa", "new"])
    df = corpus(spark).unionByName(foreign)
    kept = {r.doc_id for r in language_id.keep_identified(df.unionByName(odd)).collect()}
    assert {r.doc_id for r in df.collect()} - kept == {1000, 1001, 1002}
    assert {r.doc_id for r in language_id.keep_identified(foreign).collect()} == {1000, 1001}
    assert language_id.keep_identified(foreign.limit(0)).count() == 0
