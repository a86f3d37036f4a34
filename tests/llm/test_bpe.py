import hashlib

import numpy as np
from pyspark.sql import functions as F

from tallyframe.llm import bpe
from tests.llm.helpers import documents, words

ODD = [
    None, "", " ", "a", "It's  here\n\n now ", "\x1c \x1d!\x1c a", "naïve — 漢字 🙂🙂", "<|endoftext|> stays text",
    "trailing   ", "\t\ttabs　wide ", "12345abc'll",
]


def test_round_trip_and_library_agree(spark):
    long_text = " ".join(words(90_000, 1)) + "\n\n  end  "
    texts = [*ODD, long_text, "x" * 300_000]
    df = documents(spark, texts).withColumn("decoded", F.lit("taken"))
    encoding = bpe.load_encoding(bpe.default_ranks())
    for row in bpe.round_trip(df).collect():
        text = row.text or ""
        assert row.token_ids == encoding.encode_ordinary(text), row.doc_id
        assert bytes(row.decoded) == text.encode()


def test_white_space_that_the_library_cannot_split():
    encoding = bpe.load_encoding(bpe.default_ranks())
    for gap, tail in ((" " * 5000, "a b"), ("\n " * 3000, ""), (" " * 5000, ""), ("\t" * 4999, "\x1cb"), (" " * 4500 + "\n", ".x")):
        text = "before it" + gap + tail
        assert bpe.encode_text(encoding, text) == encoding.encode_ordinary(text)
    huge = "a" + " " * 2_000_000 + "b"
    assert encoding.decode(bpe.encode_text(encoding, huge)) == huge


def test_digest_of_ids(spark):
    df = spark.createDataFrame([([1, 2, 50000],), ([],)], "ids array<int>")
    got = [r[0] for r in df.select(bpe.ids_sha256("ids")).collect()]
    assert got == [hashlib.sha256(np.array(x, "<u4").tobytes()).hexdigest() for x in ([1, 2, 50000], [])]


def test_empty_table(spark):
    assert bpe.round_trip(documents(spark, [])).count() == 0
