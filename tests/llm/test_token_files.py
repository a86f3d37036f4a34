import zlib

import numpy as np
from tokenizers import Tokenizer

from tallyframe.llm import token_files as t
from tests.llm.helpers import documents, words


def test_packing_round_trip():
    rng = np.random.default_rng(0)
    for size, high in ((0, 5), (1, 5), (7, 2), (1000, 300), (200_000, 1 << 17), (900, 1 << 20)):
        tokens = rng.integers(0, high, size, np.uint32)
        ids, control, data = t.pack_ids(tokens)
        assert (t.unpack_ids(ids, control, data, size) == tokens).all()
    common = np.array([70_000] * 1000 + [5], np.uint32)
    assert len(t.pack_ids(common)[2]) == 1001


def test_files_hold_what_the_library_encodes(spark, tmp_path, monkeypatch):
    texts = [None, "", "a  b\n\n c ", "x\x1c y", " <|endoftext|> ", "漢字🙂 it's", "a, b.c 3.14.\nd,", ", a", "wait... b", "x_,y", "é, ñ.", " ".join(words(40_000, 1)), "z" * 50_000]
    texts += [" ".join(words(50, i)) for i in range(60)]
    monkeypatch.setattr(t, "BLOCK_IDS", 500)
    monkeypatch.setattr(t, "CHARS_AT_ONCE", 1000)
    df = documents(spark, texts, first=-3).repartition(4)
    t.write_tokens(df, str(tmp_path / "ids"))
    got = sorted(t.read_token_table(spark, str(tmp_path / "ids")).collect())
    tokenizer = Tokenizer.from_file(t.default_vocabulary())
    tokenizer.encode_special_tokens = True
    start = 0
    assert len(got) == len(texts)
    for i, (row, text) in enumerate(zip(got, texts)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, t.END_ID]
        assert tuple(row) == (i - 3, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), i
        start += len(ids)


def test_empty_table(spark, tmp_path):
    t.write_tokens(documents(spark, []), str(tmp_path / "ids"))
    assert t.read_token_table(spark, str(tmp_path / "ids")).count() == 0
