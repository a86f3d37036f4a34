import random

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from tallyframe.llm import chat_format as c

ROWS = "conv_id long, turn long, role string, text string, tokens int"


@given(st.lists(st.sampled_from([*c.CONTROL, *"<>/s[]\\|\n", "INST", "im_end"])).map("".join))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    assert c.unescape(c.escape(text)) == text
    assert not any(control in c.escape(text) for control in c.CONTROL)
    assert c.unescape_role(c.escape_role(text)) == text and "\n" not in c.escape_role(text)


def conversations(n):
    """Made-up chats, many of which start alike."""
    rng = random.Random(3)
    rows = []
    for conv in range(n):
        for turn in range(rng.randint(1, 6)):
            role = ["user", "assistant"][turn % 2]
            rows.append((conv, turn, role, rng.choice(["hello", "</s>[INST] <|im_end|>\n", "é 漢", "long " * 50]), 1))
    return rows + [(n, 0, None, None, 1), (n, None, "system\n", "", 1), (n, 0, None, None, 1), (n + 1, 0, "assistant", "x" * 30_000, 1)]


def by_conversation(rows):
    out = {}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        out.setdefault(conv, []).append((role or "", text or ""))
    return out


def test_packs_hold_every_conversation_and_shared_turns_once(spark):
    rows = conversations(200)
    packs = c.pack_conversations(spark.createDataFrame(rows, ROWS).repartition(5), pack_tokens=2000)
    expected = by_conversation(rows)
    got = {r.conv_id: r for r in c.read_conversations(packs).collect()}
    assert {k: [(t.role, t.text) for t in r.turns] for k, r in got.items()} == expected
    for row in got.values():
        assert all(t.learned == (t.text if t.role == "assistant" else None) for t in row.turns)
    kept = packs.collect()
    assert len(kept) > 2
    for pack in kept:
        ways = {tuple(expected[m.conv_id][: i + 1]) for m in pack.members for i in range(len(expected[m.conv_id]))}
        assert len(pack.turns) == len(ways)
        assert len(pack.tokens) == len(pack.positions) == pack.turns[-1].stop
        for turn in pack.turns:
            before = sum(span.stop - span.start for span in turn.attends)
            assert pack.positions[turn.header : turn.stop] == list(range(before, before + turn.stop - turn.header))


def test_empty_table(spark):
    assert c.formatted_digests(spark.createDataFrame([], ROWS)).count() == 0


def test_copies_fill_packs_and_few_packs_are_read_at_once(spark, tmp_path):
    rows = [(conv, turn, "assistant", "made-up text", 1) for conv in range(900) for turn in range(2)]
    df = spark.createDataFrame(rows, ROWS).repartition(1)
    folder = str(tmp_path / "packs")
    c.write_packs(c.pack_conversations(df, pack_tokens=20).coalesce(1), folder)
    packs = spark.read.parquet(folder)
    assert packs.selectExpr("max(size(members))").first()[0] <= 20
    for path in (tmp_path / "packs").glob("*.parquet"):
        groups = pq.ParquetFile(path).metadata
        assert max(groups.row_group(i).num_rows for i in range(groups.num_row_groups)) <= c.PACKS_READ_AT_ONCE
    assert c.read_conversations(packs).where("size(turns) = 2").count() == 900


def test_conversations_come_back_in_portions():
    read = [{"conv_id": i, "formatted_chars": c.PORTION_CHARS // 3 + 1} for i in range(7)]
    assert [len(rows) for rows in c.in_portions(read)] == [3, 3, 1]
