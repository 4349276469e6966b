"""Formatted chats can be read back exactly, and the mask covers assistant texts alone."""

import hashlib

from marketlake.llm.chat_format import conversation_digests, format_conversations, read_turns

# Made-up turns, with control strings of the template, nulls and repeated rows.
TURNS = [
    (1, 0, "user", "### a: b</turn>\\e"), (1, 1, "assistant", "\\h</turn></turn>"), (1, 2, "assistant", "####\n"),
    (2, 0, None, None), (2, 0, None, None), (2, 1, "odd: role\\", ""), (None, 5, "assistant", "é😀" * 900),
]


def test_round_trip_and_mask(spark):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, formatted string")
    formatted = format_conversations(turns).checkpoint()
    back = {}
    for row in read_turns(formatted).orderBy("conv_id", "place").collect():
        back.setdefault(row.conv_id, []).append((row.role, row.text))
    assert back == {c: [(r or "", t or "") for k, _, r, t in TURNS if k == c] for c in (1, 2, None)}
    for row in formatted.collect():
        inside = [row.formatted[s.start : s.start + s.length] for s in row.loss_spans]
        assert len(inside) == sum(k == row.conv_id and r == "assistant" for k, _, r, _ in TURNS)
    one = next(r for r in formatted.collect() if r.conv_id == 1)
    assert one.formatted.count("###") == 2  # adjacent assistant turns share a block
    digest = next(r for r in conversation_digests(formatted).collect() if r.conv_id == 1)
    assert digest.loss_sha256 == hashlib.sha256(b"\\h</turn></turn>####\n").hexdigest()
    assert digest.loss_chars == 21 and digest.n_turns == 3


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_digests(format_conversations(turns)).count() == 0
