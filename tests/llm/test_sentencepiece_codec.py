"""The agenda encoder against the sentencepiece library."""

import os
import random

import pytest

from marketlake.llm.sentencepiece_codec import MODEL, AgendaEncoder, encode_texts, piece_digests


@pytest.fixture(scope="module")
def encoder():
    return AgendaEncoder(os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


def test_random_texts_match_the_library(encoder):
    # Made up for the test: spaces, control characters and texts that look like pieces.
    parts = [" ", "  ", "\n", "\t", "a", "the", "ing", "é", "ﬁ", "梦", "▁", "12", "😀", "\x00", "</s>", "<0x0A>", "aaaa"]
    pick = random.Random(3)
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 40))) for _ in range(3000)]
    assert encoder.encode(texts) == encoder.library.encode(texts, add_eos=True)


def test_a_difference_in_any_text_stops(encoder):
    texts = [f"text {i} of forty" for i in range(40)]
    encoder.encode([*texts, "odd"])
    right = encoder.known["▁odd"]
    encoder.known["▁odd"] = (5, *right)  # a wrong encoding, made up for the test
    try:
        for place in (0, 7, 16, 39):
            with pytest.raises(ValueError, match="differently"):
                encoder.encode([*texts[:place], "odd", *texts[place:]])
    finally:
        encoder.known["▁odd"] = right


def test_long_text_without_spaces(encoder):
    text = "abc" * 20_000
    assert encoder.encode([text])[0][:-1] == encoder.library.encode(text)


def test_rows_pass_whole(spark, encoder):
    rows = [(1, "the cat", "x"), (1, "the cat", "x"), (2, None, None), (3, "", "y"), (None, "a\n b", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    encoded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    got = {(r.doc_id, r.text): (r.token_ids, r.decoded_text) for r in encoded.collect()}
    assert got[2, None] == ([2], "") and got[3, ""] == ([2], "")
    assert got[None, "a\n b"] == (encoder.library.encode("a\n b") + [2], "a\n b")
    assert piece_digests(encoded).count() == 5
    assert encode_texts(docs.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], MODEL)).count() == 0
