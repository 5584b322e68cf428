"""Encoding equals the tokenizers library's; decoding gives the text back."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from mailtrail.llm import bpe

PIECES = ["a", "b", "th", " ", "  ", "\n", "'s", "'r", "é", "22", "!", "<|endoftext|>", "<|", "½", "中", "😀", "the", "\x1c", " ", "࢏", "͸"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec(bpe.vocabulary_text())


def test_lookahead_follows_chains_of_merges():
    assert bpe.lookahead([]) == 0
    assert bpe.lookahead([(b"b", b"c"), (b"a", b"b")]) == 2  # whether a and b merge depends on a c behind the b


def test_blocks_of_any_size(codec, library, monkeypatch):
    rng = random.Random(5)
    for run_chars in (8, 4096):
        monkeypatch.setattr(bpe, "RUN_CHARS", run_chars)
        for _ in range(400):
            kinds = rng.choice([PIECES, ["a", "th", "é"], ["!", "-", "'"], [" ", "\n"]])
            text = "".join(rng.choice(kinds) for _ in range(rng.randint(0, 700))) + rng.choice(["", "x", "'s", " "])
            encoder, ids, at = bpe.StreamingEncoder(codec), bpe.array("I"), 0
            while at < len(text):
                step = rng.randint(1, 99)
                ids.frombytes(encoder.feed(text[at : at + step]))
                at += step
            ids.frombytes(encoder.finish())
            assert list(ids) == library.encode(text, add_special_tokens=False).ids == list(codec.encode_all([text])[0])
            assert codec.decode(ids) == text


def test_memory_of_an_endless_run(codec):
    encoder = bpe.StreamingEncoder(codec)
    for _ in range(50):
        encoder.feed("ab" * 2000)
        assert len(encoder.run) + len(encoder.held) < 3 * bpe.RUN_CHARS


def test_rows(spark, library):
    rows = spark.createDataFrame([(1, "Hello there", "x"), (2, None, "y"), (2, "", "y")], "doc_id long, text string, ids string")
    got = {(r.doc_id, r.decoded): r.ids for r in bpe.round_trip(rows).collect()}
    assert got == {(1, "Hello there"): library.encode("Hello there").ids, (2, ""): []}
    assert bpe.round_trip(rows.limit(0)).count() == 0
