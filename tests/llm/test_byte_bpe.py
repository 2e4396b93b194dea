"""Encoding in parts against one call of the tokenizer library, and round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchtags.llm.byte_bpe import ByteEncoder, decode_tokens, encode_texts, read_ranks

PIECES = ["'s", "'re", "'", " ", "  ", "\n", "\r\n", "\t", "\u3000", "\x1c", "\x85", "a", "don't", "Été", "12", "½", "!", "?!", "_", "漢字", "。", "😀", "é", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def small_parts(ranks) -> ByteEncoder:
    return ByteEncoder(ranks, part_chars=3)


@settings(max_examples=600, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(PIECES), st.text(max_size=4))).map("".join))
def test_parts_have_the_tokens_of_the_whole(small_parts, text):
    ids = small_parts.encode(text)
    assert ids.tolist() == small_parts.by_pattern.encode_ordinary(text)
    assert small_parts.decode(ids) == text.encode()


def test_long_white_space(ranks):
    encoder = ByteEncoder(ranks)
    for text in ("x" + " " * 30_000 + "y", " " * 30_000, "\n" * 30_000 + "y  ", "a" + "\t" * 30_000 + " b " + " " * 20_000):
        assert encoder.encode(text).tolist() == encoder.by_pattern.encode_ordinary(text)
    # More than the library takes in one call.
    long = "x" + " " * 1_500_000 + "y"
    assert encoder.decode(encoder.encode(long)) == long.encode()


def test_documents(spark, ranks):
    rng = random.Random(5)
    texts = ["".join(rng.choices(PIECES, k=k)) for k in (0, 1, 7, 50, 90_000)] + [None, "same", "same"]
    frame = spark.createDataFrame([(i % 7, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    encoded = encode_texts(frame, ranks)
    assert encoded.columns == ["doc_id", "text", "token_ids"]
    rows = encoded.withColumn("raw", decode_tokens(spark, encoded["token_ids"], ranks)).collect()
    assert sorted((r.text or "").encode() for r in rows) == sorted(bytes(r.raw) for r in rows) == sorted((t or "").encode() for t in texts)
    whole = ByteEncoder(ranks).by_pattern
    assert all(np.frombuffer(r.token_ids, dtype="<u4").tolist() == whole.encode_ordinary(r.text or "") for r in rows)
    assert encode_texts(frame.limit(0), ranks).count() == 0
