"""Aligned tokens against the two tokenizer libraries and a plain comparison of byte ranges."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from functools import reduce

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchtags.llm.token_alignment import Aligner, align_texts, byte_ranges, read_byte_level_vocabulary, score_links

PIECES = ["word", "don't", " ", "  ", "\n", "\n ", "\t", "\u3000", "\x00", "1984", "漢字かな", "。", "😀", "é", "</s>", "<|endoftext|>", "<0x0A>", "aaaa", "...", "Straßen"]
TEXTS = st.lists(st.one_of(st.sampled_from(PIECES), st.text(max_size=4))).map("".join)


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def vocabularies() -> tuple[dict[bytes, int], bytes]:
    with open(vocabulary_file("piece_bpe_32k.model"), "rb") as model:
        return read_byte_level_vocabulary(vocabulary_file("byte_bpe_50k.json")), model.read()


@pytest.fixture(scope="module")
def aligner(vocabularies) -> Aligner:
    return Aligner(*vocabularies)


@pytest.fixture(scope="module")
def plain(aligner):
    """Groups' text, token counts and links of a text, from whole-text calls of both libraries."""
    byte_level = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary_file("piece_bpe_32k.model"))

    def spans(ids: list[int], spelling) -> list[tuple[int, int, int]]:
        ends = [sum(len(spelling[i]) for i in ids[: k + 1]) for k in range(len(ids))]
        return list(zip(ids, [0, *ends], ends, strict=False))

    def compare(text: str | None):
        a, b = byte_level.encode(" " + (text or ""), add_special_tokens=False).ids, pieces.encode(text or "")
        if not text or b"".join(aligner.b_bytes[i] for i in b) != b" " + text.encode():
            return "", 0, 0, 0, Counter()
        a, b = spans(a, aligner.a_bytes), spans(b, aligner.b_bytes)
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [[[str(i) for i, _, e in side if low < e <= high] for side in (a, b)] for low, high in zip([0, *cuts], cuts, strict=False)]
        links = Counter((i, j) for i, s, e in a for j, t, f in b if s < f and t < e)
        return ";".join("|".join(map(",".join, g)) for g in groups), len(a), len(b), len(cuts), links

    return compare


@settings(max_examples=300, deadline=None)
@given(TEXTS, st.integers(1, 9))
def test_ranges_join_to_the_whole_text(aligner, plain, text, range_chars):
    fragments = [aligner.range_fragment(*r) for r in byte_ranges(text, range_chars)]
    # In a balanced order and from left to right.
    joined = [reduce(aligner.join, fragments)]
    while len(fragments) > 1:
        fragments = [reduce(aligner.join, fragments[i : i + 2]) for i in range(0, len(fragments), 2)]
    for fragment in [*joined, *fragments]:
        groups, n_a, n_b, n_groups, links = plain(text)
        if not fragment.valid or not text:
            assert not n_a
            continue
        found = aligner.closed_group(fragment.start, ([], [])) + fragment.closed
        assert (found.text[:-1], found.n_a, found.n_b, found.n_groups) == (groups, n_a, n_b, n_groups)
        assert Counter((i >> 24, i & (1 << 24) - 1) for i in found.links.tolist()) == links


def test_documents_and_counts(spark, vocabularies, plain):
    rng = random.Random(3)
    texts = ["".join(rng.choices(PIECES, k=rng.choice([1, 5, 60]))) for _ in range(60)] + [None, "", "same text", "same text", "x" * 3000 + " y"]
    texts += [" ".join(rng.choices(["alpha", "beta!", "(gamma)"], k=700))]
    frame = spark.createDataFrame([(i // 2, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, links string")
    want, holders, often = [], Counter(), defaultdict(int)
    for text in texts:
        want.append(plain(text))
        holders.update(set(want[-1][-1]))
    for (a, _), n in holders.items():
        often[a] = max(often[a], n)
    rows = []
    for i, (groups, n_a, n_b, n_groups, links) in enumerate(want):
        best = sum(n for link, n in links.items() if holders[link] == often[link[0]])
        rows.append((i // 2, n_a, n_b, n_groups, groups, sum(links.values()), sum(holders[k] * n for k, n in links.items()), best))
    for most_frequent in (10, 100_000):
        scored = score_links(align_texts(frame, *vocabularies, range_chars=400), most_frequent)
        got = scored.select("doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "count_sum", "n_best").collect()
        assert sorted(map(tuple, got)) == sorted(rows)
    assert score_links(align_texts(frame.limit(0), *vocabularies)).count() == 0
