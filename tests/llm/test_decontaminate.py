"""Benchmark search on built documents that hold exact, edited and partial items."""

from __future__ import annotations

import random

import numpy as np

from matchtags.llm.decontaminate import WordHashes, aligned_share, benchmark_matches, text_words


def test_exact_edited_and_partial_items(spark):
    rng = random.Random(9)
    vocabulary = [f"word{i}" for i in range(400)] + ["the", "of", "and"] * 40

    def prose(n: int) -> list[str]:
        return rng.choices(vocabulary, k=n)

    items = {i: prose(30) for i in range(20)} | {20: ["only", "three", "words"]}
    texts = {}
    for i, words in items.items():
        edited = list(words)
        for at in range(3, len(words), 9):
            edited[at] = "changed"
        texts[100 + i] = " ".join(prose(50) + words + prose(20))
        texts[200 + i] = " ".join(prose(400) + [w.upper() + "," for w in (edited if i < 20 else words)])
        texts[300 + i] = " ".join(prose(30) + words[: len(words) // 2] + prose(30))
        texts[400 + i] = " ".join(prose(200))
    rows = [(i, t, "clash") for i, t in texts.items()] + [(1, None, None), (2, "", None), (100, texts[100], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    bench = [(i, " ".join(w)) for i, w in items.items()] + [(30, None), (31, "?!")]
    bench = spark.createDataFrame(bench, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_matches(docs, bench, 5, 0.8).collect()}
    assert got == {(base + i, i) for i in items for base in (100, 200)}
    assert benchmark_matches(docs, bench.limit(0), 5, 0.8).count() == 0
    assert benchmark_matches(docs.limit(0), bench, 5, 0.8).count() == 0


def test_items_split_by_insertions(spark):
    item = [f"word{i}" for i in range(30)]
    note, other = [f"note{i}" for i in range(29)], [f"other{i}" for i in range(300)]
    edited = [w if i % 4 else f"changed{i}" for i, w in enumerate(item[:15])]
    texts = {
        1: item[:15] + note[:21] + item[15:],
        2: other + item[:15] + note + item[15:] + other,
        3: other + item[:10] + note[:19] + item[10:20] + note[:19] + item[20:] + other,
        4: other + edited + note[:15] + item[15:] + other,
        5: other + item[:15] + note + note + item[15:] + other,
    }
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    got = {r.doc_id: r.similarity for r in benchmark_matches(docs, bench, 5, 0.8).collect()}
    assert got == {1: 1.0, 2: 1.0, 3: 1.0, 4: 26 / 30}


def test_matches_alignment_of_every_pair(spark):
    rng = random.Random(2)
    vocabulary = [f"word{i}" for i in range(60)]
    items = {i: rng.choices(vocabulary, k=n) for i, n in enumerate([3, 5, 9, 10, 14, 15, 16, 20, 25, 30, 30, 47])}
    docs = {}
    for i, words in items.items():
        for k in range(6):
            edited = list(words)
            # Changed in every fifth place, at random places, or with words taken out; sometimes one place too many.
            places = range(4, len(words), 5) if not k else rng.sample(range(len(words)), len(words) // 5 + (k == 5))
            for at in sorted(places, reverse=True):
                edited[at : at + 1] = [] if k in (3, 4) else ["changed"]
            docs[i * 10 + k] = " ".join(rng.choices(vocabulary, k=40) + edited + rng.choices(vocabulary, k=40))
    known = WordHashes()

    def hashed(text: str) -> np.ndarray:
        return np.array([known[w] for w in text_words(text)], dtype=np.uint64)

    want = {}
    for d, text in docs.items():
        for i, words in items.items():
            share = aligned_share(hashed(" ".join(words)), hashed(text))
            if share >= 0.8:
                want[d, i] = share
    assert {(i * 10, i) for i in items} <= want.keys()
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in benchmark_matches(frame, bench, 5, 0.8).collect()}
    assert got == want
