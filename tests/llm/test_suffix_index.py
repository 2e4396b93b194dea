"""Repeated passages against a count of all byte strings."""

from __future__ import annotations

import random
from collections import Counter

from matchtags.llm import suffix_index
from matchtags.llm.suffix_index import add_batch, remove_repeats

SCHEMA = "doc_id long, text string, kept string"


def brute(texts: list[str | None], length: int) -> list[tuple[int, int, bytes]]:
    raws = [(t or "").encode() for t in texts]
    counts = Counter(r[i : i + length] for r in raws for i in range(len(r) - length + 1))
    out = []
    for raw in raws:
        gone = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            if counts[raw[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((sum(gone), runs, bytes(b for b, g in zip(raw, gone, strict=True) if not g)))
    return out


def corpus() -> list[tuple[int, str | None]]:
    rng = random.Random(8)
    words = ["é", "ab", "c", "😀", "dd ", " "]
    passages = ["".join(rng.choices(words, k=k)) for k in (20, 35, 60, 150)]
    texts: list[str | None] = []
    for _ in range(80):
        parts = ["".join(rng.choices(words, k=rng.randrange(30))) + (rng.choice(passages)[rng.randrange(9) :] if rng.random() < 0.6 else "") for _ in range(4)]
        texts.append("".join(parts))
    texts += [None, "", "a" * 300, "xyz" * 90, texts[0], texts[1] + "!", "b" * 39, "q" * 40]
    return list(enumerate(texts))


def test_matches_all_strings(spark):
    rows = corpus()
    frame = spark.createDataFrame([(*r, "clash") for r in rows] + [(500, "twice " * 7, None)] * 2, SCHEMA)
    want = brute([t for _, t in rows] + ["twice " * 7] * 2, 40)
    got = sorted(remove_repeats(frame, 40).collect(), key=lambda r: r.doc_id)
    assert [(r.n_removed, r.n_spans, bytes(r.kept)) for r in got] == want


def test_levels_merge_and_agree_with_one_batch(spark):
    frame = spark.createDataFrame([(*r, None) for r in corpus()], SCHEMA)
    levels, ranks = [], []
    for k in range(4):
        levels = add_batch(levels, frame.filter(f"doc_id % 4 = {k}"), 40)
        ranks.append([level.rank for level in levels])
    assert ranks == [[0], [1], [1, 0], [2]]
    parts = {r.doc_id: bytes(r.kept) for r in remove_repeats(frame, 40, levels).collect()}
    assert parts == {r.doc_id: bytes(r.kept) for r in remove_repeats(frame, 40).collect()}
    assert remove_repeats(frame.limit(0), 40).count() == 0


def test_the_edges_of_a_passage_take_few_rows(spark, monkeypatch):
    rng = random.Random(5)
    filler = iter(lambda: "".join(rng.choices("abcdefgh ", k=600)), None)
    passage = next(filler) * 2
    frame = spark.createDataFrame([(i, next(filler) + passage + next(filler), None) for i in range(60)], SCHEMA)
    written = {}

    def counted(df, name):
        table = materialise(df, name)
        written[name] = written.get(name, 0) + table.count()
        return table

    materialise = suffix_index.materialise
    monkeypatch.setattr(suffix_index, "materialise", counted)
    removed = [r.n_removed for r in remove_repeats(frame, 400).collect()]
    assert min(removed) >= len(passage)
    assert written["edge-strings"] < 60 * 2 * 50  # a passage has two edges, at each of which about 100 strings begin
