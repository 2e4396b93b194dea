"""Line removal against a plain count of documents per line."""

from __future__ import annotations

import random
from collections import defaultdict

from matchtags.llm.line_dedup import drop_common_lines

SCHEMA = "doc_id long, text string, n_lines string"


def key(line: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))


def brute(rows: list[tuple[int, str | None]], min_docs: int, min_chars: int, keep_first: bool) -> dict[int, tuple]:
    docs = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            docs[key(line)].add(i)
    common = {k for k, ids in docs.items() if len(k) >= min_chars and len(ids) >= min_docs}
    return {i: common for i, _ in rows} if not keep_first else common


def test_matches_plain_count(spark):
    rng = random.Random(1)
    pool = ["Cookies are used here.", "  share THIS \t", "share this", "É", "é", "", " ", "Ünique", "a\rb", " x"]
    rows = [(i, "\n".join(rng.choice(pool) if rng.random() < 0.6 else f"line {rng.random()}" for _ in range(rng.randrange(1, 9)))) for i in range(120)]
    rows += [(200, None), (201, ""), (202, "\n\n"), (203, "share this\n" * 5000)]
    for partitions, batch in (("3", "10000"), ("40", "10000"), ("3", "7")):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
        frame = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA)
        got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_common_lines(frame, 10).collect()}
        common = brute(rows, 10, 1, False)
        for i, text in rows:
            lines = (text or "").split("\n")
            stay = [line for line in lines if key(line) not in common[i]]
            assert got[i] == ("\n".join(stay), len(lines), len(lines) - len(stay))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_first_occurrence_stays(spark):
    rows = [(i, f"only {i}\nshared\nshared") for i in range(60)]
    for partitions in ("1", "30"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        frame = spark.createDataFrame([(i, t, None) for i, t in rows], SCHEMA)
        got = drop_common_lines(frame, 2, keep_first=True)
        assert sum(r.text.count("shared") for r in got.collect()) == 1
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_repeated_rows_count_once_and_empty_table(spark):
    frame = spark.createDataFrame([(1, "same", None)] * 12 + [(None, "same", None)], SCHEMA)
    assert {r.n_dropped for r in drop_common_lines(frame, 3).collect()} == {0}
    assert {r.n_dropped for r in drop_common_lines(frame, 2).collect()} == {1}
    assert drop_common_lines(frame.limit(0), 2).count() == 0
