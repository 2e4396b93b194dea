"""Near-duplicate groups against a brute-force comparison of all fingerprints."""

from __future__ import annotations

import random

import xxhash

from matchtags.llm.simhash import fingerprint_links, keep_one_per_group, near_duplicate_groups
from matchtags.operators.graph import connected_components

SCHEMA = "doc_id long, text string, fp string"


def brute_fingerprint(text: str | None, words: int) -> int:
    tokens = "".join(c.lower() if c.isascii() else c for c in text or "").split(" ")
    tokens = [t for part in tokens for t in part.replace("\n", " ").replace("\t", " ").split(" ") if t]
    if not tokens:
        return 0
    shingles = [" ".join(tokens[i : i + words]) for i in range(max(1, len(tokens) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(members: dict[int, int], distance: int) -> dict[int, int]:
    """Smallest reachable id per id, by comparing all pairs until nothing changes."""
    label = {i: i for i in members}
    changed = True
    while changed:
        changed = False
        for a in members:
            for b in members:
                if (members[a] ^ members[b]).bit_count() <= distance and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "ß", "Été", "x y"]
    texts = [" ".join(rng.choices(vocabulary, k=n)) for n in (3, 4, 5, 80, 150, 400)]
    rows = [(i, t) for i, t in enumerate(texts)]
    long = texts[-1].split(" ")
    for k in range(12):
        edited = list(long)
        edited[rng.randrange(len(edited))] = f"edit{k}"
        rows.append((100 + k, " ".join(edited)))
    rows += [(50, None), (51, ""), (52, " \n\t"), (53, texts[3].upper()), (54, texts[3])]
    frame = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(frame, 4, 4).collect()}
    prints = {i: brute_fingerprint(t, 4) for i, t in rows}
    groups = brute_groups(prints, 4)
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i, _ in rows}
    kept = keep_one_per_group(frame, 4, 4)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def test_links_at_every_distance(spark):
    rng = random.Random(5)
    prints = {0, (1 << 64) - 1}
    for _ in range(40):
        centre = rng.getrandbits(64)
        prints.add(centre)
        for flips in (1, 2, 3, 4, 4, 4, 5, 6):
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), flips)))
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    frame = spark.createDataFrame([(s,) for s in signed], "fp long")
    found = connected_components(frame.withColumnRenamed("fp", "vertex"), fingerprint_links(frame, 4))
    ordered = {s: signed[s] for s in sorted(signed)}
    assert {r.vertex: r.component for r in found.collect()} == brute_groups(ordered, 4)


def test_repeated_rows_and_empty_table(spark):
    twice = spark.createDataFrame([(7, "a b c", None), (7, "a b c", None), (None, "a b c", None)], SCHEMA)
    assert [r.component_id for r in near_duplicate_groups(twice, 4, 4).collect()] == [7, 7, 7]
    assert keep_one_per_group(twice, 4, 4).count() == 1
    assert near_duplicate_groups(twice.limit(0), 4, 4).count() == 0


def test_unrelated_texts_under_null_or_equal_ids_stay(spark):
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in ("a", "b", "c", "d")]
    rows = [(None, texts[0], None), (None, texts[1], None), (None, texts[1], None), (7, texts[2], None), (7, texts[3], None)]
    kept = keep_one_per_group(spark.createDataFrame(rows, SCHEMA), 4, 4).collect()
    assert sorted(r.text for r in kept) == texts
