"""Alignment of two tokenizers' tokens over the same texts.

Where a token of both ends at the same byte, the text is cut into groups: the
smallest spans that both tokenizers cover with whole tokens. Texts are encoded
word by word, each distinct word of a batch once, since no token of either
vocabulary reaches over a space that follows another character.

Very long texts are cut into byte ranges that Spark spreads over tasks. A
range's fragment has an open start (tokens whose group may have begun before),
closed groups, and an open end. Joining two fragments closes the group between
them. The operation is associative, so fragments are reduced in a tree.
"""

from __future__ import annotations

import json
import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchtags.llm.byte_bpe import SPACE, ByteEncoder
from matchtags.llm.tables import materialise

# Words begin with a space that follows another character; together they are the text.
WORD = re.compile(rf" [^ ]*(?:(?<=[{SPACE}]) [^ ]*)*")
WORD_START = re.compile(rf"(?<=[^{SPACE}])(?= )")
# A link is the first tokenizer's id, then the second's in the lower bits.
ID_BITS = 24
BATCH_CHARS = 1 << 19
RANGE_CHARS = 1 << 16
LONG_WORD = 1000
FAN_IN = 16
ALIGNED = "n_a long, n_b long, n_groups long, groups string, links array<long>, times array<int>"


def read_byte_level_vocabulary(path: str) -> dict[bytes, int]:
    """Tokens and ids of a byte-level BPE file, without its special tokens.

    Such files write visible Latin-1 characters as themselves and the other
    byte values as the characters from 256 on.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"] for t in content["added_tokens"]}
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
    return {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}


@dataclass
class Groups:
    """Closed groups: their text (``a1,a2|b1;`` each), counts, and the overlapping token pairs."""

    text: str = ""
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    links: np.ndarray = field(default_factory=lambda: np.empty(0, dtype=np.int64))

    def __add__(self, other: Groups) -> Groups:
        return Groups(
            self.text + other.text,
            self.n_a + other.n_a,
            self.n_b + other.n_b,
            self.n_groups + other.n_groups,
            np.concatenate([self.links, other.links]),
        )


@dataclass
class Fragment:
    """Part of a text. Without a common token end inside, ``closed`` is None and all tokens are in ``start``."""

    start: tuple[list[int], list[int]]
    closed: Groups | None
    end: tuple[list[int], list[int]] = ([], [])
    valid: bool = True


class Aligner:
    """Encodes texts with both tokenizers and aligns the tokens."""

    def __init__(self, ranks: dict[bytes, int], piece_model: bytes) -> None:
        self.ranks = ranks
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.a_bytes = {i: token for token, i in ranks.items()}
        pieces = [(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.get_piece_size())]
        # A byte piece is written as <0xHH>; U+2581 stands for a space.
        self.b_bytes = [bytes([int(p[3:5], 16)]) if is_byte else p.replace(chr(0x2581), " ").encode() for p, is_byte in pieces]
        self.space = self.b.piece_to_id(chr(0x2581))
        self.a_sizes = np.array([len(self.a_bytes.get(i, b"")) for i in range(max(self.a_bytes) + 1)])
        self.b_sizes = np.array([len(b) for b in self.b_bytes])
        self.a_names = np.array([f"{i}{end}" for i in range(len(self.a_sizes)) for end in ",|"], dtype=object)
        self.b_names = np.array([f"{i}{end}" for i in range(len(self.b_sizes)) for end in ",;"], dtype=object)

    @cached_property
    def a(self) -> ByteEncoder:
        return ByteEncoder(self.ranks)

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]], list[bool]]:
        """Both token lists of each word, which starts with a space, and whether they spell the word."""
        short = self.a.by_pattern.encode_ordinary
        a = [short(w) if len(w) <= LONG_WORD else self.a.encode(w).tolist() for w in words]
        # The tokenizer adds the space itself, but not to an empty text: the last space of a text that ends in one.
        b = [ids or [self.space] for ids in self.b.encode([w[1:] for w in words], num_threads=1)]
        return a, b, [b"".join([self.b_bytes[i] for i in ids]) == w.encode() for ids, w in zip(b, words, strict=True)]

    def align(self, a: list[list[int]], b: list[list[int]]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Per pair of token lists that spell the same bytes: the groups' text, their number and the links; all links."""
        n_a, n_b = [np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (a, b)]
        a_ids, b_ids = [np.fromiter(chain.from_iterable(ids), np.int64, n.sum()) for ids, n in ((a, n_a), (b, n_b))]
        a_ends, b_ends = np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids])
        a_cuts, b_cuts = np.isin(a_ends, b_ends, assume_unique=True), np.isin(b_ends, a_ends, assume_unique=True)
        ends = np.union1d(a_ends, b_ends)
        links = a_ids[np.searchsorted(a_ends, ends)] << ID_BITS | b_ids[np.searchsorted(b_ends, ends)]
        # Tokens in the order of the text: by group, those of the first tokenizer before the second's.
        group = np.concatenate([np.cumsum(a_cuts) - a_cuts, np.cumsum(b_cuts) - b_cuts])
        side = np.repeat([0, 1], [len(a_ids), len(b_ids)])
        names = np.concatenate([self.a_names[a_ids * 2 + a_cuts], self.b_names[b_ids * 2 + b_cuts]])
        names = names[np.argsort(group * 2 + side, kind="stable")].tolist()
        stops = np.cumsum(n_a + n_b).tolist()
        texts = ["".join(names[i:j]) for i, j in zip([0, *stops], stops, strict=False)]
        n_groups = np.diff(np.cumsum(a_cuts)[np.cumsum(n_a) - 1], prepend=0)
        return texts, n_groups, n_a + n_b - n_groups, links

    def closed_group(self, start: tuple[list[int], list[int]], more: tuple[list[int], list[int]]) -> Groups:
        """The one group that two open parts make up."""
        a, b = start[0] + more[0], start[1] + more[1]
        texts, n_groups, _, links = self.align([a], [b])
        return Groups(texts[0], len(a), len(b), int(n_groups[0]), links)

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring ones."""
        valid = left.valid and right.valid
        if not valid:
            return Fragment(([], []), None, valid=False)
        if left.closed is None:
            start = left.start[0] + right.start[0], left.start[1] + right.start[1]
            return Fragment(start, right.closed, right.end)
        if right.closed is None:
            return Fragment(left.start, left.closed, (left.end[0] + right.start[0], left.end[1] + right.start[1]))
        return Fragment(left.start, left.closed + self.closed_group(left.end, right.start) + right.closed, right.end)

    def open_fragment(self, word: str, after: int, upto: int) -> Fragment:
        """The tokens of one word that end after byte ``after`` and no later than ``upto``."""
        (a,), (b,), (valid,) = self.encode([word])
        if not valid:
            return Fragment(([], []), None, valid=False)
        kept = []
        for ids, sizes in ((a, self.a_sizes), (b, self.b_sizes)):
            ends = np.cumsum(sizes[ids])
            kept.append([(i, e) for i, e in zip(ids, ends.tolist(), strict=True) if after < e <= upto])
        cuts = sorted({e for _, e in kept[0]} & {e for _, e in kept[1]})

        def between(low: int, high: int) -> tuple[list[int], list[int]]:
            return [i for i, e in kept[0] if low < e <= high], [i for i, e in kept[1] if low < e <= high]

        if not cuts:
            return Fragment(between(after, upto), None)
        inner = [self.closed_group(between(low, high), ([], [])) for low, high in zip(cuts, cuts[1:], strict=False)]
        return Fragment(between(after, cuts[0]), reduce(Groups.__add__, inner, Groups()), between(cuts[-1], upto))

    def range_fragment(self, text: str, skip: int, drop: int) -> Fragment:
        """The fragment of a byte range, given as whole words without their first ``skip`` and last ``drop`` bytes."""
        words = WORD.findall(text)
        last = len(words[-1].encode()) - drop
        if len(words) == 1:
            return self.open_fragment(words[0], skip, last)
        found = self.open_fragment(words[0], skip, len(words[0].encode()))
        if len(words) > 2:
            whole = self.documents([words[1:-1]])[0]
            if whole is None:
                return Fragment(([], []), None, valid=False)
            found.closed = found.closed and found.closed + whole
        return self.join(found, self.open_fragment(words[-1], 0, last)) if last else found

    def documents(self, texts: list[list[str]]) -> list[Groups | None]:
        """The groups of each text, given as its words; None for one that the tokens don't spell."""
        place = {w: i for i, w in enumerate(set(chain.from_iterable(texts)))}
        a, b, valid = self.encode(list(place))
        right = np.flatnonzero(valid)
        if not len(right):
            return [None] * len(texts)
        a, b = [a[i] for i in right], [b[i] for i in right]
        groups, n_groups, n_links, links = self.align(a, b)
        n_a, n_b = [np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (a, b)]
        starts = np.cumsum(n_links) - n_links
        row = np.full(len(place), -1)
        row[right] = np.arange(len(right))
        out: list[Groups | None] = []
        for words in texts:
            at = row[np.fromiter(map(place.__getitem__, words), np.int64, len(words))]
            if (at < 0).any():
                out.append(None)
                continue
            sizes = n_links[at]
            own = links[np.repeat(starts[at] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
            text = "".join(map(groups.__getitem__, at.tolist()))
            out.append(Groups(text, int(n_a[at].sum()), int(n_b[at].sum()), int(n_groups[at].sum()), own))
        return out


def byte_ranges(text: str, range_chars: int) -> Iterator[tuple[str, int, int]]:
    """Ranges of the text after a space, as ``Aligner.range_fragment`` takes them.

    A range may end inside a word, which both neighbours then get whole. Where
    the word is long, the range goes on to its end.
    """
    text = " " + text
    word = at = 0  # where the range's first word and the range itself start
    while at < len(text):
        stop = at + range_chars
        following = WORD_START.search(text, stop)
        end = following.start() if following else len(text)
        before = [m.start() for m in WORD_START.finditer(text, max(at + 1, stop - LONG_WORD), stop + 1)]
        if end - stop > LONG_WORD or not before:
            stop, before = end, [end]
        yield text[word:end], len(text[word:at].encode()), len(text[stop:end].encode())
        word, at = before[-1], stop


def _result(found: Groups | None) -> dict:
    found = found or Groups()
    links, times = np.unique(found.links, return_counts=True)
    return {
        "n_a": found.n_a,
        "n_b": found.n_b,
        "n_groups": found.n_groups,
        "groups": found.text[:-1],
        "links": links,
        "times": times.astype(np.int32),
    }


def align_texts(documents: DataFrame, ranks: dict[bytes, int], piece_model: bytes, range_chars: int = RANGE_CHARS) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, groups, links, times`` for every row of ``documents``.

    ``ranks`` is the byte-level vocabulary (a), ``piece_model`` the content of
    the piece model's file (b); both encode the text after a space. ``groups``
    lists the ids as ``a1,a2|b1;a3|b2,b3``. ``links`` are the distinct pairs of
    overlapping tokens, ``times`` how often each occurs. Null and empty texts,
    and those that the tokens don't spell exactly, have none. Repeated rows
    each return; other columns are ignored. Texts longer than ``range_chars``
    are cut into ranges that different tasks align.
    """
    shared = documents.sparkSession.sparkContext.broadcast((ranks, piece_model))
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    long = F.length("text") > range_chars

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        for batch in batches:
            sizes = np.cumsum(pc.utf8_length(batch.column(1)).to_numpy(zero_copy_only=False)) // BATCH_CHARS
            edges = np.flatnonzero(np.diff(sizes, prepend=-1, append=-1))
            for i, j in zip(edges, edges[1:], strict=False):
                part = batch.slice(i, j - i)
                texts = part.column(1).to_pylist()
                found = [_result(g if t else None) for t, g in zip(texts, aligner.documents([WORD.findall(" " + t) for t in texts]), strict=True)]
                yield _aligned_batch(part.column(0), found)

    short = rows.filter(~long).mapInArrow(whole, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {ALIGNED}")
    return short.unionByName(_align_long(rows.filter(long), shared, range_chars))


def _aligned_batch(doc_ids: pa.Array, found: list[dict]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
    names = ["n_a", "n_b", "n_groups", "groups", "links", "times"]
    columns = [pa.array([f[n] for f in found], t) for n, t in zip(names, types, strict=True)]
    return pa.RecordBatch.from_arrays([doc_ids, *columns], names=["doc_id", *names])


def _align_long(rows: DataFrame, shared, range_chars: int) -> DataFrame:
    """Aligns texts by ranges; each level of the tree joins up to 16 neighbouring fragments."""
    rows = materialise(rows.withColumn("_row", F.monotonically_increasing_id()), "long-texts")
    longest = rows.agg(F.max(F.length("text"))).first()[0] or 0
    doc_id = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}"

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, text, row in batch.itertuples(index=False):
                for part, (words, skip, drop) in enumerate(byte_ranges(text, range_chars)):
                    yield pd.DataFrame({"doc_id": pd.Series([doc], dtype=batch["doc_id"].dtype), "_row": row, "_part": part, "words": words, "skip": skip, "drop": drop})

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(*shared.value)
        for batch in batches:
            found = [pickle.dumps(aligner.range_fragment(*r)) for r in batch[["words", "skip", "drop"]].itertuples(index=False)]
            yield batch[["doc_id", "_row", "_part"]].assign(fragment=found)

    def join(group: pd.DataFrame) -> pd.DataFrame:
        parts = group.sort_values("_part")
        joined = reduce(Aligner(*shared.value).join, map(pickle.loads, parts["fragment"]))
        return parts.head(1).assign(_part=parts["_part"].iloc[0] // FAN_IN, fragment=[pickle.dumps(joined)])

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        for batch in batches:
            for i, packed in enumerate(batch.column(3)):
                fragment = pickle.loads(packed.as_py())
                groups = aligner.closed_group(fragment.start, ([], [])) + fragment.closed if fragment.valid else None
                yield _aligned_batch(batch.column(0).slice(i, 1), [_result(groups)])

    schema = f"{doc_id}, _row long, _part long, fragment binary"
    ranges = rows.mapInPandas(cut, f"{doc_id}, _row long, _part long, words string, skip long, drop long")
    fragments = ranges.repartition("_row", "_part").mapInPandas(align, schema)
    width = longest // range_chars + 1
    while width > 1:
        fragments = fragments.groupBy("_row", F.floor(F.col("_part") / FAN_IN).alias("_above")).applyInPandas(join, schema)
        width = -(-width // FAN_IN)
    return fragments.mapInArrow(close, f"{doc_id}, {ALIGNED}")


def score_links(aligned: DataFrame, most_frequent: int = 100_000) -> DataFrame:
    """``aligned`` with ``n_links``, ``count_sum`` and ``n_best`` in place of ``links`` and ``times``.

    A link's count is the number of rows that hold it. ``count_sum`` adds the
    counts of a row's links, and ``n_best`` is how many of them have the
    highest count of their first token, each as often as it occurs. The
    ``most_frequent`` links are looked up in a table that every task holds;
    the others are joined, so that no common link gathers its rows in one task.
    """
    spark = aligned.sparkSession
    aligned = materialise(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned-texts")
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    counts = materialise(counts, "link-counts")
    first = F.shiftright("link", ID_BITS)
    best = counts.groupBy(first.alias("_first")).agg(F.max("n").alias("_most"))
    counts = counts.join(best, first == F.col("_first")).select("link", "n", (F.col("n") == F.col("_most")).alias("best"))
    counts = materialise(counts, "scored-links")
    top = counts.orderBy(F.desc("n"), "link").limit(most_frequent).toPandas().sort_values("link")
    shared = spark.sparkContext.broadcast((top["link"].to_numpy(), top["n"].to_numpy(), top["best"].to_numpy()))

    @F.pandas_udf("count_sum long, n_best long, rare array<struct<link:long,times:int>>")
    def frequent(links: pd.Series, times: pd.Series) -> pd.DataFrame:
        known, n, best = shared.value
        out = []
        for own, often in zip(links, times, strict=True):
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            found = known[at] == own
            rare = [{"link": i, "times": t} for i, t in zip(own[~found].tolist(), often[~found].tolist(), strict=True)]
            at, often = at[found], often[found]
            out.append((int(n[at] @ often), int(often[best[at]].sum()), rare))
        return pd.DataFrame(out, columns=["count_sum", "n_best", "rare"])

    rows = aligned.withColumn("_f", F.when(F.size("links") > 0, frequent("links", "times")))
    rare = aligned.sparkSession.createDataFrame([], "_row long, _sum long, _best long")
    if len(top) == most_frequent:
        each = rows.select("_row", F.explode("_f.rare").alias("_r")).select("_row", "_r.link", "_r.times").join(counts, "link")
        rare = each.groupBy("_row").agg(
            F.sum(F.col("n") * F.col("times")).alias("_sum"), F.sum(F.when(F.col("best"), F.col("times"))).alias("_best")
        )
    total = F.aggregate("times", F.lit(0).cast("long"), lambda a, n: a + n)
    return (
        rows.join(rare, "_row", "left")
        .withColumns(
            {
                "n_links": total,
                "count_sum": F.coalesce("_f.count_sum", F.lit(0)) + F.coalesce("_sum", F.lit(0)),
                "n_best": F.coalesce("_f.n_best", F.lit(0)) + F.coalesce("_best", F.lit(0)),
            }
        )
        .drop("_row", "_f", "_sum", "_best", "links", "times")
    )
