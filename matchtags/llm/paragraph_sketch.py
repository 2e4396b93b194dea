"""Differences between text versions from invertible Bloom lookup sketches.

A text is a set of paragraph digests. Each digest is added to one cell in each
of three tables; a cell keeps a count and exclusive-or sums. Subtracting two
versions' cells cancels what they share. A cell left with one digest gives it
away, which empties its other cells, until all differing digests are recovered
or the sketch proves too small and a larger one is tried. Everything is Spark
SQL expressions; a pair's cells stay within one partition through all steps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchtags.llm.tables import materialise

# Longer paragraphs are cut, so that an edit changes only the part around it.
PARAGRAPH = r"[^\n]{1,128}"
TABLES = 3
PEEL_STEPS = 9
FINGERPRINT_CELLS = 8
IDS_PER_BLOCK = 1000
# Digests whose sketches one task holds; each takes some cells in every peeling step.
DIGESTS_PER_TASK = 150_000


def paragraph_digests(text: Column) -> Column:
    """The distinct 64-bit digests of a text's paragraphs."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0)), lambda p: F.xxhash64(p)))


def fingerprint(digests: Column) -> Column:
    """The cells of a small fixed sketch as hexadecimal text: exclusive-or sum and count of each."""

    def cell(number: int) -> Column:
        own = F.filter(digests, lambda d: F.pmod(d, F.lit(FINGERPRINT_CELLS)) == number)
        total = F.aggregate(own, F.lit(0).cast("long"), lambda a, d: a.bitwiseXOR(d))
        return F.concat(F.lpad(F.hex(total), 16, "0"), F.lpad(F.hex(F.size(own)), 4, "0"))

    return F.lower(F.concat(*[cell(i) for i in range(FINGERPRINT_CELLS)]))


def with_next_text(documents: DataFrame) -> DataFrame:
    """``doc_id, text, next_text``: each text and the next by ascending id, after the last the first.

    Null ids come first, null texts are empty, and equal ids order by text.
    Rows are put in order within blocks of a thousand ids; only the first id of
    each block is ordered over the whole table.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    block = F.coalesce(F.floor(F.col("doc_id") / IDS_PER_BLOCK), F.lit(-(1 << 62)))
    rows = rows.withColumn("_block", block)
    heads = rows.groupBy("_block").agg(F.min("doc_id").alias("_head"))
    before = Window.orderBy("_block")
    heads = heads.withColumn("_tail", F.lag("_block").over(before))
    heads = materialise(heads.withColumn("_tail", F.coalesce("_tail", F.max("_block").over(Window.partitionBy()))), "id-blocks")
    starts = rows.drop("_block").join(heads, rows["doc_id"].eqNullSafe(heads["_head"]))
    starts = starts.groupBy(F.col("_tail").alias("_block")).agg(F.min("text").alias("_after"))
    following = F.lead("text").over(Window.partitionBy("_block").orderBy("doc_id", "text"))
    return (
        rows.withColumn("_next", following)
        .join(starts, "_block", "left")
        .select("doc_id", "text", F.coalesce("_next", "_after").alias("next_text"))
    )


def _cell(table: int, digest: Column) -> Column:
    return F.pmod(F.xxhash64(digest, F.lit(table), F.col("width")), F.col("width")) + F.lit(table) * F.col("width")


def _entry(cell: Column, sign: Column, key: Column, digest: Column) -> Column:
    check = F.xxhash64(key, F.lit("check"))
    return F.struct(cell.alias("cell"), sign.alias("n"), key.alias("keys"), check.alias("checks"), digest.alias("digest"))


def _summed(cells: DataFrame) -> DataFrame:
    """One row per cell; recovered digests stay rows of their own, and empty cells go."""
    sums = cells.groupBy("pair", "kind", "width", "_e.cell", "_e.digest").agg(
        F.sum("_e.n").alias("n"), F.bit_xor("_e.keys").alias("keys"), F.bit_xor("_e.checks").alias("checks")
    )
    return sums.filter("n <> 0 or keys <> 0")


def _peeled(cells: DataFrame, table: int) -> DataFrame:
    """Take out the digests that are alone in a cell of one table."""
    alone = (
        F.col("digest").isNull()
        & (F.abs("n") == 1)
        & (F.floor(F.col("cell") / F.col("width")) == table)
        & (F.xxhash64("keys", F.lit("check")) == F.col("checks"))
        & (_cell(table, F.col("keys")) == F.col("cell"))
    )
    none = F.lit(None).cast("long")
    others = [_entry(_cell(t, F.col("keys")), -F.col("n"), F.col("keys"), none) for t in range(TABLES) if t != table]
    found = _entry(F.lit(-1).cast("long"), F.col("n"), F.col("keys"), F.col("keys"))
    same = F.struct("cell", "n", "keys", "checks", "digest")
    return _summed(cells.select("pair", "kind", "width", F.explode(F.when(alone, F.array(*others, found)).otherwise(F.array(same))).alias("_e")))


def sketch_differences(pairs: DataFrame) -> DataFrame:
    """``(pair, kind, digest, n)`` of cells left after peeling one sketch per pair.

    ``pairs`` has ``pair``, ``kind``, two arrays of distinct digests ``a`` and
    ``b``, and ``width``, the cells per table. ``n`` is 1 for a digest only in
    ``a`` and -1 for one only in ``b``; a null ``digest`` is a cell that could
    not be resolved.
    """
    none = F.lit(None).cast("long")
    signed = F.concat(
        F.transform("a", lambda d: F.struct(d.alias("d"), F.lit(1).cast("long").alias("s"))),
        F.transform("b", lambda d: F.struct(d.alias("d"), F.lit(-1).cast("long").alias("s"))),
    )
    digests = pairs.select("pair", "kind", "width", F.explode(signed).alias("_d")).select("pair", "kind", "width", "_d.d", "_d.s")
    added = F.explode(F.array(*[_entry(_cell(t, F.col("d")), F.col("s"), F.col("d"), none) for t in range(TABLES)]))
    cells = _summed(digests.select("pair", "kind", "width", added.alias("_e")))
    return reduce(_peeled, [step % TABLES for step in range(PEEL_STEPS)], cells).select("pair", "kind", "digest", "n")


def count_differences(pairs: DataFrame) -> DataFrame:
    """``(pair, kind, differing)`` for the pairs that differ, with larger sketches where one is too small."""
    done, growth = [], 1
    width = F.pow(2, F.ceil(F.log2(F.greatest(F.lit(4), F.size("a") + F.size("b"))))).cast("long")
    while True:
        left = sketch_differences(pairs.withColumn("width", width * growth))
        counted = left.groupBy("pair", "kind").agg(F.count("*").alias("differing"), F.max(F.col("digest").isNull()).alias("_stuck"))
        counted = materialise(counted, "sketch-differences")
        done.append(counted.filter("not _stuck").drop("_stuck"))
        stuck = counted.filter("_stuck")
        if stuck.isEmpty():
            return reduce(DataFrame.unionByName, done)
        # Joined by pair alone, the digests stay where they were dealt.
        kinds = stuck.groupBy("pair").agg(F.collect_set("kind").alias("_kinds"))
        pairs = pairs.join(kinds, "pair").filter(F.array_contains("_kinds", F.col("kind"))).drop("_kinds")
        growth *= 4


def version_pairs(versions: DataFrame) -> DataFrame:
    """``pair, kind, a, b``: each text's digests beside those of the edited and of the next text.

    Sketches take many times the room of the digests they are made from, so the
    number of tasks follows the number of digests, not their size when shuffled.
    """
    tasks = (versions.agg(F.sum("n_digests")).first()[0] or 0) // DIGESTS_PER_TASK + 1
    compared = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("b")) for k in ("edited", "next")]))
    dealt = versions.select("pair", "own", "edited", "next").repartition(tasks, "pair")
    return dealt.select("pair", F.col("own").alias("a"), compared.alias("_c")).select("pair", "a", "_c.kind", "_c.b")


def version_likeness(documents: DataFrame) -> DataFrame:
    """Each text's fingerprint and its likeness to an edited version and to the next document.

    The edited text has its second half replaced by as much of the next text's
    start. Likeness is the share of paragraphs in both that are in common (1
    for two texts without any). Null and empty texts are alike; repeated rows
    each return; other columns are ignored.
    """
    cut = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - cut), F.substring("next_text", F.lit(1), cut))
    versions = with_next_text(documents).withColumn("_edited", edited)
    digests = {"own": "text", "edited": "_edited", "next": "next_text"}
    versions = versions.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("_edited", 256).alias("edited_sha256"),
        *[paragraph_digests(F.col(c)).alias(name) for name, c in digests.items()],
    )
    size = sum((F.size(name) for name in digests), F.lit(0)).alias("n_digests")
    versions = materialise(versions.select("*", F.monotonically_increasing_id().alias("pair"), size), "paragraph-digests")
    differing = count_differences(version_pairs(versions))
    each = differing.groupBy("pair").agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("differing"))).alias(f"_{k}") for k in ("edited", "next")]
    )

    def near(kind: str) -> Column:
        both = F.size("own") + F.size(kind)
        return F.when(both == 0, 1.0).otherwise(1 - F.coalesce(f"_{kind}", F.lit(0)) / both).alias(f"near_{kind}")

    return versions.join(each, "pair", "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("edited")).alias("edited_fingerprint"),
        near("edited"),
        near("next"),
    )
