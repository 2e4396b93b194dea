"""Mixing of sources to target weights, with a limit on how often a source repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchtags.llm.tables import materialise

WORD = r"[^\x20\x09-\x0D]+"
# Leading bits of a draw that are told apart in turn, so that no task orders more than 4,096 groups of a source.
DRAW_BITS = (12, 24, 36, 64)


def source_targets(sizes: DataFrame, weights: list[float], share: float, max_epochs: float) -> DataFrame:
    """``(source, source_size, target)``: how many words the mix takes of each source.

    ``sizes`` has ``source`` and ``size``. Sources in code point order, null
    last, take the weights in turn and share ``share`` times all words in
    proportion; none exceeds ``max_epochs`` times its own size. Filling rises
    evenly per unit of weight: sources meet their limit in the order of limit
    per weight, and what they leave goes to the rest. For each source in that
    order, a running sum gives the level if all before it were full; the
    highest level that this source can hold is the solution. The table that is
    ordered holds one row per source, never documents.
    """
    totals = materialise(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    weighed = totals.withColumn("_w", turn[(F.row_number().over(by_name) - 1) % len(weights)])
    weighed = weighed.withColumn("_limit", F.col("source_size") * float(max_epochs))
    everything = Window.partitionBy()
    filled = Window.orderBy(F.col("_limit") / F.col("_w"), F.col("source").asc_nulls_last())
    full_before = filled.rowsBetween(Window.unboundedPreceding, -1)
    still_open = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * float(share)
    level = (budget - F.coalesce(F.sum("_limit").over(full_before), F.lit(0.0))) / F.sum("_w").over(still_open)
    levelled = weighed.withColumn("_level", level)
    fits = F.when(F.col("_level") * F.col("_w") <= F.col("_limit"), F.col("_level"))
    return levelled.withColumn("_final", F.max(fits).over(everything)).select(
        "source",
        "source_size",
        F.coalesce(F.least("_limit", F.col("_final") * F.col("_w")), F.col("_limit")).alias("target"),
    )


def draw_limits(sizes: DataFrame, rests: DataFrame) -> DataFrame:
    """``(source, limit, rest, rows)``: the draw up to which a source's documents add up to ``rest`` words.

    ``sizes`` has ``source``, ``draw`` and ``size``, ``rests`` has ``source``
    and ``rest``, less than the source's size. Documents with smaller draws fit
    whole; of the ``rows`` with this draw, ``rest`` words are still wanted.
    """
    limits, known = rests.withColumn("limit", F.lit(0).cast("long")), 0
    for bits in DRAW_BITS:
        inside = limits.select(F.col("source").alias("_source"), "rest", F.col("limit").alias("_limit"))
        here = sizes["source"].eqNullSafe(inside["_source"])
        if known:
            here &= F.shiftright(sizes["draw"], 64 - known) == inside["_limit"]
        groups = (
            sizes.join(inside, here)
            .groupBy("source", F.shiftright("draw", 64 - bits).alias("limit"))
            .agg(F.sum("size").alias("_words"), F.count("*").alias("rows"), F.first("rest").alias("rest"))
        )
        before = F.sum("_words").over(Window.partitionBy("source").orderBy("limit")) - F.col("_words")
        left = groups.withColumn("rest", F.col("rest") - before)
        left = left.filter((F.col("rest") >= 0) & (F.col("rest") < F.col("_words")))
        limits, known = materialise(left.select("source", "limit", "rest", "rows"), "draw-limits"), bits
    return limits


def mix_sources(
    documents: DataFrame, weights: list[float], share: float = 1.0, max_epochs: float = 4.0, seed: int = 0
) -> DataFrame:
    """``documents`` with ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``part``.

    A source is taken ``target / source_size`` times: every document in
    ``copies`` whole repetitions, and for the fraction of one more a sample of
    whole documents, in the order of a draw seeded by id, text and ``seed``.
    ``part`` is the document's size if it is in the sample, else 0; only the
    last document drawn from a source gives just its first ``part`` words, so
    that the source meets its target (if that document's row is repeated, its
    rows share the words). Reruns agree, and no texts are shuffled. Texts that
    are null or have no words have size 0 and are taken 0 times; a null source
    is a source of its own; repeated rows are each taken. Existing columns of
    these names are replaced.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    drawn = documents.withColumns({"size": size, "_draw": F.xxhash64("doc_id", "text", F.lit(seed))})
    sizes = materialise(drawn.select("source", F.col("_draw").alias("draw"), "size"), "document-sizes")
    wanted = F.floor("target")
    targets = source_targets(sizes, weights, share, max_epochs).withColumns(
        {
            "copies": F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(0),
            "rest": F.when(F.col("source_size") > 0, wanted % F.col("source_size")).otherwise(0),
        }
    )
    targets = materialise(targets, "source-targets")
    limits = draw_limits(sizes, targets.select("source", "rest"))
    limits = limits.select(F.col("source").alias("_limited"), "limit", F.floor(F.col("rest") / F.col("rows")).alias("_last"))
    plan = targets.join(limits, targets["source"].eqNullSafe(limits["_limited"]), "left").select(
        F.col("source").alias("_source"),
        F.col("source_size").alias("_total"),
        F.col("target").alias("_target"),
        F.col("copies").alias("_copies"),
        F.col("limit").alias("_limit"),
        "_last",
    )
    plan = materialise(plan, "source-plans")
    part = F.when(F.col("_draw") < F.col("_limit"), F.col("size")).when(F.col("_draw") == F.col("_limit"), F.least("size", "_last"))
    return (
        drawn.join(plan, drawn["source"].eqNullSafe(plan["_source"]))
        .withColumns({"source_size": F.col("_total"), "target": F.col("_target"), "copies": F.col("_copies")})
        .withColumn("part", F.coalesce(part, F.lit(0)).cast("long"))
        .withColumn("taken", F.col("copies") * F.col("size") + F.col("part"))
        .drop("_source", "_total", "_target", "_copies", "_limit", "_last", "_draw")
    )
