"""Situations that recur in most matches: combinations of phase, zone, category and qualifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchtags.operators.aggregates import GOOD
from matchtags.plans.links import distinct_tokens

PARTS = ("phase", "zone", "category", "qualifier")
# Situations that one task expands into patterns; each makes some tens of them.
SITUATIONS_PER_TASK = 40_000
# Large matches are sent along with the plan, so their number is bounded whatever the size of the table.
MOST_LARGE_MATCHES = 10_000


def situation_counts(rows: DataFrame) -> DataFrame:
    """Rows and good rows per match and identical situation; each part is an array of its values."""

    def single(name: str) -> Column:
        return F.array_compact(F.array(F.nullif(F.col(name), F.lit(""))))

    def tags(name: str) -> Column:
        return F.coalesce(distinct_tokens(name), F.array().cast("array<string>"))

    parts = [single("phase"), single("zone"), tags("categories"), tags("qualifiers")]
    return rows.groupBy("match_ref", *[values.alias(part) for part, values in zip(PARTS, parts)]).agg(
        F.count("*").alias("n"), F.count_if(F.col("polarity") == GOOD).alias("bom")
    )


def large_matches(situations: DataFrame, most: int) -> DataFrame:
    """``_large, _pieces``: the matches with more than ``most`` situations and how many pieces of that size they make."""
    sizes = situations.groupBy(F.col("match_ref").alias("_large")).agg(F.count("*").alias("_size"))
    return sizes.filter(F.col("_size") > most).select("_large", F.ceil(F.col("_size") / most).alias("_pieces"))


def recurring_patterns(situations: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Patterns of two to four parts that rows of at least ``min_share`` of the matches hold.

    A part that a pattern leaves open is null. A pattern recurs only if each of
    its values does, so rarer values go before patterns are formed. The values
    that remain are at most 1 / ``min_share`` times as many as a match has on
    average, few enough to send along with the plan.

    A task takes whole matches and adds up their counts, so only one count per
    pattern and task is shuffled. Large matches are dealt in pieces and counted
    apart; the number of tasks follows the number of situations. Until the end,
    a value is held as its place among the frequent ones.
    """
    enough = situations.select("match_ref").distinct().agg(F.count("match_ref") * F.lit(min_share)).scalar()

    def named_values(part: str) -> Column:
        return F.transform(part, lambda value: F.struct(F.lit(part).alias("part"), value.alias("value")))

    each = F.concat(*[named_values(part) for part in PARTS])
    values = situations.select("match_ref", F.inline(each)).distinct().groupBy("part", "value").agg(F.count("match_ref").alias("n"))
    frequent = values.filter(F.col("n") >= enough)
    lists = [F.sort_array(F.collect_list(F.when(F.col("part") == p, F.col("value")))).alias(p) for p in PARTS]
    frequent = frequent.agg(F.struct(*lists)).scalar()
    total = situations.count()
    tasks = total // SITUATIONS_PER_TASK + 1

    def places(part: str) -> Column:
        found = F.transform(part, lambda value: F.array_position(F.col("_frequent")[part], value).cast("int"))
        return F.filter(found, lambda place: place > 0).alias(part)

    patterns = situations.withColumn("_frequent", frequent).select("match_ref", *map(places, PARTS), "n", "bom")
    large = large_matches(situations, max(1, SITUATIONS_PER_TASK // 10, total // MOST_LARGE_MATCHES))
    patterns = patterns.join(F.broadcast(large), F.col("match_ref").eqNullSafe(F.col("_large")), "left")
    piece = F.pmod(F.xxhash64("phase", "zone"), F.coalesce("_pieces", F.lit(1)))
    patterns = patterns.withColumn("_task", F.pmod(F.xxhash64("match_ref", piece), F.lit(tasks)).cast("int")).repartitionById(tasks, "_task")
    for part in PARTS:
        patterns = patterns.withColumn(part, F.explode(F.concat(F.array(F.lit(None).cast("int")), part)))
    named = sum((F.col(part).isNotNull().cast("int") for part in PARTS), F.lit(0))
    sums = F.sum("n").alias("n"), F.sum("bom").alias("bom")
    per_match = patterns.filter(named >= 2).groupBy("_task", *PARTS, "match_ref", "_large").agg(*sums)
    whole = F.count(F.when(F.col("_large").isNull(), F.col("match_ref")))
    per_task = per_match.groupBy("_task", *PARTS, "_large").agg(whole.alias("whole"), *sums)
    per_large = per_task.repartition(tasks, *PARTS).groupBy(*PARTS, "_large").agg(F.sum("whole").alias("whole"), *sums)
    counts = per_large.groupBy(*PARTS).agg(
        (F.sum("whole") + F.count("_large")).alias("n_matches"), F.sum("n").alias("n_moments"), F.sum("bom").alias("bom")
    )
    recurring = counts.filter(F.col("n_matches") >= enough).withColumn("pct_bom", F.col("bom") / F.col("n_moments") * 100)
    return recurring.withColumns({part: F.get(frequent[part], F.col(part) - 1) for part in PARTS})
