"""Approximate overviews that stay cheap at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchtags.operators.filters import drop_null


def approx_players_per_match(players: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct players per match (HyperLogLog++, relative error ``rsd``)."""
    return drop_null(players, "match_ref").groupBy("match_ref").agg(
        F.greatest(F.approx_count_distinct("player_name", rsd), F.lit(1)).cast("bigint").alias("approx_players")
    )


def approx_duration_quantiles(view: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of clip length per phase (rank error 1/accuracy)."""
    q = F.percentile_approx("duration_sec", [0.5, 0.9], accuracy)
    return (
        drop_null(view, "phase", "duration_sec")
        .groupBy("phase")
        .agg(q.alias("_q"))
        .select("phase", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def category_heavy_hitters(categories: DataFrame, share: float = 0.01) -> DataFrame:
    """Categories holding at least ``share`` of all mentions, with their mention counts.

    Counts come from a partially aggregated group-by (exact, and one small
    row per category and partition crosses the shuffle); the total is a
    one-row scalar subquery.
    """
    total = categories.agg(F.count(F.lit(1))).scalar()
    counts = categories.groupBy("category").agg(F.count(F.lit(1)).alias("approx_mentions"))
    return counts.filter(F.col("approx_mentions") >= F.lit(share) * total)
