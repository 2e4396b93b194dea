"""The dashboard's reports as lazy DataFrames.

Each report takes the default view (or a mention table derived from it) and
returns a DataFrame; nothing is collected. Reports that are displayed in an
order leave ordering to the caller unless the order is cheap (a sort of
already-aggregated rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchtags.functions.format import count_with_percent, percent, percent_text, ratio, seconds_text
from matchtags.operators.aggregates import (
    BAD,
    GOOD,
    grouped_count,
    histogram,
    polarity_counts,
    polarity_long,
    share_grid,
    stack_offsets,
    success_grid,
    balance,
)
from matchtags.operators.filters import ALL, ANY, drop_null, equals_unless_any, facet_values, moments_condition, select_present
from matchtags.operators.ranking import keep_keys, top_k, top_k_per_group
from matchtags.plans.links import distinct_players

EXPLORER_COLUMNS = (
    "analyst", "match_ref", "minute", "polarity", "phase", "categories", "qualifiers", "zone",
    "players_involved_names", "priority", "description",
)

DASH = "—"


def filter_options(loaded: DataFrame, view: DataFrame, players: DataFrame) -> DataFrame:
    """Values offered by each filter: groups, labels and phases from all loaded rows;
    players, matches and priorities from the default view."""
    unfiltered = facet_values(loaded, {"analyst": "analyst", "jogo_label": "jogo_label", "phase": "phase"})
    filtered = facet_values(view, {"match_ref": "match_ref", "priority": "priority"})
    names = players.select(F.lit("player").alias("facet"), F.col("player_name").alias("value"))
    return unfiltered.unionByName(filtered).unionByName(names).distinct()


def filter_options_one_pass(loaded: DataFrame, analysts=ALL, labels=ALL, phases=ALL, polarities=ALL) -> DataFrame:
    """``filter_options`` for a facet selection in one pass over the loaded rows.

    Every row offers its group, label and phase; rows inside the selection
    also offer their match, priority and player names (parsed as in the
    player mentions). One explode and one distinct replace three scans.
    """
    def pair(name: str, value):
        return F.struct(F.lit(name).alias("facet"), value.alias("value"))

    everywhere = F.array(pair("analyst", F.col("analyst")), pair("jogo_label", F.col("jogo_label")), pair("phase", F.col("phase")))
    names = F.coalesce(distinct_players("players_involved_names"), F.array().cast("array<string>"))
    selected = F.concat(
        F.array(pair("match_ref", F.col("match_ref")), pair("priority", F.col("priority"))),
        F.transform(names, lambda n: pair("player", n)),
    )
    offered = F.when(moments_condition(analysts, labels, phases, polarities), F.concat(everywhere, selected)).otherwise(everywhere)
    return (
        loaded.select(F.explode(offered).alias("kv"))
        .select("kv.facet", "kv.value")
        .filter(F.col("value").isNotNull())
        .distinct()
    )


def kpi_summary(view: DataFrame, players: DataFrame) -> DataFrame:
    """One row of headline indicators; counts are taken before any expansion.

    Moments are first aggregated per match (partial aggregation absorbs a
    hot match), then the per-match rows are summed, which counts distinct
    matches without the row duplication of a mixed distinct aggregate. The
    player count is a one-row aggregate of the mention table attached as a
    scalar subquery rather than a join.
    """
    n_players = players.groupBy("player_name").agg(F.lit(1).alias("_one")).agg(F.count(F.lit(1))).scalar()
    per_match = view.groupBy("match_ref").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("polarity") == GOOD).alias("_bom"),
        F.count_if(F.col("polarity") == BAD).alias("_mau"),
        F.sum("duration_sec").alias("_dur"),
        F.count("duration_sec").alias("_timed"),
    )
    counts = per_match.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_total"),
        F.coalesce(F.sum("_bom"), F.lit(0)).cast("bigint").alias("n_bom"),
        F.coalesce(F.sum("_mau"), F.lit(0)).cast("bigint").alias("n_mau"),
        F.count("match_ref").alias("n_matches"),
        (F.sum("_dur") / F.sum("_timed")).alias("avg_duration_sec"),
    )
    return counts.select(
        "n_total",
        "n_bom",
        "n_mau",
        percent("n_bom", "n_total").alias("pct_bom"),
        percent("n_mau", "n_total").alias("pct_mau"),
        "n_matches",
        n_players.alias("n_players"),
        "avg_duration_sec",
    )


def kpi_summary_one_pass(view: DataFrame) -> DataFrame:
    """``kpi_summary`` reading the moments once.

    Each moment emits one record keyed by its match and one record per
    distinct player name in its players cell; the records are aggregated per
    (kind, key), which counts distinct matches and players with partial
    aggregation, and a final one-row aggregate sums them.
    """
    names = F.coalesce(distinct_players("players_involved_names"), F.array().cast("array<string>"))

    def record(kind: int, key, good, bad, duration):
        return F.struct(
            F.lit(kind).alias("kind"),
            key.alias("key"),
            good.cast("bigint").alias("bom"),
            bad.cast("bigint").alias("mau"),
            duration.cast("double").alias("dur"),
        )

    moment = record(0, F.col("match_ref"), F.col("polarity") == GOOD, F.col("polarity") == BAD, F.col("duration_sec"))
    players = F.transform(names, lambda n: record(1, n, F.lit(0), F.lit(0), F.lit(None)))
    records = view.select(F.inline(F.concat(F.array(moment), players)))
    per_key = records.groupBy("kind", "key").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("bom").alias("_bom"),
        F.sum("mau").alias("_mau"),
        F.sum("dur").alias("_dur"),
        F.count("dur").alias("_timed"),
    )
    moments = F.col("kind") == 0
    counts = per_key.agg(
        F.coalesce(F.sum(F.when(moments, F.col("_n"))), F.lit(0)).cast("bigint").alias("n_total"),
        F.coalesce(F.sum(F.when(moments, F.col("_bom"))), F.lit(0)).cast("bigint").alias("n_bom"),
        F.coalesce(F.sum(F.when(moments, F.col("_mau"))), F.lit(0)).cast("bigint").alias("n_mau"),
        F.count_if(moments & F.col("key").isNotNull()).alias("n_matches"),
        F.count_if(F.col("kind") == 1).alias("n_players"),
        (F.sum("_dur") / F.sum("_timed")).alias("avg_duration_sec"),
    )
    return counts.select(
        "n_total",
        "n_bom",
        "n_mau",
        percent("n_bom", "n_total").alias("pct_bom"),
        percent("n_mau", "n_total").alias("pct_mau"),
        "n_matches",
        "n_players",
        "avg_duration_sec",
    )


def kpi_cards_text(kpi: DataFrame) -> DataFrame:
    """The indicator cards as display text, such as '3 (50%)' and '20s'."""
    return kpi.select(
        F.col("n_total").cast("string").alias("total_text"),
        count_with_percent("n_bom", "pct_bom").alias("bom_text"),
        count_with_percent("n_mau", "pct_mau").alias("mau_text"),
        F.col("n_matches").cast("string").alias("matches_text"),
        F.col("n_players").cast("string").alias("players_text"),
        seconds_text("avg_duration_sec").alias("duration_text"),
    )


def match_polarity(view: DataFrame) -> DataFrame:
    """Good and bad moments per (label, match) with the share of good."""
    counts = polarity_counts(drop_null(view, "jogo_label", "match_ref"), ["jogo_label", "match_ref"])
    return counts.select("jogo_label", "match_ref", GOOD, BAD, "total", percent(GOOD, "total").alias("pct_bom"))


def match_polarity_long(view: DataFrame) -> DataFrame:
    """Two rows per match label, 'bom' and 'mau', zero counts included."""
    counts = polarity_counts(drop_null(view, "jogo_label"), ["jogo_label"])
    return polarity_long(counts, ["jogo_label"])


def match_labels(view: DataFrame) -> DataFrame:
    """Distinct (match code, match label) pairs of the given moments."""
    return drop_null(view.select("match_ref", "jogo_label"), "match_ref", "jogo_label").distinct()


def polarity_stack_offsets(view: DataFrame) -> DataFrame:
    """Start and end of each match label's 'bom' and 'mau' bar segments, 'bom' first."""
    counts = polarity_counts(drop_null(view, "jogo_label"), ["jogo_label"])
    return stack_offsets(counts, "jogo_label")


def analyst_match_summary(view: DataFrame) -> DataFrame:
    """Counts and the share of good as text per group, match, opponent, competition and result."""
    keys = ["analyst", "match_ref", "adversario", "competicao", "resultado"]
    counts = polarity_counts(drop_null(view, *keys), keys)
    return counts.select(*keys, "total", GOOD, BAD, percent_text(percent(GOOD, "total")).alias("pct_bom_text"))


def minute_histogram(view: DataFrame, maxbins: int = 15) -> DataFrame:
    """Moments per minute bin and polarity; both polarities share the bin edges."""
    return histogram(view, "minute", ["polarity"], maxbins)


def match_timeline(view: DataFrame) -> DataFrame:
    """Moments per match, minute and polarity."""
    return grouped_count(view, ["match_ref", "minute", "polarity"])


def minute_intensity(view: DataFrame) -> DataFrame:
    """Moments per minute and polarity pooled over matches (not a running total)."""
    return grouped_count(view, ["minute", "polarity"])


def phase_volume(view: DataFrame) -> DataFrame:
    """Good and bad moments per phase, zeros included, smallest phase total first."""
    counts = polarity_counts(drop_null(view, "phase"), ["phase"])
    rows = F.array(
        F.struct(F.lit(GOOD).alias("polarity"), F.col(GOOD).alias("n")),
        F.struct(F.lit(BAD).alias("polarity"), F.col(BAD).alias("n")),
    )
    return counts.select("phase", "total", F.inline(rows)).orderBy("total", "phase", "polarity").drop("total")


def phase_share_by_match(view: DataFrame) -> DataFrame:
    """Dense match-by-phase grid of each phase's share of the match's moments."""
    return share_grid(view, "match_ref", "phase")


def zone_share_by_match(view: DataFrame) -> DataFrame:
    """Dense match-by-zone grid of each zone's share of the match's zoned moments."""
    return share_grid(view, "match_ref", "zone")


def phase_success_by_match(view: DataFrame) -> DataFrame:
    """Dense match-by-phase grid of the share of good moments within each cell."""
    return success_grid(view, "match_ref", "phase")


def _top_tokens_by_polarity(mentions: DataFrame, token: str, n: int) -> DataFrame:
    counts = mentions.groupBy("polarity", token).agg(F.count(F.lit(1)).alias("n_mentions"))
    return top_k_per_group(counts, "polarity", n, "n_mentions", token)


def top_categories_by_polarity(categories: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most mentioned categories within each polarity."""
    return _top_tokens_by_polarity(categories, "category", n)


def top_qualifiers_by_polarity(qualifiers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most mentioned qualifiers within each polarity."""
    return _top_tokens_by_polarity(qualifiers, "qualifier", n)


def top_categories_by_match(categories: DataFrame, view: DataFrame, n: int = 8) -> DataFrame:
    """Mentions per match of the overall top ``n`` categories, under every label of the match.

    Mentions are counted once per (match, category); the overall totals and
    the top list derive from those counts, so the mentions are scanned once.
    The top list has at most ``n`` rows and is broadcast; the label table
    grows with the number of matches, so its join strategy is left to the
    planner and adaptive execution.
    """
    per_match = categories.groupBy("match_ref", "category").agg(F.count(F.lit(1)).alias("n"))
    totals = per_match.groupBy("category").agg(F.sum("n").alias("n"))
    top = top_k(totals, n, ["n"], "category")
    kept = keep_keys(per_match.filter(F.col("match_ref").isNotNull()), top, "category")
    return kept.join(match_labels(view), "match_ref").select("match_ref", "category", "n", "jogo_label")


def player_leaderboard(players: DataFrame, n: int = 12) -> DataFrame:
    """The ``n`` most mentioned players with good and bad mentions and the share of bad."""
    counts = polarity_counts(players, ["player_name"])
    board = counts.select("player_name", GOOD, BAD, "total", ratio(BAD, "total").alias("ratio_mau"))
    return top_k(board, n, ["total"], "player_name")


def player_mentions_long(players: DataFrame, n: int = 12) -> DataFrame:
    """Good and bad mentions of the leaderboard players, two rows per player."""
    return polarity_long(player_leaderboard(players, n), ["player_name"], "n_mentions")


def top_players_by_match(players: DataFrame, n: int = 10) -> DataFrame:
    """Mentions per match and polarity of the ``n`` most mentioned players overall.

    Mentions are counted once per (player, match, polarity); the totals and
    the top list derive from those counts.
    """
    cells = players.groupBy("player_name", "match_ref", "polarity").agg(F.count(F.lit(1)).alias("n_mentions"))
    totals = cells.groupBy("player_name").agg(F.sum("n_mentions").alias("n"))
    top = top_k(totals, n, ["n"], "player_name")
    return keep_keys(cells.filter(F.col("match_ref").isNotNull()), top, "player_name")


def first_player(players: DataFrame):
    """The first player name by code point, as a scalar subquery column."""
    return players.agg(F.min("player_name")).scalar()


def _one_player(players: DataFrame, name: str | None) -> DataFrame:
    chosen = first_player(players) if name is None else F.lit(name)
    return players.filter(F.col("player_name") == chosen)


def player_summary(players: DataFrame, name: str | None = None) -> DataFrame:
    """One row of a player's mentions, good and bad counts and shares (null shares without mentions).

    Without a name, the first player by code point is summarised: mentions
    are counted per player and the smallest name's counts are taken with
    ``min_by``, so the mentions are read once.
    """
    measures = [
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("polarity") == GOOD).alias(GOOD),
        F.count_if(F.col("polarity") == BAD).alias(BAD),
    ]
    if name is None:
        per_player = players.groupBy("player_name").agg(*measures)
        first = per_player.agg(F.min_by(F.struct("total", GOOD, BAD), "player_name").alias("_s"))
        counts = first.select(*[F.coalesce(F.col(f"_s.{c}"), F.lit(0)).cast("bigint").alias(c) for c in ("total", GOOD, BAD)])
    else:
        counts = players.filter(F.col("player_name") == F.lit(name)).agg(*measures)
    return counts.select(
        "total",
        GOOD,
        BAD,
        percent(GOOD, "total", zero=None).alias("pct_bom"),
        percent(BAD, "total", zero=None).alias("pct_mau"),
    )


def player_cards_text(summary: DataFrame) -> DataFrame:
    """A player's indicator cards as display text, a dash when the player has no mentions."""
    empty = F.col("total") == 0
    return summary.select(
        F.col("total").cast("string").alias("total_text"),
        F.when(empty, F.lit(DASH)).otherwise(count_with_percent(GOOD, "pct_bom")).alias("bom_text"),
        F.when(empty, F.lit(DASH)).otherwise(count_with_percent(BAD, "pct_mau")).alias("mau_text"),
    )


def player_by_phase(players: DataFrame, name: str | None = None) -> DataFrame:
    """A player's mentions per phase and polarity."""
    return grouped_count(_one_player(players, name), ["phase", "polarity"], "n_mentions")


def player_by_match(players: DataFrame, name: str | None = None) -> DataFrame:
    """A player's mentions per match and polarity."""
    return grouped_count(_one_player(players, name), ["match_ref", "polarity"], "n_mentions")


def zone_phase_counts(view: DataFrame) -> DataFrame:
    """Moments per polarity, zone and phase; not zero-filled."""
    return grouped_count(view, ["polarity", "zone", "phase"])


def minute_balance(view: DataFrame) -> DataFrame:
    """Good minus bad moments per minute, in minute order."""
    return balance(drop_null(view, "minute"), ["minute"]).orderBy("minute")


def category_coverage(categories: DataFrame, n: int = 12) -> DataFrame:
    """Categories seen in the most matches, then with the most mentions.

    ``total`` also counts mentions with a null match; categories never seen
    with a match are left out. Counting per (category, match) first gives
    both measures from one shuffle of pre-aggregated rows.
    """
    per_match = categories.groupBy("category", "match_ref").agg(F.count(F.lit(1)).alias("_n"))
    per_category = per_match.groupBy("category").agg(
        F.count("match_ref").alias("n_matches"),
        F.sum("_n").alias("total"),
    ).filter(F.col("n_matches") > 0)
    return top_k(per_category, n, ["n_matches", "total"], "category")


def moment_explorer(view: DataFrame, polarity=ANY, phase=ANY, match_ref=ANY, priority=ANY) -> DataFrame:
    """Unexpanded moments under four optional equality filters; no limit."""
    for column, value in (("polarity", polarity), ("phase", phase), ("match_ref", match_ref), ("priority", priority)):
        view = equals_unless_any(view, column, value)
    return select_present(view, EXPLORER_COLUMNS)
