"""The shared inputs of the reports: default view and mention tables.

Each mention table derives from the filtered moments on its own; exploding
two multi-value columns in one plan branch would multiply the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchtags.operators.filters import ALL, filter_moments
from matchtags.operators.mentions import explode_players, explode_tokens, separator_for

MENTION_CONTEXT = ["export_id", "analyst", "match_ref", "jogo_label", "phase", "zone", "polarity", "minute"]
PLAYER_CONTEXT = ["export_id", "analyst", "match_ref", "jogo_label", "phase", "zone", "polarity"]


def default_view(loaded: DataFrame) -> DataFrame:
    """Loaded rows passing the four facets at their defaults (all non-null values)."""
    return filter_moments(loaded, ALL, ALL, ALL, ALL)


def category_mentions(view: DataFrame) -> DataFrame:
    """One row per category mention of the given moments."""
    return explode_tokens(view, "categories", "category", MENTION_CONTEXT)


def qualifier_mentions(view: DataFrame) -> DataFrame:
    """One row per qualifier mention of the given moments."""
    return explode_tokens(view, "qualifiers", "qualifier", MENTION_CONTEXT)


def player_mentions(view: DataFrame) -> DataFrame:
    """One row per player mention of the given moments, number and name parsed."""
    return explode_players(view, PLAYER_CONTEXT)


def player_mentions_of_load(view: DataFrame, source_columns, keep: list[str] | None = None, sep: str | None = None) -> DataFrame:
    """Player mentions, choosing the players column the way exports define it.

    ``players_involved_names`` (split on ';') when any export of the load has
    that column; otherwise ``players_involved``, split on ';' if any cell of
    the given rows holds one and on ',' otherwise, one choice for the load.
    A caller that knows the separator passes ``sep`` and saves that pass.
    """
    keep = PLAYER_CONTEXT if keep is None else keep
    if "players_involved_names" in set(source_columns):
        return explode_players(view, keep)
    chosen = sep if sep is not None else separator_for(view, "players_involved")
    return explode_players(view, keep, column="players_involved", sep=chosen)
