"""Expanding multi-value cells into one row per mention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchtags.functions.text import player_name, player_number, split_literal, strip


def explode_tokens(df: DataFrame, column: str, alias: str, keep: list[str], sep: str = ";") -> DataFrame:
    """One row per non-empty trimmed token of ``column``.

    Repeated tokens stay repeated, case is kept, and a null cell yields no
    rows. Only the ``keep`` columns travel with each mention.
    """
    token = F.explode(split_literal(column, sep)).alias("_token")
    return (
        df.select(*keep, token)
        .select(*keep, strip("_token").alias(alias))
        .filter(F.col(alias) != "")
    )


def explode_players(df: DataFrame, keep: list[str], column: str = "players_involved_names", sep: str | Column = ";") -> DataFrame:
    """One row per player mention with ``player_num`` and ``player_name`` parsed.

    A token is an optional '#', a shirt number, whitespace and the name; any
    other token is a name on its own. Mentions with an empty name are dropped.
    ``sep`` is a literal separator, or a string column chosen per load.
    """
    if isinstance(sep, str):
        parts = split_literal(column, sep)
    else:
        parts = F.when(sep == ";", split_literal(column, ";")).otherwise(split_literal(column, ","))
    tokens = df.select(*keep, F.explode(parts).alias("_token")).select(*keep, strip("_token").alias("_token"))
    return (
        tokens.filter(F.col("_token") != "")
        .select(*keep, player_number("_token").alias("player_num"), player_name("_token").alias("player_name"))
        .filter(F.col("player_name") != "")
    )


def separator_for(df: DataFrame, column: str) -> Column:
    """';' when any cell of ``column`` contains one, else ','; one choice for the whole frame.

    The choice is a one-row aggregate evaluated once as a scalar subquery, so
    no value passes through Python and the rows are read without a join.
    """
    choice = df.agg(
        F.when(F.coalesce(F.bool_or(F.col(column).contains(";")), F.lit(False)), F.lit(";")).otherwise(F.lit(","))
    )
    return choice.scalar()
