"""Row filters and value domains.

A facet selection has three states: ``ALL`` keeps every row whose column is
non-null, a list keeps rows equal to one of its items, and an empty list
applies no filter at all (so nulls stay). ``ALL`` inside a list wins over the
other items.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class _All:
    """Marker for "every non-null value" in a facet selection."""

    def __repr__(self) -> str:
        return "ALL"


ALL = _All()

# The word a drill-down control uses for "no filter".
ANY = "all"


def facet_condition(column: str, selection=ALL) -> Column | None:
    """The predicate of one facet: ``ALL`` (non-null), a list of values, or None for empty."""
    if selection is ALL:
        return F.col(column).isNotNull()
    values = [selection] if isinstance(selection, str) else list(selection)
    if not values:
        return None
    if any(value is ALL for value in values):
        return F.col(column).isNotNull()
    return F.col(column).isin(values)


def facet(df: DataFrame, column: str, selection=ALL) -> DataFrame:
    """Keep rows by one facet: ``ALL`` (non-null), a list of values, or empty (no filter)."""
    condition = facet_condition(column, selection)
    return df if condition is None else df.filter(condition)


def moments_condition(analysts=ALL, labels=ALL, phases=ALL, polarities=ALL) -> Column:
    """The four sidebar facets combined with AND, as one predicate (true when none applies)."""
    condition = F.lit(True)
    for column, selection in (
        ("analyst", analysts),
        ("jogo_label", labels),
        ("phase", phases),
        ("polarity", polarities),
    ):
        term = facet_condition(column, selection)
        if term is not None:
            condition = condition & term
    return condition


def filter_moments(df: DataFrame, analysts=ALL, labels=ALL, phases=ALL, polarities=ALL) -> DataFrame:
    """The four sidebar facets combined with AND; the defaults give the default view."""
    for column, selection in (
        ("analyst", analysts),
        ("jogo_label", labels),
        ("phase", phases),
        ("polarity", polarities),
    ):
        df = facet(df, column, selection)
    return df


def equals_unless_any(df: DataFrame, column: str, value) -> DataFrame:
    """Exact-match filter, skipped when ``value`` is ``ANY`` or None (nulls then stay)."""
    if value is None or value == ANY:
        return df
    return df.filter(F.col(column) == F.lit(value))


def drop_null(df: DataFrame, *columns: str) -> DataFrame:
    """Rows with every listed column present."""
    condition = None
    for c in columns:
        term = F.col(c).isNotNull()
        condition = term if condition is None else condition & term
    return df if condition is None else df.filter(condition)


def select_present(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """The listed columns that exist, in list order."""
    present = set(df.columns)
    return df.select(*[c for c in columns if c in present])


def facet_values(df: DataFrame, facets: dict[str, str]) -> DataFrame:
    """Distinct non-null ``(facet, value)`` pairs, ``facets`` mapping a facet name to a column.

    One scan and one aggregation cover all facets: the columns are unpivoted
    into long form before the distinct.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("facet"), F.col(column).alias("value")) for name, column in facets.items()])
        ).alias("kv")
    ).select("kv.facet", "kv.value")
    return long.filter(F.col("value").isNotNull())
