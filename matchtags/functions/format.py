"""Ratios and display text for indicators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(part: Column | str, whole: Column | str, scale: float = 1.0, zero: float | None = 0.0) -> Column:
    """``part / whole * scale``; ``zero`` (0 by default, or null) when ``whole`` is 0.

    The division happens before the scaling, so results round exactly as the
    dashboard's own arithmetic does.
    """
    q = F.try_divide(_col(part).cast("double"), _col(whole).cast("double"))
    if scale != 1.0:
        q = q * F.lit(scale)
    return q if zero is None else F.coalesce(q, F.lit(zero))


def percent(part: Column | str, whole: Column | str, zero: float | None = 0.0) -> Column:
    """Share of ``whole`` in percent."""
    return ratio(part, whole, 100.0, zero)


def percent_text(pct: Column | str) -> Column:
    """A percentage rounded to one decimal, halves to even, as text: '66.7%'."""
    rounded = F.rint(_col(pct) * F.lit(10.0)) / F.lit(10.0)
    return F.concat(F.format_string("%.1f", rounded), F.lit("%"))


def whole_number(x: Column | str) -> Column:
    """A number rounded to a whole, halves to even, as a long."""
    return F.rint(_col(x)).cast("bigint")


def count_with_percent(n: Column | str, pct: Column | str) -> Column:
    """Indicator text such as '3 (50%)': count, then the whole percentage."""
    return F.format_string("%d (%d%%)", _col(n), whole_number(pct))


def seconds_text(x: Column | str) -> Column:
    """Whole seconds with a trailing 's', such as '20s'; null for null."""
    return F.concat(whole_number(x).cast("string"), F.lit("s"))
