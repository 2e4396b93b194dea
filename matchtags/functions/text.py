"""Column-level cleaning and parsing of exported text cells.

Every function maps a ``Column`` to a ``Column`` built from native Spark
expressions, so the work stays inside whole-stage code generation and never
enters a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that mean "missing" when they are the whole cell, as the
# tagging tool's CSV exports write them.
NULL_WORDS = ("", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "NULL", "null", "None", "NaN", "nan")

# Every character that Unicode (and Python's str.isspace) treats as
# whitespace: ASCII controls, information separators, NEL, no-break space,
# Ogham space mark, the U+2000 to U+200A spaces, line and paragraph
# separators, narrow no-break, medium mathematical and ideographic spaces.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regex character class body.
WHITESPACE_CLASS = (
    "\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)

# A finite decimal: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Polarity spellings that mean a good moment; anything else is bad.
GOOD_WORDS = ("good", "bom")

# Polarity spellings a tagger may legitimately use; others are unknown.
KNOWN_POLARITY_WORDS = ("good", "bad", "bom", "mau")

# A player token: optional '#', shirt number, whitespace, then the name, as one
# pattern that always matches: group 1 is the shirt
# number (empty when the token has no number prefix), group 2 the name part.
PLAYER_SPLIT = "(?s)^(?:#?([0-9]+)[" + WHITESPACE_CLASS + "]+)?(.*)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_rule(c: Column | str) -> Column:
    """Null when the whole cell is empty or one of the null words, else the exact text."""
    c = _col(c)
    return F.when(c.isin(*NULL_WORDS), F.lit(None).cast("string")).otherwise(c)


def strip(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of any Unicode kind."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def lenient_number(c: Column | str) -> Column:
    """The number a cell holds when its trimmed text is a finite decimal, else null.

    ``try_cast`` alone would accept forms such as ``12d`` or ``Infinity``; the
    pattern guard keeps only plain decimal and exponent notation.
    """
    s = strip(null_rule(c))
    value = s.try_cast("double")
    return F.when(s.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def is_bad_number(c: Column | str) -> Column:
    """True when a cell is present but does not hold a finite decimal."""
    present = null_rule(c).isNotNull()
    return present & lenient_number(c).isNull()


def polarity(c: Column | str, default: str = "mau") -> Column:
    """Recode a polarity cell to 'bom' or, for anything else including null, ``default``."""
    word = F.lower(strip(null_rule(c)))
    return F.when(word.isin(*GOOD_WORDS), F.lit("bom")).otherwise(F.lit(default))


def is_unknown_polarity(c: Column | str) -> Column:
    """True when polarity is missing or not one of the four known spellings."""
    word = F.lower(strip(null_rule(c)))
    return word.isNull() | ~word.isin(*KNOWN_POLARITY_WORDS)


def match_label(match_ref: Column | str, adversario: Column | str | None) -> Column:
    """'<match_ref> vs <opponent>', null when either part is null.

    ``concat`` (not ``concat_ws``) keeps the null. Without an opponent
    column the label is the match code itself.
    """
    if adversario is None:
        return _col(match_ref)
    return F.concat(_col(match_ref), F.lit(" vs "), _col(adversario))


def split_literal(c: Column | str, sep: str) -> Column:
    """Split on a literal separator (``F.split`` takes a regex, so quote it)."""
    return F.split(_col(c), "\\Q" + sep + "\\E")


def player_number(token: Column | str) -> Column:
    """Shirt number of a trimmed player token, or null when it has none."""
    digits = F.regexp_extract(_col(token), PLAYER_SPLIT, 1)
    return F.nullif(digits, F.lit("")).try_cast("bigint")


def player_name(token: Column | str) -> Column:
    """Name part of a trimmed player token; the whole token when it has no number."""
    return strip(F.regexp_extract(_col(token), PLAYER_SPLIT, 2))
