"""Cleaning and parsing rules on odd cells, against plain Python versions of the rules."""

from __future__ import annotations

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchtags.functions import format as fmt
from matchtags.functions import text

NULL_WORDS = set(text.NULL_WORDS)
DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def py_number(cell):
    if cell is None or cell in NULL_WORDS:
        return None
    s = cell.strip()
    if not DECIMAL.fullmatch(s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


# Made-up cells in the shapes exports hold: stoppage time, decimal commas,
# units, ordinals, null words, padding of several whitespace kinds.
CELLS = ["12", " 12 ", "45+2", "1,5", "12s", "x", "1º", "intervalo", "NaN", "nan", "", "NA", "-4", "6.5", "1e3", "1e999",
         "+7", ".5", "5.", " 12　", "\t3\n", "None", "null", "N/A", "--", "?", None]


def _one(spark, cells, expr_fn):
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    return [r[0] for r in df.select(expr_fn("c")).collect()]


def test_lenient_number(spark):
    assert _one(spark, CELLS, text.lenient_number) == [py_number(c) for c in CELLS]


def test_null_rule_is_exact_whole_cell(spark):
    cells = ["NA", " NA", "na", "N/A", "n/a", "<NA>", "#N/A", "None", "", " ", "NULL", "Null", None]
    expected = [None if c is None or c in NULL_WORDS else c for c in cells]
    assert _one(spark, cells, text.null_rule) == expected


def test_polarity_recode(spark):
    cells = [" Good ", "BOM", "bom ", "bad", "MAU", "neutral", "?", "", None, "good ", "NA"]
    expected = ["bom", "bom", "bom", "mau", "mau", "mau", "mau", "mau", "mau", "bom", "mau"]
    assert _one(spark, cells, text.polarity) == expected


def test_unknown_polarity(spark):
    cells = ["bad", " Good ", "neutral", "", None, "NA", "mau"]
    assert _one(spark, cells, text.is_unknown_polarity) == [False, False, True, True, True, True, False]


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet=st.sampled_from(list(" \t\n\x0b\x1c\x85\u00a0\u1680\u2003\u2028\u202f\u3000\u200bab#9-")), max_size=12))
def test_strip_equals_python(spark, cell):
    assert _one(spark, [cell], text.strip) == [cell.strip()]


def test_player_parse(spark):
    expected = {
        "#13 Ana Reis": (13, "Ana Reis"),
        "7 Bia Luz": (7, "Bia Luz"),
        "Ana Reis": (None, "Ana Reis"),
        "#9": (None, "#9"),
        "9-Rui Paz": (None, "9-Rui Paz"),
        "12  Eva": (12, "Eva"),
        "# 4 X": (None, "# 4 X"),
        "44  Ze  Ma": (44, "Ze  Ma"),
        "Sub 23 X": (None, "Sub 23 X"),
        "#4 Ana Reis": (4, "Ana Reis"),
    }
    tokens = list(expected)
    nums = _one(spark, tokens, text.player_number)
    names = _one(spark, tokens, text.player_name)
    assert list(zip(nums, names)) == list(expected.values())


def test_percent_text_and_cards(spark):
    df = spark.createDataFrame([(2, 3), (1, 2), (23, 80), (1, 8), (0, 0)], "a long, b long")
    got = [tuple(r) for r in df.select(
        fmt.percent_text(fmt.percent("a", "b")),
        fmt.count_with_percent("a", fmt.percent("a", "b")),
    ).collect()]
    assert got == [("66.7%", "2 (67%)"), ("50.0%", "1 (50%)"), ("28.7%", "23 (29%)"), ("12.5%", "1 (12%)"), ("0.0%", "0 (0%)")]


@pytest.mark.parametrize("sep", [";", ",", "|", "."])
def test_split_literal(spark, sep):
    cell = f"a{sep}b{sep}{sep}c"
    assert _one(spark, [cell], lambda c: text.split_literal(c, sep)) == [["a", "b", "", "c"]]
