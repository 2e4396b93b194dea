"""Explicit schemas of the two export formats and of the loaded moments table."""

from __future__ import annotations

from pyspark.sql import types as T

# Text columns of a current-format export, in file order.
CURRENT_TEXT_COLUMNS = (
    "analyst", "match_ref", "adversario", "competicao", "resultado", "half", "minute",
    "duration_sec", "polarity", "phase", "zone", "categories", "qualifiers",
    "players_involved_names", "priority", "description",
)

# Text columns of a legacy-format export, in file order.
LEGACY_TEXT_COLUMNS = (
    "match_ref", "analyst", "polarity", "phase", "minute", "half", "duration_sec", "zone",
    "categories", "qualifiers", "players_involved", "priority",
)

# Columns every export must carry; a format without one of them is rejected.
REQUIRED_COLUMNS = (
    "analyst", "match_ref", "minute", "half", "duration_sec", "polarity", "phase", "zone",
    "categories", "qualifiers", "priority",
)

# Either of these holds the players of a moment.
PLAYER_COLUMNS = ("players_involved_names", "players_involved")

# Columns parsed as numbers when loading.
NUMBER_COLUMNS = ("half", "minute", "duration_sec")

# The loaded moments table, in output order.
LOADED_SCHEMA = T.StructType(
    [T.StructField("export_id", T.LongType()), T.StructField("tagged_at", T.TimestampType())]
    + [
        T.StructField(name, T.DoubleType() if name in NUMBER_COLUMNS else T.StringType())
        for name in (
            "analyst", "match_ref", "adversario", "competicao", "resultado", "half", "minute",
            "duration_sec", "polarity", "phase", "zone", "categories", "qualifiers",
            "players_involved_names", "players_involved", "priority", "description", "jogo_label",
        )
    ]
)
LOADED_COLUMNS = tuple(f.name for f in LOADED_SCHEMA.fields)


def text_schema(columns, keys=(("export_id", T.LongType()),), timestamps=()) -> T.StructType:
    """An all-text schema for ``columns``, after typed key and timestamp columns."""
    fields = [T.StructField(name, dtype) for name, dtype in keys]
    fields += [T.StructField(name, T.TimestampType()) for name in timestamps]
    fields += [T.StructField(name, T.StringType()) for name in columns]
    return T.StructType(fields)


CURRENT_SCHEMA = text_schema(CURRENT_TEXT_COLUMNS, timestamps=("tagged_at",))
LEGACY_SCHEMA = text_schema(LEGACY_TEXT_COLUMNS)


def missing_required(columns) -> list[str]:
    """Required columns absent from ``columns``."""
    present = set(columns)
    return [c for c in REQUIRED_COLUMNS if c not in present]
