"""Reading uploaded exports and turning them into one typed moments table.

Exports arrive in two formats (current and legacy) whose columns differ in set
and order. Each format is read with its own explicit all-text schema, the
frames are aligned by column name, and one projection then applies the null
rule, trims, parses numbers, recodes polarity and adds the match label.
"""

from __future__ import annotations

from functools import lru_cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchtags.functions.text import lenient_number, match_label, null_rule, polarity
from matchtags.sources.files import each_file
from matchtags.sources.schemas import (
    CURRENT_SCHEMA,
    LEGACY_SCHEMA,
    LOADED_COLUMNS,
    LOADED_SCHEMA,
    NUMBER_COLUMNS,
    missing_required,
)


class MissingColumnsError(ValueError):
    """An export lacks columns that every export must carry."""


def check_required(columns, what: str = "export") -> None:
    """Raise when any required column is absent from ``columns``."""
    missing = missing_required(columns)
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")


def check_files(spark: SparkSession, path: str, what: str) -> None:
    """Raise when any Parquet file under ``path`` lacks a required column; only footers are read."""
    columns = each_file(spark, [path], lambda file: tuple(spark.read.parquet(file).columns), ".parquet")
    for file, found in columns.items():
        check_required(found, f"{what} {file}")


def read_exports(spark: SparkSession, path: str, schema: T.StructType, what: str, check: bool) -> DataFrame:
    """Read Parquet exports with an explicit schema, which keeps every text cell as text.

    A column that some uploads lack (a description, say) is read where present
    and null elsewhere. With ``check``, every file must carry the required columns.
    """
    if check:
        check_files(spark, path, what)
    return spark.read.schema(schema).parquet(path)


def read_current_exports(spark: SparkSession, path: str, check: bool = True) -> DataFrame:
    """Rows of current-format exports, every cell as written."""
    return read_exports(spark, path, CURRENT_SCHEMA, "current-format export", check)


def read_legacy_exports(spark: SparkSession, path: str, check: bool = True) -> DataFrame:
    """Rows of legacy-format exports, every cell as written."""
    return read_exports(spark, path, LEGACY_SCHEMA, "legacy-format export", check)


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Stack frames whose columns differ, filling absent ones with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def normalise(raw: DataFrame, opponent_column: bool | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed moments from raw exported rows, with the columns of ``LOADED_SCHEMA``.

    A column the frame lacks is a typed null. The match label is the bare
    match code only when no frame of the load has an opponent column
    (``opponent_column`` False); when some frame has one, rows of a frame
    without it get a null label. By default the frame's own columns decide.
    Columns named in ``keep`` are passed through after the loaded columns.
    """
    present = frozenset(raw.columns)
    if opponent_column is None:
        opponent_column = "adversario" in present
    return raw.select(*_normalising_columns(_session_key(raw), present, opponent_column), *keep)


def _session_key(df: DataFrame) -> str:
    try:
        return df.sparkSession.sparkContext.applicationId
    except Exception:
        return str(id(df.sparkSession))


@lru_cache(maxsize=64)
def _normalising_columns(app: str, present: frozenset, opponent_column: bool) -> tuple:
    """The projection of ``normalise``, built once per application and column set.

    Each expression node is created on the JVM through a gateway call;
    reusing the unresolved expressions keeps planning a load cheap.
    """
    cleaned = {}
    for field in LOADED_SCHEMA.fields:
        name = field.name
        if name == "jogo_label":
            continue
        if name not in present:
            cleaned[name] = F.lit(None).cast(field.dataType)
        elif name in ("export_id", "tagged_at"):
            cleaned[name] = F.col(name).cast(field.dataType)
        elif name in NUMBER_COLUMNS:
            cleaned[name] = lenient_number(name)
        elif name == "polarity":
            cleaned[name] = polarity(name)
        else:
            cleaned[name] = null_rule(name)
    if not opponent_column:
        cleaned["jogo_label"] = cleaned["match_ref"]
    elif "adversario" in present:
        cleaned["jogo_label"] = match_label(cleaned["match_ref"], cleaned["adversario"])
    else:
        cleaned["jogo_label"] = F.lit(None).cast("string")
    return tuple(cleaned[c].alias(c) for c in LOADED_COLUMNS)


def load_moments(*raw_frames: DataFrame) -> DataFrame:
    """Normalise each raw export frame, then stack them aligned by name.

    Normalising per format lets the optimizer see constant columns (such as
    the null label of a format without opponents) and prune whole branches.
    """
    for frame in raw_frames:
        check_required(frame.columns)
    opponent = any("adversario" in frame.columns for frame in raw_frames)
    return union_by_name([normalise(frame, opponent) for frame in raw_frames])
