"""One spelling per tag: variants in case, accents or spacing give way to the most used one."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from matchtags.functions.text import split_literal, strip
from matchtags.session import fresh_path, shared_root

LIST_FIELDS = ("categories", "qualifiers")
FIELDS = (*LIST_FIELDS, "phase", "zone", "priority")
ACCENTS = re.compile(r"[\u0300-\u036f]")


def plain_form(spelling: str) -> str:
    """Lower case, without accents, each run of white space as one space."""
    return re.sub(r"\s+", " ", ACCENTS.sub("", unicodedata.normalize("NFD", spelling.lower())))


@F.pandas_udf(StringType())
def _plain_forms(spellings: pd.Series) -> pd.Series:
    return spellings.map(plain_form)


def cell_counts(loaded: DataFrame) -> DataFrame:
    """``(field, cell, n)``: how often each text occurs in each field. Everything else here works on these counts."""
    cells = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("cell")) for f in FIELDS])
    counts = loaded.select(F.inline(cells)).filter("cell is not null").groupBy("field", "cell").agg(F.count("*").alias("n"))
    shared_root(loaded.sparkSession)
    return counts.checkpoint()


def _spellings_of_cell() -> Column:
    parts = F.when(F.col("field").isin(*LIST_FIELDS), split_literal("cell", ";")).otherwise(F.array("cell"))
    return F.filter(F.transform(parts, lambda part: strip(part)), lambda part: part != "")


def canonical_spellings(cells: DataFrame) -> DataFrame:
    """``(field, spelling, canonical, n_mentions)``; ties go to the first spelling by code point."""
    mentions = cells.select("field", F.explode(_spellings_of_cell()).alias("spelling"), "n")
    counts = mentions.groupBy("field", "spelling").agg(F.sum("n").alias("n_mentions"))
    same = Window.partitionBy("field", "_plain").orderBy(F.desc("n_mentions"), "spelling")
    return counts.withColumn("_plain", _plain_forms("spelling")).select(
        "field", "spelling", F.first("spelling").over(same).alias("canonical"), "n_mentions"
    )


def harmonised(loaded: DataFrame, cells: DataFrame, spellings: DataFrame) -> DataFrame:
    """``loaded`` with every spelling replaced by its canonical one.

    Padding and empty entries go, repeated tags stay, and so do cells without
    any spelling. Only cells that change are joined back to the rows. They are
    written first, by field: Spark then knows their size, and sends the few
    that most fields have to the rows instead of sorting all rows by each field.
    """
    parts = cells.select("field", "cell", F.posexplode(_spellings_of_cell()).alias("at", "spelling"))
    joined = parts.join(spellings.select("field", "spelling", "canonical"), ["field", "spelling"])
    in_order = F.array_sort(F.collect_list(F.struct("at", "canonical")))
    rewritten = joined.groupBy("field", "cell").agg(F.array_join(in_order["canonical"], ";").alias("_new"))
    spark, columns = loaded.sparkSession, loaded.columns
    path = fresh_path(spark, "changed_cells")
    rewritten.filter("cell != _new").write.partitionBy("field").parquet(path)
    changed = spark.read.schema("cell string, _new string, field string").parquet(path)
    for field in FIELDS:
        new = changed.filter(F.col("field") == field).select(F.col("cell").alias(field), "_new")
        loaded = loaded.join(new, field, "left").withColumn(field, F.coalesce("_new", field)).drop("_new")
    return loaded.select(columns)
