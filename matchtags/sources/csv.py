"""Reading uploaded CSV exports whose columns differ in set and order.

One Spark CSV read matches columns by position, so files with different
headers must not share a read. Files are grouped by their first line, and each
group is read with an all-text schema built from that header and aligned with
the others by name.

Cells may hold line breaks, so a line need not be a record. Spark reads such a
file in one task. A large file is therefore cut into records first, in parts:
each part finds whether it ends inside a quoted cell, for either way it may
begin, and then all parts know how they begin.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchtags.sources.exports import check_required, union_by_name
from matchtags.sources.files import each_file

PART_BYTES = 64 << 20
QUOTED = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}

# Lines that end inside a quoted cell, if they begin outside or inside one. A quote opens a cell only at its start.
_OPEN = r'[^"]*+(?:""[^"]*+)*+'
_OPENS = rf'(?:(?:"{_OPEN}"[^,]*+|[^",][^,]*+)?+,)*+"{_OPEN}'
ENDS_INSIDE = {False: re.compile(_OPENS), True: re.compile(rf'{_OPEN}(?:"[^,]*+,{_OPENS})?+')}


def file_headers(spark: SparkSession, paths: list[str]) -> dict[str, str]:
    """The first line of each file that has one; no further line is read."""

    def first_line(path: str) -> str | None:
        row = spark.read.text(path).first()
        return row and row.value.removeprefix(chr(0xFEFF)).removesuffix("\r")

    return {path: line for path, line in each_file(spark, paths, first_line).items() if line is not None}


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a quoted cell is open after ``line``, given whether one was open before it."""
    return ENDS_INSIDE[inside].fullmatch(line) is not None if '"' in line else inside


def first_record(lines: Iterator[str], inside: bool = False) -> tuple[list[str], bool]:
    """The lines up to the end of a record, and whether they stop before that end."""
    found = []
    for line in lines:
        found.append(line)
        inside = ends_inside(line, inside)
        if not inside:
            break
    return found, inside


def large_file_records(spark: SparkSession, path: str, part_bytes: int) -> RDD:
    """The records of one CSV file below its header, read in parts of ``part_bytes``."""
    lines = spark.sparkContext.newAPIHadoopRDD(
        "org.apache.hadoop.mapreduce.lib.input.TextInputFormat",
        "org.apache.hadoop.io.LongWritable",
        "org.apache.hadoop.io.Text",
        conf={
            "mapreduce.input.fileinputformat.inputdir": path.replace(",", "\\,"),
            "mapreduce.input.fileinputformat.split.maxsize": str(part_bytes),
            "textinputformat.record.delimiter": "\n",
        },
    ).values()

    def ends(part: Iterator[str]) -> Iterator[tuple[bool, bool]]:
        outside, inside = False, True
        for line in part:
            if '"' in line:
                outside, inside = ends_inside(line, outside), ends_inside(line, inside)
        yield outside, inside

    begins = [False]
    for end in lines.mapPartitions(ends).collect():
        begins.append(end[begins[-1]])
    cut = [part for part, inside in enumerate(begins[:-1]) if inside]
    # The rest of each record that runs over the start of a part; only that much of the part is read.
    rests = dict(zip(cut, spark.sparkContext.runJob(lines, lambda part: [first_record(part, True)], cut), strict=True)) if cut else {}
    windows = lines.first().endswith("\r")  # then line breaks in cells are "\r\n" too, and are read as "\n"

    def records(part: int, rows: Iterator[str]) -> Iterator[str]:
        if begins[part]:
            first_record(rows, True)
        elif part == 0:
            first_record(rows)
        for line in rows:
            found, inside = first_record(chain([line], rows))
            following = part + 1
            while inside and following in rests:
                rest, inside = rests[following]
                found, following = found + rest, following + 1
            record = "\n".join(found)
            if windows:
                record = record.replace("\r\n", "\n").removesuffix("\r")
            if record:
                yield record

    return lines.mapPartitionsWithIndex(records)


def read_csv_group(
    spark: SparkSession, paths: list[str], header: str, multi_line: bool = True, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Rows of CSV files sharing ``header``, every cell as text, plus the source file name.

    ``multi_line`` accepts quoted line breaks; files of more than ``part_bytes``
    are then read in parts. Without it, Spark splits files at any line break.
    """
    columns = [c.strip().strip('"') for c in header.split(",")]
    check_required(columns, f"CSV export with header {header!r}")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    large = []
    if multi_line:
        files = spark.read.format("binaryFile").load(paths).select("path", "length", "_metadata.file_name").collect()
        large = [file for file in files if file.length > part_bytes]
        paths = [file.path for file in files if file.length <= part_bytes] if large else paths
    frames = []
    if paths:
        rows = spark.read.schema(schema).options(header=True, multiLine=multi_line, **QUOTED).csv(paths)
        frames.append(rows.withColumn("source_file", F.col("_metadata.file_name")))
    for file in large:
        records = spark.createDataFrame(large_file_records(spark, file.path, part_bytes), "string", verifySchema=False)
        cells = F.from_csv("value", ", ".join(f"`{c}` string" for c in columns), {"multiLine": "true", "lineSep": "\n", **QUOTED})
        frames.append(records.select(cells.alias("cells")).select("cells.*", F.lit(file.file_name).alias("source_file")))
    return union_by_name(frames)


def read_csv_exports(spark: SparkSession, paths: list[str], multi_line: bool = True) -> list[DataFrame]:
    """One raw frame per distinct header among ``paths``; pass them to ``load_moments``."""
    groups = defaultdict(list)
    for path, header in file_headers(spark, paths).items():
        groups[header].append(path)
    return [read_csv_group(spark, sorted(files), header, multi_line) for header, files in sorted(groups.items())]
