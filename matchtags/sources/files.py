"""What single upload files look like, found without reading their rows."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")
READS_AT_ONCE = 32


def each_file(spark: SparkSession, paths: list[str], look: Callable[[str], T], suffix: str = "") -> dict[str, T]:
    """``look`` applied to every file under ``paths`` whose name ends in ``suffix``.

    Spark lists the files without reading them. ``look`` runs in threads of
    the calling program, so it should read no more than a header or footer.
    """
    listing = spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}").load(paths).select("path")
    files = [row.path for row in listing.toLocalIterator()]
    with ThreadPoolExecutor(READS_AT_ONCE) as pool:
        return dict(zip(files, pool.map(look, files), strict=True))
