"""Counting, pivoting and grid operators.

Every operator aggregates before it reshapes: grids, shares and long forms are
computed on grouped counts, never on raw rows, so a hot key (one match holding
a large share of all rows) is absorbed by map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchtags.functions.format import percent

GOOD, BAD = "bom", "mau"


def polarity_counts(df: DataFrame, keys: list[str], polarity: str = "polarity") -> DataFrame:
    """``bom``, ``mau`` and ``total`` per group; both columns exist even when a polarity never occurs.

    One aggregation with conditional counts replaces a pivot (which would
    need a second pass to find the pivot values).
    """
    return df.groupBy(*keys).agg(
        F.count_if(F.col(polarity) == GOOD).alias(GOOD),
        F.count_if(F.col(polarity) == BAD).alias(BAD),
    ).withColumn("total", F.col(GOOD) + F.col(BAD))


def grouped_count(df: DataFrame, keys: list[str], name: str = "n") -> DataFrame:
    """Rows per group; rows with a null in any key are left out."""
    cond = None
    for k in keys:
        term = F.col(k).isNotNull()
        cond = term if cond is None else cond & term
    return df.filter(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def frequency(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """Rows per non-null value of ``column``, most frequent first, ties by value."""
    return grouped_count(df, [column], name).orderBy(F.col(name).desc(), F.col(column))


def polarity_long(counts: DataFrame, keys: list[str], name: str = "n") -> DataFrame:
    """Two rows per group, 'bom' and 'mau', from ``polarity_counts`` output; zeros kept."""
    return counts.select(*keys, GOOD, BAD).unpivot(keys, [GOOD, BAD], "polarity", name)


def balance(df: DataFrame, keys: list[str], name: str = "saldo", polarity: str = "polarity") -> DataFrame:
    """Good rows minus bad rows per group."""
    good = F.count_if(F.col(polarity) == GOOD)
    bad = F.count_if(F.col(polarity) == BAD)
    return df.groupBy(*keys).agg((good - bad).alias(name))


def stack_offsets(counts: DataFrame, key: str) -> DataFrame:
    """Start and end of each polarity's segment in a stacked bar, 'bom' first.

    Computed per group from its two counts, so no window or sort is needed.
    """
    segments = F.array(
        F.struct(F.lit(GOOD).alias("polarity"), F.col(GOOD).alias("n"), F.lit(0).cast("bigint").alias("seg_start")),
        F.struct(F.lit(BAD).alias("polarity"), F.col(BAD).alias("n"), F.col(GOOD).alias("seg_start")),
    )
    return (
        counts.select(key, F.inline(segments))
        .withColumn("seg_end", F.col("seg_start") + F.col("n"))
    )


def dense_grid(cells: DataFrame, row: str, column: str, measures: dict[str, Column], fill: dict[str, Column]) -> DataFrame:
    """Every observed ``row`` value by every observed ``column`` value.

    ``cells`` holds one aggregated row per observed ``(row, column)``; each
    output row carries ``measures`` evaluated over ``_cell`` (the cell's
    aggregated values, null for an empty cell) and ``_row_total`` (the sum of
    ``n`` over the row). ``fill`` gives the value of a measure for an empty
    cell.

    The column domain is one sorted array computed once as a scalar
    subquery; each row key then explodes it locally, so the array is no longer
    than one row key's own output. No cross join is planned and the only shuffle after
    the cell aggregation groups the already-aggregated cells by row.
    """
    values = [c for c in cells.columns if c not in (row, column)]
    domain = cells.agg(F.array_sort(F.collect_set(column))).scalar()
    per_row = cells.groupBy(row).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(column), F.struct(*values)))).alias("_cells"),
        F.sum("n").alias("_row_total"),
    )
    grid = per_row.select(row, F.explode(domain).alias(column), "_cells", "_row_total").withColumn(
        "_cell", F.element_at("_cells", F.col(column))
    )
    out = []
    for name, expr in measures.items():
        out.append(F.when(F.col("_cell").isNull(), fill[name]).otherwise(expr).alias(name))
    return grid.select(row, column, *out)


def share_grid(df: DataFrame, row: str, column: str, name: str = "pct") -> DataFrame:
    """Dense grid of each cell's share of its row, in percent; empty cells are 0.

    Rows with a null ``row`` or ``column`` are outside the grid and the
    denominator.
    """
    cells = grouped_count(df, [row, column])
    return dense_grid(
        cells,
        row,
        column,
        {name: percent(F.col("_cell.n"), F.col("_row_total"))},
        {name: F.lit(0.0)},
    )


def success_grid(df: DataFrame, row: str, column: str, name: str = "pct") -> DataFrame:
    """Dense grid of the share of good rows within each cell; empty cells are 0."""
    cells = polarity_counts(df.filter(F.col(row).isNotNull() & F.col(column).isNotNull()), [row, column])
    cells = cells.withColumnRenamed("total", "n")
    return dense_grid(
        cells,
        row,
        column,
        {name: percent(F.col("_cell." + GOOD), F.col("_cell.n"))},
        {name: F.lit(0.0)},
    )


def to_wide(grid: DataFrame, row: str, column: str, value: str, columns: list[str] | None = None) -> DataFrame:
    """A long grid as a matrix: one row per ``row`` value, one column per ``column`` value.

    Pass ``columns`` when the column domain is known; otherwise Spark first
    collects the distinct values (a bounded vocabulary such as phases or
    zones). Missing cells are 0.
    """
    pivoted = grid.groupBy(row).pivot(column, columns).agg(F.first(value))
    return pivoted.na.fill(0)


def nice_step(lo: Column, hi: Column, maxbins: int) -> Column:
    """Smallest 1, 2 or 5 times a power of ten with ``(hi - lo) / step <= maxbins``; 1 when hi = lo."""
    span = hi - lo
    power = F.pow(F.lit(10.0), F.floor(F.log10(span / F.lit(float(maxbins)))))
    candidates = [power * F.lit(m) for m in (1.0, 2.0, 5.0, 10.0)]
    step = None
    for c in reversed(candidates):
        step = c if step is None else F.when(span / c <= F.lit(float(maxbins)), c).otherwise(step)
    return F.when(span > 0, step).otherwise(F.lit(1.0))


def histogram(df: DataFrame, value: str, by: list[str], maxbins: int = 15) -> DataFrame:
    """Equal-width bins over ``value`` chosen from its range, counted per ``by``.

    Rows are first counted per distinct ``(value, by)``; the range, step and
    edges come from those counts as one scalar subquery, referenced once, and
    the counts are then summed per bin. Bins are half-open except the last,
    which also holds its right edge. Only bins with rows appear.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(value, *by).agg(F.count(F.lit(1)).alias("_n"))
    lo, hi = F.min(value), F.max(value)
    step = nice_step(lo, hi, maxbins)
    start = F.floor(lo / step) * step
    end = F.ceil(hi / step) * step
    nbins = F.greatest(F.round((end - start) / step).cast("bigint"), F.lit(1).cast("bigint"))
    edges = counts.agg(F.struct(start.alias("start"), step.alias("step"), nbins.alias("nbins"))).scalar()
    with_edges = counts.select("*", F.inline(F.array(edges)))
    index = F.least(F.floor((F.col(value) - F.col("start")) / F.col("step")), F.col("nbins") - 1)
    binned = with_edges.select(*by, "_n", "start", "step", index.alias("_i"))
    return (
        binned.groupBy("_i", "start", "step", *by)
        .agg(F.sum("_n").alias("n"))
        .select(
            (F.col("start") + F.col("_i") * F.col("step")).alias("bin_start"),
            (F.col("start") + (F.col("_i") + 1) * F.col("step")).alias("bin_end"),
            *by,
            "n",
        )
    )
