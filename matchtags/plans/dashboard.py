"""The whole dashboard for one facet selection, written to an output folder.

The filtered moments and the three mention tables are written once; every
report then reads those written tables, so the exports are scanned once for
the view (and once more, unfiltered, for the filter options) however many
reports run, and each report's lineage starts at a stored table. Several tables
are written at a time, since one report alone rarely keeps a cluster busy.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchtags.operators.filters import ALL, filter_moments
from matchtags.plans import profiles, reports, views

TABLES_AT_ONCE = 8

SNAPSHOT_REPORTS = (
    "filter_options",
    "kpi_summary",
    "match_polarity",
    "match_polarity_long",
    "analyst_match_summary",
    "minute_histogram",
    "match_timeline",
    "minute_intensity",
    "phase_volume",
    "phase_share_by_match",
    "top_categories_by_polarity",
    "top_categories_by_match",
    "player_leaderboard",
    "player_mentions_long",
    "top_players_by_match",
    "player_summary",
    "player_by_phase",
    "player_by_match",
    "zone_phase_counts",
    "zone_share_by_match",
    "top_qualifiers_by_polarity",
    "phase_success_by_match",
    "minute_balance",
    "category_coverage",
    "moment_explorer",
)


def _report_plans(loaded: DataFrame, view: DataFrame, cats: DataFrame, quals: DataFrame, players: DataFrame, player: str | None):
    kpi = reports.kpi_summary(view, players)
    summary = reports.player_summary(players, player)
    return {
        "filter_options": reports.filter_options(loaded, view, players),
        "kpi_summary": kpi,
        "kpi_cards_text": reports.kpi_cards_text(kpi),
        "match_polarity": reports.match_polarity(view),
        "match_polarity_long": reports.match_polarity_long(view),
        "polarity_stack_offsets": reports.polarity_stack_offsets(view),
        "analyst_match_summary": reports.analyst_match_summary(view),
        "minute_histogram": reports.minute_histogram(view),
        "match_timeline": reports.match_timeline(view),
        "minute_intensity": reports.minute_intensity(view),
        "phase_volume": reports.phase_volume(view),
        "phase_share_by_match": reports.phase_share_by_match(view),
        "top_categories_by_polarity": reports.top_categories_by_polarity(cats),
        "top_categories_by_match": reports.top_categories_by_match(cats, view),
        "player_leaderboard": reports.player_leaderboard(players),
        "player_mentions_long": reports.player_mentions_long(players),
        "top_players_by_match": reports.top_players_by_match(players),
        "player_summary": summary,
        "player_cards_text": reports.player_cards_text(summary),
        "player_by_phase": reports.player_by_phase(players, player),
        "player_by_match": reports.player_by_match(players, player),
        "zone_phase_counts": reports.zone_phase_counts(view),
        "zone_share_by_match": reports.zone_share_by_match(view),
        "top_qualifiers_by_polarity": reports.top_qualifiers_by_polarity(quals),
        "phase_success_by_match": reports.phase_success_by_match(view),
        "minute_balance": reports.minute_balance(view),
        "category_coverage": reports.category_coverage(cats),
        "moment_explorer": reports.moment_explorer(view),
        "opponent_polarity": profiles.opponent_polarity(view),
        "competition_polarity": profiles.competition_polarity(view),
        "analyst_polarity_share": profiles.analyst_polarity_share(view),
        "analyst_phase_profile": profiles.analyst_phase_profile(view),
        "category_polarity_share": profiles.category_polarity_share(cats),
        "qualifier_by_phase": profiles.qualifier_by_phase(quals),
        "minute_bin_balance_by_match": profiles.minute_bin_balance_by_match(view),
        "duration_by_phase": profiles.duration_by_phase(view),
    }


def refresh(spark: SparkSession, loaded: DataFrame, out_dir: str, analysts=ALL, labels=ALL, phases=ALL, polarities=ALL,
            player: str | None = None, names: tuple[str, ...] | None = None) -> DataFrame:
    """Write the filtered moments, mention tables and every report (or those in ``names``) under ``out_dir``.

    Fails rather than replace a table that already exists there.

    Returns one row per written table: its name, path and number of rows.
    """
    out_dir = out_dir.rstrip("/")
    written = []

    def store(name: str, df: DataFrame) -> tuple[DataFrame, tuple]:
        path = f"{out_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        table = spark.read.schema(df.schema).parquet(path)
        return table, (name, path, table.count())

    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:

        def store_all(tables: dict[str, DataFrame]) -> list[DataFrame]:
            stored = list(pool.map(store, tables, tables.values()))
            written.extend(row for _, row in stored)
            return [table for table, _ in stored]

        [view] = store_all({"filtered_moments": filter_moments(loaded, analysts, labels, phases, polarities)})
        mentions = {name: getattr(views, name)(view) for name in ("category_mentions", "qualifier_mentions", "player_mentions")}
        plans = _report_plans(loaded, view, *store_all(mentions), player)
        store_all({f"reports/{name}": plan for name, plan in plans.items() if names is None or name in names})
    schema = T.StructType(
        [T.StructField("table", T.StringType()), T.StructField("path", T.StringType()), T.StructField("n_rows", T.LongType())]
    )
    return spark.createDataFrame(written, schema)


def publish(spark: SparkSession, loaded: DataFrame, out_dir: str, names: tuple[str, ...] = SNAPSHOT_REPORTS) -> DataFrame:
    """Write the reports in ``names`` as a new edition in ``out_dir``, which replaces the last one for its readers.

    An edition is listed in the table ``editions`` only once all of its reports
    are written, so ``read_report`` never sees half of one. Earlier editions
    stay on disk. Returns one row per report: ``n_rows``, and ``value_sum``, the
    sum of all its bigint and double cells.
    """
    edition = uuid.uuid4().hex
    refresh(spark, loaded, f"{out_dir}/{edition}", names=names)
    spark.range(1).select(F.lit(edition).alias("edition"), F.current_timestamp().alias("published_at")).write.mode("append").parquet(
        f"{out_dir}/editions"
    )

    def totals(name: str) -> DataFrame:
        report = read_report(spark, out_dir, name, edition)
        numbers = [F.coalesce(F.sum(F.col(c).cast("double")), F.lit(0.0)) for c, kind in report.dtypes if kind in ("bigint", "double")]
        return report.agg(F.count(F.lit(1)).alias("n_rows"), reduce(lambda a, b: a + b, numbers, F.lit(0.0)).alias("value_sum")).select(
            F.lit(name).alias("report"), "n_rows", "value_sum"
        )

    return reduce(DataFrame.unionByName, [totals(name) for name in names])


def read_report(spark: SparkSession, out_dir: str, name: str, edition: str | None = None) -> DataFrame:
    """A published report, from the latest edition unless another is named."""
    if edition is None:
        edition = spark.read.parquet(f"{out_dir}/editions").agg(F.max_by("edition", "published_at")).first()[0]
    return spark.read.parquet(f"{out_dir}/{edition}/reports/{name}")
