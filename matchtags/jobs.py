"""Runnable jobs: one function per query, taking a session and the folder of tables.

The folder holds one Parquet dataset per table, named ``<table>.parquet``:
``moments`` and ``legacy_moments`` (the two export formats), ``exports`` (the
upload log) and ``matches`` (the match register). Every job returns a lazy
DataFrame; jobs whose purpose is to produce a table also write it under the
session's shared folder (``spark.checkpoint.dir``) and return it read back.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from matchtags.functions.text import is_unknown_polarity
from matchtags.operators.filters import ALL, drop_null, filter_moments
from matchtags.plans import approx, current_table, dashboard, history, links, models, moments, patterns, players, profiles, reports, snapshot, spellings, uploads, views
from matchtags.session import fresh_path
from matchtags.sources.exports import check_files, load_moments, normalise, read_current_exports, read_legacy_exports, union_by_name
from matchtags.sources.schemas import LOADED_SCHEMA
from matchtags.streaming import live


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


class Inputs:
    """The tables of one data folder and the views derived from them, built lazily.

    With ``check``, uploads that lack a required column are rejected; jobs that load them ask for it.
    """

    def __init__(self, spark: SparkSession, data_dir: str, check: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.check = check

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    @cached_property
    def current_raw(self) -> DataFrame:
        return read_current_exports(self.spark, self.path("moments"), self.check)

    @cached_property
    def legacy_raw(self) -> DataFrame:
        return read_legacy_exports(self.spark, self.path("legacy_moments"), self.check)

    @cached_property
    def loaded(self) -> DataFrame:
        return load_moments(self.current_raw, self.legacy_raw)

    @cached_property
    def view(self) -> DataFrame:
        return views.default_view(self.loaded)

    @cached_property
    def categories(self) -> DataFrame:
        return views.category_mentions(self.view)

    @cached_property
    def qualifiers(self) -> DataFrame:
        return views.qualifier_mentions(self.view)

    @cached_property
    def players(self) -> DataFrame:
        return views.player_mentions(self.view)

    @cached_property
    def exports(self) -> DataFrame:
        return self.spark.read.parquet(self.path("exports"))

    @cached_property
    def matches(self) -> DataFrame:
        return self.spark.read.parquet(self.path("matches"))


# Loading, filtering and mention tables


def ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both export formats into one typed moments table and write it."""
    return write_table(Inputs(spark, data_dir, check=True).loaded, fresh_path(spark, "loaded_moments"))


def filtered_moments(spark: SparkSession, data_dir: str, analysts=ALL, labels=ALL, phases=ALL, polarities=ALL) -> DataFrame:
    """Loaded moments under the four facet filters (the default view by default)."""
    return filter_moments(Inputs(spark, data_dir).loaded, analysts, labels, phases, polarities)


def category_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per category mention of the default view."""
    return write_table(Inputs(spark, data_dir).categories, fresh_path(spark, "category_mentions"))


def qualifier_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per qualifier mention of the default view."""
    return write_table(Inputs(spark, data_dir).qualifiers, fresh_path(spark, "qualifier_mentions"))


def player_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per player mention of the default view."""
    return write_table(Inputs(spark, data_dir).players, fresh_path(spark, "player_mentions"))


def match_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (match, label) pairs of the default view."""
    return reports.match_labels(Inputs(spark, data_dir).view)


# Dashboard reports


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values offered by each sidebar and drill-down filter."""
    return reports.filter_options_one_pass(Inputs(spark, data_dir).loaded)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline indicators of the default view."""
    return reports.kpi_summary_one_pass(Inputs(spark, data_dir).view)


def kpi_cards_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline indicators as display text."""
    return reports.kpi_cards_text(reports.kpi_summary_one_pass(Inputs(spark, data_dir).view))


def match_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good and bad moments per match with the share of good."""
    return reports.match_polarity(Inputs(spark, data_dir).view)


def match_polarity_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good and bad counts per match label in long form."""
    return reports.match_polarity_long(Inputs(spark, data_dir).view)


def polarity_stack_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked-bar segments per match label, good first."""
    return reports.polarity_stack_offsets(Inputs(spark, data_dir).view)


def analyst_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary table per group, match, opponent, competition and result."""
    return reports.analyst_match_summary(Inputs(spark, data_dir).view)


def minute_histogram(spark: SparkSession, data_dir: str, maxbins: int = 15) -> DataFrame:
    """Histogram of minutes by polarity."""
    return reports.minute_histogram(Inputs(spark, data_dir).view, maxbins)


def match_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments per match, minute and polarity."""
    return reports.match_timeline(Inputs(spark, data_dir).view)


def minute_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments per minute and polarity over all matches."""
    return reports.minute_intensity(Inputs(spark, data_dir).view)


def phase_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good and bad moments per phase, zeros included."""
    return reports.phase_volume(Inputs(spark, data_dir).view)


def phase_share_by_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense match-by-phase share grid."""
    return reports.phase_share_by_match(Inputs(spark, data_dir).view)


def top_categories_by_polarity(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Most mentioned categories within each polarity."""
    return reports.top_categories_by_polarity(Inputs(spark, data_dir).categories, n)


def top_categories_by_match(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Mentions per match of the overall top categories, labelled."""
    t = Inputs(spark, data_dir)
    return reports.top_categories_by_match(t.categories, t.view, n)


def player_leaderboard(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    """Most mentioned players with the share of bad mentions."""
    return reports.player_leaderboard(Inputs(spark, data_dir).players, n)


def player_mentions_long(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    """Leaderboard players' good and bad mentions in long form."""
    return reports.player_mentions_long(Inputs(spark, data_dir).players, n)


def top_players_by_match(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Mentions per match and polarity of the most mentioned players."""
    return reports.top_players_by_match(Inputs(spark, data_dir).players, n)


def player_summary(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Indicators of one player (the first by name when none is given)."""
    return reports.player_summary(Inputs(spark, data_dir).players, name)


def player_cards_text(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """One player's indicators as display text."""
    return reports.player_cards_text(reports.player_summary(Inputs(spark, data_dir).players, name))


def player_by_phase(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """One player's mentions per phase and polarity."""
    return reports.player_by_phase(Inputs(spark, data_dir).players, name)


def player_by_match(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """One player's mentions per match and polarity."""
    return reports.player_by_match(Inputs(spark, data_dir).players, name)


def zone_phase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments per polarity, zone and phase."""
    return reports.zone_phase_counts(Inputs(spark, data_dir).view)


def zone_share_by_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense match-by-zone share grid."""
    return reports.zone_share_by_match(Inputs(spark, data_dir).view)


def top_qualifiers_by_polarity(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Most mentioned qualifiers within each polarity."""
    return reports.top_qualifiers_by_polarity(Inputs(spark, data_dir).qualifiers, n)


def phase_success_by_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense match-by-phase grid of the share of good moments per cell."""
    return reports.phase_success_by_match(Inputs(spark, data_dir).view)


def minute_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good minus bad moments per minute."""
    return reports.minute_balance(Inputs(spark, data_dir).view)


def category_coverage(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    """Categories recurring across the most matches."""
    return reports.category_coverage(Inputs(spark, data_dir).categories, n)


def moment_explorer(spark: SparkSession, data_dir: str, polarity="all", phase="all", match_ref="all", priority="all") -> DataFrame:
    """Unexpanded moments of the default view under four optional filters."""
    return reports.moment_explorer(Inputs(spark, data_dir).view, polarity, phase, match_ref, priority)


# Breakdowns


def opponent_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good and bad moments per opponent."""
    return profiles.opponent_polarity(Inputs(spark, data_dir).view)


def competition_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good and bad moments per competition."""
    return profiles.competition_polarity(Inputs(spark, data_dir).view)


def analyst_polarity_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's share of good tags against all groups."""
    return profiles.analyst_polarity_share(Inputs(spark, data_dir).view)


def analyst_phase_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense group-by-phase share grid."""
    return profiles.analyst_phase_profile(Inputs(spark, data_dir).view)


def category_polarity_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good and bad mentions per category."""
    return profiles.category_polarity_share(Inputs(spark, data_dir).categories)


def qualifier_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifier mentions per phase and polarity."""
    return profiles.qualifier_by_phase(Inputs(spark, data_dir).qualifiers)


def minute_bin_balance_by_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good minus bad per match in five-minute periods."""
    return profiles.minute_bin_balance_by_match(Inputs(spark, data_dir).view)


def duration_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip length statistics per phase."""
    return profiles.duration_by_phase(Inputs(spark, data_dir).view)


# Uploads, validation and the current snapshot


def export_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one validation row per uploaded file."""
    t = Inputs(spark, data_dir)
    table = uploads.export_quality(t.exports, t.current_raw, t.legacy_raw)
    return write_table(table, fresh_path(spark, "export_quality"))


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean rows to the loaded table and flagged rows to a quarantine table; return the latter."""
    t = Inputs(spark, data_dir)
    clean, bad = uploads.quarantine(t.current_raw, t.legacy_raw)
    write_table(clean, fresh_path(spark, "loaded_clean"))
    return write_table(bad, fresh_path(spark, "quarantine"))


def latest_export_snapshot(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Bring the current table up to date and return it: only rows of each group's latest upload per match.

    ``table_dir`` holds the table between calls; without it, a new one is built.
    """
    t = Inputs(spark, data_dir, check=True)
    return current_table.upsert(table_dir or fresh_path(spark, "current_snapshot"), t.loaded, t.exports)


def revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each corrected re-export changed its group's tags for a match."""
    t = Inputs(spark, data_dir)
    return uploads.revision_changes(t.exports, t.loaded)


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """File names uploaded more than once."""
    return uploads.duplicate_uploads(Inputs(spark, data_dir).exports)


def late_uploads(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Uploads that arrived long after their match was played."""
    t = Inputs(spark, data_dir)
    return uploads.late_uploads(t.exports, t.matches, days)


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups and uploads covering each registered match."""
    t = Inputs(spark, data_dir)
    return uploads.match_coverage(t.matches, t.exports)


def unregistered_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match codes of tagged rows that the match register does not know."""
    t = Inputs(spark, data_dir)
    return uploads.unregistered_matches(t.loaded, t.matches)


def upload_volume_by_analyst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads, matches and rows delivered by each group."""
    t = Inputs(spark, data_dir)
    return uploads.upload_volume_by_analyst(t.exports, t.loaded)


def opponent_spelling_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches whose rows name the opponent in several ways or unlike the register."""
    t = Inputs(spark, data_dir)
    return uploads.opponent_spelling_conflicts(t.current_raw, t.matches)


def player_number_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players whose name appears with more than one shirt number."""
    return uploads.player_number_conflicts(Inputs(spark, data_dir).players)


def legacy_player_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player mentions of legacy exports loaded on their own, one separator for the load."""
    raw = Inputs(spark, data_dir).legacy_raw
    view = drop_null(load_moments(raw), "analyst", "match_ref", "phase")
    return views.player_mentions_of_load(view, raw.columns, ["export_id", "analyst", "match_ref", "polarity"])


# Pairs, groups and approximate overviews


def category_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of categories tagged together on the same moment."""
    return links.category_cooccurrence(Inputs(spark, data_dir).view)


def player_co_involvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of players involved in the same moment, and how often it went well."""
    return links.player_co_involvement(Inputs(spark, data_dir).view)


def player_link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of players connected through shared moments."""
    t = Inputs(spark, data_dir)
    return links.player_link_components(t.view, t.players)


def approx_players_per_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct players per match."""
    return approx.approx_players_per_match(Inputs(spark, data_dir).players)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of clip length per phase."""
    return approx.approx_duration_quantiles(Inputs(spark, data_dir).view)


def approx_category_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories holding at least one percent of all mentions."""
    return approx.category_heavy_hitters(Inputs(spark, data_dir).categories)


# Streaming loads and running reports


def _stream_folder(data_dir: str, name: str) -> str:
    # A stream's source is a folder or a pattern; braces around the name match one file and a folder of parts alike.
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def _export_streams(spark: SparkSession, data_dir: str):
    """Both formats' streams; uploads waiting there must carry the required columns."""
    current, legacy = _stream_folder(data_dir, "moments"), _stream_folder(data_dir, "legacy_moments")
    check_files(spark, current, "current-format export")
    check_files(spark, legacy, "legacy-format export")
    return live.current_streams(spark, current, None, legacy, None)


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_exports_stream(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Append every export row to the loaded table as uploads arrive, once each across restarts.

    ``job_dir`` holds the table and the stream's progress: a later call with the
    same folder resumes and reads only new files. Without it, each call starts anew.
    The other streaming jobs take it too.
    """
    base = job_dir or fresh_path(spark, "loaded_stream")
    current, legacy = _export_streams(spark, data_dir)
    _run_to_end(live.start_ingest(live.stream_loaded(current, legacy), f"{base}/table", f"{base}/checkpoint"))
    return spark.read.schema(LOADED_SCHEMA).parquet(f"{base}/table")


def live_current_snapshot(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """The current table while uploads and their log entries stream in, in any order.

    Rows and log entries are appended as they arrive. Readers take the rows of
    each group's latest logged upload per match, so a replaced upload is gone
    the moment its successor is logged, and rows without an entry wait.
    """
    base = job_dir or fresh_path(spark, "live_snapshot")
    loaded = ingest_exports_stream(spark, data_dir, f"{base}/moments")
    schema = spark.read.parquet(table_path(data_dir, "exports")).schema
    log = live.read_export_stream(spark, _stream_folder(data_dir, "exports"), schema)
    _run_to_end(live.start_ingest(log, f"{base}/exports/table", f"{base}/exports/checkpoint"))
    return uploads.latest_snapshot(loaded, spark.read.schema(schema).parquet(f"{base}/exports/table")).select(*loaded.columns)


def _running(spark: SparkSession, name: str, result: DataFrame, keys: list[str], job_dir: str | None) -> DataFrame:
    base = job_dir or fresh_path(spark, name)
    _run_to_end(live.start_running_table(result, f"{base}/table", f"{base}/checkpoint"))
    return live.current_result(spark, f"{base}/table", keys, result.schema)


def live_match_polarity(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Running good and bad counts per match while exports stream in."""
    current, legacy = _export_streams(spark, data_dir)
    result = live.running_match_polarity(live.stream_loaded(current, legacy))
    return _running(spark, "live_match_polarity", result, ["jogo_label", "match_ref"], job_dir)


def live_minute_balance(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Running good-minus-bad balance per minute while exports stream in."""
    current, legacy = _export_streams(spark, data_dir)
    result = live.running_minute_balance(live.stream_loaded(current, legacy))
    return _running(spark, "live_minute_balance", result, ["minute"], job_dir)


def live_category_counts(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Running category mention counts per polarity while exports stream in."""
    current, legacy = _export_streams(spark, data_dir)
    result = live.running_category_counts(live.stream_loaded(current, legacy))
    return _running(spark, "live_category_counts", result, ["polarity", "category"], job_dir)


def tagging_activity_hourly(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Moments tagged per UTC hour, counted as the stream arrives, late uploads included."""
    current, _ = _export_streams(spark, data_dir)
    return _running(spark, "tagging_activity_hourly", live.hourly_activity(current), ["window_start"], job_dir)


# Models and the whole dashboard


def polarity_from_tags_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every default-view moment with the polarity a model predicts from its tags, and a flag
    when the recorded polarity is unlikely under the model."""
    t = Inputs(spark, data_dir)
    known = (~is_unknown_polarity("polarity")).alias("polarity_known")
    frames = [normalise(raw.select("*", known), True, ("polarity_known",)) for raw in (t.current_raw, t.legacy_raw)]
    return models.polarity_from_tags(views.default_view(union_by_name(frames)))


def match_profile_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Matches grouped by their phase, zone and category profile."""
    t = Inputs(spark, data_dir)
    return models.match_profile_clusters(t.view, t.categories, k)


def dashboard_refresh(spark: SparkSession, data_dir: str, analysts=ALL, labels=ALL, phases=ALL, polarities=ALL) -> DataFrame:
    """Write every report and indicator for one facet selection; returns the written tables."""
    out_dir = fresh_path(spark, "dashboard")
    return dashboard.refresh(spark, Inputs(spark, data_dir).loaded, out_dir, analysts, labels, phases, polarities)


# Further reports


def snapshot_match_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good and bad moments per match over the current snapshot only, so re-uploaded and
    revised files count once."""
    t = Inputs(spark, data_dir)
    return uploads.snapshot_match_polarity(t.view, t.exports)


def tagging_delay_by_analyst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group, how long after tagging its exports were uploaded."""
    t = Inputs(spark, data_dir)
    return uploads.tagging_delay_by_analyst(t.exports, t.current_raw)


def group_polarity_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's share of good moments per match and phase against the other groups'."""
    t = Inputs(spark, data_dir)
    return snapshot.group_polarity_agreement(t.loaded, t.exports)


def consensus_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """One agreed timeline per match, each group with one vote."""
    t = Inputs(spark, data_dir)
    return snapshot.consensus_timeline(t.loaded, t.exports)


def phase_form_trend(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Share of good moments per phase and match, and its mean over the latest ``n`` matches."""
    t = Inputs(spark, data_dir)
    return snapshot.phase_form_trend(t.loaded, t.exports, t.matches, n)


def reconciled_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the current snapshot, corrected from the upload log and the match register."""
    t = Inputs(spark, data_dir)
    return write_table(snapshot.reconciled_moments(t.loaded, t.exports, t.matches), fresh_path(spark, "reconciled_moments"))


def revision_tag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clips whose polarity or tags a corrected re-export changed."""
    t = Inputs(spark, data_dir)
    return uploads.revision_tag_changes(t.exports, spark.read.parquet(t.path("clip_log")))


def harmonise_tags(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the loaded moments with one spelling per tag, to ``out`` if given; returns the spellings."""
    loaded = Inputs(spark, data_dir).loaded
    cells = spellings.cell_counts(loaded)
    table = spellings.canonical_spellings(cells)
    write_table(spellings.harmonised(loaded, cells, table), out or fresh_path(spark, "harmonised_moments"))
    return table


def snapshot_dashboard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish every report over the current snapshot in ``out_dir``; returns each report's size and sum."""
    t = Inputs(spark, data_dir)
    return dashboard.publish(spark, uploads.latest_snapshot(t.loaded, t.exports), out_dir or fresh_path(spark, "snapshot_dashboard"))


def matched_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every tagged moment of a match, the groups that saw it and those that overlooked it."""
    t = Inputs(spark, data_dir)
    return moments.matched_clips(t.loaded, t.exports)


def turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minute at which each match turned for the better or worse, and how strongly."""
    t = Inputs(spark, data_dir)
    return moments.turning_points(t.loaded, t.exports)


def phase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which good or bad moments tend to follow which within two minutes."""
    t = Inputs(spark, data_dir)
    return moments.phase_sequences(t.loaded, t.exports)


def dashboard_history(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write every row with the times it was current, to ``out`` if given; returns the headline indicators of each past day."""
    t = Inputs(spark, data_dir)
    rows = write_table(history.moment_history(t.loaded, t.exports), out or fresh_path(spark, "moment_history"))
    return history.daily_indicators(rows, t.exports)


def resolved_player_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per player mention of the corrected snapshot, bare shirt numbers resolved to names."""
    t = Inputs(spark, data_dir)
    rows = snapshot.reconciled_moments(t.loaded, t.exports, t.matches)
    mentions = write_table(players.parsed_mentions(rows), fresh_path(spark, "parsed_mentions"))
    return write_table(players.resolve_numbers(mentions), fresh_path(spark, "resolved_player_mentions"))


def recurring_patterns(spark: SparkSession, data_dir: str, min_share: float = 0.5) -> DataFrame:
    """Situations that recur in at least ``min_share`` of the matches, and how often they go well."""
    t = Inputs(spark, data_dir)
    situations = patterns.situation_counts(snapshot.reconciled_moments(t.loaded, t.exports, t.matches))
    return patterns.recurring_patterns(write_table(situations, fresh_path(spark, "situations")), min_share)
