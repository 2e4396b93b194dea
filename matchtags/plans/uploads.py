"""Upload-level jobs: validation, quarantine, the current snapshot and upload audits.

Rows are always aggregated to one row per upload (or per match) before they
meet the upload log or the match register, so every join after the first
aggregation runs on tables that grow with the number of uploads, not rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchtags.functions.text import is_bad_number, is_unknown_polarity, null_rule, polarity
from matchtags.functions.format import percent
from matchtags.operators.aggregates import BAD, GOOD
from matchtags.operators.filters import drop_null
from matchtags.plans.links import distinct_tokens
from matchtags.sources.exports import normalise, union_by_name
from matchtags.sources.schemas import LOADED_COLUMNS, PLAYER_COLUMNS, REQUIRED_COLUMNS

# Issue names of a quarantined row, in the order they are listed.
ISSUES = ("minute", "duration", "polarity", "required")


def row_issues(raw: DataFrame) -> DataFrame:
    """Raw rows with boolean issue flags computed from their exported text."""
    missing = null_rule("analyst").isNull() | null_rule("match_ref").isNull() | null_rule("phase").isNull()
    return raw.withColumns(
        {
            "_bad_minute": is_bad_number("minute"),
            "_bad_duration": is_bad_number("duration_sec"),
            "_unknown_polarity": is_unknown_polarity("polarity"),
            "_missing_required": missing,
        }
    )


def _row_digest(raw: DataFrame) -> F.Column:
    """SHA-256 of a row's cells after the null rule, used to find identical rows.

    Grouping by a 32-byte digest instead of every cell keeps the shuffle small
    when descriptions run to thousands of characters.
    """

    def cell(field: T.StructField) -> F.Column:
        if isinstance(field.dataType, T.StringType):
            return null_rule(field.name).alias(field.name)
        if isinstance(field.dataType, T.TimestampType):  # JSON would cut it to milliseconds
            return F.unix_micros(field.name).alias(field.name)
        return F.col(field.name)

    cells = [cell(f) for f in raw.schema.fields if f.name != "export_id"]
    return F.unhex(F.sha2(F.to_json(F.struct(*cells), {"ignoreNullFields": "false"}), 256))


def header_ok(header_line: str | F.Column = "header_line") -> F.Column:
    """True when a CSV header names every required column and a player column."""
    names = F.split(F.col(header_line) if isinstance(header_line, str) else header_line, ",")
    cond = None
    for c in REQUIRED_COLUMNS:
        term = F.array_contains(names, c)
        cond = term if cond is None else cond & term
    players = F.array_contains(names, PLAYER_COLUMNS[0]) | F.array_contains(names, PLAYER_COLUMNS[1])
    return cond & players


def export_quality(exports: DataFrame, *raw_frames: DataFrame) -> DataFrame:
    """One validation row per upload: rows, unparsable values, unknown polarities, gaps and repeats.

    Rows are first grouped per (upload, identical content) so repeats are
    counted exactly, then per upload; the upload log joins the per-upload
    aggregate, never the rows.
    """
    parts = []
    for raw in raw_frames:
        flagged = row_issues(raw).withColumn("_digest", _row_digest(raw))
        parts.append(flagged.select("export_id", "_digest", "_bad_minute", "_bad_duration", "_unknown_polarity", "_missing_required"))
    rows = union_by_name(parts)
    per_content = rows.groupBy("export_id", "_digest").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("_bad_minute").alias("_bad_minute"),
        F.first("_bad_duration").alias("_bad_duration"),
        F.first("_unknown_polarity").alias("_unknown_polarity"),
        F.first("_missing_required").alias("_missing_required"),
    )

    def copies_if(flag: str) -> F.Column:
        return F.sum(F.when(F.col(flag), F.col("_copies")).otherwise(0))

    per_upload = per_content.groupBy("export_id").agg(
        F.sum("_copies").alias("n_rows"),
        copies_if("_bad_minute").alias("n_bad_minute"),
        copies_if("_bad_duration").alias("n_bad_duration"),
        copies_if("_unknown_polarity").alias("n_unknown_polarity"),
        copies_if("_missing_required").alias("n_missing_required"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("n_repeated"),
    )
    counts = ["n_rows", "n_bad_minute", "n_bad_duration", "n_unknown_polarity", "n_missing_required", "n_repeated"]
    return exports.select("export_id", "file_name", "header_line").join(per_upload, "export_id", "left").select(
        "export_id",
        "file_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        header_ok().alias("header_ok"),
    )


def issue_list() -> F.Column:
    """The issues of a flagged row as an array, in the order of ``ISSUES``."""
    flags = ("_bad_minute", "_bad_duration", "_unknown_polarity", "_missing_required")
    return F.array_compact(F.array(*[F.when(F.col(f), F.lit(name)) for f, name in zip(flags, ISSUES)]))


def quarantine(*raw_frames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (clean loaded rows, quarantined rows with their issues).

    Each row is normalised once; its issues compare the parsed values with
    the raw texts (a present minute that did not parse is an issue), so no
    cell is parsed twice.
    """
    opponent = any("adversario" in frame.columns for frame in raw_frames)
    texts = {"_minute_text": "minute", "_duration_text": "duration_sec", "_polarity_text": "polarity"}
    parts = [
        normalise(frame.select("*", *[null_rule(c).alias(alias) for alias, c in texts.items()]), opponent, tuple(texts))
        for frame in raw_frames
    ]
    rows = union_by_name(parts).withColumns(
        {
            "_bad_minute": F.col("_minute_text").isNotNull() & F.col("minute").isNull(),
            "_bad_duration": F.col("_duration_text").isNotNull() & F.col("duration_sec").isNull(),
            "_unknown_polarity": is_unknown_polarity("_polarity_text"),
            "_missing_required": F.col("analyst").isNull() | F.col("match_ref").isNull() | F.col("phase").isNull(),
        }
    ).withColumn("_issues", issue_list())
    bad = rows.filter(F.size("_issues") > 0).select(
        "export_id",
        "analyst",
        "match_ref",
        "phase",
        F.col("_minute_text").alias("minute_text"),
        F.col("_duration_text").alias("duration_text"),
        F.col("_polarity_text").alias("polarity_text"),
        F.col("_issues").alias("issues"),
    )
    clean = rows.filter(F.size("_issues") == 0).select(*LOADED_COLUMNS)
    return clean, bad


def current_upload_log(exports: DataFrame) -> DataFrame:
    """The current upload of each (group, match): largest revision, then latest upload, then id."""
    order = F.struct("revision", "uploaded_at", "export_id")
    return exports.groupBy("analyst", "match_ref").agg(F.max_by("export_id", order).alias("export_id"))


def current_uploads(exports: DataFrame) -> DataFrame:
    """The ids of all current uploads."""
    return current_upload_log(exports).select("export_id")


def latest_snapshot(loaded: DataFrame, exports: DataFrame) -> DataFrame:
    """Loaded rows of current uploads only; rows of replaced or unlogged uploads are absent.

    The current ids (one per group and match) are joined without a hint:
    adaptive execution broadcasts them when their measured size is under the
    broadcast threshold, and otherwise shuffles both sides by upload id and
    splits the partitions of oversized uploads.
    """
    return loaded.join(current_uploads(exports), "export_id", "left_semi")


def rows_per_upload(loaded: DataFrame) -> DataFrame:
    """Loaded rows and good rows per upload."""
    return loaded.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("polarity") == GOOD).alias("n_bom"),
    )


def revision_changes(exports: DataFrame, loaded: DataFrame) -> DataFrame:
    """Each corrected re-export against the upload it replaced: rows and good rows before and after."""
    stats = rows_per_upload(loaded)
    uploads = exports.select("export_id", "analyst", "match_ref", "revision", "uploaded_at").join(stats, "export_id", "left")
    uploads = uploads.fillna(0, ["n_rows", "n_bom"])
    w = Window.partitionBy("analyst", "match_ref").orderBy("revision", "uploaded_at", "export_id")
    ordered = uploads.select(
        "*",
        F.lag("export_id").over(w).alias("prev_export_id"),
        F.lag("n_rows").over(w).alias("rows_before"),
        F.lag("n_bom").over(w).alias("bom_before"),
    )
    return ordered.filter(F.col("revision") > 1).select(
        "export_id",
        "prev_export_id",
        "analyst",
        "match_ref",
        "rows_before",
        F.col("n_rows").alias("rows_after"),
        "bom_before",
        F.col("n_bom").alias("bom_after"),
    )


def revision_tag_changes(exports: DataFrame, clip_log: DataFrame) -> DataFrame:
    """Clips whose polarity or tags a corrected re-export changed against the upload it replaced.

    Every log entry is sent to the comparisons its upload takes part in, as the
    state before or after; one aggregation then keeps the last entry of each
    clip on both sides. Order, repeats and padding of tags are no change.
    """
    order = Window.partitionBy("analyst", "match_ref").orderBy("revision", "uploaded_at", "export_id")
    revised = exports.withColumn("prev_export_id", F.lag("export_id").over(order)).filter(
        "revision > 1 and prev_export_id is not null"
    )
    revised = revised.select("export_id", "prev_export_id", "analyst", "match_ref")
    sides = F.array(
        F.struct(F.col("prev_export_id").alias("upload"), F.lit(False).alias("after")),
        F.struct(F.col("export_id").alias("upload"), F.lit(True).alias("after")),
    )
    entries = clip_log.select(
        F.col("export_id").alias("upload"),
        "clip_id",
        "entry_id",
        F.struct(polarity("polarity").alias("polarity"), *[_tags(c).alias(c) for c in ("categories", "qualifiers")]).alias("state"),
    )
    compared = entries.join(revised.select("*", F.inline(sides)), "upload")
    clips = compared.groupBy(*revised.columns, "clip_id").agg(
        F.max_by("state", F.when(~F.col("after"), F.col("entry_id"))).alias("old"),
        F.max_by("state", F.when(F.col("after"), F.col("entry_id"))).alias("new"),
    )
    return clips.filter("old is not null and new is not null and old != new").select(
        "export_id",
        "prev_export_id",
        "clip_id",
        "analyst",
        "match_ref",
        F.col("old.polarity").alias("polarity_before"),
        F.col("new.polarity").alias("polarity_after"),
        F.array_except("new.categories", "old.categories").alias("categories_added"),
        F.array_except("old.categories", "new.categories").alias("categories_removed"),
        F.array_except("new.qualifiers", "old.qualifiers").alias("qualifiers_added"),
        F.array_except("old.qualifiers", "new.qualifiers").alias("qualifiers_removed"),
    )


def _tags(cell: str) -> F.Column:
    """The sorted distinct tags of a raw cell, empty for a missing one."""
    return F.coalesce(distinct_tokens(null_rule(cell)), F.array().cast("array<string>"))


def duplicate_uploads(exports: DataFrame) -> DataFrame:
    """File names uploaded more than once, with the first and last upload ids."""
    return (
        exports.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("n_uploads"),
            F.min("export_id").alias("first_export_id"),
            F.max("export_id").alias("last_export_id"),
        )
        .filter(F.col("n_uploads") > 1)
    )


def late_uploads(exports: DataFrame, matches: DataFrame, days: int = 30) -> DataFrame:
    """Uploads that arrived more than ``days`` after their registered match's kickoff."""
    joined = exports.select("export_id", "match_ref", "file_name", "uploaded_at").join(
        matches.select("match_ref", "kickoff_at"), "match_ref"
    )
    # Elapsed time in microseconds, so a daylight-saving change in the session
    # time zone cannot move the cut.
    elapsed = F.unix_micros("uploaded_at") - F.unix_micros("kickoff_at")
    return joined.filter(elapsed > F.lit(days * 86_400_000_000)).select(
        "export_id", "match_ref", "file_name", (elapsed / F.lit(86_400_000_000.0)).alias("lag_days")
    )


def match_coverage(matches: DataFrame, exports: DataFrame) -> DataFrame:
    """Groups, uploads and the first upload time per registered match (zeros when none)."""
    per_match = exports.groupBy("match_ref").agg(
        F.count_distinct("analyst").alias("n_groups"),
        F.count(F.lit(1)).alias("n_uploads"),
        F.min("uploaded_at").alias("first_upload_at"),
    )
    return matches.select("match_ref").join(per_match, "match_ref", "left").select(
        "match_ref",
        F.coalesce("n_groups", F.lit(0)).cast("bigint").alias("n_groups"),
        F.coalesce("n_uploads", F.lit(0)).cast("bigint").alias("n_uploads"),
        "first_upload_at",
    )


def unregistered_matches(loaded: DataFrame, matches: DataFrame) -> DataFrame:
    """Match codes in the loaded rows that the register does not hold, with rows and uploads."""
    per_upload = loaded.filter(F.col("match_ref").isNotNull()).groupBy("match_ref", "export_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_match = per_upload.groupBy("match_ref").agg(
        F.sum("_n").alias("n_rows"),
        F.count("export_id").alias("n_exports"),
    )
    # A left join and a null test, not an anti join: the optimizer would push
    # an anti join below the aggregation onto every loaded row, and with a
    # register too large to broadcast that shuffles all rows by match.
    registered = matches.select("match_ref", F.lit(True).alias("_registered"))
    return per_match.join(registered, "match_ref", "left").filter(F.col("_registered").isNull()).drop("_registered")


def upload_volume_by_analyst(exports: DataFrame, loaded: DataFrame) -> DataFrame:
    """Uploads, matches, delivered rows and revised uploads per uploading group."""
    stats = rows_per_upload(loaded).select("export_id", "n_rows")
    per_upload = exports.select("export_id", "analyst", "match_ref", "revision").join(stats, "export_id", "left")
    return per_upload.groupBy("analyst").agg(
        F.count(F.lit(1)).alias("n_uploads"),
        F.count_distinct("match_ref").alias("n_matches"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count_if(F.col("revision") > 1).alias("n_revised"),
    )


def opponent_spelling_conflicts(current_raw: DataFrame, matches: DataFrame) -> DataFrame:
    """Matches whose rows spell the opponent in several ways, or unlike the register."""
    spellings = (
        current_raw.select(null_rule("match_ref").alias("match_ref"), null_rule("adversario").alias("adversario"))
        .filter(F.col("match_ref").isNotNull() & F.col("adversario").isNotNull())
        .distinct()
        .groupBy("match_ref")
        .agg(F.array_sort(F.collect_list("adversario")).alias("spellings"))
    )
    register = matches.select("match_ref", F.col("adversario").alias("register_adversario"))
    joined = spellings.join(register, "match_ref", "left")
    differs = F.col("register_adversario").isNotNull() & (F.col("spellings")[0] != F.col("register_adversario"))
    return joined.filter((F.size("spellings") > 1) | differs).select("match_ref", "spellings", "register_adversario")


def player_number_conflicts(players: DataFrame) -> DataFrame:
    """Players named with more than one shirt number, with all their mentions counted."""
    per_number = players.groupBy("player_name", "player_num").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_number.groupBy("player_name")
        .agg(
            F.array_sort(F.collect_list("player_num")).alias("numbers"),
            F.sum("_n").alias("n_mentions"),
        )
        .filter(F.size("numbers") > 1)
    )


def tagging_delay_by_analyst(exports: DataFrame, current_raw: DataFrame, days: int = 7) -> DataFrame:
    """Per uploading group: uploads with tagged rows, and the delay from the last tagged clip
    of each upload to its upload time (mean and longest, in hours), with the uploads that
    came more than ``days`` days after their last tag.

    A file that a group uploads again under the same name counts once, at its
    first upload. Tagging times are reduced to one row per upload before
    meeting the upload log.
    """
    file = F.coalesce("file_name", F.col("export_id").cast("string"))
    first = F.min_by(F.struct("export_id", "uploaded_at"), F.struct("uploaded_at", "export_id"))
    exports = exports.groupBy("analyst", "match_ref", file.alias("_file")).agg(first.alias("_first")).select("analyst", "_first.*")
    last_tag = current_raw.groupBy("export_id").agg(F.max("tagged_at").alias("_last_tag"))
    uploads = exports.join(last_tag, "export_id")
    hours = (F.unix_micros("uploaded_at") - F.unix_micros("_last_tag")) / F.lit(3_600_000_000.0)
    return uploads.withColumn("_hours", hours).groupBy("analyst").agg(
        F.count(F.lit(1)).alias("n_uploads"),
        F.avg("_hours").alias("avg_delay_hours"),
        F.max("_hours").alias("max_delay_hours"),
        F.count_if(F.col("_hours") > F.lit(24.0 * days)).alias("n_late"),
    )


def snapshot_match_polarity(view: DataFrame, exports: DataFrame) -> DataFrame:
    """Good and bad moments per (label, match) counting only each group's current upload.

    Moments are counted per (upload, label, match) first; those counts, one row per
    upload and label, meet the current upload ids in an inner join (each id is
    current for one group only), so the moments themselves are never shuffled by
    upload.
    """
    per_upload = drop_null(view, "jogo_label", "match_ref").groupBy("export_id", "jogo_label", "match_ref").agg(
        F.count_if(F.col("polarity") == GOOD).alias("_bom"),
        F.count_if(F.col("polarity") == BAD).alias("_mau"),
    )
    current = per_upload.join(current_uploads(exports), "export_id")
    counts = current.groupBy("jogo_label", "match_ref").agg(F.sum("_bom").alias(GOOD), F.sum("_mau").alias(BAD))
    total = F.col(GOOD) + F.col(BAD)
    return counts.select("jogo_label", "match_ref", GOOD, BAD, total.alias("total"), percent(F.col(GOOD), total).alias("pct_bom"))
