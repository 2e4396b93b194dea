"""Secrets in every version of every text, scanning each content once per rule.

Texts are addressed by their SHA-256. A ledger records which content was
scanned by which version of a rule, and what was found; a scan reads only pairs
that the ledger lacks and joins the findings back to all documents that hold
the content. Everything is Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchtags.llm.tables import materialise

SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"
PIECES_PER_BLOCK = 128
LEDGER_SCHEMA = f"blob string, rule string, spans {SPANS}"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, the group that holds the secret and its least length."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}/{self.version}"


BASE_RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
)
RULES = (*BASE_RULES, Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"))


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _total(sizes: Column) -> Column:
    return F.aggregate(sizes, F.lit(0), lambda a, n: a + n)


def rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    """The rule's leftmost, non-overlapping matches as code point spans.

    Each piece extracted is a match with the text since the one before, so the
    pieces' lengths add up to the positions. They are added within blocks of
    pieces and over blocks, which keeps texts with many findings cheap.
    """
    pieces = F.regexp_extract_all(text, F.lit(rf"\G(?s:.*?)(?:{rule.pattern})"), F.lit(0))
    sized = F.transform(pieces, lambda p: F.struct(p.alias("piece"), F.length(p).alias("n")))

    def span(piece: Column, end: Column) -> Column:
        start = end - F.length(F.regexp_extract(piece, rule.pattern, 0))
        found = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.when(F.length(F.regexp_extract(piece, rule.pattern, rule.group)) >= rule.least, found)

    def block_spans(block: Column, before: Column) -> Column:
        return F.transform(block, lambda p, i: _bound(before + _total(F.slice(block["n"], 1, i + 1)), lambda end: span(p["piece"], end)))

    def all_spans(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: _total(b["n"]))
        each = _bound(totals, lambda t: F.transform(blocks, lambda b, i: _bound(_total(F.slice(t, 1, i)), lambda before: block_spans(b, before))))
        return F.array_compact(F.flatten(each))

    def blocks_of(found: Column) -> Column:
        last = F.greatest(F.lit(0), F.ceil(F.size(found) / PIECES_PER_BLOCK).cast("int") - 1)
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(found, i * PIECES_PER_BLOCK + 1, PIECES_PER_BLOCK))

    return _bound(sized, lambda found: _bound(blocks_of(found), all_spans)).cast(SPANS)


def scan_unseen(documents: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows ``(blob, rule, spans)`` for contents that ``ledger`` has not seen with a rule's version.

    Of documents with the same text, only that of the smallest ``doc_id`` is
    scanned. A null text is an empty one. Contents without findings get rows
    with no spans, so they are not scanned again either.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    copies = texts.groupBy("blob").agg(F.min("doc_id").alias("_first"), F.count("*").alias("_n")).filter("_n > 1")
    copies = materialise(copies.select("blob", "_first"), "repeated-contents")
    # Always a sorted join: whether the copies fit a broadcast must not decide how the job grows.
    once = texts.join(copies.hint("merge"), "blob", "left").filter(F.col("_first").isNull() | (F.col("doc_id") == F.col("_first")))
    names = F.array(*[F.lit(r.name) for r in rules])
    if ledger is None:
        once = once.withColumn("_due", names)
    else:
        seen = ledger.groupBy("blob").agg(F.collect_set("rule").alias("_seen"))
        once = once.join(seen, "blob", "left").withColumn("_due", F.array_except(names, F.coalesce("_seen", F.array().cast("array<string>"))))
        once = once.filter(F.size("_due") > 0)
    scanned = [
        F.when(
            F.array_contains("_due", r.name),
            F.struct(F.lit(r.name).alias("rule"), rule_spans(F.col("text"), r, rank).alias("spans")),
        )
        for rank, r in enumerate(rules)
    ]
    found = once.select("blob", F.explode(F.array_compact(F.array(*scanned))).alias("_f"))
    return found.select("blob", "_f.rule", "_f.spans").dropDuplicates(["blob", "rule"])


def document_secrets(documents: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(doc_id, found)`` per row of ``documents``: all spans by start, then in the order of the rules."""
    current = ledger.filter(F.col("rule").isin([r.name for r in rules]) & (F.size("spans") > 0))
    found = current.groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("found"))
    paths = documents.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob"))
    return paths.join(found, "blob", "left").select("doc_id", F.coalesce("found", F.from_json(F.lit("[]"), SPANS)).alias("found"))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
