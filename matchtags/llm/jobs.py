"""Runnable jobs over a folder of corpus tables, one per operator of this package.

Each takes a session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``benchmark.parquet`` and ``labels.parquet``, applies its
operator to the whole table and returns one row per document or page. Large
texts are returned as SHA-256 digests. Jobs on tokens also take the folder of
the vocabulary files, which the environment variable ``TOKENIZER_DIR`` names
unless it is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchtags.jobs import table_path
from matchtags.llm.byte_bpe import decode_tokens, encode_texts, read_ranks
from matchtags.llm.decontaminate import benchmark_matches
from matchtags.llm.html_text import extract_main_text
from matchtags.llm.line_dedup import drop_common_lines
from matchtags.llm.merkle import build_manifest, fold_path, path_digest, row_digest
from matchtags.llm.mixing import mix_sources
from matchtags.llm.paragraph_sketch import version_likeness
from matchtags.llm.secret_scan import BASE_RULES, document_secrets, scan_unseen, spans_text
from matchtags.llm.simhash import near_duplicate_groups
from matchtags.llm.suffix_index import remove_repeats
from matchtags.llm.tables import materialise
from matchtags.llm.token_alignment import align_texts, read_byte_level_vocabulary, score_links
from matchtags.llm.toxicity import held_out, train_toxicity
from matchtags.llm.warc import read_archives, resolve_revisits, write_archives
from matchtags.session import fresh_path

TOXIC_SCORE = 0.3


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return near_duplicate_groups(documents, words=4, distance=4).select("doc_id", "fingerprint", "component_id")


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents share."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return drop_common_lines(documents, min_docs=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix weighted 5, 2, 1 in turn takes of every document, at most two epochs."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    mixed = mix_sources(documents, weights=[5, 2, 1], share=1.5, max_epochs=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record in new WARC archives that hold each payload once."""
    path = fresh_path(spark, "archives")
    write_archives(resolve_revisits(spark.read.parquet(table_path(data_dir, "pages"))), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    texts = pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of the held-out quarter."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = train_toxicity(documents, labels.filter(~held_out(F.col("doc_id"))))
    return model.score(documents.select("doc_id", "text")).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold four fifths or more of a benchmark item."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return benchmark_matches(documents, benchmark, seed_words=5, similarity=0.8)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, by way of a new scan ledger."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    ledger = materialise(scan_unseen(documents), "scan-ledger")
    found = document_secrets(documents, ledger)
    base = F.filter("found", lambda s: s["rank"] < len(BASE_RULES))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(rule.kind) for rule in BASE_RULES],
        F.sha2(spans_text(base), 256).alias("base_sha256"),
        spans_text(F.col("found")).alias("spans"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paragraph fingerprint of every document, compared with an edited version and the next document."""
    return version_likeness(spark.read.parquet(table_path(data_dir, "documents")))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 400 bytes or more that occur elsewhere."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return remove_repeats(documents, length=400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def vocabulary_path(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def byte_bpe_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token ids in the multilingual byte-level vocabulary, and the bytes they decode to."""
    ranks = read_ranks(vocabulary_path(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"))
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    tokens = encode_texts(documents.select("doc_id", "text"), ranks)
    return tokens.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(decode_tokens(spark, F.col("token_ids"), ranks), 256).alias("decoded_sha256"),
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the table's Merkle manifest, and whether its proof holds.

    One document in seven is checked with a changed length, which its proof must expose.
    """
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    doc_id, n_chars = F.col("doc_id"), F.col("n_chars")

    def leaf(length: Column) -> Column:
        return row_digest(doc_id, F.col("source"), F.col("lang"), length, F.col("text"))

    tampered = F.when(F.crc32(doc_id.cast("string")) % 7 == 0, leaf(n_chars + 1)).alias("tampered")
    manifest = build_manifest(documents, F.col("lang"), doc_id, leaf(n_chars), F.struct(doc_id, tampered))
    root = F.lit(manifest.root)
    proofs = manifest.proofs().withColumn("folded_root", fold_path(F.coalesce("row.tampered", "digest"), F.col("path")))
    return proofs.select(
        "row.doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        root.alias("root"),
        path_digest(F.col("path")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == root).alias("verified"),
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document, and how usual their links are."""
    ranks = read_byte_level_vocabulary(vocabulary_path(tokenizer_dir, "byte_bpe_50k.json"))
    with open(vocabulary_path(tokenizer_dir, "piece_bpe_32k.model"), "rb") as model:
        aligned = align_texts(spark.read.parquet(table_path(data_dir, "documents")), ranks, model.read())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    scored = score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
