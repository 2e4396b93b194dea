"""Archives round trip exactly, with each payload stored once."""

from __future__ import annotations

import base64
import gzip
import hashlib

from matchtags.llm.warc import parse_archive, read_archives, resolve_revisits, write_archives
from matchtags.session import fresh_path

SCHEMA = "page_id long, url string, html string, payload string"


def sha1(text: str | None) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_round_trip(spark):
    tricky = "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nÉ€😀\n"
    pages = [(5, "http://a/5", "same"), (3, "http://a/3\r\nX: y", "same"), (9, None, "same"), (1, "u", tricky), (2, "u", None)]
    pages += [(4, "u", ""), (7, "u", "x" * 3_000_000), (None, "u", "same"), (None, "u", "alone")]
    frame = spark.createDataFrame([(*p, "clash") for p in pages], SCHEMA)
    path = fresh_path(spark, "archives-test")
    write_archives(resolve_revisits(frame), path, archive_bytes=2000)
    got = read_archives(spark, path).collect()
    first = {"same": 3, "": 2}
    want = []
    for page_id, _, html in pages:
        original = first.get(html or "")
        refers = original if original is not None and original != page_id else None
        want.append((page_id, "revisit" if refers is not None else "response", refers, sha1(html), len((html or "").encode())))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    archives = [gzip.decompress(row.content) for row in spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).collect()]
    assert all(len(a) <= 2000 or a.count(b"WARC-Type:") == 1 for a in archives) and len(archives) < len(pages)
    blocks = [
        (fields, block)
        for row in spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).collect()
        for fields, block in parse_archive(bytes(row.content))
    ]
    assert sum(block.endswith(b"\r\n\r\nsame") for _, block in blocks) == 1
    assert any(block.endswith(tricky.encode()) for _, block in blocks)


def test_small_payloads_stay_responses_and_empty_table(spark):
    frame = spark.createDataFrame([(1, "u", "ab", None), (2, "u", "ab", None)], SCHEMA)
    assert resolve_revisits(frame, min_bytes=3).filter("refers_to is not null").count() == 0
    path = fresh_path(spark, "archives-test")
    write_archives(resolve_revisits(frame.limit(0)), path)
    assert read_archives(spark, path).count() == 0


def test_parser_reads_one_member_per_record():
    record = b"WARC/1.1\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    assert [block for _, block in parse_archive(gzip.compress(record) * 2 + gzip.compress(record))] == [b"hi"] * 3
