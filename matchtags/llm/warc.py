"""WARC archives without repeated payloads.

Payload digests find pages whose content was captured before; those become
revisit records that refer to the capture holding the payload. Archives are
written and read by Spark, so they can lie on any storage that it reaches.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchtags.llm.tables import materialise

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
LINE = "\r\n"
HTTP_HEAD = f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}{LINE}"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = "page_id long, record_type string, refers_to long, payload_digest string, payload_bytes long"


def base32_sha1(text: Column) -> Column:
    """Upper-case base32 SHA-1 of a text's UTF-8 bytes, without padding."""
    digits = []
    for start in range(1, 41, 5):
        group = F.conv(F.substring(F.sha1(text), start, 5), 16, 10).cast("int")
        digits += [F.substring(F.lit(BASE32), F.shiftright(group, s).bitwiseAND(31) + 1, F.lit(1)) for s in (15, 10, 5, 0)]
    return F.concat(*digits)


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id, url, payload, payload_digest, refers_to`` per row of ``pages``.

    Among equal payloads of ``min_bytes`` or more, the smallest ``page_id``
    keeps the payload; the others get it as ``refers_to``. A null payload is an
    empty one. Rows that repeat the smallest id keep their payload too; a null
    id is referred to by none and refers to the smallest id, if there is one.
    Only digests are grouped, and only repeated ones are joined back.
    """
    captured = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    captured = captured.withColumn("payload_digest", base32_sha1(F.col("payload")))
    first = (
        captured.filter(F.octet_length("payload") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("_first"), F.count("*").alias("_n"))
        .filter("_n > 1")
    )
    first = materialise(first.select("payload_digest", "_first"), "repeated-payloads")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("_first")), F.col("_first"))
    return captured.join(first, "payload_digest", "left").select(
        "page_id", "url", "payload", "payload_digest", refers.alias("refers_to")
    )


def write_archives(resolved: DataFrame, path: str, archive_bytes: int = 16 << 20) -> None:
    """Write one record per row as gzipped WARC files in the new folder ``path``.

    A file holds up to ``archive_bytes`` before compression, or one longer
    record. Records end in the format's two empty lines; Spark's text writer
    adds those of the last.
    """
    revisit = F.col("refers_to").isNotNull()

    def page_urn(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    block = F.when(revisit, F.lit(HTTP_HEAD)).otherwise(F.concat(F.lit(HTTP_HEAD), F.col("payload")))
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": page_urn("page_id"),
        "WARC-Date": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.regexp_replace("url", r"[\r\n]+", " "),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("payload_digest")),
        "WARC-Profile": F.when(revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(revisit, page_urn("refers_to")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length("_block").cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    head = F.concat_ws(LINE, F.lit("WARC/1.1"), *lines)
    record = F.concat(head, F.lit(LINE + LINE), F.col("_block"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, size = [], 0
        for record in chain.from_iterable(batch.column(0) for batch in batches):
            text = record.as_py()
            length = len(text.encode()) + 4
            if archive and size + length > archive_bytes:
                yield pa.RecordBatch.from_pydict({"value": [(LINE + LINE).join(archive)]})
                archive, size = [], 0
            archive.append(text)
            size += length
        if archive:
            yield pa.RecordBatch.from_pydict({"value": [(LINE + LINE).join(archive)]})

    records = resolved.withColumn("_block", block).select(record.alias("value"))
    writer = records.mapInArrow(gather, "value string").write.option("lineSep", LINE + LINE).option("compression", "gzip")
    writer.option("maxRecordsPerFile", 1).text(path)


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of one gzipped archive, decompressed piece by piece."""
    ahead = bytearray()

    def pieces() -> Iterator[bytes]:
        rest = content
        while rest:  # an archive may hold one compressed member per record
            unzip = zlib.decompressobj(wbits=31)
            while rest and not unzip.eof:
                yield unzip.decompress(rest, 1 << 20)
                rest = unzip.unconsumed_tail
            yield unzip.flush()
            rest = unzip.unused_data

    more = pieces()

    def fill(enough) -> bool:
        while not enough():
            piece = next(more, None)
            if piece is None:
                return False
            ahead.extend(piece)
        return True

    while fill(lambda: b"\r\n\r\n" in ahead):
        end = ahead.index(b"\r\n\r\n")
        lines = ahead[:end].decode().split(LINE)
        fields = dict(line.split(": ", 1) for line in lines[1:])
        size = int(fields["Content-Length"])
        if not fill(lambda: len(ahead) >= end + size + 8):
            raise ValueError("the archive ends inside a record")
        yield fields, bytes(ahead[end + 4 : end + 4 + size])
        del ahead[: end + size + 8]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, record_type, refers_to, payload_digest, payload_bytes`` per record under ``path``.

    Digests of responses are computed from the payload read. A revisit's digest
    is its header's; its size comes from the response that it refers to.
    """

    def number(urn: str) -> int | None:
        digits = urn.removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "record_type", "refers_to", "payload_digest", "payload_bytes"]
        types = pa.schema(list(zip(names, [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()], strict=True)))
        for batch in batches:
            for content in batch.column(0):
                records = []
                for fields, block in parse_archive(content.as_py()):
                    row = [number(fields["WARC-Record-ID"]), fields["WARC-Type"]]
                    if row[1] == "revisit":
                        row += [number(fields["WARC-Refers-To"]), fields["WARC-Payload-Digest"].removeprefix("sha1:"), None]
                    else:
                        payload = block.split(b"\r\n\r\n", 1)[1]
                        row += [None, base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)]
                    records.append(dict(zip(names, row, strict=True)))
                yield pa.RecordBatch.from_pylist(records, types)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    records = materialise(files.mapInArrow(emit, RECORD_SCHEMA), "archive-records")
    revisits = records.filter("record_type = 'revisit'").drop("payload_bytes")
    held = records.filter("record_type = 'response'").groupBy("payload_digest").agg(F.max("payload_bytes").alias("payload_bytes"))
    return records.filter("record_type = 'response'").unionByName(revisits.join(held, "payload_digest"))
