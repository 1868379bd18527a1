"""Read and write WARC 1.1 files, with one row per record.

Each record has binary ``head`` and ``payload`` columns. The head holds the exact bytes of the WARC
header and, for an HTTP capture, the HTTP header. Concatenating the head, the payload and two CRLFs
reproduces the original record.
"""

import gzip
import io
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.llm.batches import Batches

RESPONSE = "response"
REVISIT = "revisit"

_LINE_END = "\r\n"
_BLANK_LINE = "\r\n\r\n"
_HTTP_HEADER = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Radix-32 digits and the corresponding characters of the RFC 4648 Base32 alphabet.
_RADIX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 16 << 20


def sha1_base32(content: Column) -> Column:
    """Return the SHA-1 digest in uppercase Base32, the format used in WARC headers."""

    def hex_to_radix32(hex_digest: Column) -> Column:
        chunks = [
            F.conv(F.substring(hex_digest, start, 10), 16, 32)
            for start in range(1, 40, 10)
        ]
        return F.concat(*[F.lpad(chunk, 8, "0") for chunk in chunks])

    # Wrap the digest in a single-element array so it is computed once for all four chunks.
    digits = F.transform(F.array(F.sha1(content)), hex_to_radix32)[0]
    return F.translate(digits, _RADIX_DIGITS, _BASE32_LETTERS)


def header_field(head: Column, name: str) -> Column:
    """Extract the value of a WARC header field, or null if it is missing or empty."""
    header = F.substring_index(F.make_valid_utf8(head.cast("string")), _BLANK_LINE, 1)
    value = F.regexp_extract(header, rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)", 1)
    return F.nullif(value, F.lit(""))


def build_record_header(capture: Column, original: Column, date: str) -> Column:
    """Build a record's ``head``: a response if ``capture`` equals ``original``, else a revisit.

    Both columns are structs of ``page_id``, ``url``, and the payload's ``sha1`` and ``length``.
    """
    is_revisit = capture != original
    http_header = F.concat(
        F.lit(_HTTP_HEADER), capture["length"].cast("string"), F.lit(_BLANK_LINE)
    )
    fields = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _record_id(capture, date),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": _target_uri(capture),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), capture["sha1"]),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(original, date)),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, _target_uri(original)),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Page-ID": capture["page_id"],
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header)
        + F.when(is_revisit, 0).otherwise(capture["length"]),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    warc_header = F.concat_ws(_LINE_END, F.lit("WARC/1.1"), *lines)
    return F.concat(warc_header, F.lit(_BLANK_LINE), http_header).cast("binary")


def write_warc_files(
    records_df: DataFrame,
    path: str,
    records_per_file: int = 20_000,
    compress: bool = True,
) -> None:
    """Write records to a new directory of WARC files. Compression is per file, not per record."""
    (
        records_df.select(F.concat("head", "payload").cast("string"))
        .write.option("maxRecordsPerFile", records_per_file)
        .text(path, compression="gzip" if compress else "none", lineSep=_BLANK_LINE)
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files, including each record's source ``file`` and ``position``.

    A task holds one raw file in memory and decompresses it as a stream. Corrupt files raise an
    error.
    """
    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(
        _parse_files, "file string, position bigint, head binary, payload binary"
    )


def split_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield ``(head, payload)`` for each record in an uncompressed WARC stream."""
    blank_line = _BLANK_LINE.encode()
    while version := stream.readline():
        lines = [version]
        while lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        fields = {
            key: value.strip()
            for key, _, value in (line.lower().partition(b":") for line in lines)
        }
        length = fields.get(b"content-length", b"")
        if not version.startswith(b"WARC/") or not length.isdigit():
            raise ValueError(f"Not a WARC header: {version[:80]!r}")
        block = stream.read(int(length))
        if stream.read(len(blank_line)) != blank_line:
            raise ValueError("A WARC record does not end where its Content-Length says")
        http_header, separator, payload = b"", b"", block
        if fields.get(b"content-type", b"").startswith(b"application/http"):
            http_header, separator, payload = block.partition(blank_line)
        yield b"".join([*lines, http_header, separator]), payload


def _record_id(capture: Column, date: str) -> Column:
    """Derive a deterministic UUIDv8 from the capture, so a retried task writes the same record."""
    digest = F.sha2(F.concat(F.lit(date), F.to_json(capture)), 256)
    uuid_pattern = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*$"
    return F.regexp_replace(digest, uuid_pattern, r"<urn:uuid:$1-$2-8$3-a$4-$5>")


def _target_uri(capture: Column) -> Column:
    """Return the URL with CR, LF, tab and space percent-encoded to prevent header injection."""
    url = F.coalesce(capture["url"], F.lit("about:blank"))
    for character in "\r\n\t ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return url


def _parse_files(batches: Iterable[pa.RecordBatch]) -> Batches:
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            if stream.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC):
                stream = gzip.GzipFile(fileobj=stream, mode="rb")
            rows, buffered_bytes = [], 0
            for position, (head, payload) in enumerate(split_records(stream)):
                rows.append(
                    {
                        "file": path,
                        "position": position,
                        "head": head,
                        "payload": payload,
                    }
                )
                buffered_bytes += len(head) + len(payload)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows)
