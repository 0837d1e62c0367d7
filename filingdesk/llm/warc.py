"""Read and write WARC 1.1 archives with payload deduplication.

Only headers are shuffled to find duplicate payloads. The first page for each digest is written as
a response record, and the rest as revisit records that reference it.
"""

import gzip
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.llm.tasks import BLOCK_BYTES, Columns, map_blocks
from filingdesk.operators.joins import lookup_join, sparse_join
from filingdesk.sources.folders import replace_suffixes
from filingdesk.workspace import materialize_table

RESPONSE = "response"
REVISIT = "revisit"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# Profile URI defined by the WARC standard for revisit records that omit a duplicate payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Base32 alphabets used by Spark and RFC 4648, respectively.
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CRLF = "\r\n"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %s\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: str = UNKNOWN_DATE,
    min_payload_bytes: int = 0,
    records_per_file: int = 10_000,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new ``folder``.

    The ``.warc.gz`` files contain one gzip member per record. They are written with Spark's own
    writer, so task retries leave no duplicates. Null HTML becomes an empty payload. Pages without
    a URL use ``urn:page:<id>``, and characters that could break a header are percent-encoded.
    Rows with a null id, and all rows with the lowest id for a payload, are written as responses.
    Payloads are never truncated, other columns are ignored, and empty input produces an archive
    with no records.

    Args:
        captured_at: Capture timestamp for all records, in WARC-Date format.
        min_payload_bytes: Smaller payloads are not deduplicated, as a revisit would save no space.
        records_per_file: Maximum records per output file, since readers load whole files.
    """
    captures = pages.select(
        "page_id",
        _target_uri().alias("uri"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", payload_digest(F.col("payload")))
    headers = materialize_table(
        captures.filter(F.col("page_id").isNotNull())
        .filter(F.length("payload") >= min_payload_bytes)
        .drop("payload")
    )
    originals = (
        headers.groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "uri")).alias("original"),
            F.count("*").alias("pages"),
        )
        .filter(F.col("pages") > 1)
    )
    revisits = materialize_table(
        lookup_join(headers, originals, ["digest"])
        .filter(F.col("page_id") != F.col("original.page_id"))
        .select("page_id", "digest", "original")
        .distinct()
    )
    row_bytes = 96 + F.octet_length("original.uri")
    joined_df = sparse_join(
        captures, revisits, ["page_id", "digest"], "left", row_bytes
    )
    records = joined_df.select(_build_record(captured_at))
    members = map_blocks(records, "record", _gzip_members, "member BINARY")
    writer = members.select(F.col("member").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        folder, "none", lineSep="\0"
    )
    replace_suffixes(pages.sparkSession, folder, ".txt", ".warc.gz")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read response and revisit records from the ``.warc`` and ``.warc.gz`` files in ``folder``.

    Returns ``page_id``, ``url``, ``record_type``, ``record_id``, ``refers_to_record``, ``payload``
    and ``payload_digest``. The digest is computed from the payload for responses and read from the
    header for revisits. Tasks load whole files into memory. Corrupt files raise an error.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc{,.gz}")
        .load(folder)
    )
    records = files.select("content").mapInArrow(
        _parse_files, "header STRING, payload BINARY"
    )

    def extract_field(name: str, pattern: str = r"([^\r\n]*)") -> Column:
        return F.nullif(
            F.regexp_extract("header", rf"(?i)\n{name}:[ \t]*{pattern}", 1), F.lit("")
        )

    record_type = extract_field("WARC-Type")
    declared_digest = F.upper(extract_field("WARC-Payload-Digest", r"sha1:(\w+)"))
    return records.filter(record_type.isin(RESPONSE, REVISIT)).select(
        extract_field("Page-ID").try_cast("bigint").alias("page_id"),
        extract_field("WARC-Target-URI").alias("url"),
        record_type.alias("record_type"),
        extract_field("WARC-Record-ID").alias("record_id"),
        extract_field("WARC-Refers-To").alias("refers_to_record"),
        "payload",
        F.when(record_type == REVISIT, declared_digest)
        .otherwise(payload_digest(F.col("payload")))
        .alias("payload_digest"),
    )


def resolve_revisits(records: DataFrame, with_payloads: bool = False) -> DataFrame:
    """Join each revisit in ``records`` to the first response with the same digest.

    Adds ``payload_bytes``, the full payload length, and for revisits ``refers_to``, the page id of
    that response. Both are null if the response is missing. The ``payload`` itself is restored
    only if ``with_payloads`` is set; otherwise no payloads are shuffled.
    """
    sized_df = records.withColumn("payload_bytes", F.length("payload").cast("bigint"))
    headers = materialize_table(sized_df if with_payloads else sized_df.drop("payload"))
    payload_cols = ["payload_bytes", "payload"] if with_payloads else ["payload_bytes"]
    responses = headers.filter(F.col("record_type") == RESPONSE)
    sort_key = F.struct(
        F.col("page_id").isNull(), F.col("page_id").alias("refers_to"), *payload_cols
    )
    originals = (
        responses.groupBy("payload_digest")
        .agg(F.min(sort_key).alias("first"))
        .select(
            "payload_digest",
            *[f"first.{name}" for name in ("refers_to", *payload_cols)],
        )
    )
    revisits = headers.filter(F.col("record_type") == REVISIT).drop(*payload_cols)
    resolved = lookup_join(revisits, originals, ["payload_digest"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def payload_digest(payload: Column) -> Column:
    """Return the SHA-1 digest of ``payload`` as uppercase Base32."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.transform(
        hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")
    )
    return F.translate(F.array_join(digits, ""), *_BASE32_DIGITS)


def _target_uri() -> Column:
    def percent_encode(part: Column) -> Column:
        escaped = F.concat(F.lit("%"), F.hex(part))
        return F.when(part.rlike(r"[\x00-\x20\x7F]"), escaped).otherwise(part)

    parts = F.regexp_extract_all("url", F.lit(r"[^\x00-\x20\x7F]+|[\x00-\x20\x7F]"), 0)
    uri = F.nullif(F.array_join(F.transform(parts, percent_encode), ""), F.lit(""))
    return F.coalesce(uri, F.concat_ws(":", F.lit("urn:page"), "page_id"))


def _record_id(page_id: Column, uri: Column, captured_at: str) -> Column:
    """Build a deterministic name-based UUID, so a revisit can derive the id of its response."""
    name_hash = F.md5(F.concat_ws(" ", page_id, uri, "digest", F.lit(captured_at)))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.*)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_record(captured_at: str) -> Column:
    """Serialize a record with generated headers. Revisits keep HTTP headers but omit the payload."""
    original = F.col("original")
    is_revisit = original.isNotNull()
    http_header = F.format_string(_HTTP_HEADER, F.length("payload"))
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    revisit_fields = {
        "WARC-Profile": F.lit(_REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(original["page_id"], original["uri"], captured_at),
        "WARC-Refers-To-Target-URI": original["uri"],
        "WARC-Refers-To-Date": F.lit(captured_at),
    }
    fields = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _record_id(F.col("page_id"), F.col("uri"), captured_at),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        **{name: F.when(is_revisit, value) for name, value in revisit_fields.items()},
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(body),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    headers = F.concat_ws(_CRLF, F.lit("WARC/1.1"), *lines, F.lit(""), http_header)
    return F.concat(headers.cast("binary"), body, F.lit(2 * _CRLF.encode())).alias(
        "record"
    )


def _gzip_members(block: pa.RecordBatch) -> Columns:
    """Gzip each record and strip the final zero byte, which the writer restores as ``lineSep``."""
    members = (
        gzip.compress(record, 4, mtime=0) for record in block["record"].to_pylist()
    )
    # A gzip member ends with the high byte of its uncompressed size, which is nonzero at 16 MiB
    # and above. In that case, append an empty member to provide the trailing zero.
    padded = (
        member + gzip.compress(b"", mtime=0) if member[-1] else member
        for member in members
    )
    return ([member[:-1] for member in padded],)


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for content in (file for batch in batches for file in batch["content"]):
        data = content.as_buffer()
        compression = "gzip" if data[:2].to_pybytes() == b"\x1f\x8b" else None
        records = _parse_records(io.BufferedReader(pa.input_stream(data, compression)))
        headers, payloads, batch_bytes = [], [], 0
        for header, payload in records:
            headers.append(header)
            payloads.append(payload)
            batch_bytes += len(header) + len(payload)
            if batch_bytes >= BLOCK_BYTES:
                yield pa.record_batch({"header": headers, "payload": payloads})
                headers, payloads, batch_bytes = [], [], 0
        if headers:
            yield pa.record_batch({"header": headers, "payload": payloads})


def _parse_records(stream: BinaryIO) -> Iterator[tuple[str, bytes]]:
    """Yield the WARC header and HTTP body of each record."""
    for version in filter(bytes.strip, stream):
        lines = [version]
        while (line := stream.readline()).strip():
            lines.append(line)
        lengths = [
            line.split(b":")[1]
            for line in lines
            if line[:15].lower() == b"content-length:"
        ]
        if not version.startswith(b"WARC/") or not lengths:
            raise ValueError(f"not the header of a WARC record: {version[:80]!r}")
        block = stream.read(int(lengths[0]))
        if len(block) < int(lengths[0]):
            raise ValueError("a WARC file ends inside a record")
        yield b"".join(lines).decode(errors="replace"), block.partition(b"\r\n\r\n")[2]
