"""Round-trip tests for WARC archives. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import zlib

import pytest
from pyspark.errors import PythonException

from filingdesk.llm.warc import read_archives, resolve_revisits, write_archives
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    sort_rows,
    collect_sorted_rows,
    table,
)

URL = "https://site.example/"
FAKE_RECORD_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"


@pytest.fixture
def archive(spark, tmp_path):
    def write_and_read(pages, **options):
        archive_dir = str(tmp_path / "archives")
        write_archives(
            with_conflicting_columns(table(spark, "pages", pages)),
            archive_dir,
            **options,
        )
        return read_archives(spark, archive_dir)

    return write_and_read


def members(archive_dir):
    for path in archive_dir.rglob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


@pytest.mark.usefixtures("spread_out")
def test_edge_case_payloads_round_trip_and_duplicates_refer_to_first_page(archive):
    texts = [*EDGE_CASE_TEXTS, FAKE_RECORD_HEADER, *EDGE_CASE_TEXTS, *["hot"] * 200]
    pages = [(page_id, URL, text) for page_id, text in enumerate(texts)]
    payloads = [(text or "").encode() for text in texts]
    expected = []
    for page_id, payload in enumerate(payloads):
        first_id = payloads.index(payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest())
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (page_id, *type_and_ref, len(payload), digest.decode(), payload)
        )
    resolved_df = resolve_revisits(archive(pages[::-1]), with_payloads=True)
    columns = (
        "page_id record_type refers_to payload_bytes payload_digest payload".split()
    )
    assert collect_sorted_rows(resolved_df, *columns) == sort_rows(expected)


def test_each_record_is_a_gzip_member_and_revisits_have_no_payload(archive, tmp_path):
    archive([(2, None, "<p>é</p>"), (1, f"{URL}a b\r\nPage-ID: 9", "<p>é</p>")])
    records = {}
    for member in members(tmp_path):
        header, block = member.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        records[fields["WARC-Type"]] = fields, block[:-4].split(b"\r\n\r\n", 1)[1]
    (response, response_payload), (revisit, revisit_payload) = (
        records["response"],
        records["revisit"],
    )
    assert (response_payload.decode(), revisit_payload) == ("<p>é</p>", b"")
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == f"{URL}a%20b%0D%0APage-ID:%209"
    assert revisit["WARC-Target-URI"] == "urn:page:2"


def test_small_payloads_duplicate_rows_and_null_ids_are_written_as_responses(archive):
    pages = [(1, URL, "ab"), (2, URL, "ab"), *[(3, URL, "abc"), (4, URL, "abc")] * 2]
    records_df = archive([*pages, (None, None, "abc")], min_payload_bytes=3)
    expected = [(page_id, None) for page_id in (1, 2, 3, 3, None)] + [(4, 3), (4, 3)]
    assert collect_sorted_rows(
        resolve_revisits(records_df), "page_id", "refers_to"
    ) == sort_rows(expected)
    unresolved_df = resolve_revisits(records_df.filter("page_id = 4"))
    assert (
        collect_sorted_rows(unresolved_df, "payload_bytes", "refers_to")
        == [(None, None)] * 2
    )


def test_supports_payloads_larger_than_16_mib(archive):
    records_df = archive(
        [(1, URL, "x" * (17 << 20)), (2, URL, "after"), (3, URL, "last")]
    )
    expected = [(1, 17 << 20), (2, 5), (3, 4)]
    assert (
        collect_sorted_rows(resolve_revisits(records_df), "page_id", "payload_bytes")
        == expected
    )


def test_empty_input_produces_no_records(archive):
    assert resolve_revisits(archive([])).isEmpty()


def test_truncated_file_raises(spark, tmp_path):
    # Synthetic archive with a deliberately truncated record.
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(FAKE_RECORD_HEADER.encode() + b"a")
    )
    with pytest.raises(PythonException, match="ends inside a record"):
        read_archives(spark, str(tmp_path)).collect()
