import base64
import gzip
import hashlib
import re
import zlib
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from studymart.llm.warc import (
    deduplicate_archives,
    read_records,
    resolve_revisits,
    write_archives,
)
from tests.support import bag, collect_tuples

# Synthetic pages, including one payload that resembles a WARC record and one that is binary.
WARC_LIKE_PAYLOAD = (
    b"\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
)
PAGES = [
    *(
        (page_id, f"http://example.org/{page_id}", "<p>é</p>".encode())
        for page_id in range(100, 400)
    ),
    (1, None, None),
    (2, "http://example.org/a b\r\nWARC-Type: metadata", b""),
    (3, "http://example.org/ü", WARC_LIKE_PAYLOAD),
    (3, "http://example.org/ü", WARC_LIKE_PAYLOAD),
    (4, "http://example.org/raw", bytes(range(256)) * 20_000),
    (None, "http://example.org/unnumbered", WARC_LIKE_PAYLOAD),
]


def make_pages_df(spark, rows: list[tuple]):
    extra_columns = {
        name: lit(name) for name in ("digest", "original", "record_id", "size")
    }
    return spark.createDataFrame(
        rows, "page_id long, url string, payload binary"
    ).withColumns(extra_columns)


def read_record_counts(spark, path) -> Counter:
    records_df = resolve_revisits(read_records(spark, str(path)))
    return bag(records_df.select("page_id", "payload", "record_type", "refers_to"))


def expected_record_counts(min_bytes: int) -> Counter:
    rows = [(page_id, payload or b"") for page_id, _, payload in PAGES]
    response_ids = {
        payload: page_id for page_id, payload in sorted(row for row in rows if row[0])
    }
    return Counter(
        (
            (page_id, payload, "revisit", response_ids[payload])
            if len(payload) >= min_bytes and page_id != response_ids[payload]
            else (page_id, payload, "response", None)
        )
        for page_id, payload in rows
    )


@pytest.mark.parametrize("min_bytes", [0, 10])
def test_round_trip_preserves_payloads(spark, nothing_is_small, tmp_path, min_bytes):
    write_archives(
        make_pages_df(spark, PAGES),
        str(tmp_path / "out"),
        min_bytes,
        archive_bytes=200_000,
    )
    assert len(list((tmp_path / "out").glob("*.gz"))) > 20
    assert read_record_counts(spark, tmp_path / "out") == expected_record_counts(
        min_bytes
    )


def test_records_conform_to_warc_spec(spark, tmp_path):
    write_archives(
        make_pages_df(spark, PAGES[:2]),
        str(tmp_path / "out"),
        written_at=datetime(2025, 3, 1, tzinfo=UTC),
    )
    data = b"".join(
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "out").glob("*.gz")
    )
    records = {}
    while data:
        header, _, data = data.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        assert version == "WARC/1.1" and data[size : size + 4] == b"\r\n\r\n"
        assert re.fullmatch(
            r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", fields["WARC-Record-ID"]
        )
        assert (
            fields["WARC-Payload-Digest"]
            == f"sha1:{base64.b32encode(hashlib.sha1(PAGES[0][2]).digest()).decode()}"
        )
        records[fields["WARC-Type"]], data = (fields, data[:size]), data[size + 4 :]
    (response, response_block), (revisit, revisit_block) = (
        records["response"],
        records["revisit"],
    )
    assert response_block == revisit_block + PAGES[0][2]
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert (
        revisit["WARC-Refers-To-Target-URI"]
        == response["WARC-Target-URI"]
        == "http://example.org/101"
    )
    assert (
        revisit["WARC-Refers-To-Date"]
        == response["WARC-Date"]
        == "2025-03-01T00:00:00Z"
    )


def test_each_record_is_separate_gzip_member(spark, tmp_path):
    rows = [*PAGES[-9:], (5, "http://example.org/large", b"x" * (17 << 20))]
    write_archives(make_pages_df(spark, rows).coalesce(1), str(tmp_path / "out"))
    members = []
    for archive in (tmp_path / "out").glob("*.warc.gz"):
        data = archive.read_bytes()
        while data:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(data))
            assert decompressor.eof
            data = decompressor.unused_data
    records = [member.partition(b"\r\n\r\n") for member in members if member]
    assert len(records) == len(rows)
    for header, _, block in records:
        assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        )


def test_unmatched_revisits_fall_back_to_digest(spark, nothing_is_small):
    rows = [
        (1, "response", "a", "sha1:X", None, "first"),
        (2, "response", "b", "sha1:X", None, "second"),
        (3, "response", "c", None, None, "undeclared"),
        (4, "revisit", "d", "sha1:X", "a", ""),
        (5, "revisit", "e", "sha1:X", "elsewhere", ""),
        (6, "revisit", "f", "sha1:Y", None, ""),
        (7, "revisit", "g", None, None, ""),
        *[(8, "revisit", "h", "sha1:X", None, "")] * 200,
    ]
    columns = [
        "page_id",
        "record_type",
        "record_id",
        "declared_digest",
        "original_record_id",
        "payload",
    ]
    resolved_df = resolve_revisits(spark.createDataFrame(rows, columns)).filter(
        "record_type = 'revisit'"
    )
    assert resolved_df.columns == [*columns, "refers_to"]
    assert bag(resolved_df.select("page_id", "refers_to", "payload")) == {
        (4, 1, "first"): 1,
        (5, 2, "second"): 1,
        (6, None, None): 1,
        (7, None, None): 1,
        (8, 2, "second"): 200,
    }


def test_deduplicates_payloads_in_existing_archives(spark, tmp_path):
    write_archives(
        make_pages_df(spark, PAGES), str(tmp_path / "plain"), min_revisit_bytes=10
    )
    deduplicate_archives(spark, str(tmp_path / "plain"), str(tmp_path / "lean"))
    assert read_record_counts(spark, tmp_path / "lean") == expected_record_counts(0)


def test_reads_third_party_archives_and_rejects_truncated_archives(spark, tmp_path):
    # Synthetic inputs: an uncompressed archive with a revisit whose response is missing, then a truncated archive.
    warcinfo = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    orphan_revisit = b"WARC/1.0\r\nwarc-type: revisit\r\nWARC-Refers-To: <urn:x>\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(warcinfo + orphan_revisit + WARC_LIKE_PAYLOAD)
    assert read_record_counts(spark, tmp_path) == {
        (None, None, "revisit", None): 1,
        (None, b"hello", "response", None): 1,
    }
    (tmp_path / "b.warc").write_bytes(WARC_LIKE_PAYLOAD[:-6])
    with pytest.raises(PySparkException, match="cut short"):
        read_records(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    write_archives(make_pages_df(spark, []), str(tmp_path / "out"))
    assert (
        collect_tuples(resolve_revisits(read_records(spark, str(tmp_path / "out"))))
        == []
    )
