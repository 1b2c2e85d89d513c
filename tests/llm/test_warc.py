"""All pages and archives here are synthetic, and several are intentionally corrupted."""

import base64
import gzip
import hashlib
import random
import zlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hoofprint.llm.warc_reader import catalogue, read_archives
from hoofprint.llm.warc_records import (
    encode_chunked,
    parse_records,
    serialise_record,
    decode_chunked,
)
from hoofprint.llm.warc_writer import ArchiveLayout, write_archives
from tests.llm.corpora import count_values, with_conflicting_columns

HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    HTTP_HEADERS + b"5;note=1\r\nhello\r\nA\r\n, archives\r\n0\r\nTrailer: yes\r\n\r\n"
)


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(block: bytes, **fields) -> bytes:
    warc_headers = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    content_headers = (
        f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return f"WARC/1.0\r\n{warc_headers}{content_headers}".encode() + block + b"\r\n\r\n"


def segments(name: str, total: int = len(CHUNKED_RESPONSE)) -> list[bytes]:
    continuation_fields = {"Type": "continuation", "Segment_Origin_ID": name}
    return [
        make_warc_record(
            CHUNKED_RESPONSE[:30], Type="response", Record_ID=name, Segment_Number=1
        ),
        make_warc_record(
            CHUNKED_RESPONSE[30:60],
            **continuation_fields,
            Record_ID=f"{name}2",
            Segment_Number=2,
        ),
        make_warc_record(
            CHUNKED_RESPONSE[60:],
            **continuation_fields,
            Record_ID=f"{name}3",
            Segment_Number=3,
            Segment_Total_Length=total,
        ),
    ]


def test_binary_payloads_round_trip(spark, tmp_path):
    nested_records = make_warc_record(CHUNKED_RESPONSE, Type="response") * 3
    payloads = [
        b"",
        bytes(range(256)) * 9,
        b"Z\r\n\r\n\0" * 50,
        nested_records,
        random.Random(5).randbytes(400_000),
    ]
    rows = [
        (page_id, f"http://a.example/{page_id} é\r\nX: y", payload)
        for page_id, payload in enumerate(payloads)
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html binary")
    archive_dir = tmp_path / "archives"
    write_archives(
        pages,
        str(archive_dir),
        ArchiveLayout(segment_bytes=700, chunk_bytes=90, records_per_file=200),
    )

    actual = count_values(
        read_archives(spark, str(archive_dir)), "page_id", "url", "payload", "status"
    )
    assert actual == Counter(
        (n, f"http://a.example/{n}%20é%0D%0AX:%20y", payload, "ok")
        for n, _, payload in rows
    )
    files = list(archive_dir.glob("*.warc.gz"))
    assert len(files) > 2
    for remaining in (file.read_bytes() for file in files):
        while remaining:
            decompressor = zlib.decompressobj(31)
            assert [
                record.fault
                for record in parse_records([decompressor.decompress(remaining)])
            ] == [None]
            assert decompressor.eof
            remaining = decompressor.unused_data


def test_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    duplicate_html = "<p>café</p>"
    large_html = "x" * (1 << 24)
    rows = [(page_id, f"u{page_id}", duplicate_html) for page_id in range(200)]
    rows += [
        (None, None, duplicate_html),
        (7, "u7", duplicate_html),
        (300, "a", None),
        (301, "", ""),
    ]
    rows += [
        (302, "b", "ab"),
        (303, "c", "ab"),
        *[(400, "twice", "y" * 900)] * 2,
        (500, "long", large_html),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")
    )

    def write_and_catalogue(name: str, pages, layout: ArchiveLayout) -> Counter:
        write_archives(pages, str(tmp_path / name), layout)
        catalogue_df = catalogue(spark, str(tmp_path / name))
        return count_values(
            catalogue_df,
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
        )

    def build_expected(rows: list[tuple], max_id_by_html: dict) -> Counter:
        payloads = [
            (page_id, (html or "").encode(), max_id_by_html.get(html or "", page_id))
            for page_id, _, html in rows
        ]
        return Counter(
            (
                page_id,
                len(payload),
                sha1(payload),
                *(
                    ("response", None)
                    if page_id == original_id
                    else ("revisit", original_id)
                ),
            )
            for page_id, payload, original_id in payloads
        )

    segmented = write_and_catalogue(
        "segmented",
        pages.filter("NOT page_id <=> 500"),
        ArchiveLayout(segment_bytes=100),
    )
    assert segmented == build_expected(
        rows[:-1], {duplicate_html: 199, "": 301, "ab": 303}
    )
    unsegmented = write_and_catalogue(
        "whole", pages, ArchiveLayout(segment_bytes=1 << 25, min_revisit_bytes=3)
    )
    assert unsegmented == build_expected(rows, {duplicate_html: 199})


def test_reassembles_segments_across_files_and_reports_errors(spark, tmp_path):
    valid, missing_middle, missing_last, missing_first, conflicting = map(
        segments, ("sound", "gap", "open", "headless", "disputed")
    )
    gzip_records = [
        valid[2],
        missing_middle[0],
        missing_middle[2],
        *missing_last[:2],
        *missing_first[1:],
        *segments("short", len(CHUNKED_RESPONSE) + 1),
        *conflicting,
    ]
    uncompressed_records = [
        valid[1],
        valid[0],
        valid[1],
        conflicting[1].replace(b"note", b"nope"),
        b"stray\r\nlines\r\n",
        make_warc_record(
            HTTP_HEADERS + b"9\r\nhello\r\n", Type="response", Record_ID="framing"
        ),
        make_warc_record(
            CHUNKED_RESPONSE,
            Type="response",
            Record_ID="altered",
            Payload_Digest=f"sha1:{sha1(b'other')}",
        ),
        make_warc_record(
            b"HTTP/1.1 200 OK\r\n\r\nplain", Type="response", Record_ID="unframed"
        ),
        make_warc_record(
            HTTP_HEADERS, Type="revisit", Record_ID="orphan", Refers_To="gap"
        ),
        make_warc_record(CHUNKED_RESPONSE, Type="response", Record_ID="cut")[:-20],
    ]
    (tmp_path / "one.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    (tmp_path / "two.warc").write_bytes(b"".join(uncompressed_records))

    records = read_archives(spark, str(tmp_path))
    assert {row.record_id: (row.status, row.payload) for row in records.collect()} == {
        "sound": ("ok", b"hello, archives"),
        "unframed": ("ok", b"plain"),
        "orphan": ("ok", None),
        "gap": ("missing_segment", None),
        "open": ("missing_segment", None),
        "headless2": ("missing_segment", None),
        "short": ("length_mismatch", None),
        "disputed": ("conflicting_segments", None),
        "framing": ("bad_chunking", None),
        "altered": ("digest_mismatch", None),
        "cut": ("truncated", None),
        None: ("malformed", None),
    }
    assert (
        count_values(catalogue(spark, str(tmp_path)), "record_id", "status")[
            "orphan", "missing_original"
        ]
        == 1
    )


def test_truncated_gzip_file_is_reported_and_keeps_earlier_records(spark, tmp_path):
    bodies = [
        b"HTTP/1.1 200 OK\r\n\r\n" + random.Random(seed).randbytes(500)
        for seed in range(3)
    ]
    members = [
        gzip.compress(make_warc_record(body, Type="response", Record_ID=i))
        for i, body in enumerate(bodies)
    ]
    archive = b"".join(members)
    last_member_offset = len(members[0] + members[1])
    end_offsets = {
        "sound": None,
        "start": 5,
        "header": last_member_offset + 30,
        "block": last_member_offset + 450,
        "checksum": -3,
    }
    for name, end in end_offsets.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(archive[:end])
    (tmp_path / "junk.warc.gz").write_bytes(b"not compressed at all")

    valid_counts = {"sound": 3, "header": 2, "block": 2, "checksum": 3}
    expected = {(name, "ok"): count for name, count in valid_counts.items()}
    expected |= {(name, "truncated"): 1 for name in [*end_offsets, "junk"][1:]}
    for read in (read_archives, catalogue):
        actual = read(spark, str(tmp_path)).selectExpr(
            "regexp_extract(file, '([a-z]+).warc.gz')", "status"
        )
        assert count_values(actual) == expected


def test_uncompressed_file_is_read_in_order_with_small_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "997")
    payloads = [
        bytes(random.Random(i).choices(b"\r\nx\xff", k=40 * i)) for i in range(40)
    ]
    serialised = (
        serialise_record({"WARC-Type": "resource", "WARC-Page-ID": n}, payload)
        for n, payload in enumerate(payloads)
    )
    (tmp_path / "large.warc").write_bytes(b"".join(serialised))
    actual = count_values(
        read_archives(session, str(tmp_path)), "page_id", "payload", "status"
    )
    assert actual == Counter(
        (page_id, payload, "ok") for page_id, payload in enumerate(payloads)
    )


@given(st.binary(), st.integers(1, 20))
def test_chunked_encoding_and_record_serialisation_round_trip(payload, size):
    assert decode_chunked(encode_chunked(payload, size)) == payload
    serialised = serialise_record({"WARC-Type": "resource"}, payload) * 2
    chunks = [
        serialised[start : start + size] for start in range(0, len(serialised), size)
    ]
    assert [(record.block, record.fault) for record in parse_records(chunks)] == [
        (payload, None)
    ] * 2


@pytest.mark.parametrize(
    "body", [b"", b"x\r\n", b"3\r\nabc\r\n", b"3\r\nabcd\r\n0\r\n\r\n", b"-1\r\n\r\n"]
)
def test_decode_chunked_returns_none_for_malformed_body(body):
    assert decode_chunked(body) is None
