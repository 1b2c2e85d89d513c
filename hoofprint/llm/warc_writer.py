"""Write web pages as WARC archives, deduplicating payloads with revisit records and segmenting large records."""

import gzip
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame

from hoofprint.files import HadoopFileSystem, publishing
from hoofprint.functions.sql import columns, aliased_columns
from hoofprint.llm.batches import SMALL_BATCH_CONF, slice_batches
from hoofprint.llm.warc_records import encode_chunked, serialise_record
from hoofprint.operators.skew import find_hot_keys, salted_join
from hoofprint.scratch import materialize, materialize_with_metrics
from hoofprint.session import defaults

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_UNSAFE_IN_FIELD = re.compile(r"[\x00-\x20\x7f]")


@dataclass(frozen=True)
class ArchiveLayout:
    """Archive size and compression settings. Blocks over `segment_bytes` are split into continuation records, and
    HTTP bodies are encoded in chunks of `chunk_bytes`. Payloads under `min_revisit_bytes` are not deduplicated.
    """

    segment_bytes: int = 1 << 24
    chunk_bytes: int = 1 << 13
    min_revisit_bytes: int = 0
    records_per_file: int = 100_000
    gzip_level: int = 3

    def __post_init__(self):
        if min(self.segment_bytes, self.chunk_bytes, self.records_per_file) < 1:
            raise ValueError(f"Sizes must be positive: {self}")


def _make_record_urn(record_key: str, segment_number: int = 1) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_key}/{segment_number}').urn}>"


def _escape_uri(url: str | None) -> str | None:
    return url and _UNSAFE_IN_FIELD.sub(lambda match: quote(match[0]), url)


def _build_page_records(
    page: dict, date: str, layout: ArchiveLayout
) -> Iterator[bytes]:
    """Yield a page's revisit record, or its response record followed by any continuation records."""
    common_fields = {"WARC-Date": date, "WARC-Target-URI": _escape_uri(page["url"])}
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_urn(page["name"]),
        **common_fields,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original := page["original"]:
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_urn(original["name"]),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
        yield serialise_record(fields | revisit_fields, HTTP_HEAD)
        return

    block = HTTP_HEAD + encode_chunked(page["payload"], layout.chunk_bytes)
    offsets = range(0, len(block), layout.segment_bytes)
    yield serialise_record(
        fields | {"WARC-Segment-Number": 1 if len(offsets) > 1 else None},
        block[: layout.segment_bytes],
    )
    for segment_number, offset in enumerate(offsets[1:], 2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _make_record_urn(page["name"], segment_number),
            **common_fields,
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(offsets) else None
            ),
        }
        yield serialise_record(
            continuation_fields, block[offset : offset + layout.segment_bytes]
        )


def _gzip_line(record: bytes, level: int) -> bytes:
    """Compress a record as one gzip member, dropping the final zero byte that the writer's line separator restores.

    A member ends with the most significant byte of its uncompressed size, which is zero below 16 MiB. If that
    byte is nonzero, an empty member is appended so that the output still ends in zero.
    """
    member = gzip.compress(record, level, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _serialise_partition(
    date: str, layout: ArchiveLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "payload"):
        records = (
            record
            for page in batch.to_pylist()
            for record in _build_page_records(page, date, layout)
        )
        lines = pa.array(
            [_gzip_line(record, layout.gzip_level) for record in records], pa.binary()
        )
        yield pa.record_batch([lines], names=["line"])


def _hex_to_base32(hex_expr: str) -> str:
    """Build a SQL expression that converts 40 hex digits to RFC 4648 Base32, ten digits at a time."""
    groups = ", ".join(
        f"lpad(conv(substr({hex_expr}, {start}, 10), 16, 32), 8, '0')"
        for start in range(1, 41, 10)
    )
    return f"translate(concat({groups}), '0123456789ABCDEFGHIJKLMNOPQRSTUV', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567')"


def _deduplicate_payloads(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return response rows with their `payload` and revisit rows with a reference to their `original`.

    Duplicates are detected by digest, with the payload column dropped to keep the rows small.
    """
    hashed_df = (
        pages_df.select(
            *aliased_columns(
                page_id="bigint(page_id)",
                url="make_valid_utf8(string(url))",
                payload="binary(nvl(string(html), ''))",
            )
        )
        .withColumns(columns(digest="sha1(payload)"))
        .withColumns(columns(digest=_hex_to_base32("digest")))
        .withColumns(columns(name="md5(to_json(struct(page_id, url, digest)))"))
    )
    metadata_df = materialize(
        hashed_df.filter(f"length(payload) >= {min_revisit_bytes}").drop("payload")
    )
    digest_counts_df = metadata_df.groupBy("digest").agg(
        *aliased_columns(count="count(*)", original="max(struct(page_id, name, url))")
    )
    duplicate_digests_df, metrics = materialize_with_metrics(
        materialize, digest_counts_df.filter("count > 1"), total="sum(count)"
    )
    hot_keys = find_hot_keys(duplicate_digests_df, ["digest"], metrics["total"])
    duplicates_df = salted_join(
        metadata_df,
        duplicate_digests_df.drop("count"),
        ["digest"],
        ["name"],
        hot=hot_keys,
    )
    revisits_df = materialize(duplicates_df.filter("NOT page_id <=> original.page_id"))
    return hashed_df.join(revisits_df, "name", "left_anti").unionByName(
        revisits_df, allowMissingColumns=True
    )


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> None:
    """Write a record per row of `page_id`, `url` and `html` (text or bytes) to `*.warc.gz` files in a new directory.

    Among pages with identical payloads, those with the highest id are written as responses and the rest as revisits
    of one of them; null ids sort lowest. A null `html` becomes an empty payload, and a null id or URL is omitted
    from the header. Spaces and control characters in URLs are percent-encoded. Duplicate rows produce identical
    records, extra columns are ignored, and empty input produces an empty directory.

    Files are committed by Spark's own writer, so task retries leave no duplicates. The directory is published only
    once it is complete.
    """
    spark = pages_df.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    fs = HadoopFileSystem(spark, output_dir)
    with publishing(spark, output_dir) as staging_dir, defaults(
        spark, SMALL_BATCH_CONF
    ):
        lines_df = _deduplicate_payloads(pages_df, layout.min_revisit_bytes).mapInArrow(
            partial(_serialise_partition, date, layout), "line binary"
        )
        parts_dir = f"{staging_dir}-parts"
        writer = lines_df.selectExpr("string(line)").write.option(
            "maxRecordsPerFile", layout.records_per_file
        )
        writer.text(parts_dir, compression="none", lineSep="\0")
        fs.make_folder(staging_dir)
        for index, part_file in enumerate(
            filter(fs.file_size, fs.glob(parts_dir, "part-*"))
        ):
            fs.rename(part_file, f"{staging_dir}/pages-{index:06d}.warc.gz")
