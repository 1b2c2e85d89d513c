"""Read WARC archives and reassemble segmented records, including those that span files.

Unsegmented records are decoded in the task that reads them. Only segments are shuffled: they are grouped by
origin record id, sorted by segment number, and streamed through sequence and total length validation.
"""

from collections.abc import Collection, Iterable, Iterator
from functools import partial
from itertools import groupby, repeat
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hoofprint.functions.sql import columns, aliased_columns
from hoofprint.llm.batches import (
    SLICE_SIZE,
    SMALL_BATCH_CONF,
    arrow_schema,
    slice_batches,
)
from hoofprint.llm.warc_records import Record, digest, parse_records, extract_payload
from hoofprint.operators.skew import salted_join
from hoofprint.scratch import materialize
from hoofprint.session import defaults

RECORD_SCHEMA = """
    record_id string, record_type string, page_id bigint, url string, date string, refers_to_record string,
    fields map<string, string>, http_head string, payload binary, payload_bytes bigint, payload_digest string,
    segments int, status string, file string"""
CONTENT_COLUMNS = ("fields", "http_head", "payload")
# A scan emits decoded records (`status` set), raw segments (`origin` set) and a marker row for each file it opened.
_SCAN_SCHEMA = (
    f"{RECORD_SCHEMA}, origin string, number bigint, block binary, fault string"
)
_COMPRESSED, _PLAIN = "*.warc.gz", "*.warc"

# Spark can only stream a file as lines. Splitting in the middle of a blank line keeps lines no longer than a record.
# Spark also drops the partial last line of a corrupt gzip stream, so such a file is never mistaken for a complete one.
_LINE_END = "\n\r"
# Estimated per-row overhead, excluding the block or payload.
_ROW_BYTES = 1024


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """Read each `file` as ordered byte chunks within one partition, with the `_LINE_END` delimiters removed."""
    read_lines = partial(
        spark.read.load, path, "text", lineSep=_LINE_END, recursiveFileLookup=True
    )
    chunk_columns = aliased_columns(file="_metadata.file_path", piece="binary(value)")
    compressed_df = read_lines(
        pathGlobFilter=_COMPRESSED, ignoreCorruptFiles=True
    ).select(*chunk_columns)
    # Spark splits an uncompressed file across tasks. Restore the chunk order with a sort, which can spill to disk.
    uncompressed_df = (
        read_lines(pathGlobFilter=_PLAIN, ignoreCorruptFiles=False)
        .select(
            *chunk_columns,
            *aliased_columns(
                split="_metadata.file_block_start",
                place="monotonically_increasing_id()",
            ),
        )
        .repartition("file")
        .sortWithinPartitions("file", "split", "place")
    )
    return compressed_df.union(uncompressed_df.select("file", "piece"))


def _find_unreadable_files(path: str, scanned_df: DataFrame) -> DataFrame:
    """Return a `truncated` record for each non-empty compressed file from which no line could be read."""
    files_df = scanned_df.sparkSession.read.load(
        path, "binaryFile", pathGlobFilter=_COMPRESSED, recursiveFileLookup=True
    )
    non_empty_df = files_df.filter("length > 0").select(
        *aliased_columns(file="_metadata.file_path", segments="1", status="'truncated'")
    )
    return non_empty_df.join(
        scanned_df.filter("status IS NULL AND origin IS NULL").select("file"),
        "file",
        "left_anti",
    )


def _iter_rows(batches: Iterable[pa.RecordBatch], large_column: str) -> Iterator[tuple]:
    for batch in slice_batches(batches, large_column):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += (
            len(row.get("payload") or row.get("block") or b"") + _ROW_BYTES
        )
        if buffered_bytes >= SLICE_SIZE:
            yield pa.RecordBatch.from_pylist(buffered_rows, schema)
            buffered_rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffered_rows, schema)


def _get_origin_id(record: Record) -> str | None:
    """Return the record id of the first segment, or None if the record is not segmented."""
    if "warc-segment-number" in record.fields:
        return record.fields.get("warc-segment-origin-id") or record.fields.get(
            "warc-record-id"
        )
    return None


def _iter_file_records(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[Record]]]:
    """Yield each file in the partition with an iterator over its raw records."""
    for file, rows in groupby(_iter_rows(batches, "piece"), itemgetter(0)):
        chunks = (
            _LINE_END.encode() + chunk if index else chunk
            for index, (_, chunk) in enumerate(rows)
        )
        yield file, parse_records(chunks)


def _validate_record(record: Record) -> Record:
    if not record.fault and record.contradicts(
        "warc-block-digest", digest(record.block)
    ):
        return record._replace(fault="digest_mismatch")
    return record


def _decode_record(record: Record, file: str, segment_count: int = 1) -> dict:
    fields, error = record.fields, record.fault
    http_header, payload = (None, None) if error else extract_payload(record)
    if payload is None:
        error = error or "bad_chunking"
    elif fields.get("warc-type") == "revisit":
        payload = None
    payload_digest = None if payload is None else digest(payload)
    if payload_digest and record.contradicts("warc-payload-digest", payload_digest):
        payload = None
        payload_digest = None
        error = "digest_mismatch"
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": record.number("warc-page-id"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to_record": fields.get("warc-refers-to"),
        "fields": fields,
        "http_head": http_header,
        "payload": payload,
        "payload_bytes": None if payload is None else len(payload),
        "payload_digest": payload_digest,
        "segments": segment_count,
        "status": error or "ok",
        "file": file,
    }


def _reassemble_segments(segments: Iterable[tuple]) -> Iterator[dict]:
    """Reassemble a record and emit it once per copy of its first segment, or once if that segment is missing.

    The input must be sorted by segment number, with valid copies first.
    """
    segments_by_number: dict[int, Record] = {}
    copy_count, error, first_file = 0, None, None
    for _, segment_number, fields, block, segment_error, file in segments:
        copy_count += segment_number == 1
        first_file = first_file or file
        if segment_number not in segments_by_number:
            segments_by_number[segment_number] = Record(dict(fields), block)
            error = error or segment_error
        elif not segment_error and block != segments_by_number[segment_number].block:
            error = error or "conflicting_segments"

    records = list(segments_by_number.values())
    block = b"".join(record.block for record in records)
    total_length = records[-1].number("warc-segment-total-length")
    if total_length is None or list(segments_by_number) != list(
        range(1, len(segments_by_number) + 1)
    ):
        error = error or "missing_segment"
    elif total_length != len(block):
        error = error or "length_mismatch"
    return repeat(
        _decode_record(
            Record(records[0].fields, block, error), first_file, len(segments_by_number)
        ),
        max(copy_count, 1),
    )


def _scan_partition(
    wanted: Collection[str], schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scan a partition for the `wanted` outputs: raw `segments`, `whole` (unsegmented) records and their `contents`."""
    null_overrides = {} if "contents" in wanted else dict.fromkeys(CONTENT_COLUMNS)

    def generate_rows() -> Iterator[dict]:
        for file, records in _iter_file_records(batches):
            yield {"file": file}
            for record in records:
                origin_id = _get_origin_id(record)
                if origin_id and "segments" in wanted:
                    segment_number = record.number("warc-segment-number")
                    yield {
                        "origin": origin_id,
                        "number": segment_number,
                        "file": file,
                        **_validate_record(record)._asdict(),
                    }
                elif not origin_id and "whole" in wanted:
                    yield _decode_record(
                        _validate_record(record), file
                    ) | null_overrides

    return _to_batches(generate_rows(), schema)


def _scan_archives(spark: SparkSession, path: str, *wanted: str) -> DataFrame:
    return _pieces(spark, path).mapInArrow(
        partial(_scan_partition, wanted, arrow_schema(_SCAN_SCHEMA)), _SCAN_SCHEMA
    )


def _reassemble_partition(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    origin_groups = groupby(_iter_rows(batches, "block"), itemgetter(0))
    return _to_batches(
        (
            record
            for _, segments in origin_groups
            for record in _reassemble_segments(segments)
        ),
        schema,
    )


def _combine_records(path: str, whole: DataFrame, segments_df: DataFrame) -> DataFrame:
    """Union the unsegmented records in `whole`, the reassembled records and a row for each unreadable file.

    `segments_df` is read twice, so it should be materialized.
    """
    reassembled_df = (
        segments_df.filter("origin IS NOT NULL")
        .select("origin", "number", "fields", "block", "fault", "file")
        .repartition("origin")
        .sortWithinPartitions("origin", "number", "fault", "file")
        .mapInArrow(
            partial(_reassemble_partition, arrow_schema(RECORD_SCHEMA)), RECORD_SCHEMA
        )
    )
    records_df = (
        whole.filter("status IS NOT NULL")
        .select(*reassembled_df.columns)
        .union(reassembled_df)
    )
    return records_df.unionByName(
        _find_unreadable_files(path, segments_df), allowMissingColumns=True
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the `*.warc.gz` and `*.warc` files under `path` into one `RECORD_SCHEMA` row per record.

    Continuations are merged into their origin record. Chunked encoding is removed from `payload` before
    `payload_digest` is computed; both are null for revisits. Duplicate records are preserved, and the result is
    empty if there are no files. A corrupt record has a null payload and one of these as its `status` instead of
    `ok`: `malformed`, `truncated`, `missing_segment`, `conflicting_segments`, `length_mismatch`, `bad_chunking`,
    `digest_mismatch`.

    A truncated file or corrupt gzip stream yields the records before the failure, plus one `truncated` record.
    Files are streamed, so only a single payload has to fit in memory. They are scanned twice, which is cheaper
    than shuffling the payloads.
    """
    return _combine_records(
        path,
        _scan_archives(spark, path, "whole", "contents"),
        materialize(_scan_archives(spark, path, "segments")),
    )


def catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Return the rows of `read_archives` without `CONTENT_COLUMNS`, decoding and validating them in a single scan.

    A revisit inherits `payload_bytes` and `payload_digest` from the record it references, whose page id becomes
    `refers_to`. If no valid record has the referenced id, the revisit's status is `missing_original`.
    """
    with defaults(spark, SMALL_BATCH_CONF):
        scanned_df = materialize(_scan_archives(spark, path, "whole", "segments"))
        metadata_df = materialize(
            _combine_records(path, scanned_df, scanned_df).drop(*CONTENT_COLUMNS)
        )
    originals_df = (
        metadata_df.filter("payload_digest IS NOT NULL")
        .groupBy(*aliased_columns(refers_to_record="record_id"))
        .agg(
            *aliased_columns(
                original="max(struct(page_id, payload_bytes, payload_digest))"
            )
        )
    )
    is_revisit = "record_type <=> 'revisit' AND status = 'ok'"
    revisits_df = salted_join(
        metadata_df.filter(is_revisit),
        originals_df,
        ["refers_to_record"],
        ["record_id"],
        "left",
    )
    resolved_df = revisits_df.withColumns(
        columns(
            payload_bytes="original.payload_bytes",
            payload_digest="original.payload_digest",
            refers_to="original.page_id",
            status="if(original IS NULL, 'missing_original', status)",
        )
    )
    return metadata_df.filter(f"NOT ({is_revisit})").unionByName(
        resolved_df.drop("original"), allowMissingColumns=True
    )
