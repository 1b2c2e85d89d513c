"""Find and redact text spans detected by a scanner. None of these operations requires a shuffle."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoofprint.llm.batches import map_column
from hoofprint.llm.documents import text

SPANS_SCHEMA = "spans array<struct<kind: string, start: int, end: int, plain: boolean>>"


class Span(NamedTuple):
    """A span in code point offsets, with an exclusive end. A `plain` span matches its pattern without normalisation."""

    kind: str
    start: int
    end: int
    plain: bool = True


Scanner = Callable[[str], list[Span]]


def combine_spans(
    plain_spans: Iterable[Span], extra_spans: Iterable[Span], kinds: Sequence[str]
) -> list[Span]:
    """Return all plain spans plus extra spans not contained in another span, sorted by start, then `kinds` order."""
    combined, max_end = [], 0
    for span in sorted(
        [*plain_spans, *extra_spans],
        key=lambda span: (span.start, -span.end, not span.plain),
    ):
        if span.plain or span.end > max_end:
            combined.append(span)
        max_end = max(max_end, span.end)
    return sorted(
        combined, key=lambda span: (span.start, kinds.index(span.kind), span.end)
    )


def find_spans(docs: DataFrame, scanner: Scanner) -> DataFrame:
    """Return the `spans` of each document. The list is empty if the text is null or has no matches."""

    def scan_batch(texts: pa.Array) -> list[list[list[Span]]]:
        return [[scanner(content) for content in texts.to_pylist()]]

    return map_column(docs.select("doc_id", text()), "text", scan_batch, SPANS_SCHEMA)


def _redact_text(content: str, spans: Iterable[Span]) -> str:
    parts, position = [], 0
    for span in spans:
        if span.start >= position:
            parts += [content[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join(parts) + content[position:]


def redact(docs: DataFrame, scanner: Scanner) -> DataFrame:
    """Replace each detected span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are replaced by the first span's placeholder. Null text stays null.
    """

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        contents = (content.as_py() for content in texts)
        return pa.array(
            [
                content and _redact_text(content, scanner(content))
                for content in contents
            ],
            pa.string(),
        )

    return docs.withColumn(
        "text", redact_batch(F.expr("make_valid_utf8(string(text))"))
    )
