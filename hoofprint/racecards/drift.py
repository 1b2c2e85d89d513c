"""Detect schema drift by profiling the fields and JSON types in the racecard feeds.

The jobs read feeds with fixed schemas, so they miss new fields and changes in number format. This module reports both.
"""

import json
from collections import Counter
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hoofprint.functions.sql import columns, literal, aliased_columns
from hoofprint.operators.extraction import extract
from hoofprint.racecards.profiles import STATE_SCRIPT, STATE_TEXT
from hoofprint.racecards.races import PAGE_SCRIPT
from hoofprint.sources.tables import Tables

# Maps each feed's table to the script that embeds its JSON (HTML pages only) and an expression for the JSON text.
FEEDS = {
    "meeting_feeds": (None, "body"),
    "card_pages": (PAGE_SCRIPT, "script"),
    "card_runners": (None, "body"),
    "card_stats": (None, "body"),
    "horse_profiles": (STATE_SCRIPT, STATE_TEXT),
}
# Objects with these names are maps keyed by ID or date, so their keys are not field names.
KEYED_OBJECTS = ("runners", "byDate", "byRaceId")
JSON_TYPES = {
    dict: "object",
    list: "list",
    str: "text",
    bool: "boolean",
    int: "integer",
    float: "decimal",
}

_COUNTS_TYPE = pa.list_(
    pa.struct(
        {"path": pa.string(), "json_type": pa.string(), "occurrences": pa.int64()}
    )
)


def count_json_types(json_column: str) -> Column:
    """Count the occurrences of each path and type in a JSON string column. Duplicate keys use their last value.

    A null, malformed or too deeply nested document counts as one value of type `invalid` at '$'. This uses a
    Python UDF because Spark's variant type does not distinguish 126.0 from 126.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON.")

    def count_document_types(text: str | None) -> list[tuple[str, str, int]]:
        try:
            stack = [
                (
                    "$",
                    None,
                    json.loads(
                        text or "",
                        parse_int=lambda digits: 0,
                        parse_constant=reject_constant,
                    ),
                )
            ]
        except (ValueError, RecursionError):
            return [("$", "invalid", 1)]
        type_counts = Counter()
        while stack:
            path, name, value = stack.pop()
            type_counts[path, JSON_TYPES.get(type(value), "null")] += 1
            if isinstance(value, list):
                stack += ((f"{path}[]", None, item) for item in value)
            elif isinstance(value, dict):
                for key, child in value.items():
                    segment = (
                        "*"
                        if name in KEYED_OBJECTS
                        else key.encode(errors="replace").decode()
                    )
                    stack.append((f"{path}.{segment}", key, child))
        return [
            (*path_and_type, occurrences)
            for path_and_type, occurrences in type_counts.items()
        ]

    @F.arrow_udf(from_arrow_type(_COUNTS_TYPE))
    def count_types_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (count_document_types(text.as_py()) for text in texts),
            _COUNTS_TYPE,
            size=len(texts),
        )

    return count_types_udf(json_column)


def feed_documents(tables: Tables) -> DataFrame:
    """Return `source`, `fetch_id` and JSON `document` for all successful fetches of any URL, including superseded ones."""

    def read_documents(source: str) -> DataFrame:
        script_rule, json_expr = FEEDS[source]
        fetches = tables[source].where("http_status = 200").select("fetch_id", "body")
        if script_rule:
            fetches = extract(fetches, "body", "script", script_rule)
        return fetches.select(
            *aliased_columns(
                source=literal(source), fetch_id="fetch_id", document=json_expr
            )
        )

    return reduce(DataFrame.union, map(read_documents, FEEDS))


def profile_field_types(documents: DataFrame) -> DataFrame:
    """Return one row per source, path and type, with occurrence counts and the first and last fetch IDs.

    A type is `unusual` if another type is more frequent at the same path. Nulls are excluded from this comparison.
    """
    max_occurrences = (
        "max(if(json_type = 'null', 0, occurrences)) OVER (PARTITION BY source, path)"
    )
    return (
        documents.select(
            "source", "fetch_id", count_json_types("document").alias("counts")
        )
        .selectExpr("source", "fetch_id", "inline_outer(counts)")
        .groupBy("source", "path", "json_type")
        .agg(
            *aliased_columns(occurrences="sum(occurrences)", fetches="count(*)"),
            *aliased_columns(
                first_fetch_id="min(fetch_id)", last_fetch_id="max(fetch_id)"
            ),
        )
        .withColumns(
            columns(unusual=f"json_type != 'null' AND occurrences < {max_occurrences}")
        )
    )
