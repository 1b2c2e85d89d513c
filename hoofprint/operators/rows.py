"""Skew-tolerant helpers for deduplicating, numbering and joining rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoofprint.functions.sql import Expr, literals, aliased_columns, struct
from hoofprint.scratch import checkpoint, materialize, materialize_with_metrics

# Broadcast row limit. With an id and a few numeric columns per row, this stays below 100 MB.
BROADCAST_ROWS = 1_000_000
# Maximum number of rows in one window partition.
WINDOW_ROWS = 1 << 18


def _over(keys: Sequence[str], order_by: Sequence[Expr]) -> Expr:
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Expr]
) -> DataFrame:
    """Return the first row for each key. Spark also applies the limit before the shuffle, which avoids hot-key skew."""
    return (
        rows.selectExpr("*", f"row_number() {_over(keys, order_by)} AS _rank")
        .filter("_rank = 1")
        .drop("_rank")
    )


def latest(rows: DataFrame, keys: Sequence[str], order_by: Sequence[Expr]) -> DataFrame:
    """Return the row with the highest `order_by` values for each key."""
    return first_per_key(rows, keys, [f"{column} DESC" for column in order_by])


def with_pushdown_barrier(rows: DataFrame, **expressions: Expr) -> DataFrame:
    """Add expensive columns used in downstream filters or joins, blocking predicate pushdown on them.

    Catalyst pushes a filter below a projection by inlining the projection's expressions, which would
    reparse a string for every predicate on it. Generator output is not inlined this way.
    """
    return rows.selectExpr("*", f"inline(array({struct(**expressions)}))")


def number_rows(rows: DataFrame, name: str, order_by: Sequence[str]) -> DataFrame:
    """Assign global row numbers starting at 1. `order_by` must define a total order.

    row_number() would move all rows to a single partition. Instead, rows are range-partitioned and numbered
    within each partition, and only one summary row per partition is collected to the driver.
    """
    sorted_rows = checkpoint(
        rows.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _slot",
        )
    )
    offsets, cumulative_count = {}, 0
    for partition_id, row_count, max_row_id in sorted(
        sorted_rows.groupBy("_range").agg(F.count("*"), F.max("_slot")).collect()
    ):
        cumulative_count += row_count
        offsets[partition_id] = cumulative_count - max_row_id
    offset_literals = literals(
        offsets.get(partition_id, 0)
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return sorted_rows.select(
        *rows.columns,
        *aliased_columns(**{name: f"_slot + array({offset_literals})[_range]"}),
    )


def number_rows_per_key(
    rows: DataFrame, name: str, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Number the rows of each non-null key from 1. Keys too large for a window use range partitioning instead."""
    hot_keys, metrics = materialize_with_metrics(
        materialize,
        rows.groupBy(*keys).count().filter(f"count > {WINDOW_ROWS}"),
        keys="count(*)",
    )
    row_number_columns = aliased_columns(
        **{name: f"bigint(row_number() {_over(keys, order_by)})"}
    )
    if not metrics["keys"]:
        return rows.select("*", *row_number_columns)
    globally_numbered = number_rows(
        rows.join(hot_keys, list(keys), "left_semi"), "_overall", [*keys, *order_by]
    )
    key_offsets = materialize(
        globally_numbered.groupBy(*keys).agg(*aliased_columns(_start="min(_overall)"))
    )
    numbered_hot_rows = globally_numbered.join(key_offsets, list(keys)).select(
        *rows.columns, *aliased_columns(**{name: "_overall - _start + 1"})
    )
    return numbered_hot_rows.unionByName(
        rows.join(hot_keys, list(keys), "left_anti").select("*", *row_number_columns)
    )


def with_previous(
    rows: DataFrame, keys: Sequence[str], sequence_column: str, value: Expr
) -> DataFrame:
    """Add `previous`, the `value` of the key's preceding row ordered by `sequence_column`, a unique integer.

    `value` must be non-null. A plain lag() would process an entire key in one task. Instead, it runs within
    buckets of sequence numbers, and only the last value of each bucket is carried over to the next.
    """
    bucketed_rows = rows.selectExpr(
        "*", f"{sequence_column} div {WINDOW_ROWS} AS _stretch"
    )
    boundary_values = (
        bucketed_rows.groupBy(*keys, "_stretch")
        .agg(*aliased_columns(_last=f"max_by({value}, {sequence_column})"))
        .selectExpr(
            *keys, "_stretch", f"lag(_last) {_over(keys, ['_stretch'])} AS _handed_on"
        )
    )
    lag_in_bucket = f"lag({value}) {_over([*keys, '_stretch'], [sequence_column])}"
    return bucketed_rows.join(boundary_values, [*keys, "_stretch"]).selectExpr(
        *rows.columns, f"coalesce({lag_in_bucket}, _handed_on) AS previous"
    )


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle if `row_count` is at most `BROADCAST_ROWS`. Assumes narrow rows."""
    return F.broadcast(rows) if row_count <= BROADCAST_ROWS else rows


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint. Spark's file-based size estimates are far too low for parsed or exploded rows."""
    return rows.hint("merge")
