"""Read CSV files whose columns and column order vary from file to file.

Spark's CSV source matches columns by position and assumes one header for all files. This module reads the files
without a header, in a single pass, and then joins each record to the header of its source file.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hoofprint.functions.sql import (
    Expr,
    columns,
    transform_array,
    literals,
    aliased_columns,
    to_ddl,
)
from hoofprint.functions.text import replace, trim
from hoofprint.operators.rows import broadcast_if_small
from hoofprint.scratch import materialize, materialize_with_metrics
from hoofprint.session import defaults
from hoofprint.sinks.csv_files import CSV_OPTIONS, FILE_OPEN_COST_CONFIG
from hoofprint.sources.listings import build_file_filter

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Extra columns read to detect overflow. If any is non-empty, the files are read again with a wider schema.
SPARE_COLUMNS = 8
# Cells expand to many times their on-disk size when read, so write small files to keep downstream partitions small.
SMALL_FILE_CONFIG = {"spark.sql.files.maxRecordsPerFile": "100000"}


def _materialize_cells(
    paths: Sequence[str], files: DataFrame, num_columns: int
) -> DataFrame:
    cell_cols = [f"c{index}" for index in range(num_columns + SPARE_COLUMNS)]
    # With a column left unread, the parser pads short records instead of raising an error for each.
    schema = to_ddl(dict.fromkeys([*cell_cols, "unread"], "string"))
    options = CSV_OPTIONS | {
        "header": False,
        "multiLine": True,
        "recursiveFileLookup": True,
    }
    metadata_cols = aliased_columns(
        path="_metadata.file_path", position="monotonically_increasing_id()"
    )
    rows = (
        files.sparkSession.read.csv(list(paths), schema, **options)
        .filter(build_file_filter(files))
        .select(
            *metadata_cols, *aliased_columns(cells=f"array({', '.join(cell_cols)})")
        )
        .filter(f"exists(cells, cell -> {trim('cell')} != '')")
    )
    overflow_expr = f"array_join(slice(cells, {num_columns + 1}, {SPARE_COLUMNS}), '')"
    with defaults(files.sparkSession, FILE_OPEN_COST_CONFIG | SMALL_FILE_CONFIG):
        materialized_df, metrics = materialize_with_metrics(
            materialize, rows, wider=f"count_if({overflow_expr} != '')"
        )
    return (
        _materialize_cells(paths, files, 4 * num_columns)
        if metrics["wider"]
        else materialized_df
    )


def _get_header_rows(rows: DataFrame) -> DataFrame:
    """Return the first row of each file. Joins on position, since aggregating the cells would sort them all."""
    positions_df = (
        rows.groupBy("path")
        .agg(*aliased_columns(position="min(position)"))
        .select("position")
    )
    positions_df, metrics = materialize_with_metrics(
        materialize, positions_df, files="count(*)"
    )
    return rows.join(
        broadcast_if_small(positions_df, metrics["files"]), "position", "left_semi"
    )


def read_by_header(
    paths: Sequence[str], files: DataFrame, names: Sequence[str], num_columns: int
) -> DataFrame:
    """Read the listed `files` under `paths`, plain or compressed, and attach the listing's columns to each record.

    Each record has its `record_no` in the file, its `cells` (null where empty) and the file's lowercased `header`.
    `places` holds the header index of each of `names` (-1 if absent), and `other_places` those of all other columns.

    Blank lines are skipped. Quoted cells may contain line breaks, so each file is read by a single task. Files are
    expected to have at most `num_columns` columns; a wider file triggers another pass, so no columns are lost.
    """
    rows = _materialize_cells(paths, files, num_columns)
    names_array = f"array({literals(names)})"
    header_expr = transform_array(
        "cells", trim(replace("lower(nvl(item, ''))", BYTE_ORDER_MARK))
    )
    header_length = (
        "array_max(transform(header, (name, at) -> if(name = '', 0, at + 1)))"
    )
    index_expr = "int(array_position(header, item)) - 1"
    extra_names = f"array_except(array_remove(header, ''), {names_array})"
    headers_df = (
        _get_header_rows(rows)
        .hint("rebalance")
        .select("path", *aliased_columns(header=header_expr, top="position"))
        .withColumns(columns(header=f"slice(header, 1, {header_length})"))
        .withColumns(
            columns(
                places=transform_array(names_array, index_expr),
                other_places=transform_array(extra_names, index_expr),
            )
        )
    )
    # Catalyst may evaluate a caller's predicate on a header row before filtering it out, so null out that row's cells.
    record_cols = aliased_columns(
        record_no="position - top", cells="if(position = top, NULL, cells)"
    )
    records_df = rows.join(materialize(headers_df.join(files, "path")), "path").filter(
        "position != top"
    )
    return records_df.select(
        *files.columns, "header", "places", "other_places", *record_cols
    )


def cells_by_name(names: Sequence[str]) -> dict[str, Expr]:
    """Map the `names` passed to `read_by_header` to cell expressions, null for empty cells and missing columns."""
    return {name: f"get(cells, places[{index}])" for index, name in enumerate(names)}
