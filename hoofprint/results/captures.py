"""Incrementally load landed result pages as captures, so the archive and its reports include new results."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hoofprint.functions.sql import columns, aliased_columns
from hoofprint.results.pages import (
    HEADER_RULES,
    RUNNER_RULES,
    select_current_pages,
    add_header_cells,
    extract_runner_cells,
    validate_fetches,
)
from hoofprint.scratch import materialize
from hoofprint.sources.fetch_index import read_fetches
from hoofprint.sources.fetches import RESULT_URL, filter_successful
from hoofprint.sources.tables import ARCHIVE_TABLES, SCHEMAS, Tables


def find_new_captures(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return the rows to append to `race_headers` and `runner_lines`.

    A current page becomes a capture if it was fetched after its race's watermark (the latest archived `landed_at`),
    which makes the load idempotent. New capture IDs are above the archive's maximum and follow fetch order.
    Pages are read only for races with a fetch after the watermark.
    """
    archived_headers = tables["race_headers"]
    result_pages = tables["result_pages"]
    max_capture_id = archived_headers.selectExpr("nvl(max(capture_id), 0)").first()[0]
    watermarks = archived_headers.groupBy("race_id").agg(
        *aliased_columns(archived_at="max(landed_at)")
    )

    def filter_unarchived(fetches: DataFrame) -> DataFrame:
        return fetches.join(watermarks, "race_id", "left").filter(
            "archived_at IS NULL OR fetched_at > archived_at"
        )

    latest_fetch_times = (
        filter_successful(result_pages, RESULT_URL)
        .groupBy("race_id")
        .agg(*aliased_columns(fetched_at="max(fetched_at)"))
    )
    race_ids = filter_unarchived(latest_fetch_times).select("race_id")
    fetches = validate_fetches(
        read_fetches(tables, "result_pages", race_ids),
        HEADER_RULES | RUNNER_RULES,
        race_ids,
    )
    capture_columns = columns(
        capture_id=f"{max_capture_id}L + 1 + fetch_id", landed_at="fetched_at"
    )
    pages = materialize(
        filter_unarchived(select_current_pages(fetches)).withColumns(capture_columns)
    )
    return (
        add_header_cells(pages).to(StructType.fromDDL(SCHEMAS["race_headers"])),
        extract_runner_cells(pages).to(StructType.fromDDL(SCHEMAS["runner_lines"])),
    )


def write_captures(captures: tuple[DataFrame, DataFrame], output_dir: str) -> None:
    for table_name, df in zip(ARCHIVE_TABLES, captures):
        df.write.parquet(f"{output_dir}/{table_name}.parquet")


def archive_new_pages(tables: Tables) -> int:
    """Atomically append the output of `find_new_captures` to both archive tables and return the capture count."""
    captures = find_new_captures(tables)
    if capture_count := captures[0].count():
        with tables.added_captures().publishing() as staging_dir:
            write_captures(captures, staging_dir)
        for table_name in ARCHIVE_TABLES:
            tables.reopened(table_name)
    return capture_count
