"""Predefined results requests and queries on the landed pages of a data directory."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from hoofprint.archive.captures import RUN_KEY, with_line_count
from hoofprint.exchange.records import PRICE_COLUMNS
from hoofprint.files import publishing
from hoofprint.functions.sql import columns, literal, aliased_columns
from hoofprint.operators.extraction import Rule, ExtractionSpec, apply_rules
from hoofprint.plans.queries import BACKFILL_YEARS, FIRST_DAY, LAST_DAY
from hoofprint.results import pages
from hoofprint.results.captures import find_new_captures, write_captures
from hoofprint.scratch import new_scratch_path
from hoofprint.session import run_concurrently
from hoofprint.sources.fetch_index import FetchIndex
from hoofprint.sources.tables import Tables

JUMPS_FIELDS = "race_id date horse_id horse course_id course pos type dist_y going wgt sp ovr_btn secs or ts".split()
CUTOFF_DATE = date(2024, 1, 1)
SEPARATE_SCOPES = (("region", "gb"), ("region", "ire"), ("course", "4403"))

PAGE_RUNNER_CELLS = """
    pos draw margin margin_total cloth horse_id horse country sp jockey_id jockey trainer_id trainer
    owner_id owner_slug silk_url age stones pounds headgear ofr rpr ts prize comment_text""".split()
PAGE_PEDIGREE_CELLS = (
    "colour_sex sire_id sire dam_id dam dam_country damsire_id damsire".split()
)

WEB_PAGE_RULES = {
    "title": Rule("title"),
    "lang": Rule("html", take="@lang"),
    "link": Rule("a", "href", take="@href", every=True),
    "ad": Rule("div", "class", contains="ad", every=True),
}


def _tables_fetched_before(tables: Tables, day: date) -> Tables:
    earlier_fetches = tables["result_pages"].filter(
        f"fetched_at < TIMESTAMP_NTZ '{day.isoformat()}'"
    )
    return Tables(tables.spark, tables.folder, result_pages=earlier_fetches)


def _load_current_pages(
    spark: SparkSession, data_dir: str, rules: Mapping[str, ExtractionSpec]
) -> DataFrame:
    return pages.select_current_pages(
        pages.validate_fetches(Tables(spark, data_dir)["result_pages"], rules)
    )


def result_page_triage(
    spark: SparkSession, data_dir: str, refetch_path: str | None = None
) -> DataFrame:
    """Classify every landed result fetch and write the URLs that need refetching to `refetch_path`."""
    classified_fetches = pages.classify_fetches(Tables(spark, data_dir)["result_pages"])
    pages.get_refetch_urls(classified_fetches).write.text(
        refetch_path or new_scratch_path(spark, "refetch")
    )
    return classified_fetches.select(
        "fetch_id", "course_id", "race_date", "race_id", "verdict"
    )


def page_header_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw header cells of each race's current page."""
    return pages.add_header_cells(
        _load_current_pages(spark, data_dir, pages.HEADER_RULES)
    ).select(
        "race_id",
        "fetch_id",
        "course_id",
        "race_date",
        "course",
        "race_time",
        *pages.HEADER_TEXT_RULES,
        "winning_time",
    )


def page_runner_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw cells of every runner on each race's current page."""
    return pages.extract_runner_cells(
        _load_current_pages(spark, data_dir, pages.RUNNER_RULES)
    ).select(*RUN_KEY, *PAGE_RUNNER_CELLS)


def page_pedigree_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the sire, dam and damsire from the links in each runner's pedigree cell."""
    return pages.extract_runner_cells(
        _load_current_pages(spark, data_dir, pages.RUNNER_RULES)
    ).select(*RUN_KEY, *PAGE_PEDIGREE_CELLS)


def page_column_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag current pages where a missing link or cell would misalign columns zipped by position."""
    return pages.check_column_alignment(Tables(spark, data_dir)["result_pages"])


def pages_into_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write unarchived landed pages to `output` as the two raw archive tables, and return the new captures.

    The data directory is not modified. Use `archive_new_pages` to append the same captures to it.
    """
    output = output or new_scratch_path(spark, "captures")
    with publishing(spark, output) as staging_dir:
        write_captures(find_new_captures(Tables(spark, data_dir)), staging_dir)
    output_tables = Tables(spark, output)
    captures = with_line_count(
        output_tables["race_headers"], output_tables["runner_lines"]
    )
    return captures.select(
        "capture_id", "race_id", "race_date", "course_id", "line_count"
    )


def web_page_rule_extraction(
    spark: SparkSession, data_dir: str, rules: Mapping[str, Rule] = WEB_PAGE_RULES
) -> DataFrame:
    """Apply extraction rules to a table of arbitrary web pages."""
    return apply_rules(
        Tables(spark, data_dir)["pages"].select("page_id", "html"), "html", rules
    )
