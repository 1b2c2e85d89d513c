"""Predefined queries on the requests, dictionaries and race listings of a data directory."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from hoofprint.archive.captures import (
    get_current_headers,
    find_void_captures,
    with_line_count,
)
from hoofprint.archive.races import with_type
from hoofprint.functions.sql import literal, aliased_columns
from hoofprint.scratch import new_scratch_path
from hoofprint.session import run_concurrently
from hoofprint.sources.fetch_index import INDEXED_TABLES, FetchIndex
from hoofprint.sources.tables import Tables

# Default backfill range: daily indexes go back to 2012, yearly indexes to 2010.
FIRST_DAY = date(2012, 1, 1)
LAST_DAY = date(2024, 12, 31)
BACKFILL_YEARS = range(2010, 2025)

SEARCH_TERMS = ("park", "CIRCUIT", "gb", "GB", "SÃO", "'s h", "(aw)")


def fetch_inventory(
    spark: SparkSession, data_dir: str, indexes: str | None = None
) -> DataFrame:
    """Refresh all fetch indexes and return a summary of the fetches for each race or horse."""
    tables = Tables(spark, data_dir, indexes or new_scratch_path(spark, "indexes"))
    fetch_indexes = [FetchIndex(tables, name) for name in INDEXED_TABLES]
    run_concurrently(spark, *(index.refresh for index in fetch_indexes))
    return reduce(DataFrame.union, (index.inventory() for index in fetch_indexes))
