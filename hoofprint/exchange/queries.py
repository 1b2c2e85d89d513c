"""Predefined queries over the exchange prices in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hoofprint.archive.captures import RUN_KEY, load_runs_with_venue
from hoofprint.exchange.matching import (
    audit_matches,
    find_near_off_matches,
    join_source_prices,
)
from hoofprint.exchange.records import (
    PRICE_COLUMNS,
    summarise_blocks,
    normalised_prices,
    prices_to_json,
)
from hoofprint.scratch import new_scratch_path
from hoofprint.sources.tables import Tables


def exchange_price_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each normalised price record as a JSON object."""
    return prices_to_json(normalised_prices(Tables(spark, data_dir)["exchange_prices"]))


def runner_price_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every run with the prices of the first record in its block that has a similar name."""
    tables = Tables(spark, data_dir)
    return join_source_prices(
        load_runs_with_venue(tables), tables, *PRICE_COLUMNS
    ).select(*RUN_KEY, "price_line_id", *PRICE_COLUMNS)


def price_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report price match coverage and quality by region and year."""
    tables = Tables(spark, data_dir)
    return audit_matches(
        load_runs_with_venue(tables), normalised_prices(tables["exchange_prices"])
    )


def price_match_near_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices for unmatched runs whose off time differs from the exchange's by up to five minutes."""
    tables = Tables(spark, data_dir)
    return find_near_off_matches(
        load_runs_with_venue(tables), normalised_prices(tables["exchange_prices"])
    )
