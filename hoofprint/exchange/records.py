"""Validate and normalise raw records from the daily price files."""

import re

from pyspark.sql import DataFrame, SparkSession

from hoofprint.functions.dates import format_time_of_day, parse_day_first_timestamp
from hoofprint.functions.json_text import json_object
from hoofprint.functions.numbers import number, number_text, round_hundredths
from hoofprint.functions.sql import (
    Expr,
    columns,
    literal,
    lookup,
    aliased_columns,
    to_ddl,
)
from hoofprint.functions.text import (
    anchored,
    substring_before,
    regexp_extract,
    clean_name,
    matches,
    null_if_empty,
    regexp_replace,
    trim,
)
from hoofprint.operators.rows import with_pushdown_barrier
from hoofprint.sources.origin import Origin

# Regions with a daily file, and aliases for those whose code differs in the course dictionary.
FILE_REGIONS = ("uk", "ire", "usa", "aus", "fr", "uae")
REGION_ALIASES = {"UK": "GB"}
# Names in this region are prefixed with the runner's number, e.g. '3. Name'.
NUMBERED_NAMES_REGION = "AUS"

# Map normalised column names to source column names. Averages are rounded to two decimal places.
AVERAGES = {"bsp": "bsp", "wap": "ppwap", "morning_wap": "morningwap"}
EXTREMES_AND_VOLUMES = {
    "pre_min": "ppmin",
    "pre_max": "ppmax",
    "ip_min": "ipmin",
    "ip_max": "ipmax",
    "morning_vol": "morningtradedvol",
    "pre_vol": "pptradedvol",
    "ip_vol": "iptradedvol",
}
PRICE_COLUMNS = [*AVERAGES, *EXTREMES_AND_VOLUMES]

# The only race attributes available in a price record. Races at different courses can share a block.
BLOCKING_KEY = ["region", "race_date", "off"]

PRICE_KEYS = {
    "line_id": "bigint",
    "race_date": "date",
    "region": "string",
    "off": "string",
    "horse": "string",
}
PRICE_TYPES = PRICE_KEYS | dict.fromkeys(PRICE_COLUMNS, "double")
PRICE_SCHEMA = to_ddl(PRICE_TYPES)
TEXT_PRICE_SCHEMA = to_ddl(PRICE_TYPES | dict.fromkeys(EXTREMES_AND_VOLUMES, "string"))


def file_name_pattern(spark: SparkSession) -> str:
    """Return the regex for daily file names, with capture groups for region, day, month and year."""
    return anchored(
        re.escape(Origin.of(spark).price_file_prefix)
        + r"([a-z]+)win([0-9]{2})([0-9]{2})([0-9]{4})\.csv"
    )


def _with_rejection_reason(records: DataFrame) -> DataFrame:
    region = regexp_extract("file_name", file_name_pattern(records.sparkSession))
    parsed = with_pushdown_barrier(
        records,
        file_region=f"upper({region})",
        event_time=parse_day_first_timestamp(trim("event_dt")),
    )
    reason = "CASE WHEN file_region = '' THEN 'bad_file_name' WHEN event_time IS NULL THEN 'bad_event_time' END"
    return parsed.withColumns(columns(reason=reason))


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the raw records with an invalid file name or event time, adding a rejection `reason`."""
    return (
        _with_rejection_reason(records)
        .filter("reason IS NOT NULL")
        .drop("file_region", "event_time")
    )


def _parse_average_price(text: Expr) -> Expr:
    """Parse a price to two decimal places. Most values are already rounded and skip the expensive rounding step."""
    is_rounded = matches(text, anchored(r"[0-9]{1,12}(?:\.[0-9]{1,2})?"))
    return f"if({is_rounded}, try_cast({text} AS double), {round_hundredths(number(text))})"


def normalised_prices(
    records: DataFrame, *passthrough_cols: str, as_written: bool = False
) -> DataFrame:
    """Normalise valid records to `PRICE_SCHEMA`, followed by `passthrough_cols`. Duplicates are retained.

    With `as_written`, min/max prices and volumes are validated but kept as strings in their source format.
    """
    parse_unrounded = number_text if as_written else number
    price_exprs = {
        name: _parse_average_price(source) for name, source in AVERAGES.items()
    }
    price_exprs |= {
        name: parse_unrounded(source) for name, source in EXTREMES_AND_VOLUMES.items()
    }
    name_without_number = regexp_replace("horse", r"^[^.]*\. ?")
    return (
        _with_rejection_reason(records)
        .filter("reason IS NULL")
        .withColumns(
            columns(horse=f"lower(trim({substring_before('selection_name', '(')}))")
        )
        .withColumns(columns(horse=clean_name("horse")))
        .select(
            "line_id",
            *aliased_columns(
                race_date="date(event_time)",
                region=f"coalesce({lookup('file_region', REGION_ALIASES)}, file_region)",
                off=format_time_of_day("event_time"),
                horse=null_if_empty(
                    f"if(file_region = {literal(NUMBERED_NAMES_REGION)}, {name_without_number}, horse)"
                ),
                **price_exprs,
            ),
            *passthrough_cols,
        )
    )


def prices_to_json(prices: DataFrame) -> DataFrame:
    """Serialise each normalised price record as a JSON object for message-based consumers."""
    fields = {"date": "race_date"} | {
        name: name for name in ("region", "off", "horse", *PRICE_COLUMNS)
    }
    return prices.select("line_id", *aliased_columns(document=json_object(fields)))


def summarise_blocks(prices: DataFrame) -> DataFrame:
    """Aggregate prices to one row per block, listing its horses in file order."""
    return prices.groupBy(*BLOCKING_KEY).agg(
        *aliased_columns(
            records="count(*)",
            horses="sort_array(collect_list(struct(line_id, horse)) FILTER (WHERE horse IS NOT NULL)).horse",
            priced="count(bsp)",
            first_bsp="min_by(bsp, line_id)",
            pre_vol="sum(pre_vol)",
        )
    )
