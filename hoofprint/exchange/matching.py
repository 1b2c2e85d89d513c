"""Fuzzy matching of exchange prices to runners.

Price records have no runner ids, so a run's *candidates* are records with the same blocking key and a similar name.
`runs` must have the blocking key and `horse` (cleaned or raw); `named_runs` is the output of `with_match_name`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hoofprint.archive.captures import RUN_KEY
from hoofprint.exchange.records import BLOCKING_KEY, PRICE_COLUMNS, normalised_prices
from hoofprint.functions.dates import minute_of_day
from hoofprint.functions.runner_cells import match_name
from hoofprint.functions.sql import columns, literal, literals, aliased_columns
from hoofprint.operators.fuzzy_join import find_first_similar, find_similar_names
from hoofprint.operators.rows import first_per_key
from hoofprint.scratch import materialize, materialize_all
from hoofprint.sources.tables import Tables

MIN_SIMILARITY = 0.77
# Records with a different off time must meet a stricter name similarity threshold.
NEAR_OFF_MINUTES = 5
NEAR_OFF_SIMILARITY = 0.9
# Compare similarities at this precision so that floating-point error does not break ties.
SIMILARITY_DECIMALS = 9
ROUNDING_TOLERANCE = 10.0**-SIMILARITY_DECIMALS

BLOCK_NAME_KEY = [*BLOCKING_KEY, "name"]


def with_match_name(runs: DataFrame) -> DataFrame:
    return runs.withColumns(columns(name=match_name("horse")))


def find_match_candidates(named_runs: DataFrame, prices: DataFrame) -> DataFrame:
    """Pair each run name with the similar record names in its block. `other_id` is the record name's first line id."""
    records = prices.selectExpr(*BLOCKING_KEY, "horse AS name", "line_id AS id")
    return find_similar_names(named_runs, records, BLOCKING_KEY, MIN_SIMILARITY)


def choices(named_runs: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the first candidate in file order per block and matched run name, with match quality flags."""
    return (
        find_match_candidates(named_runs, prices)
        .groupBy(*BLOCK_NAME_KEY)
        .agg(
            *aliased_columns(
                price_line_id="min(other_id)",
                exact_name="min_by(name = other_name, other_id)",
                not_best=f"max(similarity) - min_by(similarity, other_id) > {literal(ROUNDING_TOLERANCE)}",
            )
        )
    )


def select_matched_prices(
    named_runs: DataFrame, prices: DataFrame, blocking_key: Sequence[str] = BLOCKING_KEY
) -> DataFrame:
    """Return the first candidate's `price_line_id` and remaining columns per block and matched run name."""
    records = prices.selectExpr(*blocking_key, "horse AS name", "line_id AS id")
    first_matches = find_first_similar(
        named_runs, records, blocking_key, MIN_SIMILARITY
    ).withColumnRenamed("other_id", "price_line_id")
    return first_matches.join(
        prices.drop(*blocking_key, "horse").withColumnRenamed(
            "line_id", "price_line_id"
        ),
        "price_line_id",
    )


def with_prices(named_runs: DataFrame, prices: DataFrame) -> DataFrame:
    """Add `price_line_id` and the price columns of each run's first candidate, even if a later one is more similar.

    No runs are dropped or duplicated. Both inputs are read twice, so materialize them first if they are expensive.
    """
    return named_runs.join(
        select_matched_prices(named_runs, prices), BLOCK_NAME_KEY, "left"
    ).drop("name")


def with_stored_prices(named_runs: DataFrame, stored_prices: DataFrame) -> DataFrame:
    """Join price table rows as in `with_prices`, and add `block_records`, the record count of the run's block."""
    prices = materialize(stored_prices)
    block_counts = prices.groupBy(*BLOCKING_KEY).agg(
        *aliased_columns(block_records="count(*)")
    )
    # Join the counts first, while the rows are still narrow.
    runs_with_counts = named_runs.join(block_counts, BLOCKING_KEY, "left").fillna(
        0, ["block_records"]
    )
    return runs_with_counts.join(
        select_matched_prices(named_runs, prices), BLOCK_NAME_KEY, "left"
    ).drop("name")


def join_source_prices(
    runs: DataFrame, tables: Tables, *selected_cols: str
) -> DataFrame:
    """Join runs to the source exchange prices, keeping the run key, blocking key and `selected_cols` from either side."""
    price_cols = [name for name in selected_cols if name in PRICE_COLUMNS]
    run_cols = [name for name in selected_cols if name not in PRICE_COLUMNS]
    named_runs, prices = materialize_all(
        with_match_name(runs).select(*RUN_KEY, *BLOCK_NAME_KEY, *run_cols),
        normalised_prices(tables["exchange_prices"]).select(
            "line_id", *BLOCKING_KEY, "horse", *price_cols
        ),
    )
    return with_prices(named_runs, prices)


def audit_matches(runs: DataFrame, prices: DataFrame) -> DataFrame:
    """Count matched runs, unmatched runs by reason, and ambiguous matches per region and year."""
    named_runs, prices = materialize_all(
        with_match_name(runs).select(*BLOCK_NAME_KEY),
        prices.select(*BLOCKING_KEY, "horse", "line_id"),
    )
    blocks = prices.selectExpr(*BLOCKING_KEY, "true AS has_block").distinct()
    counts_per_record = (
        named_runs.join(choices(named_runs, prices), BLOCK_NAME_KEY, "left")
        .join(blocks, BLOCKING_KEY, "left")
        .groupBy(
            *aliased_columns(
                region="coalesce(region, 'UNKNOWN')", year="year(race_date)"
            ),
            "has_block",
            "price_line_id",
        )
        .agg(
            *aliased_columns(
                runs="count(*)",
                exact_name="count_if(exact_name)",
                not_best="count_if(not_best)",
            )
        )
    )
    return counts_per_record.groupBy("region", "year").agg(
        *aliased_columns(
            runs="sum(runs)",
            no_block="sum(if(has_block, 0, runs))",
            no_name="sum(if(has_block AND price_line_id IS NULL, runs, 0))",
            matched="sum(if(price_line_id IS NULL, 0, runs))",
            exact_name="sum(exact_name)",
            not_best="sum(not_best)",
            shared="sum(if(price_line_id IS NOT NULL AND runs > 1, runs, 0))",
        )
    )


def find_near_off_matches(runs: DataFrame, prices: DataFrame) -> DataFrame:
    """Find price records for unmatched runs whose off time differs from the exchange's by a few minutes.

    Each unmatched run is exploded into one row per minute offset, which turns the range join into an
    equi-join. Candidates are ranked by smallest time difference, then highest similarity, then file order.
    """
    named_runs, prices = materialize_all(
        with_match_name(runs).select(*RUN_KEY, *BLOCK_NAME_KEY),
        prices.select(*BLOCKING_KEY, "horse", "line_id", "bsp"),
    )
    unmatched = materialize(
        named_runs.dropna().join(
            find_match_candidates(named_runs, prices), BLOCK_NAME_KEY, "left_anti"
        )
    )

    offsets = [
        offset for offset in range(-NEAR_OFF_MINUTES, NEAR_OFF_MINUTES + 1) if offset
    ]
    shifted_runs = unmatched.selectExpr(
        "*", f"explode(array({literals(offsets)})) AS shift_minutes"
    ).withColumns(columns(off=f"{minute_of_day('off')} + shift_minutes"))
    records = prices.withColumns(
        columns(off=minute_of_day("off"), name="horse", id="line_id")
    )
    candidates = (
        find_similar_names(
            shifted_runs,
            records,
            BLOCKING_KEY,
            NEAR_OFF_SIMILARITY - ROUNDING_TOLERANCE,
        )
        .withColumns(
            columns(
                similarity=f"round(similarity, {SIMILARITY_DECIMALS})",
                price_line_id="other_id",
            )
        )
        .filter(f"similarity >= {literal(NEAR_OFF_SIMILARITY)}")
    )
    best_matches = first_per_key(
        shifted_runs.join(candidates, BLOCK_NAME_KEY),
        RUN_KEY,
        ["abs(shift_minutes)", "similarity DESC", "price_line_id"],
    )
    return best_matches.join(
        prices.selectExpr("line_id AS price_line_id", "bsp"), "price_line_id"
    ).select(*RUN_KEY, "price_line_id", "shift_minutes", "similarity", "bsp")
