"""Compare bookmaker odds and exchange prices with race outcomes."""

from pyspark.sql import DataFrame

from hoofprint.archive.captures import RUN_KEY
from hoofprint.functions.sql import columns, case_when, aliased_columns

ODDS_BANDS = (1, 2, 3, 5, 8, 13, 21, 51)
MARKET_RANK = "if(dec_odds IS NULL, NULL, rank() OVER (PARTITION BY capture_id ORDER BY dec_odds NULLS LAST))"

# A movement is a change of at least 25% from the morning price. Compare whole hundredths to avoid floating-point error.
MOVEMENT = """CASE WHEN 4 * rint(100 * bsp) <= 3 * rint(100 * morning_wap) THEN 'shortened'
                   WHEN 4 * rint(100 * bsp) >= 5 * rint(100 * morning_wap) THEN 'drifted'
                   ELSE 'steady' END"""


def market_shares(runs: DataFrame) -> DataFrame:
    """Compute each run's market rank and, if every runner has odds, the overround and fair win probability."""
    race_partition = "PARTITION BY capture_id"
    return runs.withColumns(
        columns(
            overround=f"if(every(dec_odds IS NOT NULL) OVER ({race_partition}), sum(1 / dec_odds) OVER ({race_partition}), NULL)",
            market_rank=MARKET_RANK,
        )
    ).select(
        *RUN_KEY,
        "dec_odds",
        "overround",
        *aliased_columns(fair_chance="1 / dec_odds / overround"),
        "market_rank",
    )


def compute_band_returns(priced_runs: DataFrame) -> DataFrame:
    """Aggregate wins and level-stake returns at SP and BSP by race code and odds band, before commission."""
    band_expr = case_when(
        (f"dec_odds >= {lower_bound}", lower_bound)
        for lower_bound in reversed(ODDS_BANDS)
    )
    return (
        priced_runs.filter("dec_odds IS NOT NULL")
        .groupBy(
            *aliased_columns(race_code="nvl(race_code, 'unknown')", band_from=band_expr)
        )
        .agg(
            *aliased_columns(
                runs="count(*)",
                wins="count_if(won)",
                expected_wins="sum(1 / dec_odds)",
                sp_return="sum(if(won, dec_odds, 0))",
                priced_runs="count(bsp)",
                bsp_return="sum(if(won, nvl(bsp, 0), 0))",
            )
        )
    )


def summarise_price_movements(priced_runs: DataFrame) -> DataFrame:
    """Aggregate results by region, year and exchange price movement (shortened, drifted or steady)."""
    return (
        priced_runs.filter("bsp > 0 AND morning_wap > 0")
        .groupBy("region", *aliased_columns(year="year(race_date)", movement=MOVEMENT))
        .agg(
            *aliased_columns(
                runs="count(*)",
                wins="count_if(won)",
                expected_wins="sum(1 / bsp)",
                beaten_odds_on="count_if(NOT won AND ip_min < 2)",
                pre_vol="sum(pre_vol)",
            )
        )
    )
