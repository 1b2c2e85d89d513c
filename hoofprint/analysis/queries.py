"""Entry points that compute each report directly from the raw tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hoofprint.analysis import (
    betting,
    breeding,
    declarations,
    form,
    markets,
    people,
    ratings,
    summaries,
    tracks,
)
from hoofprint.analysis.head_to_head import head_to_head
from hoofprint.archive.captures import (
    RaceTransform,
    load_archived_runs,
    load_runs_with_venue,
)
from hoofprint.archive.races import (
    timed,
    with_furlongs,
    with_standing,
    with_type,
    with_venue,
)
from hoofprint.archive.runners import with_details, with_margins, with_odds, with_times
from hoofprint.exchange.matching import join_source_prices
from hoofprint.exchange.records import normalised_prices
from hoofprint.scratch import new_scratch_path
from hoofprint.sources.tables import Tables


def _runs(
    spark: SparkSession, data_dir: str, *race_transforms: RaceTransform
) -> DataFrame:
    return load_archived_runs(Tables(spark, data_dir), *race_transforms)


def horse_form_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run with the horse's form string and the days since its last run."""
    return form.form_history(_runs(spark, data_dir, with_venue))


def horse_condition_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run with the horse's prior run and win counts for each of its course, distance and going."""
    return form.condition_records(_runs(spark, data_dir, with_venue, with_furlongs))


def horse_trainer_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each horse's trainer history from its results."""
    return form.trainer_spells(_runs(spark, data_dir, with_venue))


def horse_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute head-to-head results for pairs of horses that met more than once."""
    return head_to_head(_runs(spark, data_dir))


def people_strike_rates(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 1, 1)
) -> DataFrame:
    """Compute racecard statistics for jockeys and trainers from results before `as_of`."""
    return people.compute_strike_rates(
        with_odds(with_details(_runs(spark, data_dir, with_type))), as_of
    )


def trainer_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trainer's rolling 14-day and career totals as of the start of each day with runners."""
    return people.rolling_trainer_form(_runs(spark, data_dir))


def season_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten jockeys, trainers and owners per region, race code and season."""
    return people.leaderboards(
        with_details(load_runs_with_venue(Tables(spark, data_dir), with_type))
    )


def race_market_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each race's overround, fair win probabilities and market ranks from its starting prices."""
    return markets.market_shares(with_odds(_runs(spark, data_dir)))


def odds_band_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wins and returns at bookmaker and exchange starting prices by odds band."""
    tables = Tables(spark, data_dir)
    runs = with_odds(load_runs_with_venue(tables, with_type))
    return markets.compute_band_returns(
        join_source_prices(runs, tables, "race_code", "dec_odds", "won", "bsp")
    )


def betting_system_backtest(
    spark: SparkSession,
    data_dir: str,
    plan: betting.BettingPlan = betting.BettingPlan(),
) -> DataFrame:
    """Compute daily profit, balance and drawdown per betting system. Defaults to favourites and last-time winners."""
    return betting.backtest(betting.build_bet_candidates(Tables(spark, data_dir)), plan)


def market_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise results by exchange price movement since the morning."""
    tables = Tables(spark, data_dir)
    return markets.summarise_price_movements(
        join_source_prices(
            load_runs_with_venue(tables),
            tables,
            "won",
            "bsp",
            "morning_wap",
            "ip_min",
            "pre_vol",
        )
    )


def speed_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every timed run rated against its course's standard time; higher is faster."""
    return tracks.compute_speed_ratings(
        with_times(with_margins(_runs(spark, data_dir, with_venue, timed)))
    )


def draw_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the advantage of low, middle and high stalls at each course and distance."""
    return tracks.stall_bias(
        with_details(_runs(spark, data_dir, with_venue, with_type))
    )


def racing_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise races, runners, field sizes and winning favourites by region, year and type, with subtotals."""
    return tracks.activity(
        with_odds(load_runs_with_venue(Tables(spark, data_dir), with_type))
    )


def sire_progeny_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate progeny results per sire and damsire."""
    return breeding.progeny_records(
        with_details(_runs(spark, data_dir, with_standing, with_furlongs))
    )


def pedigree_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all known ancestors of each horse."""
    return breeding.known_ancestors(_runs(spark, data_dir))


def pedigree_inbreeding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ancestors on both sides of a horse's pedigree within five generations."""
    return breeding.inbreeding(_runs(spark, data_dir))


def female_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group horses into families by dam line, with each family's total wins."""
    return breeding.dam_families(_runs(spark, data_dir))


def horse_form_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank horses by the quality of the horses they have beaten, using PageRank."""
    return ratings.compute_form_pagerank(_runs(spark, data_dir))


def jockey_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute jockey Elo ratings at the end of each calendar year."""
    return ratings.compute_elo_ratings(_runs(spark, data_dir))


def collateral_form_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate all horses on a common scale, in lengths, from their finishing margins."""
    return ratings.compute_collateral_ratings(with_margins(_runs(spark, data_dir)))


def approx_active_horses(
    spark: SparkSession, data_dir: str, sketch_path: str | None = None
) -> DataFrame:
    """Write cardinality sketches and use them to estimate the distinct horses that ran per region and year."""
    sketch_path = sketch_path or new_scratch_path(spark, "horse-sketches")
    summaries.write_horse_sketches(
        load_runs_with_venue(Tables(spark, data_dir)), sketch_path
    )
    return summaries.estimate_active_horses(spark, sketch_path)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of exchange prices and traded volumes per region and year."""
    return summaries.estimate_price_quantiles(
        normalised_prices(Tables(spark, data_dir)["exchange_prices"])
    )


def approx_comment_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent phrases in the in-running comments."""
    return summaries.find_frequent_phrases(_runs(spark, data_dir))


def approx_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest fuzzy matches from the archive for unknown exchange names, across all races."""
    tables = Tables(spark, data_dir)
    return summaries.suggest_name_matches(
        tables["runner_lines"], normalised_prices(tables["exchange_prices"])
    )
