"""Model entry points that read raw tables from a data directory. Predictive models score races from the holdout date on."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hoofprint.archive.captures import (
    load_archived_runs,
    get_current_headers,
    load_runs_with_venue,
)
from hoofprint.archive.races import (
    timed,
    with_going,
    with_standing,
    with_type,
    with_venue,
    with_yards,
)
from hoofprint.archive.runners import with_details, with_odds
from hoofprint.exchange.matching import join_source_prices
from hoofprint.models import predictions
from hoofprint.models.running_styles import cluster_running_styles
from hoofprint.scratch import new_scratch_path
from hoofprint.sources.tables import Tables

HOLDOUT_START_DATE = date(2024, 1, 1)


def win_probability_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Predict each holdout runner's win probability without using the odds."""
    runs = with_details(load_archived_runs(Tables(spark, data_dir)))
    return predictions.predict_win_probabilities(
        runs, HOLDOUT_START_DATE, model_path or new_scratch_path(spark, "win-model")
    )


def non_completion_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Predict the non-completion risk of each holdout runner over hurdles or fences."""
    runs = with_odds(
        with_details(load_archived_runs(Tables(spark, data_dir), with_type, with_going))
    )
    return predictions.predict_non_completion_risks(
        runs, HOLDOUT_START_DATE, model_path or new_scratch_path(spark, "risk-model")
    )


def winning_time_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Predict the winning time of each holdout race."""
    races = with_standing(
        with_venue(
            with_yards(
                timed(get_current_headers(Tables(spark, data_dir)["race_headers"]))
            )
        )
    )
    return predictions.predict_winning_times(
        races, HOLDOUT_START_DATE, model_path or new_scratch_path(spark, "time-model")
    )


def exchange_price_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Predict the exchange starting price of each holdout runner that has odds."""
    tables = Tables(spark, data_dir)
    runs = join_source_prices(
        with_odds(load_runs_with_venue(tables)), tables, "dec_odds", "bsp"
    )
    return predictions.predict_exchange_prices(
        runs, HOLDOUT_START_DATE, model_path or new_scratch_path(spark, "price-model")
    )


def running_style_clusters(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Cluster horses into four running styles."""
    return cluster_running_styles(
        load_archived_runs(Tables(spark, data_dir)),
        report_path or new_scratch_path(spark, "styles"),
    )
