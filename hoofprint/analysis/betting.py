"""Backtest betting systems on historical races at exchange starting prices. All amounts are integers."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import DataFrame

from hoofprint.analysis.form import form_history
from hoofprint.analysis.markets import MARKET_RANK
from hoofprint.archive.captures import RUN_KEY, load_runs_with_venue
from hoofprint.archive.runners import with_odds
from hoofprint.errors import InvalidSettings
from hoofprint.exchange.matching import join_source_prices
from hoofprint.functions.sql import Expr, columns, literal, aliased_columns
from hoofprint.scratch import materialize
from hoofprint.sources.tables import Tables

DEFAULT_SYSTEMS = {
    "favourite": "market_rank = 1",
    "last_time_winner": "endswith(form, '1')",
}

CUMULATIVE_WINDOW = (
    "OVER (PARTITION BY system_name ORDER BY race_date ROWS UNBOUNDED PRECEDING)"
)


@dataclass(frozen=True)
class BettingPlan:
    """Backtest settings. Each of the named `systems` bets `stake` on every run that matches its SQL predicate.

    Predicates use the columns of `build_bet_candidates`. The exchange charges `commission_rate` on a system's net
    winnings per race.
    """

    systems: Mapping[str, Expr] = field(default_factory=DEFAULT_SYSTEMS.copy)
    stake: int = 100
    commission_rate: float = 0.05

    def __post_init__(self):
        if not self.systems or self.stake < 1 or not 0 <= self.commission_rate <= 1:
            raise InvalidSettings(
                "Give at least one system, a positive stake and a commission rate from 0 to 1."
            )


def build_bet_candidates(tables: Tables) -> DataFrame:
    """Return every archived run with its selection features, `won` and the number of `winners` in its race.

    A system can filter on `region`, `race_date`, `off`, `horse_id`, `dec_odds`, `market_rank` and `bsp`, and on the
    horse's `prior_runs`, `last_run` and `form`, which are null when `horse_id` is null.
    """
    race_window_cols = columns(
        market_rank=MARKET_RANK, winners="count_if(won) OVER (PARTITION BY capture_id)"
    )
    ranked_runs = with_odds(load_runs_with_venue(tables)).withColumns(race_window_cols)
    runs = materialize(
        join_source_prices(
            ranked_runs,
            tables,
            "horse_id",
            "pos",
            "place",
            "won",
            "dec_odds",
            *race_window_cols,
            "bsp",
        )
    )
    return runs.join(form_history(runs).drop("horse_id"), RUN_KEY, "left")


def backtest(runs: DataFrame, plan: BettingPlan = BettingPlan()) -> DataFrame:
    """Compute profit, running balance and drawdown for each system and day with bets.

    Only runs with a `bsp` above 1 are backed. Dead-heat winners split the payout. Payouts and commission are
    rounded down, and the balance starts at 0. Bets are pre-aggregated, so the cumulative windows process one row
    per system and day.
    """
    selection_exprs = ", ".join(
        f"if({condition}, {literal(name)}, NULL)"
        for name, condition in plan.systems.items()
    )
    payout_expr = f"{plan.stake} * try_cast(rint(100 * bsp) AS decimal(18, 0)) div (100 * winners)"
    rate = Fraction(str(plan.commission_rate))
    commission_expr = f"sum(CAST(greatest(net, 0) AS decimal(19, 0)) * {rate.numerator} div {rate.denominator})"
    return (
        runs.filter("bsp > 1")
        .selectExpr(
            "*", f"explode(array_compact(array({selection_exprs}))) AS system_name"
        )
        .groupBy("system_name", "race_date", "race_id")
        .agg(
            *aliased_columns(
                bets="count(*)",
                wins="count_if(won)",
                net=f"sum(if(won, {payout_expr}, 0) - {plan.stake})",
            )
        )
        .groupBy("system_name", "race_date")
        .agg(
            *aliased_columns(
                bets="sum(bets)",
                wins="sum(wins)",
                commission=commission_expr,
                profit=f"sum(net) - {commission_expr}",
            )
        )
        .withColumns(columns(balance=f"sum(profit) {CUMULATIVE_WINDOW}"))
        .withColumns(
            columns(drawdown=f"greatest(max(balance) {CUMULATIVE_WINDOW}, 0) - balance")
        )
    )
