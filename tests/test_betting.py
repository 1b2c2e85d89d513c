"""Tests for betting system backtests against hand-calculated balances."""

from datetime import date

import pytest

from hoofprint.analysis.betting import BettingPlan, backtest
from hoofprint.analysis.queries import betting_system_backtest
from hoofprint.errors import InvalidSettings
from tests.builders import make_df, header, line, price, write_tables
from tests.comparison import collect_tuples

MON, TUE, WED = (date(2024, 5, day) for day in (6, 7, 8))
SCHEMA = "race_date date, race_id bigint, market_rank int, form string, bsp double, won boolean, winners bigint"
RUNS = [
    (MON, 1, 1, "21", 3.0, False, 1),
    (TUE, 2, 1, None, 4.35, True, 1),
    (TUE, 2, 1, "12", 4.4, False, 1),
    (TUE, 3, 1, "", 2.0, False, 0),
    (WED, 4, 1, "1", 1.55, True, 2),
    (WED, 4, 2, "P1", 9.99, True, 2),
    (WED, 5, 1, "1", 1.0, True, 1),
    (WED, 6, 1, "1", None, True, 1),
]


def test_commission_is_per_race_and_dead_heats_split_returns(spark):
    assert collect_tuples(backtest(make_df(spark, SCHEMA, RUNS))) == [
        ("favourite", MON, 1, 0, 0, -100, -100, 100),
        ("favourite", TUE, 3, 1, 11, 124, 24, 0),
        ("favourite", WED, 1, 1, 0, -23, 1, 23),
        ("last_time_winner", MON, 1, 0, 0, -100, -100, 100),
        ("last_time_winner", WED, 2, 2, 18, 358, 258, 0),
    ]


def test_custom_betting_plan_is_applied_and_validated(spark):
    plan = BettingPlan({"outsider's day": "bsp > 5"}, stake=50, commission_rate=0.025)
    assert collect_tuples(backtest(make_df(spark, SCHEMA, RUNS), plan)) == [
        ("outsider's day", WED, 1, 1, 4, 195, 195, 0)
    ]
    with pytest.raises(InvalidSettings):
        BettingPlan(commission_rate=5)


def test_systems_select_joint_favourites_and_only_last_time_winners(spark, tmp_path):
    runners_by_day = {
        MON: [
            (1, "Alpha", "2/1J", "3"),
            (2, "Bravo", "2/1J", "3.5"),
            (3, "Comet", "9/1", "12"),
        ],
        TUE: [(3, "Comet", "EvensF", "2.2"), (1, "Alpha", "3/1", "4")],
        WED: [
            (3, "Comet", "4/1", "6"),
            (1, "Alpha", "5/1", "7"),
            (2, "Bravo", "1/2F", None),
        ],
    }
    runs = [
        (day, position, *runner)
        for day, runners in runners_by_day.items()
        for position, runner in enumerate(runners, start=1)
    ]
    data_dir = write_tables(
        tmp_path,
        race_headers=[
            header(day.day, day.day, race_date=day) for day in runners_by_day
        ],
        runner_lines=[
            line(day.day, position, horse_id=horse_id, horse=name, sp=sp)
            for day, position, horse_id, name, sp, _ in runs
        ],
        exchange_prices=[
            price(index, name, event_dt=f"{day:%d-%m-%Y} 14:35", bsp=bsp)
            for index, (day, _, _, name, _, bsp) in enumerate(runs)
        ],
    )
    assert collect_tuples(betting_system_backtest(spark, data_dir)) == [
        ("favourite", MON, 2, 1, 5, 95, 95, 0),
        ("favourite", TUE, 1, 1, 6, 114, 209, 0),
        ("last_time_winner", TUE, 1, 0, 0, -100, -100, 100),
        ("last_time_winner", WED, 1, 1, 25, 475, 375, 0),
    ]
