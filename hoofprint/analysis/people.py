"""Jockey, trainer and owner statistics. All use sums, so hot keys are partially aggregated before the shuffle."""

from datetime import date

from pyspark.sql import DataFrame

from hoofprint.functions.dates import season
from hoofprint.functions.sql import Expr, columns, literal, aliased_columns
from hoofprint.operators.history import aggregate_per_day, total_before

RECENT_DAYS = 14
LEADERBOARD_KEY = ["role", "region", "race_code", "season"]
LEADERBOARD_SIZE = 10

# SQL predicate for each reporting segment. A run can belong to several segments.
SEGMENTS = {
    "overall": "true",
    "last_14": "recent",
    "two_yo": "age = 2",
    "three_yo": "age = 3",
    "four_yo_plus": "age >= 4",
    "hurdle": "race_type = 'Hurdle'",
    "chase": "race_type = 'Chase'",
    "nhf": "race_type = 'NH Flat'",
}


def _unpivot_roles(*roles: str) -> Expr:
    return f"stack({len(roles)}, {', '.join(f'{literal(role)}, {role}_id' for role in roles)}) AS (role, person_id)"


def compute_strike_rates(runs: DataFrame, as_of: date) -> DataFrame:
    """Compute jockey and trainer strike rates and level-stake profit by segment, using runs before `as_of`."""
    segment_exprs = ", ".join(
        f"if({condition}, {literal(name)}, NULL)"
        for name, condition in SEGMENTS.items()
    )
    return (
        runs.filter(f"race_date < {literal(as_of)}")
        .withColumns(
            columns(
                recent=f"race_date >= {literal(as_of)} - {RECENT_DAYS}",
                gain="int(won) * dec_odds - 1",
            )
        )
        .selectExpr(
            "jockey_id",
            "trainer_id",
            "won",
            "gain",
            f"explode(array({segment_exprs})) AS segment",
        )
        .selectExpr(_unpivot_roles("jockey", "trainer"), "segment", "won", "gain")
        .dropna(subset=["person_id", "segment"])
        .groupBy("role", "person_id", "segment")
        .agg(
            *aliased_columns(
                runs="count(*)",
                wins="count_if(won)",
                strike_rate="100D * count_if(won) / count(*)",
                profit="round(sum(gain), 2)",
            )
        )
    )


def rolling_trainer_form(runs: DataFrame) -> DataFrame:
    """Compute each trainer's rolling 14-day and career totals as of the start of each day with runners."""
    trainer_key = ["trainer_id"]
    runs_14, wins_14 = (
        total_before(col_name, trainer_key, RECENT_DAYS)
        for col_name in ("day_runs", "day_wins")
    )
    return aggregate_per_day(
        runs, trainer_key, day_runs="count(*)", day_wins="count_if(won)"
    ).select(
        "trainer_id",
        "race_date",
        "day_runs",
        *aliased_columns(
            runs_14=runs_14,
            wins_14=wins_14,
            strike_14=f"try_divide(100D * {wins_14}, {runs_14})",
            career_runs=total_before("day_runs", trainer_key),
            career_wins=total_before("day_wins", trainer_key),
        ),
    )


def leaderboards(runs: DataFrame, places: int = LEADERBOARD_SIZE) -> DataFrame:
    """Rank the top jockeys, trainers and owners per region, race code and season by wins, then prize money."""
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(LEADERBOARD_KEY)} ORDER BY wins DESC, prize DESC, person_id)"
    return (
        runs.filter("region IS NOT NULL AND race_code IS NOT NULL")
        .withColumns(columns(season=season("race_date", "race_code")))
        .selectExpr(
            _unpivot_roles("jockey", "trainer", "owner"),
            "region",
            "race_code",
            "season",
            "won",
            "prize",
        )
        .filter("person_id IS NOT NULL")
        .groupBy(*LEADERBOARD_KEY, "person_id")
        .agg(
            *aliased_columns(
                runs="count(*)",
                wins="count_if(won)",
                prize="round(sum(nvl(prize, 0)), 2)",
            )
        )
        .filter("wins > 0")
        .select(
            *LEADERBOARD_KEY,
            *aliased_columns(rank_no=rank_expr),
            "person_id",
            "runs",
            "wins",
            "prize",
        )
        .filter(f"rank_no <= {places}")
    )
