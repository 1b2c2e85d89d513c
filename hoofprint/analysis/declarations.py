"""Point-in-time form and reconciliation for declared runners, using archived results."""

from pyspark.sql import DataFrame

from hoofprint.analysis.people import RECENT_DAYS
from hoofprint.functions.sql import aliased_columns
from hoofprint.operators.history import (
    prior_days_window,
    aggregate_per_day,
    total_before,
    totals_before,
)
from hoofprint.scratch import materialize_all

OUTCOME = """CASE WHEN card IS NULL THEN 'undeclared'
                  WHEN result IS NULL THEN if(card.non_runner, 'withdrawn', 'missing_from_result')
                  ELSE if(card.non_runner, 'ran_though_withdrawn', 'ran') END"""


def compute_point_in_time_form(declarations: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each declared runner with its horse and trainer statistics before the racecard's `race_date`.

    This as-of join avoids a range condition: racecard dates are unioned into each horse's and trainer's timeline
    as days without runs, so the same window functions compute their totals.
    """
    declarations, runs = materialize_all(
        declarations.select(
            "race_id", "runner_no", "race_date", "horse_id", "trainer_id"
        ),
        runs.selectExpr(
            "race_date",
            "horse_id",
            "trainer_id",
            "won",
            "struct(race_date, off, race_id, line_no, pos) AS run",
        ),
    )
    timeline = runs.unionByName(
        declarations.select("race_date", "horse_id", "trainer_id"),
        allowMissingColumns=True,
    )
    horse_key = ["horse_id"]
    horse_stats = aggregate_per_day(
        timeline, horse_key, runs="count(run)", wins="count_if(won)", latest="max(run)"
    ).select(
        "horse_id",
        "race_date",
        *aliased_columns(
            prior_runs=total_before("runs", horse_key),
            prior_wins=total_before("wins", horse_key),
            latest=f"max(latest) {prior_days_window(horse_key)}",
        ),
    )
    trainer_stats = totals_before(
        timeline,
        ["trainer_id"],
        RECENT_DAYS,
        runs_14="count(won)",
        wins_14="count_if(won)",
    )
    return (
        declarations.join(horse_stats, ["horse_id", "race_date"], "left")
        .join(trainer_stats, ["trainer_id", "race_date"], "left")
        .select(
            "race_id",
            "runner_no",
            "race_date",
            "horse_id",
            *aliased_columns(
                prior_runs="nvl(prior_runs, 0)",
                prior_wins="nvl(prior_wins, 0)",
                last_race_id="latest.race_id",
                last_pos="latest.pos",
                days_since="datediff(race_date, latest.race_date)",
                trainer_runs_14="nvl(runs_14, 0)",
                trainer_wins_14="nvl(wins_14, 0)",
            ),
        )
    )


def reconcile_declarations(declarations: DataFrame, runs: DataFrame) -> DataFrame:
    """Report runners, withdrawals and jockey changes for races that have both a racecard and a result."""
    declarations, runs = materialize_all(
        declarations.select(
            "race_id", "runner_no", "horse_id", "jockey_id", "non_runner"
        ),
        runs.select("race_id", "line_no", "horse_id", "jockey_id", "pos"),
    )
    return (
        declarations.join(runs, "race_id", "left_semi")
        .unionByName(
            runs.join(declarations, "race_id", "left_semi"), allowMissingColumns=True
        )
        .filter("horse_id IS NOT NULL")
        .groupBy("race_id", "horse_id")
        .agg(
            *aliased_columns(
                card="min_by(struct(jockey_id, non_runner), runner_no)",
                result="min_by(struct(jockey_id, pos), line_no)",
            )
        )
        .select(
            "race_id",
            "horse_id",
            *aliased_columns(
                outcome=OUTCOME,
                card_jockey_id="card.jockey_id",
                result_jockey_id="result.jockey_id",
                jockey_changed="card.jockey_id != result.jockey_id",
                pos="result.pos",
            ),
        )
    )
