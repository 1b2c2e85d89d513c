"""Point-in-time horse form, computed from earlier days only, as on a racecard.

Windows operate on a horse's daily aggregates or on its runs within one day, never on all its runs. This avoids
partition skew when a placeholder id accounts for a large share of the runs.
"""

from pyspark.sql import DataFrame

from hoofprint.archive.captures import RUN_KEY
from hoofprint.functions.sql import columns, aliased_columns
from hoofprint.functions.text import trim_to_null
from hoofprint.operators.history import total_before, totals_before
from hoofprint.scratch import materialize

FORM_LENGTH = 6
FORM_FIGURE = """CASE WHEN place BETWEEN 1 AND 9 THEN string(place) WHEN place IS NOT NULL THEN '0'
                      ELSE nvl(left(pos, 1), '?') END"""

HORSE_DAY_KEY = ["horse_id", "race_date"]
HORSE_DAY_PARTITION = "PARTITION BY horse_id, race_date"
INTRADAY_WINDOW = f"OVER ({HORSE_DAY_PARTITION} ORDER BY off, race_id, line_no)"
HORSE_HISTORY_WINDOW_SPEC = "PARTITION BY horse_id ORDER BY race_date"


def form_history(runs: DataFrame) -> DataFrame:
    """Return each run with the horse's prior run count, days since its last run and last six form figures."""
    form_figures = runs.select(
        *RUN_KEY, *HORSE_DAY_KEY, "off", *aliased_columns(figure=FORM_FIGURE)
    )
    identified_runs = materialize(form_figures.filter("horse_id IS NOT NULL"))
    daily_form = (
        identified_runs.withColumns(
            columns(
                day_runs=f"count(*) OVER ({HORSE_DAY_PARTITION})",
                turn=f"row_number() {INTRADAY_WINDOW}",
            )
        )
        .filter(f"turn > day_runs - {FORM_LENGTH}")
        .groupBy(*HORSE_DAY_KEY, "day_runs")
        .agg(
            *aliased_columns(
                figures="concat_ws('', sort_array(collect_list(struct(turn, figure))).figure)"
            )
        )
    )
    recent_figures_expr = f"collect_list(figures) OVER ({HORSE_HISTORY_WINDOW_SPEC} ROWS BETWEEN {FORM_LENGTH} PRECEDING AND 1 PRECEDING)"
    history = daily_form.select(
        *HORSE_DAY_KEY,
        *aliased_columns(
            prior_runs=total_before("day_runs", ["horse_id"]),
            last_run=f"datediff(race_date, lag(race_date) OVER ({HORSE_HISTORY_WINDOW_SPEC}))",
            form=f"right(concat_ws('', {recent_figures_expr}), {FORM_LENGTH})",
        ),
    )
    return identified_runs.join(history, HORSE_DAY_KEY).select(
        *RUN_KEY, "horse_id", "prior_runs", "last_run", "form"
    )


def condition_records(runs: DataFrame) -> DataFrame:
    """Return each run with the horse's prior run and win counts for each of its course, distance and going."""
    dimensions = {
        "course": "course_id",
        "distance": "dist_f",
        "going": f"lower({trim_to_null('going')})",
    }
    identified_runs = materialize(
        runs.filter("horse_id IS NOT NULL").select(
            *RUN_KEY, *HORSE_DAY_KEY, "won", *aliased_columns(**dimensions)
        )
    )
    enriched_runs, total_cols = identified_runs, []
    for dimension in dimensions:
        agg_exprs = {
            f"{dimension}_runs": "count(*)",
            f"{dimension}_wins": "count_if(won)",
        }
        prior_totals = totals_before(
            identified_runs, ["horse_id", dimension], **agg_exprs
        )
        enriched_runs = enriched_runs.join(
            prior_totals, [*HORSE_DAY_KEY, dimension], "left"
        )
        total_cols += agg_exprs
    return enriched_runs.select(*RUN_KEY, "horse_id", *total_cols)


def trainer_spells(runs: DataFrame) -> DataFrame:
    """Group each horse's consecutive runs for one trainer into numbered spells, with the next spell's start date.

    Gaps-and-islands grouping is applied within each day first. A running total over the days then offsets each
    day's spell numbers.
    """
    intraday_spells = materialize(
        runs.dropna(subset=["horse_id", "trainer_id"])
        .withColumns(columns(moved=f"trainer_id != lag(trainer_id) {INTRADAY_WINDOW}"))
        .withColumns(columns(moves=f"count_if(moved) {INTRADAY_WINDOW}"))
        .groupBy(*HORSE_DAY_KEY, "moves", "trainer_id")
        .agg(*aliased_columns(runs="count(*)", wins="count_if(won)"))
    )
    daily_offsets = (
        intraday_spells.groupBy(*HORSE_DAY_KEY)
        .agg(
            *aliased_columns(
                day_moves="max(moves)",
                first="min_by(trainer_id, moves)",
                last="max_by(trainer_id, moves)",
            )
        )
        .withColumns(
            columns(
                opens_spell=f"int(NOT first <=> lag(last) OVER ({HORSE_HISTORY_WINDOW_SPEC}))"
            )
        )
        .select(
            *HORSE_DAY_KEY,
            "day_moves",
            *aliased_columns(
                first_spell=f"sum(opens_spell + day_moves) OVER ({HORSE_HISTORY_WINDOW_SPEC}) - day_moves",
                next_day=f"lead(race_date) OVER ({HORSE_HISTORY_WINDOW_SPEC})",
            ),
        )
    )
    return (
        intraday_spells.join(daily_offsets, HORSE_DAY_KEY)
        .groupBy(
            "horse_id",
            *aliased_columns(spell_no="int(first_spell + moves)"),
            "trainer_id",
        )
        .agg(
            *aliased_columns(
                first_date="min(race_date)",
                last_date="max(race_date)",
                change_date="max_by(if(moves < day_moves, race_date, next_day), race_date)",
                runs="sum(runs)",
                wins="sum(wins)",
            )
        )
    )
