"""Reports on courses and regions: standard times, the draw, and the volume of racing."""

from pyspark.sql import DataFrame

from hoofprint.archive.captures import RUN_KEY
from hoofprint.functions.runner_cells import is_favourite
from hoofprint.functions.sql import columns, aliased_columns
from hoofprint.scratch import materialize

MIN_TIMED_RACES = 3
MIN_DRAW_FIELD_SIZE = 8
ACTIVITY_DIMENSIONS = ["region", "year", "race_type"]


def compute_speed_ratings(runs: DataFrame) -> DataFrame:
    """Each timed run against the standard time of its course and distance, allowing for that day's track.

    Both medians are exact. Spark's median keeps a count per distinct value and merges those counts across
    tasks, and times come in hundredths of a second, so a busy course costs no more memory than a quiet one.
    """
    track_key = ["course_id", "dist_f", "race_type"]
    meeting_key = ["course_id", "race_date"]
    materialized = materialize(
        runs.select(*RUN_KEY, *track_key, "race_date", "winning_secs", "secs")
    )
    timed_runs = materialized.filter(
        "dist_f > 0 AND race_type IS NOT NULL AND winning_secs > 0"
    )
    races = timed_runs.select(
        "race_id", *track_key, "race_date", "winning_secs"
    ).distinct()
    standard_times = materialize(
        races.groupBy(*track_key)
        .agg(*aliased_columns(standard_secs="median(winning_secs)", races="count(*)"))
        .filter(f"races >= {MIN_TIMED_RACES}")
    )
    allowances = (
        races.join(standard_times, track_key)
        .groupBy(*meeting_key)
        .agg(*aliased_columns(allowance="median(winning_secs / standard_secs)"))
    )
    return (
        timed_runs.filter("secs > 0")
        .join(standard_times, track_key)
        .join(allowances, meeting_key)
        .select(
            *RUN_KEY,
            "standard_secs",
            "allowance",
            *aliased_columns(figure="100 * standard_secs * allowance / secs"),
        )
    )


def stall_bias(runs: DataFrame) -> DataFrame:
    """Compare actual and expected wins for the low, middle and high third of the stalls, by course and distance."""
    race_partition = "PARTITION BY capture_id"
    return (
        runs.filter("race_type = 'Flat'")
        .withColumns(
            columns(
                field=f"count(*) OVER ({race_partition})",
                drawn=f"count(draw) OVER ({race_partition})",
                winners=f"count_if(won) OVER ({race_partition})",
                drawn_lower=f"rank() OVER ({race_partition} ORDER BY draw) - 1L",
            )
        )
        .filter(f"field >= {MIN_DRAW_FIELD_SIZE} AND drawn = field AND winners > 0")
        .groupBy(
            "course_id",
            "dist_f",
            *aliased_columns(stall_third="int(3 * drawn_lower div field) + 1"),
        )
        .agg(
            *aliased_columns(
                races="count(DISTINCT capture_id)",
                runs="count(*)",
                wins="count_if(won)",
                expected_wins="sum(winners / field)",
            )
        )
        .withColumns(columns(impact="wins / expected_wins"))
    )


def activity(runs: DataFrame) -> DataFrame:
    """Count races, runs, horses and winning favourites by region, year and type. Rollup totals are labelled '*'.

    Before the rollup, a single pass pre-aggregates the runs to one row per race and one row per horse and group.
    """
    dimension_exprs = {
        "region": "region",
        "year": "string(year(race_date))",
        "race_type": "race_type",
    }
    labelled_runs = runs.withColumns(
        columns(
            **{
                name: f"nvl({expr}, 'UNKNOWN')"
                for name, expr in dimension_exprs.items()
            },
            favourite_won=f"won AND {is_favourite('sp')}",
        )
    )
    pre_aggregated = labelled_runs.groupingSets(
        [[*ACTIVITY_DIMENSIONS, "race_id"], [*ACTIVITY_DIMENSIONS, "horse_id"]],
        *ACTIVITY_DIMENSIONS,
        "race_id",
        "horse_id",
    ).agg(
        *aliased_columns(
            field="count(*)",
            fallers="count_if(non_finisher)",
            favourite_won="max(favourite_won)",
        )
    )
    race_filter = "FILTER (WHERE race_id IS NOT NULL)"
    totals = pre_aggregated.rollup(*ACTIVITY_DIMENSIONS).agg(
        *aliased_columns(
            depth=f"{len(ACTIVITY_DIMENSIONS)} - bit_count(grouping_id())",
            races="count(race_id)",
            runs=f"sum(field) {race_filter}",
            horses="count(DISTINCT horse_id)",
            non_finishers=f"sum(fallers) {race_filter}",
            favourite_wins=f"count_if(favourite_won) {race_filter}",
        )
    )
    volume_cols = ["races", "runs", "horses", "runs / races AS mean_field"]
    return totals.fillna("*").selectExpr(
        "depth", *ACTIVITY_DIMENSIONS, *volume_cols, "non_finishers", "favourite_wins"
    )
