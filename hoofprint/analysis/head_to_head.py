"""Head-to-head results for pairs of horses that met more than once.

All pairs are generated only for races up to a maximum field size, which bounds the work per run. Oversized fields
occur only in bad data and are never fully expanded: they are probed for pairs known to have met in another race.
"""

from pyspark.sql import DataFrame

from hoofprint.functions.sql import aliased_columns
from hoofprint.scratch import materialize

MAX_REGULAR_FIELD_SIZE = 64
PAIR_KEY = ["horse_a", "horse_b"]
MATCHUP_COLUMNS = [*PAIR_KEY, "race_date", "place_a", "place_b"]


def _with_side_suffix(entries: DataFrame, side: str) -> DataFrame:
    return entries.withColumnsRenamed(
        {"horse_id": f"horse_{side}", "place": f"place_{side}"}
    )


def _regular_field_matchups(entries: DataFrame) -> DataFrame:
    return (
        entries.groupBy("race_id", "race_date")
        .agg(
            *aliased_columns(field="sort_array(collect_list(struct(horse_id, place)))")
        )
        .selectExpr("race_date", "field", "posexplode(field) AS (at, a)")
        .selectExpr("race_date", "a", "explode(slice(field, at + 2, size(field))) AS b")
        .select("a.horse_id", "b.horse_id", "race_date", "a.place", "b.place")
        .toDF(*MATCHUP_COLUMNS)
    )


def _oversized_field_matchups(
    entries: DataFrame, regular_matchups: DataFrame
) -> DataFrame:
    """Return matchups in oversized fields for pairs that also met in a regular field or another oversized one."""
    appearances = entries.select("horse_id", "race_id")
    race_pairs = appearances.join(
        appearances.toDF("horse_id", "other_race"), "horse_id"
    ).filter("race_id < other_race")
    repeat_pairs = _with_side_suffix(race_pairs, "a").join(
        _with_side_suffix(race_pairs, "b"), ["race_id", "other_race"]
    )
    candidate_pairs = (
        repeat_pairs.filter("horse_a < horse_b")
        .select(*PAIR_KEY)
        .union(regular_matchups.select(*PAIR_KEY))
        .distinct()
    )
    return (
        candidate_pairs.join(_with_side_suffix(entries, "a"), "horse_a")
        .join(_with_side_suffix(entries, "b"), ["horse_b", "race_id", "race_date"])
        .select(*MATCHUP_COLUMNS)
    )


def head_to_head(
    runs: DataFrame, largest_field: int = MAX_REGULAR_FIELD_SIZE
) -> DataFrame:
    """Count how often each horse in a pair finished ahead, deduplicating to each horse's first line per race."""
    entries = materialize(
        runs.filter("horse_id IS NOT NULL")
        .groupBy("race_id", "race_date", "horse_id")
        .agg(*aliased_columns(place="min_by(place, line_no)"))
    )
    oversized_races = (
        entries.groupBy("race_id").count().filter(f"count > {largest_field}")
    )
    if oversized_races.isEmpty():
        matchups = _regular_field_matchups(entries)
    else:
        matchups = _regular_field_matchups(
            entries.join(oversized_races, "race_id", "left_anti")
        )
        matchups = matchups.union(
            _oversized_field_matchups(
                entries.join(oversized_races, "race_id", "left_semi"), matchups
            )
        )
    return (
        matchups.groupBy(*PAIR_KEY)
        .agg(
            *aliased_columns(
                meetings="count(*)",
                a_ahead="count_if(nvl(place_a < place_b, place_a IS NOT NULL))",
                b_ahead="count_if(nvl(place_b < place_a, place_b IS NOT NULL))",
                undecided="count_if(place_a <=> place_b)",
                last_met="max(race_date)",
            )
        )
        .filter("meetings > 1")
    )
