"""Data integrity checks for all captures, including superseded and void ones."""

from pyspark.sql import DataFrame

from hoofprint.archive.captures import LINE_KEY
from hoofprint.archive.races import with_region
from hoofprint.archive.runners import with_position
from hoofprint.functions.race_cells import stated_runners
from hoofprint.functions.runner_cells import is_void
from hoofprint.functions.sql import literal, aliased_columns

# Maps each check to an expression for the size of the violation, which is 0 or null if the capture passes.
INTEGRITY_CHECKS = {
    "no_header": "int(race_id IS NULL)",
    "no_lines": "int(line_count IS NULL)",
    "unknown_course": "int(race_id IS NOT NULL AND region IS NULL)",
    "repeated_rows": "row_count - line_count",
    "repeated_horse": "lines_with_horse - horses",
    "missing_horse": "line_count - lines_with_horse",
    "no_winner": "int(NOT has_winner AND NOT void)",
    "ran_mismatch": f"{stated_runners('ran_text')} - line_count",
}


def find_integrity_violations(
    headers: DataFrame, lines: DataFrame, courses: DataFrame
) -> DataFrame:
    """Return one row per capture and failed check."""
    line_stats = (
        with_position(lines)
        .groupBy(*LINE_KEY, "horse_id", "won", *aliased_columns(void=is_void("pos")))
        .agg(*aliased_columns(copies="count(*)"))
    )
    capture_stats = line_stats.groupBy("capture_id").agg(
        *aliased_columns(
            row_count="sum(copies)",
            line_count="count(*)",
            lines_with_horse="count(horse_id)",
            horses="count(DISTINCT horse_id)",
            has_winner="max(won)",
            void="min_by(void, line_no)",
        )
    )
    stack_args = ", ".join(
        f"{literal(check_name)}, bigint({expr})"
        for check_name, expr in INTEGRITY_CHECKS.items()
    )
    return (
        with_region(headers, courses)
        .join(capture_stats, "capture_id", "full")
        .selectExpr(
            "capture_id",
            f"stack({len(INTEGRITY_CHECKS)}, {stack_args}) AS (fault, amount)",
        )
        .filter("amount != 0")
    )
