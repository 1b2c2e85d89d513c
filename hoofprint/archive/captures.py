"""Select current captures, deduplicate runner lines and build runs from them."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame

from hoofprint.archive.races import located
from hoofprint.archive.runners import with_position
from hoofprint.functions.runner_cells import is_void
from hoofprint.functions.sql import aliased_columns
from hoofprint.operators.rows import first_per_key, latest
from hoofprint.sources.tables import Tables

RaceTransform = Callable[[DataFrame], DataFrame]

LINE_KEY = ["capture_id", "line_no"]
RUN_KEY = ["race_id", "line_no"]


def get_current_headers(headers: DataFrame) -> DataFrame:
    """Return the header of each race's current capture."""
    return latest(headers, ["race_id"], ["capture_id"])


def deduplicate_runner_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines and parse their finishing positions. Duplicates are dropped before and after the shuffle."""
    return with_position(first_per_key(lines, LINE_KEY, ["line_no"]))


def find_void_captures(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy("capture_id")
        .agg(*aliased_columns(void=f"min_by({is_void('pos')}, line_no)"))
        .filter("void")
        .select("capture_id")
    )


def build_runs(races: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the runs for the given current headers, including all race columns.

    The lines are scanned once. After deduplication, a single shuffle by capture is reused to filter out void
    captures, join the headers and evaluate any downstream window partitioned by capture.
    """
    is_void_expr = (
        f"first({is_void('pos')}) OVER (PARTITION BY capture_id ORDER BY line_no)"
    )
    valid_lines = (
        deduplicate_runner_lines(lines)
        .selectExpr("*", f"{is_void_expr} AS _void")
        .filter("NOT _void")
        .drop("_void")
    )
    return valid_lines.join(races, "capture_id")


def load_archived_runs(tables: Tables, *race_transforms: RaceTransform) -> DataFrame:
    """Load all archived runs, with the race columns added by the given `hoofprint.archive.races` transforms."""
    races = reduce(
        DataFrame.transform,
        race_transforms,
        get_current_headers(tables["race_headers"]),
    )
    return build_runs(races, tables["runner_lines"])


def load_runs_with_venue(tables: Tables, *race_transforms: RaceTransform) -> DataFrame:
    """Load runs as `load_archived_runs` does, adding each race's venue, region and off time."""
    return load_archived_runs(
        tables, partial(located, courses=tables["courses"]), *race_transforms
    )


def with_line_count(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `line_count`, the number of distinct lines in each header's capture."""
    line_counts = lines.groupBy("capture_id").agg(
        *aliased_columns(line_count="int(count(DISTINCT line_no))")
    )
    return headers.join(line_counts, "capture_id", "left").fillna(0, ["line_count"])
