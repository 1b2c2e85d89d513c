"""Upsert recaptured results into a stored table and detect changes between captures."""

from pyspark.sql import DataFrame, SparkSession

from hoofprint.archive.captures import get_current_headers, build_runs
from hoofprint.archive.runners import with_details, with_position
from hoofprint.functions.sql import columns, aliased_columns
from hoofprint.operators.rows import with_previous
from hoofprint.scratch import materialize
from hoofprint.sinks.keyed_table import KeyedTable

STORED_SCHEMA = "race_id bigint, line_no int, capture_id bigint, horse_id bigint, pos string, rpr int, amended boolean"


class RunnerTable:
    """A table of runners in which a newer capture replaces all rows for its race.

    A race without runs keeps a tombstone row with a null `line_no`, so an older capture cannot restore its runs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ["race_id"], STORED_SCHEMA)

    def merge(self, headers: DataFrame, lines: DataFrame) -> None:
        """Upsert the captures that are newer than the stored capture for their race. The merge is idempotent."""
        incoming = get_current_headers(headers).select("race_id", "capture_id")
        newer_captures = materialize(self.table.newer(incoming, "capture_id"))
        if newer_captures.isEmpty():
            return
        runs = with_details(build_runs(newer_captures.select("capture_id"), lines))
        updates = newer_captures.join(runs, "capture_id", "left")
        self.table.upsert(
            updates.withColumns(columns(amended="stored_version IS NOT NULL"))
        )

    def read(self) -> DataFrame:
        return self.table.read().filter("line_no IS NOT NULL")


def detect_amendments(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per capture and horse that changed since the race's previous capture."""
    captures = with_previous(
        headers.select("race_id", "capture_id"), ["race_id"], "capture_id", "capture_id"
    )
    capture_pairs = captures.filter("previous IS NOT NULL").selectExpr(
        "race_id",
        "capture_id AS later_id",
        "previous AS previous_id",
        "explode(array(previous, capture_id)) AS capture_id",
    )
    paired_lines = with_details(
        with_position(
            lines.filter("horse_id IS NOT NULL").join(capture_pairs, "capture_id")
        )
    )
    first_line_template = (
        "min_by(struct(pos, rpr), line_no) FILTER (WHERE capture_id = {})"
    )
    change_type_expr = """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                     WHEN NOT old.pos <=> new.pos THEN 'placing' WHEN NOT old.rpr <=> new.rpr THEN 'rating' END"""
    return (
        paired_lines.groupBy("later_id", "horse_id", "race_id", "previous_id")
        .agg(
            *aliased_columns(
                old=first_line_template.format("previous_id"),
                new=first_line_template.format("later_id"),
            )
        )
        .select(
            *aliased_columns(capture_id="later_id"),
            "horse_id",
            "race_id",
            "previous_id",
            *aliased_columns(
                change=change_type_expr,
                old_pos="old.pos",
                new_pos="new.pos",
                old_rpr="old.rpr",
                new_rpr="new.rpr",
            ),
        )
        .filter("change IS NOT NULL")
    )
