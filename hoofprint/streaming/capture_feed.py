"""A change feed that tracks the current capture of each race."""

from pyspark.sql import DataFrame

from hoofprint.archive.captures import get_current_headers
from hoofprint.sinks.keyed_table import KeyedTable
from hoofprint.sources.arrivals import FileArrivalTracker
from hoofprint.sources.tables import Tables

RACE_STATE_SCHEMA = (
    "race_id bigint, capture_id bigint, race_date date, stored_version bigint"
)
CHANGE_SCHEMA = "capture_id bigint, race_id bigint, race_date date, is_current boolean"


class CaptureChangeFeed:
    """Tracks changes to `race_headers` in numbered batches, storing its state under `path`.

    Each batch reads only the files that arrived since the previous one. If the table is overridden with a DataFrame,
    there are no files to track, so it is read in full.
    """

    def __init__(self, tables: Tables, path: str):
        self.tables = tables
        self._arrivals = FileArrivalTracker(tables, "race_headers", f"{path}/files")
        self._races = KeyedTable(
            tables.spark, f"{path}/races", ["race_id"], RACE_STATE_SCHEMA
        )
        self._changes = KeyedTable(
            tables.spark, f"{path}/changes", ["capture_id"], CHANGE_SCHEMA
        )

    def advance(self, batch_id: int) -> DataFrame:
        """Process a batch and return the captures that became current or were superseded. Idempotent per batch."""
        is_overridden = self.tables.is_given("race_headers")
        headers = (
            self.tables["race_headers"]
            if is_overridden
            else self._arrivals.batch(batch_id)
        )
        self._races.upsert(
            self._races.newer(get_current_headers(headers), "capture_id"), batch_id
        )
        changes = self._races.batch(batch_id).selectExpr(
            "race_id",
            "race_date",
            "stack(2, capture_id, true, stored_version, false) AS (capture_id, is_current)",
        )
        self._changes.upsert(changes.filter("capture_id IS NOT NULL"), batch_id)
        return self._changes.batch(batch_id)

    def current(self, capture_keys: DataFrame) -> DataFrame:
        """Return `capture_id`, `race_id` and `race_date` for the captures in `capture_keys` that are current."""
        return self._changes.read(capture_keys).filter("is_current").drop("is_current")
