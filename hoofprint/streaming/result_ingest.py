"""Incrementally ingest raw result pages into a results table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from hoofprint.functions.sql import to_ddl
from hoofprint.results.pages import (
    HEADER_RULES,
    RUNNER_RULES,
    select_current_pages,
    validate_fetches,
)
from hoofprint.results.rows import ROW_TYPES, result_rows
from hoofprint.sinks.batches import BatchStore
from hoofprint.streaming.job import UpsertJob

QUARANTINE_SCHEMA = "fetch_id bigint, url string, reason string"


class ResultIngestJob(UpsertJob):
    """Maintains one typed row per runner from each race's current page. A newer page replaces the whole race.

    Each race also stores a marker row with a null `line_no`, so that even a void page supersedes older pages.
    """

    STREAMED = ("result_pages",)
    KEYS = ("race_id",)
    SCHEMA = to_ddl(ROW_TYPES)

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "results": self.upserting(self.stream("result_pages"), self._newer_races)
        }

    def result(self) -> DataFrame:
        return self.table.read().filter("line_no IS NOT NULL")

    def quarantine(self) -> DataFrame:
        """Return all rejected fetches with their rejection reasons."""
        return self._unusable().read("fetches", QUARANTINE_SCHEMA)

    def _unusable(self) -> BatchStore:
        return BatchStore(self.spark, f"{self.output}/quarantine")

    def _newer_races(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        fetches = self.held(validate_fetches(batch_df, HEADER_RULES | RUNNER_RULES))
        rejected_fetches = fetches.filter("fault IS NOT NULL").selectExpr(
            "fetch_id", "url", "fault AS reason"
        )
        self._unusable().write_once(batch_id, "fetches", rejected_fetches)
        pages = self.table.newer(select_current_pages(fetches), "fetch_id")
        results = result_rows(pages, self.tables["courses"])
        return results.unionByName(
            pages.select("race_id", "fetch_id"), allowMissingColumns=True
        )
