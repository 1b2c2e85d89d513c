"""An index of fetch locations by race or horse, so that selective queries need not scan every fetched URL."""

from pyspark.sql import DataFrame

from hoofprint.functions.sql import literal, aliased_columns
from hoofprint.scratch import checkpoint
from hoofprint.sinks.keyed_table import KeyedTable
from hoofprint.sources import fetches
from hoofprint.sources.arrivals import FileArrivalTracker
from hoofprint.sources.listings import build_file_filter
from hoofprint.sources.tables import Tables

# The tables that can be indexed, each with its URL template and lookup key.
INDEXED_TABLES = {
    "result_pages": (fetches.RESULT_URL, "race_id"),
    "card_pages": (fetches.CARD_PAGE_URL, "race_id"),
    "card_runners": (fetches.CARD_RUNNERS_URL, "race_id"),
    "card_stats": (fetches.CARD_STATS_URL, "race_id"),
    "horse_profiles": (fetches.PROFILE_URL, "horse_id"),
}


class FetchIndex:
    """The index of one of the `INDEXED_TABLES`. Jobs only read it, so any number of them can share it.

    It is keyed by id rather than date, because a race's latest page applies regardless of the date in its URL.
    """

    def __init__(self, tables: Tables, name: str):
        self.tables = tables
        self.name = name
        self.form, self.key = INDEXED_TABLES[name]
        path = f"{tables.indexes}/{name}"
        schema = f"{self.key} bigint, fetch_id bigint, http_status int, path string, modified bigint"
        self.entries = KeyedTable(
            tables.spark, f"{path}/entries", [self.key, "fetch_id"], schema
        )
        self._arrivals = FileArrivalTracker(tables, name, f"{path}/files")

    def refresh(self) -> None:
        """Index the fetches in files that have landed since the last refresh. Response bodies are not read."""
        batch_no = self.entries.next_number()
        self.entries.upsert(self.form.fitting(self._arrivals.batch(batch_no)), batch_no)

    def inventory(self) -> DataFrame:
        """Return the fetch count, failure count and latest successful fetch id for each race or horse."""
        is_failed = "http_status != 200"
        count_aggs = aliased_columns(
            fetches="count(*)", failures=f"count_if({is_failed})"
        )
        latest_agg = aliased_columns(
            current_fetch_id=f"max(if({is_failed}, NULL, fetch_id))"
        )
        return (
            self.entries.read()
            .groupBy(*aliased_columns(source=literal(self.name), entity_id=self.key))
            .agg(*count_aggs, *latest_agg)
        )

    def fetches_of(self, keys_df: DataFrame) -> DataFrame:
        """Prune the table to a superset of the fetches whose key is in `keys_df`, without scanning URLs.

        Files that landed after the last refresh are read in full, so a stale index is slower but never misses rows.
        """
        unindexed_filter = build_file_filter(
            self._arrivals.files_after(self.entries.next_number() - 1)
        )
        table_df = self.tables.reopened(self.name)
        entries_df = checkpoint(self.entries.history_of(checkpoint(keys_df)))
        indexed_df = fetches.prune_by_fetch_ids(
            table_df.filter(build_file_filter(entries_df) & ~unindexed_filter),
            entries_df.select("fetch_id"),
        )
        return indexed_df.select(table_df.columns).union(
            table_df.filter(unindexed_filter)
        )


def read_fetches(tables: Tables, name: str, keys_df: DataFrame | None) -> DataFrame:
    """Read a fetch table. If it is indexed, fetches whose key is not in `keys_df` may be pruned."""
    if keys_df is None or tables.is_given(name):
        return tables[name]
    index = FetchIndex(tables, name)
    return tables[name] if index.entries.is_new() else index.fetches_of(keys_df)
