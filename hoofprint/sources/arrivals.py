"""A file-level change feed for tables that grow as new files land."""

from pyspark.sql import DataFrame

from hoofprint.sinks.keyed_table import KeyedTable
from hoofprint.sources.listings import FILE_KEY, FILE_SCHEMA, filter_by_files
from hoofprint.sources.tables import Tables


class FileArrivalTracker:
    """Assigns each file of a table to exactly one numbered batch and persists the assignments under `path`.

    Unlike a streaming file source, it can be advanced from inside another job's batch, and it detects rewritten files.
    """

    def __init__(self, tables: Tables, name: str, path: str):
        self.tables = tables
        self.name = name
        self._dealt = KeyedTable(tables.spark, path, ["path"], FILE_SCHEMA)

    def files_after(self, batch_no: int) -> DataFrame:
        """Return the table's files that are not assigned to any batch up to and including `batch_no`."""
        assigned_df = self._dealt.history().filter(f"batch_no <= {batch_no}")
        return self.tables.files(self.name).join(assigned_df, FILE_KEY, "left_anti")

    def batch(self, batch_no: int) -> DataFrame:
        """Read the files that were new when this batch was first requested. Other files are pruned from the scan."""
        self._dealt.upsert(self.files_after(batch_no - 1), batch_no)
        return filter_by_files(self.tables.scan(self.name), self._dealt.batch(batch_no))
