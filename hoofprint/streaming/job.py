"""Base classes for streaming jobs: file sources, checkpoints, triggers and idempotent writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hoofprint.sinks.keyed_table import KeyedTable
from hoofprint.sources.tables import SCHEMAS, Tables

# Limit the micro-batch size so that a large backlog is split across batches.
BYTES_PER_BATCH = 256 << 30


class StreamJob(ABC):
    """A job that streams Parquet files from `<landing>/<table name>` for each table in `STREAMED`.

    Other tables are read from `tables`. Results and checkpoints are stored under `output`, so a job restarted
    with the same directories resumes where it stopped.
    """

    STREAMED: ClassVar[tuple[str, ...]]

    def __init__(self, tables: Tables, landing: str, output: str):
        self.spark = tables.spark
        self.tables = tables
        self.landing = landing
        self.output = output

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's unstarted stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        """Poll for new files every `interval`, such as '5 minutes'. If omitted, process available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return [
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{self.output}/checkpoints/{name}")
            .start()
            for name, writer in self.writers().items()
        ]

    def catch_up(self) -> None:
        """Process all available files, blocking until done."""
        queries = self.start()
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def stream(self, table: str, path: str | None = None) -> DataFrame:
        path = path or f"{self.landing}/{table}"
        reader = self.spark.readStream.schema(SCHEMAS[table]).option(
            "maxBytesPerTrigger", BYTES_PER_BATCH
        )
        # By default, Spark skips files more than a week older than the newest file it has seen.
        return reader.option("maxFileAge", "36500d").parquet(
            path, recursiveFileLookup=True
        )

    def woken_by(self, table: str, stream_df: DataFrame) -> DataFrame:
        """Make new files in `table` also trigger a (possibly empty) batch of `stream_df`, without adding rows."""
        if self.tables.is_given(table):
            return stream_df
        trigger_df = (
            self.stream(table, self.tables.pattern(table)).select().filter("false")
        )
        return stream_df.unionByName(trigger_df, allowMissingColumns=True)

    def appending(self, stream_df: DataFrame, name: str) -> DataStreamWriter:
        """Return a writer that appends each row exactly once to the Parquet table `<output>/<name>`."""
        return stream_df.writeStream.format("parquet").option(
            "path", f"{self.output}/{name}"
        )


class UpsertJob(StreamJob):
    """A job that upserts each batch by `KEYS` into an output table with `SCHEMA`."""

    KEYS: ClassVar[tuple[str, ...]]
    SCHEMA: ClassVar[str]

    def __init__(self, tables: Tables, landing: str, output: str):
        super().__init__(tables, landing, output)
        self.table = self.facts("table", self.KEYS, self.SCHEMA)
        self._held: list[DataFrame] = []

    def facts(
        self, name: str, keys: Sequence[str], schema: str, lookup: str | None = None
    ) -> KeyedTable:
        """Return the job's keyed table at `<output>/<name>`."""
        return KeyedTable(self.spark, f"{self.output}/{name}", keys, schema, lookup)

    def held(self, df: DataFrame) -> DataFrame:
        """Cache `df` for the current batch. Caching leaves no files behind, and lost partitions are recomputed."""
        self._held.append(df.persist())
        return df

    def result(self) -> DataFrame:
        return self.table.read()

    def upserting(
        self,
        stream_df: DataFrame,
        compute_changes: Callable[
            [DataFrame, int], DataFrame
        ] = lambda batch_df, batch_id: batch_df,
    ) -> DataStreamWriter:
        """Return a writer that upserts the output of `compute_changes` once per batch, even if Spark replays it."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.table.batches.has(batch_id):
                # The batch is already written, but stateful operators commit only when their output is consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            try:
                self.table.upsert(compute_changes(batch_df, batch_id), batch_id)
            finally:
                while self._held:
                    self._held.pop().unpersist()

        return stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
