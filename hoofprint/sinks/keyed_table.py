"""A Parquet table whose upsert and lookup costs scale with the data touched, not with the length of its history."""

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from hoofprint.files import HadoopFileSystem
from hoofprint.functions.sql import Expr, columns
from hoofprint.operators.ranges import build_range_filter
from hoofprint.sinks.batches import BatchStore, read_parquet

BATCHES_PER_SNAPSHOT = 50
PARTITION_BYTES = 8 << 20
# A batch above this size in bytes is compacted into partitions immediately.
LARGE_BATCH = 16 * PARTITION_BYTES
# Number of consecutive ids that share a partition, since ids issued together tend to be looked up together.
NEIGHBOURS = 64
# Parquet skips pages using min/max statistics, so a lookup in a sorted file reads about this many rows.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


class Snapshot(NamedTuple):
    """Metadata for a snapshot: the latest rows of the batches in (`after`, `number`], hashed into `partitions`."""

    number: int
    after: int
    partitions: int


class KeyedTable:
    """A merge-on-read table in which an upsert replaces all rows of a key. It assumes a single writer.

    An upsert appends only the changed keys, and reads take each key from the latest batch that contains it. Recent
    batches are periodically compacted into a snapshot, hash-partitioned by the `lookup` column (by default the first
    key). An older snapshot is not rewritten until a comparable amount of newer data has accumulated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str,
        lookup: str | None = None,
    ):
        self.spark = spark
        self.keys = list(keys)
        self.schema = schema
        self.lookup = lookup or keys[0]
        self.batches = BatchStore(spark, path)
        self.snapshots = BatchStore(spark, path, "snapshot")
        self._files = HadoopFileSystem(spark, path)

    def is_new(self) -> bool:
        return not any(self._layers())

    def next_number(self) -> int:
        return max(self.batches.next_number(), self.snapshots.next_number())

    def folders(self) -> list[str]:
        """Return the directories of the active snapshots and batches. All others can be expired."""
        return self._folders(*self._layers())

    def history(self) -> DataFrame:
        """Return the current rows and some superseded ones, with their `batch_no`. Requires no shuffle."""
        return self._read(self.folders())

    def batch(self, batch_no: int) -> DataFrame:
        """Return the rows written by a single upsert."""
        return read_parquet(self.spark, self.schema, [self.batches.folder(batch_no)])

    def history_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the history of the `lookup` values in `keys_df`, pruning all other partitions."""
        snapshots, recent_batches = self._layers()
        if not snapshots and not recent_batches:
            return self._read([])
        paths = self._folders(
            [snapshot for snapshot in snapshots if snapshot.partitions == 1],
            recent_batches,
        )
        if partitioned := [
            snapshot for snapshot in snapshots if snapshot.partitions > 1
        ]:
            partition_sets = keys_df.selectExpr(
                *(f"collect_set({self._partition(s.partitions)})" for s in partitioned)
            ).first()
            for snapshot, partition_ids in zip(partitioned, partition_sets):
                paths += self._files.partitions(
                    self.snapshots.folder(snapshot.number), "part", partition_ids
                )
        range_filter, _ = build_range_filter(keys_df, self.lookup)
        lookup_df = keys_df.selectExpr(f"{self.lookup} AS _wanted").distinct()
        return (
            self._read(paths)
            .filter(range_filter)
            .join(lookup_df, F.expr(f"{self.lookup} <=> _wanted"), "left_semi")
        )

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally restricted to the `lookup` values in `keys_df`."""
        return self._newest(
            self.history() if keys_df is None else self.history_of(keys_df)
        ).drop("batch_no")

    def upsert(self, df: DataFrame, batch_no: int | None = None) -> None:
        """Insert or replace the rows of each key in `df`. An already committed `batch_no` is not applied again."""
        number = self.next_number() if batch_no is None else batch_no
        if not self.batches.has(number):
            batch_df = df.to(StructType.fromDDL(self.schema)).withColumns(
                columns(batch_no=f"{number}L")
            )
            with self.batches.publishing(number) as staging_dir:
                batch_df.sortWithinPartitions(self.lookup).write.options(
                    **SMALL_PAGE_OPTIONS
                ).parquet(staging_dir)
        if (
            number
            and number % BATCHES_PER_SNAPSHOT == 0
            or self._files.size(self.batches.folder(number)) > LARGE_BATCH
        ):
            self.compact()

    def newer(self, df: DataFrame, version_col: str) -> DataFrame:
        """Return rows whose key is new or whose `version_col` exceeds the stored value, added as `stored_version`."""
        stored_df = (
            self.history_of(df)
            .groupBy(*self.keys)
            .max(version_col)
            .toDF(*self.keys, "stored_version")
        )
        return df.join(stored_df, self.keys, "left").filter(
            f"stored_version IS NULL OR {version_col} > stored_version"
        )

    def compact(self) -> None:
        """Merge the recent batches and, newest first, each snapshot at most twice the size of all newer data.

        Active snapshots therefore at least double in size from newest to oldest, and a row is rewritten O(log n) times.
        """
        snapshots, recent_batches = self._layers()
        if not recent_batches:
            return
        paths = self._folders([], recent_batches)
        total_bytes = sum(map(self._files.size, paths))
        while (
            snapshots
            and (
                snapshot_bytes := self._files.size(
                    self.snapshots.folder(snapshots[0].number)
                )
            )
            <= 2 * total_bytes
        ):
            paths.append(self.snapshots.folder(snapshots.pop(0).number))
            total_bytes += snapshot_bytes
        snapshot = Snapshot(
            recent_batches[-1],
            snapshots[0].number if snapshots else -1,
            math.ceil(total_bytes / PARTITION_BYTES),
        )
        history_df = self._read(paths).withColumns(
            columns(part=self._partition(snapshot.partitions))
        )
        with self.snapshots.publishing(snapshot.number) as staging_dir:
            partitioned_df = history_df.repartitionByRange("part", *self.keys)
            sorted_df = self._newest(partitioned_df, "part").sortWithinPartitions(
                "part", self.lookup
            )
            sorted_df.write.options(**SMALL_PAGE_OPTIONS).parquet(
                staging_dir, partitionBy="part"
            )
            self._files.write_text(
                f"{staging_dir}/_snapshot.json", json.dumps(snapshot._asdict())
            )

    def _layers(self) -> tuple[list[Snapshot], list[int]]:
        """Return the active snapshots, newest first, and the numbers of the uncompacted batches."""
        snapshots, snapshot_no = [], max(self.snapshots.numbers(), default=-1)
        recent_batches = [
            batch_no for batch_no in self.batches.numbers() if batch_no > snapshot_no
        ]
        while snapshot_no >= 0:
            metadata_json = self._files.read_text(
                f"{self.snapshots.folder(snapshot_no)}/_snapshot.json"
            )
            snapshots.append(Snapshot(**json.loads(metadata_json)))
            snapshot_no = snapshots[-1].after
        return snapshots, recent_batches

    def _folders(
        self, snapshots: Sequence[Snapshot], batches: Sequence[int]
    ) -> list[str]:
        return [
            *(self.snapshots.folder(snapshot.number) for snapshot in snapshots),
            *map(self.batches.folder, batches),
        ]

    def _read(self, paths: Sequence[str]) -> DataFrame:
        return read_parquet(self.spark, f"{self.schema}, batch_no bigint", paths)

    def _newest(self, history_df: DataFrame, *partition_cols: str) -> DataFrame:
        """Keep each key's latest batch. Pass any key-derived columns that partition the input to avoid a shuffle."""
        rank_expr = f"rank() OVER (PARTITION BY {', '.join([*partition_cols, *self.keys])} ORDER BY batch_no DESC)"
        return (
            history_df.withColumns(columns(_age=rank_expr))
            .filter("_age = 1")
            .drop("_age")
        )

    def _partition(self, num_partitions: int) -> Expr:
        is_integral = isinstance(
            StructType.fromDDL(self.schema)[self.lookup].dataType, IntegralType
        )
        return f"pmod(xxhash64({f'{self.lookup} div {NEIGHBOURS}' if is_integral else self.lookup}), {num_partitions})"
