"""Append-only directories of numbered batches. Each assumes a single writer."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from hoofprint.files import HadoopFileSystem, publishing


def read_parquet(spark: SparkSession, schema: str, paths: Sequence[str]) -> DataFrame:
    """Read Parquet directories recursively, without partition discovery. Empty `paths` gives an empty DataFrame."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


class BatchStore:
    """Manages the batch directories `<label>-000001`, `<label>-000002`, ... under `path`, each published atomically."""

    def __init__(self, spark: SparkSession, path: str, label: str = "batch"):
        self.spark = spark
        self.path = path
        self.label = label
        self._files = HadoopFileSystem(spark, path)

    def numbers(self) -> list[int]:
        return sorted(
            map(self.number_of, self._files.glob(self.path, f"{self.label}-[0-9]*"))
        )

    def number_of(self, path: str) -> int:
        """Extract the batch number from a path."""
        return int(path.rpartition(f"/{self.label}-")[2].partition("/")[0])

    def next_number(self) -> int:
        return max(self.numbers(), default=0) + 1

    def folder(self, batch_no: int) -> str:
        return f"{self.path}/{self.label}-{batch_no:06d}"

    def has(self, batch_no: int) -> bool:
        return self._files.exists(self.folder(batch_no))

    def publishing(self, batch_no: int | None = None) -> AbstractContextManager[str]:
        """Return a context manager that atomically publishes batch `batch_no`, by default the next one."""
        return publishing(
            self.spark,
            self.folder(self.next_number() if batch_no is None else batch_no),
        )

    def write_once(self, batch_no: int, subdir: str, df: DataFrame) -> None:
        """Publish `df` as the only subdirectory of a batch. Does nothing if the batch already exists."""
        if not self.has(batch_no):
            with self.publishing(batch_no) as staging_dir:
                df.write.parquet(f"{staging_dir}/{subdir}")

    def parts(self, subdir: str) -> list[str]:
        """Return the path of `subdir` in every batch that contains it."""
        return self._files.glob(self.path, f"{self.label}-[0-9]*/{subdir}")

    def read(self, subdir: str, schema: str) -> DataFrame:
        return read_parquet(self.spark, schema, self.parts(subdir))
