"""Bucketed, sorted copies of a table, so that joins and windows on the bucket key need no shuffle.

<copy>/build-000001/
    rows/         one sorted file per bucket
    files/        manifest of the source files for those rows
    layout.json   the builds that make up the full copy, ending with this one
"""

import hashlib
import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hoofprint.files import HadoopFileSystem
from hoofprint.functions.sql import literal
from hoofprint.scratch import materialize, materialize_at, materialize_with_metrics
from hoofprint.sinks.batches import BatchStore, read_parquet
from hoofprint.sources.listings import (
    FILE_KEY,
    FILE_SCHEMA,
    FINGERPRINT_EXPR,
    list_files,
    filter_by_files,
)


class BucketLayout(NamedTuple):
    """A copy's bucket count, source fingerprint (`sources`), active `builds` and source bytes per build (`sizes`)."""

    buckets: int
    sources: int | None
    builds: list[int]
    sizes: list[int]


class BucketedCopy:
    """An incremental copy, under `path`, of the Parquet files at `sources`, bucketed by the first of `sort_cols`.

    Spark only supports bucketing through a catalog, so on read the builds are registered as partitions of a single
    external table. Each task then reads the same bucket from every build.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sources: Sequence[str],
        schema: str,
        sort_cols: Sequence[str],
    ):
        self.spark = spark
        self.sources = sources
        self.schema = schema
        self.order = sort_cols
        self._files = HadoopFileSystem(spark, path)
        self._builds = BatchStore(spark, self._files.qualified(path), "build")

    def current(self) -> DataFrame | None:
        """Return the copy, or None if it does not exist or the sources have changed since the last refresh."""
        layout = self._layout()
        if not layout.builds or layout.sources != self._fingerprint():
            return None
        table = self._declared(
            self._builds.folder(layout.builds[-1]),
            layout.buckets,
            "PARTITIONED BY (_build int)",
        )
        partition_specs = (
            f"PARTITION (_build = {n}) LOCATION {literal(self._part(n, 'rows'))}"
            for n in layout.builds
        )
        self.spark.sql(
            f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )
        return self.spark.table(table).drop("_build")

    def folders(self) -> list[str]:
        """Return the directories of the active builds. All others can be expired."""
        return [self._builds.folder(build_no) for build_no in self._layout().builds]

    def refresh(self, num_buckets: int) -> None:
        """Add a build for the source files not yet covered, unless the copy is up to date and has `num_buckets`.

        A build is rewritten if one of its source files was modified or deleted, or if it is at most twice the size of
        all newer data. After n refreshes, a bucket has O(log n) files and a row has been rewritten O(log n) times.
        """
        layout, listing_df = self._layout(), list_files(
            self.spark, self.sources
        ).select(*FILE_KEY)
        files_df, metrics = materialize_with_metrics(
            materialize, listing_df, sources=FINGERPRINT_EXPR, bytes="nvl(sum(size), 0)"
        )
        if (layout.buckets, layout.sources) == (num_buckets, metrics["sources"]):
            return
        retained_sizes = {
            build_no: size
            for build_no, size in zip(layout.builds, layout.sizes)
            if layout.buckets == num_buckets
            and self._files_in([build_no]).join(files_df, FILE_KEY, "anti").isEmpty()
        }
        while retained_sizes and retained_sizes[max(retained_sizes)] <= 2 * (
            metrics["bytes"] - sum(retained_sizes.values())
        ):
            del retained_sizes[max(retained_sizes)]

        build_no = self._builds.next_number()
        build_sizes = retained_sizes | {
            build_no: metrics["bytes"] - sum(retained_sizes.values())
        }
        with self._builds.publishing(build_no) as staging_dir:
            pending_df = materialize_at(
                f"{staging_dir}/files",
                files_df.join(self._files_in(list(retained_sizes)), FILE_KEY, "anti"),
            )
            self._write(f"{staging_dir}/rows", pending_df, num_buckets)
            layout = BucketLayout(
                num_buckets,
                metrics["sources"],
                list(build_sizes),
                list(build_sizes.values()),
            )
            self._files.write_text(
                f"{staging_dir}/layout.json", json.dumps(layout._asdict())
            )

    def _write(self, location: str, files_df: DataFrame, num_buckets: int) -> None:
        self._files.make_folder(location)
        staging_table = self._declared(location, num_buckets)
        source_df = self.spark.read.schema(self.schema).parquet(*self.sources)
        filter_by_files(source_df, files_df).select(source_df.columns).repartition(
            num_buckets, self.order[0]
        ).write.insertInto(staging_table)
        self.spark.sql(f"DROP TABLE {staging_table}")

    def _layout(self) -> BucketLayout:
        for build_no in self._builds.numbers()[-1:]:
            return BucketLayout(
                **json.loads(self._files.read_text(self._part(build_no, "layout.json")))
            )
        return BucketLayout(0, None, [], [])

    def _part(self, build_no: int, name: str) -> str:
        return f"{self._builds.folder(build_no)}/{name}"

    def _files_in(self, builds: Sequence[int]) -> DataFrame:
        return read_parquet(
            self.spark,
            FILE_SCHEMA,
            [self._part(build_no, "files") for build_no in builds],
        )

    def _fingerprint(self) -> int:
        return (
            list_files(self.spark, self.sources).selectExpr(FINGERPRINT_EXPR).first()[0]
        )

    def _declared(
        self, location: str, num_buckets: int, partition_clause: str = ""
    ) -> str:
        table = f"hoofprint_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table} ({self.schema}) USING parquet {partition_clause}
                CLUSTERED BY ({self.order[0]}) SORTED BY ({', '.join(self.order)}) INTO {num_buckets} BUCKETS
                LOCATION {literal(location)}"""
        )
        return table
