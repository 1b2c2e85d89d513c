"""Build and read typed race and runner tables covering the full archive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hoofprint.archive.captures import (
    LINE_KEY,
    get_current_headers,
    deduplicate_runner_lines,
    find_void_captures,
    with_line_count,
)
from hoofprint.archive.races import typed_races
from hoofprint.archive.runners import typed_runners
from hoofprint.errors import InvalidRequest
from hoofprint.functions.runner_cells import sex
from hoofprint.functions.sql import columns, aliased_columns
from hoofprint.scratch import materialize
from hoofprint.session import run_concurrently, get_shuffle_partitions
from hoofprint.sinks.batches import BatchStore
from hoofprint.sources.tables import Tables

PARTITION_COLUMNS = ("year", "region")

RACE_SCHEMA = """
    race_id bigint, capture_id bigint, race_date date, off string, course_id string, course string,
    course_detail string, race_name string, race_type string, race_code string, race_class string,
    pattern string, age_band string, rating_band string, sex_rest string, dist string, dist_f double,
    dist_m int, dist_y int, going string, surface string, lps int, winning_secs double, ran int,
    year int, region string"""

RUNNER_SCHEMA = """
    race_id bigint, line_no int, capture_id bigint, race_date date, pos string, place int, won boolean,
    non_finisher boolean, finish_status string, num int, draw int, btn double, ovr_btn double,
    adjusted double, secs double, time_text string, horse_id bigint, horse string, age int, sex string,
    wgt string, lbs int, hg string, sp string, dec_odds double, jockey_id bigint, jockey string,
    trainer_id bigint, trainer string, owner_id bigint, owner string, prize double, ofr int, rpr int, ts int,
    sire_id bigint, sire string, dam_id bigint, dam string, damsire_id bigint, damsire string,
    comment_text string, year int, region string"""


@dataclass(frozen=True)
class TypedArchive:
    """A published build of the typed tables. Filters on `year` or `region` use partition pruning."""

    spark: SparkSession
    folder: str

    @classmethod
    def newest(cls, spark: SparkSession, path: str) -> "TypedArchive":
        builds = BatchStore(spark, path, "build")
        if not builds.numbers():
            raise InvalidRequest(f"No typed tables have been built below {path}.")
        return cls(spark, builds.folder(builds.next_number() - 1))

    def races(self) -> DataFrame:
        return self.spark.read.schema(RACE_SCHEMA).parquet(f"{self.folder}/races")

    def runners(self) -> DataFrame:
        return self.spark.read.schema(RUNNER_SCHEMA).parquet(f"{self.folder}/runners")

    def runs(self) -> DataFrame:
        """Join runners to their races, producing the input for the reports in `hoofprint.analysis`."""
        return self.runners().join(
            self.races().drop("race_id", "race_date", *PARTITION_COLUMNS), "capture_id"
        )

    def quarantine(self) -> DataFrame:
        """Return runner lines with no header and current headers with no runner lines."""
        return self.spark.read.parquet(f"{self.folder}/quarantine")

    def unreadable_cells(self) -> DataFrame:
        """Return distance and sex cells that failed to parse. Their rows remain in the tables with a null value."""
        return self.spark.read.parquet(f"{self.folder}/unreadable_cells")


def find_unparseable_distances(races: DataFrame) -> DataFrame:
    return races.filter("dist_f IS NULL").select(
        "race_id", *aliased_columns(cell="'distance'", text="distance")
    )


def _build_quarantine(tables: Tables, races: DataFrame) -> DataFrame:
    orphan_lines = tables["runner_lines"].join(
        tables["race_headers"], "capture_id", "left_anti"
    )
    empty_races = races.filter("line_count = 0").selectExpr(
        "capture_id", "race_id", "'no_lines' AS reason"
    )
    return (
        orphan_lines.selectExpr(*LINE_KEY, "'no_header' AS reason")
        .distinct()
        .unionByName(empty_races, allowMissingColumns=True)
    )


def _build_sharded_races(tables: Tables, num_shards: int) -> DataFrame:
    """Parse the current, non-void headers and assign the `shard` used to write each race and its runners.

    Races are range-partitioned into evenly sized shards, ordered by the partition columns, so a small partition
    is written to one file and a large one to many.
    """
    lines = tables["runner_lines"]
    headers = with_line_count(get_current_headers(tables["race_headers"]), lines)
    races = typed_races(
        headers.join(find_void_captures(lines), "capture_id", "left_anti"),
        tables["courses"],
    )
    target_schema = StructType.fromDDL(
        f"{RACE_SCHEMA}, distance string, line_count int"
    )
    materialized_races = materialize(
        races.withColumns(columns(year="year(race_date)")).to(target_schema)
    )
    partitioned_races = materialized_races.repartitionByRange(
        num_shards, *PARTITION_COLUMNS, "race_id"
    )
    return materialize(
        partitioned_races.withColumns(columns(shard="spark_partition_id()"))
    )


def _write_table(df: DataFrame, schema: str, path: str) -> None:
    df.to(StructType.fromDDL(schema)).write.partitionBy(*PARTITION_COLUMNS).parquet(
        path
    )


def _find_unparseable_cells(races: DataFrame, lines: DataFrame) -> DataFrame:
    invalid_sex_lines = lines.filter(f"{sex('colour_sex')} IS NULL").join(
        races, "capture_id"
    )
    return (
        invalid_sex_lines.select(
            "race_id",
            "line_no",
            *aliased_columns(cell="'colour_sex'", text="colour_sex"),
        )
        .distinct()
        .unionByName(find_unparseable_distances(races), allowMissingColumns=True)
    )


def build_typed_tables(tables: Tables, path: str) -> TypedArchive:
    """Build the typed race and runner tables and publish them together as a new build. Excludes races with no runs."""
    spark = tables.spark
    lines = tables["runner_lines"]
    num_shards = get_shuffle_partitions(spark)
    headers = _build_sharded_races(tables, num_shards)
    races = headers.filter("line_count > 0").repartitionById(num_shards, "shard")
    # Partition by shard so that the per-race window and the output file layout share a single shuffle.
    runs = (
        deduplicate_runner_lines(lines)
        .join(headers, "capture_id")
        .repartitionById(num_shards, "shard")
    )
    runners = typed_runners(runs, result_key="shard, capture_id")
    with BatchStore(spark, path, "build").publishing() as build_dir:
        run_concurrently(
            spark,
            lambda: _write_table(runners, RUNNER_SCHEMA, f"{build_dir}/runners"),
            lambda: _write_table(races, RACE_SCHEMA, f"{build_dir}/races"),
            lambda: _build_quarantine(tables, headers).write.parquet(
                f"{build_dir}/quarantine"
            ),
            lambda: _find_unparseable_cells(headers, lines).write.parquet(
                f"{build_dir}/unreadable_cells"
            ),
        )
    return TypedArchive.newest(spark, path)
