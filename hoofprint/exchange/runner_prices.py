"""Incrementally maintained table of archive runs matched to exchange prices.

    <table>/runs/      each race's runs with their prices; a race without runs has one placeholder row
    <table>/sources/   the matched version of each price file, and every block the file has ever contained
    <table>/regions/   the region used to match each course
    <table>/race_headers/, runner_lines/   the archive files already processed

A run's price depends only on its race and the price records with the same blocking key. A race is therefore
rematched only if the archive has new rows for it, its course's region has changed, or a new version of a price
file has added or removed a record in its block.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame

from hoofprint.archive.captures import RUN_KEY, get_current_headers, build_runs
from hoofprint.archive.races import located, with_venue
from hoofprint.exchange.matching import (
    BLOCK_NAME_KEY,
    with_stored_prices,
    with_match_name,
)
from hoofprint.exchange.records import BLOCKING_KEY, PRICE_COLUMNS
from hoofprint.exchange.store import VERSION, VERSION_SCHEMA, PriceSnapshot, PriceTable
from hoofprint.functions.sql import columns, aliased_columns, to_ddl
from hoofprint.operators.ranges import build_range_filter
from hoofprint.scratch import materialize, materialize_with_metrics
from hoofprint.session import run_concurrently
from hoofprint.sinks.batches import read_parquet
from hoofprint.sinks.keyed_table import KeyedTable
from hoofprint.sources.arrivals import FileArrivalTracker
from hoofprint.sources.tables import ARCHIVE_TABLES, Tables

RUN_PRICES_SCHEMA = f"""race_id bigint, line_no int, horse_id bigint, price_line_id bigint, {VERSION_SCHEMA},
                 {to_ddl(dict.fromkeys(PRICE_COLUMNS, "double"))}, block_records bigint"""
_SOURCES_SCHEMA = f"{VERSION_SCHEMA}, blocks array<struct<region: string, race_date: date, off: string>>"
_REGIONS_SCHEMA = "course_id string, region_code string, refresh_no int"


def _filter_by_values(df: DataFrame, values_df: DataFrame, column: str) -> DataFrame:
    """Semi-join `df` to `values_df` on `column`, using a range filter to skip files that cannot match."""
    return df.filter(build_range_filter(values_df, column)[0]).join(
        values_df.select(column).distinct(), column, "semi"
    )


class RunnerPrices:
    """Table under `path` that links each archive run to its first fuzzy-matched record in `prices`.

    The archive is assumed to be append-only. Courses may be added, removed or moved to another region.
    """

    def __init__(self, tables: Tables, prices: PriceTable, path: str):
        self.tables = tables
        self.prices = prices
        self.runs = KeyedTable(
            tables.spark, f"{path}/runs", ["race_id"], RUN_PRICES_SCHEMA
        )
        sources_schema = f"{_SOURCES_SCHEMA}, load_no int, refresh_no int"
        self._sources = KeyedTable(
            tables.spark, f"{path}/sources", ["file_name"], sources_schema
        )
        self._regions = KeyedTable(
            tables.spark, f"{path}/regions", ["course_id"], _REGIONS_SCHEMA
        )
        self._arrivals = [
            FileArrivalTracker(tables, name, f"{path}/{name}")
            for name in ARCHIVE_TABLES
        ]

    def read(self, races: DataFrame | None = None) -> DataFrame:
        """Return runs in `RUN_PRICES_SCHEMA` as of the last refresh, optionally only for the `race_id`s in `races`."""
        return self.runs.read(races).filter("line_no IS NOT NULL")

    def refresh(self) -> int:
        """Rematch races whose runs or prices may have changed, and return the number of races rematched.

        Their rows are committed atomically. An interrupted refresh is completed by the next one; archive files
        that arrive in between are deferred to the refresh after that.
        """
        refresh_no = self.runs.next_number()
        snapshot = self.prices.snapshot()
        blocks, courses = run_concurrently(
            self.tables.spark,
            partial(self._changed_blocks, snapshot, refresh_no),
            partial(self._moved_courses, refresh_no),
        )
        affected_races = self._touched_races(blocks, courses, refresh_no)
        headers = get_current_headers(
            _filter_by_values(
                self.tables.reopened("race_headers"), affected_races, "race_id"
            )
        )
        races = located(headers, self.tables["courses"]).select(
            "capture_id", "race_id", *BLOCKING_KEY
        )
        # Distinct race dates have low cardinality, so they are safe to collect to the driver.
        races, metrics = materialize_with_metrics(
            materialize, races, races="count(*)", days="collect_set(race_date)"
        )
        if metrics["races"]:
            self.runs.upsert(
                self._matched(races, snapshot.versioned_prices(metrics["days"])),
                refresh_no,
            )
        else:
            self.runs.upsert(
                read_parquet(self.tables.spark, RUN_PRICES_SCHEMA, []), refresh_no
            )
        return metrics["races"]

    def _changed_blocks(self, snapshot: PriceSnapshot, refresh_no: int) -> DataFrame:
        """Record new file versions and return the blocks of all versions recorded by any attempt at this refresh."""
        history = self._sources.history()
        unseen_versions = (
            snapshot.versions().select(*VERSION).join(history, VERSION, "anti")
        )
        new_versions, metrics = materialize_with_metrics(
            materialize, unseen_versions, files="count(*)"
        )
        if metrics["files"]:
            new_loads = snapshot.after(
                history.selectExpr("nvl(max(load_no), 0)").first()[0]
            )
            new_blocks = (
                new_loads.versioned_prices()
                .join(new_versions, VERSION, "semi")
                .select("file_name", *BLOCKING_KEY)
                .distinct()
            )
            all_blocks = new_blocks.union(
                self._sources.history_of(new_versions).selectExpr(
                    "file_name", "inline(blocks)"
                )
            )
            blocks = all_blocks.groupBy("file_name").agg(
                *aliased_columns(
                    blocks=f"collect_set(struct({', '.join(BLOCKING_KEY)}))"
                )
            )
            audit_columns = columns(
                load_no=str(snapshot.numbers[-1]), refresh_no=str(refresh_no)
            )
            self._sources.upsert(
                new_versions.join(blocks, "file_name", "left").withColumns(
                    audit_columns
                )
            )
        return materialize(
            self._sources.history()
            .filter(f"refresh_no = {refresh_no}")
            .selectExpr("inline(blocks)")
        )

    def _moved_courses(self, refresh_no: int) -> DataFrame:
        """Upsert courses whose region has changed and return all courses recorded by any attempt at this refresh."""
        stored_regions = self._regions.read().selectExpr(
            "course_id", "region_code AS noted"
        )
        changed_courses = (
            self.tables["courses"]
            .join(stored_regions, "course_id", "full")
            .filter("NOT region_code <=> noted")
        )
        if not changed_courses.isEmpty():
            self._regions.upsert(
                changed_courses.withColumns(columns(refresh_no=str(refresh_no)))
            )
        return self._regions.history().filter(f"refresh_no = {refresh_no}")

    def _touched_races(
        self, blocks: DataFrame, courses: DataFrame, refresh_no: int
    ) -> DataFrame:
        """Return the IDs of races with a new header or runner line, or with any capture in `blocks` or `courses`."""
        new_headers, new_lines = (
            tracker.batch(refresh_no) for tracker in self._arrivals
        )
        headers = self.tables.reopened("race_headers")
        with_new_lines = _filter_by_values(
            headers,
            materialize(new_lines.select("capture_id").distinct()),
            "capture_id",
        )
        block_headers = located(
            _filter_by_values(headers, blocks, "race_date"), self.tables["courses"]
        ).join(blocks, BLOCKING_KEY, "semi")
        affected_dfs = [new_headers, with_new_lines, block_headers]
        if not self.runs.is_new() and not courses.isEmpty():
            affected_dfs.append(with_venue(headers).join(courses, "course_id", "semi"))
        return materialize(
            reduce(
                DataFrame.union, (df.select("race_id") for df in affected_dfs)
            ).distinct()
        )

    def _matched(self, races: DataFrame, prices: DataFrame) -> DataFrame:
        lines = _filter_by_values(
            self.tables.reopened("runner_lines"), races, "capture_id"
        )
        runs = materialize(
            with_match_name(build_runs(races, lines)).select(
                *RUN_KEY, "horse_id", *BLOCK_NAME_KEY
            )
        )
        candidate_prices = prices.join(
            races.select(*BLOCKING_KEY).distinct(), BLOCKING_KEY, "semi"
        )
        races_without_runs = races.select("race_id").join(
            runs.select("race_id").distinct(), "race_id", "anti"
        )
        priced_runs = with_stored_prices(
            runs.filter("race_id IS NOT NULL"), candidate_prices
        )
        return priced_runs.unionByName(races_without_runs, allowMissingColumns=True)
