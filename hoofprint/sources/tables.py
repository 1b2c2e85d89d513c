"""Schemas and readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hoofprint.sinks.batches import BatchStore
from hoofprint.sources.bucketed import BucketedCopy
from hoofprint.sources.listings import list_files

# One row per ingested HTTP response. A higher fetch_id is newer.
FETCH_SCHEMA = "fetch_id bigint, url string, fetched_at timestamp_ntz, http_status int, body string"

SCHEMAS = {
    "courses": "course_id string, course string, region_code string, region_name string",
    "job_requests": """
        request_id bigint, submitted_on date, date_arg string, year_arg string, date_file string,
        region_arg string, course_arg string, type_arg string, clean_flag boolean""",
    "race_headers": """
        capture_id bigint, race_id bigint, race_date date, course_id string, landed_at timestamp_ntz,
        course string, race_time string, course_detail string, title string, class_text string,
        bands string, distance string, full_distance string, going string, obstacles string,
        ran_text string, winning_time string""",
    "runner_lines": """
        capture_id bigint, line_no int, pos string, draw string, margin string, margin_total string,
        cloth string, horse_id bigint, horse string, country string, sp string, jockey_id bigint,
        jockey string, trainer_id bigint, trainer string, owner_id bigint, owner_slug string, age string,
        stones string, pounds string, headgear string, ofr string, rpr string, ts string, prize string,
        colour_sex string, sire_id bigint, sire string, dam_id bigint, dam string, dam_country string,
        damsire_id bigint, damsire string, comment_text string""",
    "exchange_prices": """
        line_id bigint, file_name string, landed_at timestamp_ntz, event_dt string, selection_name string,
        bsp string, ppwap string, morningwap string, ppmax string, ppmin string, ipmax string, ipmin string,
        morningtradedvol string, pptradedvol string, iptradedvol string""",
    "result_pages": FETCH_SCHEMA,
    "index_pages": FETCH_SCHEMA,
    "meeting_feeds": FETCH_SCHEMA,
    "card_pages": FETCH_SCHEMA,
    "card_runners": FETCH_SCHEMA,
    "card_stats": FETCH_SCHEMA,
    "horse_profiles": FETCH_SCHEMA,
    "pages": "page_id bigint, url string, html string",
}

# New captures are appended to both tables in batches stored under `<data_dir>/captures`.
ARCHIVE_TABLES = ("race_headers", "runner_lines")


class Tables(dict[str, DataFrame]):
    """A lazily loaded mapping of table names to DataFrames for a data directory.

    A DataFrame passed by keyword overrides the table of that name, so any job can read from a catalog
    table or a filtered view: `Tables(spark, data_dir, courses=spark.table("courses"))`. Jobs use any indexes
    built under `indexes` (default: `<data_dir>/indexes`) and return the same rows without them.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        indexes: str | None = None,
        **overrides: DataFrame,
    ):
        super().__init__(overrides)
        self.spark = spark
        self.folder = data_dir
        self.indexes = indexes or f"{data_dir}/indexes"
        self._given = overrides

    def __missing__(self, name: str) -> DataFrame:
        bucketed_df = (
            self.bucketed_lines().current() if name == "runner_lines" else None
        )
        self[name] = self.scan(name) if bucketed_df is None else bucketed_df
        return self[name]

    def _paths(self, name: str) -> list[str]:
        batch_paths = (
            self.added_captures().parts(f"{name}.parquet")
            if name in ARCHIVE_TABLES
            else []
        )
        return [f"{self.folder}/{name}.parquet", *batch_paths]

    def pattern(self, name: str) -> str:
        """Return a glob pattern matching all of a table's files, including future capture batches."""
        return f"{self.folder}/{{{name}.parquet,captures/batch-*/{name}.parquet}}"

    def is_given(self, name: str) -> bool:
        return name in self._given

    def files(self, name: str) -> DataFrame:
        """List a table's current files in the data directory."""
        return list_files(self.spark, self._paths(name))

    def scan(self, name: str) -> DataFrame:
        """Return a table's override or read its source files, bypassing any bucketed copy."""
        if name in self._given:
            return self._given[name]
        return self.spark.read.schema(SCHEMAS[name]).parquet(*self._paths(name))

    def bucketed_lines(self) -> BucketedCopy:
        """Return the copy of `runner_lines` bucketed by capture, which is read when up to date to avoid a shuffle."""
        name = "runner_lines"
        sort_columns = ["capture_id", "line_no"]
        return BucketedCopy(
            self.spark,
            f"{self.indexes}/{name}",
            self._paths(name),
            SCHEMAS[name],
            sort_columns,
        )

    def added_captures(self) -> BatchStore:
        return BatchStore(self.spark, f"{self.folder}/captures")

    def reopened(self, name: str) -> DataFrame:
        """Reload a table to pick up new files, since a DataFrame's file listing is fixed at creation."""
        return self._given[name] if name in self._given else self.__missing__(name)
