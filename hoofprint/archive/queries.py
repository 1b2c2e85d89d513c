"""Predefined queries over the archive in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hoofprint.archive import races, runners
from hoofprint.archive.amendments import RunnerTable, detect_amendments
from hoofprint.archive.captures import (
    LINE_KEY,
    RUN_KEY,
    load_archived_runs,
    get_current_headers,
    deduplicate_runner_lines,
    with_line_count,
)
from hoofprint.archive.integrity import find_integrity_violations
from hoofprint.archive.register import NameRegister
from hoofprint.archive.typed_tables import (
    build_typed_tables,
    find_unparseable_distances,
)
from hoofprint.functions.sql import aliased_columns
from hoofprint.operators.rows import first_per_key
from hoofprint.scratch import materialize, new_scratch_path
from hoofprint.sources.tables import Tables


def _load_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_headers(Tables(spark, data_dir)["race_headers"])


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_runner_lines(Tables(spark, data_dir)["runner_lines"])


def race_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's venue, date, off time and number of runners."""
    tables = Tables(spark, data_dir)
    headers = with_line_count(
        get_current_headers(tables["race_headers"]), tables["runner_lines"]
    )
    return races.with_ran(races.located(headers, tables["courses"])).select(
        "race_id",
        "race_date",
        "course_id",
        "course",
        "region",
        "off",
        "course_detail",
        "ran",
    )


def race_distances(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Return race distances in furlongs, metres and yards. Unparseable values are null and written to a report."""
    tables = Tables(spark, data_dir)
    headers = races.with_furlongs(get_current_headers(tables["race_headers"]))
    find_unparseable_distances(headers).write.parquet(
        report_path or new_scratch_path(spark, "unreadable-distances")
    )
    distances = races.with_lengths(races.located(headers, tables["courses"]))
    return distances.select("race_id", "dist", "dist_f", "dist_m", "dist_y")


def race_pattern_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's pattern (Group, Grade or Listed) and class."""
    return races.with_standing(_load_headers(spark, data_dir)).select(
        "race_id", "pattern", "race_class"
    )


def race_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's title with markers and stray punctuation removed."""
    return races.with_name(_load_headers(spark, data_dir)).select(
        "race_id", "race_name"
    )


def race_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each race by type (Flat, Hurdle, Chase or NH Flat) and code (flat or jumps)."""
    return races.with_type(_load_headers(spark, data_dir)).select(
        "race_id", "race_type", "race_code"
    )


def race_restrictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's age, rating and sex restrictions."""
    restrictions = races.with_restrictions(
        races.with_name(_load_headers(spark, data_dir))
    )
    return restrictions.select("race_id", "age_band", "rating_band", "sex_rest")


def race_going_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's going, with the derived surface and lengths per second."""
    return races.with_going(races.with_type(_load_headers(spark, data_dir))).select(
        "race_id", "going", "surface", "lps"
    )


def race_winning_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's winning time in seconds."""
    return races.with_winning_time(_load_headers(spark, data_dir)).select(
        "race_id", "winning_secs"
    )


def runner_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned horse, jockey, trainer and owner names for each captured line."""
    return runners.with_names(_load_lines(spark, data_dir)).select(
        *LINE_KEY, "horse", "jockey", "trainer", "owner"
    )


def runner_pedigrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sex, sire, dam and damsire for each captured line."""
    return runners.with_pedigree(_load_lines(spark, data_dir)).select(
        *LINE_KEY, "sex", "sire", "dam", "damsire"
    )


def runner_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, number, draw, age, weight, headgear, ratings and prize for each captured line."""
    return runners.with_details(_load_lines(spark, data_dir)).select(
        *LINE_KEY,
        "pos",
        "finish_status",
        "num",
        "draw",
        "age",
        "wgt",
        "lbs",
        "hg",
        "ofr",
        "rpr",
        "ts",
        "prize"
    )


def runner_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the starting price for each captured line, as text and as decimal odds."""
    return runners.with_odds(_load_lines(spark, data_dir)).select(
        *LINE_KEY, "sp", "dec_odds"
    )


def runner_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each captured in-running comment as a single line without commas."""
    return runners.with_comment(_load_lines(spark, data_dir)).select(
        *LINE_KEY, "comment_text"
    )


def beaten_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each captured runner's margin behind the previous finisher and behind the winner."""
    return runners.with_margins(_load_lines(spark, data_dir)).select(
        *LINE_KEY, "btn", "ovr_btn"
    )


def finishing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's finishing time from the winning time, its margin and the going."""
    runs = runners.with_margins(
        load_archived_runs(Tables(spark, data_dir), races.timed)
    )
    return runners.with_times(runs).select(*RUN_KEY, "adjusted", "secs", "time_text")


def archive_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integrity violations for each capture, so that invalid captures can be refetched."""
    tables = Tables(spark, data_dir)
    return find_integrity_violations(
        tables["race_headers"], tables["runner_lines"], tables["courses"]
    )


def result_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes for each horse between consecutive captures of a result."""
    tables = Tables(spark, data_dir)
    return detect_amendments(tables["race_headers"], tables["runner_lines"])


def archive_typed_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the typed race and runner tables, and join them to summarise each stored race."""
    archive = build_typed_tables(
        Tables(spark, data_dir), output or new_scratch_path(spark, "archive")
    )
    aggregations = aliased_columns(
        runs="count(*)",
        finishers="count(place)",
        winners="sort_array(collect_list(struct(line_no, horse)) FILTER (WHERE won AND horse IS NOT NULL)).horse",
        prize_total="sum(prize)",
        slowest_secs="max(secs)",
    )
    return (
        archive.races()
        .select(
            "race_id",
            "capture_id",
            "race_date",
            "region",
            "race_type",
            "race_class",
            "dist_m",
            "surface",
        )
        .join(archive.runners().groupBy("race_id").agg(*aggregations), "race_id")
    )


def archive_amendment_upsert(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Load each race's first ingested capture, then upsert the rest `deliveries` times to simulate redelivery."""
    tables = Tables(spark, data_dir)
    headers = tables["race_headers"]
    lines = tables["runner_lines"]
    initial_captures = materialize(
        first_per_key(headers, ["race_id"], ["landed_at", "capture_id"]).select(
            "race_id", "capture_id"
        )
    )
    runner_table = RunnerTable(spark, new_scratch_path(spark, "runners"))
    runner_table.merge(initial_captures, lines)
    for _ in range(deliveries):
        runner_table.merge(
            headers.join(initial_captures, "capture_id", "left_anti"), lines
        )
    return runner_table.read()


def standard_name_register(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the register of canonical horse, jockey, trainer and owner names, and return its entries."""
    runs = runners.with_pedigree(
        runners.with_names(load_archived_runs(Tables(spark, data_dir)))
    )
    return NameRegister.build(
        runs, output or new_scratch_path(spark, "register")
    ).entries()
