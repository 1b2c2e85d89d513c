"""Command-line interface. Run `python -m hoofprint <command> ...`, or pass the same arguments via spark-submit."""

import argparse
import posixpath
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hoofprint.archive.queries import standard_name_register
from hoofprint.archive.typed_tables import TypedArchive, build_typed_tables
from hoofprint.errors import InvalidDictionary, InvalidRequest, InvalidSettings
from hoofprint.exchange.runner_prices import RunnerPrices
from hoofprint.exchange.store import PERIODS, PriceTable
from hoofprint.plans.courses import search
from hoofprint.plans.requests import ResultsRequest
from hoofprint.racecards.job import run_racecards
from hoofprint.racecards.settings import CardSettings
from hoofprint.reports import TYPED_RUN_REPORTS, discover_queries
from hoofprint.results.captures import archive_new_pages
from hoofprint.results.fields import ResultsSettings
from hoofprint.results.imports import import_exports
from hoofprint.results.job import run_results
from hoofprint.results.queue import run_queue
from hoofprint.session import build_session, get_shuffle_partitions
from hoofprint.settings import user_settings
from hoofprint.sources.dictionaries import read_courses
from hoofprint.sources.fetch_index import INDEXED_TABLES, FetchIndex
from hoofprint.sources.origin import configure_origin
from hoofprint.sources.tables import Tables
from hoofprint.streaming.card_changes import CardChangesJob
from hoofprint.streaming.price_pairs import ResultPriceJoinJob
from hoofprint.streaming.result_ingest import ResultIngestJob
from hoofprint.streaming.totals import (
    CourseDayCountsJob,
    HorseRecordsJob,
    HourlyTurnoverJob,
)

STREAM_JOBS = {
    "results": ResultIngestJob,
    "course-days": CourseDayCountsJob,
    "turnover": HourlyTurnoverJob,
    "price-pairs": ResultPriceJoinJob,
    "card-changes": CardChangesJob,
    "horse-records": HorseRecordsJob,
}


def _open_price_table(tables: Tables, args: argparse.Namespace) -> PriceTable | None:
    """Open the price table, if specified, and fail if nothing has been loaded into it.

    Otherwise a mistyped path would read as an empty table, and races would be marked finished without prices.
    """
    if args.price_table is None:
        return None
    table = PriceTable(tables.spark, args.price_table)
    if not table.folders():
        raise InvalidRequest(f"No prices have been loaded into {args.price_table}.")
    return table


def _cmd_results(tables: Tables, args: argparse.Namespace) -> None:
    request = ResultsRequest(
        args.date,
        args.year,
        args.date_file,
        args.region,
        args.course,
        args.type,
        args.clean,
    )
    output = run_results(
        tables,
        request,
        args.output,
        ResultsSettings.load(args.settings),
        _open_price_table(tables, args),
    )
    print(
        f"{output.finished().count()} races finished, {output.quarantine().count()} still open"
    )
    print(f"{output.folder}/run-*/csv")


def _cmd_queue(tables: Tables, args: argparse.Namespace) -> None:
    settings = ResultsSettings.load(args.settings)
    catalogue = run_queue(
        tables,
        tables["job_requests"],
        args.output,
        settings,
        _open_price_table(tables, args),
    )
    print(
        f"{catalogue.outputs().count()} outputs in the catalogue, {catalogue.rejected().count()} requests refused"
    )


def _cmd_racecards(tables: Tables, args: argparse.Namespace) -> None:
    settings = CardSettings.load(args.settings)
    days = (
        None
        if args.all_days
        else settings.days_from(args.run_date, day=args.day, days=args.days)
    )
    summary = run_racecards(tables, args.output, days, args.region, settings)
    print(
        f"{summary.cards} cards written, {summary.skipped} races skipped, {summary.replaced} replaced; see {summary.report}"
    )


def _cmd_prices(tables: Tables, args: argparse.Namespace) -> None:
    table = PriceTable(tables.spark, args.output, args.period)
    if args.csv_folder:
        table.load_folder(args.csv_folder)
    else:
        table.load_records(tables["exchange_prices"])
    if args.compact:
        table.compact(whole=args.compact == "all")
    print(
        f"{table.versions().count()} files stored, {table.quarantine().count()} records in quarantine"
    )


def _cmd_match(tables: Tables, args: argparse.Namespace) -> None:
    print(
        f"{RunnerPrices(tables, _open_price_table(tables, args), args.output).refresh()} races matched"
    )


def _cmd_import(tables: Tables, args: argparse.Namespace) -> None:
    imported = import_exports(
        tables.spark,
        [posixpath.join(args.data, name) for name in args.exports],
        args.output,
    )
    print(
        f"{imported.rows().count()} runners, {imported.quarantine().count()} rows rejected; see {imported.folder}"
    )


def _cmd_index(tables: Tables, args: argparse.Namespace) -> None:
    for name in args.tables:
        if name in INDEXED_TABLES:
            FetchIndex(tables, name).refresh()
        else:
            tables.bucketed_lines().refresh(
                args.buckets or get_shuffle_partitions(tables.spark)
            )


def _cmd_register(tables: Tables, args: argparse.Namespace) -> None:
    print(
        f"{standard_name_register(tables.spark, tables.folder, args.output).count()} ids in the register"
    )


def _cmd_capture(tables: Tables, args: argparse.Namespace) -> None:
    print(f"{archive_new_pages(tables)} captures added to the archive")


def _cmd_archive(tables: Tables, args: argparse.Namespace) -> None:
    print(build_typed_tables(tables, args.output).folder)


def _cmd_stream(tables: Tables, args: argparse.Namespace) -> None:
    job = STREAM_JOBS[args.job](tables, args.landing, args.output)
    if args.every:
        job.start(args.every)
        tables.spark.streams.awaitAnyTermination()
    else:
        job.catch_up()


def _cmd_query(tables: Tables, args: argparse.Namespace) -> None:
    if not args.typed_tables:
        result = discover_queries()[args.name](tables.spark, tables.folder)
    elif args.name in TYPED_RUN_REPORTS:
        result = TYPED_RUN_REPORTS[args.name](
            TypedArchive.newest(tables.spark, args.typed_tables).runs()
        )
    else:
        raise InvalidRequest(
            f"Only these queries run on typed tables: {', '.join(TYPED_RUN_REPORTS)}."
        )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _print_entries(entries: DataFrame) -> None:
    for code, name in (
        entries.toDF("code", "name").orderBy("name", "code").toLocalIterator()
    ):
        print(f"{code:>6}  {name}")


def _cmd_courses(tables: Tables, args: argparse.Namespace) -> None:
    _print_entries(
        search(tables["courses"], [args.term])
        .filter("kind = 'course'")
        .select("code", "name")
    )


def _regions(tables: Tables, args: argparse.Namespace) -> None:
    _print_entries(
        search(tables["courses"], [args.term])
        .filter("kind = 'region'")
        .select("code", "name")
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hoofprint", description="Horse-racing data jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, description: str, requires_output: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--data", required=True, help="the folder with the source tables"
        )
        subparser.add_argument(
            "--origin",
            default=user_settings("origin"),
            help="a TOML file with the host and the like",
        )
        if name not in ("query", "register", "import"):
            subparser.add_argument(
                "--indexes", help="where the index command keeps its work; DATA/indexes"
            )
            subparser.add_argument(
                "--dictionaries",
                help="a folder with courses.json and regions.json to use instead",
            )
        if requires_output:
            subparser.add_argument(
                "--output", required=True, help="the folder to write below"
            )
        return subparser

    results = add_command(
        "results",
        _cmd_results,
        "Turn landed result pages into CSV, resuming where the last run ended.",
    )
    results.add_argument("-d", "--date", help="YYYY/MM/DD or YYYY/MM/DD-YYYY/MM/DD")
    results.add_argument(
        "-y", "--year", help="YYYY or YYYY-YYYY; for jumps, the year the season starts"
    )
    results.add_argument("--date-file", help="a text file with one date per line")
    results.add_argument("-r", "--region", help="a region code")
    results.add_argument("-c", "--course", help="a course id")
    results.add_argument("-t", "--type", help="flat or jumps")
    results.add_argument(
        "--clean", action="store_true", help="start this request afresh"
    )
    results.add_argument(
        "--settings",
        default=user_settings("results"),
        help="a TOML file that chooses the fields",
    )
    results.add_argument(
        "--price-table", help="take prices from this output of the prices command"
    )

    queue = add_command(
        "queue",
        _cmd_queue,
        "Bring all requests of the table job_requests up to date, with a catalogue.",
    )
    queue.add_argument(
        "--settings",
        default=user_settings("results"),
        help="a TOML file that chooses the fields",
    )
    queue.add_argument(
        "--price-table", help="take prices from this output of the prices command"
    )

    import_parser = add_command(
        "import", _cmd_import, "Merge earlier results CSV exports into one typed table."
    )
    import_parser.add_argument(
        "exports", nargs="+", help="files or folders below DATA, oldest first"
    )

    racecards = add_command(
        "racecards", _cmd_racecards, "Write one JSON document of racecards per day."
    )
    day_group = racecards.add_mutually_exclusive_group(required=True)
    day_group.add_argument(
        "--day", type=int, metavar="N", help="only the Nth day; 1 is the run date"
    )
    day_group.add_argument("--days", type=int, metavar="N", help="the first N days")
    day_group.add_argument(
        "--all-days", action="store_true", help="every day that has landed"
    )
    racecards.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="YYYY-MM-DD; today",
    )
    racecards.add_argument("--region", help="a region code")
    racecards.add_argument(
        "--settings",
        default=user_settings("racecards"),
        help="a TOML file of sources and fields",
    )

    prices = add_command(
        "prices",
        _cmd_prices,
        "Load new and reissued exchange files into the normalised price table.",
    )
    prices.add_argument(
        "--csv-folder",
        help="load the daily CSV files in this folder instead of the raw table",
    )
    prices.add_argument(
        "--period",
        choices=PERIODS,
        default="day",
        help="what this load is partitioned by",
    )
    prices.add_argument(
        "--compact",
        choices=["recent", "all"],
        help="then fold these loads into one, by that period",
    )

    match = add_command(
        "match",
        _cmd_match,
        "Bring the prices of all archived runs up to date, matching only what changed.",
    )
    match.add_argument(
        "--price-table", required=True, help="an output of the prices command"
    )

    index = add_command(
        "index",
        _cmd_index,
        "Index landed fetches, or bucket the archive's lines by capture.",
        requires_output=False,
    )
    index.add_argument("tables", nargs="+", choices=[*INDEXED_TABLES, "runner_lines"])
    index.add_argument(
        "--buckets",
        type=int,
        help="for runner_lines; by default one per shuffle partition",
    )

    add_command(
        "capture",
        _cmd_capture,
        "Add newly landed result pages to the data folder's archive.",
        requires_output=False,
    )
    add_command(
        "archive",
        _cmd_archive,
        "Build the typed race and runner tables from the archive of raw cells.",
    )
    add_command(
        "register",
        _cmd_register,
        "Build the register of standard names of horses, jockeys, trainers and owners.",
    )

    stream = add_command("stream", _cmd_stream, "Keep a table current as files land.")
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--landing",
        required=True,
        help="the folder with a subfolder for each streamed table",
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    query = add_command(
        "query", _cmd_query, "Run a ready-made query or report.", requires_output=False
    )
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument(
        "--typed-tables",
        help="read this output of the archive command instead of the raw cells",
    )
    query.add_argument(
        "--output",
        help="write the result here as Parquet instead of showing its first rows",
    )

    for name, handler in (("courses", _cmd_courses), ("regions", _regions)):
        listing = add_command(
            name, handler, f"List or search the {name}.", requires_output=False
        )
        listing.add_argument(
            "term",
            nargs="?",
            default="",
            help="part of a name; for courses, also a region code",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, or 2 for invalid arguments or settings."""
    args = _build_parser().parse_args(argv)
    tables = Tables(spark or build_session(), args.data, getattr(args, "indexes", None))
    try:
        configure_origin(tables.spark, args.origin)
        if getattr(args, "dictionaries", None):
            tables["courses"] = read_courses(tables.spark, args.dictionaries)
        args.run(tables, args)
    except (InvalidRequest, InvalidSettings, InvalidDictionary) as error:
        print(f"hoofprint: {error}", file=sys.stderr)
        return 2
    return 0
