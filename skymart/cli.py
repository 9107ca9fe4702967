"""Command-line interface with one subcommand per pipeline step."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

import skymart
from skymart.catalog import (
    ParameterError,
    Query,
    discover_queries,
    get_parameter_defaults,
    bind_parameters,
)
from skymart.cleaning import jobs
from skymart.functions.draws import DEFAULT_SEED
from skymart.operators.columns import MissingColumnsError
from skymart.plans.end_to_end import FEED_LAYOUT_YEARS, Run, YearInputs
from skymart.reports.publish import publish_report_tables
from skymart.session import build_session
from skymart.sources.csv_lines import CsvLines
from skymart.sources.csv_pieces import BrokenCsvError
from skymart.sources.database import URL_SETTING, Database, DatabaseError
from skymart.sources.tables import LayoutError, table_path
from skymart.staging.area import StagingError, append_to_year, stage_year
from skymart.staging.deliveries import Deliveries
from skymart.staging.resumable import ResumableLoad
from skymart.staging.row_window import RowWindow
from skymart.streaming.sinks import DEFAULT_STATE_PARTITIONS, StreamRun
from skymart.streaming.watch import JOB_SPECS, MissingTablesError, start_streaming_job
from skymart.warehouse.from_databases import load_databases
from skymart.warehouse.load import (
    IncompleteLoadError,
    Mode,
    load_years,
    require_complete,
)
from skymart.warehouse.star import Star
from skymart.warehouse.store import Warehouse
from skymart.warehouse.views import create_views

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 50

# Errors caused by invalid arguments or data, which are logged without a traceback.
_USER_ERRORS = (
    AnalysisException,
    BrokenCsvError,
    DatabaseError,
    FileExistsError,
    IncompleteLoadError,
    LayoutError,
    MissingColumnsError,
    MissingTablesError,
    ParameterError,
    StagingError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return exit code 1 if an input was rejected or a year failed to load."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("skymart").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    try:
        options.run(SparkSession.getActiveSession() or build_session(), options)
    except _USER_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0


def _clean(spark: SparkSession, options: Namespace) -> None:
    """Clean a raw feed and write it as CSV in the canonical layout."""
    common_args = (spark, options.feed, options.output)
    if options.layout == 2015:
        jobs.clean_2015_feed(*common_args, options.seed, options.keep_order)
    elif options.layout == 2022:
        jobs.clean_2022_feed(*common_args, options.keep_order)
    else:
        jobs.clean_2023_feed(
            *common_args, options.carriers, options.seed, options.keep_order
        )


def _label(spark: SparkSession, options: Namespace) -> None:
    """Write a feed in the 2022 layout as CSV with human-readable delay labels."""
    jobs.label_2022_feed(spark, options.feed, options.output)


def _scan(spark: SparkSession, options: Namespace) -> None:
    """Parse canonical CSV files with differing headers into the records and left_out tables."""
    csv_lines = CsvLines.from_folder(spark, options.folder)
    csv_lines.records().write.parquet(table_path(options.output, "records"))
    csv_lines.left_out().write.parquet(table_path(options.output, "left_out"))


def _stage(spark: SparkSession, options: Namespace) -> None:
    """Validate one year's cleaned flights and lookup tables, and write them to staging."""
    input_paths = (options.flights, options.airlines, options.airports)
    window = None
    if options.max_rows is not None or options.exclude:
        window = RowWindow(options.max_rows, options.exclude and tuple(options.exclude))
    stage_kwargs = {"quarantine": options.quarantine, "renumber": options.renumber}
    stage_year(
        spark, options.staging, options.year, *input_paths, window, **stage_kwargs
    )


def _append(spark: SparkSession, options: Namespace) -> None:
    """Append a flight file to a staged year, continuing its flight id sequence."""
    append_to_year(spark, options.staging, options.year, options.flights)


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Stage the listed flights for multiple years in chunks. Rerun to resume if interrupted."""
    ResumableLoad(spark, options.staging).run(
        Deliveries.in_folder(spark, options.tables)
    )


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load staged years into the warehouse and reconcile row counts."""
    _check_load_audit(
        load_years(
            spark, options.staging, options.warehouse, options.years, options.mode
        )
    )


def _load_db(spark: SparkSession, options: Namespace) -> None:
    """Load years from their staging databases into the warehouse and reconcile row counts."""
    databases = {year: Database.of_year(spark, year) for year in options.years}
    _check_load_audit(
        load_databases(
            databases, Warehouse(spark, options.warehouse).create(), options.mode
        )
    )


def _check_load_audit(audit_df: DataFrame) -> None:
    audit_df.show(_MAX_DISPLAY_ROWS, truncate=False)
    require_complete(audit_df)


def _report(spark: SparkSession, options: Namespace) -> None:
    """Write the eight standard reports as Parquet tables."""
    publish_report_tables(Star.read(spark, options.warehouse), options.output).show(
        truncate=False
    )


def _run(spark: SparkSession, options: Namespace) -> None:
    """Run the full pipeline (clean, stage, load, report) for the given years."""
    if not all(year.isdecimal() for year, *_ in options.year):
        raise ParameterError("Each --year must begin with the number of the year.")
    layouts = dict(options.layout)
    if not set(layouts.values()) <= set(FEED_LAYOUT_YEARS):
        raise ParameterError(f"A layout is one of {FEED_LAYOUT_YEARS}.")
    years = [
        YearInputs(int(year), *files, layouts.get(int(year)))
        for year, *files in options.year
    ]
    pipeline = Run(spark, options.output, options.carriers, options.seed)
    pipeline.all_reports(years).show(truncate=False)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a directory."""
    runner = StreamRun(options.progress, options.interval, options.state_partitions)
    job_args = (options.job, options.inbox, options.output)
    start_streaming_job(
        spark, *job_args, runner, options.tables, options.files_per_batch
    ).awaitTermination()


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a directory of Parquet tables."""
    query = bind_parameters(discover_queries()[options.name], options.set)
    _write_or_show(query(spark, options.tables), options.output)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL statement on the warehouse."""
    create_views(Star.read(spark, options.warehouse))
    _write_or_show(spark.sql(options.statement), options.output)


def _write_or_show(rows: DataFrame, output_path: str | None) -> None:
    if output_path:
        rows.write.parquet(output_path)
    else:
        rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def _summary(query: Query) -> str:
    defaults = "".join(
        f" [{name}={value}]" for name, value in get_parameter_defaults(query).items()
    )
    return f"{query.__name__}{defaults}: {query.__doc__}"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skymart", description=skymart.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for positional in positionals:
            command_parser.add_argument(positional)
        return command_parser

    clean = add_command("clean", _clean, "feed", "output")
    clean.add_argument("--layout", type=int, choices=FEED_LAYOUT_YEARS, required=True)
    clean.add_argument(
        "--keep-order",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="sort the output as the feed, which staging by row position needs (default: yes)",
    )
    add_command("label", _label, "feed", "output")
    add_command("scan", _scan, "folder", "output")

    stage = add_command("stage", _stage, "flights", "airlines", "airports", "staging")
    for subparser in (stage, add_command("append", _append, "flights", "staging")):
        subparser.add_argument("--year", type=int, required=True)
    stage.add_argument(
        "--max-rows", type=int, help="read only this many rows of the flight file"
    )
    stage.add_argument(
        "--exclude",
        type=int,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="0-based rows to skip",
    )
    stage.add_argument(
        "--quarantine",
        action="store_true",
        help="set bad flights aside instead of refusing",
    )
    stage.add_argument(
        "--renumber",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="count flight ids from 1 without gaps, which takes a shuffle (default: yes)",
    )
    add_command("backfill", _backfill, "tables", "staging")

    load = add_command("load", _load, "staging", "warehouse")
    load.add_argument(
        "--years", type=int, nargs="+", help="default: all that are staged"
    )
    load_db = add_command("load-db", _load_db, "warehouse")
    load_db.add_argument(
        "--years",
        type=int,
        nargs="+",
        required=True,
        help=f"each fills {{year}} in {URL_SETTING}",
    )
    for subparser in (load, load_db):
        subparser.add_argument(
            "--mode", type=Mode, choices=list(Mode), default=Mode.REPLACE
        )
    add_command("report", _report, "warehouse", "output")

    run = add_command("run", _run, "output")
    run.add_argument(
        "--year",
        nargs=4,
        action="append",
        required=True,
        metavar=("YEAR", "FEED", "AIRLINES", "AIRPORTS"),
        help="a year with its files; give one for each year, in the order to load them",
    )
    run.add_argument(
        "--layout",
        type=int,
        nargs=2,
        action="append",
        default=[],
        metavar=("YEAR", "LAYOUT"),
        help="default: the year's own layout if it has one, else that of 2022",
    )
    for subparser in (clean, run):
        subparser.add_argument(
            "--carriers", help="table of airline_name and iata_code for 2023"
        )
        subparser.add_argument(
            "--seed", type=int, default=DEFAULT_SEED, help="for invented values"
        )

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=JOB_SPECS)
    for positional in ("inbox", "output", "progress"):
        stream.add_argument(positional)
    stream.add_argument(
        "--tables", help="folder of the lookups or the warehouse that it reads"
    )
    stream.add_argument(
        "--interval", help="such as '1 minute'; default: catch up and stop"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="default: all that have arrived"
    )
    stream.add_argument(
        "--state-partitions", type=int, default=DEFAULT_STATE_PARTITIONS
    )

    queries = discover_queries()
    query = add_command("query", _query, "tables")
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of those below"
    )
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change a parameter",
    )
    query.epilog = "\n".join(map(_summary, queries.values()))
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    for subparser in (query, add_command("sql", _sql, "warehouse", "statement")):
        subparser.add_argument(
            "--output", help="a new Parquet folder; default: show the first rows"
        )
    return parser
