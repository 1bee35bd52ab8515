"""The command line. Run ``python -m screenlake --help`` for its commands."""

import argparse
import inspect
import json
import logging
import re
import sys
from collections.abc import Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from screenlake.analyses.views import run_sql
from screenlake.plans import conversion, exports, intake, report_run
from screenlake.registry import QUERIES
from screenlake.session import build_session
from screenlake.sources import schemas
from screenlake.sources.catalog import Catalog
from screenlake.sources.sinks import (
    LOSSLESS_CSV,
    PLAIN_CSV,
    overwrite_csv,
    overwrite_parquet,
)
from screenlake.streaming import activity, alerts, charts, credits
from screenlake.streaming.batches import run_available_now, read_file_stream

# Each streaming job, the table whose files arrive, and the tables that it reads at rest.
STREAMS = {
    "cast_roles": (credits.CastList, schemas.CREDITS, [schemas.TITLES, schemas.PEOPLE]),
    "adult_titles_by_region": (
        charts.AdultRegionChart,
        schemas.ALIASES,
        [schemas.TITLES],
    ),
    "genre_chart": (
        charts.GenreChart,
        schemas.RATING_UPDATES,
        [schemas.TITLES, schemas.RATINGS],
    ),
    "daily_rating_activity": (
        activity.DailyActivity,
        schemas.RATING_UPDATES,
        [schemas.TITLES],
    ),
    "attention_bursts": (activity.AttentionBursts, schemas.RATING_UPDATES, []),
    "rating_jumps": (alerts.RatingJumps, schemas.RATING_UPDATES, []),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("screenlake").setLevel(logging.INFO)
    try:
        args.run(build_session(args.master, dict(args.conf)), args)
    except (ValueError, AnalysisException) as error:
        print(f"error: {str(error).strip().splitlines()[0]}", file=sys.stderr)
        return 1
    return 0


def _reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the standard reports of a dump, one CSV folder each."""
    report_run.run_reports(
        spark,
        args.input,
        args.output,
        args.only,
        resume=args.resume,
        preview_rows=args.rows,
        quote=args.quote,
        csv=PLAIN_CSV if args.plain_csv else LOSSLESS_CSV,
    )


def _convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store a dump as typed Parquet tables."""
    stored = conversion.convert_dump_to_parquet(
        spark, args.input, args.output, quote=args.quote
    )
    conversion.compute_control_totals(stored).show()


def _intake(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate a folder of delivered title files, and store good and bad lines apart."""
    delivery = intake.LineBatch(intake.read_lines(spark, args.input))
    delivery.warn_of_files_without_key()
    delivery.validate(args.output).rejected.groupBy("reason").count().orderBy(
        "reason"
    ).show()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the queries that the list command names."""
    _output_result(QUERIES[args.name](spark, args.catalog, **dict(args.set)), args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL over the catalogue's tables; --set fills markers such as :year."""
    views = dict(args.view)
    named = re.findall(r"\w+", " ".join([args.statement, *views.values()]).lower())
    tables = [
        table
        for table in schemas.DUMP_TABLES + schemas.FEED_TABLES
        if table.name in named
    ]
    catalog = Catalog.open(spark, args.catalog)
    _output_result(
        run_sql(spark, catalog, args.statement, dict(args.set), views, tables), args
    )


def _search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Find titles in an index that title_search_index wrote."""
    _output_result(
        exports.search_titles(spark.read.parquet(args.index), args.text, args.rows),
        args,
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a streaming job up to date with the files in its inbox."""
    make_job, arriving, at_rest = STREAMS[args.name]
    job = make_job(spark, args.output, **dict(args.set))
    catalog = Catalog.open(spark, args.catalog)
    rows = read_file_stream(
        spark, args.inbox, arriving, args.format, maxFilesPerTrigger=args.files
    )
    writer = job.writer(rows, *map(catalog.typed, at_rest))
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)
        _output_result(job.read(), args)


def _output_result(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.csv:
        rows = overwrite_csv(rows, args.csv)
    if args.parquet:
        rows = overwrite_parquet(rows, args.parquet)
    rows.show(args.rows)


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _typed_assignment(text: str) -> tuple[str, Any]:
    """A name and its value, which is read as JSON if it can be and is text otherwise."""
    name, value = _assignment(text)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    repeated = {"action": "append", "default": [], "metavar": "NAME=VALUE"}
    parser = argparse.ArgumentParser(
        prog="screenlake", description="Film and TV catalogue jobs."
    )
    parser.add_argument("--master", help="Spark master, such as local[8]")
    parser.add_argument("--conf", type=_assignment, help="a Spark setting", **repeated)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="Name every query.")

    def command(run, *positional: str, names=None) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        if names:
            added.add_argument(
                "name", choices=names, metavar="name", help=", ".join(names)
            )
        for name in positional:
            added.add_argument(name)
        return added

    reports = command(_reports, "input", "output")
    convert = command(_convert, "input", "output")
    command(_intake, "input", "output")
    query = command(_query, "catalog", names=QUERIES)
    sql = command(_sql, "catalog", "statement")
    search = command(_search, "index", "text")
    stream = command(_stream, "catalog", "inbox", "output", names=STREAMS)

    reports.add_argument(
        "--only", nargs="+", choices=report_run.REPORTS, help="reports to write"
    )
    reports.add_argument(
        "--resume", action="store_true", help="keep reports that are complete"
    )
    reports.add_argument(
        "--plain-csv", action="store_true", help="use Spark's default CSV format"
    )
    sql.add_argument(
        "--view", type=_assignment, help="a derived view and its SQL", **repeated
    )
    stream.add_argument("--format", choices=["parquet", "tsv"], default="parquet")
    stream.add_argument(
        "--files", type=int, default=1000, help="most files in one batch"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    for each in (reports, convert):
        each.add_argument(
            "--quote", default="", help="quote character of the input; default none"
        )
    for each in (query, sql, stream):
        each.add_argument(
            "--set", type=_typed_assignment, help="a parameter", **repeated
        )
    for each in (reports, query, sql, search, stream):
        each.add_argument("--rows", type=int, default=10, help="rows to show")
    for each in (query, sql, search, stream):
        target = each.add_mutually_exclusive_group()
        target.add_argument("--csv", metavar="FOLDER", help="write the result as CSV")
        target.add_argument(
            "--parquet", metavar="FOLDER", help="write the result as Parquet"
        )
    return parser
