"""Command-line interface: ``python -m starledger <command> --help``."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starledger.inputs import JobInputs
from starledger.metrics.model import DEFAULT_MODEL, SemanticModel
from starledger.metrics.query import SORT_DIRECTIONS, MetricQuery, run_metric_query
from starledger.periods import DEFAULT_CALENDAR, GRAINS, Calendar
from starledger.ready_made import get_builtin_jobs
from starledger.reports.questions import NO_DATA_MESSAGE, Answer, ask
from starledger.reports.summary import summary
from starledger.session import build_session
from starledger.sources.feeds import FEEDS
from starledger.sources.schemas import EXPORT_LINES
from starledger.sources.tables import Sources
from starledger.storage.releases import ConcurrentPublishError
from starledger.warehouse.guide import render_sql_guide
from starledger.warehouse.load import load_warehouse
from starledger.warehouse.reader import NotLoadedError, Warehouse
from starledger.warehouse.updates import extend_calendar, load_exports, merge_feeds
from starledger.warehouse.views import create_views

# Invalid sources, queries, models and calendars all raise ValueError.
_USER_ERRORS = (ValueError, NotLoadedError, ConcurrentPublishError, AnalysisException)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    try:
        options.run(SparkSession.getActiveSession() or build_session(), options)
    except _USER_ERRORS as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    except BrokenPipeError:
        # The downstream process (e.g. `head`) closed the pipe. Stop Python flushing stdout at exit.
        sys.stdout = None
    return 0


def _cmd_load(spark: SparkSession, options: Namespace) -> None:
    """Build the whole warehouse from the source tables and publish it."""
    sources = _read_sources(spark, options)
    calendar = Calendar(options.start, options.days)
    load_options = {"reset": options.reset, "run_id": options.run_id}
    _print_release(load_warehouse(sources, calendar, options.warehouse, **load_options))


def _cmd_append(spark: SparkSession, options: Namespace) -> None:
    """Add the next day, or all days up to a date, to the warehouse."""
    warehouse = Warehouse.open(spark, options.warehouse)
    end_date = options.through or warehouse.calendar.end + timedelta(days=1)
    _print_release(extend_calendar(warehouse, _read_sources(spark, options), end_date))


def _cmd_merge(spark: SparkSession, options: Namespace) -> None:
    """Merge change feeds into the warehouse and restate its KPIs."""
    sources = _read_sources(spark, options)
    feed_dfs = {feed: sources[feed] for feed in FEEDS if feed.name in options.feeds}
    _print_release(
        merge_feeds(Warehouse.open(spark, options.warehouse), sources, feed_dfs)
    )


def _cmd_deliver(spark: SparkSession, options: Namespace) -> None:
    """Add the valid new rows of the text exports to the warehouse, and the days up to a date."""
    warehouse = Warehouse.open(spark, options.warehouse)
    sources = _read_sources(spark, options)
    end_date = options.through or warehouse.calendar.end
    _print_release(load_exports(warehouse, sources, sources[EXPORT_LINES], end_date))


def _cmd_guide(spark: SparkSession, options: Namespace) -> None:
    """Print a guide to SQL on the warehouse: columns, join paths, traps and examples."""
    print(render_sql_guide(Warehouse.open(spark, options.warehouse)), end="")


def _cmd_summary(spark: SparkSession, options: Namespace) -> None:
    """Show source row counts and the KPIs of the latest day, week and month."""
    _print_rows(
        summary(Warehouse.open(spark, options.warehouse), _read_sources(spark, options))
    )


def _cmd_star(spark: SparkSession, options: Namespace) -> None:
    """Show the row count of each warehouse table."""
    _print_rows(
        Warehouse.open(spark, options.warehouse).row_counts().orderBy("table_name")
    )


def _cmd_ask(spark: SparkSession, options: Namespace) -> None:
    """Answer a question in plain words."""
    _print_answer(ask(Warehouse.open(spark, options.warehouse), options.question))


def _cmd_query(spark: SparkSession, options: Namespace) -> None:
    """Run a metric query."""
    query_args = {
        field.name: getattr(options, field.name) for field in fields(MetricQuery)
    }
    query = MetricQuery(**query_args | {"dimensions": tuple(options.dimensions)})
    model = SemanticModel.load(options.model) if options.model else DEFAULT_MODEL
    _print_answer(
        Answer(
            run_metric_query(Warehouse.open(spark, options.warehouse), query, model),
            NO_DATA_MESSAGE,
        )
    )


def _cmd_sql(spark: SparkSession, options: Namespace) -> None:
    """Run Spark SQL over the warehouse's tables and star_* views."""
    create_views(Warehouse.open(spark, options.warehouse))
    _print_rows(spark.sql(options.statement))


def _cmd_superseded(spark: SparkSession, options: Namespace) -> None:
    """List the folders that the latest release no longer uses."""
    for path in Warehouse.open(spark, options.warehouse).release.superseded_folders():
        print(path)


def _cmd_job(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made job on a folder of Parquet source tables or on a published warehouse."""
    inputs = JobInputs(
        options.sources, Calendar(options.start, options.days), options.warehouse
    )
    result_df = get_builtin_jobs()[options.name](spark, inputs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        _print_rows(result_df)


def _read_sources(spark: SparkSession, options: Namespace) -> Sources:
    read_options = {"header": "true"} if options.format == "csv" else {}
    return Sources.from_folder(spark, options.sources, options.format, **read_options)


def _print_release(warehouse: Warehouse) -> None:
    calendar = warehouse.calendar
    print(
        f"Release {warehouse.release.version} covers {calendar.start} to {calendar.end}."
    )


def _print_answer(answer: Answer) -> None:
    for line in answer.lines():
        print(line)


def _print_rows(df: DataFrame) -> None:
    for row in df.toLocalIterator():
        print(
            ", ".join(
                f"{name}={value}" for name, value in zip(df.columns, row, strict=True)
            )
        )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="starledger", description="A commerce warehouse on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    warehouse_parser = ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="folder of the warehouse"
    )
    sources_parser = ArgumentParser(add_help=False, parents=[warehouse_parser])
    sources_parser.add_argument(
        "--sources", required=True, help="folder of the source tables"
    )
    sources_parser.add_argument("--format", default="parquet", help="their file format")

    def add_command(name: str, handler, *parents: ArgumentParser) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    load_parser = add_command("load", _cmd_load, sources_parser)
    load_parser.add_argument(
        "--start", type=date.fromisoformat, required=True, help="first day, yyyy-mm-dd"
    )
    load_parser.add_argument("--days", type=int, required=True)
    load_parser.add_argument(
        "--reset", action="store_true", help="forget all updates and lookup keys"
    )
    load_parser.add_argument("--run-id", help="repeat it to resume an interrupted load")

    add_command("append", _cmd_append, sources_parser).add_argument(
        "--through", type=date.fromisoformat
    )
    merge_parser = add_command("merge", _cmd_merge, sources_parser)
    merge_parser.add_argument("feeds", nargs="+", choices=[feed.name for feed in FEEDS])
    add_command("deliver", _cmd_deliver, sources_parser).add_argument(
        "--through", type=date.fromisoformat
    )
    add_command("guide", _cmd_guide, warehouse_parser)
    add_command("summary", _cmd_summary, sources_parser)
    add_command("star", _cmd_star, warehouse_parser)
    add_command("ask", _cmd_ask, warehouse_parser).add_argument("question")

    query_parser = add_command("query", _cmd_query, warehouse_parser)
    query_parser.add_argument("metric")
    query_parser.add_argument("--grain", choices=GRAINS, default="day")
    query_parser.add_argument(
        "--by", dest="dimensions", nargs="+", default=[], metavar="DIMENSION"
    )
    query_parser.add_argument("--trailing-days", type=int)
    query_parser.add_argument("--day-offset", type=int)
    query_parser.add_argument("--aggregate-over-time", action="store_true")
    query_parser.add_argument("--compare-to")
    query_parser.add_argument("--order-by-metric")
    query_parser.add_argument(
        "--order-direction", choices=SORT_DIRECTIONS, default="desc"
    )
    query_parser.add_argument("--limit", type=int)
    query_parser.add_argument(
        "--model", help="a model file to use instead of the built-in one"
    )

    add_command("sql", _cmd_sql, warehouse_parser).add_argument("statement")
    add_command("superseded", _cmd_superseded, warehouse_parser)

    job_parser = add_command("job", _cmd_job)
    job_parser.add_argument(
        "name", choices=sorted(get_builtin_jobs()), metavar="name", help="%(choices)s"
    )
    job_parser.add_argument("--sources", help="folder of the source tables")
    job_parser.add_argument(
        "--warehouse", help="folder of a warehouse to read, under its own calendar"
    )
    job_parser.add_argument(
        "--start", type=date.fromisoformat, help="first day (default: %(default)s)"
    )
    job_parser.add_argument(
        "--days", type=int, help="length of the calendar (default: %(default)s)"
    )
    job_parser.set_defaults(start=DEFAULT_CALENDAR.start, days=DEFAULT_CALENDAR.days)
    job_parser.add_argument(
        "--output", help="write the result to this new folder instead of printing it"
    )
    return parser
