"""Command-line interface. Run with `python -m skyledger <command>` or through spark-submit."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from skyledger import queries
from skyledger.operators.gates import QualityGateError
from skyledger.operators.time_layouts import DEFAULT_LAYOUT, DETECT, TIME_LAYOUTS
from skyledger.plans.daily_job import new_run
from skyledger.plans.ingest import RejectError, ingest_csv
from skyledger.plans.station_logs import publish_station_logs
from skyledger.session import build_session
from skyledger.sinks.targets import CatalogTarget, FolderTarget, JdbcTarget, Target
from skyledger.streaming import (
    alerts,
    ingest,
    matching,
    monitoring,
    publishing,
    summaries,
)

STREAMS = {
    "archives": ingest.ArchiveStream,
    "clean": ingest.CleaningStream,
    "daily-means": summaries.DailyMeansStream,
    "monthly-table": summaries.MonthlyTableStream,
    "latest-conditions": summaries.LatestConditionsStream,
    "publish": publishing.GatedPublishStream,
    "alerts": alerts.OutlierAlertStream,
    "gales": alerts.GaleStream,
    "correction-matches": matching.CorrectionMatchStream,
    "feed-health": monitoring.FeedHealthStream,
}


def _create_target(spark: SparkSession, options: argparse.Namespace) -> Target:
    if options.jdbc_url:
        return JdbcTarget(spark, options.jdbc_url)
    if options.database:
        return CatalogTarget(spark, options.database)
    return FolderTarget(spark, options.output)


def _run_daily(options: argparse.Namespace) -> None:
    """Publish the daily and monthly tables from a folder of ZIP archives."""
    spark = build_session()
    run = new_run(spark, options.output, options.run_id, _create_target(spark, options))
    print(f"Stage outputs and reports are kept in {run.folder}")
    if options.csv:
        run.from_export(options.input, options.time_layout, options.strict)
    else:
        run.from_archives(options.input, options.time_layout)


def _run_stations(options: argparse.Namespace) -> None:
    """Publish both tables for every station from a folder of their CSV logs."""
    publish_station_logs(
        build_session(), options.input, options.output, options.time_layout
    ).show()


def _run_ingest(options: argparse.Namespace) -> None:
    """Read a folder of CSV logs into one typed table and a quarantine."""
    result = ingest_csv(build_session(), options.input, options.output, options.strict)
    print(
        f"{result.records().count()} records, {result.quarantine().count()} in quarantine"
    )


def _run_stream(options: argparse.Namespace) -> None:
    """Run a streaming job on the files that land in an inbox."""
    spark = build_session()
    job_class = STREAMS[options.job]
    extra_args = []
    if job_class is summaries.LatestConditionsStream:
        extra_args = [spark.read.parquet(f"{options.inbox}/stations")]
    job = job_class(spark, options.inbox, options.output, *extra_args)
    job.start(options.every).awaitTermination()


def _run_query(options: argparse.Namespace) -> None:
    """Run a named query on a folder of input tables."""
    result = queries.discover_queries()[options.name](build_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _list_queries(_: argparse.Namespace) -> None:
    """List the named queries."""
    descriptions = {
        name: query.__doc__.splitlines()[0]
        for name, query in queries.discover_queries().items()
    }
    print(
        "\n".join(
            f"{name:32}{description}" for name, description in descriptions.items()
        )
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        return subparser

    daily_parser = add_command("daily", _run_daily)
    daily_parser.add_argument("input")
    daily_parser.add_argument("output")
    daily_parser.add_argument(
        "--run-id", help="give the folder name of a stopped run to finish it"
    )
    daily_parser.add_argument(
        "--csv", action="store_true", help="the input is plain CSV of any size"
    )
    daily_parser.add_argument(
        "--strict", action="store_true", help="fail on any bad record of that CSV"
    )
    daily_parser.add_argument(
        "--time-layout", choices=[*TIME_LAYOUTS, DETECT], default=DEFAULT_LAYOUT
    )
    target_group = daily_parser.add_mutually_exclusive_group()
    target_group.add_argument("--jdbc-url", help="publish to this SQL database")
    target_group.add_argument(
        "--database", help="publish to this database of the Spark catalog"
    )

    stations_parser = add_command("stations", _run_stations)
    stations_parser.add_argument("input")
    stations_parser.add_argument("output")
    stations_parser.add_argument(
        "--time-layout", choices=[*TIME_LAYOUTS, DETECT], default=DETECT
    )

    ingest_parser = add_command("ingest", _run_ingest)
    ingest_parser.add_argument("input")
    ingest_parser.add_argument("output")
    ingest_parser.add_argument(
        "--strict", action="store_true", help="fail on any bad file or record"
    )

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument("inbox", help="holds one folder for each input table")
    stream_parser.add_argument("output")
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=queries.discover_queries(), metavar="name"
    )
    query_parser.add_argument("data")
    query_parser.add_argument(
        "--output", help="write the result to this new folder as Parquet"
    )

    add_command("list", _list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    try:
        options.action(options)
    except (FileNotFoundError, QualityGateError, RejectError) as error:
        raise SystemExit(str(error)) from error
