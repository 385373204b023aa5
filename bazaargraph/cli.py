"""Command-line interface to list and run jobs, run the streaming app and show the dashboard."""

import argparse
import inspect
import signal
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from bazaargraph.operators.dashboard import build_graph_preview, headline_tiles
from bazaargraph.operators.ranking import PREVIEW_ROWS
from bazaargraph.operators.sampling import SAMPLE_SIZE
from bazaargraph.plans import JOBS
from bazaargraph.session import build_session
from bazaargraph.sources.csv_folders import CsvHistory
from bazaargraph.sources.drawing import to_dot
from bazaargraph.sources.history import GraphHistory
from bazaargraph.sources.landing import MAX_FILES
from bazaargraph.sources.scratch import clear_scratch
from bazaargraph.sources.versions import VersionedTables
from bazaargraph.streaming.application import Marketplace

# Options of ``run`` that are forwarded to the jobs that accept them.
_JOB_OPTIONS = ("output", "max_files", "cutoff", "console", "console_rows")


class CliUsageError(Exception):
    """Raised when individually valid arguments are incompatible with each other."""


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


@contextmanager
def _spark_session(arguments: argparse.Namespace) -> Iterator[SparkSession]:
    spark = build_session(arguments.master, dict(arguments.conf))
    try:
        yield spark
    finally:
        clear_scratch(spark)


def _list_jobs(arguments: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    width = max(map(len, JOBS))
    for name, job in JOBS.items():
        print(f"{name:{width}}  {inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    """Run one job over the stored tables."""
    job = JOBS[arguments.job]
    options = {
        name: value for name, value in vars(arguments).items() if name in _JOB_OPTIONS
    }
    unknown = options.keys() - inspect.signature(job).parameters.keys()
    if unknown:
        raise CliUsageError(
            f"{arguments.job} does not take --{min(unknown).replace('_', '-')}"
        )
    with _spark_session(arguments) as spark:
        result_df = job(spark, arguments.data_dir, **options)
        if arguments.save:
            result_df.write.parquet(arguments.save)
        else:
            result_df.show(PREVIEW_ROWS, truncate=False)


def _run_streaming(arguments: argparse.Namespace) -> None:
    """Watch a landing folder, count actions per window and record the graph."""
    spark = build_session(arguments.master, dict(arguments.conf))
    paths = arguments.landing, arguments.output, arguments.progress
    console_options = arguments.console, arguments.console_rows
    application = Marketplace(spark, *paths, arguments.format, *console_options)
    if arguments.once:
        application.run(arguments.max_files, availableNow=True)
        application.headline().show()
    else:
        for stop_signal in (signal.SIGINT, signal.SIGTERM):
            signal.signal(stop_signal, lambda signum, frame: application.stop())
        application.run(arguments.max_files, processingTime=arguments.every)


def _show_dashboard(arguments: argparse.Namespace) -> None:
    """Give a history's headline counts and a sample of its graph."""
    with _spark_session(arguments) as spark:
        if arguments.format == "parquet":
            graph, diagnostics = (
                GraphHistory(spark, arguments.history, "parquet").read(),
                {},
            )
        else:
            history = CsvHistory(spark, arguments.history)
            graph, diagnostics = history.read(), {"skipped_files": history.skipped()}
        preview = build_graph_preview(graph, arguments.edges)
        tables = {"headline": headline_tiles(graph), **preview._asdict(), **diagnostics}
        if arguments.dot:
            arguments.dot.write_text(to_dot(preview.arrows), encoding="utf-8")
        if arguments.save:
            VersionedTables(spark, arguments.save).replace(tables)
        else:
            for name, df in tables.items():
                print(name)
                df.show(2 * arguments.edges, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bazaargraph", description="Marketplace analytics."
    )
    parser.add_argument(
        "--master", help="where Spark runs; by default spark-submit decides"
    )
    parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="a Spark setting; may be repeated",
    )
    subparsers = parser.add_subparsers(required=True)

    jobs = subparsers.add_parser("jobs", help=_list_jobs.__doc__)
    jobs.set_defaults(command=_list_jobs)

    run = subparsers.add_parser(
        "run", help=_run_job.__doc__, argument_default=argparse.SUPPRESS
    )
    run.set_defaults(command=_run_job)
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a name that `jobs` lists"
    )
    run.add_argument("data_dir", help="the folder of the stored tables")
    run.add_argument(
        "--save", default=None, help="write the result to this new Parquet folder"
    )
    run.add_argument(
        "--output", help="where the job keeps its own tables and its progress"
    )
    run.add_argument("--max-files", type=int, help="source files per micro-batch")
    run.add_argument(
        "--cutoff",
        type=_parse_timestamp,
        help="models learn only from before this time",
    )
    run.add_argument("--console", action="store_true", help="print each micro-batch")
    run.add_argument(
        "--console-rows", type=int, help="print only this many changed totals"
    )

    live = subparsers.add_parser("live", help=_run_streaming.__doc__)
    live.set_defaults(command=_run_streaming)
    live.add_argument("landing", help="the folder in which JSON files arrive")
    live.add_argument("output", help="the folder for the counts and the graph history")
    live.add_argument("progress", help="the folder for the streams' saved progress")
    live.add_argument(
        "--once", action="store_true", help="stop when the folder is worked off"
    )
    live.add_argument(
        "--every", default="0 seconds", help="the time between micro-batches"
    )
    live.add_argument(
        "--max-files", type=int, default=MAX_FILES, help="files per micro-batch"
    )
    live.add_argument(
        "--format", choices=("csv", "parquet"), default="csv", help="of the history"
    )
    live.add_argument("--console", action="store_true", help="print each micro-batch")
    live.add_argument(
        "--console-rows", type=int, help="print only this many changed totals"
    )

    dashboard = subparsers.add_parser("dashboard", help=_show_dashboard.__doc__)
    dashboard.set_defaults(command=_show_dashboard)
    dashboard.add_argument("history", help="the folder that holds vertices/ and edges/")
    dashboard.add_argument(
        "--format",
        choices=("csv", "parquet", "archive"),
        default="csv",
        help="as `live` wrote it; `csv` and `archive` also read flat part files, and skip damage",
    )
    dashboard.add_argument(
        "--edges", type=int, default=SAMPLE_SIZE, help="edges to sample"
    )
    dashboard.add_argument(
        "--save", help="publish the tables here instead of printing them"
    )
    dashboard.add_argument(
        "--dot", type=Path, help="also write the picture as a Graphviz file"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except CliUsageError as error:
        parser.error(str(error))
