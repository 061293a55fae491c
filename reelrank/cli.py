"""Command-line interface to run jobs, query or update a stored catalog, and inspect a store."""

from __future__ import annotations

import argparse
import ast
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from reelrank import defaults, plans
from reelrank.operators.encoders import TOKEN_HASH
from reelrank.plans.saved_files import write_demo_tables
from reelrank.service import Recommender
from reelrank.session import create_session
from reelrank.sources.scratch import scratch_scope
from reelrank.sources.store import Store
from reelrank.state.answers import REQUEST_POOLS
from reelrank.state.charts import DAY_TOTALS
from reelrank.state.viewer_sketches import VIEWER_SKETCHES
from reelrank.state.watch_log import TOTALS

Job = Callable[..., DataFrame]

_AGGREGATES = {
    table.name: table for table in (TOTALS, DAY_TOTALS, VIEWER_SKETCHES, REQUEST_POOLS)
}


def discover_jobs() -> dict[str, Job]:
    """Return the public batch and streaming functions that take ``(spark, data_dir)``, by name."""
    module_names = [
        info.name for info in pkgutil.iter_modules(plans.__path__, "reelrank.plans.")
    ]
    jobs = {}
    for module in map(
        importlib.import_module, [*module_names, "reelrank.streaming.jobs"]
    ):
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_candidate = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_candidate and list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                jobs[name] = function
    return dict(sorted(jobs.items()))


def _option(text: str) -> tuple[str, object]:
    """Parse ``name=value``, where the value is a Python literal or ``module:object``."""
    name, value = text.split("=", 1)
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, pkgutil.resolve_name(value)


def _print_rows(*rows: Row) -> None:
    for row in rows:
        print(json.dumps(row.asDict(), ensure_ascii=False))


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = discover_jobs()[args.job]
    options = dict(args.option)
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    if accepts_output_dir:
        options["output_dir"] = args.output
    with scratch_scope():
        result = job(spark, args.data_dir, **options)
        if args.output and not accepts_output_dir:
            result = (
                Store(spark, args.output).publish(**{args.job: result}).read(args.job)
            )
        if args.parquet:
            result.write.parquet(args.parquet)
        else:
            result.show()


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    snapshot = Store(spark, args.store).snapshot()
    if args.table:
        snapshot.read(_AGGREGATES.get(args.table, args.table)).show()
    else:
        metadata = {
            "version": snapshot.version,
            "tables": sorted(snapshot.tables),
            "positions": snapshot.positions,
            "properties": snapshot.properties,
        }
        print(json.dumps(metadata))


def _call(spark: SparkSession, args: argparse.Namespace) -> None:
    service = Recommender(Store(spark, args.store), args.encoder)
    match args.command:
        case "ask":
            _print_rows(*service.recommend(args.text, args.top_k, args.pool_size))
        case "search":
            _print_rows(*service.search(args.text, args.top_k, args.metric))
        case "watch":
            _print_rows(
                service.log_interaction(args.user_id, args.video_id, args.count)
            )
        case "add":
            _print_rows(service.add_video(args.video_id, args.title, args.category))
        case "export":
            service.export_csv()
        case "compact":
            service.compact()


def _demo(spark: SparkSession, args: argparse.Namespace) -> None:
    write_demo_tables(spark, args.output, args.users, args.videos).show(5)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelrank", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, summary: str, action: Callable | None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        return subparser

    def add_service_command(name: str, summary: str) -> argparse.ArgumentParser:
        subparser = add_command(name, summary, _call)
        subparser.add_argument("store", help="a store with a catalog")
        subparser.add_argument(
            "--encoder",
            type=pkgutil.resolve_name,
            default=TOKEN_HASH,
            metavar="MODULE:OBJECT",
        )
        return subparser

    add_command("jobs", "list the jobs", None)

    run = add_command("run", "run a job and show its first rows", _run)
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument("data_dir", help="the folder with the input tables")
    run.add_argument("--output", help="the store that keeps what the job makes")
    run.add_argument("--parquet", help="a new folder for the result as plain Parquet")
    run.add_argument(
        "--option", type=_option, action="append", default=[], metavar="NAME=VALUE"
    )

    show = add_command("show", "describe a store, or show one of its tables", _show)
    show.add_argument("store")
    show.add_argument("table", nargs="?")

    demo = add_command("demo", "write demo tables as CSV", _demo)
    demo.add_argument("output")
    demo.add_argument("--users", type=int, default=5)
    demo.add_argument("--videos", type=int, default=10)

    ask = add_service_command("ask", "recommend videos for a text")
    ask.add_argument("text")
    ask.add_argument("--top-k", type=int, default=defaults.TOP_K)
    ask.add_argument(
        "--pool-size", type=int, help="videos to re-rank; twice top-k by default"
    )

    search = add_service_command(
        "search", "find the videos closest to a text, ignoring popularity"
    )
    search.add_argument("text")
    search.add_argument("--top-k", type=int, default=3)
    search.add_argument("--metric", choices=["cosine", "l2"], default="cosine")

    watch = add_service_command("watch", "log that a user watched a video")
    watch.add_argument("user_id", type=int)
    watch.add_argument("video_id", type=int)
    watch.add_argument("--count", type=int, default=defaults.DEFAULT_WATCH_COUNT)

    add = add_service_command("add", "add a video to the catalog")
    add.add_argument("video_id", type=int)
    add.add_argument("title")
    add.add_argument("category")

    add_service_command("export", "export the catalog and the log as CSV")
    add_service_command("compact", "merge the small files that batches have appended")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.command == "run":
        valid_options = inspect.getfullargspec(discover_jobs()[args.job]).kwonlyargs
        if unknown := dict(args.option).keys() - set(valid_options):
            parser.error(
                f"{args.job} has no option {min(unknown)}; its options are {valid_options}"
            )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("reelrank").setLevel(logging.INFO)
    try:
        args.action(create_session(), args)
    except FileNotFoundError as error:
        parser.exit(1, f"reelrank: {error}\n")
