"""Command-line interface with one subcommand per job. A job's keyword-only parameters become its options."""

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence
from datetime import date
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import SparkSession

from cardlens.jobs import Job, discover_jobs
from cardlens.maintenance.snapshots import compare_snapshots
from cardlens.plans.deliveries import files_to_report_and_graph
from cardlens.session import build_session
from cardlens.sources.client_files import load_client_folder
from cardlens.sources.flat_files import load_cards, load_client_datasets, load_users
from cardlens.sources.lookup_files import load_lookup_folder
from cardlens.storage.scratch import clear_scratch
from cardlens.storage.store import Store
from cardlens.streaming.files import stream_client_folder

# Commands that take files instead of a folder of datasets.
FILE_LOADERS = (
    load_users,
    load_cards,
    load_lookup_folder,
    load_client_datasets,
    load_client_folder,
    stream_client_folder,
    files_to_report_and_graph,
    compare_snapshots,
)

SOURCES_HELP = (
    "folders of datasets, stores or <dataset>=<store>/<table>, separated by commas"
)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the argument parser for `jobs`, defaulting to the payment-card loaders and jobs."""
    parser = argparse.ArgumentParser(prog="cardlens", description="Run a Spark job.")
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="JOB")
    for name, job in (
        jobs or {loader.__name__: loader for loader in FILE_LOADERS} | discover_jobs()
    ).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source", help="the files to load" if job in FILE_LOADERS else SOURCES_HELP
        )
        subparser.add_argument(
            "--output", help="the store to write to; without it nothing is kept"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows of the result to print (default: 20)",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY and parameter.name != "output":
                default_kwargs = {
                    "default": parameter.default,
                    "help": "default: %(default)s",
                }
                flag_kwargs = (
                    {"required": True}
                    if parameter.default is parameter.empty
                    else default_kwargs
                )
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    flag, **flag_kwargs, **_get_argument_options(parameter.annotation)
                )
    return parser


def execute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command. If the job does not write its own output, publish the result under the job's name."""
    options = dict(vars(args))
    name, job, source, output, show = (
        options.pop(key) for key in ("name", "job", "source", "output", "show")
    )
    if "output" in inspect.signature(job).parameters:
        result = job(spark, source, output=output, **options)
    else:
        result = job(spark, source, **options)
        if output:
            result = Store(spark, output).publish(name, result)
    if show:
        result.show(show, truncate=40)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    args = build_parser(jobs).parse_args(argv)
    spark = build_session()
    try:
        execute(spark, args)
    finally:
        clear_scratch(spark)
        spark.stop()


def _get_argument_options(annotation: Any) -> dict[str, Any]:
    """Return the `add_argument` keyword arguments that parse an option of the annotated type."""
    if isinstance(annotation, UnionType):
        annotation = get_args(annotation)[0]
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(annotation) is Sequence:
        return {"nargs": "+", **_get_argument_options(get_args(annotation)[0])}
    if get_origin(annotation) is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    return {"type": date.fromisoformat if annotation is date else annotation}
