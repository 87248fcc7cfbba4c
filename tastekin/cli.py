"""Command-line interface with one subcommand per job, plus ``query`` for built-in queries."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tastekin.jobs import (
    exports,
    imports,
    maintenance,
    recommendations,
    reports,
    training,
)
from tastekin.plans import (
    baselines,
    describe,
    estimates,
    ingest,
    models,
    neighbourhoods,
    recommend,
    structure,
    updates,
)
from tastekin.session import build_session
from tastekin.sources.inputs import FORMATS, Input, InputError, Source
from tastekin.sources.scratch import write_table

JOBS = (
    reports.report_statistics,
    reports.report_capacity,
    reports.report_hosting_costs,
    reports.evaluate_baselines,
    reports.evaluate_similarities,
    reports.evaluate_neighbourhoods,
    reports.evaluate_sparse_neighbourhoods,
    reports.evaluate_delivery,
    recommendations.recommend_by_baseline,
    recommendations.recommend_by_neighbours,
    recommendations.tune_and_recommend,
    recommendations.recommend_from_uploads,
    training.train_neighbours,
    training.score_lines,
    exports.split_and_export,
    imports.import_rating_files,
    imports.import_sheets,
    maintenance.merge_events,
    maintenance.refresh_baseline,
    maintenance.refresh_neighbours,
    maintenance.refresh_weekly,
)

QUERY_MODULES = (
    describe,
    ingest,
    baselines,
    neighbourhoods,
    recommend,
    updates,
    structure,
    estimates,
    models,
)


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text} is not a positive number")
    return int(text)


def _unescaped(text: str) -> str:
    return text.replace("\\t", "\t")


# argparse settings for each job parameter, keyed by parameter name.
OPTIONS = {
    "ratings": {"help": "ratings, as Parquet or delimited text"},
    "train": {"help": "training ratings, as Parquet or delimited text"},
    "test": {"help": "test ratings, as Parquet or delimited text"},
    "sheets": {
        "help": "personal sheets as Parquet, or as one comma-separated file each"
    },
    "uploads": {
        "help": "sheet lines as Parquet, or sheets as one comma-separated file each"
    },
    "files": {"help": "Parquet table that announces the rating files"},
    "lines": {"help": "Parquet table of delivered text lines"},
    "events": {"help": "Parquet table of rating changes"},
    "output": {"help": "folder of the stored tables"},
    "model": {"help": "folder of the stored model"},
    "prices": {"help": "CSV price list: machine,ram_gb,cpus,price,cost_per_day"},
    "delimiter": {
        "type": _unescaped,
        "help": "between written fields; by default a tab",
    },
    "report": {"help": "new folder for the JSON report"},
    "k": {"type": _positive, "help": "neighbourhood size"},
    "ks": {"type": _positive, "nargs": "+", "help": "neighbourhood sizes"},
    "n": {"type": _positive, "help": "movies per list"},
    "owner": {
        "type": int,
        "help": "user id of the first text sheet's owner; by default new",
    },
    "damped": {"action": "store_true", "help": "distrust movies with few ratings"},
    "slope": {"type": float, "help": "how fast trust grows with a movie's ratings"},
    "midpoint": {
        "type": int,
        "help": "number of ratings at which a movie is half trusted",
    },
    "strict": {"action": "store_true", "help": "stop at any bad line"},
}


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in queries, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _get_source_params(job: Callable) -> list[str]:
    """Return the names of the job parameters that accept either delimited text or Parquet."""
    return [
        name
        for name, annotation in inspect.get_annotations(job).items()
        if annotation == Source
    ]


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        required = parameter.default is parameter.empty
        subparser.add_argument(
            f"--{parameter.name}",
            required=required,
            default=None if required else parameter.default,
            **OPTIONS[parameter.name],
        )
    for name in _get_source_params(job):
        subparser.add_argument(
            f"--{name}-rows", type=int, help=f"stop unless {name} has so many"
        )
        subparser.add_argument(
            f"--{name}-format", choices=FORMATS, help="by default as files end"
        )
    if _get_source_params(job):
        subparser.add_argument(
            "--separator", default="\t", help="between fields; by default a tab"
        )
        subparser.add_argument(
            "--quarantine", help="new folder for bad lines, instead of stopping"
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tastekin", description="Analyse ratings, recommend movies."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(job), description=inspect.getdoc(job)
        )
        subparser.set_defaults(run=_run_job, function=job)
        _add_job_options(subparser, job)

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over a data folder."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, function in get_named_queries().items():
        subparser = query_subparsers.add_parser(
            name,
            help=_get_doc_summary(function),
            description=_get_doc_summary(function),
        )
        subparser.set_defaults(run=_run_query, function=function)
        subparser.add_argument(
            "--data", required=True, help="folder of the Parquet tables"
        )
        subparser.add_argument("--result", help="new folder for the result as Parquet")
        if "output" in inspect.signature(function).parameters:
            subparser.add_argument(
                "--output", help="where to keep what the query stores"
            )
    return parser


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job_kwargs = {
        name: value for name, value in vars(options).items() if name in OPTIONS
    }
    for name in _get_source_params(options.function):
        job_kwargs[name] = Input(
            job_kwargs[name],
            _unescaped(options.separator),
            getattr(options, f"{name}_rows"),
            getattr(options, f"{name}_format"),
            options.quarantine and f"{options.quarantine}/{name}",
        )
    return options.function(spark, **job_kwargs)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query_kwargs = {"output": options.output} if "output" in options else {}
    result = options.function(spark, options.data, **query_kwargs)
    return write_table(result, options.result) if options.result else result


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    options = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(options.function.__name__)
    try:
        options.run(spark, options).show(30, truncate=60)
    except InputError as error:
        raise SystemExit(f"tastekin: {error}") from None
