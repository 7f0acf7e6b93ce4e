"""Command-line interface for running jobs directly or with spark-submit."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

import yaml
from pyspark.sql import DataFrame

from castgauge import plans, streaming
from castgauge.session import build_session
from castgauge.sources.commits import CommitFolder

Job = Callable[..., DataFrame]


def discover_jobs(plugins: Sequence[str] = ()) -> dict[str, Job]:
    """Find public functions with a (spark, data_dir, ...) signature in the built-in job modules and plugins."""
    builtin_modules = [
        info.name
        for p in (plans, streaming)
        for info in pkgutil.iter_modules(p.__path__, f"{p.__name__}.")
    ]
    return {
        name: function
        for module in map(importlib.import_module, [*builtin_modules, *plugins])
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _option(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, yaml.safe_load(value)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="castgauge", description="Forecast evaluation on Spark."
    )
    parser.add_argument(
        "job", nargs="?", help="the job to run; leave out to list all jobs"
    )
    parser.add_argument(
        "data_dir",
        nargs="?",
        help="the folder of input tables; leave out to describe the job",
    )
    parser.add_argument(
        "--output",
        help="the folder for the job's tables and its result; without, the result is shown",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_option,
        help="a job option NAME=VALUE, as YAML",
    )
    parser.add_argument(
        "--plugin",
        action="append",
        default=[],
        help="a module of own metrics, forecasters or jobs",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """List the available jobs, describe a job, or run it."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    jobs = discover_jobs(args.plugin)
    if args.job is None:
        print(
            "\n".join(
                f"{name}: {inspect.getdoc(job).splitlines()[0]}"
                for name, job in sorted(jobs.items())
            )
        )
    elif args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; run without arguments for the list")
    elif args.data_dir is None:
        print(
            f"{args.job}{inspect.signature(jobs[args.job])}\n\n{inspect.getdoc(jobs[args.job])}"
        )
    else:
        _run_job(jobs[args.job], args.data_dir, args.output, dict(args.set))


def _run_job(job: Job, data_dir: str, output_dir: str | None, options: dict) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("castgauge").setLevel(logging.INFO)
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output_dir
    spark = build_session()
    result_df = job(spark, data_dir, **options)
    if output_dir is None:
        result_df.show(truncate=40)
    else:
        CommitFolder(spark, f"{output_dir}/{job.__name__}_result").replace(result_df)
