"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from seedline import plans
from seedline.plans.league_data import PROFILE_STORE_SETTING
from seedline.session import build_session
from seedline.sources.scratch import ScratchRun

# A password passed as a command-line option would be visible in the process list.
PASSWORD_VARIABLE = "SEEDLINE_DATABASE_PASSWORD"
# The target season determines which data a model may train on, so it must be set explicitly.
_REQUIRED_PARAMS = {"data_dir", "target_season"}


def find_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Find public functions taking ``(spark, data_dir, ...)``, by default in ``seedline.plans``."""
    plan_modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    modules = modules or tuple(import_module(module.name) for module in plan_modules)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(*modules: ModuleType) -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="seedline", description="Run one job on Spark."
    )
    parser.add_argument("--master", help="a Spark master; leave out under spark-submit")
    parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    parser.add_argument(
        "--profile-store", help="a folder in which jobs share the team profiles"
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in find_jobs(*modules).items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--result-dir", help="also write the result to a new subfolder here"
        )
    return parser


def main(argv: Sequence[str] | None = None, *modules: ModuleType) -> None:
    """Run the job selected on the command line and show the first rows of its result."""
    options = vars(build_parser(*modules).parse_args(argv))
    job, master, n_rows, result_dir = map(
        options.pop, ("job", "master", "show", "result_dir")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("seedline").setLevel(logging.INFO)
    profile_store = options.pop("profile_store")
    spark = build_session(
        master, {PROFILE_STORE_SETTING: profile_store} if profile_store else {}
    )
    with ScratchRun():
        result_df = job(spark, **options)
        if result_dir:
            output_path = f"{result_dir}/{job.__name__}"
            result_df.write.parquet(output_path)
            result_df = spark.read.schema(result_df.schema).parquet(output_path)
        result_df.show(n_rows, truncate=80)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    arg_type = parameter.annotation if parameter.annotation in (int, float) else str
    if parameter.name == "password":
        parser.set_defaults(password=os.environ.get(PASSWORD_VARIABLE))
    elif parameter.name in _REQUIRED_PARAMS or default is parameter.empty:
        parser.add_argument(flag, type=arg_type, required=True)
    elif parameter.annotation is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        parser.add_argument(flag, nargs="+", choices=default, default=default)
    else:
        help_text = None if default is None else f"default: {default}"
        parser.add_argument(flag, type=arg_type, default=default, help=help_text)
