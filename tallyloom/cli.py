"""Command-line interface: ``tallyloom JOB INPUT [START [END]] [--option VALUE ...]``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import UnionType
from typing import Union, get_args, get_origin

from tallyloom import plans
from tallyloom.session import build_session
from tallyloom.sources.files import write_csv


def get_jobs() -> dict[str, Callable]:
    """Import all modules in ``tallyloom.plans`` and return the registered jobs, keyed and sorted by name."""
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        importlib.import_module(module.name)
    return dict(sorted(plans.JOBS.items()))


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a job parameter as a CLI argument. Non-string values are parsed as JSON; callable parameters are skipped."""
    is_union = get_origin(parameter.annotation) in (Union, UnionType)
    accepted_types = (
        get_args(parameter.annotation) if is_union else (parameter.annotation,)
    )
    if Callable in map(get_origin, accepted_types):
        return
    converter = str if str in accepted_types else json.loads
    if parameter.kind is parameter.KEYWORD_ONLY:
        help_text = (
            None
            if parameter.default is None
            else f"default: {json.dumps(parameter.default, ensure_ascii=False)}"
        )
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}", type=converter, help=help_text
        )
    else:
        parser.add_argument(
            parameter.name,
            type=converter,
            nargs=None if parameter.default is parameter.empty else "?",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its arguments from the job function's signature."""
    parser = argparse.ArgumentParser(
        prog="tallyloom", description="Run one job, and show or save its result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in get_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the whole result to this new folder"
        )
        subparser.add_argument(
            "--csv",
            action="store_true",
            help="save as CSV, for spreadsheets, instead of Parquet",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job = get_jobs()[args.pop("job")]
    output_dir = args.pop("save")
    as_csv = args.pop("csv")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyloom").setLevel(logging.INFO)
    result_df = job(
        build_session(),
        **{name: value for name, value in args.items() if value is not None},
    )
    if output_dir and as_csv:
        write_csv(result_df, output_dir)
    elif output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(50, truncate=40)
