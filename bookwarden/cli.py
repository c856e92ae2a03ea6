"""Command-line interface: ``python -m bookwarden <job> <source> [options]``.

Each job is a subcommand. Its options are generated from the job's signature, so the two stay in sync.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from bookwarden import plans, streaming
from bookwarden.plans.testbook.generation import generate_warehouse
from bookwarden.session import build_session, overridden
from bookwarden.sources.book import SchemaMismatch
from bookwarden.sources.catalog import PREFIX_SETTING, NameTaken

Job = Callable[..., DataFrame]


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_PARSERS = {date: date.fromisoformat, datetime: _utc_time}

# Help text for parameters shared across jobs.
_HELP = {
    "source": "a folder that holds each table as <table>.parquet, or the root of a warehouse",
    "target": "the warehouse folder in which tables are stored; without one, none is kept",
    "as_of": "the day that counts as today, as yyyy-mm-dd; default: today in UTC",
    "prior": "the source of the earlier load; default: the tables <table>_prior in the source",
    "prior_as_of": "the day on which the earlier load is judged; default: one reporting cycle before",
    "checked_at": "the time to stamp the results with; default: now",
}


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "source"]
        and signature.return_annotation == "DataFrame"
    )


def find_jobs() -> dict[str, Job]:
    """Discover public ``(spark, source, ...) -> DataFrame`` functions, plus the generator, which takes no source."""
    jobs: dict[str, Job] = {generate_warehouse.__name__: generate_warehouse}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(importlib.import_module(module.name), _is_job)
            jobs |= {
                name: job for name, job in members if job.__module__ == module.name
            }
    return dict(sorted(jobs.items()))


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job, eval_str=True).parameters.values())[1:]


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    kwargs = {
        "type": _PARSERS.get(arg_type, arg_type),
        "nargs": "+" if get_origin(parameter.annotation) is Sequence else None,
    }
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name, help=_HELP.get(parameter.name), **kwargs)
        return
    default = parameter.default
    default_text = " ".join(map(str, default)) if kwargs["nargs"] else default
    option = "--" + parameter.name.replace("_", "-")
    subparser.add_argument(
        option,
        default=default,
        help=_HELP.get(parameter.name, f"default: {default_text}"),
        **kwargs,
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bookwarden", description="Check and report on a life insurer's book."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="<job>", required=True)
    for name, job in find_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--prefix",
            help="put before the target's namespaces, so that it can share a catalog",
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the whole result, which is otherwise printed",
        )
        subparser.add_argument(
            "--format",
            choices=["parquet", "csv", "json"],
            default="parquet",
            help="of the output",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            help="how many rows to print; default: %(default)s",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    job_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_parameters(args.job)
    }
    spark = build_session()
    try:
        with overridden(spark, {PREFIX_SETTING: args.prefix} if args.prefix else {}):
            result_df = args.job(spark, **job_kwargs)
    except (FileNotFoundError, NameTaken, SchemaMismatch) as error:
        raise SystemExit(f"bookwarden: {error}") from None
    if args.output:
        csv_options = {
            "header": True,
            "escape": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        result_df.write.save(
            args.output, args.format, **(csv_options if args.format == "csv" else {})
        )
    else:
        result_df.show(args.show, truncate=False)
