"""Command-line interface: `speciesmill JOB --tables FOLDER [--output FOLDER] [options]`.

Options are generated from each job's keyword-only parameters. A dataclass parameter expands to one option per field.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import sys
import types
import typing
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from speciesmill.errors import JobError
from speciesmill.plans import (
    dataset,
    environments,
    evaluation,
    monitoring,
    pictures,
    registry,
    requests,
    scoring,
    tracking,
    training,
    workflow,
)
from speciesmill.session import build_session
from speciesmill.sources.sinks import Output
from speciesmill.streaming import progress, records, serving, uploads, worker

Job = Callable[..., DataFrame]

_BATCH_MODULES = (
    dataset,
    pictures,
    training,
    workflow,
    evaluation,
    tracking,
    registry,
    scoring,
    requests,
    monitoring,
    environments,
)
_STREAMING_MODULES = (worker, progress, serving, uploads, records)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in (*_BATCH_MODULES, *_STREAMING_MODULES)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> int:
    jobs = jobs or discover_jobs()
    args = vars(build_parser(jobs).parse_args(argv))
    job = jobs[args["job"]]
    spark = build_session(args["job"])
    try:
        if _has_output_param(job) and not args["output"]:
            args["output"] = Output(spark).location
            print(f"Writing to {args['output']}")
        result_df = job(spark, args["tables"], **_build_job_kwargs(job, args))
        if args["output"]:
            result_df = Output(spark, args["output"]).save(
                f"results/{args['job']}", result_df
            )
        result_df.show(args["show"], truncate=60)
    except JobError as error:
        print(f"{args['job']} failed: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser(jobs: dict[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="speciesmill",
        description="Spark jobs for the life cycle of a picture classifier.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (jobs or discover_jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--tables",
            nargs="+",
            required=True,
            help="folders; the first that has a table supplies it",
        )
        subparser.add_argument(
            "--output",
            help="folder for the job's tables, and for its result under results/",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="number of result rows to print (default: 20)",
        )
        for option, (hint, default) in _get_job_options(job).items():
            if dataclasses.is_dataclass(default):
                for field, field_hint in typing.get_type_hints(hint).items():
                    _add_option(subparser, field, field_hint, getattr(default, field))
            else:
                _add_option(subparser, option, hint, default)
    return parser


def _has_output_param(job: Job) -> bool:
    return "output" in inspect.signature(job).parameters


def _get_job_options(job: Job) -> dict[str, tuple[Any, Any]]:
    """Return the type hint and default of each of the job's keyword-only parameters."""
    hints = typing.get_type_hints(job)
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: (hints[param.name], param.default)
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }


def _add_option(
    parser: argparse.ArgumentParser, name: str, hint: Any, default: Any
) -> None:
    if isinstance(hint, types.UnionType):
        hint = typing.get_args(hint)[0]
    if hint is bool:
        type_kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(hint) in (list, tuple):
        type_kwargs = {"type": typing.get_args(hint)[0], "nargs": "+"}
    else:
        type_kwargs = {"type": hint}
    default_kwargs = (
        {"required": True}
        if default is inspect.Parameter.empty
        else {"default": default, "help": f"default: {default}"}
    )
    parser.add_argument(f"--{name.replace('_', '-')}", **type_kwargs, **default_kwargs)


def _build_job_kwargs(job: Job, args: dict[str, Any]) -> dict[str, Any]:
    kwargs = {"output": args["output"]} if _has_output_param(job) else {}
    for name, (hint, default) in _get_job_options(job).items():
        if dataclasses.is_dataclass(default):
            kwargs[name] = hint(
                **{field.name: args[field.name] for field in dataclasses.fields(hint)}
            )
        else:
            kwargs[name] = args[name]
    return kwargs
