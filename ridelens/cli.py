"""Command-line interface: ``python -m ridelens JOB --input FOLDER [--output FOLDER] [options]``.

Each job is exposed as a subcommand, with its parameters as options.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from types import NoneType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from ridelens import plans
from ridelens.plans.preparation.taps import UnreadableTapError
from ridelens.schemas import TABLE_SCHEMAS, SchemaError
from ridelens.session import build_session
from ridelens.sources.csv import csv_sink
from ridelens.sources.sinks import write_table
from ridelens.sources.tables import DEFAULT_FOLDER

_COMMON_PARAMETERS = ("spark", "inputs", "output")
_SINKS = {"parquet": write_table, "csv": csv_sink}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public functions in ``plans`` and ``streaming.jobs`` that take ``(spark, inputs)``."""
    module_names = [
        module_info.name
        for module_info in pkgutil.walk_packages(plans.__path__, "ridelens.plans.")
    ]
    modules = map(
        importlib.import_module,
        {*module_names, "ridelens.streaming.jobs"} - {"ridelens.plans.inputs"},
    )
    jobs_by_name = {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "inputs"]
    }
    return dict(sorted(jobs_by_name.items()))


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job. Reports are written to ``--output`` if it is set; otherwise the first rows are printed."""
    options = _build_parser().parse_args(argv)
    job = jobs()[options.job]
    job_kwargs = _build_arguments(job, options)
    if job_writes_output := "output" in inspect.signature(job).parameters:
        job_kwargs["output"] = options.output
    spark = SparkSession.getActiveSession() or build_session(f"ridelens {options.job}")
    try:
        result_df = job(spark, dict(map(_named_input, options.input)), **job_kwargs)
    except (FileNotFoundError, SchemaError, UnreadableTapError) as exc:
        raise SystemExit(f"ridelens {options.job}: {exc}") from exc
    if options.output and not job_writes_output:
        _SINKS[options.format](result_df, f"{options.output}/{options.job}")
    else:
        result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ridelens", description="Bus ridership analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--input",
            action="append",
            required=True,
            metavar="[TABLE=]PATH",
            help="the folder that holds the tables, or the path of one table; may be repeated",
        )
        subparser.add_argument(
            "--output", metavar="FOLDER", help="where to store the results"
        )
        if "output" not in inspect.signature(job).parameters:
            subparser.add_argument(
                "--format",
                choices=_SINKS,
                default="parquet",
                help="default: %(default)s",
            )
        _add_options(subparser, job)
    return parser


def _add_options(
    parser: argparse.ArgumentParser, target: Callable, defaults: Any = None
) -> None:
    """Add one option per parameter. Config objects, such as the cleaning rules, expand to one option per field."""
    for name, param_type, default in _get_parameters(target):
        default = getattr(defaults, name, default)
        flag = f"--{name.replace('_', '-')}"
        option_kwargs = {"default": default, "help": "default: %(default)s"}
        if param_type is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, **option_kwargs
            )
        elif param_type in (int, float, str):
            parser.add_argument(flag, type=param_type, **option_kwargs)
        elif get_origin(param_type) is Sequence:
            parser.add_argument(
                flag, type=get_args(param_type)[0], nargs="*", **option_kwargs
            )
        else:
            _add_options(parser, param_type, default)


def _build_arguments(target: Callable, options: argparse.Namespace) -> dict[str, Any]:
    return {
        name: (
            getattr(options, name)
            if name in options
            else param_type(**_build_arguments(param_type, options))
        )
        for name, param_type, _ in _get_parameters(target)
    }


def _get_parameters(target: Callable) -> list[tuple[str, Any, Any]]:
    """Return the name, type and default of each parameter, excluding the common job parameters."""
    type_hints = get_type_hints(target)
    parameters = inspect.signature(target).parameters
    option_names = (name for name in parameters if name not in _COMMON_PARAMETERS)
    return [
        (name, _unwrap_optional(type_hints[name]), parameters[name].default)
        for name in option_names
    ]


def _unwrap_optional(hint: Any) -> Any:
    return (
        next(member for member in get_args(hint) if member is not NoneType)
        if NoneType in get_args(hint)
        else hint
    )


def _named_input(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    return (name, path) if name in TABLE_SCHEMAS and path else (DEFAULT_FOLDER, text)
