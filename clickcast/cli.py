"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from clickcast.plans.catalog import JOBS
from clickcast.runtime import resolve_output_dir
from clickcast.sources.tables import SchemaError

# Parsers for option types that cannot be constructed directly from a string.
OPTION_PARSERS = {date: date.fromisoformat, str | None: str}


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job, eval_str=True).parameters.values()
    return [param for param in parameters if param.kind is param.KEYWORD_ONLY]


def _add_option(
    parser: argparse.ArgumentParser, name: str, option_type: Any, default: Any
) -> None:
    is_list = typing.get_origin(option_type) is Sequence
    value_type = typing.get_args(option_type)[0] if is_list else option_type
    is_required = default is inspect.Parameter.empty
    kwargs = {
        "type": OPTION_PARSERS.get(value_type, value_type),
        "nargs": "+" if is_list else None,
    }
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        **(
            {"action": argparse.BooleanOptionalAction}
            if option_type is bool
            else kwargs
        ),
        required=is_required,
        default=default,
        help=None if is_required else "default: %(default)s",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Dataclass parameters, like the period, get an option per field."""
    parser = argparse.ArgumentParser(
        "clickcast", description="Run a job over the input tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        if "out_dir" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--out-dir", help="default: a new folder in spark.checkpoint.dir"
            )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result here as Parquet"
        )
        subparser.add_argument(
            "--ui", action="store_true", help="serve Spark's web page meanwhile"
        )
        for param in _get_job_parameters(job):
            if dataclasses.is_dataclass(param.default):
                for field, value in vars(param.default).items():
                    _add_option(subparser, field, type(value), value)
            else:
                _add_option(subparser, param.name, param.annotation, param.default)
    return parser


def _get_parameter_value(param: inspect.Parameter, options: dict[str, Any]) -> Any:
    if dataclasses.is_dataclass(param.default):
        return type(param.default)(
            **{field: options[field] for field in vars(param.default)}
        )
    return options[param.name]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job on the configured Spark cluster."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options["job"]]
    job_kwargs = {
        param.name: _get_parameter_value(param, options)
        for param in _get_job_parameters(job)
    }

    logging.basicConfig(format="%(message)s")
    logger = logging.getLogger("clickcast")
    logger.setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"clickcast {options['job']}")
        .config("spark.ui.enabled", options["ui"])
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    if "out_dir" in options:
        job_kwargs["out_dir"] = resolve_output_dir(spark, options["out_dir"])
        logger.info("Writing to %s", job_kwargs["out_dir"])
    try:
        result_df = job(spark, options["data_dir"], **job_kwargs)
    except (FileNotFoundError, SchemaError) as error:
        raise SystemExit(f"clickcast: {error}") from None
    if options["save"]:
        result_df.write.parquet(options["save"])
    else:
        result_df.show()
