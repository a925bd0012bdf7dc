"""The command line. Every job is a subcommand, and its parameters are the options."""

import argparse
import dataclasses
import datetime as dt
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from closecall.models import ensembles, trees
from closecall.models.fitting import ModelSpec
from closecall.plans import (
    backtests,
    datasets,
    evaluation,
    exploration,
    features,
    incremental,
    ingest,
    preparation,
    scores,
    serving,
    strategies,
    studies,
    symbol_studies,
)
from closecall.session import build_session
from closecall.storage.outputs import Outputs
from closecall.streaming import forecasts, prices, requests

JOB_MODULES = (
    ingest,
    datasets,
    incremental,
    features,
    exploration,
    preparation,
    scores,
    studies,
    backtests,
    symbol_studies,
    evaluation,
    strategies,
    serving,
    prices,
    forecasts,
    requests,
)
MODELS = {
    **studies.STANDARD_MODELS,
    "subsampled_boosting": trees.subsampled_boosting,
    "backtest_boosting": trees.backtest_boosting,
    "soft_voting": ensembles.SoftVoting,
    "calibrated_voting": ensembles.calibrated_voting,
}

# argparse settings for each supported parameter type. Parameters of other types keep their defaults.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {"type": str},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    dt.date: {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"},
    ModelSpec: {"choices": list(MODELS)},
}


def find_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` that take a SparkSession and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in function.__annotations__
        and function.__annotations__["return"] is DataFrame
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="closecall", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in find_jobs(modules).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0].replace("%", "%%"),
            description=doc,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("--output-dir", help="where the job's tables go")
        subparser.add_argument(
            "--save-as", help="store the result there under this name"
        )
        for parameter in _get_job_parameters(job):
            if parameter.name != "output_dir":
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def get_job_arguments(options: argparse.Namespace) -> dict[str, object]:
    """Convert parsed options into keyword arguments for the selected job."""
    provided, arguments = vars(options), {}
    for parameter in _get_job_parameters(options.job):
        name = parameter.name
        if dataclasses.is_dataclass(parameter.annotation):
            overrides = {
                field: provided[field]
                for field in vars(parameter.default)
                if field in provided
            }
            arguments[name] = dataclasses.replace(parameter.default, **overrides)
        elif name in provided:
            is_model = parameter.annotation is ModelSpec
            arguments[name] = MODELS[provided[name]] if is_model else provided[name]
    return arguments


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run the selected job and show the first rows of its result."""
    parser = build_parser(modules)
    options = parser.parse_args(argv)
    try:
        arguments = get_job_arguments(options)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("closecall").setLevel(logging.INFO)

    spark = build_session()
    result_df = options.job(spark, **arguments)
    if "save_as" in options:
        result_df = Outputs(spark, vars(options).get("output_dir")).write(
            options.save_as, result_df
        )
    result_df.show(truncate=False)


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, param_type: type, default: object
) -> None:
    """Add a CLI option for a parameter, or one option per field if it is a dataclass."""
    if dataclasses.is_dataclass(param_type):
        for field in dataclasses.fields(param_type):
            _add_option(parser, field.name, field.type, getattr(default, field.name))
        return
    if type(None) in typing.get_args(param_type):
        param_type = typing.get_args(param_type)[0]
    if param_type in _ARGPARSE_KWARGS_BY_TYPE:
        required = default is inspect.Parameter.empty
        display_default = next(
            (key for key, model in MODELS.items() if model is default), default
        )
        parser.add_argument(
            "--" + name.replace("_", "-"),
            required=required,
            help=None if required else f"default: {display_default}",
            **_ARGPARSE_KWARGS_BY_TYPE[param_type],
        )
